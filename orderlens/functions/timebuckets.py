"""Epoch-aligned time buckets that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_number(micros: Column, width: int) -> Column:
    """Number of the ``width``-wide bucket holding ``micros``, counted from the epoch.

    Micros far from the epoch exceed a double's precision, so the remainder is
    taken off as an integer before dividing.
    """
    return F.round((micros - F.pmod(micros, F.lit(width))) / F.lit(width)).cast("long")


def floor_to_seconds(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` width holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def minute_window(ts: Column | str) -> tuple[Column, Column]:
    """(window_start, window_end) of the one-minute window holding ``ts``."""
    start = floor_to_seconds(ts, 60)
    return start, start + F.expr("INTERVAL 1 MINUTE")


def day_of(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(bucket_number(F.unix_micros(c), 86_400_000_000).cast("int"))


def utc_datetime(value) -> dt.datetime:
    """A datetime, or text such as ``2026-11-03 00:00:00``, as an aware UTC datetime
    (text without a zone is read as UTC)."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value).strip().replace(" ", "T").replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def utc_instant(value) -> Column:
    """A timestamp literal for ``value`` read in UTC, whatever the session time zone."""
    return F.lit(utc_datetime(value))
