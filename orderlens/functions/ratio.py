"""Exact percentages, rounded half up to two places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_half_up(part: Column | str, whole: Column | str) -> Column:
    """100 x part / whole rounded half up to 2 places, as a double.

    Computed in integer arithmetic, so no intermediate rounding can move a value
    across a half-cent boundary. Null when either side is null or ``whole`` is 0;
    both sides are counts, so they are never negative.
    """
    p = (F.col(part) if isinstance(part, str) else part).cast("long")
    w = (F.col(whole) if isinstance(whole, str) else whole).cast("long")
    numerator = p * F.lit(20000) + w
    denominator = w * F.lit(2)
    scaled = F.when(w > 0, _int_div(numerator, denominator))
    return scaled.cast("double") / F.lit(100.0)


def _int_div(a: Column, b: Column) -> Column:
    """Integer division of two non-negative longs (SQL ``div``)."""
    return F.floor(a.cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
