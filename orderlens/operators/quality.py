"""Quality rules: the order gate of the clean store and the flags of the monitor.

Two rule sets share names and columns but differ on purpose:

* the gate (:func:`validate_orders`) rejects a row when a required value is
  missing, an amount is not positive, or the payment status is not exactly
  SUCCESS or FAILED;
* the monitor (:func:`monitor_flags`) reports five independent 0/1 flags, of
  which ``is_bad_record`` covers missing values only.

NaN compares greater than every number, so a NaN amount passes both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schema import (
    ACCEPTED_STATUSES,
    CLEAN_COLUMNS,
    LATE_THRESHOLD_SECONDS,
    POSITIVE_COLUMNS,
    REQUIRED_COLUMNS,
)


def any_required_missing() -> Column:
    """True when any of the thirteen required values is null."""
    out = F.lit(False)
    for c in REQUIRED_COLUMNS:
        out = out | F.col(c).isNull()
    return out


def not_positive(name: str) -> Column:
    """True when the value is present and <= 0 (NaN is not)."""
    return F.coalesce(F.col(name) <= 0, F.lit(False))


def status_not_allowed() -> Column:
    """True when the status is present but not exactly an accepted one."""
    return F.coalesce(~F.col("payment_status").isin(*ACCEPTED_STATUSES), F.lit(False))


def bad_record() -> Column:
    """The gate's verdict for one parsed row; never null."""
    out = any_required_missing()
    for c in POSITIVE_COLUMNS:
        out = out | not_positive(c)
    return F.coalesce(out | status_not_allowed(), F.lit(False))


def validate_orders(parsed: DataFrame) -> DataFrame:
    """Add ``is_bad_record`` (boolean, never null) by the gate's rules."""
    return parsed.withColumn("is_bad_record", bad_record())


def quarantine_rows(validated: DataFrame) -> DataFrame:
    """Rejected rows with their fields, event time and flag; every copy kept."""
    return validated.where(F.col("is_bad_record")).select(*CLEAN_COLUMNS, "is_bad_record")


def valid_rows(validated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted rows without the flag; every copy kept, nothing deduplicated."""
    return validated.where(~F.col("is_bad_record")).select(*keep, *CLEAN_COLUMNS)


def failed_rules(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add ``failed_rules``: the names of every gate rule the row breaks, in rule order."""
    rules = [F.when(F.col(c).isNull(), F.lit(f"missing_{c}")) for c in REQUIRED_COLUMNS]
    rules += [F.when(not_positive(c), F.lit(f"{c}_not_positive")) for c in POSITIVE_COLUMNS]
    rules.append(F.when(status_not_allowed(), F.lit("payment_status_not_allowed")))
    return parsed.withColumn("failed_rules", F.array_compact(F.array(*rules)))


def _flag(condition: Column) -> Column:
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def monitor_flags(parsed: DataFrame, clock: Column | str, threshold_seconds: int = LATE_THRESHOLD_SECONDS) -> DataFrame:
    """Add the monitor's five 0/1 flags.

    ``clock`` is the processing time of the row's micro-batch (a column, so a
    replay can use the recorded trigger time; a live stream passes
    ``current_timestamp()``). An event is late when its event time is strictly
    more than ``threshold_seconds`` before the clock. A null value never raises
    the last four flags.
    """
    clk = F.col(clock) if isinstance(clock, str) else clock
    late = F.unix_micros(F.col("event_time")) < F.unix_micros(clk) - F.lit(threshold_seconds * 1_000_000)
    return (
        parsed.withColumn("is_bad_record", _flag(any_required_missing()))
        .withColumn("is_invalid_total_amount", _flag(not_positive("total_amount")))
        .withColumn("is_invalid_quantity", _flag(not_positive("quantity")))
        .withColumn("is_invalid_payment_status", _flag(status_not_allowed()))
        .withColumn("is_late_event", _flag(F.coalesce(late, F.lit(False))))
    )


MONITOR_FLAG_COLUMNS = [
    "is_bad_record",
    "is_invalid_total_amount",
    "is_invalid_quantity",
    "is_invalid_payment_status",
    "is_late_event",
]
