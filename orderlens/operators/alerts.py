"""Alerts on quality metrics that rise clearly above their level of the past day.

A metric's history is judged in ranges of one day, each in its own task together with the
day before it, which is all that a record is compared with. Runs of high records are
found within each range; only runs that touch the border of a range, at most two a day,
then meet to be joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.ratio import percent_half_up
from orderlens.operators.metrics import resolve_retries
from orderlens.workspace import work_root

ALERT_METRICS = [
    "duplicate_events_count",
    "bad_record_count",
    "invalid_total_amount_count",
    "invalid_quantity_count",
    "invalid_payment_status_count",
    "late_event_count",
]
DAY = 86_400_000_000  # microseconds


def high_records(metrics: DataFrame, width: float = 3.0, names: Sequence[str] = ALERT_METRICS) -> DataFrame:
    """Each usable (metric, record) with ``high``: if it is above what the 24 hours before it lead to expect.

    Expected is the record's message count times the metric's share of all messages in that
    time; high is more than ``width`` square roots above it. Batches without messages and
    null or negative counts are left out. Without earlier records nothing is high.
    """
    resolved = resolve_retries(metrics).where(F.col("raw_record_count") > 0)
    long = resolved.unpivot(["run_id", "batch_id", "written_at", "raw_record_count"], list(names), "metric", "value").where(F.col("value") >= 0)
    at = long.withColumn("at", F.unix_micros("written_at"))
    day = F.floor(F.col("at") / F.lit(DAY)).cast("bigint")
    # Each record also goes to the next day's range, where it only serves as the past.
    ranged = at.withColumn("own", F.explode(F.array(F.lit(True), F.lit(False)))).withColumn("day", F.when(F.col("own"), day).otherwise(day + 1))
    past = Window.partitionBy("metric", "day").orderBy("at").rangeBetween(-DAY, -1)
    expected = F.col("raw_record_count") * F.sum("value").over(past) / F.sum("raw_record_count").over(past)
    judged = ranged.withColumn("expected", expected).where("own")
    high = F.col("value") > F.col("expected") + F.lit(float(width)) * F.sqrt("expected")
    return judged.withColumn("high", F.coalesce(high, F.lit(False))).drop("own")


def quality_alerts(metrics: DataFrame, width: float = 3.0, names: Sequence[str] = ALERT_METRICS) -> DataFrame:
    """One row per unbroken run of high records of a metric, in order of writing and across monitor runs.

    Named by its first record's ``run_id`` and ``batch_id``; ``peak_pct`` is the greatest share of messages.
    """
    work_root(metrics.sparkSession)
    order = F.struct("written_at", "run_id", "batch_id")
    upto = Window.partitionBy("metric", "day").orderBy("written_at", "run_id", "batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("metric", "day")
    lows = F.count_if(~F.col("high"))
    records = (
        high_records(metrics, width, names)
        .withColumn("lows_before", lows.over(upto))
        .withColumn("lows", lows.over(whole))
        .withColumn("pct", percent_half_up("value", "raw_record_count"))
        .checkpoint()  # read three times below
    )
    runs = records.where("high").groupBy("metric", "day", "lows_before", "lows").agg(
        F.min(order).alias("first"), F.max("written_at").alias("ended_at"), F.count(F.lit(1)).alias("batches"), F.max("pct").alias("peak_pct")
    )
    opens, closes = F.col("lows_before") == 0, F.col("lows_before") == F.col("lows")

    # Does the range before this one, whenever that was, end with a high record?
    last = records.groupBy("metric", "day").agg(F.max_by("high", order).alias("ends_high"))
    by_day = Window.partitionBy("metric").orderBy("day")
    days = last.select("metric", "day", F.coalesce(F.lag("ends_high").over(by_day), F.lit(False)).alias("goes_on"))
    border = runs.where(opens | closes).join(days, ["metric", "day"])
    starts = F.when(opens & F.col("goes_on"), 0).otherwise(1)
    chain = F.sum(starts).over(Window.partitionBy("metric").orderBy("first").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = border.withColumn("chain", chain).groupBy("metric", "chain").agg(
        F.min("first").alias("first"), F.max("ended_at").alias("ended_at"), F.sum("batches").alias("batches"), F.max("peak_pct").alias("peak_pct")
    )
    columns = ["metric", "first", "ended_at", "batches", "peak_pct"]
    alerts = runs.where(~(opens | closes)).select(*columns).unionByName(joined.select(*columns))
    return alerts.select("metric", "first.run_id", "first.batch_id", F.col("first.written_at").alias("started_at"), "ended_at", "batches", "peak_pct")
