"""Data-quality metric records: retries, snapshots, series and trends.

A monitor writes one record per non-empty micro-batch. A retried batch is
written again with a later ``written_at``; some records repeat exactly, and
older or half-written records lack some counts. The rule used throughout:
per batch, the record with the greatest ``written_at`` wins; when differing
records tie on it, each column takes its greatest value, a null counting
below any number. This is a single grouped aggregation of
``max(struct(written_at, column))`` per column, which Spark pre-aggregates on
the map side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.ratio import percent_half_up
from orderlens.functions.timebuckets import day_of
from orderlens.schema import METRIC_COLUMNS, METRICS_RECORD_SCHEMA

RECORD_KEYS = ["run_id", "batch_id"]
RECORD_COLUMNS = ["run_id", "batch_id", "written_at"] + METRIC_COLUMNS


def _latest(column: str, stamp: str = "written_at") -> Column:
    """Aggregate: the column's value at the greatest stamp, greatest value among ties."""
    return F.max(F.struct(F.col(stamp).alias("s"), F.col(column).alias("v"))).getField("v").alias(column)


def resolve_retries(metrics: DataFrame) -> DataFrame:
    """One record per (run_id, batch_id), as written last."""
    values = [c for c in RECORD_COLUMNS if c not in RECORD_KEYS]
    return metrics.groupBy(*RECORD_KEYS).agg(*[_latest(c) for c in values]).select(*RECORD_COLUMNS)


def latest_snapshot(metrics: DataFrame) -> DataFrame:
    """The one record a reader of the latest snapshot sees; no row for an empty table."""
    return metrics.agg(*[_latest(c) for c in RECORD_COLUMNS]).where(F.col("written_at").isNotNull())


def gauges(metrics: DataFrame) -> DataFrame:
    """Nine rows (metric, value) from the latest snapshot; a missing value, or an
    empty table, gives 0."""
    snap = metrics.agg(*[_latest(c) for c in METRIC_COLUMNS])
    long = snap.unpivot([], METRIC_COLUMNS, "metric", "value")
    return long.select("metric", F.coalesce(F.col("value"), F.lit(0)).cast("long").alias("value"))


def history_series(metrics: DataFrame, names: Sequence[str] = METRIC_COLUMNS) -> DataFrame:
    """Long series (run_id, batch_id, written_at, metric, value) of resolved records."""
    unknown = [n for n in names if n not in METRIC_COLUMNS]
    if unknown:
        raise ValueError(f"unknown metric names: {unknown}")
    resolved = resolve_retries(metrics)
    return resolved.unpivot(["run_id", "batch_id", "written_at"], list(names), "metric", "value").select(
        "run_id", "batch_id", "written_at", "metric", F.col("value").cast("long").alias("value")
    )


def write_history(series: DataFrame, path: str) -> None:
    """Write history rows so that writing a batch again replaces its rows.

    The table is partitioned by run and batch, and only the partitions present
    in ``series`` are overwritten, so a retried batch never adds rows.
    """
    (
        series.repartition("run_id", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", "batch_id")
        .parquet(path)
    )


def read_records(spark: SparkSession, path: str, schema: T.StructType = METRICS_RECORD_SCHEMA) -> DataFrame:
    """The metric records kept at ``path``; none if nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def add_records(records: DataFrame, path: str) -> None:
    """Add the records of batches that the history at ``path`` doesn't hold yet.

    A record is known by its run and batch, so a batch that is counted again after a
    crash adds and changes nothing. All records of one call share a file. Its task is sent the
    finished records; it doesn't count them, which would take the memory of all counting tasks.
    """
    held = read_records(records.sparkSession, path).select(*RECORD_KEYS)
    records.join(held, RECORD_KEYS, "left_anti").repartition(1).write.mode("append").parquet(path)


def bad_data_percent(metrics: DataFrame) -> DataFrame:
    """Per batch: 100 x bad_record_count / raw_record_count, half up to 2 places."""
    resolved = resolve_retries(metrics)
    return resolved.select(
        "run_id", "batch_id", percent_half_up("bad_record_count", "raw_record_count").alias("bad_data_pct")
    )


def daily_totals(metrics: DataFrame) -> DataFrame:
    """Per UTC day of ``written_at``: resolved records and the sum of each count."""
    resolved = resolve_retries(metrics).withColumn("day", day_of("written_at"))
    return resolved.groupBy("day").agg(
        F.count(F.lit(1)).alias("batches"), *[F.sum(c).alias(c) for c in METRIC_COLUMNS]
    )


def scrape_series(metrics: DataFrame, every_seconds: int = 5) -> DataFrame:
    """Gauge values a scraper sampling every ``every_seconds`` would have stored.

    Scrape instants are epoch-aligned multiples of the interval between the
    first and last write. At each instant the gauges show the record with the
    greatest ``written_at`` at or before it.

    The grid is generated per UTC day, in parallel. Each record is keyed by
    the first instant that sees it; within a day the last record seen is
    carried forward by a window partitioned by day, and the record that opens a
    day comes from a running aggregate over the (few) per-day results. No step
    gathers the whole series into one task.
    """
    step_us = every_seconds * 1_000_000
    us = F.unix_micros("written_at")
    # First scrape instant at or after each write (ceil to the grid), in micros.
    keyed = metrics.withColumn("t_us", F.ceil(us / F.lit(step_us)).cast("long") * step_us)
    # Per instant: the record written last (greatest written_at), ties by greatest value.
    per_instant = keyed.groupBy("t_us").agg(*[_latest(c) for c in METRIC_COLUMNS])
    bounds = metrics.agg(
        (F.ceil(F.min(us) / F.lit(step_us)).cast("long") * step_us).alias("lo"),
        (F.floor(F.max(us) / F.lit(step_us)).cast("long") * step_us).alias("hi"),
    )
    day_us = 86_400_000_000
    days = bounds.where(F.col("lo") <= F.col("hi")).select(
        "lo", "hi", F.explode(F.sequence(F.floor(F.col("lo") / day_us), F.floor(F.col("hi") / day_us))).alias("day")
    )
    per_day = days.repartition("day").select(
        "day",
        F.explode(
            F.sequence(
                F.greatest(F.col("lo"), F.col("day") * day_us),
                F.least(F.col("hi"), F.col("day") * day_us + (day_us - step_us)),
                F.lit(step_us).cast("long"),
            )
        ).alias("t_us"),
    )
    payload = F.struct(*[F.col(c) for c in METRIC_COLUMNS])
    point = per_instant.select("t_us", payload.alias("_rec"))
    grid = per_day.join(point, "t_us", "left")
    within = Window.partitionBy("day").orderBy("t_us").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = grid.withColumn("_seen", F.last("_rec", ignorenulls=True).over(within))
    # The last record of each earlier day, carried into the next day's first instants.
    day_last = point.withColumn("day", F.floor(F.col("t_us") / day_us)).groupBy("day").agg(
        F.max_by("_rec", "t_us").alias("_day_last")
    )
    all_days = days.select("day").join(day_last, "day", "left")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carry = all_days.select("day", F.last("_day_last", ignorenulls=True).over(before).alias("_carry"))
    out = filled.join(carry, "day", "left").withColumn("_rec", F.coalesce("_seen", "_carry"))
    return out.select(
        F.timestamp_micros("t_us").alias("scrape_time"),
        *[F.coalesce(F.col("_rec").getField(c), F.lit(0)).cast("long").alias(c) for c in METRIC_COLUMNS],
    )
