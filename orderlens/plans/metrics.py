"""Queries over the monitor's metric records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import alerts, metrics, store
from orderlens.plans.reporting import in_utc
from orderlens.schema import METRIC_COLUMNS
from orderlens.sources import tables
from orderlens.workspace import new_work_dir


@in_utc
def metrics_retry_resolution(spark: SparkSession, directory: str) -> DataFrame:
    """One record per monitor batch: the last one written, ties resolved per column."""
    return metrics.resolve_retries(tables.monitor_metrics(spark, directory))


@in_utc
def metrics_snapshot_latest(spark: SparkSession, directory: str) -> DataFrame:
    """Publish the last metrics record written as the snapshot, whole and at once, and read it as a reader does."""
    root = new_work_dir(spark, "metrics_snapshot")
    latest = metrics.latest_snapshot(tables.monitor_metrics(spark, directory))
    store.rewrite_atomically(spark, latest, root)
    return store.read_current(spark, root, latest.schema)


@in_utc
def metrics_exporter_gauges(spark: SparkSession, directory: str) -> DataFrame:
    """The nine gauges an exporter serves from the latest record, missing values as 0."""
    return metrics.gauges(tables.monitor_metrics(spark, directory))


@in_utc
def metrics_history_series(spark: SparkSession, directory: str, names: Sequence[str] = METRIC_COLUMNS) -> DataFrame:
    """The long series of the metrics ``names``, written per batch (a rewrite replaces a batch's rows)
    and read back."""
    path = new_work_dir(spark, "metrics_history")
    metrics.write_history(metrics.history_series(tables.monitor_metrics(spark, directory), names), path)
    schema = "written_at timestamp, metric string, value bigint, run_id string, batch_id bigint"
    return spark.read.schema(schema).parquet(path).select("run_id", "batch_id", "written_at", "metric", "value")


@in_utc
def bad_data_percent(spark: SparkSession, directory: str) -> DataFrame:
    """Per monitor batch, the share of messages missing a required value, in percent."""
    return metrics.bad_data_percent(tables.monitor_metrics(spark, directory))


@in_utc
def metrics_daily_totals(spark: SparkSession, directory: str) -> DataFrame:
    """Per UTC day, the resolved batches and the sum of each of the nine counts."""
    return metrics.daily_totals(tables.monitor_metrics(spark, directory))


@in_utc
def metrics_scrape_series(spark: SparkSession, directory: str) -> DataFrame:
    """The gauge values a scraper sampling every 5 seconds would have stored."""
    return metrics.scrape_series(tables.monitor_metrics(spark, directory))


@in_utc
def quality_alerts(spark: SparkSession, directory: str, width: float = 3.0) -> DataFrame:
    """Runs of batches in which a quality problem is clearly above its level of the past day."""
    return alerts.quality_alerts(tables.monitor_metrics(spark, directory), width)
