"""Queries of the quality monitor: messages placed into its recorded micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.timebuckets import floor_to_seconds
from orderlens.operators import batches, codec, quality
from orderlens.operators.codec import MESSAGE_ID_COLUMNS
from orderlens.plans.reporting import in_utc
from orderlens.sources import tables

BATCH_KEYS = ["run_id", "batch_id"]


def batched_messages(spark: SparkSession, directory: str) -> DataFrame:
    """Messages read by some monitor batch, with run_id, batch_id and trigger_time."""
    return batches.assign_batches(tables.order_messages(spark, directory), tables.batch_offsets(spark, directory))


def flagged_batched(spark: SparkSession, directory: str) -> DataFrame:
    """Batched messages, parsed and flagged with their batch's clock."""
    keep = (*MESSAGE_ID_COLUMNS, "run_id", "batch_id", "trigger_time")
    parsed = codec.parse_orders(batched_messages(spark, directory), keep=keep)
    return quality.monitor_flags(parsed, "trigger_time")


@in_utc
def monitor_flags(spark: SparkSession, directory: str) -> DataFrame:
    """Each monitored message with the monitor's five quality flags, judged at its batch's clock."""
    return flagged_batched(spark, directory).select(
        "run_id", "batch_id", "partition", "offset", *quality.MONITOR_FLAG_COLUMNS
    )


@in_utc
def quality_report(spark: SparkSession, directory: str) -> DataFrame:
    """Nine quality counts per monitor batch holding at least one message."""
    return batches.quality_counts(flagged_batched(spark, directory), BATCH_KEYS)


@in_utc
def batch_volume_counts(spark: SparkSession, directory: str) -> DataFrame:
    """Per monitor batch: messages, distinct event ids and distinct order ids."""
    flagged = flagged_batched(spark, directory)
    return flagged.groupBy(*BATCH_KEYS).agg(*batches.volume_counts())


@in_utc
def batch_duplicate_count(spark: SparkSession, directory: str) -> DataFrame:
    """Per monitor batch: messages minus distinct event ids (a null id counts as a duplicate)."""
    flagged = flagged_batched(spark, directory)
    return flagged.groupBy(*BATCH_KEYS).agg(
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("duplicate_events_count")
    )


@in_utc
def batch_violation_counts(spark: SparkSession, directory: str) -> DataFrame:
    """Per monitor batch: how many messages carry each of the five quality flags."""
    return flagged_batched(spark, directory).groupBy(*BATCH_KEYS).agg(*batches.violation_counts())


@in_utc
def approx_distinct_events_per_batch(spark: SparkSession, directory: str) -> DataFrame:
    """Distinct event ids per monitor batch; batches are small, so they are counted exactly."""
    keep = ("run_id", "batch_id")
    parsed = codec.parse_orders(batched_messages(spark, directory), keep=keep)
    return parsed.groupBy(*BATCH_KEYS).agg(F.count_distinct("event_id").alias("approx_unique_event_ids"))


@in_utc
def unmonitored_messages(spark: SparkSession, directory: str) -> DataFrame:
    """Messages no monitor batch read: before it started or while it was down."""
    messages = tables.order_messages(spark, directory).select(*MESSAGE_ID_COLUMNS, "timestamp")
    missed = batches.assign_batches(messages, tables.batch_offsets(spark, directory), how="left_anti")
    return missed.select(*MESSAGE_ID_COLUMNS, "timestamp")


@in_utc
def monitor_run_summary(spark: SparkSession, directory: str) -> DataFrame:
    """Per monitor run: batches, first and last trigger, and messages read, to spot gaps."""
    offsets = tables.batch_offsets(spark, directory)
    return offsets.groupBy("run_id").agg(
        F.count_distinct("batch_id").alias("batches"),
        F.min("trigger_time").alias("first_trigger"),
        F.max("trigger_time").alias("last_trigger"),
        F.sum(F.col("end_offset") - F.col("start_offset")).alias("messages"),
    )


@in_utc
def quality_report_backfill(spark: SparkSession, directory: str) -> DataFrame:
    """The nine counts per broker-time hour over the whole topic; each message's
    own broker time is its clock."""
    keep = (*MESSAGE_ID_COLUMNS, "timestamp")
    parsed = codec.parse_orders(tables.order_messages(spark, directory), keep=keep)
    flagged = quality.monitor_flags(parsed, "timestamp").withColumn("hour_start", floor_to_seconds("timestamp", 3600))
    return batches.quality_counts(flagged, ["hour_start"])


@in_utc
def monitor_lag(spark: SparkSession, directory: str, accuracy: int = 10_000) -> DataFrame:
    """How far each monitor batch trails the topic: per batch, the messages read
    and the median, 95th percentile and greatest delay in seconds between a
    message's broker time and the batch's trigger time.

    Percentiles come from ``percentile_approx`` (a bounded-memory sketch per
    batch); with fewer messages in a batch than ``accuracy`` they are exact.
    """
    placed = batched_messages(spark, directory)
    lag = (F.unix_micros("trigger_time") - F.unix_micros("timestamp")) / F.lit(1_000_000.0)
    return placed.groupBy(*BATCH_KEYS).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(lag, 0.5, accuracy).alias("lag_p50_seconds"),
        F.percentile_approx(lag, 0.95, accuracy).alias("lag_p95_seconds"),
        F.max(lag).alias("lag_max_seconds"),
    )
