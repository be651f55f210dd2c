"""Queries that run the streaming jobs over the order topic's archive.

Each call replays the archived topic (the ``order_messages`` table) into a
fresh folder under the session's checkpoint root, runs the job there with
``availableNow`` triggers, and returns what the job wrote, read back as a
table. Jobs whose results depend on the watermark are fed in broker-time
slices, one slice per trigger, so the watermark advances as on the live topic.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.timebuckets import utc_instant
from orderlens.operators.metrics import read_records, resolve_retries
from orderlens.operators.store import current_version, read_current
from orderlens.plans.reporting import in_utc
from orderlens.schema import BATCH_OFFSETS_SCHEMA, CLEAN_SCHEMA, ENVELOPE_SCHEMA, METRIC_COLUMNS
from orderlens.sources import tables, topic
from orderlens.streaming import jobs, replay
from orderlens.workspace import new_work_dir

# Broker-time width of one replayed trigger.
REPLAY_SLICE_SECONDS = 6 * 3600
# Trigger-time width of one replayed monitor trigger; each recorded batch lands whole in one.
MONITOR_SLICE_SECONDS = 12 * 3600
RESTART_AT = "2026-11-03 00:00:00"
TAIL_START = "2026-11-03 00:00:00"


def _parallelism(spark: SparkSession) -> int:
    """State partitions for a replay: one per core of the session."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a SparkContext (Spark Connect)
        return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _state(spark: SparkSession):
    """Start queries in this block with state in RocksDB and a state partition per core."""
    before = {key: spark.conf.get(key, None) for key in jobs.ROCKSDB_STATE}
    jobs.use_rocksdb_state(spark)
    try:
        with jobs.state_partitions(spark, _parallelism(spark)):
            yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _archive_stream(spark: SparkSession, directory: str) -> DataFrame:
    return topic.read_archive_stream(spark, tables.table_path(directory, "order_messages"))


def _landed(spark: SparkSession, directory: str, root: str, since=None, until=None) -> str:
    landing = f"{root}/topic"
    replay.land_slices(tables.order_messages(spark, directory), landing, REPLAY_SLICE_SECONDS, since, until, files=_parallelism(spark))
    return landing


@in_utc
def replay_topic(spark: SparkSession, directory: str) -> DataFrame:
    """Every retained message, read as a stream from the oldest offsets, envelope unchanged."""
    root = new_work_dir(spark, "replay_topic")
    q = (
        _archive_stream(spark, directory)
        .writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{root}/out")


@in_utc
def tail_topic(spark: SparkSession, directory: str, start: str = TAIL_START) -> DataFrame:
    """Messages that reach the topic after a reader started at ``start``.

    The reader begins at the newest offsets present at ``start`` (as Kafka's
    ``startingOffsets=latest`` would), so nothing older is ever read.
    """
    root = new_work_dir(spark, "tail_topic")
    offsets = topic.starting_offsets_at(tables.order_messages(spark, directory), start)
    rows = topic.from_offsets(_archive_stream(spark, directory), offsets).where(
        F.col("timestamp") > utc_instant(start)
    )
    q = (
        rows.select("topic", "partition", "offset", "timestamp", "value")
        .writeStream.format("parquet")
        .option("path", f"{root}/out")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema("topic string, partition int, offset bigint, timestamp timestamp, value binary").parquet(
        f"{root}/out"
    )


@in_utc
def raw_payload_echo(spark: SparkSession, directory: str) -> DataFrame:
    """Every payload as text, streamed and shown per trigger, nothing dropped."""
    root = new_work_dir(spark, "raw_payload_echo")
    q = jobs.start_raw_echo(_archive_stream(spark, directory), f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{root}/out").select("topic", "partition", "offset", "payload")


@in_utc
def running_category_sales(spark: SparkSession, directory: str) -> DataFrame:
    """Raw revenue per category as a stream that publishes the whole table on every trigger; its last version."""
    root = new_work_dir(spark, "raw_category_sales")
    envelope = topic.read_archive_stream(spark, _landed(spark, directory, root), _parallelism(spark))
    with _state(spark):
        q = jobs.start_raw_category_totals(envelope, f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    return read_current(spark, f"{root}/out", "product_category string, total_sales double")


@in_utc
def running_minute_category_sales(spark: SparkSession, directory: str) -> DataFrame:
    """Raw revenue per minute and category as a stream that publishes every window on every trigger; its last version."""
    root = new_work_dir(spark, "raw_minute_category_sales")
    envelope = topic.read_archive_stream(spark, _landed(spark, directory, root), _parallelism(spark))
    with _state(spark):
        q = jobs.start_raw_minute_totals(envelope, f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    schema = "window_start timestamp, window_end timestamp, product_category string, total_sales double"
    return read_current(spark, f"{root}/out", schema)


@in_utc
def quarantine_store(spark: SparkSession, directory: str) -> DataFrame:
    """The quarantine table as the streaming job appends it."""
    root = new_work_dir(spark, "quarantine_store")
    q = jobs.start_quarantine_store(_archive_stream(spark, directory), f"{root}/out", f"{root}/_checkpoint")
    q.awaitTermination()
    schema = T.StructType(list(CLEAN_SCHEMA.fields) + [T.StructField("is_bad_record", T.BooleanType())])
    return spark.read.schema(schema).parquet(f"{root}/out")


def _run_order_job(spark: SparkSession, directory: str, name: str) -> str:
    root = new_work_dir(spark, name)
    landing = _landed(spark, directory, root)
    envelope = topic.read_archive_stream(spark, landing, max_files_per_trigger=_parallelism(spark))
    with _state(spark):
        job = jobs.start_order_analytics(spark, envelope, f"{root}/job")
    job.await_all()
    return f"{root}/job"


@in_utc
def order_analytics_job(spark: SparkSession, directory: str) -> DataFrame:
    """Run the main job over the replayed topic; returns its final clean table."""
    out = _run_order_job(spark, directory, "order_analytics_job")
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/clean")


@in_utc
def stream_clean_orders(spark: SparkSession, directory: str) -> DataFrame:
    """The clean table the streaming job writes: watermark-filtered, one row per id."""
    root = new_work_dir(spark, "stream_clean_orders")
    landing = _landed(spark, directory, root)
    envelope = topic.read_archive_stream(spark, landing, max_files_per_trigger=_parallelism(spark))
    with _state(spark):
        q = jobs.start_clean_store(envelope, f"{root}/clean", f"{root}/_checkpoint")
    q.awaitTermination()
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{root}/clean")


@in_utc
def dedup_within_watermark(spark: SparkSession, directory: str) -> DataFrame:
    """The clean stream with dedup state that expires behind the watermark."""
    root = new_work_dir(spark, "dedup_within_watermark")
    landing = _landed(spark, directory, root)
    envelope = topic.read_archive_stream(spark, landing, max_files_per_trigger=_parallelism(spark))
    with _state(spark):
        q = jobs.start_clean_store(envelope, f"{root}/clean", f"{root}/_checkpoint", scope="watermark")
    q.awaitTermination()
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{root}/clean")


@in_utc
def finalized_minute_windows(spark: SparkSession, directory: str) -> DataFrame:
    """Orders per event-time minute, each window emitted once when the watermark closes it."""
    out = _run_order_job(spark, directory, "finalized_minute_windows")
    return spark.read.schema("window_start timestamp, window_end timestamp, orders_count bigint").parquet(
        f"{out}/minute_windows"
    )


def run_with_restart(spark: SparkSession, directory: str, restart_at: str = RESTART_AT) -> str:
    """Run the main job over the messages before ``restart_at``, stop it, then
    restart it from its checkpoints over the rest. Returns the job's output root."""
    root = new_work_dir(spark, "clean_store_restart")
    messages = tables.order_messages(spark, directory)
    landing = f"{root}/topic"
    for since, until in ((None, restart_at), (restart_at, None)):
        replay.land_slices(messages, landing, REPLAY_SLICE_SECONDS, since, until, files=_parallelism(spark))
        envelope = topic.read_archive_stream(spark, landing, max_files_per_trigger=_parallelism(spark))
        with _state(spark):
            job = jobs.start_order_analytics(spark, envelope, f"{root}/job")
        job.await_all()
    return f"{root}/job"


@in_utc
def clean_store_restart(spark: SparkSession, directory: str, restart_at: str = RESTART_AT) -> DataFrame:
    """Stop the main job once every message before ``restart_at`` is processed,
    restart it from its checkpoints over the rest, and return the final clean table."""
    out = run_with_restart(spark, directory, restart_at)
    return spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/clean")


@in_utc
def stream_fan_out(spark: SparkSession, directory: str) -> DataFrame:
    """Run the main job's six outputs from one stream definition; one row per output
    with the rows it holds at the end."""
    out = _run_order_job(spark, directory, "stream_fan_out")
    names = ["clean", "quarantine", "category_sales", "failed_payments_by_method", "city_sales", "minute_windows"]
    running = ("category_sales", "failed_payments_by_method", "city_sales")
    folders = {n: current_version(spark, f"{out}/{n}") if n in running else f"{out}/{n}" for n in names}
    parts = [spark.read.parquet(folder).select(F.lit(n).alias("output")) for n, folder in folders.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("output").agg(F.count(F.lit(1)).alias("rows"))


def run_monitor_replay(spark: SparkSession, directory: str, root: str | None = None, run_id: str | None = None) -> str:
    """Replay the monitor's recorded batches, of all runs or of one, through the streaming
    monitor; returns the output root (``metrics`` records and the published ``snapshot``)."""
    root = root or new_work_dir(spark, "quality_monitor_job")
    files = _parallelism(spark)
    messages, offsets = tables.order_messages(spark, directory), tables.batch_offsets(spark, directory)
    if run_id is not None:
        offsets = offsets.where(F.col("run_id") == run_id)
    landing = new_work_dir(spark, "monitored_topic")
    replay.land_monitored(messages, offsets, landing, MONITOR_SLICE_SECONDS, files)
    schema = T.StructType([*ENVELOPE_SCHEMA.fields, *(BATCH_OFFSETS_SCHEMA[n] for n in ("run_id", "batch_id", "trigger_time"))])
    envelope = topic.read_archive_stream(spark, landing, files, schema)
    q = jobs.start_monitor_replay(envelope, f"{root}/metrics", f"{root}/snapshot")
    q.awaitTermination()
    return root


@in_utc
def quality_monitor_job(spark: SparkSession, directory: str) -> DataFrame:
    """Run the quality monitor over its recorded micro-batches as a stream and
    return the nine counts it wrote, one row per recorded batch holding a message."""
    root = run_monitor_replay(spark, directory)
    keep = ["run_id", "batch_id", *METRIC_COLUMNS]
    return spark.read.parquet(f"{root}/metrics").select(*keep)


@in_utc
def monitor_history_restart(spark: SparkSession, directory: str) -> DataFrame:
    """Start the monitor anew for each of its runs, on top of the records of earlier runs; the whole history."""
    root = new_work_dir(spark, "monitor_history")
    resolve_retries(tables.monitor_metrics(spark, directory)).write.parquet(f"{root}/metrics")
    runs = tables.batch_offsets(spark, directory).groupBy("run_id").agg(F.min("trigger_time").alias("start")).orderBy("start")
    for run in runs.collect():  # one row per start of the monitor
        run_monitor_replay(spark, directory, root, run["run_id"])
    return read_records(spark, f"{root}/metrics").select("run_id", "batch_id", *METRIC_COLUMNS)
