"""Loading the order topic hour by hour in runs that may fail, repeat or come late.

Each run parses one hour of broker time and writes into folders of its own. A log then
names, in one line of a file that appears whole, the hour that is done and every hour
whose orders the run wrote. Readers follow the log, so a run that stops early leaves
nothing to see. Runs must not overlap.

An event id belongs to the earliest hour that holds a valid message with it. When such an
hour is caught up, the run also writes the later hours that had loaded the id, without it.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.timebuckets import bucket_number, utc_instant
from orderlens.operators import codec, quality
from orderlens.operators.dedup import ARRIVAL_ORDER, first_arrival
from orderlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

LOG_SCHEMA = "at_ns bigint, run string, hour int, written array<struct<hour:int,filled:boolean>>"
CHECKED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("is_bad_record", T.BooleanType())])
LOADED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("hour", T.IntegerType())])


def hour_of(timestamp: str | Column) -> Column:
    """Number of the hour since the epoch."""
    return bucket_number(F.unix_micros(timestamp), 3_600_000_000).cast("int")


def new_load(spark: SparkSession, root: str) -> None:
    """Begin a load without any hour in an unused folder."""
    spark.createDataFrame([], LOG_SCHEMA).write.mode("errorifexists").json(f"{root}/_runs")


def _log(spark: SparkSession, root: str) -> list:
    """The runs, one row each, in the order in which they were published."""
    return sorted(spark.read.schema(LOG_SCHEMA).json(f"{root}/_runs").collect(), key=lambda r: r.at_ns)


def done_hours(spark: SparkSession, root: str) -> list[int]:
    """The hours that have been loaded, as numbers since the epoch."""
    return sorted({r.hour for r in _log(spark, root)})


def _read(spark: SparkSession, root: str, table: str, folders: list[str], schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    read = spark.read.schema(schema).option("basePath", f"{root}/{table}")
    return read.parquet(*[f"{root}/{table}/{f}" for f in sorted(folders)]).select(*schema.names)


def _loaded(spark: SparkSession, root: str, log: list, but: int | None = None) -> DataFrame:
    last = {w.hour: f"run={r.run}/hour={w.hour}" if w.filled else None for r in log for w in r.written}
    return _read(spark, root, "orders", [f for hour, f in last.items() if f and hour != but], LOADED_SCHEMA)


def read_loaded(spark: SparkSession, root: str) -> DataFrame:
    """The loaded orders, one per event id, with ``hour_start``, when the hour of their message began."""
    rows = _loaded(spark, root, _log(spark, root))
    return rows.select(*CLEAN_COLUMNS, F.timestamp_seconds(F.col("hour").cast("bigint") * 3600).alias("hour_start"))


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    """The rejected messages of all hours that are done, every copy once."""
    last = {r.hour: f"run={r.run}" for r in _log(spark, root)}
    return quality.quarantine_rows(_read(spark, root, "messages", list(last.values()), CHECKED_SCHEMA))


def _with_ids(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """``rows`` whose event id is in ``ids`` ("left_semi") or isn't ("left_anti").

    Merged, as ids grow with the load: each broadcast of them would pass through the driver in every run.
    """
    return rows.join(ids.select("event_id").hint("merge"), "event_id", how)


def load_hour(spark: SparkSession, messages: DataFrame, stored: DataFrame, root: str, hour: int) -> None:
    """Load one hour of ``messages``: orders whose event id ``stored`` lacks, and rejected messages.

    A repeated run replaces what the earlier one loaded for its hour.
    """
    run, log = uuid.uuid4().hex, _log(spark, root)
    begin = dt.datetime.fromtimestamp(hour * 3600, dt.timezone.utc)
    inside = (F.col("timestamp") >= utc_instant(begin)) & (F.col("timestamp") < utc_instant(begin + dt.timedelta(hours=1)))
    checked = quality.validate_orders(codec.parse_orders(messages.where(inside), keep=ARRIVAL_ORDER))
    checked.write.mode("errorifexists").partitionBy("is_bad_record").parquet(f"{root}/messages/run={run}")

    parsed = spark.read.schema(checked.schema).parquet(f"{root}/messages/run={run}")
    first = _with_ids(first_arrival(quality.valid_rows(parsed, keep=ARRIVAL_ORDER)), stored, "left_anti")
    loaded = _loaded(spark, root, log, but=hour)
    own = _with_ids(first, loaded.where(F.col("hour") < hour), "left_anti")
    later, changed = loaded.where(F.col("hour") > hour), []
    if any(w.hour > hour for r in log for w in r.written):  # else it is the newest hour, as usual
        changed = [r.hour for r in _with_ids(later, first, "left_semi").select("hour").distinct().collect()]
    rows = own.select(*CLEAN_COLUMNS, F.lit(hour).alias("hour"))
    if changed:
        rows = rows.unionByName(_with_ids(later.where(F.col("hour").isin(changed)), first, "left_anti"))
    rows.write.mode("errorifexists").partitionBy("hour").parquet(f"{root}/orders/run={run}")

    filled = {r.hour for r in spark.read.schema(LOADED_SCHEMA).parquet(f"{root}/orders/run={run}").select("hour").distinct().collect()}
    written = [(h, h in filled) for h in (hour, *changed)]
    spark.createDataFrame([(time.time_ns(), run, hour, written)], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_runs")
