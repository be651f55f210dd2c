"""A clean store by event date whose dates can each be replaced at once.

Rows lie in folders that hold one date of one write. A log names the folders that are
live: each record adds folders of a date and may take others out of use. A record is one
line in a file that appears whole, so readers see a date before or after a change and
never between. Files are never changed or removed by a compaction, so a reader that
began before it can finish.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.operators.store import with_event_date
from orderlens.schema import CLEAN_SCHEMA

LOG_SCHEMA = "id string, at_ns bigint, event_date date, added array<string>, removed array<string>"
DATED_SCHEMA = T.StructType([*CLEAN_SCHEMA.fields, T.StructField("event_date", T.DateType())])

#: Wished size of a compacted file.
FILE_BYTES = 256 << 20


def _publish(spark: SparkSession, root: str, changes: list[tuple]) -> None:
    """Append (event_date, added, removed) records to the log, all in one file."""
    records = [(uuid.uuid4().hex, time.time_ns(), *change) for change in changes]
    spark.createDataFrame(records, LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_log")


def live_folders(spark: SparkSession, root: str) -> DataFrame:
    """(event_date, folder) for every folder that readers use now.

    If two compactions took the same folder out of use, the first record counts and the
    other is void as a whole, so nobody reads the rows of both.
    """
    log = spark.read.schema(LOG_SCHEMA).json(f"{root}/_log")
    taken = log.select("id", "at_ns", F.explode("removed").alias("folder"))
    first = F.row_number().over(Window.partitionBy("folder").orderBy("at_ns", "id")) == 1
    judged = taken.withColumn("first", first)
    void = judged.where(~F.col("first")).select("id").distinct()
    valid = log.join(void, "id", "left_anti")
    gone = valid.select(F.explode("removed").alias("folder"))
    return valid.select("event_date", F.explode("added").alias("folder")).join(gone, "folder", "left_anti").select("event_date", "folder")


def _read(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], DATED_SCHEMA)
    return spark.read.schema(DATED_SCHEMA).option("basePath", f"{root}/data").parquet(*[f"{root}/data/{f}" for f in sorted(folders)])


def read_dated(spark: SparkSession, root: str, day: str | None = None) -> DataFrame:
    """The store's rows, of all dates or of one (yyyy-MM-dd), as they are published now."""
    live = live_folders(spark, root)
    if day is not None:
        live = live.where(F.col("event_date") == F.lit(day).cast("date"))
    return _read(spark, root, [r["folder"] for r in live.collect()]).select(*DATED_SCHEMA.names)


def _write(rows: DataFrame, root: str) -> dict:
    """Write rows by date into a new folder; the folder of each date, relative to the data."""
    spark, batch = rows.sparkSession, f"write={uuid.uuid4().hex}"
    rows.write.mode("errorifexists").partitionBy("event_date").parquet(f"{root}/data/{batch}")
    written = spark.read.schema(DATED_SCHEMA).parquet(f"{root}/data/{batch}").select("event_date").distinct()
    return {r[0]: f"{batch}/event_date={r[0]}" for r in written.collect()}


def append_dated(clean: DataFrame, root: str) -> None:
    """Add clean rows to the store. Each task writes its own file for each date that it holds,
    as a streaming job does in each of its triggers."""
    folders = _write(with_event_date(clean), root)
    if folders:
        _publish(clean.sparkSession, root, [(day, [folder], []) for day, folder in sorted(folders.items())])


def prepare_compaction(spark: SparkSession, root: str, day, folders: list[str], file_bytes: int = FILE_BYTES) -> tuple | None:
    """Write one date's rows into fewer, larger files; the log record that would publish them.

    None if the date's files can't become fewer. Readers don't see the new files yet.
    """
    rows = _read(spark, root, folders)
    files = rows.select("_metadata.file_path", "_metadata.file_size").distinct().agg(F.count("*"), F.sum("file_size")).first()
    wanted = max(1, -(-(files[1] or 0) // file_bytes))
    if files[0] <= wanted:
        return None
    # Ranges of ids spread a large day over tasks; each writes one file. The rows go straight into
    # the date's folder, as a write by date would first sort a whole file's rows in memory.
    folder = f"write={uuid.uuid4().hex}/event_date={day}"
    packed = rows.select(*CLEAN_SCHEMA.names).repartitionByRange(wanted, "event_id")
    packed.write.mode("errorifexists").parquet(f"{root}/data/{folder}")
    return day, [folder], sorted(folders)


def compact(spark: SparkSession, root: str, event_date: str | None = None, file_bytes: int = FILE_BYTES) -> int:
    """Compact one date (yyyy-MM-dd) or every date of the store, each published by itself; how many changed.

    Other dates' files stay as they are. A stop between writing and publishing leaves files
    that nobody reads, and the date as it was.
    """
    live = live_folders(spark, root)
    if event_date is not None:
        live = live.where(F.col("event_date") == F.lit(event_date).cast("date"))
    changed = 0
    for day, folders in live.groupBy("event_date").agg(F.collect_list("folder")).orderBy("event_date").collect():
        record = prepare_compaction(spark, root, day, folders, file_bytes)
        if record is not None:
            _publish(spark, root, [record])
            changed += 1
    return changed
