"""The clean store: repair, incremental append and date-partitioned layout."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.timebuckets import day_of
from orderlens.operators.dedup import least_row
from orderlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA

# Tie-break for rows stored twice with different content: earliest event, then
# the smallest order_id, quantity and total_amount (NaN sorts greatest).
REPAIR_PRIORITY = ("event_time", "order_id", "quantity", "total_amount")


def repair_store(stored: DataFrame) -> DataFrame:
    """One row per event_id: exact repeats collapse, conflicts resolve by REPAIR_PRIORITY."""
    return least_row(stored.select(*CLEAN_COLUMNS), "event_id", REPAIR_PRIORITY, CLEAN_COLUMNS)


def rows_to_append(clean: DataFrame, stored: DataFrame, columns=CLEAN_COLUMNS) -> DataFrame:
    """Rows of ``clean`` whose event_id the store does not hold yet (exact text match).

    A left anti join: both sides are shuffled by event_id once, and stored rows
    are never rewritten.
    """
    ids = stored.select("event_id").where(F.col("event_id").isNotNull())
    return clean.join(ids, "event_id", "left_anti").select(*columns)


def append_to_store(spark: SparkSession, clean: DataFrame, store_path: str) -> DataFrame:
    """Append the new rows of ``clean`` to the Parquet store at ``store_path``.

    Returns the rows appended (read back from the files this call wrote). A
    rerun with the same input appends nothing, because every id is then stored.
    """
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(store_path)
    staging = f"{store_path}/_appends/{uuid.uuid4().hex[:12]}"
    # Stage first: the anti join must be complete before the store changes. The
    # staged folders also record what each append added.
    rows_to_append(clean, stored).write.mode("errorifexists").parquet(staging)
    staged = spark.read.schema(CLEAN_SCHEMA).parquet(staging)
    staged.write.mode("append").parquet(store_path)
    return staged


def with_event_date(clean: DataFrame) -> DataFrame:
    """The clean rows plus ``event_date``, the UTC date of event_time."""
    return clean.select(*CLEAN_COLUMNS, day_of("event_time").alias("event_date"))


def write_partitioned(clean: DataFrame, path: str, files_per_day_hint: int | None = None) -> None:
    """Write clean rows as Parquet partitioned by event_date.

    Rows are range-partitioned on (event_date, event_id) first, so each task
    writes one or a few dates and a large day is spread over many tasks instead
    of one.
    """
    rows = with_event_date(clean)
    n = files_per_day_hint or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows.repartitionByRange(n, "event_date", "event_id").write.mode("errorifexists").partitionBy(
        "event_date"
    ).parquet(path)


def read_partitioned(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """Read a date-partitioned clean store; ``day`` (yyyy-MM-dd) prunes to one partition."""
    schema = T.StructType(list(CLEAN_SCHEMA.fields) + [T.StructField("event_date", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    if day is not None:
        df = df.where(F.col("event_date") == F.lit(day).cast("date"))
    return df


def rewrite_atomically(spark: SparkSession, rows: DataFrame, store_root: str) -> str:
    """Write ``rows`` as a new version of the store and switch readers to it at once.

    Each rewrite lands in its own version folder. Only after it is complete is
    a one-line pointer record appended to ``_current``; appends never remove or
    rewrite earlier pointers, and a committed file appears whole, so a reader
    sees either the old or the new version, never a missing or half-written
    one. Returns the version folder.
    """
    return _publish(spark, rows, store_root)[0]


POINTER_SCHEMA = "path string, published_ns long"


def _publish(spark: SparkSession, rows: DataFrame, store_root: str) -> tuple[str, str]:
    """Write and publish a version; its folder and the folder of its pointer."""
    name = uuid.uuid4().hex[:12]
    version, pointer = f"{store_root}/v-{name}", f"{store_root}/_current/p-{name}"
    rows.write.mode("errorifexists").parquet(version)
    record = F.lit(version).alias("path"), F.lit(time.time_ns()).alias("published_ns")
    spark.range(1, numPartitions=1).select(*record).write.json(pointer)
    return version, pointer


class Publisher:
    """Publishes a table again and again, and clears away its own old versions.

    A version goes once another has stood in its place for ``keep_seconds``, which must
    be longer than any reader takes. Only folders that this object made are removed;
    what earlier runs published stays.
    """

    def __init__(self, store_root: str, keep_seconds: float = 3600):
        self.store_root, self.keep_seconds = store_root, keep_seconds
        self._made: list[tuple[float, str, str]] = []

    def publish(self, spark: SparkSession, rows: DataFrame) -> str:
        """Publish ``rows`` as the table's new version; its folder."""
        version, pointer = _publish(spark, rows, self.store_root)
        self._made.append((time.monotonic(), version, pointer))
        self.expire(spark, self.keep_seconds)
        return version

    def expire(self, spark: SparkSession, keep_seconds: float = 0) -> None:
        """Remove this object's versions that were replaced ``keep_seconds`` ago or earlier."""
        while len(self._made) > 1 and time.monotonic() - self._made[1][0] >= keep_seconds:
            _, old_version, old_pointer = self._made.pop(0)
            for folder in (old_pointer, old_version):  # nobody is sent to a version that is gone
                path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def replaced_versions(spark: SparkSession, store_root: str) -> list[str]:
    """Folders of published versions that a newer one has replaced and nobody has removed."""
    pointers = spark.read.schema(POINTER_SCHEMA).option("recursiveFileLookup", "true").json(f"{store_root}/_current")
    return [r["path"] for r in pointers.orderBy(F.col("published_ns").desc()).collect()[1:]]


def current_version(spark: SparkSession, store_root: str) -> str:
    """The version folder the newest pointer names."""
    pointers = spark.read.schema(POINTER_SCHEMA).option("recursiveFileLookup", "true").json(f"{store_root}/_current")
    row = pointers.orderBy(F.col("published_ns").desc()).first()
    if row is None:
        raise FileNotFoundError(f"no published version under {store_root}")
    return row["path"]


def read_current(spark: SparkSession, store_root: str, schema=CLEAN_SCHEMA) -> DataFrame:
    """Read the published version of the store."""
    return spark.read.schema(schema).parquet(current_version(spark, store_root))
