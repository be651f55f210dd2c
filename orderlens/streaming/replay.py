"""Replaying an archived topic as a sequence of micro-batches.

A file stream reads the oldest files first. The archive is landed in time
slices, oldest first, each as the same number of files; a stream that takes that
many files per trigger then reads one slice per trigger, in parallel, and the
watermark advances between triggers as it would on the live topic. This stands
in for Kafka's ``maxOffsetsPerTrigger``; a live job reads the topic itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.timebuckets import bucket_number, utc_instant


def _land(messages: DataFrame, slice_number: Column, landing: str, files: int) -> int:
    """Append ``messages`` to ``landing`` slice by slice, ``files`` files each; returns the number of slices.

    The messages are read once, into a staging table partitioned by slice. A slice
    with fewer rows than files is filled up with files that hold no rows.
    """
    spark, envelope = messages.sparkSession, list(messages.columns)
    staging = f"{landing}_staging/{spark.range(1).select(F.uuid()).first()[0]}"
    sliced = messages.withColumn("_slice", slice_number)
    sliced.write.partitionBy("_slice").parquet(staging)
    staged = spark.read.schema(sliced.schema).parquet(staging)
    slices = [r[0] for r in staged.select("_slice").distinct().orderBy("_slice").collect()]
    nothing = spark.createDataFrame([], messages.schema).coalesce(1)

    def landed() -> int:
        return len(spark.read.schema(messages.schema).parquet(landing).inputFiles())

    for number in slices:
        part = staged.where(F.col("_slice") == number).select(*envelope)
        part.repartition(files).write.mode("append").parquet(landing)
        for _ in range(-landed() % files):
            nothing.write.mode("append").parquet(landing)
    return len(slices)


def land_slices(messages: DataFrame, landing: str, slice_seconds: int = 3600, since=None, until=None, files: int = 1) -> int:
    """Append the messages to ``landing`` in slices of broker time, oldest first.

    ``since``/``until`` bound the broker time (inclusive/exclusive), so a replay
    can stop at a given moment and continue later. Returns the number of slices.
    """
    if since is not None:
        messages = messages.where(F.col("timestamp") >= utc_instant(since))
    if until is not None:
        messages = messages.where(F.col("timestamp") < utc_instant(until))
    return _land(messages, bucket_number(F.unix_micros("timestamp"), slice_seconds * 1_000_000), landing, files)


def land_monitored(messages: DataFrame, batch_offsets: DataFrame, landing: str, slice_seconds: int = 6 * 3600, files: int = 1) -> int:
    """Land the messages some recorded monitor batch read, in slices of that batch's
    trigger time, so each recorded batch falls into one slice.

    Messages no batch read are left out: the monitor never saw them. The columns
    ``run_id``, ``batch_id`` and ``trigger_time`` of the batch are carried along.
    """
    from orderlens.operators.batches import assign_batches

    placed = assign_batches(messages, batch_offsets)
    return _land(placed, bucket_number(F.unix_micros("trigger_time"), slice_seconds * 1_000_000), landing, files)
