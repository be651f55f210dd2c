"""The order topic as a stream: Kafka, or a Parquet archive of the same envelope.

Production jobs read Kafka. The same envelope columns can also come from a
folder of Parquet files (an archived or mirrored topic); every job takes the
envelope stream as a DataFrame, so the source is chosen at the edge.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.timebuckets import utc_instant
from orderlens.schema import ENVELOPE_SCHEMA


def kafka_options(
    servers: str,
    topic: str,
    starting: str | dict = "earliest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of Spark's Kafka source.

    ``starting`` is "earliest", "latest", or a mapping partition -> first offset
    (the form :func:`starting_offsets_at` returns).
    """
    if isinstance(starting, dict):
        start = json.dumps({topic: {str(p): int(o) for p, o in starting.items()}})
    elif starting in ("earliest", "latest"):
        start = starting
    else:
        raise ValueError(f"unknown starting position {starting!r}")
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": start,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """The topic as a streaming envelope DataFrame (needs Spark's Kafka connector)."""
    return spark.readStream.format("kafka").options(**kafka_options(servers, topic, **kwargs)).load()


def _file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None, schema: StructType):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not os.path.isdir(path):
        # One Parquet file: watch it through a one-file glob rooted at its folder.
        folder, name = os.path.split(path.rstrip("/"))
        return reader.option("basePath", folder).parquet(f"{folder}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def read_archive_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: StructType = ENVELOPE_SCHEMA
) -> DataFrame:
    """A Parquet topic archive (a folder, or one file) as a streaming envelope
    DataFrame, read from its oldest file; the envelope schema is declared, not inferred."""
    return _file_source(spark, path, max_files_per_trigger, schema)


def starting_offsets_at(messages: DataFrame, start) -> dict[int, int]:
    """Per partition, the first offset after the messages present at ``start``
    (broker time), i.e. the newest offsets a reader started then would begin at.

    One row per topic partition reaches the driver.
    """
    per_partition = messages.groupBy("partition").agg(
        F.max(F.when(F.col("timestamp") <= utc_instant(start), F.col("offset"))).alias("_last"),
        F.min("offset").alias("_first"),
    )
    out = {}
    for row in per_partition.collect():
        out[int(row["partition"])] = int(row["_last"]) + 1 if row["_last"] is not None else int(row["_first"])
    return out


def from_offsets(stream: DataFrame, offsets: dict[int, int]) -> DataFrame:
    """Keep envelope rows at or after the given first offset of their partition."""
    cond = F.lit(False)
    for p, o in offsets.items():
        cond = cond | ((F.col("partition") == p) & (F.col("offset") >= F.lit(o)))
    return stream.where(cond)
