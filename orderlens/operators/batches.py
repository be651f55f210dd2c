"""Placing messages into the monitor's micro-batches and counting them.

A message belongs to batch (run_id, batch_id) when that batch read its
partition over an offset range [start_offset, end_offset) holding its offset.
This is a range join. Joining on the partition alone would put every message
of a partition into one task and compare it with every batch of that
partition. Instead both sides are cut into offset buckets of a fixed width:
each batch range is copied into the buckets it spans, and the join is an
equi-join on (partition, bucket) followed by the range test. The width is
chosen near the typical batch span, so a batch is copied about twice and each
message meets about two candidate batches, and the shuffle spreads over all
buckets however many partitions the topic has. Unusually wide batches are
joined on coarser buckets (see :func:`assign_batches`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.quality import MONITOR_FLAG_COLUMNS


# A batch spanning more than this many fine buckets is joined on coarse buckets.
FANOUT = 1024


def bucket_width(batches: DataFrame) -> int:
    """The greatest power of two not above the average offset span of a batch (at least 1)."""
    average = batches.agg(F.avg(F.col("end_offset") - F.col("start_offset"))).first()[0]
    return 1 << max(0, int(math.floor(math.log2(max(1.0, float(average or 1))))))


def _spans(batches: DataFrame, width: int) -> DataFrame:
    """Batch rows copied into every bucket of ``width`` offsets their range touches."""
    return batches.select(
        "run_id",
        "batch_id",
        F.col("partition").alias("_b_partition"),
        "start_offset",
        "end_offset",
        "trigger_time",
        F.explode(F.sequence(F.expr(f"start_offset div {width}"), F.expr(f"(end_offset - 1) div {width}"))).alias(
            "_b_bucket"
        ),
    )


def _join(messages: DataFrame, spans: DataFrame, width: int, how: str) -> DataFrame:
    keyed = messages.withColumn("_m_bucket", F.expr(f"`offset` div {width}"))
    cond = (
        (keyed["partition"] == spans["_b_partition"])
        & (keyed["_m_bucket"] == spans["_b_bucket"])
        & (keyed["offset"] >= spans["start_offset"])
        & (keyed["offset"] < spans["end_offset"])
    )
    joined = keyed.join(spans, cond, how)
    if how == "left_anti":
        return joined.drop("_m_bucket")
    return joined.drop("_m_bucket", "_b_bucket", "_b_partition", "start_offset", "end_offset")


def assign_batches(messages: DataFrame, batches: DataFrame, width: int | None = None, how: str = "inner") -> DataFrame:
    """Messages with the ``run_id``, ``batch_id`` and ``trigger_time`` of their batch.

    ``how="inner"`` keeps only messages read by some batch; ``how="left_anti"``
    keeps only the messages no batch read; ``how="left"`` keeps every message,
    with null batch columns when no batch read it.

    Batches are joined in two tiers. Ordinary batches use fine buckets of
    ``width`` offsets. A batch spanning more than ``FANOUT`` fine buckets (a
    monitor catching up on a backlog can read a large share of the topic in
    one batch) is joined on coarse buckets ``FANOUT`` times wider instead, so
    no batch is copied into more than about ``FANOUT`` rows; since the batches
    of a partition do not overlap, a coarse bucket meets at most a few of them.
    ``width`` may be passed in to skip computing it.
    """
    if width is None:
        width = bucket_width(batches)
    coarse = width * FANOUT
    valid = batches.where(F.col("end_offset") > F.col("start_offset"))
    span = F.col("end_offset") - F.col("start_offset")
    tiers = [(valid.where(span <= coarse), width), (valid.where(span > coarse), coarse)]
    if how == "inner":
        parts = [_join(messages, _spans(b, w), w, "inner") for b, w in tiers]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    if how == "left_anti":
        out = messages
        for b, w in tiers:
            out = _join(out, _spans(b, w), w, "left_anti")
        return out
    if how == "left":
        matched = assign_batches(messages, batches, width, "inner")
        missed = assign_batches(messages, batches, width, "left_anti")
        for name, dtype in (("run_id", "string"), ("batch_id", "bigint"), ("trigger_time", "timestamp")):
            missed = missed.withColumn(name, F.lit(None).cast(dtype))
        return matched.unionByName(missed)
    raise ValueError(f"unsupported join {how!r}")


def volume_counts() -> list:
    """Aggregates: messages, distinct non-null event ids and order ids."""
    return [
        F.count(F.lit(1)).alias("raw_record_count"),
        F.count_distinct("event_id").alias("unique_event_id_count"),
        F.count_distinct("order_id").alias("unique_order_id_count"),
    ]


def violation_counts() -> list:
    """Aggregates: how many rows carry each monitor flag."""
    names = {
        "is_bad_record": "bad_record_count",
        "is_invalid_total_amount": "invalid_total_amount_count",
        "is_invalid_quantity": "invalid_quantity_count",
        "is_invalid_payment_status": "invalid_payment_status_count",
        "is_late_event": "late_event_count",
    }
    return [F.count_if(F.col(f) == 1).alias(names[f]) for f in MONITOR_FLAG_COLUMNS]


_COUNT_NAMES = {
    "raw_record_count",
    "unique_event_id_count",
    "unique_order_id_count",
    "bad_record_count",
    "invalid_total_amount_count",
    "invalid_quantity_count",
    "invalid_payment_status_count",
    "late_event_count",
}


def quality_counts(flagged: DataFrame, keys: list[str], extra: tuple = ()) -> DataFrame:
    """The nine quality counts per group of ``keys`` over flagged rows, followed by
    any ``extra`` aggregate columns."""
    counts = flagged.groupBy(*keys).agg(*volume_counts(), *violation_counts(), *extra)
    return counts.select(
        *keys,
        "raw_record_count",
        "unique_event_id_count",
        "unique_order_id_count",
        (F.col("raw_record_count") - F.col("unique_event_id_count")).alias("duplicate_events_count"),
        "bad_record_count",
        "invalid_total_amount_count",
        "invalid_quantity_count",
        "invalid_payment_status_count",
        "late_event_count",
        *[c for c in counts.columns if c not in keys and c not in _COUNT_NAMES],
    )

