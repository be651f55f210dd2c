"""Removing repeated order events.

The static clean set keeps, per ``event_id``, the first valid arrival in
topic order (broker time, then partition, then offset). It is computed as one
grouped ``min`` over a struct led by the arrival columns, which Spark
pre-aggregates on the map side, so resends collapse before the shuffle and no
group is ever collected in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.schema import CLEAN_COLUMNS

ARRIVAL_ORDER = ("timestamp", "partition", "offset", "topic")


def first_arrival(
    rows: DataFrame,
    key: str = "event_id",
    order: Sequence[str] = ARRIVAL_ORDER,
    columns: Sequence[str] = CLEAN_COLUMNS,
) -> DataFrame:
    """One row per non-null ``key``: ``columns`` of the row that is least in ``order``.

    A single ``min`` over a struct that leads with the ordering columns: it is
    pre-aggregated on the map side and keeps one buffer per key.
    """
    value_cols = [c for c in columns if c != key]
    lead = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    picked = (
        rows.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*lead, *[F.col(c) for c in value_cols])).alias("_first"))
    )
    return picked.select(*[F.col(key) if c == key else F.col("_first").getField(c).alias(c) for c in columns])


def least_row(rows: DataFrame, key: str, priority: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``key``: the least row when compared by ``priority`` and then by the
    remaining columns, so the pick is deterministic even for conflicting rows."""
    rest = [c for c in columns if c != key and c not in priority]
    ordered = list(priority) + rest
    picked = rows.groupBy(key).agg(F.min(F.struct(*ordered)).alias("_least"))
    return picked.select(*[F.col(key) if c == key else F.col("_least").getField(c).alias(c) for c in columns])


def stream_dedup(valid: DataFrame, key: str = "event_id", delay: str | None = "2 minutes", scope: str = "global") -> DataFrame:
    """Streaming dedup of valid rows by ``key``.

    With ``delay`` set, rows at or behind the event-time watermark are dropped.
    ``scope="global"`` keeps every key seen for the life of the query (no id
    ever repeats); ``scope="watermark"`` lets a key's state expire once the
    watermark passes its event time plus the delay, which bounds the state.
    """
    out = valid
    if delay is not None:
        out = out.withWatermark("event_time", delay)
    if scope == "global":
        return out.dropDuplicates([key])
    if scope == "watermark":
        if delay is None:
            raise ValueError("watermark-scoped dedup needs a delay")
        return out.dropDuplicatesWithinWatermark([key])
    raise ValueError(f"unknown dedup scope {scope!r}")
