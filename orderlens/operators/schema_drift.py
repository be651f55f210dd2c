"""What fields producers really send, against the declared order schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.json_entries import json_entries
from orderlens.functions.payload import payload_text
from orderlens.schema import ORDER_COLUMNS


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Per top-level key and JSON type: how many messages carry it, and from when to when.

    Keys are exact text, so ``Quantity`` is a field of its own. ``declared`` tells if the key
    is in the order schema. A key that repeats in one object counts once per type. Payloads
    that aren't exactly one JSON object are left out. Counts are formed within each task
    before anything is shuffled.
    """
    text = F.col("_text")
    read = messages.select("timestamp", payload_text("value").alias("_text")).select("timestamp", json_entries(text).alias("_entries"))
    kinds = F.array_distinct(F.transform("_entries", lambda e: F.struct(e["key"].alias("field"), e["type"].alias("json_type"))))
    return (
        read.select("timestamp", F.inline(kinds))
        .groupBy("field", "json_type")
        .agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
        .select("field", "json_type", F.col("field").isin(ORDER_COLUMNS).alias("declared"), "messages", "first_seen", "last_seen")
    )
