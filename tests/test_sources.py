"""Topic sources: Kafka options and starting offsets."""

import json

from pyspark.sql import functions as F

from orderlens.sources import tables, topic


def test_kafka_options_earliest_and_offsets():
    opts = topic.kafka_options("broker:9092", "orders.raw", "earliest", max_offsets_per_trigger=1000)
    assert opts["startingOffsets"] == "earliest" and opts["subscribe"] == "orders.raw"
    assert opts["maxOffsetsPerTrigger"] == "1000"
    opts = topic.kafka_options("broker:9092", "orders.raw", {0: 10, 3: 7})
    assert json.loads(opts["startingOffsets"]) == {"orders.raw": {"0": 10, "3": 7}}


def test_starting_offsets_skip_everything_present(spark, sf_small):
    messages = tables.order_messages(spark, sf_small)
    start = "2026-11-03 00:00:00"
    offsets = topic.starting_offsets_at(messages, start)
    kept = topic.from_offsets(messages, offsets)
    # Offsets grow with broker time within a partition, so starting there reads
    # exactly the messages after the start.
    after = messages.where(F.col("timestamp") > F.lit(start).cast("timestamp"))
    assert kept.exceptAll(after).count() == 0 and after.exceptAll(kept).count() == 0
