"""Event-time lateness, watermarks and the growth of dedup state.

The streaming job drops a valid event when its event time is at or behind the
watermark: the greatest event time among valid events that arrived before it,
minus the delay. That is a running maximum over the whole topic in arrival
order. It is computed as a parallel prefix scan over arrival-ordered ranges,
so no step sorts the whole topic, or one hot second of it, in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.money import cents, money, oversized
from orderlens.functions.timebuckets import bucket_number, floor_to_seconds
from orderlens.operators.dedup import ARRIVAL_ORDER
from orderlens.workspace import new_work_dir


def late_arrival_profile(parsed: DataFrame) -> DataFrame:
    """Messages per whole minute of delay between broker time and event time."""
    delay_us = F.unix_micros("timestamp") - F.unix_micros("event_time")
    return (
        parsed.where(F.col("event_time").isNotNull())
        .groupBy(F.floor(delay_us / F.lit(60_000_000)).cast("long").alias("delay_minutes"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def late_verdicts(valid: DataFrame, delay_seconds: int = 120, ranges: int | None = None) -> DataFrame:
    """``valid`` plus ``is_late``: true if the event time is at or behind the watermark of the messages before it.

    ``valid`` holds valid messages with their arrival columns. The first message is never late.

    The running maximum over arrival order is a parallel prefix scan. The rows
    are range-partitioned on arrival order; the partitioner samples the data, so
    ranges stay balanced even when one second or one partition holds a large
    share of the topic. Each range is scanned in its own task, and the per-range
    maxima (one row per range) are carried across ranges by a small window and
    broadcast back. The rows are written before the partitioner samples them, so
    they are parsed once, and again after the scan, so that all uses of the
    result see the same sampled ranges.
    """

    def scan(batches):
        # Per row, the greatest event time before it in its range; defined here so
        # that it is shipped to the workers with the plan.
        import numpy as np
        import pyarrow as pa

        lowest = np.iinfo(np.int64).min
        running = lowest
        for batch in batches:
            upto = np.maximum.accumulate(np.append(running, batch.column("_et").to_numpy()))
            running = upto[-1]
            before = pa.array(upto[:-1], mask=upto[:-1] == lowest)
            yield pa.RecordBatch.from_arrays([*batch.columns, before], [*batch.schema.names, "_before"])

    spark = valid.sparkSession
    folder = new_work_dir(spark, "late_verdicts")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    n = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = written(valid.withColumn("_et", F.unix_micros("event_time")), "valid")
    ranged = rows.repartitionByRange(n, *ARRIVAL_ORDER).sortWithinPartitions(*ARRIVAL_ORDER).withColumn("_range", F.spark_partition_id())
    scanned = written(ranged.mapInArrow(scan, T.StructType([*ranged.schema.fields, T.StructField("_before", T.LongType())])), "scanned")
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.groupBy("_range").agg(F.max("_et").alias("_max")).select("_range", F.max("_max").over(earlier).alias("_carried"))
    mark = F.greatest("_carried", "_before") - F.lit(delay_seconds * 1_000_000)
    flagged = scanned.join(F.broadcast(carried), "_range").withColumn("is_late", F.coalesce(F.col("_et") <= mark, F.lit(False)))
    return flagged.select(*valid.columns, "is_late")


def watermark_audit(valid: DataFrame, delay_seconds: int = 120, ranges: int | None = None) -> DataFrame:
    """Per broker-time minute holding a valid message: how many valid messages,
    how many are late against the watermark of the messages before them, and
    the watermark at the end of the minute."""
    flagged = late_verdicts(valid.select(*ARRIVAL_ORDER, "event_time"), delay_seconds, ranges)
    counts = flagged.groupBy(floor_to_seconds("timestamp", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("valid_messages"),
        F.count_if("is_late").alias("late_messages"),
        F.max(F.unix_micros("event_time")).alias("minute_max"),
    )
    upto = Window.orderBy("minute_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.select(
        "minute_start",
        "valid_messages",
        "late_messages",
        F.timestamp_micros(F.max("minute_max").over(upto) - F.lit(delay_seconds * 1_000_000)).alias("watermark"),
    )


def dedup_state_growth(valid: DataFrame) -> DataFrame:
    """Distinct event ids a never-expiring dedup state holds at the end of each
    broker-time hour, from the first valid message's hour to the last's."""
    hour_us = 3_600_000_000
    firsts = valid.where(F.col("event_id").isNotNull()).groupBy("event_id").agg(
        F.min("timestamp").alias("first_seen")
    )
    new_per_hour = firsts.groupBy(
        F.floor(F.unix_micros("first_seen") / F.lit(hour_us)).cast("long").alias("hour")
    ).agg(F.count(F.lit(1)).alias("new_ids"))
    span = valid.agg(
        F.floor(F.min(F.unix_micros("timestamp")) / F.lit(hour_us)).cast("long").alias("lo"),
        F.floor(F.max(F.unix_micros("timestamp")) / F.lit(hour_us)).cast("long").alias("hi"),
    )
    hours = span.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("hour"))
    running = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        hours.join(new_per_hour, "hour", "left")
        .withColumn("ids_seen", F.sum(F.coalesce("new_ids", F.lit(0))).over(running).cast("long"))
        .select(F.timestamp_micros((F.col("hour") + 1) * hour_us).alias("hour_end"), "ids_seen")
    )


def running_totals_per_trigger(parsed: DataFrame, trigger_seconds: int = 60) -> DataFrame:
    """Running money-rule totals per product_category as re-emitted after each
    trigger: one row per trigger end and category seen before it.

    Triggers end at each epoch-aligned broker-time interval from the first
    message's interval to the last's. Per (interval, category) an exact sum is
    formed first; each category then gets its own series of intervals (a
    generator per category, no cross join) and a running sum in a window
    partitioned by category.
    """
    step_us = trigger_seconds * 1_000_000
    slot = bucket_number(F.unix_micros("timestamp"), step_us)
    per_slot = parsed.groupBy(slot.alias("slot"), "product_category").agg(
        F.sum(cents("total_amount")).alias("_sum"), F.sum(oversized("total_amount")).alias("_large")
    )
    last = per_slot.agg(F.max("slot").alias("last_slot"))  # one row
    categories = per_slot.groupBy("product_category").agg(F.min("slot").alias("first_slot")).join(F.broadcast(last))
    series = categories.select(
        F.col("product_category").alias("_cat"), F.explode(F.sequence("first_slot", "last_slot")).alias("_slot")
    )
    cond = series["_cat"].eqNullSafe(per_slot["product_category"]) & (series["_slot"] == per_slot["slot"])
    joined = series.join(per_slot, cond, "left").select("_cat", "_slot", "_sum", "_large")
    running = Window.partitionBy("_cat").orderBy("_slot").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        F.timestamp_micros((F.col("_slot") + 1) * step_us).alias("trigger_end"),
        F.col("_cat").alias("product_category"),
        money(F.sum("_sum").over(running), F.sum("_large").over(running)).alias("total_sales"),
    )
