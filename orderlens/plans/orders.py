"""Queries over the order topic: parsing, validation, the clean set and sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.money import money_sum
from orderlens.operators import codec, dedup, lateness, quality, sales, schema_drift
from orderlens.operators.codec import MESSAGE_ID_COLUMNS
from orderlens.plans.reporting import in_utc
from orderlens.schema import CLEAN_COLUMNS
from orderlens.sources import tables

ARRIVAL_KEEP = ("topic", "partition", "offset", "timestamp")


# ---------------------------------------------------------------- building blocks


def parsed_messages(spark: SparkSession, directory: str, keep=MESSAGE_ID_COLUMNS) -> DataFrame:
    """The order messages parsed, with the envelope columns in ``keep``."""
    return codec.parse_orders(tables.order_messages(spark, directory), keep=keep)


def validated_messages(spark: SparkSession, directory: str, keep=MESSAGE_ID_COLUMNS) -> DataFrame:
    """Parsed messages with the gate's ``is_bad_record`` flag."""
    return quality.validate_orders(parsed_messages(spark, directory, keep))


def valid_with_arrival(spark: SparkSession, directory: str) -> DataFrame:
    """Valid rows with their arrival columns (broker time, topic, partition, offset)."""
    return quality.valid_rows(validated_messages(spark, directory, ARRIVAL_KEEP), keep=ARRIVAL_KEEP)


def clean_orders_of(spark: SparkSession, directory: str, columns=CLEAN_COLUMNS) -> DataFrame:
    """Static clean set: one row per event_id, its first valid arrival.

    ``columns`` names the clean columns the caller needs (event_id is always
    kept); only those travel through the dedup shuffle.
    """
    wanted = ["event_id"] + [c for c in columns if c != "event_id"]
    return dedup.first_arrival(valid_with_arrival(spark, directory), columns=wanted)


def _clean(spark: SparkSession, directory: str, *columns: str) -> DataFrame:
    return clean_orders_of(spark, directory, columns)


# ---------------------------------------------------------------- queries


@in_utc
def parse_orders(spark: SparkSession, directory: str) -> DataFrame:
    """Every message with its parsed order fields and event time."""
    return parsed_messages(spark, directory)


@in_utc
def validate_orders(spark: SparkSession, directory: str) -> DataFrame:
    """Every message with the gate's verdict."""
    return validated_messages(spark, directory).select(*MESSAGE_ID_COLUMNS, "is_bad_record")


@in_utc
def valid_orders(spark: SparkSession, directory: str) -> DataFrame:
    """Accepted messages, every copy, without envelope or flag."""
    return quality.valid_rows(validated_messages(spark, directory))


@in_utc
def quarantine_rows(spark: SparkSession, directory: str) -> DataFrame:
    """Rejected messages, every copy, with fields, event time and flag."""
    return quality.quarantine_rows(validated_messages(spark, directory))


@in_utc
def quarantine_reasons(spark: SparkSession, directory: str) -> DataFrame:
    """Rejected messages with their payload text and the names of the rules they break."""
    keep = (*MESSAGE_ID_COLUMNS, "value")
    checked = quality.failed_rules(validated_messages(spark, directory, keep))
    return checked.where(F.col("is_bad_record")).select(
        *MESSAGE_ID_COLUMNS, codec.payload_text("value").alias("payload"), "failed_rules"
    )


@in_utc
def malformed_payloads(spark: SparkSession, directory: str) -> DataFrame:
    """Messages whose payload is not one JSON object, with the kind of problem."""
    return codec.malformed_payloads(tables.order_messages(spark, directory))


@in_utc
def field_type_mismatches(spark: SparkSession, directory: str) -> DataFrame:
    """Per order field, messages where the field is present but unreadable as its type."""
    return codec.field_type_mismatches(tables.order_messages(spark, directory))


@in_utc
def payload_schema_drift(spark: SparkSession, directory: str) -> DataFrame:
    """Every field that producers send, with its JSON types and when each was seen."""
    return schema_drift.payload_schema_drift(tables.order_messages(spark, directory))


@in_utc
def encode_stored_orders(spark: SparkSession, directory: str) -> DataFrame:
    """The stored clean rows encoded back into topic payloads."""
    return codec.encode_orders(tables.stored_clean_orders(spark, directory))


@in_utc
def clean_orders(spark: SparkSession, directory: str) -> DataFrame:
    """The static clean set: valid events, one per event_id, its first arrival."""
    return clean_orders_of(spark, directory)


@in_utc
def clean_category_sales(spark: SparkSession, directory: str) -> DataFrame:
    """Clean revenue per product category, failed payments included."""
    return sales.revenue_by(_clean(spark, directory, "product_category", "total_amount"), ["product_category"])


@in_utc
def raw_category_sales(spark: SparkSession, directory: str) -> DataFrame:
    """Revenue per product category over every parsed message, before any check."""
    return sales.revenue_by(parsed_messages(spark, directory), ["product_category"])


@in_utc
def raw_minute_category_sales(spark: SparkSession, directory: str) -> DataFrame:
    """Raw revenue per event-time minute and category, late messages included."""
    return sales.minute_category_sales(parsed_messages(spark, directory))


@in_utc
def clean_minute_category_sales(spark: SparkSession, directory: str) -> DataFrame:
    """Clean revenue per event-time minute and category."""
    return sales.minute_category_sales(_clean(spark, directory, "event_time", "product_category", "total_amount"))


@in_utc
def failed_payments(spark: SparkSession, directory: str) -> DataFrame:
    """Clean order events whose payment status is exactly FAILED."""
    return sales.failed_payments(clean_orders_of(spark, directory))


@in_utc
def failed_payments_by_method(spark: SparkSession, directory: str) -> DataFrame:
    """Failed clean payments counted per payment method."""
    return sales.failed_payments_by_method(_clean(spark, directory, "payment_method", "payment_status"))


@in_utc
def failed_payment_rate_by_method(spark: SparkSession, directory: str) -> DataFrame:
    """Per payment method: clean events, failed ones and their share."""
    return sales.failed_payment_rate_by_method(_clean(spark, directory, "payment_method", "payment_status"))


@in_utc
def city_sales(spark: SparkSession, directory: str) -> DataFrame:
    """Clean revenue per shipping city; the state is ignored."""
    return sales.revenue_by(_clean(spark, directory, "shipping_city", "total_amount"), ["shipping_city"], "city_sales")


@in_utc
def top_cities(spark: SparkSession, directory: str, k: int = 5) -> DataFrame:
    """The ``k`` cities with the highest clean revenue, ranked."""
    per_city = sales.revenue_by(_clean(spark, directory, "shipping_city", "total_amount"), ["shipping_city"], "city_sales")
    return sales.top_k(per_city, "city_sales", "shipping_city", k)


@in_utc
def top_products(spark: SparkSession, directory: str, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest clean revenue, ranked."""
    per_product = sales.revenue_by(_clean(spark, directory, "product_id", "total_amount"), ["product_id"])
    return sales.top_k(per_product, "total_sales", "product_id", k)


@in_utc
def orders_per_minute(spark: SparkSession, directory: str) -> DataFrame:
    """Clean order events per event-time minute; empty minutes have no row."""
    return sales.orders_per_minute(_clean(spark, directory, "event_time"))


@in_utc
def customer_sales(spark: SparkSession, directory: str) -> DataFrame:
    """Per customer: clean events, distinct orders and revenue."""
    return sales.customer_sales(_clean(spark, directory, "customer_id", "order_id", "total_amount"))


@in_utc
def sales_reconciliation(spark: SparkSession, directory: str) -> DataFrame:
    """Per category: raw, valid, quarantined and clean revenue side by side.

    Raw, valid and quarantined totals come from one pass over the messages;
    the clean total is joined on the category (null-safe).
    """
    checked = validated_messages(spark, directory, ARRIVAL_KEEP)

    def total(cond):
        return money_sum("total_amount" if cond is None else F.when(cond, F.col("total_amount")))

    by_flag = checked.groupBy("product_category").agg(
        total(None).alias("raw_sales"),
        total(~F.col("is_bad_record")).alias("valid_sales"),
        total(F.col("is_bad_record")).alias("quarantined_sales"),
    )
    valid = quality.valid_rows(checked, keep=ARRIVAL_KEEP)
    clean = sales.revenue_by(
        dedup.first_arrival(valid, columns=["event_id", "product_category", "total_amount"]),
        ["product_category"],
        "clean_sales",
    )
    cond = by_flag["product_category"].eqNullSafe(clean["product_category"])
    return by_flag.join(clean, cond, "left").select(
        by_flag["product_category"], "raw_sales", "valid_sales", "quarantined_sales", "clean_sales"
    )


@in_utc
def repeated_event_ids(spark: SparkSession, directory: str) -> DataFrame:
    """Event ids carried by two or more messages, with how many distinct payloads.

    Payloads are compared by their SHA-256 digest, so the distinct count shuffles
    32 bytes per message instead of payloads of up to several kilobytes.
    """
    rows = parsed_messages(spark, directory, keep=("timestamp", "value")).where(F.col("event_id").isNotNull())
    per_id = rows.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct(F.sha2("value", 256)).alias("payloads"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per_id.where(F.col("messages") >= 2)


@in_utc
def order_id_conflicts(spark: SparkSession, directory: str) -> DataFrame:
    """Orders that arrived as two or more distinct valid events."""
    valid = quality.valid_rows(validated_messages(spark, directory)).where(F.col("order_id").isNotNull())
    per_order = valid.groupBy("order_id").agg(
        F.count_distinct("event_id").alias("event_ids"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )
    return per_order.where(F.col("event_ids") >= 2)


@in_utc
def late_arrival_profile(spark: SparkSession, directory: str) -> DataFrame:
    """Messages per whole minute by which event time trails broker time, to size the watermark."""
    return lateness.late_arrival_profile(parsed_messages(spark, directory, keep=("timestamp",)))


@in_utc
def late_event_audit(spark: SparkSession, directory: str) -> DataFrame:
    """Per arrival minute: valid messages, how many fall behind the 2-minute watermark, and the watermark."""
    return lateness.watermark_audit(valid_with_arrival(spark, directory))


@in_utc
def dedup_state_growth(spark: SparkSession, directory: str) -> DataFrame:
    """Distinct valid event ids a never-expiring dedup state holds after each broker-time hour."""
    return lateness.dedup_state_growth(valid_with_arrival(spark, directory))


@in_utc
def category_totals_per_minute_trigger(spark: SparkSession, directory: str) -> DataFrame:
    """Running raw category totals as a stream re-emits them at each one-minute trigger."""
    return lateness.running_totals_per_trigger(parsed_messages(spark, directory, keep=("timestamp",)))


@in_utc
def quarantine_rate_by_minute(spark: SparkSession, directory: str) -> DataFrame:
    """Per broker-time minute: messages, quarantined messages and their share."""
    from orderlens.functions.ratio import percent_half_up
    from orderlens.functions.timebuckets import floor_to_seconds

    checked = validated_messages(spark, directory, keep=("timestamp",))
    counts = checked.groupBy(floor_to_seconds("timestamp", 60).alias("minute_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_if("is_bad_record").alias("quarantined")
    )
    return counts.withColumn("quarantined_pct", percent_half_up("quarantined", "messages"))


@in_utc
def approx_distinct_customers_per_minute(spark: SparkSession, directory: str) -> DataFrame:
    """HyperLogLog estimate of distinct customers per event-time minute of the clean set."""
    windows = sales.minute_windows(_clean(spark, directory, "event_time", "customer_id"))
    return windows.groupBy("window_start", "window_end").agg(
        F.approx_count_distinct("customer_id", 0.01).alias("approx_customers")
    )


@in_utc
def approx_top_customers(spark: SparkSession, directory: str, k: int = 10, floor_share: float = 0.005) -> DataFrame:
    """Heaviest customers per UTC day of event time, by clean event count.

    Counts are exact and pre-aggregated on the map side, so a dominant
    customer never reaches one task as raw rows. Only customers holding at
    least ``floor_share`` of a day's rows (at most 1/floor_share per day) go on
    to the per-day ranking, which keeps that window small.
    """
    from pyspark.sql import Window

    from orderlens.functions.timebuckets import day_of

    clean = _clean(spark, directory, "event_time", "customer_id").withColumn("day", day_of("event_time"))
    per_customer = clean.groupBy("day", "customer_id").agg(F.count(F.lit(1)).alias("approx_events"))
    per_day = clean.groupBy("day").agg(F.count(F.lit(1)).alias("_day_rows"))
    heavy = per_customer.join(per_day, "day").where(F.col("approx_events") >= F.col("_day_rows") * floor_share)
    w = Window.partitionBy("day").orderBy(F.col("approx_events").desc(), F.col("customer_id").asc())
    return (
        heavy.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") <= k)
        .select("day", "customer_id", F.col("approx_events").cast("long").alias("approx_events"))
    )


@in_utc
def quarantine_rule_counts(spark: SparkSession, directory: str) -> DataFrame:
    """Per UTC day of broker time and gate rule: rejected messages breaking that
    rule (a message counts once under each rule it breaks)."""
    from orderlens.functions.timebuckets import day_of

    keep = ("timestamp",)
    checked = quality.failed_rules(validated_messages(spark, directory, keep))
    rules = checked.where(F.col("is_bad_record")).select(
        day_of("timestamp").alias("day"), F.explode("failed_rules").alias("rule")
    )
    return rules.groupBy("day", "rule").agg(F.count(F.lit(1)).alias("messages"))


@in_utc
def city_state_mismatches(spark: SparkSession, directory: str) -> DataFrame:
    """Per shipping city (exact text) of the clean orders: its usual state (the most
    frequent one, ties by the smaller code), how many orders it has and how many
    name another state, with their share.

    The usual state is learned from the data, so no city table is needed. Counts
    per (city, state) are pre-aggregated on the map side; the per-city pick is a
    grouped ``min`` over (minus count, state) pairs.
    """
    from orderlens.functions.ratio import percent_half_up

    clean = _clean(spark, directory, "shipping_city", "shipping_state")
    pairs = clean.groupBy("shipping_city", "shipping_state").agg(F.count(F.lit(1)).alias("n"))
    per_city = pairs.groupBy("shipping_city").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("shipping_state"))).alias("_top"),
        F.sum("n").alias("orders"),
    )
    usual = -F.col("_top.neg_n")
    return per_city.select(
        "shipping_city",
        F.col("_top.shipping_state").alias("usual_state"),
        F.col("orders").cast("long").alias("orders"),
        (F.col("orders") - usual).cast("long").alias("mismatched_orders"),
        percent_half_up(F.col("orders") - usual, F.col("orders")).alias("mismatched_pct"),
    )
