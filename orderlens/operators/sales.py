"""Sales results over order rows.

Every revenue figure uses the money rule (:mod:`orderlens.functions.money`).
Groups compare text exactly: case and spaces distinguish, and a null key is
its own group. "Sales" include failed payments.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.money import cents, money, money_sum, oversized
from orderlens.functions.ratio import percent_half_up
from orderlens.functions.timebuckets import floor_to_seconds
from orderlens.schema import FAILED_STATUS


def revenue_by(rows: DataFrame, keys: Sequence[str], out: str = "total_sales") -> DataFrame:
    """Money-rule total of ``total_amount`` per group of ``keys``."""
    return rows.groupBy(*keys).agg(money_sum("total_amount").alias(out))


def failed_payments(clean: DataFrame) -> DataFrame:
    """Clean rows whose payment status is exactly FAILED."""
    return clean.where(F.col("payment_status") == FAILED_STATUS)


def failed_payments_by_method(clean: DataFrame) -> DataFrame:
    """Count of failed payments per payment method; methods with none have no row."""
    return failed_payments(clean).groupBy("payment_method").agg(F.count(F.lit(1)).alias("count"))


def failed_payment_rate_by_method(clean: DataFrame) -> DataFrame:
    """Events, failed events and their share (percent, 2 places) per payment method."""
    counts = clean.groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("payment_status") == FAILED_STATUS).alias("failed"),
    )
    return counts.withColumn("failed_pct", percent_half_up("failed", "events"))


def minute_windows(rows: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Add epoch-aligned ``window_start``/``window_end`` of one minute; rows without a time are dropped."""
    start = floor_to_seconds(time_col, 60)
    return (
        rows.where(F.col(time_col).isNotNull())
        .withColumn("window_start", start)
        .withColumn("window_end", F.col("window_start") + F.expr("INTERVAL 1 MINUTE"))
    )


def orders_per_minute(clean: DataFrame) -> DataFrame:
    """Order events (not distinct orders) per one-minute event-time window."""
    return minute_windows(clean).groupBy("window_start", "window_end").agg(F.count(F.lit(1)).alias("orders_count"))


def minute_category_sales(rows: DataFrame) -> DataFrame:
    """Revenue per one-minute event-time window and category."""
    return revenue_by(minute_windows(rows), ["window_start", "window_end", "product_category"])


def customer_sales(clean: DataFrame) -> DataFrame:
    """Events, distinct orders and revenue per customer.

    The distinct count is split into two aggregations: first per (customer,
    order), then per customer. A dominant customer is then pre-aggregated on
    the map side in both steps instead of landing whole in one task.
    """
    per_order = clean.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.sum(cents("total_amount")).alias("_cents"),
        F.sum(oversized("total_amount")).alias("_large"),
    )
    return per_order.groupBy("customer_id").agg(
        F.sum("_events").alias("events"),
        F.count("order_id").alias("orders"),
        money(F.sum("_cents"), F.sum("_large")).alias("total_sales"),
    )


def top_k(rows: DataFrame, value: str, name: str, k: int) -> DataFrame:
    """The ``k`` rows with the greatest ``value`` (null last), ties by ``name`` ascending,
    numbered by ``rank`` from 1.

    The per-group results this runs on are already aggregated; a partial top-k
    per partition keeps the final single-partition sort at k rows per input
    partition.
    """
    order = [F.col(value).desc_nulls_last(), F.col(name).asc_nulls_last()]
    w = Window.orderBy(*order)
    return (
        rows.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .select("rank", name, value)
    )
