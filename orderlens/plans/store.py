"""Queries that maintain the clean store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import baskets, dated_store, erasure, recovery, sales_mart, scheduled_load, store
from orderlens.plans.orders import clean_orders_of, valid_with_arrival, validated_messages
from orderlens.plans.reporting import in_utc
from orderlens.sources import tables
from orderlens.workspace import new_work_dir


@in_utc
def stored_clean_repair(spark: SparkSession, directory: str) -> DataFrame:
    """Repair the stored clean table, publish it as a new store version at once,
    and read the published version."""
    root = new_work_dir(spark, "repaired_store")
    store.rewrite_atomically(spark, store.repair_store(tables.stored_clean_orders(spark, directory)), root)
    return store.read_current(spark, root)


@in_utc
def clean_store_append(spark: SparkSession, directory: str) -> DataFrame:
    """Append the new clean orders to a working copy of the stored clean table; the rows appended."""
    path = new_work_dir(spark, "clean_store")
    tables.stored_clean_orders(spark, directory).write.parquet(path)
    return store.append_to_store(spark, clean_orders_of(spark, directory), path)


@in_utc
def lifetime_category_sales(spark: SparkSession, directory: str) -> DataFrame:
    """All-time revenue per category: the repaired store plus the newly appended rows."""
    from orderlens.operators.sales import revenue_by

    stored = tables.stored_clean_orders(spark, directory)
    needed = ["event_id", "product_category", "total_amount"]
    repaired = store.repair_store(stored).select(*needed)
    new_ids = store.rows_to_append(clean_orders_of(spark, directory, needed), stored, columns=needed)
    return revenue_by(repaired.unionByName(new_ids), ["product_category"])


@in_utc
def clean_store_partitioned(spark: SparkSession, directory: str) -> DataFrame:
    """Write the clean set partitioned by event date and read it back."""
    path = new_work_dir(spark, "clean_by_date")
    store.write_partitioned(clean_orders_of(spark, directory), path)
    return store.read_partitioned(spark, path)


@in_utc
def quarantine_repair_job(spark: SparkSession, directory: str) -> DataFrame:
    """Mend the quarantined messages that are only wrongly written; the orders this adds to the clean store.

    The store is a working copy of the stored clean table with the new clean orders appended.
    """
    root = new_work_dir(spark, "quarantine_repair")
    tables.stored_clean_orders(spark, directory).write.parquet(f"{root}/clean")
    store.append_to_store(spark, clean_orders_of(spark, directory), f"{root}/clean")
    rejected = validated_messages(spark, directory, recovery.QUARANTINED).where("is_bad_record")
    store.rewrite_atomically(spark, rejected.select(*recovery.QUARANTINED), f"{root}/quarantine")
    return recovery.repair_quarantine(spark, f"{root}/clean", f"{root}/quarantine")


@in_utc
def dropped_order_recovery(spark: SparkSession, directory: str) -> DataFrame:
    """Write the valid orders that the streaming job drops to a recovery table, with the reason, and read it."""
    path = new_work_dir(spark, "dropped_orders")
    dropped = recovery.dropped_orders(valid_with_arrival(spark, directory), tables.stored_clean_orders(spark, directory))
    dropped.write.parquet(path)
    return spark.read.schema(dropped.schema).parquet(path)


@in_utc
def clean_store_compaction(spark: SparkSession, directory: str, event_date: str | None = None) -> DataFrame:
    """Merge the small files of one date, or of each date, of a clean store; the whole store read back.

    The clean set is first stored by date in as many small files as the session has shuffle partitions.
    """
    root = new_work_dir(spark, "dated_store")
    files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated_store.append_dated(clean_orders_of(spark, directory).repartition(files), root)
    dated_store.compact(spark, root, event_date)
    return dated_store.read_dated(spark, root)


@in_utc
def daily_sales_mart(spark: SparkSession, directory: str) -> DataFrame:
    """Write the daily sales table over the repaired store and the new clean orders, and read it."""
    path = new_work_dir(spark, "daily_sales")
    needed = ["event_id", "order_id", "product_category", "total_amount", "payment_status", "shipping_city", "event_time"]
    stored = tables.stored_clean_orders(spark, directory)
    new = store.rows_to_append(clean_orders_of(spark, directory, needed), stored, columns=needed)
    sales_mart.write_days(sales_mart.daily_sales(store.repair_store(stored).select(*needed).unionByName(new)), path)
    columns = ["day", "category", "city", "orders", "paid_orders", "paid_sales", "unpaid_sales"]
    return spark.read.schema(sales_mart.MART_SCHEMA).parquet(path).select(*columns)


@in_utc
def customer_erasure(spark: SparkSession, directory: str, customer_ids: Sequence[str] = ("CUST-1",)) -> DataFrame:
    """Erase customers from a working copy of the clean store and the quarantine; rows erased per store and customer.

    Afterwards the topic is appended to the store once more, which brings nothing of theirs back.
    """
    root = new_work_dir(spark, "customer_erasure")
    clean, quarantine = store.Publisher(f"{root}/clean"), store.Publisher(f"{root}/quarantine")
    orders = clean_orders_of(spark, directory)
    store.append_to_store(spark, orders, clean.publish(spark, tables.stored_clean_orders(spark, directory)))
    rejected = validated_messages(spark, directory, recovery.QUARANTINED).where("is_bad_record")
    quarantine.publish(spark, rejected.select(*recovery.QUARANTINED))
    counts, _ = erasure.erase_customers(spark, customer_ids, clean, quarantine, f"{root}/erased")
    again = erasure.without_erased(orders, erasure.read_erased(spark, f"{root}/erased"))
    store.append_to_store(spark, again, store.current_version(spark, clean.store_root))
    return counts


@in_utc
def products_ordered_together(spark: SparkSession, directory: str, k: int = 5, min_customers: int = 2) -> DataFrame:
    """For each product, the ``k`` products most often ordered by the same customers."""
    new_work_dir(spark, "products")  # makes the session's checkpoint folder known
    needed = ["event_id", "customer_id", "product_id"]
    stored = tables.stored_clean_orders(spark, directory)
    new = store.rows_to_append(clean_orders_of(spark, directory, needed), stored, columns=needed)
    return baskets.ordered_together(store.repair_store(stored).select(*needed).unionByName(new), k, min_customers)


@in_utc
def scheduled_order_load(spark: SparkSession, directory: str, hours: Sequence[int] | None = None) -> DataFrame:
    """Load the topic hour by hour next to the stored clean orders; the rows loaded, with their hour.

    ``hours`` are the runs, as hours since the epoch. By default every hour with messages has
    one, but the first comes last, as if caught up, and is then repeated.
    """
    root = new_work_dir(spark, "scheduled_load")
    messages, stored = tables.order_messages(spark, directory), tables.stored_clean_orders(spark, directory)
    if hours is None:
        found = sorted(r[0] for r in messages.select(scheduled_load.hour_of("timestamp")).distinct().collect())
        hours = [*found[1:], *found[:1], *found[:1]]
    scheduled_load.new_load(spark, root)
    for hour in hours:
        scheduled_load.load_hour(spark, messages, stored, root, hour)
    return scheduled_load.read_loaded(spark, root)
