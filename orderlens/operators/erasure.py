"""Erasing customers from the clean store and the quarantine, for good.

Both stores are published again without the customers' rows, and the replaced versions
are removed. A list of erased customers, by digest only, keeps later appends and repairs
from bringing their orders back: pass new rows through :func:`without_erased` first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.payload import payload_text
from orderlens.operators import codec, store
from orderlens.operators.recovery import QUARANTINE_SCHEMA, QUARANTINED

ERASED_SCHEMA = "customer_sha256 string"


def read_erased(spark: SparkSession, path: str) -> DataFrame:
    """The list of erased customers."""
    return spark.read.schema(ERASED_SCHEMA).parquet(path)


def without_erased(orders: DataFrame, erased: DataFrame) -> DataFrame:
    """``orders`` without those of erased customers."""
    digest = F.sha2(F.col("customer_id").cast("binary"), 256)
    return orders.join(erased, digest == erased["customer_sha256"], "left_anti")


def with_owners(messages: DataFrame, customer_ids: Sequence[str]) -> DataFrame:
    """Quarantined messages with ``owners``: which of the customers each one belongs to.

    A message is a customer's by the id in its order or by its key. A payload that can't be
    read as an order is also one's if the id stands in it as a whole, so ``CUST-1`` isn't
    found in ``CUST-12``. In readable orders, ids in other fields don't count.
    """
    ids = list(customer_ids)
    whole = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(f"(?<![A-Za-z0-9]){re.escape(i)}(?![A-Za-z0-9])").alias("form")) for i in ids])
    read = codec.read_orders(messages, keep=QUARANTINED).withColumn("_key", payload_text("key"))
    named = F.array(*[F.when(c.isin(ids), c) for c in (F.col("order.customer_id"), F.col("_key"))])
    inside = F.transform(F.filter(whole, lambda w: F.rlike("payload", w["form"])), lambda w: w["id"])
    owners = F.when(F.col("order").isNull(), F.concat(named, inside)).otherwise(named)
    return read.select(*QUARANTINED, F.array_distinct(F.array_compact(owners)).alias("owners"))


def erase_customers(
    spark: SparkSession, customer_ids: Sequence[str], clean: store.Publisher, quarantine: store.Publisher, erased_path: str
) -> tuple[DataFrame, list[str]]:
    """Erase customers from both stores; rows erased per store and customer, and what is left to remove.

    The customers are put on the list first, so that nothing brings them back meanwhile; a
    run that stopped early can simply be repeated. A message of two customers counts for
    both. Readers of a replaced version lose it at once. Only versions that these publishers
    made are removed. The second result names older ones, which the stores' owner must delete.
    """
    ids = sorted(set(customer_ids))
    asked = spark.createDataFrame([(i,) for i in ids], "customer_id string")
    asked.select(F.sha2(F.col("customer_id").cast("binary"), 256).alias("customer_sha256")).coalesce(1).write.mode("append").parquet(erased_path)

    orders = store.read_current(spark, clean.store_root)
    messages = with_owners(store.read_current(spark, quarantine.store_root, QUARANTINE_SCHEMA), ids)
    gone = orders.where(F.col("customer_id").isin(ids)).select(F.lit("clean").alias("store"), "customer_id")
    gone = gone.unionByName(messages.select(F.lit("quarantine").alias("store"), F.explode("owners").alias("customer_id")))
    stores = F.explode(F.array(F.lit("clean"), F.lit("quarantine"))).alias("store")
    counts = asked.select(stores, "customer_id").join(gone.groupBy("store", "customer_id").agg(F.count("*").alias("erased")), ["store", "customer_id"], "left")
    counts = counts.fillna(0, ["erased"]).checkpoint()  # counted before the rows are gone

    clean.publish(spark, orders.where(~F.coalesce(F.col("customer_id").isin(ids), F.lit(False))))
    quarantine.publish(spark, messages.where(F.size("owners") == 0).select(*QUARANTINED))
    for publisher in (clean, quarantine):
        publisher.expire(spark)
    return counts, [v for p in (clean, quarantine) for v in store.replaced_versions(spark, p.store_root)]
