"""Products that the same customers order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordered_together(orders: DataFrame, k: int = 5, min_customers: int = 2) -> DataFrame:
    """For each product, its ``k`` most similar others by the customers who ordered both.

    ``orders`` has ``customer_id`` and ``product_id``; rows that lack either tell nothing.
    The similarity is the number of customers of both products divided by those of either.
    Pairs with fewer than ``min_customers`` customers are left out.

    Pairs come from every customer but the ``min_customers - 1`` with the most products:
    a pair that counts has another customer besides them, so none is missed, and a reseller
    who orders everything doesn't produce every pair. Each product carries which of
    those few ordered it, and they are added to the pairs' counts afterwards.
    """
    known = orders.where(F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
    baskets = known.select("customer_id", "product_id").distinct().checkpoint()
    sizes = baskets.groupBy("customer_id").count()
    largest = F.broadcast(sizes.orderBy(F.desc("count"), "customer_id").limit(min_customers - 1).select("customer_id", F.lit(True).alias("large")))
    marked = baskets.join(largest, "customer_id", "left")
    products = marked.groupBy("product_id").agg(F.count("*").alias("buyers"), F.collect_list(F.when(F.col("large"), F.col("customer_id"))).alias("large"))

    others = marked.where(F.col("large").isNull())
    pairs = (
        others.select("customer_id", F.col("product_id").alias("a"))
        .join(others.select("customer_id", F.col("product_id").alias("b")), "customer_id")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count("*").alias("others"))
    )
    counted = (
        pairs.join(products.select(F.col("product_id").alias("a"), F.col("buyers").alias("a_buyers"), F.col("large").alias("a_large")), "a")
        .join(products.select(F.col("product_id").alias("b"), F.col("buyers").alias("b_buyers"), F.col("large").alias("b_large")), "b")
        .withColumn("customers", F.col("others") + F.size(F.array_intersect("a_large", "b_large")))
        .where(F.col("customers") >= min_customers)
        .withColumn("similarity", F.col("customers") / (F.col("a_buyers") + F.col("b_buyers") - F.col("customers")))
    )
    sides = F.array(*[F.struct(F.col(x).alias("product_id"), F.col(y).alias("other_product_id")) for x, y in ("ab", "ba")])
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), F.desc("customers"), "other_product_id")
    ranked = counted.select(F.inline(sides), "customers", "similarity").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("product_id", "rank", "other_product_id", "customers", "similarity")
