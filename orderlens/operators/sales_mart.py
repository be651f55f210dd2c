"""The daily sales table for reports: each order once, by day, category and city.

Producers spell names in different ways. Spark has no Unicode normalization, so names are
normalized in Python, but each distinct spelling only once, and only after the orders
have been summed by spelling.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import cents, money, oversized
from orderlens.functions.timebuckets import day_of
from orderlens.operators.dedup import first_arrival

PAID = "SUCCESS"
MART_SCHEMA = "day date, category string, city string, orders bigint, paid_orders bigint, paid_sales double, unpaid_sales double"


def one_row_per_order(clean: DataFrame) -> DataFrame:
    """Of the rows that share an order_id the paid one, then the earliest, then the smallest event_id."""
    ranked = clean.withColumn("unpaid", F.col("payment_status") != PAID)
    columns = ["order_id", "unpaid", "event_time", "product_category", "shipping_city", "total_amount"]
    return first_arrival(ranked, "order_id", ("unpaid", "event_time", "event_id"), columns)


def daily_sales(clean: DataFrame) -> DataFrame:
    """Orders and sales per UTC day of event time, category and city, paid apart from unpaid.

    Names lose white space at either end and differences in case and in Unicode composition.
    Amounts follow the money rule: exact to the cent, NaN and infinite ones left out.
    """

    @F.pandas_udf("string")
    def tidy(names: pd.Series) -> pd.Series:
        import unicodedata

        return names.map(lambda name: unicodedata.normalize("NFC", name.strip()).lower(), na_action="ignore")

    unpaid = F.col("unpaid")
    sums = {
        f"{name}_{kind}": F.sum(F.when(condition, amount("total_amount")))
        for name, condition in (("paid", ~unpaid), ("unpaid", unpaid))
        for kind, amount in (("cents", cents), ("large", oversized))
    }
    spelled = one_row_per_order(clean).groupBy(day_of("event_time").alias("day"), "product_category", "shipping_city").agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(~unpaid).alias("paid_orders"), *[total.alias(name) for name, total in sums.items()]
    )
    for raw, name in (("product_category", "category"), ("shipping_city", "city")):
        names = spelled.select(F.col(raw).alias("_raw")).distinct().withColumn(name, tidy("_raw"))
        spelled = spelled.join(names, F.col(raw).eqNullSafe(F.col("_raw")), "left").drop("_raw", raw)
    return spelled.groupBy("day", "category", "city").agg(
        F.sum("orders").alias("orders"),
        F.sum("paid_orders").alias("paid_orders"),
        money(F.sum("paid_cents"), F.sum("paid_large")).alias("paid_sales"),
        money(F.sum("unpaid_cents"), F.sum("unpaid_large")).alias("unpaid_sales"),
    )


def write_days(mart: DataFrame, path: str) -> None:
    """Write the days that ``mart`` holds; a day that is written again is replaced, others stay."""
    mart.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
