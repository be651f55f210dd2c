"""The command-line runner."""

from orderlens.__main__ import find_query, main
from orderlens.plans import orders


def test_query_command_writes_rows(spark, sf_small, scratch):
    out = f"{scratch}/out"
    assert main(["query", "clean_category_sales", sf_small, out]) == 0
    written = spark.read.parquet(out)
    expected = orders.clean_category_sales(spark, sf_small)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0


def test_find_query_by_name():
    assert find_query("encode_orders") is orders.encode_stored_orders
    assert find_query("top_cities") is orders.top_cities
