"""Physical plans: no Python in the hot path, pruned scans, bounded driver work."""

import re

import pytest

from orderlens.plans import metrics, monitor, orders


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        orders.clean_category_sales,
        orders.customer_sales,
        orders.category_totals_per_minute_trigger,
        monitor.quality_report,
        monitor.unmonitored_messages,
        metrics.metrics_scrape_series,
    ],
)
def test_no_python_evaluation(spark, sf_small, fn):
    plan = plan_of(fn(spark, sf_small))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_of(orders.clean_category_sales(spark, sf_small))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan
    plan = plan_of(monitor.monitor_run_summary(spark, sf_small))
    assert "key:binary" not in plan


def test_batch_join_is_an_equi_join_on_buckets(spark, sf_small):
    plan = plan_of(monitor.quality_report(spark, sf_small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_payload_and_event_time_are_read_once(spark, sf_small):
    plan = plan_of(orders.valid_orders(spark, sf_small))
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)
    assert plan.count("from_json") == 1


def test_code_for_each_message_is_small_enough_to_be_compiled(spark, sf_small):
    plan = orders.valid_orders(spark, sf_small)._jdf.queryExecution()
    code = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils.explainString(plan, "codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    assert sizes and max(sizes) < 8000  # Java runs longer methods uncompiled
