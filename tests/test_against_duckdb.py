"""Every static query against its DuckDB statement, on the smallest tables and the odd ones."""

import duckdb
import pytest
from compare import diff, duckdb_rows, register_tables, spark_rows

from orderlens.plans import duckdb_sql, metrics, monitor, orders, store, streams

CASES = {
    "parse_orders": (orders.parse_orders, duckdb_sql.PARSE_ORDERS_SQL),
    "validate_orders": (orders.validate_orders, duckdb_sql.VALIDATE_ORDERS_SQL),
    "valid_orders": (orders.valid_orders, duckdb_sql.VALID_ORDERS_SQL),
    "quarantine_rows": (orders.quarantine_rows, duckdb_sql.QUARANTINE_STORE_SQL),
    "quarantine_reasons": (orders.quarantine_reasons, duckdb_sql.QUARANTINE_REASONS_SQL),
    "malformed_payloads": (orders.malformed_payloads, duckdb_sql.MALFORMED_PAYLOADS_SQL),
    "field_type_mismatches": (orders.field_type_mismatches, duckdb_sql.FIELD_TYPE_MISMATCHES_SQL),
    "clean_orders": (orders.clean_orders, duckdb_sql.CLEAN_ORDERS_SQL),
    "clean_category_sales": (orders.clean_category_sales, duckdb_sql.CLEAN_CATEGORY_SALES_SQL),
    "raw_category_sales": (orders.raw_category_sales, duckdb_sql.RAW_CATEGORY_SALES_SQL),
    "raw_minute_category_sales": (orders.raw_minute_category_sales, duckdb_sql.RAW_MINUTE_CATEGORY_SALES_SQL),
    "clean_minute_category_sales": (orders.clean_minute_category_sales, duckdb_sql.CLEAN_MINUTE_CATEGORY_SALES_SQL),
    "failed_payments": (orders.failed_payments, duckdb_sql.FAILED_PAYMENTS_SQL),
    "failed_payments_by_method": (orders.failed_payments_by_method, duckdb_sql.FAILED_PAYMENTS_BY_METHOD_SQL),
    "failed_payment_rate_by_method": (
        orders.failed_payment_rate_by_method,
        duckdb_sql.FAILED_PAYMENT_RATE_BY_METHOD_SQL,
    ),
    "city_sales": (orders.city_sales, duckdb_sql.CITY_SALES_SQL),
    "top_cities": (orders.top_cities, duckdb_sql.TOP_CITIES_SQL),
    "top_products": (orders.top_products, duckdb_sql.TOP_PRODUCTS_SQL),
    "orders_per_minute": (orders.orders_per_minute, duckdb_sql.ORDERS_PER_MINUTE_SQL),
    "customer_sales": (orders.customer_sales, duckdb_sql.CUSTOMER_SALES_SQL),
    "sales_reconciliation": (orders.sales_reconciliation, duckdb_sql.SALES_RECONCILIATION_SQL),
    "repeated_event_ids": (orders.repeated_event_ids, duckdb_sql.REPEATED_EVENT_IDS_SQL),
    "order_id_conflicts": (orders.order_id_conflicts, duckdb_sql.ORDER_ID_CONFLICTS_SQL),
    "late_arrival_profile": (orders.late_arrival_profile, duckdb_sql.LATE_ARRIVAL_PROFILE_SQL),
    "late_event_audit": (orders.late_event_audit, duckdb_sql.LATE_EVENT_AUDIT_SQL),
    "dedup_state_growth": (orders.dedup_state_growth, duckdb_sql.DEDUP_STATE_GROWTH_SQL),
    "category_totals_per_minute_trigger": (
        orders.category_totals_per_minute_trigger,
        duckdb_sql.CATEGORY_TOTALS_PER_MINUTE_TRIGGER_SQL,
    ),
    "quarantine_rate_by_minute": (orders.quarantine_rate_by_minute, duckdb_sql.QUARANTINE_RATE_BY_MINUTE_SQL),
    "quarantine_rule_counts": (orders.quarantine_rule_counts, duckdb_sql.QUARANTINE_RULE_COUNTS_SQL),
    "city_state_mismatches": (orders.city_state_mismatches, duckdb_sql.CITY_STATE_MISMATCHES_SQL),
    "monitor_flags": (monitor.monitor_flags, duckdb_sql.MONITOR_FLAGS_SQL),
    "quality_report": (monitor.quality_report, duckdb_sql.QUALITY_MONITOR_JOB_SQL),
    "batch_volume_counts": (monitor.batch_volume_counts, duckdb_sql.BATCH_VOLUME_COUNTS_SQL),
    "batch_duplicate_count": (monitor.batch_duplicate_count, duckdb_sql.BATCH_DUPLICATE_COUNT_SQL),
    "batch_violation_counts": (monitor.batch_violation_counts, duckdb_sql.BATCH_VIOLATION_COUNTS_SQL),
    "quality_report_backfill": (monitor.quality_report_backfill, duckdb_sql.QUALITY_REPORT_BACKFILL_SQL),
    "unmonitored_messages": (monitor.unmonitored_messages, duckdb_sql.UNMONITORED_MESSAGES_SQL),
    "monitor_run_summary": (monitor.monitor_run_summary, duckdb_sql.MONITOR_RUN_SUMMARY_SQL),
    "metrics_retry_resolution": (metrics.metrics_retry_resolution, duckdb_sql.METRICS_RETRY_RESOLUTION_SQL),
    "metrics_snapshot_latest": (metrics.metrics_snapshot_latest, duckdb_sql.METRICS_SNAPSHOT_LATEST_SQL),
    "metrics_exporter_gauges": (metrics.metrics_exporter_gauges, duckdb_sql.METRICS_EXPORTER_GAUGES_SQL),
    "metrics_history_series": (metrics.metrics_history_series, duckdb_sql.METRICS_HISTORY_SERIES_SQL),
    "bad_data_percent": (metrics.bad_data_percent, duckdb_sql.BAD_DATA_PERCENT_SQL),
    "metrics_daily_totals": (metrics.metrics_daily_totals, duckdb_sql.METRICS_DAILY_TOTALS_SQL),
    "metrics_scrape_series": (metrics.metrics_scrape_series, duckdb_sql.METRICS_SCRAPE_SERIES_SQL),
    "stored_clean_repair": (store.stored_clean_repair, duckdb_sql.STORED_CLEAN_REPAIR_SQL),
    "clean_store_append": (store.clean_store_append, duckdb_sql.CLEAN_STORE_APPEND_SQL),
    "lifetime_category_sales": (store.lifetime_category_sales, duckdb_sql.LIFETIME_CATEGORY_SALES_SQL),
    "clean_store_partitioned": (store.clean_store_partitioned, duckdb_sql.CLEAN_STORE_PARTITIONED_SQL),
    "clean_store_compaction": (store.clean_store_compaction, duckdb_sql.CLEAN_STORE_PARTITIONED_SQL),
    "dropped_order_recovery": (store.dropped_order_recovery, duckdb_sql.DROPPED_ORDER_RECOVERY_SQL),
    "daily_sales_mart": (store.daily_sales_mart, duckdb_sql.DAILY_SALES_MART_SQL),
    "customer_erasure": (store.customer_erasure, duckdb_sql.CUSTOMER_ERASURE_SQL),
    "products_ordered_together": (store.products_ordered_together, duckdb_sql.PRODUCTS_ORDERED_TOGETHER_SQL),
    "scheduled_order_load": (store.scheduled_order_load, duckdb_sql.SCHEDULED_ORDER_LOAD_SQL),
    "quality_alerts": (metrics.quality_alerts, duckdb_sql.QUALITY_ALERTS_SQL),
    "replay_topic": (streams.replay_topic, duckdb_sql.REPLAY_TOPIC_SQL),
    "tail_topic": (streams.tail_topic, duckdb_sql.TAIL_TOPIC_SQL),
    "raw_payload_echo": (streams.raw_payload_echo, duckdb_sql.RAW_PAYLOAD_ECHO_SQL),
    "quarantine_store": (streams.quarantine_store, duckdb_sql.QUARANTINE_STORE_SQL),
    "monitor_history_restart": (streams.monitor_history_restart, duckdb_sql.MONITOR_HISTORY_RESTART_SQL),
    "quality_monitor_job": (streams.quality_monitor_job, duckdb_sql.QUALITY_MONITOR_JOB_SQL),
}


@pytest.fixture(scope="module")
def connections(sf_small, odd_dir):
    out = {}
    for name, path in (("small", sf_small), ("odd", odd_dir)):
        con = duckdb.connect()
        register_tables(con, path)
        out[name] = (con, path)
    return out


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_duckdb(spark, connections, tables, name):
    con, path = connections[tables]
    fn, sql = CASES[name]
    got = spark_rows(fn(spark, path))
    want = duckdb_rows(con, sql)
    assert got == want, diff(got, want)
