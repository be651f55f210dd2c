"""The same results written as DuckDB SQL, as an independent check of the Spark plans.

Each statement reads the tables as views under their own names
(``order_messages``, ``batch_offsets``, ``stored_clean_orders``,
``monitor_metrics``). They restate the rules from scratch (JSON reading, event
time, validation, first-arrival dedup, the money rule) rather than mirroring
the Spark code, and the tests compare both engines' rows.
"""

# Accepted event-time text; see orderlens.functions.timeparse.
_TS = r"^\s*(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))?(Z|[+-]\d{2}:\d{2})?\s*$"

_STRING_FIELDS = [
    "event_id", "event_type", "order_id", "customer_id", "product_id", "product_category",
    "payment_method", "payment_status", "shipping_city", "shipping_state", "event_timestamp",
]


def _string_field(name: str) -> str:
    return (
        f"CASE WHEN ok THEN CASE json_type(t, '$.{name}') WHEN 'VARCHAR' THEN json_extract_string(t, '$.{name}') "
        f"WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$.{name}') AS VARCHAR) END END AS {name}"
    )


def _double_field(name: str) -> str:
    return (
        f"CASE WHEN ok THEN CASE WHEN json_type(t, '$.{name}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST(CAST(json_extract(t, '$.{name}') AS VARCHAR) AS DOUBLE) "
        f"WHEN json_type(t, '$.{name}') = 'VARCHAR' AND json_extract_string(t, '$.{name}') IN ('NaN', 'Infinity', '-Infinity') "
        f"THEN CAST(json_extract_string(t, '$.{name}') AS DOUBLE) END END AS {name}"
    )


_QUANTITY = (
    "CASE WHEN ok AND json_type(t, '$.quantity') IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(CAST(json_extract(t, '$.quantity') AS VARCHAR) AS INTEGER) END AS quantity"
)

_EVENT_TIME = (
    f"CASE WHEN regexp_matches(event_timestamp, '{_TS}') THEN TRY_CAST("
    f"regexp_extract(event_timestamp, '{_TS}', 1) || 'T' || "
    f"COALESCE(NULLIF(regexp_extract(event_timestamp, '{_TS}', 2), ''), '00:00:00') || "
    f"COALESCE(NULLIF(regexp_extract(event_timestamp, '{_TS}', 3), ''), 'Z') AS TIMESTAMPTZ) END"
)

_FIELDS = (
    "event_id, event_type, order_id, customer_id, product_id, product_category, quantity, unit_price, "
    "total_amount, payment_method, payment_status, shipping_city, shipping_state, event_timestamp"
)
_CLEAN = _FIELDS + ", event_time"

_REQUIRED = [
    "event_id", "order_id", "customer_id", "product_id", "product_category", "quantity", "unit_price",
    "total_amount", "payment_method", "payment_status", "shipping_city", "shipping_state", "event_time",
]
_ANY_MISSING = " OR ".join(f"{c} IS NULL" for c in _REQUIRED)
_BAD = (
    f"({_ANY_MISSING} OR quantity <= 0 OR unit_price <= 0 OR total_amount <= 0 "
    "OR payment_status NOT IN ('SUCCESS', 'FAILED'))"
)


def _utc(sql: str, columns: list[str]) -> str:
    """Return the named timestamp columns as naive UTC times (as Spark collects them in UTC)."""
    swaps = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({swaps}) FROM ({sql})"


def _money(expr: str) -> str:
    exact = f"CAST(round(sum(TRY_CAST({expr} AS DECIMAL(20,2))), 2) AS DOUBLE)"
    large = f"sum({expr}) FILTER (WHERE isfinite({expr}) AND TRY_CAST({expr} AS DECIMAL(20,2)) IS NULL)"
    return f"CASE WHEN {large} IS NULL THEN {exact} ELSE COALESCE({exact}, 0) + {large} END"


def _pct(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN CAST(floor((20000 * {part} + {whole}) / (2 * {whole})) AS DOUBLE) / 100 END"


def _minute(ts: str) -> str:
    return f"to_timestamp(floor(epoch({ts}) / 60) * 60)"


_PARSED_CTE = (
    "WITH msg AS (SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\", decode(value) AS t "
    "FROM order_messages), "
    "obj AS (SELECT *, CASE WHEN COALESCE(json_valid(t), FALSE) THEN json_type(t) = 'OBJECT' ELSE FALSE END AS ok "
    "FROM msg), "
    "typed AS (SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\", t, ok, "
    + ", ".join(
        [_string_field(n) for n in _STRING_FIELDS[:6]]
        + [_QUANTITY, _double_field("unit_price"), _double_field("total_amount")]
        + [_string_field(n) for n in _STRING_FIELDS[6:]]
    )
    + " FROM obj), "
    f"parsed AS (SELECT *, {_EVENT_TIME} AS event_time FROM typed), "
    f"validated AS (SELECT *, COALESCE({_BAD}, FALSE) AS is_bad_record FROM parsed), "
    "valid AS (SELECT * FROM validated WHERE NOT is_bad_record), "
    "clean AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id "
    "ORDER BY \"timestamp\", \"partition\", \"offset\", topic) AS rn FROM valid) WHERE rn = 1) "
)

_BATCHED_CTE = (
    ", batched AS (SELECT b.run_id, b.batch_id, b.trigger_time, p.* FROM parsed p JOIN batch_offsets b "
    "ON p.\"partition\" = b.\"partition\" AND p.\"offset\" >= b.start_offset AND p.\"offset\" < b.end_offset), "
    "flagged AS (SELECT *, "
    f"CASE WHEN {_ANY_MISSING} THEN 1 ELSE 0 END AS is_bad_record, "
    "CASE WHEN total_amount <= 0 THEN 1 ELSE 0 END AS is_invalid_total_amount, "
    "CASE WHEN quantity <= 0 THEN 1 ELSE 0 END AS is_invalid_quantity, "
    "CASE WHEN payment_status NOT IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END AS is_invalid_payment_status, "
    "CASE WHEN epoch_us(event_time) < epoch_us(trigger_time) - 120000000 THEN 1 ELSE 0 END AS is_late_event "
    "FROM batched) "
)

_NINE = (
    "count(*) AS raw_record_count, count(DISTINCT event_id) AS unique_event_id_count, "
    "count(DISTINCT order_id) AS unique_order_id_count, count(*) - count(DISTINCT event_id) AS duplicate_events_count, "
    "CAST(sum(is_bad_record) AS BIGINT) AS bad_record_count, "
    "CAST(sum(is_invalid_total_amount) AS BIGINT) AS invalid_total_amount_count, "
    "CAST(sum(is_invalid_quantity) AS BIGINT) AS invalid_quantity_count, "
    "CAST(sum(is_invalid_payment_status) AS BIGINT) AS invalid_payment_status_count, "
    "CAST(sum(is_late_event) AS BIGINT) AS late_event_count"
)

_METRICS = [
    "raw_record_count", "unique_event_id_count", "unique_order_id_count", "duplicate_events_count",
    "bad_record_count", "invalid_total_amount_count", "invalid_quantity_count", "invalid_payment_status_count",
    "late_event_count",
]


def _latest(col: str, stamp: str = "written_at") -> str:
    return f"max({col}) FILTER (WHERE {stamp} = mw) AS {col}"


_RESOLVED_CTE = (
    "WITH m AS (SELECT *, max(written_at) OVER (PARTITION BY run_id, batch_id) AS mw FROM monitor_metrics), "
    "resolved AS (SELECT run_id, batch_id, max(written_at) AS written_at, "
    + ", ".join(_latest(c) for c in _METRICS)
    + " FROM m GROUP BY run_id, batch_id) "
)

PARSE_ORDERS_SQL = _PARSED_CTE + f"SELECT topic, \"partition\", \"offset\", {_CLEAN} FROM parsed"
VALIDATE_ORDERS_SQL = _PARSED_CTE + "SELECT topic, \"partition\", \"offset\", is_bad_record FROM validated"
VALID_ORDERS_SQL = _PARSED_CTE + f"SELECT {_CLEAN} FROM valid"
QUARANTINE_STORE_SQL = _PARSED_CTE + f"SELECT {_CLEAN}, is_bad_record FROM validated WHERE is_bad_record"
CLEAN_ORDERS_SQL = _PARSED_CTE + f"SELECT {_CLEAN} FROM clean"
FAILED_PAYMENTS_SQL = _PARSED_CTE + f"SELECT {_CLEAN} FROM clean WHERE payment_status = 'FAILED'"
CLEAN_CATEGORY_SALES_SQL = (
    _PARSED_CTE + f"SELECT product_category, {_money('total_amount')} AS total_sales FROM clean GROUP BY 1"
)
RAW_CATEGORY_SALES_SQL = (
    _PARSED_CTE + f"SELECT product_category, {_money('total_amount')} AS total_sales FROM parsed GROUP BY 1"
)
CITY_SALES_SQL = _PARSED_CTE + f"SELECT shipping_city, {_money('total_amount')} AS city_sales FROM clean GROUP BY 1"
FAILED_PAYMENTS_BY_METHOD_SQL = (
    _PARSED_CTE + "SELECT payment_method, count(*) AS count FROM clean WHERE payment_status = 'FAILED' GROUP BY 1"
)
FAILED_PAYMENT_RATE_BY_METHOD_SQL = (
    _PARSED_CTE
    + "SELECT payment_method, events, failed, "
    + _pct("failed", "events")
    + " AS failed_pct FROM (SELECT payment_method, count(*) AS events, "
    "count(*) FILTER (WHERE payment_status = 'FAILED') AS failed FROM clean GROUP BY 1)"
)
TOP_CITIES_SQL = (
    _PARSED_CTE
    + "SELECT CAST(row_number() OVER (ORDER BY city_sales DESC NULLS LAST, shipping_city ASC) AS INTEGER) AS rank, "
    f"shipping_city, city_sales FROM (SELECT shipping_city, {_money('total_amount')} AS city_sales FROM clean GROUP BY 1) "
    "QUALIFY rank <= 5"
)
TOP_PRODUCTS_SQL = (
    _PARSED_CTE
    + "SELECT CAST(row_number() OVER (ORDER BY total_sales DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank, "
    f"product_id, total_sales FROM (SELECT product_id, {_money('total_amount')} AS total_sales FROM clean GROUP BY 1) "
    "QUALIFY rank <= 10"
)
ORDERS_PER_MINUTE_SQL = (
    _PARSED_CTE
    + f"SELECT {_minute('event_time')} AS window_start, {_minute('event_time')} + INTERVAL 1 MINUTE AS window_end, "
    "count(*) AS orders_count FROM clean GROUP BY 1, 2"
)
CLEAN_MINUTE_CATEGORY_SALES_SQL = (
    _PARSED_CTE
    + f"SELECT {_minute('event_time')} AS window_start, {_minute('event_time')} + INTERVAL 1 MINUTE AS window_end, "
    f"product_category, {_money('total_amount')} AS total_sales FROM clean GROUP BY 1, 2, 3"
)
RAW_MINUTE_CATEGORY_SALES_SQL = (
    _PARSED_CTE
    + f"SELECT {_minute('event_time')} AS window_start, {_minute('event_time')} + INTERVAL 1 MINUTE AS window_end, "
    f"product_category, {_money('total_amount')} AS total_sales FROM parsed WHERE event_time IS NOT NULL GROUP BY 1, 2, 3"
)
CUSTOMER_SALES_SQL = (
    _PARSED_CTE
    + f"SELECT customer_id, count(*) AS events, count(DISTINCT order_id) AS orders, {_money('total_amount')} AS total_sales "
    "FROM clean GROUP BY 1"
)
SALES_RECONCILIATION_SQL = (
    _PARSED_CTE
    + ", c AS (SELECT product_category, "
    + _money("total_amount")
    + " AS clean_sales FROM clean GROUP BY 1) "
    "SELECT v.product_category, "
    + _money("total_amount")
    + " AS raw_sales, "
    + _money("CASE WHEN NOT is_bad_record THEN total_amount END")
    + " AS valid_sales, "
    + _money("CASE WHEN is_bad_record THEN total_amount END")
    + " AS quarantined_sales, any_value(c.clean_sales) AS clean_sales "
    "FROM validated v LEFT JOIN c ON v.product_category IS NOT DISTINCT FROM c.product_category GROUP BY 1"
)
REPEATED_EVENT_IDS_SQL = (
    _PARSED_CTE
    + "SELECT event_id, count(*) AS messages, count(DISTINCT value) AS payloads, min(\"timestamp\") AS first_seen, "
    "max(\"timestamp\") AS last_seen FROM parsed WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"
)
ORDER_ID_CONFLICTS_SQL = (
    _PARSED_CTE
    + "SELECT order_id, count(DISTINCT event_id) AS event_ids, min(event_time) AS first_event_time, "
    "max(event_time) AS last_event_time FROM valid GROUP BY 1 HAVING count(DISTINCT event_id) >= 2"
)
LATE_ARRIVAL_PROFILE_SQL = (
    _PARSED_CTE
    + "SELECT CAST(floor((epoch_us(\"timestamp\") - epoch_us(event_time)) / 60000000) AS BIGINT) AS delay_minutes, "
    "count(*) AS messages FROM parsed WHERE event_time IS NOT NULL GROUP BY 1"
)
QUARANTINE_RATE_BY_MINUTE_SQL = (
    _PARSED_CTE
    + "SELECT minute_start, messages, quarantined, "
    + _pct("quarantined", "messages")
    + " AS quarantined_pct FROM (SELECT "
    + _minute('"timestamp"')
    + " AS minute_start, count(*) AS messages, count(*) FILTER (WHERE is_bad_record) AS quarantined "
    "FROM validated GROUP BY 1)"
)
MALFORMED_PAYLOADS_SQL = (
    _PARSED_CTE
    + "SELECT topic, \"partition\", \"offset\", t AS payload, CASE WHEN value IS NULL THEN 'null' "
    "WHEN octet_length(value) = 0 THEN 'empty' ELSE 'malformed' END AS problem FROM parsed WHERE NOT ok"
)
QUARANTINE_REASONS_SQL = (
    _PARSED_CTE
    + "SELECT topic, \"partition\", \"offset\", t AS payload, list_filter(["
    + ", ".join(f"CASE WHEN {c} IS NULL THEN 'missing_{c}' END" for c in _REQUIRED)
    + ", CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END"
    ", CASE WHEN unit_price <= 0 THEN 'unit_price_not_positive' END"
    ", CASE WHEN total_amount <= 0 THEN 'total_amount_not_positive' END"
    ", CASE WHEN payment_status NOT IN ('SUCCESS', 'FAILED') THEN 'payment_status_not_allowed' END"
    "], lambda x: x IS NOT NULL) AS failed_rules FROM validated WHERE is_bad_record"
)
MONITOR_FLAGS_SQL = (
    _PARSED_CTE
    + _BATCHED_CTE
    + "SELECT run_id, batch_id, \"partition\", \"offset\", is_bad_record, is_invalid_total_amount, "
    "is_invalid_quantity, is_invalid_payment_status, is_late_event FROM flagged"
)
QUALITY_MONITOR_JOB_SQL = _PARSED_CTE + _BATCHED_CTE + f"SELECT run_id, batch_id, {_NINE} FROM flagged GROUP BY 1, 2"
BATCH_VOLUME_COUNTS_SQL = (
    _PARSED_CTE
    + _BATCHED_CTE
    + "SELECT run_id, batch_id, count(*) AS raw_record_count, count(DISTINCT event_id) AS unique_event_id_count, "
    "count(DISTINCT order_id) AS unique_order_id_count FROM flagged GROUP BY 1, 2"
)
BATCH_DUPLICATE_COUNT_SQL = (
    _PARSED_CTE
    + _BATCHED_CTE
    + "SELECT run_id, batch_id, count(*) - count(DISTINCT event_id) AS duplicate_events_count FROM flagged GROUP BY 1, 2"
)
BATCH_VIOLATION_COUNTS_SQL = (
    _PARSED_CTE
    + _BATCHED_CTE
    + "SELECT run_id, batch_id, CAST(sum(is_bad_record) AS BIGINT) AS bad_record_count, "
    "CAST(sum(is_invalid_total_amount) AS BIGINT) AS invalid_total_amount_count, "
    "CAST(sum(is_invalid_quantity) AS BIGINT) AS invalid_quantity_count, "
    "CAST(sum(is_invalid_payment_status) AS BIGINT) AS invalid_payment_status_count, "
    "CAST(sum(is_late_event) AS BIGINT) AS late_event_count FROM flagged GROUP BY 1, 2"
)
QUALITY_REPORT_BACKFILL_SQL = (
    _PARSED_CTE
    + ", flagged AS (SELECT *, to_timestamp(floor(epoch(\"timestamp\") / 3600) * 3600) AS hour_start, "
    f"CASE WHEN {_ANY_MISSING} THEN 1 ELSE 0 END AS is_bad_record, "
    "CASE WHEN total_amount <= 0 THEN 1 ELSE 0 END AS is_invalid_total_amount, "
    "CASE WHEN quantity <= 0 THEN 1 ELSE 0 END AS is_invalid_quantity, "
    "CASE WHEN payment_status NOT IN ('SUCCESS', 'FAILED') THEN 1 ELSE 0 END AS is_invalid_payment_status, "
    "CASE WHEN epoch_us(event_time) < epoch_us(\"timestamp\") - 120000000 THEN 1 ELSE 0 END AS is_late_event "
    "FROM parsed) "
    f"SELECT hour_start, {_NINE} FROM flagged GROUP BY 1"
)
UNMONITORED_MESSAGES_SQL = (
    "SELECT topic, \"partition\", \"offset\", \"timestamp\" FROM order_messages m WHERE NOT EXISTS ("
    "SELECT 1 FROM batch_offsets b WHERE b.\"partition\" = m.\"partition\" AND m.\"offset\" >= b.start_offset "
    "AND m.\"offset\" < b.end_offset)"
)
MONITOR_RUN_SUMMARY_SQL = (
    "SELECT run_id, count(DISTINCT batch_id) AS batches, min(trigger_time) AS first_trigger, "
    "max(trigger_time) AS last_trigger, sum(end_offset - start_offset) AS messages FROM batch_offsets GROUP BY 1"
)
METRICS_RETRY_RESOLUTION_SQL = _RESOLVED_CTE + "SELECT * FROM resolved"
BAD_DATA_PERCENT_SQL = (
    _RESOLVED_CTE + "SELECT run_id, batch_id, " + _pct("bad_record_count", "raw_record_count") + " AS bad_data_pct "
    "FROM resolved"
)
METRICS_DAILY_TOTALS_SQL = (
    _RESOLVED_CTE
    + "SELECT DATE '1970-01-01' + CAST(floor(epoch(written_at) / 86400) AS INTEGER) AS day, count(*) AS batches, "
    + ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in _METRICS)
    + " FROM resolved GROUP BY 1"
)
METRICS_SNAPSHOT_LATEST_SQL = (
    "WITH m AS (SELECT *, max(written_at) OVER () AS mw FROM monitor_metrics) "
    "SELECT max(run_id) FILTER (WHERE written_at = mw) AS run_id, max(batch_id) FILTER (WHERE written_at = mw) AS batch_id, "
    "max(written_at) AS written_at, "
    + ", ".join(_latest(c) for c in _METRICS)
    + " FROM m HAVING count(*) > 0"
)
METRICS_EXPORTER_GAUGES_SQL = (
    "WITH m AS (SELECT *, max(written_at) OVER () AS mw FROM monitor_metrics), s AS (SELECT "
    + ", ".join(_latest(c) for c in _METRICS)
    + " FROM m) "
    + " UNION ALL ".join(f"SELECT '{c}' AS metric, CAST(COALESCE({c}, 0) AS BIGINT) AS value FROM s" for c in _METRICS)
)
METRICS_HISTORY_SERIES_SQL = (
    _RESOLVED_CTE
    + " UNION ALL ".join(
        f"SELECT run_id, batch_id, written_at, '{c}' AS metric, {c} AS value FROM resolved" for c in _METRICS
    )
)
METRICS_SCRAPE_SERIES_SQL = (
    "WITH m AS (SELECT *, max(written_at) OVER (PARTITION BY written_at) AS mw FROM monitor_metrics), "
    "w AS (SELECT written_at, "
    + ", ".join(_latest(c) for c in _METRICS)
    + " FROM m GROUP BY written_at), "
    "b AS (SELECT CAST(ceil(epoch_us(min(written_at)) / 5000000) AS BIGINT) AS lo, "
    "CAST(floor(epoch_us(max(written_at)) / 5000000) AS BIGINT) AS hi FROM monitor_metrics), "
    "g AS (SELECT make_timestamptz(i * 5000000) AS scrape_time FROM b, range(lo, hi + 1) r(i)) "
    "SELECT g.scrape_time, "
    + ", ".join(f"CAST(COALESCE(w.{c}, 0) AS BIGINT) AS {c}" for c in _METRICS)
    + " FROM g ASOF JOIN w ON g.scrape_time >= w.written_at"
)
STORED_CLEAN_REPAIR_SQL = (
    f"SELECT {_CLEAN} FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_time, order_id, "
    "quantity, CASE WHEN isnan(total_amount) THEN 1 ELSE 0 END, total_amount, event_type, customer_id, product_id, "
    "product_category, unit_price, payment_method, payment_status, shipping_city, shipping_state, event_timestamp) AS rn "
    "FROM stored_clean_orders) WHERE rn = 1"
)
CLEAN_STORE_APPEND_SQL = (
    _PARSED_CTE
    + f"SELECT {_CLEAN} FROM clean WHERE event_id NOT IN (SELECT event_id FROM stored_clean_orders "
    "WHERE event_id IS NOT NULL)"
)
LIFETIME_CATEGORY_SALES_SQL = (
    _PARSED_CTE
    + f", repaired AS ({STORED_CLEAN_REPAIR_SQL}), appended AS ("
    f"SELECT {_CLEAN} FROM clean WHERE event_id NOT IN (SELECT event_id FROM stored_clean_orders WHERE event_id IS NOT NULL)) "
    f"SELECT product_category, {_money('total_amount')} AS total_sales FROM "
    f"(SELECT {_CLEAN} FROM repaired UNION ALL SELECT {_CLEAN} FROM appended) GROUP BY 1"
)
CLEAN_STORE_PARTITIONED_SQL = (
    _PARSED_CTE
    + f"SELECT {_CLEAN}, DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS event_date FROM clean"
)
DAILY_SALES_MART_SQL = (
    _PARSED_CTE
    + f", repaired AS ({STORED_CLEAN_REPAIR_SQL}), appended AS ("
    f"SELECT {_CLEAN} FROM clean WHERE event_id NOT IN (SELECT event_id FROM stored_clean_orders WHERE event_id IS NOT NULL)), "
    "one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id "
    "ORDER BY payment_status <> 'SUCCESS', event_time, event_id) AS place "
    f"FROM (SELECT {_CLEAN} FROM repaired UNION ALL SELECT {_CLEAN} FROM appended)) WHERE place = 1), "
    "named AS (SELECT DATE '1970-01-01' + CAST(floor(epoch(event_time) / 86400) AS INTEGER) AS day, "
    + ", ".join(rf"lower(nfc_normalize(regexp_replace({c}, '^[\s\x{{A0}}]+|[\s\x{{A0}}]+$', '', 'g'))) AS {n}" for c, n in (("product_category", "category"), ("shipping_city", "city")))
    + ", CASE WHEN payment_status = 'SUCCESS' THEN total_amount END AS paid, "
    "CASE WHEN payment_status <> 'SUCCESS' THEN total_amount END AS unpaid, payment_status FROM one) "
    "SELECT day, category, city, count(*) AS orders, count(*) FILTER (WHERE payment_status = 'SUCCESS') AS paid_orders, "
    f"{_money('paid')} AS paid_sales, {_money('unpaid')} AS unpaid_sales FROM named GROUP BY ALL"
)
DROPPED_ORDER_RECOVERY_SQL = (
    _PARSED_CTE
    + ", judged AS (SELECT *, COALESCE(epoch_us(event_time) <= max(epoch_us(event_time)) OVER (ORDER BY \"timestamp\", \"partition\", \"offset\" "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 120000000, FALSE) AS late FROM valid), "
    "kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY \"timestamp\", \"partition\", \"offset\") AS place "
    "FROM judged WHERE NOT late AND event_id NOT IN (SELECT event_id FROM stored_clean_orders)) WHERE place = 1), "
    f"missing AS (SELECT {_CLEAN} FROM judged EXCEPT (SELECT {_CLEAN} FROM kept UNION ALL SELECT {_CLEAN} FROM stored_clean_orders)), "
    f"orders AS (SELECT {_CLEAN}, bool_and(late) AS late FROM judged GROUP BY {_CLEAN}) "
    f"SELECT {', '.join('o.' + c.strip() for c in _CLEAN.split(','))}, CASE WHEN o.late THEN 'late' ELSE 'reused_id' END AS reason FROM orders o "
    f"SEMI JOIN missing m ON {' AND '.join(f'o.{c.strip()} IS NOT DISTINCT FROM m.{c.strip()}' for c in _CLEAN.split(','))}"
)
_ALERT_METRICS = [m for m in _METRICS if m.endswith("_count") and not m.startswith(("raw", "unique"))]
QUALITY_ALERTS_SQL = (
    _RESOLVED_CTE
    + ", long AS ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS metric, run_id, batch_id, written_at, raw_record_count AS raw, {m} AS value FROM resolved WHERE raw_record_count > 0 AND {m} >= 0"
        for m in _ALERT_METRICS
    )
    + "), expected AS (SELECT *, raw * sum(value) OVER past / sum(raw) OVER past AS e FROM long WINDOW past AS (PARTITION BY metric "
    "ORDER BY epoch_us(written_at) RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)), "
    "judged AS (SELECT *, COALESCE(value > e + 3 * sqrt(e), FALSE) AS high FROM expected), "
    "runs AS (SELECT *, count(*) FILTER (WHERE NOT high) OVER (PARTITION BY metric ORDER BY written_at, run_id, batch_id) AS run FROM judged) "
    "SELECT metric, arg_min(run_id, (written_at, run_id, batch_id)) AS run_id, arg_min(batch_id, (written_at, run_id, batch_id)) AS batch_id, "
    f"min(written_at) AS started_at, max(written_at) AS ended_at, count(*) AS batches, max({_pct('value', 'raw')}) AS peak_pct "
    "FROM runs WHERE high GROUP BY metric, run"
)
DEDUP_STATE_GROWTH_SQL = (
    _PARSED_CTE
    + ", f AS (SELECT event_id, min(\"timestamp\") AS fs FROM valid GROUP BY 1), "
    "h AS (SELECT CAST(floor(epoch(min(\"timestamp\")) / 3600) AS BIGINT) AS lo, "
    "CAST(floor(epoch(max(\"timestamp\")) / 3600) AS BIGINT) AS hi FROM valid), "
    "hours AS (SELECT i FROM h, range(lo, hi + 1) r(i)) "
    "SELECT to_timestamp((i + 1) * 3600) AS hour_end, "
    "(SELECT count(*) FROM f WHERE epoch(f.fs) < (i + 1) * 3600) AS ids_seen FROM hours"
)
LATE_EVENT_AUDIT_SQL = (
    _PARSED_CTE
    + ", o AS (SELECT *, " + _minute('"timestamp"') + " AS minute_start, "
    "max(epoch_us(event_time)) OVER (ORDER BY \"timestamp\", \"partition\", \"offset\", topic "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM valid), "
    "mm AS (SELECT minute_start, max(epoch_us(event_time)) AS mx FROM o GROUP BY 1) "
    "SELECT o.minute_start, count(*) AS valid_messages, "
    "count(*) FILTER (WHERE epoch_us(event_time) <= prior - 120000000) AS late_messages, "
    "make_timestamptz(any_value((SELECT max(mx) FROM mm WHERE mm.minute_start <= o.minute_start)) - 120000000) AS watermark "
    "FROM o GROUP BY 1"
)
CATEGORY_TOTALS_PER_MINUTE_TRIGGER_SQL = (
    _PARSED_CTE
    + ", s AS (SELECT CAST(floor(epoch_us(\"timestamp\") / 60000000) AS BIGINT) AS slot, product_category, "
    "sum(TRY_CAST(total_amount AS DECIMAL(20,2))) AS amt, count(TRY_CAST(total_amount AS DECIMAL(20,2))) AS n "
    "FROM parsed GROUP BY 1, 2), "
    "cats AS (SELECT product_category, min(slot) AS first_slot FROM s GROUP BY 1), "
    "last AS (SELECT max(slot) AS ls FROM s), "
    "grid AS (SELECT c.product_category, r.i AS slot FROM cats c, last, range(c.first_slot, last.ls + 1) r(i)) "
    "SELECT make_timestamptz((g.slot + 1) * 60000000) AS trigger_end, g.product_category, "
    "CASE WHEN sum(COALESCE(s.n, 0)) OVER w > 0 THEN CAST(round(sum(s.amt) OVER w, 2) AS DOUBLE) END AS total_sales "
    "FROM grid g LEFT JOIN s ON g.slot = s.slot AND g.product_category IS NOT DISTINCT FROM s.product_category "
    "WINDOW w AS (PARTITION BY g.product_category ORDER BY g.slot ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
QUARANTINE_RULE_COUNTS_SQL = (
    "SELECT day, rule, count(*) AS messages FROM ("
    + QUARANTINE_REASONS_SQL.replace(
        "SELECT topic, \"partition\", \"offset\", t AS payload, list_filter(",
        "SELECT DATE '1970-01-01' + CAST(floor(epoch(\"timestamp\") / 86400) AS INTEGER) AS day, unnest(list_filter(",
    ).replace("lambda x: x IS NOT NULL) AS failed_rules", "lambda x: x IS NOT NULL)) AS rule")
    + ") GROUP BY 1, 2"
)

_ALL_FIELDS = [
    "event_id", "event_type", "order_id", "customer_id", "product_id", "product_category", "quantity",
    "unit_price", "total_amount", "payment_method", "payment_status", "shipping_city", "shipping_state",
    "event_timestamp",
]


def _mismatch(name: str) -> str:
    parsed = "event_time" if name == "event_timestamp" else name
    return (
        f"SELECT '{name}' AS field, count(*) FILTER (WHERE json_type(t, '$.{name}') IS NOT NULL "
        f"AND json_type(t, '$.{name}') <> 'NULL' AND {parsed} IS NULL) AS messages FROM parsed WHERE ok"
    )


FIELD_TYPE_MISMATCHES_SQL = _PARSED_CTE + " UNION ALL ".join(_mismatch(n) for n in _ALL_FIELDS)

REPLAY_TOPIC_SQL = (
    "SELECT key, value, topic, \"partition\", \"offset\", \"timestamp\", \"timestampType\" FROM order_messages"
)
TAIL_TOPIC_SQL = (
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", value FROM order_messages "
    "WHERE \"timestamp\" > TIMESTAMPTZ '2026-11-03 00:00:00+00'"
)
RAW_PAYLOAD_ECHO_SQL = "SELECT topic, \"partition\", \"offset\", decode(value) AS payload FROM order_messages"

CITY_STATE_MISMATCHES_SQL = (
    _PARSED_CTE
    + ", pairs AS (SELECT shipping_city, shipping_state, count(*) AS n FROM clean GROUP BY 1, 2), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY shipping_city ORDER BY n DESC, shipping_state) AS r, "
    "sum(n) OVER (PARTITION BY shipping_city) AS orders FROM pairs) "
    "SELECT shipping_city, shipping_state AS usual_state, CAST(orders AS BIGINT) AS orders, "
    "CAST(orders - n AS BIGINT) AS mismatched_orders, "
    + _pct("(orders - n)", "orders")
    + " AS mismatched_pct FROM ranked WHERE r = 1"
)

# Timestamp columns are returned as naive UTC times.
PARSE_ORDERS_SQL = _utc(PARSE_ORDERS_SQL, ['event_time'])
VALID_ORDERS_SQL = _utc(VALID_ORDERS_SQL, ['event_time'])
QUARANTINE_STORE_SQL = _utc(QUARANTINE_STORE_SQL, ['event_time'])
CLEAN_ORDERS_SQL = _utc(CLEAN_ORDERS_SQL, ['event_time'])
FAILED_PAYMENTS_SQL = _utc(FAILED_PAYMENTS_SQL, ['event_time'])
ORDERS_PER_MINUTE_SQL = _utc(ORDERS_PER_MINUTE_SQL, ['window_start', 'window_end'])
CLEAN_MINUTE_CATEGORY_SALES_SQL = _utc(CLEAN_MINUTE_CATEGORY_SALES_SQL, ['window_start', 'window_end'])
RAW_MINUTE_CATEGORY_SALES_SQL = _utc(RAW_MINUTE_CATEGORY_SALES_SQL, ['window_start', 'window_end'])
REPEATED_EVENT_IDS_SQL = _utc(REPEATED_EVENT_IDS_SQL, ['first_seen', 'last_seen'])
ORDER_ID_CONFLICTS_SQL = _utc(ORDER_ID_CONFLICTS_SQL, ['first_event_time', 'last_event_time'])
QUARANTINE_RATE_BY_MINUTE_SQL = _utc(QUARANTINE_RATE_BY_MINUTE_SQL, ['minute_start'])
QUALITY_REPORT_BACKFILL_SQL = _utc(QUALITY_REPORT_BACKFILL_SQL, ['hour_start'])
UNMONITORED_MESSAGES_SQL = _utc(UNMONITORED_MESSAGES_SQL, ['"timestamp"'])
MONITOR_RUN_SUMMARY_SQL = _utc(MONITOR_RUN_SUMMARY_SQL, ['first_trigger', 'last_trigger'])
METRICS_RETRY_RESOLUTION_SQL = _utc(METRICS_RETRY_RESOLUTION_SQL, ['written_at'])
METRICS_SNAPSHOT_LATEST_SQL = _utc(METRICS_SNAPSHOT_LATEST_SQL, ['written_at'])
METRICS_HISTORY_SERIES_SQL = _utc(METRICS_HISTORY_SERIES_SQL, ['written_at'])
METRICS_SCRAPE_SERIES_SQL = _utc(METRICS_SCRAPE_SERIES_SQL, ['scrape_time'])
STORED_CLEAN_REPAIR_SQL = _utc(STORED_CLEAN_REPAIR_SQL, ['event_time'])
CLEAN_STORE_APPEND_SQL = _utc(CLEAN_STORE_APPEND_SQL, ['event_time'])
CLEAN_STORE_PARTITIONED_SQL = _utc(CLEAN_STORE_PARTITIONED_SQL, ['event_time'])
DEDUP_STATE_GROWTH_SQL = _utc(DEDUP_STATE_GROWTH_SQL, ['hour_end'])
LATE_EVENT_AUDIT_SQL = _utc(LATE_EVENT_AUDIT_SQL, ['minute_start', 'watermark'])
CATEGORY_TOTALS_PER_MINUTE_TRIGGER_SQL = _utc(CATEGORY_TOTALS_PER_MINUTE_TRIGGER_SQL, ['trigger_end'])
REPLAY_TOPIC_SQL = _utc(REPLAY_TOPIC_SQL, ['"timestamp"'])
TAIL_TOPIC_SQL = _utc(TAIL_TOPIC_SQL, ['"timestamp"'])
DROPPED_ORDER_RECOVERY_SQL = _utc(DROPPED_ORDER_RECOVERY_SQL, ['event_time'])
QUALITY_ALERTS_SQL = _utc(QUALITY_ALERTS_SQL, ['started_at', 'ended_at'])
MONITOR_HISTORY_RESTART_SQL = (
    f"WITH history AS ({METRICS_RETRY_RESOLUTION_SQL}), counted AS ({QUALITY_MONITOR_JOB_SQL}) "
    f"SELECT run_id, batch_id, {', '.join(_METRICS)} FROM history UNION ALL "
    f"SELECT run_id, batch_id, {', '.join(_METRICS)} FROM counted ANTI JOIN history USING (run_id, batch_id)"
)
SCHEDULED_ORDER_LOAD_SQL = (
    _PARSED_CTE
    + f"SELECT {_FIELDS}, timezone('UTC', event_time) AS event_time, "
    "timezone('UTC', to_timestamp(floor(epoch(\"timestamp\") / 3600) * 3600)) AS hour_start FROM clean "
    "WHERE event_id NOT IN (SELECT event_id FROM stored_clean_orders WHERE event_id IS NOT NULL)"
)
PRODUCTS_ORDERED_TOGETHER_SQL = (
    f"WITH basket AS (SELECT customer_id, product_id FROM ({STORED_CLEAN_REPAIR_SQL}) UNION "
    f"SELECT customer_id, product_id FROM ({CLEAN_STORE_APPEND_SQL})), "
    "buyers AS (SELECT product_id, count(*) AS n FROM basket GROUP BY 1), "
    "pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers "
    "FROM basket a JOIN basket b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2 HAVING count(*) >= 2), "
    "alike AS (SELECT p.*, customers / (x.n + y.n - customers) AS similarity FROM pairs p "
    "JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = p.other_product_id), "
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id "
    "ORDER BY similarity DESC, customers DESC, other_product_id) AS INTEGER) AS rank FROM alike) "
    "SELECT product_id, rank, other_product_id, customers, similarity FROM ranked WHERE rank <= 5"
)
CUSTOMER_ERASURE_SQL = (
    _PARSED_CTE
    + "SELECT 'clean' AS store, 'CUST-1' AS customer_id, (SELECT count(*) FROM stored_clean_orders WHERE customer_id = 'CUST-1') + "
    "(SELECT count(*) FROM clean WHERE customer_id = 'CUST-1' "
    "AND event_id NOT IN (SELECT event_id FROM stored_clean_orders WHERE event_id IS NOT NULL)) AS erased "
    "UNION ALL SELECT 'quarantine', 'CUST-1', count(*) FROM validated WHERE is_bad_record AND (customer_id = 'CUST-1' "
    "OR decode(key) = 'CUST-1' OR (NOT ok AND regexp_matches(t, '(^|[^A-Za-z0-9])CUST-1([^A-Za-z0-9]|$)')))"
)
