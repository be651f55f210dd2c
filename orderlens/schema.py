"""Declared schemas and the names shared by every job.

The order schema is declared once here and never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The Kafka message envelope, as Spark's Kafka source produces it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The fourteen fields of an order event, in their declared order.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", T.StringType()),
    ("event_type", T.StringType()),
    ("order_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("product_id", T.StringType()),
    ("product_category", T.StringType()),
    ("quantity", T.IntegerType()),
    ("unit_price", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("payment_method", T.StringType()),
    ("payment_status", T.StringType()),
    ("shipping_city", T.StringType()),
    ("shipping_state", T.StringType()),
    ("event_timestamp", T.StringType()),
]
ORDER_COLUMNS = [name for name, _ in ORDER_FIELDS]
ORDER_SCHEMA = T.StructType([T.StructField(n, t) for n, t in ORDER_FIELDS])

# The same names with every value read as text; used to tell "absent" from "present but unreadable".
ORDER_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ORDER_COLUMNS])

# Fourteen fields plus the parsed event time: the row of the clean store.
CLEAN_COLUMNS = ORDER_COLUMNS + ["event_time"]
CLEAN_SCHEMA = T.StructType(list(ORDER_SCHEMA.fields) + [T.StructField("event_time", T.TimestampType())])

# Columns that must be present for an order to be accepted (event_type and the raw
# timestamp text are not checked; the parsed event_time is).
REQUIRED_COLUMNS = [
    "event_id",
    "order_id",
    "customer_id",
    "product_id",
    "product_category",
    "quantity",
    "unit_price",
    "total_amount",
    "payment_method",
    "payment_status",
    "shipping_city",
    "shipping_state",
    "event_time",
]

# Amount columns that must be positive.
POSITIVE_COLUMNS = ["quantity", "unit_price", "total_amount"]

# Payment statuses the clean store accepts, compared exactly.
ACCEPTED_STATUSES = ["SUCCESS", "FAILED"]
FAILED_STATUS = "FAILED"

# The nine counts of a data-quality record, in report order.
METRIC_COLUMNS = [
    "raw_record_count",
    "unique_event_id_count",
    "unique_order_id_count",
    "duplicate_events_count",
    "bad_record_count",
    "invalid_total_amount_count",
    "invalid_quantity_count",
    "invalid_payment_status_count",
    "late_event_count",
]

METRICS_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
    ]
    + [T.StructField(c, T.LongType()) for c in METRIC_COLUMNS]
)

BATCH_OFFSETS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("start_offset", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("trigger_time", T.TimestampType()),
    ]
)

# Watermark delay of the clean stream and lateness threshold of the monitor.
WATERMARK_DELAY = "2 minutes"
LATE_THRESHOLD_SECONDS = 120
WINDOW_WIDTH = "1 minute"
