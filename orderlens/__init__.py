"""orderlens: order-event analytics on Spark, for tables and streams alike.

The library reads JSON order events from a Kafka-style topic (or its Parquet
archive), validates them, quarantines bad records, removes duplicates, handles
late arrivals by event time, computes sales results and keeps per-batch
data-quality metrics. Every operator is a ``DataFrame -> DataFrame`` function
built from Spark SQL expressions, so the same code runs on a static table and
inside a Structured Streaming query.
"""

__all__ = ["schema"]
