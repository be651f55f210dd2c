"""Readers for the tables of the order system, each with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.schema import BATCH_OFFSETS_SCHEMA, CLEAN_SCHEMA, ENVELOPE_SCHEMA, METRICS_RECORD_SCHEMA

SCHEMAS = {
    "order_messages": ENVELOPE_SCHEMA,
    "batch_offsets": BATCH_OFFSETS_SCHEMA,
    "stored_clean_orders": CLEAN_SCHEMA,
    "monitor_metrics": METRICS_RECORD_SCHEMA,
}


def table_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read table ``name`` from ``directory`` with its declared schema (never inferred)."""
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(directory, name))


def order_messages(spark: SparkSession, directory: str) -> DataFrame:
    return read_table(spark, directory, "order_messages")


def batch_offsets(spark: SparkSession, directory: str) -> DataFrame:
    return read_table(spark, directory, "batch_offsets")


def stored_clean_orders(spark: SparkSession, directory: str) -> DataFrame:
    return read_table(spark, directory, "stored_clean_orders")


def monitor_metrics(spark: SparkSession, directory: str) -> DataFrame:
    return read_table(spark, directory, "monitor_metrics")
