"""How named queries present their results."""

from __future__ import annotations

import functools

from pyspark.sql import SparkSession


def in_utc(query):
    """Run a named query with the session time zone set to UTC.

    The computations never depend on the session zone (event times carry
    their own zone and buckets are epoch-aligned), but collected timestamps
    are rendered in it; named queries report times in UTC.
    """

    @functools.wraps(query)
    def run(spark: SparkSession, directory: str, *args, **kwargs):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        return query(spark, directory, *args, **kwargs)

    return run
