"""Command-line runner.

    python -m orderlens query NAME TABLES_DIR OUT_DIR
        Run a named query over the tables in TABLES_DIR and write its rows to OUT_DIR (Parquet).

    python -m orderlens analytics --servers HOST:PORT --topic TOPIC --root DIR [--trigger SECONDS]
        Start the order analytics job on a Kafka topic; outputs and checkpoints go under DIR.

    python -m orderlens monitor --servers HOST:PORT --topic TOPIC --root DIR --run-id ID
        Start the quality monitor from the newest offsets of a Kafka topic.

The session is taken from the environment (spark-submit or SPARK_* settings);
set spark.checkpoint.dir to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import SparkSession

from orderlens.plans import metrics, monitor, orders, store, streams

MODULES = (orders, monitor, metrics, store, streams)
ALIASES = {"encode_orders": orders.encode_stored_orders}


def find_query(name: str):
    if name in ALIASES:
        return ALIASES[name]
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlens")
    sub = parser.add_subparsers(dest="command", required=True)
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("tables_dir")
    q.add_argument("out_dir")
    for name in ("analytics", "monitor"):
        job = sub.add_parser(name)
        job.add_argument("--servers", required=True)
        job.add_argument("--topic", required=True)
        job.add_argument("--root", required=True)
        job.add_argument("--trigger", type=int, default=30, help="seconds between triggers")
        job.add_argument("--max-offsets", type=int, default=None)
        if name == "monitor":
            job.add_argument("--run-id", default=uuid.uuid4().hex, help="name of this start; a new one by default")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"orderlens-{args.command}").getOrCreate()
    if args.command == "query":
        find_query(args.name)(spark, args.tables_dir).write.mode("errorifexists").parquet(args.out_dir)
        return 0

    from orderlens.sources.topic import read_kafka_stream
    from orderlens.streaming import jobs

    trigger = {"processingTime": f"{args.trigger} seconds"}
    jobs.use_rocksdb_state(spark)
    if args.command == "analytics":
        envelope = read_kafka_stream(
            spark, args.servers, args.topic, starting="earliest", max_offsets_per_trigger=args.max_offsets
        )
        jobs.start_order_analytics(spark, envelope, args.root, trigger=trigger).await_any_then_stop(spark)
    else:
        envelope = read_kafka_stream(
            spark, args.servers, args.topic, starting="latest", max_offsets_per_trigger=args.max_offsets
        )
        query = jobs.start_quality_monitor(
            envelope, f"{args.root}/metrics", f"{args.root}/snapshot", run_id=args.run_id, trigger=trigger
        )
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
