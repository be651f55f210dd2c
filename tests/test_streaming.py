"""Streaming jobs: watermark and dedup behaviour, restarts, and the replayed topic."""

import datetime as dt
import glob
import json
import os
import subprocess
import sys
import threading

import pandas as pd
import pyarrow as pa
import pytest
from conftest import envelope_df, order_json
from pyspark.sql import functions as F

from orderlens.operators.store import Publisher, current_version, read_current
from orderlens.plans import orders, streams
from orderlens.schema import CLEAN_SCHEMA, ENVELOPE_SCHEMA
from orderlens.sources import tables, topic
from orderlens.streaming import replay

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _stamp(seconds: int) -> str:
    return (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")


def _land(spark, landing, batches):
    """Write each batch as its own file, oldest first (made-up order events)."""
    offset = 0
    for rows in batches:
        payloads = [order_json(event_id=i, event_timestamp=_stamp(s)) for i, s in rows]
        envelope_df(spark, payloads, start_offset=offset).coalesce(1).write.mode("append").parquet(landing)
        offset += len(rows)


SEQUENCE = [
    [("a", 1000), ("b", 990)],
    [("c", 100), ("d", 2000), ("a", 1000)],
    [("e", 100), ("x", 880), ("y", 881), ("f", 3000)],
    [("g", 4000), ("b", 3990)],
]


def _valid_frame(spark, directory):
    valid = orders.valid_with_arrival(spark, directory)
    pdf = valid.select(
        "event_id", "timestamp", "topic", "partition", "offset",
        F.unix_micros("event_time").alias("et"), *[c for c in CLEAN_SCHEMA.names if c not in ("event_id",)]
    ).toPandas()
    pdf = pdf.sort_values(["timestamp", "topic", "partition", "offset"]).reset_index(drop=True)
    prior = pdf["et"].cummax().shift(1)
    pdf["late"] = pdf["et"] <= (prior - 120_000_000)
    return pdf


def check_stream_clean_bounds(spark, directory, result):
    """The clean table must hold every id whose first valid arrival is not late,
    at most one row per id, and only values of valid messages with that id."""
    pdf = _valid_frame(spark, directory)
    out = result.select(*CLEAN_SCHEMA.names).toPandas()
    assert not out["event_id"].duplicated().any()
    first = pdf.drop_duplicates("event_id", keep="first").set_index("event_id")
    required = set(first.index[~first["late"]])
    got = set(out["event_id"])
    assert required <= got, sorted(required - got)[:5]
    assert got <= set(pdf["event_id"])
    keys = ["event_id", "order_id", "customer_id", "quantity", "payment_status", "event_timestamp"]
    allowed = set(map(tuple, pdf[keys].astype(str).values))
    assert set(map(tuple, out[keys].astype(str).values)) <= allowed
    return required, out


def test_stream_clean_orders_bounds(spark, sf_small):
    check_stream_clean_bounds(spark, sf_small, streams.stream_clean_orders(spark, sf_small))


def test_restart_keeps_bounds_and_quarantine(spark, sf_small):
    out = streams.run_with_restart(spark, sf_small)
    check_stream_clean_bounds(spark, sf_small, spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/clean"))
    quarantine = spark.read.parquet(f"{out}/quarantine").select(*CLEAN_SCHEMA.names, "is_bad_record")
    static_q = orders.quarantine_rows(spark, sf_small)
    assert quarantine.exceptAll(static_q).count() == 0 and static_q.exceptAll(quarantine).count() == 0


def test_watermark_scoped_dedup_bounds(spark, sf_small):
    """Required ids appear; every row is a valid message's; an id repeats only
    when its earlier copy was far enough behind for its state to expire."""
    pdf = _valid_frame(spark, sf_small)
    out = streams.dedup_within_watermark(spark, sf_small).toPandas()
    first = pdf.drop_duplicates("event_id", keep="first").set_index("event_id")
    required = set(first.index[~first["late"]])
    assert required <= set(out["event_id"])
    keys = ["event_id", "order_id", "quantity", "event_timestamp"]
    assert set(map(tuple, out[keys].astype(str).values)) <= set(map(tuple, pdf[keys].astype(str).values))
    repeats = out[out["event_id"].duplicated(keep=False)]
    for _, group in repeats.groupby("event_id"):
        times = sorted(group["event_time"])
        assert all((b - a).total_seconds() > 120 for a, b in zip(times, times[1:]))


def test_order_job_outputs(spark, sf_small):
    out = streams._run_order_job(spark, sf_small, "order_job_test")
    clean = spark.read.schema(CLEAN_SCHEMA).parquet(f"{out}/clean")
    required, _ = check_stream_clean_bounds(spark, sf_small, clean)
    quarantine = spark.read.parquet(f"{out}/quarantine").select(*CLEAN_SCHEMA.names, "is_bad_record")
    static_q = orders.quarantine_rows(spark, sf_small)
    assert quarantine.exceptAll(static_q).count() == 0 and static_q.exceptAll(quarantine).count() == 0
    # The running results end equal to the static clean results.
    for name, static in (
        ("category_sales", orders.clean_category_sales(spark, sf_small)),
        ("failed_payments_by_method", orders.failed_payments_by_method(spark, sf_small)),
        ("city_sales", orders.city_sales(spark, sf_small)),
    ):
        streamed = spark.read.parquet(current_version(spark, f"{out}/{name}"))
        assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, static.collect())), name
    # Finalized windows: closed by the final watermark, counts within bounds.
    windows = spark.read.parquet(f"{out}/minute_windows").toPandas()
    assert not windows["window_start"].duplicated().any()
    pdf = _valid_frame(spark, sf_small)
    close = pdf["et"].max() - 120_000_000
    end_us = windows["window_end"].map(lambda t: int(pd.Timestamp(t).tz_localize("UTC").value // 1000)
                                       if pd.Timestamp(t).tzinfo is None else int(pd.Timestamp(t).value // 1000))
    assert (end_us <= close).all()
    static_counts = {
        r.window_start: r.orders_count for r in orders.orders_per_minute(spark, sf_small).collect()
    }
    for r in windows.itertuples():
        assert 1 <= r.orders_count <= static_counts[pd.Timestamp(r.window_start).to_pydatetime().replace(tzinfo=None)]
    # Every closed window holding a required row appears, with at least its required rows.
    first = pdf.drop_duplicates("event_id", keep="first")
    required_rows = first[~first["late"]]
    starts = (required_rows["et"] // 60_000_000) * 60_000_000
    closed = starts[starts + 60_000_000 <= close]
    need = closed.value_counts()
    emitted = {
        int(pd.Timestamp(t).tz_localize("UTC").value // 1000) if pd.Timestamp(t).tzinfo is None
        else int(pd.Timestamp(t).value // 1000): c
        for t, c in zip(windows["window_start"], windows["orders_count"])
    }
    for start_us, n in need.items():
        assert start_us in emitted and emitted[start_us] >= n


def test_replay_and_tail(spark, sf_small):
    table = tables.order_messages(spark, sf_small)
    replayed = streams.replay_topic(spark, sf_small)
    assert replayed.exceptAll(table).count() == 0 and table.exceptAll(replayed).count() == 0
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        tail = streams.tail_topic(spark, sf_small).cache()
        tail.count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = table.where(F.col("timestamp") > F.lit("2026-11-03 00:00:00").cast("timestamp")).select(
        "topic", "partition", "offset", "timestamp", "value"
    )
    assert tail.exceptAll(want).count() == 0 and want.exceptAll(tail).count() == 0
    from orderlens.operators import codec

    echo = streams.raw_payload_echo(spark, sf_small)
    decoded = codec.decode_payload(table)
    assert echo.exceptAll(decoded).count() == 0 and decoded.exceptAll(echo).count() == 0


def test_monitor_replay_records_and_snapshot(spark, sf_small):
    from orderlens.plans import monitor

    root = streams.run_monitor_replay(spark, sf_small)
    records = spark.read.parquet(f"{root}/metrics")
    static = monitor.quality_report(spark, sf_small)
    cols = static.columns
    assert records.select(*cols).exceptAll(static).count() == 0
    assert static.exceptAll(records.select(*cols)).count() == 0
    snap = spark.read.parquet(current_version(spark, f"{root}/snapshot")).collect()
    latest = records.orderBy(F.col("trigger_time").desc()).first()
    assert len(snap) == 1 and (snap[0].run_id, snap[0].batch_id) == (latest.run_id, latest.batch_id)


def test_slices_land_as_equally_many_files(spark, sf_small, scratch):
    messages = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{sf_small}/order_messages.parquet")
    slices = replay.land_slices(messages, f"{scratch}/topic", 6 * 3600, files=4)
    assert slices == 8
    landed = spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/topic")
    assert len(landed.inputFiles()) == 4 * slices
    assert landed.exceptAll(messages).count() == 0 and landed.count() == messages.count()
    few = messages.orderBy("timestamp", "partition", "offset").limit(2)
    assert replay.land_slices(few, f"{scratch}/few", 6 * 3600, files=4) == 1
    assert len(spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{scratch}/few").inputFiles()) == 4


def test_every_trigger_publishes_the_whole_running_table(spark, sf_small):
    got = streams.running_category_sales(spark, sf_small)
    want = orders.raw_category_sales(spark, sf_small)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    root = os.path.dirname(os.path.dirname(got.inputFiles()[0].removeprefix("file://")))
    versions = [v for v in glob.glob(f"{root}/v-*") if os.path.isdir(v)]
    assert len(versions) == 8  # one per slice
    assert all(spark.read.parquet(v).count() > 0 for v in versions)


def test_fan_out_counts_all_six_outputs(spark, sf_small):
    rows = {r.output: r.rows for r in streams.stream_fan_out(spark, sf_small).collect()}
    assert len(rows) == 6 and rows["category_sales"] == orders.clean_category_sales(spark, sf_small).count()


def test_a_replay_in_other_slices_adds_no_records(spark, sf_small, monkeypatch):
    root = streams.run_monitor_replay(spark, sf_small)
    before = sorted(map(tuple, spark.read.parquet(f"{root}/metrics").collect()), key=repr)
    monkeypatch.setattr(streams, "MONITOR_SLICE_SECONDS", 30 * 3600)
    streams.run_monitor_replay(spark, sf_small, root)
    assert sorted(map(tuple, spark.read.parquet(f"{root}/metrics").collect()), key=repr) == before


def test_old_versions_go_once_no_reader_needs_them(spark, scratch):
    keeping, clearing = Publisher(f"{scratch}/a"), Publisher(f"{scratch}/b", keep_seconds=0)
    for i in range(12):
        for publisher in (keeping, clearing):
            publisher.publish(spark, spark.range(i, i + 1))
            assert read_current(spark, publisher.store_root, "id bigint").first()[0] == i
    assert len(glob.glob(f"{scratch}/a/v-*")) == 12
    assert len(glob.glob(f"{scratch}/b/v-*")) == len(glob.glob(f"{scratch}/b/_current/*")) == 1


ECHO = """
import sys
from pyspark.sql import SparkSession
from orderlens.sources import topic
from orderlens.streaming import jobs

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
root = sys.argv[1]
jobs.start_raw_echo(topic.read_archive_stream(spark, f"{root}/topic"), f"{root}/out", f"{root}/ck").awaitTermination()
"""


def test_every_payload_is_echoed(spark, scratch):
    """Made-up payloads, shown by a session of its own, whose tasks print on its console and not through the driver."""
    payloads = [f"made-up payload {i} \u00e9" for i in range(45)] + [None]
    envelope_df(spark, payloads).write.parquet(f"{scratch}/topic")
    environment = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    run = subprocess.run([sys.executable, "-c", ECHO, scratch], env=environment, capture_output=True, timeout=300, check=True)
    assert run.stdout == b""
    shown = [line for line in run.stderr.decode().splitlines() if "made-up payload" in line or line == "None"]
    assert sorted(shown) == sorted(map(str, payloads))
