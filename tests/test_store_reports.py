"""The dated store, the daily sales table, quality alerts and the drift report on made-up rows."""

import datetime as dt
import glob
import json
import math
import os
import random

from conftest import envelope_df
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from test_recovery import Number, read_json

from orderlens.operators import alerts, dated_store, sales_mart, schema_drift
from orderlens.schema import CLEAN_SCHEMA, METRIC_COLUMNS, METRICS_RECORD_SCHEMA, ORDER_COLUMNS

START = dt.datetime(2026, 11, 2)


def clean_rows(spark, n: int, days: int = 3, first: int = 0):
    rows = []
    for i in range(first, first + n):
        at = START + dt.timedelta(days=i % days, seconds=i)
        rows.append((f"E{i}", "T", f"O{i}", "C", "P", "Books", 1, 1.0, 1.0, "CARD", "SUCCESS", "Boston", "MA", str(at), at))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def files(spark, root, day):
    return {os.path.basename(f) for f in dated_store.read_dated(spark, root, day).inputFiles()}


def ids(rows):
    return sorted(r[0] for r in rows.select("event_id").collect())


def test_compaction_of_one_date_leaves_the_others(spark, scratch):
    for part in range(3):
        dated_store.append_dated(clean_rows(spark, 60, first=60 * part).repartition(4), scratch)
    days = ["2026-11-02", "2026-11-03", "2026-11-04"]
    before, rows = [files(spark, scratch, d) for d in days], ids(dated_store.read_dated(spark, scratch))
    assert len(rows) == 180 and len(before[0]) >= 9
    assert dated_store.compact(spark, scratch, days[0]) == 1
    after = [files(spark, scratch, d) for d in days]
    assert len(after[0]) == 1 and after[1:] == before[1:]
    assert dated_store.compact(spark, scratch) == 2 and dated_store.compact(spark, scratch) == 0
    assert ids(dated_store.read_dated(spark, scratch)) == rows
    dated_store.append_dated(clean_rows(spark, 5, first=500), scratch)
    assert len(ids(dated_store.read_dated(spark, scratch))) == 185


def test_compaction_does_not_sort_the_rows_of_a_date(spark, scratch, monkeypatch):
    dated_store.append_dated(clean_rows(spark, 40).repartition(4), scratch)
    rows = ids(dated_store.read_dated(spark, scratch))
    # A write by date sorts all rows of a task by it.
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda *_: 1 / 0)
    assert dated_store.compact(spark, scratch) == 3
    assert ids(dated_store.read_dated(spark, scratch)) == rows


def test_a_stop_before_publishing_and_two_compactions_at_once(spark, scratch):
    dated_store.append_dated(clean_rows(spark, 40, days=1).repartition(4), scratch)
    rows = ids(dated_store.read_dated(spark, scratch))
    day, folders = dated_store.live_folders(spark, scratch).groupBy("event_date").agg(F.collect_list("folder")).first()
    written = [dated_store.prepare_compaction(spark, scratch, day, folders) for _ in range(3)]
    # Everything is written and nothing published: readers see the old files, once.
    assert ids(dated_store.read_dated(spark, scratch)) == rows and len(files(spark, scratch, None)) == 4
    for record in written[:2]:
        dated_store._publish(spark, scratch, [record])
        assert ids(dated_store.read_dated(spark, scratch)) == rows and len(files(spark, scratch, None)) == 1


def test_orders_count_once_and_a_rerun_replaces_days(spark, scratch):
    # Made-up orders: (event, order, status, category, city, amount, day).
    made = [
        ("e2", "o1", "FAILED", " Books", "Boston", 5.0, 0), ("e1", "o1", "SUCCESS", "books ", "BOSTON ", 7.005, 1),
        ("e3", "o2", "SUCCESS", "Home", "Española", math.nan, 0), ("e4", "o3", "FAILED", "home", "Española", 2.5, 0),
        ("e5", "o4", "SUCCESS", "home", "", 1.0, 0), ("e6", "o4", "SUCCESS", "home", "", 3.0, 0),
    ]  # o4 was sent twice at the same time: the smaller event id counts
    rows = [(e, "T", o, "C", "P", cat, 1, 1.0, amount, "CARD", status, city, "MA", "", START + dt.timedelta(days=d)) for e, o, status, cat, city, amount, d in made]
    mart = sales_mart.daily_sales(spark.createDataFrame(rows, CLEAN_SCHEMA))
    first, second = START.date(), START.date() + dt.timedelta(days=1)
    want = {
        (second, "books", "boston", 1, 1, 7.01, None),
        (first, "home", "española", 2, 1, None, 2.5),
        (first, "home", "", 1, 1, 1.0, None),
    }
    assert {tuple(r) for r in mart.collect()} == want
    sales_mart.write_days(mart, f"{scratch}/mart")
    sales_mart.write_days(mart.where(F.col("day") == F.lit(first)), f"{scratch}/mart")
    back = spark.read.schema(sales_mart.MART_SCHEMA).parquet(f"{scratch}/mart").select(*mart.columns)
    assert {tuple(r) for r in back.collect()} == want and back.count() == 3
    assert len(glob.glob(f"{scratch}/mart/day=*")) == 2


def plain_alerts(records: list[tuple], width: float) -> list[tuple]:
    """(metric, run, batch, start, end, batches, peak) by a loop over (run, batch, written_at, raw, value) per metric."""
    out = []
    for name, rows in records:
        run = []
        ordered = sorted((r for r in rows if r[3] > 0 and r[4] is not None and r[4] >= 0), key=lambda r: (r[2], r[0], r[1]))
        for r in [*ordered, None]:
            past = [p for p in ordered if r and r[2] - dt.timedelta(days=1) <= p[2] < r[2]]
            expected = r[3] * sum(p[4] for p in past) / sum(p[3] for p in past) if past else None
            if r and past and r[4] > expected + width * math.sqrt(expected):
                run.append(r)
            elif run:
                peak = max((20000 * p[4] + p[3]) // (2 * p[3]) for p in run) / 100
                out.append((name, run[0][0], run[0][1], run[0][2], run[-1][2], len(run), peak))
                run = []
    return sorted(out)


def test_alerts_join_over_days_and_gaps(spark):
    rng = random.Random(3)
    rows, at = [], START
    for i in range(700):
        at += dt.timedelta(minutes=rng.choice([0, 5, 20, 60]), days=2 if i in (300, 500) else 0)
        night = at.day % 3 == 0 and at.hour >= 22 or at.day % 3 == 1 and at.hour < 2
        bad = 60 + i if night or rng.random() < 0.05 else rng.choice([0, 1, 2, 3])
        counts = [rng.choice([0, 100, 200]), None, None, bad, bad // 2, rng.choice([None, -1, 2]), 0, 1, 0]
        rows.append((f"run{i // 100}", i, at, *counts))
    table = spark.createDataFrame(rows, METRICS_RECORD_SCHEMA).repartition(3)
    series = [(m, [(r[0], r[1], r[2], r[3], r[3 + METRIC_COLUMNS.index(m)]) for r in rows]) for m in alerts.ALERT_METRICS]
    for width in (3.0, 0.5):
        got = sorted(tuple(r) for r in alerts.quality_alerts(table, width).collect())
        assert got == plain_alerts(series, width)
        assert any(r[3].date() != r[4].date() for r in got)
    assert alerts.quality_alerts(table.limit(0)).count() == 0


def kind(value) -> str:
    if isinstance(value, Number):
        return "number" if set(value) & set(".eE") else "integer"
    return {str: "string", bool: "boolean", type(None): "null", list: "array"}.get(type(value), "object")


def test_drift_matches_a_json_reader(spark):
    # Made-up payloads with repeated keys, escapes, long numbers, nesting and broken text.
    payloads = [
        '{"a":1,"a":"1","a":2,"b":1.0,"c":1e2,"d":true,"e":null,"f":{"a":1,"z":{}},"g":[1,"2",3.5]}',
        '{"quantity":123456789012345678901234567890123456789012345678901234567890,"Quantity":-0}',
        '{"\\u0061":"x\\"y, 5: 6\\\\","\\\\":"\\\\\\"","":-1.5E-3}', '{ "n" : [ ] , "o" : "1" }', "{}", " {\"a\" : false}\n",
        '{5:1}', '{"a":01}', '{"a":1}{"a":2}', '[{"a":1}]', "null", "", None, '{"a":1', '{"a":NaN}', '{"a":{7:1}}', '{"a":1,}', '{"a" 1}', "{'a':1}", '{"a":.5}', '{"a":5.}',
    ]
    messages = envelope_df(spark, payloads)
    want = {}
    for i, text in enumerate(payloads):
        if isinstance(read_json(text and text.encode()), dict):
            pairs = []
            json.loads(text, parse_int=Number, parse_float=Number, object_pairs_hook=lambda found: pairs.append(found) or {})
            for key in {(k, kind(v)) for k, v in pairs[-1]}:
                n, first, _ = want.get(key, (0, i, i))
                want[key] = (n + 1, first, i)
    got = schema_drift.payload_schema_drift(messages).collect()
    base = dt.datetime(2024, 1, 1)
    seconds = {(r.field, r.json_type): (r.messages, *(int((t - base).total_seconds()) for t in (r.first_seen, r.last_seen))) for r in got}
    assert seconds == want
    assert all(r.declared == (r.field in ORDER_COLUMNS) for r in got)
