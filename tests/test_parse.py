"""Parsing order payloads: bad JSON never fails, wrong types become null."""

import datetime as dt
import json
import math

import pytest
from conftest import envelope_df, order_json

from orderlens.operators import codec


def parse_one(spark, payload):
    return codec.parse_orders(envelope_df(spark, [payload])).collect()[0]


def test_valid_payload_parses_all_fields(spark):
    r = parse_one(spark, order_json())
    assert r.event_id == "EVT-1" and r.quantity == 2 and r.unit_price == 12.31 and r.total_amount == 24.62
    assert r.event_time == dt.datetime(2024, 1, 1, 0, 0, 1)


def test_payloads_that_are_not_one_object_give_all_nulls(spark):
    good = order_json()
    bad = [
        good[:40],  # truncated
        "ping",  # plain text
        "[" + good + "]",  # one-element array
        "",  # empty
        None,  # null value
        "null",
        good + " trailing",
        good + good,
        good + "]",
    ]
    rows = codec.parse_orders(envelope_df(spark, bad)).collect()
    for r in rows:
        assert all(r[c] is None for c in ["event_id", "order_id", "quantity", "total_amount", "event_time"]), r


def test_empty_object_is_all_null_but_readable(spark):
    rows = codec.malformed_payloads(envelope_df(spark, ["{}", "[1]", "", None])).collect()
    problems = {r.offset: r.problem for r in rows}
    assert problems == {1: "malformed", 2: "empty", 3: "null"}


def test_wrong_types_null_only_that_field(spark):
    cases = {
        "q_text": order_json(quantity="3"),
        "q_frac": order_json(quantity=2.5),
        "q_big": order_json(quantity=3000000000),
        "price_text": order_json(unit_price="2.5"),
        "order_num": order_json(order_id=5),
        "nan_total": order_json(total_amount="NaN"),
        "inf_text": order_json(total_amount="+INF"),
        "capital": order_json(quantity=..., Quantity=3),
    }
    rows = codec.parse_orders(envelope_df(spark, list(cases.values()))).collect()
    got = dict(zip(cases, rows))
    assert got["q_text"].quantity is None and got["q_text"].event_id == "EVT-1"
    assert got["q_frac"].quantity is None
    assert got["q_big"].quantity is None
    assert got["price_text"].unit_price is None
    assert got["order_num"].order_id == "5"
    assert math.isnan(got["nan_total"].total_amount)
    assert got["inf_text"].total_amount is None
    assert got["capital"].quantity is None


def test_event_time_forms(spark):
    texts = {
        "2024-01-01": dt.datetime(2024, 1, 1),
        "2024-01-01T01:00:00+01:00": dt.datetime(2024, 1, 1),
        "2024-01-01T00:00:00Z": dt.datetime(2024, 1, 1),
        " 2024-01-01 00:00:05 ": dt.datetime(2024, 1, 1, 0, 0, 5),
        "2024-01-01 00:00:05.123456": dt.datetime(2024, 1, 1, 0, 0, 5, 123456),
        "2024-01-01T00:00:00-05:30": dt.datetime(2024, 1, 1, 5, 30),
        "not-a-time": None,
        "2024-02-30 00:00:00": None,
        "2026-11-31": None,
        "11/02/2026 10:15:00": None,
        "1793577600": None,
        "N/A": None,
        "": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 00:00:00.1234567": None,
    }
    payloads = [order_json(event_timestamp=t) for t in texts]
    rows = codec.parse_orders(envelope_df(spark, payloads)).collect()
    for (text, want), r in zip(texts.items(), rows):
        assert r.event_time == want, (text, r.event_time)


def test_event_time_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = codec.parse_orders(envelope_df(spark, [order_json(event_timestamp="2024-06-01 12:00:00")])).select(
            "event_time"
        )
        micros = r.selectExpr("unix_micros(event_time) AS us").collect()[0].us
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 6, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def test_encode_then_parse_round_trip(spark, sf_small):
    from orderlens.sources import tables

    stored = tables.stored_clean_orders(spark, sf_small)
    encoded = codec.encode_orders(stored, keep=("event_id", "event_time"))
    decoded = codec.parse_orders(
        encoded.selectExpr("event_id AS _id", "event_time AS _et", "value"), keep=("_id", "_et")
    )
    mismatch = decoded.where(
        "NOT (event_time <=> _et) OR NOT (event_id <=> _id)"
    ).count()
    assert mismatch == 0
    fields = [c for c in stored.columns if c != "event_time"]
    left = stored.select(*fields)
    right = decoded.select(*fields)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_field_type_mismatches_against_python_json(spark, sf_small):
    """Brute-force check: count present-but-unreadable values with the json module."""
    from orderlens.schema import ORDER_COLUMNS
    from orderlens.sources import tables

    messages = tables.order_messages(spark, sf_small)
    got = {r.field: r.messages for r in codec.field_type_mismatches(messages).collect()}
    assert sorted(got) == sorted(ORDER_COLUMNS)
    parsed = codec.parse_orders(messages, keep=("offset", "partition", "value")).collect()
    want = dict.fromkeys(ORDER_COLUMNS, 0)
    for r in parsed:
        try:
            obj = json.loads(r.value.decode("utf-8"))
        except (ValueError, AttributeError):
            continue
        if not isinstance(obj, dict):
            continue
        for name in ORDER_COLUMNS:
            if obj.get(name) is None:
                continue
            value = r.event_time if name == "event_timestamp" else r[name]
            if value is None:
                want[name] += 1
    assert got == want


def test_only_standard_json_is_an_order(spark):
    """Made-up payloads: single quotes and bare words are no JSON; quoted words are amounts."""
    from orderlens.operators.codec import parse_orders

    payloads = [
        "{'event_id': 'a', 'total_amount': 1.5}",
        '{"event_id": "b", "total_amount": NaN}',
        '{"event_id": "c", "total_amount": "NaN", "unit_price": "-Infinity"}',
        '{"event_id": "d", "order_id": 10000000.5, "total_amount": 1e19}',
        '{"event_id": "e", "order_id": 12, "total_amount": "+INF"}',
    ]
    rows = spark.createDataFrame([(i, p.encode()) for i, p in enumerate(payloads)], "offset int, value binary")
    got = [(r.event_id, r.order_id, str(r.unit_price), str(r.total_amount)) for r in parse_orders(rows, ["offset"]).orderBy("offset").collect()]
    assert got == [
        (None, None, "None", "None"),
        (None, None, "None", "None"),
        ("c", None, "-inf", "nan"),
        ("d", "10000000.5", "None", "1e+19"),
        ("e", "12", "None", "None"),
    ]


def test_large_amounts_count_and_far_minutes_are_exact(spark):
    from pyspark.sql import functions as F

    from orderlens.functions.money import money_sum
    from orderlens.functions.timebuckets import floor_to_seconds

    rows = [("a", 1e19), ("a", float("nan")), ("b", 0.1), ("b", 0.2), ("c", float("inf"))]
    got = {r.k: r.s for r in spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(money_sum("v").alias("s")).collect()}
    assert got == {"a": 1e19, "b": 0.3, "c": None}
    last = spark.sql("SELECT timestamp'9999-12-31 23:59:59.999999' AS t")
    assert last.select(F.date_format(floor_to_seconds("t", 60), "yyyy-MM-dd HH:mm:ss")).first()[0] == "9999-12-31 23:59:00"


def test_row_filters_do_not_parse_again(spark, sf_small):
    from orderlens.plans import orders

    plan = orders.valid_orders(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


@pytest.mark.parametrize(
    ("payload", "order_id", "total"),
    [
        ('{"order_id": 1.50, "total_amount": 2.5}', "1.50", 2.5),
        ('{"order_id" : -2E3, "total_amount" : 2.5}', "-2E3", 2.5),
        ('{"total_amount": 2.50, "order_id": 7}', "7", 2.5),
        (' \n{"total_amount": 2.5, "order_id": "A"}\t', "A", 2.5),
        ('{"total_amount": 2.5, "order_id": "A"}]', None, None),
    ],
)
def test_numbers_in_text_fields_keep_their_writing(spark, payload, order_id, total):
    row = codec.parse_orders(envelope_df(spark, [payload])).first()
    assert (row["order_id"], row["total_amount"]) == (order_id, total)
