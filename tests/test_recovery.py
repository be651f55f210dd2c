"""Mending quarantined messages and finding dropped orders, against plain loops over rows."""

import datetime as dt
import json
import math
import re

import pytest
from compare import normalize
from conftest import envelope_df, order_json
from pyspark.sql import functions as F

from orderlens.functions.timeparse import EVENT_TIME_PATTERN
from orderlens.operators import recovery, store
from orderlens.plans import orders
from orderlens.plans import store as queries
from orderlens.schema import CLEAN_COLUMNS, CLEAN_SCHEMA, ORDER_FIELDS
from orderlens.sources import tables

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


class Number(str):
    """The text of a JSON number."""


def refuse(text):
    raise ValueError(text)


def read_json(value: bytes | None):
    try:
        return json.loads(bytes(value or b"").decode(), parse_int=Number, parse_float=Number, parse_constant=refuse)
    except ValueError:
        return None


def event_time(text):
    found = re.fullmatch(EVENT_TIME_PATTERN, text or "", re.ASCII)
    if not found:
        return None
    day, clock, zone = found.groups()
    try:
        moment = dt.datetime.fromisoformat(f"{day}T{clock or '00:00:00'}{zone or 'Z'}")
    except ValueError:
        return None
    return moment.astimezone(dt.timezone.utc).replace(tzinfo=None)


def mended(value: bytes | None) -> tuple | None:
    """The clean row of a message by the mending rules, or None if it stays bad."""
    body = read_json(value)
    if isinstance(body, list) and len(body) == 1:
        body = body[0]
    if not isinstance(body, dict):
        return None
    row = []
    for name, kind in ORDER_FIELDS:
        alike = [k for k in body if "".join(c.lower() if "A" <= c <= "Z" else c for c in k) == name]
        v = body[name] if name in body else body[alike[0]] if len(alike) == 1 else None
        if kind.typeName() == "string":
            if v is not None and not isinstance(v, str):
                v = json.dumps(v, separators=(",", ":"))
        elif isinstance(v, str) and NUMBER.fullmatch(v):
            if kind.typeName() == "integer":
                v = int(v) if re.fullmatch("-?[0-9]+", v) and abs(int(v)) < 2**31 else None
            else:
                v = float(v)
        else:
            v = float(v) if v in ("NaN", "Infinity", "-Infinity") and kind.typeName() == "double" else None
        if name == "payment_status" and v is not None:
            v = v.strip(" ").upper()
        row.append(str(v) if isinstance(v, Number) else v)
    row.append(event_time(row[-1]))
    r = dict(zip(CLEAN_COLUMNS, row, strict=True))
    required = [c for c in CLEAN_COLUMNS if c not in ("event_type", "event_timestamp")]
    if any(r[c] is None for c in required) or r["payment_status"] not in ("SUCCESS", "FAILED"):
        return None
    return None if any(r[c] <= 0 for c in ("quantity", "unit_price", "total_amount")) else tuple(row)


# Made-up payloads: (text, quantity after mending, or None if it stays bad).
SLIPS = [
    (f"[{order_json(event_id='a')}]", 2),
    (f" [ {order_json(event_id='b')} ] ", 2),
    (f"[{order_json(event_id='c')}, {order_json()}]", None),
    (f"[{order_json(event_id='d')}] x", None),
    (f"[[{order_json(event_id='e')}]]", None),
    (order_json(event_id="f", quantity=..., Quantity=3), 3),
    (order_json(event_id="g", quantity=..., Quantity=3, QUANTITY=4), None),
    (order_json(event_id="h", quantity=None, Quantity=3), None),
    (order_json(event_id="i", quantity="5"), 5),
    (order_json(event_id="j", quantity=" 5"), None),
    (order_json(event_id="k", quantity="2.5"), None),
    (order_json(event_id="l", quantity="05"), None),
    (order_json(event_id="m", payment_status="  failed "), 2),
    (order_json(event_id="n", payment_status="\tFAILED"), None),
    (order_json(event_id="o", payment_status="pending"), None),
    (order_json(event_id="p", unit_price="1.5e1", total_amount="NaN"), 2),
    (order_json(event_id="q", total_amount="0"), None),
    (order_json(event_id="r", order_id=..., ORDER_ID=7.50, quantity="1"), 1),
    (order_json(event_id="s", **{"quantıty": 3, "quantity": ...}), None),
    (None, None),
    ("", None),
]


def test_mending_rules(spark):
    messages = envelope_df(spark, [s[0] for s in SLIPS])
    rows = recovery.quality.validate_orders(recovery.mend_orders(messages, keep=("offset",))).orderBy("offset").collect()
    assert [None if r["is_bad_record"] else r["quantity"] for r in rows] == [s[1] for s in SLIPS]
    for (text, quantity), row in zip(SLIPS, rows, strict=True):
        plain = mended(text and text.encode())
        assert (plain is None) == (quantity is None)
        if plain:
            assert normalize([plain]) == normalize([tuple(row[c] for c in CLEAN_COLUMNS)])


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_repair_job_against_a_plain_loop(spark, request, folder):
    directory = request.getfixturevalue(folder)
    taken = {r[0] for r in tables.stored_clean_orders(spark, directory).select("event_id").collect()}
    taken |= {r[0] for r in orders.clean_orders(spark, directory).select("event_id").collect()}
    keys = ["partition", "offset"]
    bad = orders.validate_orders(spark, directory).where("is_bad_record").select(*keys)
    messages = tables.order_messages(spark, directory).join(bad, keys).orderBy("timestamp", *keys).collect()
    want = {}
    for m in messages:
        row = mended(m["value"])
        if row and row[0] not in taken:
            want.setdefault(row[0], row)
    got = [tuple(r) for r in queries.quarantine_repair_job(spark, directory).collect()]
    assert normalize(got) == normalize(want.values()) and want


def test_a_second_repair_appends_nothing(spark, scratch):
    messages = envelope_df(spark, [s[0] for s in SLIPS])
    spark.createDataFrame([], CLEAN_SCHEMA).write.parquet(f"{scratch}/clean")
    store.rewrite_atomically(spark, messages.select(*recovery.QUARANTINED), f"{scratch}/quarantine")
    good = sum(s[1] is not None for s in SLIPS)
    assert recovery.repair_quarantine(spark, f"{scratch}/clean", f"{scratch}/quarantine").count() == good
    left = store.read_current(spark, f"{scratch}/quarantine", recovery.QUARANTINE_SCHEMA)
    assert left.count() == len(SLIPS) - good
    # As after a stop before the quarantine was published: the mended messages are still in it.
    store.rewrite_atomically(spark, messages.select(*recovery.QUARANTINED), f"{scratch}/quarantine")
    assert recovery.repair_quarantine(spark, f"{scratch}/clean", f"{scratch}/quarantine").count() == 0
    assert spark.read.parquet(f"{scratch}/clean").count() == good


def test_each_quarantined_message_is_mended_once(spark, scratch, monkeypatch):
    mended_rows, mend = spark.sparkContext.accumulator(0), recovery.mend_orders

    def counted(messages, keep):
        def count(batches):
            for batch in batches:
                mended_rows.add(batch.num_rows)
                yield batch

        rows = mend(messages, keep)
        return rows.mapInArrow(count, rows.schema)

    monkeypatch.setattr(recovery, "mend_orders", counted)
    messages = envelope_df(spark, [s[0] for s in SLIPS])
    store.rewrite_atomically(spark, messages.select(*recovery.QUARANTINED), f"{scratch}/quarantine")
    spark.createDataFrame([], CLEAN_SCHEMA).write.parquet(f"{scratch}/clean")
    assert recovery.repair_quarantine(spark, f"{scratch}/clean", f"{scratch}/quarantine").count() > 0
    assert mended_rows.value == len(SLIPS)


def test_dropped_orders_against_a_plain_loop(spark):
    """Reused ids, late resends, nulls and NaN in made-up rows."""
    base = dt.datetime(2026, 11, 2)
    rows = []
    for i in range(400):
        lag = 3600 if i % 11 == 0 else 130 if i % 7 == 0 else i % 50
        at = base + dt.timedelta(seconds=10 * i)
        moment = at - dt.timedelta(seconds=lag)
        amount = math.nan if i % 13 == 0 else 1.5
        clean = (f"E{i % 90}", None if i % 3 else "T", f"O{i % 180}", "C", "P", "Books", 1, 1.5, amount, "CARD", "SUCCESS", "Boston", "MA", str(moment), moment)
        rows.append((at, i % 3, i, "orders", *clean))
        if i % 5 == 0:  # a resend, much later
            rows.append((at + dt.timedelta(minutes=10), 2, 10_000 + i, "orders", *clean))
    schema = "timestamp timestamp, partition int, offset bigint, topic string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLEAN_SCHEMA)
    stored = [r[4:] for r in rows[:20]] + [("E50", *rows[0][5:])]

    def same(row):
        return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in row)

    newest, kept, verdicts = None, {}, {}
    ids = {r[0] for r in stored}
    for r in sorted(rows):
        late = newest is not None and r[-1] <= newest - dt.timedelta(minutes=2)
        newest = r[-1] if newest is None else max(newest, r[-1])
        verdicts.setdefault(same(r[4:]), []).append(late)
        if not late and r[4] not in ids:
            kept.setdefault(r[4], same(r[4:]))
    known = set(kept.values()) | set(map(same, stored))
    want = [(*k, "late" if all(v) else "reused_id") for k, v in verdicts.items() if k not in known]
    valid = spark.createDataFrame(rows, schema).repartition(5)
    got = [same(r) for r in recovery.dropped_orders(valid, spark.createDataFrame(stored, CLEAN_SCHEMA)).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[-1] for r in got} == {"late", "reused_id"}


def test_nothing_is_dropped_from_an_empty_topic(spark, sf_small):
    valid = orders.valid_with_arrival(spark, sf_small).where(F.lit(False))
    assert recovery.dropped_orders(valid, tables.stored_clean_orders(spark, sf_small)).count() == 0
