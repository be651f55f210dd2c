"""Erasing customers, loading by the hour and products ordered together, on made-up rows."""

import datetime as dt
import itertools
import os
import random
from collections import Counter, defaultdict

from compare import normalize
from conftest import order_json
from pyspark.sql import functions as F

from orderlens.operators import baskets, erasure, recovery, scheduled_load, store
from orderlens.schema import CLEAN_SCHEMA, ENVELOPE_SCHEMA

BASE = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
FIRST_HOUR = int(BASE.timestamp()) // 3600


def clean_rows(spark, orders):
    """Clean rows for (event_id, customer_id)."""
    moment = dt.datetime(2026, 11, 1)
    rows = [(e, "T", "O", c, "P", "Books", 1, 1.5, 1.5, "CARD", "SUCCESS", "Boston", "MA", "", moment) for e, c in orders]
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_erased_customers_leave_no_row_and_do_not_come_back(spark, scratch):
    clean, quarantine = store.Publisher(f"{scratch}/clean"), store.Publisher(f"{scratch}/quarantine")
    orders = clean_rows(spark, [("a", "C-1"), ("a", "C-1"), ("b", "C-12"), ("c", "c-1"), ("d", "C.2")])
    old = clean.publish(spark, orders)
    payloads = [  # (key, payload, is one of the customer C-1, is one of C.2)
        (None, order_json(customer_id="C-1", quantity=0), True, False),
        ("C-1", order_json(customer_id="C.2", quantity=0), True, True),
        ("C-1", None, True, False),
        (None, '{"customer_id": "C-1", "quan', True, False),
        (None, '{"customer_id": "C-12", "note": "C.2"', False, True),
        (None, "xC-1 C-1x C-12 Cx2", False, False),
        (None, "C-12 éC-1", True, False),
        (None, order_json(customer_id="other", quantity=0, note="C-1"), False, False),
        (None, "", False, False),
    ]
    rows = [(k and k.encode(), None if p is None else p.encode(), "orders", 0, i, BASE, 0) for i, (k, p, *_) in enumerate(payloads)]
    quarantine.publish(spark, spark.createDataFrame(rows, ENVELOPE_SCHEMA).select(*recovery.QUARANTINED))

    ids = ["C-1", "C.2", "nobody", "C-1"]
    found, left = erasure.erase_customers(spark, ids, clean, quarantine, f"{scratch}/erased")
    want = {("clean", "C-1"): 2, ("clean", "C.2"): 1, ("quarantine", "C-1"): 5, ("quarantine", "C.2"): 2}
    want |= {("clean", "nobody"): 0, ("quarantine", "nobody"): 0}
    assert {(r.store, r.customer_id): r.erased for r in found.collect()} == want
    assert not left and not os.path.exists(old)
    kept = store.read_current(spark, f"{scratch}/quarantine", recovery.QUARANTINE_SCHEMA)
    assert {r.offset for r in kept.collect()} == {i for i, p in enumerate(payloads) if not p[2] and not p[3]}

    listed = erasure.read_erased(spark, f"{scratch}/erased")
    store.append_to_store(spark, erasure.without_erased(orders, listed), store.current_version(spark, f"{scratch}/clean"))
    assert {r.customer_id for r in store.read_current(spark, f"{scratch}/clean").collect()} == {"C-12", "c-1"}
    again, _ = erasure.erase_customers(spark, ids, clean, quarantine, f"{scratch}/erased")
    assert {r.erased for r in again.collect()} == {0}


def test_versions_of_earlier_runs_are_named_and_stay(spark, scratch):
    store.rewrite_atomically(spark, clean_rows(spark, [("a", "C-1")]), f"{scratch}/clean")
    old = store.current_version(spark, f"{scratch}/clean")
    clean, quarantine = store.Publisher(f"{scratch}/clean"), store.Publisher(f"{scratch}/quarantine")
    quarantine.publish(spark, spark.createDataFrame([], recovery.QUARANTINE_SCHEMA))
    _, left = erasure.erase_customers(spark, ["C-1"], clean, quarantine, f"{scratch}/erased")
    assert left == [old] and os.path.exists(old)
    assert store.read_current(spark, f"{scratch}/clean").count() == 0


def test_hours_load_alike_in_any_order(spark, scratch):
    """Ids that return in other hours, rejected messages, an hour whose only order had come before."""
    sent = [  # (hour, second, event id or None for a broken payload)
        (0, 5, "a"), (0, 9, "b"), (0, 9, None), (1, 0, "a"), (1, 1, "c"), (1, 2, "stored"), (1, 3, None), (1, 3, None),
        (2, 0, "b"), (3, 0, "c"), (3, 1, "d"), (3, 3599, "d"), (3, 3599, "e"),
    ]
    rows = [
        (None, order_json(event_id=e, order_id=f"O{i}").encode() if e else b"{", "orders", i % 2, i, BASE + dt.timedelta(hours=h, seconds=s), 0)
        for i, (h, s, e) in enumerate(sent)
    ]
    messages, stored = spark.createDataFrame(rows, ENVELOPE_SCHEMA), clean_rows(spark, [("stored", "C")])
    for n, runs in enumerate([(0, 1, 2, 3), (3, 2, 1, 0, 0), (2, 0, 2), (1, 3, 1)]):
        root = f"{scratch}/{n}"
        scheduled_load.new_load(spark, root)
        for hour in runs:
            scheduled_load.load_hour(spark, messages, stored, root, FIRST_HOUR + hour)
        first = {}
        for i, (h, s, e) in sorted(enumerate(sent), key=lambda m: (m[1][:2], m[0] % 2, m[0])):
            if h in runs and e and e != "stored":
                first.setdefault(e, (e, f"O{i}", FIRST_HOUR + h))
        found = scheduled_load.read_loaded(spark, root).select("event_id", "order_id", scheduled_load.hour_of("hour_start")).collect()
        assert sorted(map(tuple, found)) == sorted(first.values())
        assert scheduled_load.read_rejected(spark, root).count() == sum(h in runs and e is None for h, _, e in sent)
        assert scheduled_load.done_hours(spark, root) == sorted({FIRST_HOUR + h for h in runs})


def test_a_run_that_fails_leaves_nothing(spark, scratch, monkeypatch):
    message = (None, order_json(event_id="a").encode(), "orders", 0, 0, BASE, 0)
    messages, stored = spark.createDataFrame([message], ENVELOPE_SCHEMA), clean_rows(spark, [])
    scheduled_load.new_load(spark, f"{scratch}/load")
    with monkeypatch.context() as broken:
        broken.setattr(scheduled_load.time, "time_ns", lambda: 1 / 0)  # just before the run is published
        try:
            scheduled_load.load_hour(spark, messages, stored, f"{scratch}/load", FIRST_HOUR)
        except ZeroDivisionError:
            pass
    assert scheduled_load.read_loaded(spark, f"{scratch}/load").count() == 0 and not scheduled_load.done_hours(spark, f"{scratch}/load")
    scheduled_load.load_hour(spark, messages, stored, f"{scratch}/load", FIRST_HOUR)
    assert scheduled_load.read_loaded(spark, f"{scratch}/load").count() == 1


def test_products_ordered_together_against_a_plain_count(spark):
    rng = random.Random(2)
    orders = [(f"C{int(rng.paretovariate(0.8)) % 40}", f"P{int(rng.paretovariate(0.7)) % 25}") for _ in range(500)]
    orders += [("all", f"P{i}") for i in range(25)] + [("most", f"P{i}") for i in range(20)] + [(None, "P1"), ("C1", None)]
    buyers = defaultdict(set)
    for c, p in orders:
        if c and p:
            buyers[p].add(c)
    rows = spark.createDataFrame(orders, "customer_id string, product_id string")
    for least in (1, 2, 3):
        want, size = [], Counter()
        alike = [(a, -len(buyers[a] & buyers[b]) / len(buyers[a] | buyers[b]), -len(buyers[a] & buyers[b]), b) for a, b in itertools.permutations(buyers, 2)]
        for a, similarity, customers, b in sorted(alike):
            if -customers >= least and size[a] < 4:
                size[a] += 1
                want.append((a, size[a], b, -customers, -similarity))
        found = baskets.ordered_together(rows, k=4, min_customers=least)
        assert normalize([tuple(r) for r in found.collect()]) == normalize(want)
    assert baskets.ordered_together(rows.where(F.lit(False))).count() == 0


def test_ids_of_a_load_are_not_broadcast(spark):
    rows, ids = clean_rows(spark, [("a", "C-1"), ("b", "C-2")]), clean_rows(spark, [("a", "C-1")])
    for how, left in (("left_anti", ["b"]), ("left_semi", ["a"])):
        found = scheduled_load._with_ids(rows, ids, how)
        assert [r["event_id"] for r in found.collect()] == left
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
