"""Placing messages into micro-batches by offset range, against brute force."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from orderlens.operators import batches
from orderlens.schema import BATCH_OFFSETS_SCHEMA, ENVELOPE_SCHEMA


def _frames(spark):
    # Made-up topic: two partitions; partition 0 has one batch that read a large
    # backlog next to many one-message batches; some offsets were never read.
    t = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    msgs = [(None, b"{}", "orders", p, o, t, 0) for p in (0, 1) for o in range(0, 30000, 7)]
    offs = [("run", 1, 0, 0, 20000, t)]  # the backlog batch
    offs += [("run", 2 + i, 0, 20000 + i, 20001 + i, t) for i in range(0, 5000, 3)]
    offs += [("run", 9000 + i, 1, 100 * i, 100 * i + 40, t) for i in range(0, 300)]
    return spark.createDataFrame(msgs, ENVELOPE_SCHEMA), spark.createDataFrame(offs, BATCH_OFFSETS_SCHEMA)


def _brute(messages: pd.DataFrame, offsets: pd.DataFrame) -> set:
    out = set()
    for m in messages.itertuples():
        hit = offsets[
            (offsets.partition == m.partition) & (offsets.start_offset <= m.offset) & (m.offset < offsets.end_offset)
        ]
        for b in hit.itertuples():
            out.add((m.partition, m.offset, b.batch_id))
    return out


def test_wide_and_narrow_batches_match_brute_force(spark):
    messages, offsets = _frames(spark)
    widest = offsets.agg(F.max(F.col("end_offset") - F.col("start_offset"))).first()[0]
    assert widest > batches.bucket_width(offsets) * batches.FANOUT  # the coarse tier is used
    got = {(r.partition, r.offset, r.batch_id) for r in batches.assign_batches(messages, offsets).collect()}
    want = _brute(messages.toPandas(), offsets.toPandas())
    assert got == want
    missed = {(r.partition, r.offset) for r in batches.assign_batches(messages, offsets, how="left_anti").collect()}
    every = {(r.partition, r.offset) for r in messages.collect()}
    assert missed == every - {(p, o) for p, o, _ in want}
    left = batches.assign_batches(messages, offsets, how="left")
    assert left.count() == len(want) + len(missed)


def test_wide_batch_is_copied_into_few_rows(spark):
    _, offsets = _frames(spark)
    width = batches.bucket_width(offsets)
    wide = offsets.where("batch_id = 1")
    assert batches._spans(wide, width * batches.FANOUT).count() <= 3


def test_watermark_scan_handles_a_burst_against_brute_force(spark):
    """A third of the made-up messages share one broker timestamp; the ranged scan
    must still follow arrival order (timestamp, topic, partition, offset)."""
    import numpy as np

    from orderlens.operators.lateness import watermark_audit

    rng = np.random.default_rng(7)
    base = dt.datetime(2026, 11, 2, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(6000):
        second = 30 if i % 3 == 0 else int(rng.integers(0, 600))
        ts = base + dt.timedelta(seconds=second)
        et = ts - dt.timedelta(seconds=int(rng.choice([0, 30, 150, 400])))
        rows.append(("orders", i % 4, i, ts, et))
    valid = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, event_time timestamp")
    got = {
        r.minute_start.replace(tzinfo=None): (r.valid_messages, r.late_messages)
        for r in watermark_audit(valid, ranges=8).collect()
    }
    pdf = pd.DataFrame(rows, columns=["topic", "partition", "offset", "timestamp", "event_time"])
    pdf = pdf.sort_values(["timestamp", "topic", "partition", "offset"]).reset_index(drop=True)
    et = pdf["event_time"].map(lambda t: int(t.timestamp() * 1_000_000))
    prior = et.cummax().shift(1)
    pdf["late"] = et <= prior - 120_000_000
    pdf["minute"] = pdf["timestamp"].map(lambda t: t.replace(second=0, microsecond=0, tzinfo=None))
    want = {m: (len(g), int(g["late"].sum())) for m, g in pdf.groupby("minute")}
    assert got == want
