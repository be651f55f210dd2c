"""Gate and monitor rules on single made-up messages."""

import datetime as dt

from conftest import envelope_df, order_json
from pyspark.sql import functions as F

from orderlens.operators import codec, quality


def verdicts(spark, payloads):
    parsed = codec.parse_orders(envelope_df(spark, payloads))
    return [r.is_bad_record for r in quality.validate_orders(parsed).orderBy("offset").collect()]


def test_gate_rules(spark):
    cases = [
        (order_json(), False),
        (order_json(event_type=...), False),
        (order_json(coupon_code="X"), False),
        (order_json(shipping_city=""), False),
        (order_json(order_id=5), False),
        (order_json(total_amount="NaN"), False),
        (order_json(payment_status="FAILED"), False),
        (order_json(quantity=0), True),
        (order_json(total_amount=0), True),
        (order_json(unit_price=-1), True),
        (order_json(payment_status="PENDING"), True),
        (order_json(payment_status="success"), True),
        (order_json(payment_status=" SUCCESS"), True),
        (order_json(payment_status=None), True),
        (order_json(event_timestamp="not-a-time"), True),
        (order_json(customer_id=...), True),
        ("ping", True),
        (None, True),
    ]
    assert verdicts(spark, [c for c, _ in cases]) == [want for _, want in cases]


def test_failed_rules_lists_every_breach_in_order(spark):
    parsed = codec.parse_orders(
        envelope_df(spark, [order_json(quantity=0, unit_price=-1, payment_status="x", customer_id=None), "ping"])
    )
    rows = quality.failed_rules(parsed).orderBy("offset").collect()
    assert rows[0].failed_rules == [
        "missing_customer_id",
        "quantity_not_positive",
        "unit_price_not_positive",
        "payment_status_not_allowed",
    ]
    assert rows[1].failed_rules[0] == "missing_event_id" and rows[1].failed_rules[-1] == "missing_event_time"
    assert len(rows[1].failed_rules) == 13


def test_monitor_flags_and_clock(spark):
    clock = dt.datetime(2024, 1, 1, 0, 2, 1, tzinfo=dt.timezone.utc)
    payloads = [
        order_json(event_timestamp="2024-01-01 00:00:01"),  # exactly 120 s behind: not late
        order_json(event_timestamp="2024-01-01 00:00:00"),  # 121 s behind: late
        order_json(payment_status=None),  # bad, not invalid status
        order_json(unit_price=-1),  # no flag for unit_price
        order_json(event_timestamp="not-a-time"),  # bad, not late
        order_json(quantity=0, total_amount=0, payment_status="PENDING"),
    ]
    parsed = codec.parse_orders(envelope_df(spark, payloads)).withColumn("clock", F.lit(clock))
    rows = quality.monitor_flags(parsed, "clock").orderBy("offset").collect()
    flags = [tuple(r[c] for c in quality.MONITOR_FLAG_COLUMNS) for r in rows]
    assert flags == [
        (0, 0, 0, 0, 0),
        (0, 0, 0, 0, 1),
        (1, 0, 0, 0, 0),
        (0, 0, 0, 0, 0),
        (1, 0, 0, 0, 0),
        (0, 1, 1, 1, 0),
    ]


def test_valid_plus_quarantined_equals_all(spark, sf_small):
    from orderlens.plans import orders

    total = orders.parse_orders(spark, sf_small).count()
    assert orders.valid_orders(spark, sf_small).count() + orders.quarantine_rows(spark, sf_small).count() == total


def test_null_ids_count_as_duplicates(spark):
    from orderlens.operators import batches

    payloads = [order_json(event_id=None), order_json(event_id=None), order_json()]
    parsed = codec.parse_orders(envelope_df(spark, payloads)).withColumn("clock", F.current_timestamp())
    flagged = quality.monitor_flags(parsed, "clock").withColumn("k", F.lit(1))
    row = batches.quality_counts(flagged, ["k"]).collect()[0]
    assert row.raw_record_count == 3 and row.unique_event_id_count == 1 and row.duplicate_events_count == 2
