"""Bringing back orders that were rejected for their writing or dropped by the stream.

* :func:`repair_quarantine` mends quarantined messages whose values are right but
  wrongly written, and appends them to the clean store.
* :func:`dropped_orders` finds valid orders that the streaming job leaves out without a
  trace: late ones, and those whose event id was used before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.functions.json_entries import JSON_INTEGER, JSON_NUMBER, json_entries
from orderlens.functions.payload import payload_text
from orderlens.functions.timeparse import parse_event_time
from orderlens.operators import quality, store
from orderlens.operators.dedup import ARRIVAL_ORDER, first_arrival
from orderlens.operators.lateness import late_verdicts
from orderlens.schema import CLEAN_COLUMNS, ENVELOPE_SCHEMA, ORDER_FIELDS

#: What a quarantined message keeps, so that it can be read again: its place in the topic, its key and its payload.
QUARANTINED = ["key", "value", *ARRIVAL_ORDER]
QUARANTINE_SCHEMA = T.StructType([ENVELOPE_SCHEMA[c] for c in QUARANTINED])

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NON_FINITE = "NaN|Infinity|-Infinity"


def _entry(entries: Column, name: str) -> Column:
    """The entry for a field: its exact key, or else the only key that differs from it in ASCII case alone.

    Of a repeated key the last value counts, as in parsing.
    """
    exact = F.filter(entries, lambda e: e["key"] == name)
    alike = F.filter(entries, lambda e: e["lower_key"] == name)
    one_key = F.size(F.array_distinct(F.transform(alike, lambda e: e["key"]))) == 1
    return F.try_element_at(F.when(F.size(exact) > 0, exact).when(one_key, alike), F.lit(-1))


def _value(entry: Column, name: str, kind: T.DataType) -> Column:
    """An entry's value as the field's type; a number may be written as text."""
    text = entry["text"]
    if name == "payment_status":
        return F.upper(F.trim(text))
    if isinstance(kind, T.StringType):
        return text
    form = f"^(?:{JSON_INTEGER})$" if isinstance(kind, T.IntegerType) else f"^(?:{JSON_NUMBER}|{NON_FINITE})$"
    return F.when(entry["type"].isin("integer", "number", "string") & text.rlike(form), text.try_cast(kind))


def mend_orders(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse messages like ``codec.parse_orders``, but read past slips of the producer's writing.

    An array that holds exactly one object counts as that object, a field may have its key
    in other ASCII case, quantity and amounts may be JSON numbers in quotes, and the payment
    status may have spaces around it and be in lower case. Nothing else is changed.
    """
    text = F.col("_text")
    entries = F.coalesce(json_entries(text), json_entries(text, in_array=True))
    # Keys are turned into lower case here, once each, as every field searches all of them.
    entries = F.transform(entries, lambda e: e.withField("lower_key", F.translate(e["key"], UPPER, LOWER)))
    read = messages.select(*keep, payload_text("value").alias("_text")).select(*keep, entries.alias("_entries"))
    # One entry per field first, so that the searches are not repeated for every later use of a value.
    found = read.select(*keep, F.inline_outer(F.array(F.struct(*[_entry(F.col("_entries"), n).alias(n) for n, _ in ORDER_FIELDS]))))
    # The values and the event time come out of generators too, so each is read once, whatever uses it later.
    order = found.select(*keep, F.inline_outer(F.array(F.struct(*[_value(F.col(n), n, t).alias(n) for n, t in ORDER_FIELDS]))))
    return order.select("*", F.explode(F.array(parse_event_time("event_timestamp"))).alias("event_time"))


def repair_quarantine(spark: SparkSession, store_path: str, quarantine: str) -> DataFrame:
    """Mend the messages published in ``quarantine`` and append what is new to the clean store.

    Appended is, per event id that the store lacks, the first mended message by arrival.
    Messages that stay bad are published as the new quarantine. The store comes first: after
    a stop in between, the next run finds the ids stored, appends nothing and goes on.
    Returns the appended rows.
    """
    held = store.read_current(spark, quarantine, QUARANTINE_SCHEMA)
    checked = quality.validate_orders(mend_orders(held, keep=QUARANTINED)).persist()  # mended once for both tables
    appended = store.append_to_store(spark, first_arrival(quality.valid_rows(checked, keep=ARRIVAL_ORDER)), store_path)
    store.rewrite_atomically(spark, checked.where("is_bad_record").select(*QUARANTINED), quarantine)
    checked.unpersist()
    return appended


def dropped_orders(valid: DataFrame, stored: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Valid orders that neither ``stored`` nor the stream's clean rows hold, once each, with the ``reason``.

    ``valid`` has the valid messages with their arrival columns. The stream keeps, per event
    id that isn't stored yet, the first message that isn't late. Orders are compared as whole
    rows, in which nulls equal each other and so do NaNs. The reason is "late" if all messages
    of an order are late, else "reused_id": another order had its event id before.

    Whole rows meet in one aggregation instead of a join, so resends collapse before the shuffle.
    """
    judged = late_verdicts(valid, delay_seconds)
    fresh = judged.where(~F.col("is_late")).join(stored.select("event_id"), "event_id", "left_anti")
    known = first_arrival(fresh).unionByName(stored.select(*CLEAN_COLUMNS))
    rows = judged.select(*CLEAN_COLUMNS, "is_late", F.lit(False).alias("known")).unionByName(
        known.select(*CLEAN_COLUMNS, F.lit(True).alias("is_late"), F.lit(True).alias("known"))
    )
    orders = rows.groupBy(*CLEAN_COLUMNS).agg(F.bool_and("is_late").alias("late"), F.bool_or("known").alias("known"))
    return orders.where(~F.col("known")).select(*CLEAN_COLUMNS, F.when(F.col("late"), "late").otherwise("reused_id").alias("reason"))
