"""Decoding, parsing and encoding of order messages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.payload import (
    fractions_as_written,
    payload_text,
    strict_order_struct,
    strict_text_struct,
    wrapped_order_text,
    wrapped_orders,
)
from orderlens.functions.timeparse import parse_event_time
from orderlens.schema import ORDER_COLUMNS

MESSAGE_ID_COLUMNS = ("topic", "partition", "offset")


def decode_payload(messages: DataFrame, keep: Sequence[str] = MESSAGE_ID_COLUMNS) -> DataFrame:
    """The envelope columns in ``keep`` plus ``payload``: the value as UTF-8 text.

    Nothing is parsed or dropped; a null value stays null.
    """
    return messages.select(*keep, payload_text("value").alias("payload"))


def parse_orders(messages: DataFrame, keep: Sequence[str] = MESSAGE_ID_COLUMNS) -> DataFrame:
    """Parse each message against the fixed order schema and add ``event_time``.

    One row per message. A payload that is not exactly one JSON object gives
    fourteen null fields; the row is kept. ``keep`` names the envelope columns
    to carry along (``value`` and ``timestamp`` may be included).
    """
    text = "_payload_text"
    staged = messages.select(*keep, payload_text("value").alias(text))
    # The fields and the event time come out of generators, which the optimizer neither
    # merges with later projections nor lets row filters pass, so the payload and its time
    # are parsed once per message whatever is selected or filtered afterwards.
    read = staged.select(*keep, text, wrapped_orders(F.col(text)).alias("_parsed"), fractions_as_written(F.col(text)).alias("_fractions"))
    order = strict_order_struct(F.col(text), F.col("_parsed"), F.col("_fractions"))
    orders = read.select(*keep, F.inline_outer(F.array(order)))
    return orders.select("*", F.explode(F.array(parse_event_time("event_timestamp"))).alias("event_time"))


def parse_order_text(messages: DataFrame, keep: Sequence[str] = MESSAGE_ID_COLUMNS) -> DataFrame:
    """Like :func:`parse_orders`, but with the typed struct ``order`` and a second
    struct ``order_text`` holding each field's raw JSON text, plus the payload text.

    Used to find values that are present yet unreadable as their declared type.
    """
    text = F.col("payload")
    staged = messages.select(*keep, payload_text("value").alias("payload"))
    read = staged.select(
        *keep,
        "payload",
        wrapped_orders(text).alias("_parsed"),
        fractions_as_written(text).alias("_fractions"),
        wrapped_order_text(text).alias("_parsed_text"),
    )
    return read.select(
        *keep,
        "payload",
        strict_order_struct(text, F.col("_parsed"), F.col("_fractions")).alias("order"),
        strict_text_struct(text, F.col("_parsed_text")).alias("order_text"),
    )


def encode_orders(orders: DataFrame, keep: Sequence[str] = ("event_id",)) -> DataFrame:
    """Encode typed order rows as UTF-8 JSON payloads (``value`` binary), the inverse of parsing.

    Null fields are omitted; a NaN amount is written as the string "NaN";
    ``event_time`` is not written, since parsing derives it from the text.
    """
    body = F.to_json(F.struct(*[F.col(n) for n in ORDER_COLUMNS]))
    return orders.select(*keep, F.encode(body, "UTF-8").alias("value"))


def payload_problem(value: Column, order: Column) -> Column:
    """'null', 'empty' or 'malformed' for a payload that is not one JSON object; else null."""
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.octet_length(value) == 0, F.lit("empty"))
        .when(order.isNull(), F.lit("malformed"))
    )


def read_orders(messages: DataFrame, keep: Sequence[str] = MESSAGE_ID_COLUMNS) -> DataFrame:
    """The envelope columns in ``keep``, the payload's text and the struct ``order``, null unless it is one JSON object."""
    text = F.col("payload")
    staged = messages.select(*keep, payload_text("value").alias("payload"))
    read = staged.select(*keep, text, wrapped_orders(text).alias("_parsed"), fractions_as_written(text).alias("_fractions"))
    return read.select(*keep, text, strict_order_struct(text, F.col("_parsed"), F.col("_fractions")).alias("order"))


def malformed_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose value cannot be read as one JSON object, with the kind of problem."""
    problem = payload_problem(F.col("value"), F.col("order")).alias("problem")
    read = read_orders(messages, keep=(*MESSAGE_ID_COLUMNS, "value"))
    return read.select(*MESSAGE_ID_COLUMNS, "payload", problem).where(F.col("problem").isNotNull())


def field_type_mismatches(messages: DataFrame) -> DataFrame:
    """Per order field: messages where the key is present with a non-null value
    that does not read as the field's type (for event_timestamp: text whose
    event time cannot be read). Fourteen rows, zero counts included."""
    staged = parse_order_text(messages, keep=()).where(F.col("order").isNotNull())
    counts = []
    for name in ORDER_COLUMNS:
        present = F.col("order_text").getField(name).isNotNull()
        if name == "event_timestamp":
            unreadable = parse_event_time(F.col("order").getField(name)).isNull()
        else:
            unreadable = F.col("order").getField(name).isNull()
        counts.append(F.count_if(present & unreadable).alias(name))
    wide = staged.agg(*counts)
    return wide.unpivot([], ORDER_COLUMNS, "field", "messages").select(
        "field", F.col("messages").cast("long").alias("messages")
    )
