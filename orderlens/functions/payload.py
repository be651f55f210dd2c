"""Strict reading of a JSON order payload.

A payload counts only when it is exactly one complete JSON object. Spark's
``from_json`` stops after the first value and ignores what follows, so the
text is wrapped as a one-element JSON array: trailing text, a second object or
a truncated object then make the whole array unreadable, and a payload that is
an array, a bare literal or plain text yields no object element. The same
single parse gives the typed fields, with Spark's per-field rules: a wrongly
typed value becomes null and the other fields survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlens.schema import ORDER_SCHEMA, ORDER_TEXT_SCHEMA

# Characters JSON treats as white space between tokens.
JSON_WHITESPACE = " \t\n\r"

# Text forms of non-finite amounts that the order format allows.
NON_FINITE_TEXT = r'"(NaN|Infinity|-Infinity)"'

# Standard JSON only: no single quotes, no bare NaN or Infinity.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

AMOUNTS = ("unit_price", "total_amount")
TEXT_FIELDS = tuple(f.name for f in ORDER_SCHEMA.fields if isinstance(f.dataType, T.StringType))

# A number with a fraction or an exponent in a field that is read as text.
FRACTION = r"-?[0-9]+(?:\.[0-9]+(?:[eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+)"
FRACTION_IN_TEXT_FIELD = rf'"(?:{"|".join(TEXT_FIELDS)})"\s*:\s*{FRACTION}'
# Such a number after any name but an amount's. It is far quicker to look for, and few payloads have one.
FRACTION_ELSEWHERE = rf':(?=\s*-?[0-9]+[.eE])(?<!"(?:{"|".join(AMOUNTS)})":)'


def payload_text(value: Column | str = "value") -> Column:
    """The payload bytes as UTF-8 text; invalid byte sequences become U+FFFD, null stays null."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))


def _wrapped(text: Column, schema: T.StructType) -> Column:
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), T.ArrayType(schema), JSON_OPTIONS)


def _is_one_object(text: Column, parsed: Column) -> Column:
    """True when the text held exactly one complete JSON object."""
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))

    def in_braces(c: Column) -> Column:
        return c.startswith("{") & c.endswith("}")

    # Trimming reads the whole text, so it is left to payloads that need it.
    return (F.size(parsed) == 1) & parsed.getItem(0).isNotNull() & (in_braces(text) | in_braces(trimmed))


def _amount(text: Column, item: Column, name: str) -> Column:
    """An amount; a quoted NaN, Infinity or -Infinity, which strict reading leaves null, is restored."""
    word = F.regexp_extract(text, rf'"{name}"\s*:\s*{NON_FINITE_TEXT}', 1)
    return F.coalesce(item.getField(name), word.try_cast("double"))


def fractions_as_written(text: Column) -> Column:
    """Per text field, the JSON text of a number with a fraction, which Spark would rewrite; null if no field has one."""
    found = F.struct(*[F.nullif(F.regexp_extract(text, rf'"{n}"\s*:\s*({FRACTION})', 1), F.lit("")).alias(n) for n in TEXT_FIELDS])
    return F.when(text.rlike(FRACTION_ELSEWHERE) & text.rlike(FRACTION_IN_TEXT_FIELD), found)


def wrapped_orders(text: Column) -> Column:
    """``text`` parsed as a JSON array of order objects (the payload wrapped in brackets)."""
    return _wrapped(text, ORDER_SCHEMA)


def strict_order_struct(text: Column, parsed: Column | None = None, fractions: Column | None = None) -> Column:
    """The order struct parsed from ``text``, or null when the text is not one JSON object.

    Returns a struct with the fourteen order fields. Fields that are absent,
    JSON null or of the wrong type are null. ``parsed`` and ``fractions`` may pass in
    :func:`wrapped_orders` and :func:`fractions_as_written` of the text, computed in an
    earlier projection; the code for each row then stays small enough to be compiled.
    """
    if parsed is None:
        parsed = _wrapped(text, ORDER_SCHEMA)
    if fractions is None:
        fractions = fractions_as_written(text)
    item = parsed.getItem(0)

    def value(name: str) -> Column:
        if name in AMOUNTS:
            return _amount(text, item, name)
        return F.coalesce(fractions.getField(name), item.getField(name)) if name in TEXT_FIELDS else item.getField(name)

    return F.when(_is_one_object(text, parsed), F.struct(*[value(n).alias(n) for n in ORDER_SCHEMA.names]))


def wrapped_order_text(text: Column) -> Column:
    """``text`` parsed as a JSON array of objects with every order field read as text."""
    return _wrapped(text, ORDER_TEXT_SCHEMA)


def strict_text_struct(text: Column, parsed: Column | None = None) -> Column:
    """Each of the fourteen order fields as raw text (JSON null and absent give null),
    or null when the text is not one JSON object. Numbers and nested values keep
    their JSON text. ``parsed`` may pass in :func:`wrapped_order_text` of the text."""
    if parsed is None:
        parsed = _wrapped(text, ORDER_TEXT_SCHEMA)
    return F.when(_is_one_object(text, parsed), parsed.getItem(0))
