"""The keys and values of a JSON object that has no declared schema.

Spark reads an object with unknown keys as a map of text. That keeps repeated keys but
not the types of the values: 5 and "5" look the same, and 1.50 becomes 1.5. So each
string and number is marked before it is read. Numbers are turned into strings that
begin with a mark, and strings get the mark at their end. Only complete JSON numbers in
the place of a value are turned, so text that is no JSON stays unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.payload import JSON_OPTIONS, JSON_WHITESPACE

MARK = "\u0001"
ESCAPED_MARK = r"\u0001"

JSON_INTEGER = r"-?(?:0|[1-9][0-9]*)"
JSON_NUMBER = JSON_INTEGER + r"(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

# A string without escaped quotes, or a number that a value's end follows and no other character of a number precedes.
STRING_OR_NUMBER = rf'"([^"]*)"|(?<![0-9.eE+-])({JSON_NUMBER})(?=[ \t\n\r]*[,}}\]])'


def _marked(text: Column) -> Column:
    # Escaped backslashes and quotes get their long form first, so that each quote left opens or closes a string.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\\u005c")), F.lit("\\\""), F.lit("\\u0022"))
    return F.regexp_replace(plain, STRING_OR_NUMBER, r'"$1\\u0001$2"')


def _entry(key: Column, value: Column) -> Column:
    number = F.substring(value, 2, 1 << 30)
    first = F.left(value, F.lit(1))
    nested = F.replace(F.regexp_replace(value, r'"\\u0001([^"]+)"', "$1"), F.lit(ESCAPED_MARK + '"'), F.lit('"'))
    is_text, is_number = value.endswith(MARK), first == MARK
    kind = (
        F.when(value.isNull(), "null")
        .when(is_text, "string")
        .when(is_number & number.rlike(f"^{JSON_INTEGER}$"), "integer")
        .when(is_number, "number")
        .when(first == "{", "object")
        .when(first == "[", "array")
        .otherwise("boolean")
    )
    text = F.when(is_text, F.left(value, F.length(value) - 1)).when(is_number, number).otherwise(nested)
    return F.struct(F.left(key, F.length(key) - 1).alias("key"), kind.alias("type"), text.alias("text"))


def json_entries(text: Column, in_array: bool = False) -> Column:
    """The top-level entries of ``text`` as an array of (key, type, text), or null if it isn't exactly one JSON object.

    Types are string, integer (written without fraction or exponent, of any size), number,
    boolean, object, array and null. ``text`` is the string itself without escapes, or the
    JSON text of any other value, and null for null. Repeated keys stay, in their order.
    With ``in_array`` the text must be an array that holds exactly one object instead.
    """
    kind = "array<array<map<string,string>>>" if in_array else "array<map<string,string>>"
    read = F.from_json(F.concat(F.lit("["), _marked(text), F.lit("]")), kind, JSON_OPTIONS)
    trimmed = F.btrim(text, F.lit(JSON_WHITESPACE))
    bounds = trimmed.startswith("[") & trimmed.endswith("]") if in_array else trimmed.startswith("{") & trimmed.endswith("}")
    found = F.when(bounds, read)
    if in_array:
        found = F.when(F.size(found) == 1, found.getItem(0))
    entries = F.transform(F.map_entries(found.getItem(0)), lambda e: _entry(e["key"], e["value"]))
    return F.when((F.size(found) == 1) & found.getItem(0).isNotNull(), entries)
