"""Property test: Spark's parse of generated payloads equals a pure-Python reading of the rules."""

import datetime as dt
import json
import re

from conftest import envelope_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlens.operators import codec
from orderlens.schema import ORDER_COLUMNS

TS = re.compile(r"^\s*(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?))?(Z|[+-]\d{2}:\d{2})?\s*$")


def _reject(_):
    raise ValueError("non-finite literal")


def plain_python_parse(text):
    """The parsing rules restated in plain Python."""
    empty = dict.fromkeys(ORDER_COLUMNS) | {"event_time": None}
    if text is None:
        return empty
    try:
        obj = json.loads(text, parse_constant=_reject)
    except ValueError:
        return empty
    if not isinstance(obj, dict):
        return empty
    out = {}
    for name in ORDER_COLUMNS:
        v = obj.get(name)
        if name == "quantity":
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out[name] = v if ok else None
        elif name in ("unit_price", "total_amount"):
            if isinstance(v, (int, float)) and not isinstance(v, bool):
                out[name] = float(v)
            elif v in ("NaN", "Infinity", "-Infinity"):
                out[name] = float(v)
            else:
                out[name] = None
        elif v is None:
            out[name] = None
        elif isinstance(v, str):
            out[name] = v
        elif isinstance(v, bool):
            out[name] = "true" if v else "false"
        else:
            out[name] = json.dumps(v) if isinstance(v, (dict, list)) else str(v)
    out["event_time"] = _time(out["event_timestamp"])
    return out


def _time(text):
    if text is None:
        return None
    m = TS.match(text)
    if not m:
        return None
    clock = m.group(2) or "00:00:00"
    zone = m.group(3) or "Z"
    try:
        value = dt.datetime.fromisoformat(f"{m.group(1)}T{clock}{'+00:00' if zone == 'Z' else zone}")
    except ValueError:
        return None
    return value.astimezone(dt.timezone.utc).replace(tzinfo=None)


# Field values of the kinds producers send, including wrong types; made up for the test.
scalar = st.one_of(
    st.none(),
    st.integers(min_value=-(2**33), max_value=2**33),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(lambda f: round(f, 2)),
    st.sampled_from(["SUCCESS", "FAILED", "PENDING", " success", "NaN", "Infinity", "-Infinity", "+INF", "", "3"]),
    st.text(max_size=8),
    st.booleans(),
)
# String fields get no fractional numbers: Spark renders those through Java's
# double formatting (1.0E7), not as the JSON text; producers only send integers there.
text_scalar = st.one_of(
    st.none(),
    st.integers(min_value=-(2**33), max_value=2**33),
    st.sampled_from(["SUCCESS", "FAILED", "PENDING", " success", "", "EVT-1"]),
    st.text(max_size=8),
    st.booleans(),
)
NUMERIC = ("quantity", "unit_price", "total_amount")
stamps = st.sampled_from(
    [
        "2026-11-02 10:15:00",
        "2026-11-02T10:15:00Z",
        "2026-11-02T10:15:00+05:30",
        "2026-11-02 10:15:00.123456",
        "2026-11-02",
        " 2026-11-02 10:15:00 ",
        "2026-11-31",
        "2026-02-30 00:00:00",
        "not-a-time",
        "11/02/2026 10:15:00",
        "2026-11-02 10:15",
    ]
)
order = st.fixed_dictionaries(
    {},
    optional={
        name: stamps if name == "event_timestamp" else scalar if name in NUMERIC else text_scalar
        for name in ORDER_COLUMNS
    }
    | {"Quantity": scalar, "coupon_code": st.text(max_size=5)},
)


def render(d, mode):
    text = json.dumps(d)
    return {
        0: text,
        1: text[: max(1, len(text) // 2)],
        2: f"[{text}]",
        3: text + " x",
        4: "  " + text + "\n",
    }[mode]


payloads = st.lists(st.tuples(order, st.integers(min_value=0, max_value=4)), min_size=1, max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=payloads)
def test_spark_parse_equals_plain_python(spark, batch):
    texts = [render(d, m) for d, m in batch]
    rows = codec.parse_orders(envelope_df(spark, texts)).orderBy("offset").collect()
    for text, row in zip(texts, rows):
        want = _comparable(plain_python_parse(text))
        got = _comparable({k: row[k] for k in want})
        assert got == want, text


def _comparable(values: dict) -> dict:
    return {k: "nan" if isinstance(v, float) and v != v else v for k, v in values.items()}
