"""Find secrets in texts by their form and by how hard they are to guess.

Three known forms are matched by pattern: values assigned to a credential name,
cloud access keys and long hexadecimal strings. Other values that stand behind a
credential word are judged by guess cost: the cheapest way to compose the value
from common words, dates, repeats, keyboard walks and brute-force characters,
found by dynamic programming. Costly values are secrets too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "guess")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # a run is matched from its start, so shorter runs need no match of their own

#: A credential word, alone or as a part of an underscore or camel-case name.
CREDENTIAL = re.compile(
    r"""(?-i:(?<![A-Za-z0-9])|(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z]))"""
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|(?:api|private|access|auth)[ _-]?key)"""
    r"""(?-i:(?![A-Za-z])|(?<=[a-z])(?=[A-Z]))""",
    re.I | re.A,
)

#: A name and what links it to a value.
NAMED = re.compile(r"""\b((?:(?:api|private|access|auth)[ -])?\w+)["']?(?:\x20*(?:=>|:=|[:=])\x20*|\x20+(?:is|was)\x20+)["']?""", re.I | re.A)

#: A value goes up to the next white space or quote.
VALUE = re.compile(r"""[^\s"']{6,}""")

#: Words and fragments that people build passwords from, most common first.
COMMON = (
    "password pass admin root user login test guest welcome master secret letmein monkey dragon shadow sunshine princess "
    "football baseball iloveyou love hello abc qwerty changeme default example sample demo temp trustno superman batman "
    "summer winter spring autumn monday friday january december company office server database access system manager"
).split()
RANK = {word: math.log10(i + 2) for i, word in enumerate(COMMON)}
LONGEST = max(map(len, COMMON))

KEYBOARD = ("`1234567890-=", "qwertyuiop[]\\", "asdfghjkl;'", "zxcvbnm,./")
NEXT_KEY = {a + b for row in KEYBOARD for a, b in zip(row, row[1:], strict=False)} | {b + a for row in KEYBOARD for a, b in zip(row, row[1:], strict=False)}

DATE = re.compile(r"(?:19|20)\d\d(?:[-./]?(?:0[1-9]|1[0-2])(?:[-./]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-./]?(?:0[1-9]|1[0-2])[-./]?(?:19|20)\d\d")
LEET = str.maketrans("4310$5@7", "aeiossat")

#: Guesses, as a power of ten, above which a value in credential context counts as a secret.
MIN_COST = 9.0


def guess_cost(value: str) -> float:
    """Power of ten of the guesses needed for ``value`` by its cheapest segmentation.

    Runs (repeats and keyboard walks) are found once from left to right and every
    other segment has a bounded length, so the cost is linear in the value's length.
    """
    lower, n = value.lower(), len(value)
    plain = lower.translate(LEET)
    best = [0.0] + [math.inf] * n
    repeat = walk = 0  # where the run that ends at the current character began
    for i in range(n):
        if i and lower[i] != lower[i - 1]:
            repeat = i
        if i and lower[i - 1 : i + 1] not in NEXT_KEY:
            walk = i
        c = value[i]
        # single characters: letters follow the habits of language and cost less than chance
        alone = 1.0 if c.isdigit() else 0.6 if c.isalpha() and c.islower() and i and value[i - 1].islower() else 1.45 if c.isascii() else 2.0
        best[i + 1] = min(best[i + 1], best[i] + alone)
        if i - repeat >= 2:
            best[i + 1] = min(best[i + 1], best[repeat] + 1.5 + math.log10(i - repeat + 1))
        if i - walk >= 2:
            best[i + 1] = min(best[i + 1], best[walk] + 1.7 + math.log10(i - walk + 1))
        for length in range(3, LONGEST + 1):
            word = plain[i : i + length]
            if word in RANK and i + length <= n:
                variant = 0.0 if value[i : i + length] == word else 0.7
                best[i + length] = min(best[i + length], best[i] + 0.5 + RANK[word] + variant)
        if c.isdigit() and (date := DATE.match(value, i)):
            best[date.end()] = min(best[date.end()], best[i] + (2.1 if date.end() - i == 4 else 4.4))
    return best[n]


def find_secrets(text: str | None, min_cost: float = MIN_COST) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start and then by kind; null reads as empty.

    Matches of a known form are all kept, also where forms overlap. A guess-cost span
    is added unless one of them holds all of it.
    """
    text = text or ""
    found = [("hex", *m.span()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    known, at = list(found), 0
    for m in NAMED.finditer(text):
        if m.end() < at or not CREDENTIAL.search(m[1]) or not (value := VALUE.match(text, m.end())):
            continue
        at = value.end()
        start, end = value.start(), value.start() + len(value[0].rstrip(".,;:!?)]}"))
        if not any(s <= start and end <= e for _, s, e in known) and guess_cost(text[start:end]) >= min_cost:
            found.append(("guess", start, end))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0]), x[2]))


def secret_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_cost: float = MIN_COST) -> DataFrame:
    """(doc_id, spans array<struct<kind, start, end>>) for every row; no secret gives an empty array."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py(), min_cost)] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, spans array<struct<kind:string,start:bigint,end:bigint>>")


def span_digests(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the known forms and the list of all spans, from ``secret_spans``."""

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> F.Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "guess")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def redacted(docs: DataFrame, mask: str = "[secret]", text_col: str = "text", min_cost: float = MIN_COST) -> DataFrame:
    """``docs`` with every secret value replaced by ``mask``; other columns and texts without secrets are unchanged."""
    position = docs.columns.index(text_col)

    def clean(text: str | None) -> str | None:
        spans = find_secrets(text, min_cost)
        if not spans:
            return text
        parts, at = [], 0
        for _, start, end in spans:
            if start >= at:
                parts += [text[at:start], mask]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([clean(t.as_py()) for t in batch.column(position)], batch.column(position).type)
            yield batch.set_column(position, batch.schema.field(position), texts)

    return docs.mapInArrow(scan, docs.schema)
