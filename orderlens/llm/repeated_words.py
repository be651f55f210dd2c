"""Remove word passages that occurred before, by relative Lempel-Ziv parsing.

Passages with a common gram form a reference block. Each passage is factored
greedily against all passages of its block that came before it: a factor is a
stretch copied from one of them, extended as far as both agree. Factors of a
window or more are repeats. A greedy factor can end inside another repeat, so
parsing resumes with the windows that cross its end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.repeats import merged, repeat_spans
from orderlens.llm.text import utf8_blocks, word_hashes, words

WINDOW = 20
GRAM = 5


class ReferenceBlock:
    """The distinct passages seen so far under one gram, indexed by their windows."""

    def __init__(self, window: int):
        self.window = window
        self.passages: set[bytes] = set()
        self.waiting: list[list[bytes]] = []  # not indexed before a second passage asks
        self.places: dict[tuple[bytes, ...], tuple[list[bytes], int]] = {}

    def factors(self, text: bytes) -> list[tuple[int, int]]:
        """Runs (first, last window) of ``text`` that occurred before; the text is added to the block."""
        passage = text.split(b" ")
        last = len(passage) - self.window
        if text in self.passages:
            return [(0, last)]
        self.passages.add(text)
        for known in self.waiting:
            for i in range(len(known) - self.window + 1):
                self.places.setdefault(tuple(known[i : i + self.window]), (known, i))
        self.waiting = [passage]
        found, at = [], 0
        while at <= last:
            place = self.places.get(tuple(passage[at : at + self.window]))
            if place is None:
                at += 1
                continue
            source, start = place
            length = self.window
            while at + length < len(passage) and start + length < len(source) and passage[at + length] == source[start + length]:
                length += 1
            found.append((at, at + length - self.window))
            at += length - self.window + 1
        return found


def _resolver(window: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, block, before = None, ReferenceBlock(window), None
        for batch in batches:
            rows, firsts, lasts = [], [], []
            at = batch.column("at").to_pylist()
            columns = [batch.column(c).to_pylist() for c in ("gram", "doc", "part", "passage")]
            for i, (key, doc, part, passage) in enumerate(zip(*columns, strict=True)):
                place = (key, doc, part, at[i])
                if place == before:  # the same place of a repeated row is no repeat
                    continue
                before = place
                if key != gram:
                    gram, block = key, ReferenceBlock(window)
                for first, last in block.factors(passage):
                    rows.append(i)
                    firsts.append(at[i] + first)
                    lasts.append(at[i] + last)
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(rows), batch.column("part").take(rows), pa.array(firsts, pa.int64()), pa.array(lasts, pa.int64())],
                ["doc", "part", "first", "last"],
            )

    return resolve


def _words(column: pa.Array):
    for row, data, offsets in utf8_blocks(column):
        starts, ends, bounds = words(data, offsets)

        def cut(start: int, end: int, data: np.ndarray = data, starts: np.ndarray = starts, ends: np.ndarray = ends) -> bytes:
            return b" ".join(data[starts[start] : ends[end - 1]].tobytes().split())

        yield row, word_hashes(data, starts, ends), bounds, cut


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or before it in the same document.
    Returns (doc_id, n_words, spans, kept, kept_sha256): ``spans`` are the maximal runs
    of words cut, ``kept`` is the remaining words joined by single spaces. Words are
    separated by ASCII white space and compared unchanged. Null texts have no words.
    Rows with the same id and text are one document: all keep the same words.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            size, runs, kept = [], [], []
            for text, copied, spans in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                found_words = text.encode().split()
                found = ([(0, len(found_words))] if len(found_words) >= window else []) if copied else merged(spans, window)
                size.append(len(found_words))
                runs.append([{"start": a, "end": b} for a, b in found])
                for a, b in reversed(found):
                    del found_words[a:b]
                kept.append(b" ".join(found_words))
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            texts = pa.array([k.decode() for k in kept], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(runs, kind), texts, pa.array(digests, pa.string())],
                ["doc_id", "n_words", "spans", "kept", "kept_sha256"],
            )

    found = repeat_spans(docs, _words, window, GRAM, True, _resolver(window), id_col, text_col)
    return found.mapInArrow(cut, "doc_id bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, kept string, kept_sha256 string")
