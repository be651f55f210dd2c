"""Remove byte passages that an earlier document already has, by suffix buckets.

Suffixes that start in passages with a common gram are put into buckets by their
first bytes. Buckets are refined by sorting on the bucket numbers of the suffixes
further on, which doubles the depth each time, until one bucket holds exactly the
suffixes that agree over a whole window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlens.llm.repeats import merged, repeat_spans
from orderlens.llm.text import BYTE_VALUES, utf8_blocks

WINDOW = 50
GRAM = 16
FIRST_BYTES = 8


def suffix_buckets(data: np.ndarray, depth: int) -> np.ndarray:
    """A bucket number per position; two are equal exactly if the next ``depth`` (8 or more) bytes are."""
    reached = FIRST_BYTES
    padded = np.append(data, np.zeros(FIRST_BYTES, np.uint8))
    heads = np.ndarray((max(0, len(data) - reached + 1),), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    buckets = np.unique(heads, return_inverse=True)[1]
    while reached < depth and len(buckets):
        step = min(reached, depth - reached)
        pointers = buckets[:-step] * (int(buckets.max()) + 1) + buckets[step:]
        buckets = np.unique(pointers, return_inverse=True)[1]
        reached += step
    return buckets


def repeated_windows(grams: np.ndarray, docs: np.ndarray, passages: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(passage, first, last) for runs of windows that also start in a passage of a smaller document.

    The passages are distinct and ``docs`` has the smallest document of each.
    """
    none = np.zeros(0, np.int64)
    _, gram, size = np.unique(grams, return_inverse=True, return_counts=True)
    contested = np.flatnonzero(size[gram] > 1)
    if not len(contested):
        return none, none, none
    lengths = np.array([len(passages[i]) for i in contested])
    buckets = suffix_buckets(np.frombuffer(b"".join(passages[i] for i in contested), np.uint8), window)
    starts = np.cumsum(lengths) - lengths
    windows = lengths - window + 1
    owner = np.repeat(np.arange(len(contested)), windows)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    bucket = buckets[starts[owner] + offset]
    order = np.lexsort((docs[contested][owner], bucket))
    head = np.append(True, bucket[order][1:] != bucket[order][:-1])
    earliest = np.empty(len(order), np.int64)
    earliest[order] = docs[contested][owner][order][np.flatnonzero(head)[np.cumsum(head) - 1]]
    hit = np.flatnonzero(earliest < docs[contested][owner])
    if not len(hit):
        return none, none, none
    new = np.append(True, (np.diff(hit) > 1) | (owner[hit][1:] != owner[hit][:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hit)) - 1
    return contested[owner[hit[first]]], offset[hit[first]], offset[hit[last]]


def _resolver(window: int):
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # distinct passages of the gram that the last batch ended in, each with its smallest document
        held_gram, held_docs, held = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in batches:
            if not batch.num_rows:
                continue
            n = len(held)
            gram = np.concatenate([held_gram, batch.column("gram").to_numpy()])
            doc = np.concatenate([held_docs, batch.column("doc").to_numpy()])
            coded = pa.chunked_array([pa.array(held, pa.binary()), batch.column("passage")]).combine_chunks().dictionary_encode()
            code, distinct = coded.indices.to_numpy(), coded.dictionary.to_pylist()
            _, first = np.unique(code, return_index=True)  # rows are sorted by document, so the first one has the smallest
            smallest = doc[first]
            passage, start, end = repeated_windows(gram[first], smallest, distinct, window)
            # rows behind another document with the same passage repeat as a whole, the others where their windows do
            at, parts = batch.column("at").to_numpy(), batch.column("part").to_numpy()
            length = np.array([len(p) for p in distinct])
            whole = np.flatnonzero(doc[n:] > smallest[code[n:]])
            rest = np.flatnonzero(doc[n:] == smallest[code[n:]])
            low, high = np.searchsorted(passage, code[n:][rest], "left"), np.searchsorted(passage, code[n:][rest], "right")
            row = np.repeat(rest, high - low)
            run = np.arange(len(row)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)
            rows = np.concatenate([whole, row])
            firsts = np.concatenate([at[whole], at[row] + start[run]])
            lasts = np.concatenate([at[whole] + length[code[n:][whole]] - window, at[row] + end[run]])
            yield pa.RecordBatch.from_arrays([pa.array(doc[n:][rows]), pa.array(parts[rows]), pa.array(firsts), pa.array(lasts)], ["doc", "part", "first", "last"])
            open_gram = np.flatnonzero(gram[first] == gram[-1])
            held_gram, held_docs, held = gram[first][open_gram], smallest[open_gram], [distinct[i] for i in open_gram]

    return resolve


def _bytes(column: pa.Array):
    for row, data, offsets in utf8_blocks(column):
        yield row, BYTE_VALUES[data], offsets, lambda start, end, data=data: data[start:end].tobytes()


def without_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``window``-byte string that also starts in a document with a smaller id.

    Returns (doc_id, n_bytes, spans, kept binary, kept_sha256); ``spans`` are the maximal
    runs that were cut. Strings are judged on the input, overlaps count, and matches
    never cross documents. Null texts read as empty; texts shorter than a window stay.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            size, runs, kept = [], [], []
            for text, copied, spans in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                data = text.encode()
                found = ([(0, len(data))] if len(data) >= window else []) if copied else merged(spans, window)
                parts = [data[a:b] for (_, a), (b, _) in zip([(0, 0), *found], [*found, (len(data), 0)], strict=True)]
                size.append(len(data))
                runs.append([{"start": a, "end": b} for a, b in found])
                kept.append(b"".join(parts))
            digests = [hashlib.sha256(k).hexdigest() for k in kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(runs, kind), pa.array(kept, pa.binary()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "spans", "kept", "kept_sha256"],
            )

    found = repeat_spans(docs, _bytes, window, GRAM, False, _resolver(window), id_col, text_col)
    return found.mapInArrow(cut, "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary, kept_sha256 string")
