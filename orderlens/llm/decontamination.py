"""Find passages of benchmark items in documents.

A window as long as an item is fingerprinted with SimHash over its five-word
shingles, repeats included. Fingerprints are looked up by multi-index hashing:
each is cut into eight blocks, items are filed under every block value within the
bits that a block may differ by, so all items within the radius are met. The
similarity of the complete shingle multisets then decides.

A window without any shingle of the item cannot be similar to it. So windows are
laid only where a shingle of some item occurs, aligned with its place in the item,
and the rest of a document costs one table look-up per word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import NOT_ALPHANUMERIC, prefix_sums, span_hashes, utf8_blocks, word_hashes, words

SHINGLE_WORDS = 5
BLOCKS = 8  # of eight bits
FILTER_BITS = 22


def _shingles(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hash of the five words from each word on, first word of each text) per block; case and punctuation don't count."""
    for row, data, offsets in utf8_blocks(pc.utf8_lower(column)):
        starts, ends, bounds = words(data, offsets, NOT_ALPHANUMERIC)
        sums, at = prefix_sums(word_hashes(data, starts, ends)), np.arange(len(starts))
        yield row, span_hashes(sums, at, np.minimum(at + SHINGLE_WORDS, len(starts))), bounds


def _simhash(shingles: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """SimHash of the ``sizes`` shingles from each start on; every occurrence counts."""
    group = np.repeat(np.arange(len(starts)), sizes)
    at = np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[group]
    out = np.zeros(len(starts), np.uint64)
    for bit in range(64):
        ones = np.bincount(group, (shingles[at] >> np.uint64(bit)) & np.uint64(1), len(starts))
        out |= (2 * ones > sizes).astype(np.uint64) << np.uint64(bit)
    return out


class ItemIndex:
    """Look-up tables of one block of benchmark items."""

    def __init__(self, ids: list, texts: list[str], radius: int):
        self.radius = radius
        self.ids, self.shingles = [], []
        for row, hashes, bounds in _shingles(pa.array(texts, pa.string())):
            for i, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                if end - start >= SHINGLE_WORDS:
                    self.ids.append(ids[row + i])
                    self.shingles.append(hashes[start : end - SHINGLE_WORDS + 1])
        sizes = np.array([len(s) for s in self.shingles], np.int64)
        every = np.concatenate([*self.shingles, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        firsts = np.cumsum(sizes) - sizes
        self.seeds = every[order]
        self.offset = (np.arange(len(every)) - np.repeat(firsts, sizes))[order]
        self.size = np.repeat(sizes, sizes)[order]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[(every >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        self.prints = _simhash(every, firsts, sizes)
        near = [m for m in range(256) if bin(m).count("1") <= radius // BLOCKS]
        keys, items = [], []
        for block in range(BLOCKS):
            for m in near:
                keys.append(self._key(sizes, block, (self.prints >> np.uint64(8 * block)) & np.uint64(255) ^ np.uint64(m)))
                items.append(np.arange(len(sizes)))
        keys, items = np.concatenate(keys), np.concatenate(items)
        order = np.argsort(keys, kind="stable")
        self.keys, self.items = keys[order], items[order]

    @staticmethod
    def _key(sizes: np.ndarray, block: int, value: np.ndarray) -> np.ndarray:
        return sizes * (BLOCKS * 256) + block * 256 + value.astype(np.int64)

    def _expand(self, table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of each value in a sorted table: (index of the value, place)."""
        low, high = np.searchsorted(table, values, "left"), np.searchsorted(table, values, "right")
        which = np.repeat(np.arange(len(values)), high - low)
        return which, np.arange(len(which)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[which]

    def matches(self, hashes: np.ndarray, bounds: np.ndarray, similarity: float) -> list[tuple[int, int, int, int, float]]:
        """(text, item, first word, words, similarity) of every window that is similar enough to an item."""
        hit = np.flatnonzero(self.filter[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        which, place = self._expand(self.seeds, hashes[hit])
        text = np.searchsorted(bounds, hit[which], "right") - 1
        start = np.maximum(hit[which] - self.offset[place], bounds[text])
        end = np.minimum(start + self.size[place], bounds[text + 1] - SHINGLE_WORDS + 1)
        windows = np.unique(np.stack([text, start, end, self.size[place]], axis=1)[end > start], axis=0)
        if not len(windows):
            return []
        text, start, end, size = windows.T
        prints = _simhash(hashes, start, end - start)
        pairs = []
        for block in range(BLOCKS):
            which, place = self._expand(self.keys, self._key(size, block, (prints >> np.uint64(8 * block)) & np.uint64(255)))
            pairs.append(which * len(self.ids) + self.items[place])
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.ids))
        near = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
        best: dict[tuple[int, int], tuple[int, int, int, int, float]] = {}
        for w, i in zip(window[near], item[near], strict=True):
            a, b = Counter(hashes[start[w] : end[w]].tolist()), Counter(self.shingles[i].tolist())
            common = (a & b).total()
            score = common / (a.total() + b.total() - common)
            key = (int(text[w]), int(i))
            if score >= similarity and score > best.get(key, (0,) * 5)[4]:
                best[key] = (*key, int(start[w] - bounds[text[w]]), int(end[w] - start[w]) + SHINGLE_WORDS - 1, score)
        return list(best.values())


def _indexes(items: DataFrame, item_id: str, text: str, items_per_pass: int, radius: int) -> Iterator[ItemIndex]:
    """The items in blocks of bounded size, each read to the driver and sent to the tasks in turn."""
    rows = items.select(F.col(item_id).cast("bigint"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator()
    ids, texts = [], []
    for i, t in rows:
        ids.append(i)
        texts.append(t)
        if len(ids) == items_per_pass:
            yield ItemIndex(ids, texts, radius)
            ids, texts = [], []
    if ids:
        yield ItemIndex(ids, texts, radius)


MATCHES = "doc_id bigint, item_id bigint, first_word bigint, n_words bigint, similarity double"


def benchmark_matches(
    docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 23, items_per_pass: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Each document and benchmark item that has a similar passage in it, with the best such passage.

    ``first_word`` and ``n_words`` count runs of letters and digits. Items of fewer
    than five words identify nothing and never match. Documents are scanned once per
    ``items_per_pass`` items. Empty and null texts match nothing; repeated rows of
    either table give repeated matches.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))

    def one_pass(index: ItemIndex) -> DataFrame:
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, found = batch.column(0).to_pylist(), []
                for row, hashes, bounds in _shingles(batch.column(1)):
                    found += [(ids[row + t], index.ids[i], first, n, score) for t, i, first, n, score in index.matches(hashes, bounds, similarity)]
                columns = list(zip(*found, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.float64())],
                    ["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

        return docs.mapInArrow(scan, MATCHES)

    passes = [one_pass(i) for i in _indexes(items, item_id, item_text, items_per_pass, radius)]
    return reduce(DataFrame.union, passes) if passes else docs.sparkSession.createDataFrame([], MATCHES)


def without_benchmark(docs: DataFrame, items: DataFrame, similarity: float = 0.8, radius: int = 23, items_per_pass: int = 20_000, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no passage similar to a benchmark item, with their columns unchanged."""
    position, schema = docs.columns.index(text_col), docs.schema
    for index in _indexes(items, "item_id", "text", items_per_pass, radius):

        def scan(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for row, hashes, bounds in _shingles(batch.column(position)):
                    keep[[row + m[0] for m in index.matches(hashes, bounds, similarity)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(scan, schema)
    return docs
