"""Text quality from gradient-boosted trees over document statistics.

Trees grow on histograms of binned statistics and are kept as complete binary
trees in flat arrays, so scoring walks all trees of a batch one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import MAX_TRAINING_ROWS, held_out, training_sample
from orderlens.llm.text import utf8_blocks, word_hashes, words

#: Kinds of bytes that are counted: other control, white space, lower, upper, digit, sentence marks, other ASCII, beyond ASCII.
KINDS = np.array(
    [1 if i in (9, 10, 11, 12, 13, 32) else 0 if i < 32 else 7 if i > 127 else 2 if chr(i).islower() else 3 if chr(i).isupper()
     else 4 if chr(i).isdigit() else 5 if chr(i) in ".,;:?'\"-" else 6 for i in range(256)], np.uint8)
NOT_NEWLINE = np.arange(256) == 10
STATISTICS = 18


def statistics(column: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers per text, over the whole text; zeros for an empty one."""
    out = np.zeros((len(column), STATISTICS))
    for row, data, offsets in utf8_blocks(column):
        n = len(offsets) - 1
        size = np.diff(offsets)
        text = np.repeat(np.arange(n, dtype=np.int32) * 8, size)
        kinds = np.bincount(text + KINDS[data], minlength=8 * n).reshape(n, 8)
        starts, ends, bounds = words(data, offsets)
        count, length = np.diff(bounds), ends - starts
        owner = np.repeat(np.arange(n), count)
        hashes = word_hashes(data, starts, ends)
        tail = KINDS[data[ends - 1]]
        lines, line_ends, line_bounds = words(data, offsets, NOT_NEWLINE)
        line_owner = np.repeat(np.arange(n), np.diff(line_bounds))

        def distinct(values: np.ndarray, owners: np.ndarray, n: int = n) -> np.ndarray:
            keys = np.sort((values >> np.uint64(24)) | (owners.astype(np.uint64) << np.uint64(40)))
            return np.bincount((keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]] >> np.uint64(40)).astype(np.int64), minlength=n)

        some, per_word, n_lines = np.maximum(size, 1), np.maximum(count, 1), np.maximum(np.diff(line_bounds), 1)
        total = np.bincount(owner, length, n)
        out[row : row + n] = np.column_stack([
            np.log1p(size), np.log1p(count), kinds / some[:, None], total / per_word,
            np.sqrt(np.maximum(np.bincount(owner, length.astype(float) ** 2, n) / per_word - (total / per_word) ** 2, 0)),
            np.bincount(owner, tail == 5, n) / per_word, np.bincount(owner, tail == 6, n) / per_word,
            np.bincount(owner, length == 1, n) / per_word, distinct(hashes, owner) / per_word,
            np.log1p(n_lines), distinct(word_hashes(data, lines, line_ends), line_owner) / n_lines,
        ])
    return out


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    feature: np.ndarray  # (trees, inner nodes), nodes in level order
    threshold: np.ndarray
    leaves: np.ndarray  # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row of statistics."""
        total = np.full(len(x), self.base)
        row = np.arange(len(x))
        for feature, threshold, leaves in zip(self.feature, self.threshold, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            total += leaves[node - len(feature)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 3, bins: int = 64, rate: float = 0.1, least: float = 2.0) -> BoostedTrees:
    """Second-order boosting on logistic loss; ``least`` is the smallest sum of curvature that a side of a split needs."""
    n, d = x.shape
    share = np.clip(y.mean() if n else 0.5, 1 / (n + 2), 1 - 1 / (n + 2))
    base, inner = float(np.log(share / (1 - share))), 2**depth - 1
    feature, threshold, leaves = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    if not n:
        return BoostedTrees(base, feature, threshold, leaves)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(d)]
    binned = np.stack([np.searchsorted(e, x[:, j], "left") for j, e in enumerate(edges)])
    total = np.full(n, base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        g, h = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            width, first = 2**level, 2**level - 1
            gain, choice = np.full(width, 1e-6), [(0, np.inf)] * width
            cut = np.full(width, bins)
            for j in range(d):
                cell = (node - first) * bins + binned[j]
                gs = np.bincount(cell, g, width * bins).reshape(width, bins).cumsum(1)
                hs = np.bincount(cell, h, width * bins).reshape(width, bins).cumsum(1)
                ga, ha = gs[:, -1:], hs[:, -1:]
                value = gs**2 / (hs + 1) + (ga - gs) ** 2 / (ha - hs + 1) - ga**2 / (ha + 1)
                value[(hs < least) | (ha - hs < least)] = -1
                value[:, len(edges[j]) :] = -1
                at = value.argmax(1)
                for k in np.flatnonzero(value[np.arange(width), at] > gain):
                    gain[k], choice[k], cut[k] = value[k, at[k]], (j, edges[j][at[k]]), at[k]
            for k, (j, edge) in enumerate(choice):
                feature[t, first + k], threshold[t, first + k] = j, edge
            own = node - first
            node = 2 * node + 1 + (binned[feature[t, node], np.arange(n)] > cut[own])
        leaf = node - inner
        leaves[t] = rate * np.bincount(leaf, g, inner + 1) / (np.bincount(leaf, h, inner + 1) + 1)
        total += leaves[t][leaf]
    return BoostedTrees(base, feature, threshold, leaves)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_TRAINING_ROWS) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled documents; without any, every text scores one half."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for r in statistics(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "x"])

    rows = training_sample(docs, labels, label, max_rows).mapInArrow(scan, "label int, x binary").collect()
    x = np.frombuffer(b"".join(r.x for r in rows)).reshape(-1, STATISTICS)
    return fit(x, np.array([r.label for r in rows], float))


def quality_scores(docs: DataFrame, model: BoostedTrees, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row; a null text scores as an empty one."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array(model.score(statistics(batch.column(2))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], score], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
