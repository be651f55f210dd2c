"""Toxicity scores from a factorization machine over hashed terms.

The machine has a weight per term and a short vector per term; the product of two
terms' vectors is the weight of their meeting in one text, which a linear model
cannot learn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.labelled import MAX_TRAINING_ROWS, held_out, training_sample
from orderlens.llm.text import NOT_ALPHANUMERIC, utf8_blocks, word_hashes, words

LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], np.uint8)


def term_hashes(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, term hashes, first term of each text) per block; terms are lower-cased runs of letters and digits."""
    for row, data, offsets in utf8_blocks(column):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets, NOT_ALPHANUMERIC)
        yield row, word_hashes(data, starts, ends), bounds


@dataclass(frozen=True)
class FactorizationMachine:
    terms: np.ndarray  # sorted hashes
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # one row per term

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of toxicity per text, by the distinct known terms it holds; the whole text counts."""
        out = np.full(len(column), self.bias)
        for row, hashes, bounds in term_hashes(column):
            n = len(bounds) - 1
            if len(self.terms) and len(hashes):
                at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
                known = np.flatnonzero(self.terms[at] == hashes)
                text = np.searchsorted(bounds, known, "right") - 1
                present = np.unique(text * len(self.terms) + at[known])
                text, term = np.divmod(present, len(self.terms))
                out[row : row + n] += np.bincount(text, self.weights[term], n)
                for f in self.factors.T:
                    out[row : row + n] += 0.5 * (np.bincount(text, f[term], n) ** 2 - np.bincount(text, f[term] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(out, -30, 30)))


class Presence:
    """Which text holds which term, as a sparse matrix of ones; entries are ordered by text."""

    def __init__(self, text: np.ndarray, term: np.ndarray, texts: int, terms: int):
        self.term, self.texts = term, texts
        self.filled, self.text_starts = np.unique(text, return_index=True)
        self.by_term = text[np.argsort(term, kind="stable")]
        self.count = np.bincount(term, minlength=terms)
        self.term_starts = np.cumsum(self.count) - self.count

    def per_text(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros((self.texts, values.shape[1]), values.dtype)
        out[self.filled] = np.add.reduceat(values[self.term], self.text_starts, axis=0)
        return out

    def per_term(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values[self.by_term], self.term_starts, axis=0)


def meetings(held: Presence, labels: np.ndarray, rank: int, rounds: int = 30) -> np.ndarray:
    """First factors: the directions in which terms meet more often in toxic texts than each term alone explains.

    They are the leading eigenvectors of the terms' joint occurrence, weighted by
    label and without its diagonal. From small random factors, terms that tell
    nothing on their own would hardly be learnt.
    """
    rng, error = np.random.default_rng(0), labels - labels.mean()
    share = held.count / held.texts
    spread = np.sqrt(share * (1 - share) + 1e-9)
    alone = (held.per_term(error[:, None])[:, 0] * (1 - 2 * share)) / spread**2

    def apply(q: np.ndarray) -> np.ndarray:
        scaled = q / spread[:, None]
        by_text = (held.per_text(scaled) - share @ scaled) * error[:, None]
        return (held.per_term(by_text) - share[:, None] * by_text.sum(0)) / spread[:, None] - alone[:, None] * q

    q = np.linalg.qr(rng.normal(size=(len(share), min(2 * rank, len(share)))))[0]
    for _ in range(rounds):
        q = np.linalg.qr(apply(q))[0]
    values, vectors = np.linalg.eigh(q.T @ apply(q))
    found = q @ vectors[:, np.argsort(-values)[:rank]]
    out = np.zeros((len(share), rank))
    out[:, : found.shape[1]] = 0.5 * found / np.maximum(np.abs(found).max(0), 1e-12)
    return out


def fit(text: np.ndarray, term: np.ndarray, labels: np.ndarray, terms: np.ndarray, rank: int = 4, rounds: int = 150, penalty: float = 0.04, pair_penalty: float = 0.4) -> FactorizationMachine:
    """Fit by full-batch Adam on logistic loss; ``text`` and ``term`` say which text holds which term.

    First a penalty on weights and on whole vectors brings those of terms that tell
    nothing, alone or with others, to zero. The rest are then fitted longer with a tenth of it.
    Vectors have a penalty of their own, ``pair_penalty``, as there are far more pairs than terms
    and they fit chance more easily.
    """
    n, d = len(labels), len(terms)
    share = np.clip(labels.mean() if n else 0.5, 1 / (n + 2), 1 - 1 / (n + 2))
    bias, theta = float(np.log(share / (1 - share))), np.zeros((d, 1 + rank), np.float32)
    if d:
        theta[:, 1:] = meetings(Presence(text, term, n, d), labels, rank)
    for first, shrink in ((True, 1 / np.sqrt(n + 1)), (False, 0.1 / np.sqrt(n + 1))):
        used = np.flatnonzero(theta.any(axis=1) | first)
        if not len(used):
            break
        place = np.full(len(theta), -1)
        place[used] = np.arange(len(used))
        here = place[term] >= 0
        text, term, terms, theta = text[here], place[term[here]], terms[used], theta[used]
        held, free = Presence(text, term, n, len(terms)), (theta != 0) | first
        mean, var = np.zeros_like(theta), np.zeros_like(theta)
        for step in range(1, (rounds if first else 3 * rounds) + 1):
            linear = theta.copy()
            linear[:, 0] -= 0.5 * (theta[:, 1:] ** 2).sum(1)
            sums = held.per_text(linear)
            logit = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2).sum(1)
            error = ((1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels) / n).astype(np.float32)
            sums[:, 0] = 1
            gradient = held.per_term(sums * error[:, None])
            gradient[:, 1:] += (1e-3 - gradient[:, :1]) * theta[:, 1:]
            mean = 0.9 * mean + 0.1 * gradient
            var = 0.99 * var + 0.01 * gradient**2
            rate = 0.05 / (np.sqrt(var / (1 - 0.99**step)) + 1e-4)
            theta -= free * rate * mean / (1 - 0.9**step)
            theta[:, 0] = np.sign(theta[:, 0]) * np.maximum(np.abs(theta[:, 0]) - rate[:, 0] * penalty * shrink, 0)
            length = np.sqrt((theta[:, 1:] ** 2).sum(1))
            theta[:, 1:] *= np.maximum(1 - rate[:, 1:].mean(1) * pair_penalty * shrink / np.maximum(length, 1e-9), 0)[:, None]
            bias -= 0.2 * float(error.sum())
    kept = theta.any(axis=1)
    return FactorizationMachine(terms[kept], bias, theta[kept, 0].astype(float), theta[kept, 1:].astype(float))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``max_rows`` labelled documents and all terms that at least three of them hold.

    Without labelled documents every text scores one half.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for _, hashes, bounds in term_hashes(batch.column(1)):
                sets += [np.unique(hashes[s:e]).tobytes() for s, e in zip(bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["label", "terms"])

    rows = training_sample(docs, labels, label, max_rows).mapInArrow(scan, "label int, terms binary").collect()
    y = np.array([r.label for r in rows], np.float32)
    sets = [np.frombuffer(r.terms, np.uint64) for r in rows]
    everything = np.concatenate([*sets, np.zeros(0, np.uint64)])
    terms, index, count = np.unique(everything, return_inverse=True, return_counts=True)
    texts = np.repeat(np.arange(len(rows)), [len(s) for s in sets])
    column = np.where(count >= 3, np.cumsum(count >= 3) - 1, -1)[index]
    return fit(texts[column >= 0], column[column >= 0], y, terms[count >= 3])


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row; a null or empty text gets the model's base rate."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(model.score(batch.column(2)))], ["doc_id", "held_out", "score"])

    rows = docs.select(F.col(id_col).alias("doc_id"), held_out(id_col).alias("held_out"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {kind}, held_out boolean, score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    position = docs.columns.index(text_col)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch.column(position)) < threshold))

    return docs.mapInArrow(scan, docs.schema)
