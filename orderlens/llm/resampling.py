"""Importance resampling: draw the documents that read most like a target set.

Words and runs of words are hashed into a fixed number of buckets. How much more
frequent a bucket is in the target than in the corpus is its gain, held in one
array; a document's weight is the mean gain of its features. Gumbel noise added to
the weights turns "the highest scores" into a draw without replacement.

The corpus is never sorted to find the highest scores. The scores are persisted, and
exact counts over them close in on the score, and among equal scores on the id, of the
last document drawn. Only the drawn rows are sorted, in ranges, to number them.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text import NOT_ALPHANUMERIC, utf8_blocks, words
from orderlens.workspace import work_root

BUCKETS = 10_000
MAX_WORDS = 2  # features are runs of one to so many words
MIN_WORDS = 20  # shorter documents are scored but never drawn
LAST_ID = (1 << 63) - 1

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_ALL_ONES = np.uint32(0xFFFFFFFF)
_LONG_WORD = 64


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1).astype(np.uint32)
    return table


CRC_TABLE = _crc_table()


def _crc_on(state: np.ndarray, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 states continued over one span of ``data`` each, one byte of all spans at a time."""
    state = state.copy()
    for i in np.flatnonzero(lengths > _LONG_WORD):
        span = data[starts[i] : starts[i] + lengths[i]].tobytes()
        state[i] = zlib.crc32(span, int(state[i] ^ _ALL_ONES)) ^ 0xFFFFFFFF
    left = np.flatnonzero((lengths > 0) & (lengths <= _LONG_WORD))
    at = 0
    while len(left):
        now = state[left]
        state[left] = CRC_TABLE[(now ^ data[starts[left] + at]) & 255] ^ (now >> 8)
        at += 1
        left = left[lengths[left] > at]
    return state


def features(column: pa.Array, buckets: int, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, words per text, text of each feature, bucket of each feature) per block of texts."""
    for row, data, offsets in utf8_blocks(column):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets, NOT_ALPHANUMERIC)
        counts, lengths = np.diff(bounds), ends - starts
        text = np.repeat(np.arange(len(counts)), counts)
        state = _crc_on(np.full(len(starts), _ALL_ONES), data, starts, lengths)
        owners, found = [text], [state]
        for run in range(2, max_words + 1):
            state = state[:-1]
            spaced = CRC_TABLE[(state ^ 32) & 255] ^ (state >> 8)
            state = _crc_on(spaced, data, starts[run - 1 :], lengths[run - 1 :])
            inside = text[: len(state)] == text[run - 1 :]
            owners.append(text[: len(state)][inside])
            found.append(state[inside])
        yield row, counts, np.concatenate(owners), ((np.concatenate(found) ^ _ALL_ONES) % np.uint32(buckets)).astype(np.int64)


def bucket_counts(docs: DataFrame, buckets: int = BUCKETS, max_words: int = MAX_WORDS, text_col: str = "text") -> np.ndarray:
    """How many features of all ``docs`` fall into each bucket. A task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for *_, bucket in features(batch.column(0), buckets, max_words):
                total += np.bincount(bucket, minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, np.int64)
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log ratio of its smoothed share in the target and in the corpus, floored."""
    s_all, t_all = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    ratios = ((t + 1) * s_all / ((s + 1) * t_all) for s, t in zip(corpus.tolist(), target.tolist(), strict=True))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, the same in every run for one id and seed; a null id counts as empty text."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 4294967296)))


def importance_scores(
    docs: DataFrame, gains: np.ndarray, seed: int, max_words: int = MAX_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score), one row per input row.

    A null text reads as empty; a text without words has weight 0.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for row, counts, text, bucket in features(batch.column(1), len(gains), max_words):
                rows = slice(row, row + len(counts))
                n_words[rows] = counts
                n_features[rows] = np.bincount(text, minlength=len(counts))
                total[rows] = np.bincount(text, gains[bucket], len(counts)).astype(np.int64)
            weight = total // np.maximum(n_features, 1)
            drawn = np.array([noise(i, seed) for i in batch.column(0).to_pylist()], np.int64)
            arrays = [batch.column(0), *map(pa.array, (n_words, n_features, weight, weight + drawn))]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_features", "weight", "score"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"
    )


def cutoff(rows: DataFrame, column: str, wanted: int) -> int:
    """The greatest value that at least ``wanted`` rows (1 or more) reach in ``column``.

    Bisection by exact counts over all rows. Each job counts at 15 thresholds, which
    settles four halvings of the interval, so any bigint takes at most 16 jobs.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        steps = sorted({low + (high - low + 1) * i // 16 for i in range(1, 16)} - {low})
        reached = rows.agg(*[F.count_if(F.col(column) >= F.lit(s)) for s in steps]).first()
        enough = [s for s, n in zip(steps, reached, strict=True) if n >= wanted]
        short = [s for s, n in zip(steps, reached, strict=True) if n < wanted]
        low, high = max([low, *enough]), min([high, *(s - 1 for s in short)])
    return low


def draw(scored: DataFrame, percent: int, min_words: int = MIN_WORDS) -> DataFrame:
    """``scored`` plus ``rank``: 1, 2, 3... for the drawn rows from the highest score down, null for the others.

    Drawn are ``percent`` of the documents with at least ``min_words`` words, rounded
    down. Equal scores go to the smaller id, a null id last; of rows equal in both, any.
    """
    work_root(scored.sparkSession)
    columns = scored.columns
    # The order of ids is turned round without overflow, so that "greater first" holds for both columns.
    rows = scored.withColumn("_tie", F.bitwise_not(F.coalesce("doc_id", F.lit(LAST_ID)))).checkpoint()
    able = F.col("n_words") >= min_words
    wanted = rows.where(able).count() * percent // 100
    unranked = F.lit(None).cast("bigint").alias("rank")
    if not wanted:
        return rows.select(*columns, unranked)
    score = cutoff(rows.where(able), "score", wanted)
    above = rows.where(able & (F.col("score") > score)).count()
    tie = cutoff(rows.where(able & (F.col("score") == score)), "_tie", wanted - above)
    chosen = able & ((F.col("score") > score) | ((F.col("score") == score) & (F.col("_tie") >= F.lit(tie))))

    order = [F.desc("score"), F.desc("_tie")]
    ranges = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (
        rows.where(chosen).repartitionByRange(ranges, *order).sortWithinPartitions(*order)
        .withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    )
    # A place holds the number of the range above bit 33 and the row's number in it below.
    numbered = placed.withColumn("_range", F.shiftright("_place", 33))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy("_range").count()  # one row per range
    firsts = sizes.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    rank = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    ranked = numbered.join(F.broadcast(firsts), "_range").select(*columns, F.when(rank <= wanted, rank).alias("rank"))
    return rows.where(~chosen).select(*columns, unranked).unionByName(ranked)


def resample_scores(
    docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7, buckets: int = BUCKETS, max_words: int = MAX_WORDS,
    id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """Every document with its weight towards ``target``, its score and, if drawn, its rank.

    Empty tables are fine on either side: without a target all gains follow the corpus alone.
    A repeated row counts, and can be drawn, as often as it occurs.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, max_words, text_col), bucket_counts(target, buckets, max_words, target_text_col))
    return draw(importance_scores(docs, gains, seed, max_words, id_col, text_col), percent)


def resampled(docs: DataFrame, scores: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` whose id was drawn in ``scores``, with all their columns."""
    drawn = scores.where(F.col("rank").isNotNull()).select(F.col("doc_id").alias("_drawn_id")).distinct()
    return docs.join(drawn, docs[id_col].cast("bigint").eqNullSafe(drawn["_drawn_id"]), "left_semi")
