"""Score documents by cross-entropy difference between two n-gram models.

One model is estimated on target documents, one on all documents. Both predict every
word on its own and after the word before it, over one vocabulary of all words. The
lower a document's mean difference in loss, the more it reads like the target.

* A document's own counts are left out of both models while it is scored. Otherwise
  a target document would look likely only because the target model has seen it.
* Background counts are scaled to the target's size, so that both models are equally
  sure of what they have seen and smoothing favours neither.

The loss of a word is a sum of terms that each need one count. So every word and pair
can be looked up on its own: the counts of the most frequent ones, a bounded number,
are sent to all tasks, and the rest are added up in one shuffle, whose groups are small
because frequent ones never travel. Every count is exact, whichever way it is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderlens.llm.text import mix, utf8_blocks, word_hashes, words

MOST = 1 << 19  # words and pairs whose counts are sent to all tasks; changes the work, not the result
PRIOR = 0.5  # added to every count
CHUNK = 1 << 22  # words and pairs among which a task looks for frequent ones at a time
SPARE_BITS = np.uint64(8)  # keys are cut to 56 bits to shuffle less; even among a trillion pairs hardly any two share one
EDGE = np.uint64(0)  # stands before the first and after the last word
UNIT = 2.0**-32  # losses are added up as whole multiples, so their order does not matter


def _events(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(first row, keys, text of each key, words per text) per block; keys of words are odd, those of pairs even."""
    for row, data, offsets in utf8_blocks(column):
        starts, ends, bounds = words(data, offsets)
        word, size = word_hashes(data, starts, ends), np.diff(bounds)
        text = np.repeat(np.arange(len(size)), size)
        filled = np.flatnonzero(size)
        # the edge and then the words of each text, so that neighbours are pairs; the next text's edge ends a text
        line = np.insert(word, bounds[filled], EDGE)
        pair = mix(mix(line.copy()) + np.append(line[1:], EDGE))
        keys = (np.concatenate([word | np.uint64(1 << 8), pair & ~np.uint64(1 << 8)]) >> SPARE_BITS).view(np.int64)
        yield row, keys, np.concatenate([text, np.insert(text, bounds[filled], filled)]), size


def _place(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in a sorted table; the table's length where it is missing."""
    if not len(table):
        return np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return np.where(table[at] == keys, at, len(table))


@dataclass(frozen=True)
class Counts:
    """What all tasks know of the corpus; columns 0 and 1 are the target and all documents."""

    keys: np.ndarray  # the most frequent words and pairs, ascending
    counts: np.ndarray
    words: np.ndarray  # number of words
    texts: np.ndarray  # number of texts that have words
    vocabulary: int  # distinct words, estimated to about one percent

    @property
    def scale(self) -> np.ndarray:
        """What a count of either model is multiplied with."""
        return np.array([1.0, self.words[0] / max(self.words[1], 1)])

    @property
    def spread(self) -> float:
        """The prior of all words together, one unseen or the edge included."""
        return PRIOR * (self.vocabulary + 1)

    def losses(self, n: np.ndarray, is_word: np.ndarray) -> np.ndarray:
        """What a word or pair that occurs ``n`` times adds to both losses.

        A word is predicted once by itself, and its count divides that of the pair it begins.
        """
        n = n * self.scale
        return -np.log(n + PRIOR) + is_word[:, None] * np.log(n + self.spread)


def corpus_counts(docs: DataFrame, most: int = MOST) -> Counts:
    """Find the most frequent words and pairs of (text, is_target) and count them; a null mark means no target."""

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
            key, n = np.unique(np.concatenate(parts), return_counts=True)
            often = n > n.sum() / most  # true in some chunk for whatever is as frequent in the corpus
            kept = often | (key & 1 == 1)
            return pa.RecordBatch.from_arrays([pa.array(key[kept]), pa.array(np.where(often, n, 0)[kept])], ["key", "n"])

        held, size = [], 0
        for batch in batches:
            for _, keys, *_ in _events(batch.column(0)):
                held.append(keys)
                size += len(keys)
                if size >= CHUNK:
                    yield summed(held)
                    held, size = [], 0
        if held:
            yield summed(held)

    seen = Observation()
    word = F.when(F.col("key").bitwiseAND(F.lit(1)) == 1, F.col("key"))
    found = docs.select("text").mapInArrow(candidates, "key bigint, n bigint").observe(seen, F.approx_count_distinct(word, 0.01).alias("words"))
    top = found.where("n > 0").groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(most)
    table = np.sort(top.select("key").checkpoint().toArrow()["key"].to_numpy())  # as a table, the best are found in a task and not in the driver

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, len(table) + 2), np.int64)  # the last two places count words and texts
        for batch in batches:
            marked = batch.column(1).fill_null(False).to_numpy(zero_copy_only=False)
            for row, keys, text, size in _events(batch.column(0)):
                at, target = _place(table, keys), marked[row : row + len(size)]
                for total, chosen, sizes in ((n[0], at[target[text]], size[target]), (n[1], at, size)):
                    total[:-2] += np.bincount(chosen, minlength=len(table) + 1)[: len(table)]
                    total[-2:] += sizes.sum(), np.count_nonzero(sizes)
        at = np.flatnonzero(n[1])
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), *map(pa.array, n[:, at])], ["at", "target", "every"])

    counted = docs.select("text", "is_target").mapInArrow(count, "at int, target bigint, every bigint")
    rows = counted.groupBy("at").agg(F.sum("target").alias("target"), F.sum("every").alias("every")).toArrow()
    n = np.zeros((len(table) + 2, 2))
    n[rows["at"].to_numpy()] = np.stack([rows["target"].to_numpy(), rows["every"].to_numpy()], axis=1)
    return Counts(table, n[:-2], n[-2], n[-1], seen.get["words"] if n[-2, 1] else 0)  # nothing is observed in an empty table


def cross_entropy_difference(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "is_target", most: int = MOST) -> DataFrame:
    """(doc_id, n_words, target_loss, background_loss, difference) for every row, in nats per prediction.

    Each document is scored against all others of ``docs``; those with a true
    ``target_col`` are the target. A text of n words has 2n + 1 predictions: each word
    alone, each after the one before, and the end. Null texts and texts without words
    score zero throughout. Repeated rows count as documents of their own.
    """
    target = F.coalesce(F.col(target_col), F.lit(False))
    # rows that are alike share a mark and so a score; its last bit says if they are target documents
    mark = F.xxhash64(F.col(id_col), F.col(text_col)).bitwiseAND(F.lit(-2)).bitwiseOR(target.cast("bigint"))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), target.alias("is_target"), mark.alias("mark"))
    known = corpus_counts(rows, most)
    unseen = known.losses(np.zeros((2, 2)), np.array([False, True]))
    names = ["key", "mark", "own", "n_words", "target", "background"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row per text with what is known at once (own = 0), and one per rare word or pair of it."""
        for batch in batches:
            marks = batch.column(1).to_numpy()
            for row, keys, text, size in _events(batch.column(0)):
                order = np.lexsort((keys, text))
                keys, text = keys[order], text[order]
                first = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (text[1:] != text[:-1]))[: len(keys)])
                own = np.diff(np.append(first, len(keys)))
                keys, text, is_word = keys[first], text[first], (keys[first] & 1).astype(bool)
                here = marks[row : row + len(size)]
                itself = np.stack([here & 1, np.ones_like(here)], axis=1)  # which models hold the document
                at = _place(known.keys, keys)
                often = at < len(known.keys)
                loss = unseen[is_word.astype(int)]
                loss[often] = known.losses(known.counts[at[often]] - own[often, None] * itself[text[often]], is_word[often])
                total = np.stack([np.bincount(text, own * part, len(size)) for part in loss.T], axis=1)
                total += size[:, None] * np.log((known.words - size[:, None] * itself) * known.scale + known.spread)
                total += np.log((known.texts - itself) * known.scale + known.spread)
                total = np.rint(np.where(size[:, None] > 0, total, 0) / UNIT).astype(np.int64)
                rare, none = np.flatnonzero(~often), np.zeros((~often).sum(), np.int64)
                columns = [(here, keys[rare]), (here, here[text[rare]]), (np.zeros_like(here), own[rare]), (size, none), (total[:, 0], none), (total[:, 1], none)]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in columns], names)

    found = rows.select("text", "mark").mapInArrow(scan, ", ".join(f"{c} bigint" for c in names))
    same, in_target = Window.partitionBy("key"), F.col("mark").bitwiseAND(F.lit(1))
    others = found.select("*", (F.sum("own").over(same) - F.col("own")).alias("n"), (F.sum(F.col("own") * in_target).over(same) - F.col("own") * in_target).alias("n_target"))
    is_word = F.col("key").bitwiseAND(F.lit(1)) == 1

    def seen_elsewhere(n: F.Column) -> F.Column:
        """By how much the loss differs from that of an unseen word or pair."""
        more = F.when(is_word, F.log1p(n / known.spread)).otherwise(0.0) - F.log1p(n / PRIOR)
        return F.when(F.col("own") > 0, F.rint(F.col("own") * more / UNIT).cast("bigint")).otherwise(0)

    sums = (
        others.where("own = 0 or n > 0")
        .select(
            "mark", "n_words", (F.col("own") == 0).cast("bigint").alias("copies"),
            (F.col("target") + seen_elsewhere(F.col("n_target"))).alias("target"),
            (F.col("background") + seen_elsewhere(F.col("n") * float(known.scale[1]))).alias("background"),
        )
        .groupBy("mark")
        .agg(*[F.sum(c).alias(c) for c in ("n_words", "copies", "target", "background")])
    )

    def mean(total: str) -> F.Column:
        return F.when(F.col("n_words") > 0, F.col(total) * UNIT / (2 * F.col("n_words") + F.col("copies"))).otherwise(0.0).alias(f"{total}_loss")

    scored = rows.select("doc_id", "mark").join(sums, "mark")
    return scored.select("doc_id", (F.col("n_words") / F.col("copies")).cast("bigint").alias("n_words"), mean("target"), mean("background")).withColumn(
        "difference", F.col("target_loss") - F.col("background_loss")
    )
