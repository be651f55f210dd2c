"""Phrases whose words occur together far more often than apart, per language.

The search works on relations, one phrase length after the other:

1. Count all words, and persist the occurrences of the frequent ones as a relation that
   is sorted by piece of text and position.
2. Join the relation with itself on the piece and the next position, which on sorted
   occurrences is a merge of neighbours, and count the groups of equal phrases.
3. Before phrases grow by a word, a semi-join keeps the occurrences of frequent ones.

Occurrences never leave the task that reads them. Only groups are shuffled, each counted
within its block first, so a very common phrase costs one entry per block. The semi-join is a
filter of fixed size: it keeps every frequent phrase, and the few others that it lets
through fall to the next count.

Words travel as 64-bit ids that also stand for the language. If two words share the id of
a frequent one, all words get new ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.resampling import LOWER
from orderlens.llm.text import mix, prefix_sums, span_hashes, utf8_blocks, words
from orderlens.workspace import new_work_dir, work_root

MAX_WORDS = 3
MIN_COUNT = 10  # phrases that occur less often are not considered
PER_LANGUAGE = 2000
CONTAINED_PERCENT = 50  # a phrase goes if a longer one accounts for this share of its occurrences
NO_LANGUAGE = "und"

FILTER_BITS = 1 << 27  # 16 MB
BLOCK_BYTES = 1 << 20  # texts are read in blocks of about this size
BLOCK_WORDS = 1 << 18  # and the relation in blocks of so many occurrences
WORD_ROWS = 1 << 18  # a task adds up its words in a table of about this many rows
BATCH_ROWS = 1 << 16
PARTS_BITS = 12  # phrases are counted in 4,096 parts by their hash, each in memory by itself

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
WORD_ENDS = PIECE_ENDS.copy()
WORD_ENDS[[0x20, 0x09]] = True


def _word_ids(column: pa.Array, languages: np.ndarray, seed: int, block_bytes: int = BLOCK_BYTES):
    """(first row, bytes, word starts, word ends, first word per text, ids, true where a piece begins) per block of texts."""
    byte_values = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed << 8))
    for row, data, offsets in utf8_blocks(column, block_bytes):
        data = LOWER[data]
        starts, ends, bounds = words(data, offsets, WORD_ENDS)
        language = np.repeat(languages[row : row + len(offsets) - 1], np.diff(bounds))
        ids = mix(span_hashes(prefix_sums(byte_values[data]), starts, ends) + language)
        ids[ids == 0] = 1  # zero is the border between pieces
        piece = np.cumsum(PIECE_ENDS[data])[starts]
        begins = np.append(True, piece[1:] != piece[:-1])[: len(starts)]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        yield row, data, starts, ends, bounds, ids, begins


def _phrase_hash(columns: list[np.ndarray]) -> np.ndarray:
    found = np.zeros(len(columns[0]), np.uint64)
    for ids in columns:
        found = mix(found * np.uint64(31) + ids)
    return found


def _texts(docs: DataFrame, lang_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    return rows.withColumn("lang_hash", F.xxhash64("lang"))


def _languages(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("lang_hash").to_numpy().view(np.uint64)


def _added_up(blocks: list[pa.Table]) -> pa.Table:
    """Word counts of several blocks, one row per word."""
    counts = pa.concat_tables(blocks).group_by(["w0", "lang", "word"], use_threads=False).aggregate([("n", "sum")])
    return counts.rename_columns([c.removesuffix("_sum") for c in counts.column_names]).select(["w0", "lang", "word", "n"]).combine_chunks()


def count_words(texts: DataFrame, seed: int) -> DataFrame:
    """(w0, lang, word, n): occurrences of every word of every language, with the word's id."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            for row, data, starts, ends, bounds, ids, _ in _word_ids(batch.column("text"), _languages(batch), seed):
                distinct, first, n = np.unique(ids, return_index=True, return_counts=True)
                found = [data[s:e].tobytes() for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                owner = row + np.searchsorted(bounds, first, "right") - 1
                yield pa.table(
                    [pa.array(distinct.view(np.int64)), batch.column("lang").take(pa.array(owner)), pa.array(found, pa.binary()).cast(pa.string()), pa.array(n)],
                    ["w0", "lang", "word", "n"],
                )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for block in blocks(batches):
            held.append(block)
            rows += len(block)
            if rows >= 2 * WORD_ROWS:
                held = [_added_up(held)]
                rows = len(held[0])
                if rows >= WORD_ROWS:
                    yield from held[0].to_batches(BATCH_ROWS)
                    held, rows = [], 0
        if held:
            yield from _added_up(held).to_batches(BATCH_ROWS)

    counted = texts.mapInArrow(scan, "w0 bigint, lang string, word string, n bigint")
    return counted.groupBy("w0", "lang", "word").agg(F.sum("n").alias("n"))


def frequent_filter(groups: DataFrame, size: int) -> np.ndarray:
    """A filter of FILTER_BITS bits that is set for every phrase in ``groups`` (columns w0, w1...)."""

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = _phrase_hash([batch.column(i).to_numpy().view(np.uint64) for i in range(size)]) % np.uint64(FILTER_BITS)
            slot, mask = (bit >> np.uint64(6)).view(np.int64), np.uint64(1) << (bit & np.uint64(63))
            yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(mask.view(np.int64))], ["slot", "mask"])

    marked = groups.select(*[f"w{i}" for i in range(size)]).mapInArrow(marks, "slot bigint, mask bigint")
    filled = marked.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()  # at most FILTER_BITS / 64 rows
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[filled.column("slot").to_numpy()] = filled.column("mask").to_numpy().view(np.uint64)
    return out


def _passes(frequent: np.ndarray, columns: list[np.ndarray]) -> np.ndarray:
    bit = _phrase_hash(columns) % np.uint64(FILTER_BITS)
    return (frequent[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def occurrences(texts: DataFrame, frequent: np.ndarray, seed: int) -> DataFrame:
    """The occurrences of frequent words, one row per text: 8-byte word ids by piece and position.

    A zero stands before each piece and in place of each other word, as no frequent
    phrase reaches over either.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, _, _, bounds, ids, begins in _word_ids(batch.column("text"), _languages(batch), seed):
                ids[~_passes(frequent, [ids])] = 0
                shift = np.append(0, np.cumsum(begins))
                laid = np.zeros(len(ids) + shift[-1], np.uint64)
                laid[np.arange(len(ids)) + shift[1:]] = ids
                offsets = 8 * (bounds + shift[bounds])
                rows = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(laid)])
                yield pa.RecordBatch.from_arrays([rows.cast(pa.binary())], ["words"])

    return texts.mapInArrow(scan, "words binary")


def _equal_phrases(columns: list[np.ndarray], n: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Distinct phrases in the order of their hashes, with the sums of ``n``: (hashes, columns, sums)."""
    hashes = _phrase_hash(columns)
    order = np.argsort(hashes)

    def first_of_each() -> tuple[np.ndarray, np.ndarray]:
        same_hash = hashes[order[1:]] == hashes[order[:-1]]
        return same_hash, np.logical_and.reduce([same_hash, *[c[order[1:]] == c[order[:-1]] for c in columns]])

    same_hash, same = first_of_each()
    if (same_hash != same).any():  # different phrases share a hash
        order = np.lexsort([*columns, hashes])
        _, same = first_of_each()
    starts = np.flatnonzero(np.append(True, ~same)[: len(order)])
    first = order[starts]
    return hashes[first], [c[first] for c in columns], np.add.reduceat(n[order], starts) if len(starts) else n[:0]


def packed_phrases(relation: DataFrame, size: int, frequent: np.ndarray | None) -> DataFrame:
    """(part, phrases): the phrases of ``size`` words with their counts, packed per block and part of the hashes.

    ``frequent`` is the filter of phrases that are one word shorter; both a phrase's
    beginning and its end must pass it. Single words have passed theirs already.
    """

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ends, data = batch.column(0).cast(pa.large_binary()).buffers()[1:]
            used = np.frombuffer(ends, np.int64)[[0, batch.num_rows]] // 8
            words = np.frombuffer(data, np.uint64)[used[0] : used[1]]
            for start in range(0, len(words) - size + 1, BLOCK_WORDS):
                ids = words[start : start + BLOCK_WORDS + size - 1]
                # Texts begin with a zero, so neighbours across two texts are never joined.
                shorter = [ids[i : len(ids) - size + 2 + i] for i in range(size - 1)]
                kept = np.logical_and.reduce([s != 0 for s in shorter])
                if frequent is not None:
                    kept[kept] = _passes(frequent, [s[kept] for s in shorter])
                at = np.flatnonzero(kept[:-1] & kept[1:])
                if len(at):
                    yield packs([ids[at + i] for i in range(size)])

    def packs(columns: list[np.ndarray]) -> pa.RecordBatch:
        hashes, columns, n = _equal_phrases(columns, np.ones(len(columns[0]), np.int64))
        part, first = np.unique(hashes >> np.uint64(64 - PARTS_BITS), return_index=True)
        offsets = np.append(first, len(hashes)) * 8 * (size + 1)
        data = np.column_stack([*columns, n.view(np.uint64)])
        packed = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), packed.cast(pa.binary())], ["part", "phrases"])

    return relation.mapInArrow(extend, "part int, phrases binary")


def count_phrases(relation: DataFrame, size: int, frequent: np.ndarray | None, min_count: int) -> DataFrame:
    """(w0, w1..., n) for the :func:`packed_phrases` that occur ``min_count`` times or more.

    Most phrases are rare, so there are nearly as many as occurrences. Shuffled in packs
    and counted part by part, they never become rows.
    """
    names = [f"w{i}" for i in range(size)]

    def counted(packed: list[bytes]) -> pa.RecordBatch:
        rows = np.frombuffer(b"".join(packed), np.uint64).reshape(-1, size + 1)
        _, columns, n = _equal_phrases([rows[:, i] for i in range(size)], rows[:, size].view(np.int64))
        enough = n >= min_count
        return pa.RecordBatch.from_arrays([*[pa.array(c[enough].view(np.int64)) for c in columns], pa.array(n[enough])], [*names, "n"])

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((p, b) for batch in batches for p, b in zip(batch.column("part").to_pylist(), batch.column("phrases").to_pylist(), strict=True))
        for _, packed in groupby(rows, itemgetter(0)):
            yield counted([b for _, b in packed])

    packed = packed_phrases(relation, size, frequent).repartition("part").sortWithinPartitions("part")
    return packed.mapInArrow(count_parts, ", ".join(f"{n} bigint" for n in [*names, "n"]))


def _scored(groups: dict[int, DataFrame], size: int) -> DataFrame:
    """Phrases of ``size`` words with the cut that scores lowest, as ``cut`` (score, k, l, r)."""
    rows = groups[size].withColumnRenamed("n", "a")
    for k in range(1, size):
        for name, first, last in ((f"_l{k}", 0, k), (f"_r{k}", k, size)):
            part = groups[last - first].select(*[F.col(f"w{i}").alias(f"w{first + i}") for i in range(last - first)], F.col("n").alias(name))
            rows = rows.join(part, [f"w{i}" for i in range(first, last)])

    def cut(k: int) -> Column:
        # Counts below 10^15 keep every product within 38 digits.
        a, left, right = (F.col(c).cast("decimal(15,0)") for c in ("a", f"_l{k}", f"_r{k}"))
        score = F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)
        return F.struct(score.cast("bigint").alias("score"), F.lit(k).alias("k"), F.col(f"_l{k}").alias("l"), F.col(f"_r{k}").alias("r"))

    cuts = [cut(k) for k in range(1, size)]
    best = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return rows.select(*[f"w{i}" for i in range(size)], "a", best.alias("cut"))


def _without_contained(phrases: DataFrame, longer: DataFrame, size: int, percent: int) -> DataFrame:
    """Drop phrases that a phrase one word longer holds in at least ``percent`` of their occurrences.

    A phrase two words longer that does so implies one in between that does so too.
    """
    names = [f"w{i}" for i in range(size)]
    ends = [longer.select(*[F.col(f"w{i + s}").alias(n) for i, n in enumerate(names)], "n") for s in (0, 1)]
    covered = ends[0].unionByName(ends[1]).groupBy(*names).agg(F.max("n").alias("_longer"))
    return phrases.join(covered, names, "left").where(F.coalesce(F.col("_longer") * 100 < F.col("a") * percent, F.lit(True))).drop("_longer")


def collocations(
    docs: DataFrame, max_words: int = MAX_WORDS, min_count: int = MIN_COUNT, per_language: int = PER_LANGUAGE,
    contained_percent: int = CONTAINED_PERCENT, lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The best phrases of 2 to ``max_words`` words per language: (lang, rank, phrase, a, l, r, n, score).

    Letters A-Z are lower-cased; phrases do not reach over punctuation or line ends.
    ``a`` counts the phrase and ``n`` all words of its language. A phrase is cut where its
    parts predict it least: ``l`` and ``r`` count these parts and the score is a million
    times a*a / (l*r). A null text reads as empty, a null language as "und"; a repeated row
    counts as often as it occurs; tables without frequent phrases give no rows.
    """
    spark = docs.sparkSession
    work_root(spark)
    texts = _texts(docs, lang_col, text_col)
    folder = new_work_dir(spark, "collocations")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    for seed in count():
        all_words = kept(count_words(texts, seed), f"words-{seed}")
        ids = all_words.groupBy("w0").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        if ids.where((F.col("words") > 1) & (F.col("n") >= min_count)).isEmpty():
            break
    frequent = all_words.where(F.col("n") >= min_count)
    groups = {1: frequent.select("w0", "n")}
    relation = kept(occurrences(texts, frequent_filter(groups[1], 1), seed), "occurrences")
    passing = None
    for size in range(2, max_words + 1):
        groups[size] = kept(count_phrases(relation, size, passing, min_count), f"phrases-{size}")
        if size < max_words:
            passing = frequent_filter(groups[size], size)

    names = frequent.select("w0", "lang", "word")
    found = []
    for size in range(2, max_words + 1):
        phrases = _scored(groups, size)
        if size < max_words:
            phrases = _without_contained(phrases, groups[size + 1], size, contained_percent)
        for i in range(size):
            word = names.select(F.col("w0").alias(f"w{i}"), F.col("word").alias(f"_word{i}"), *(["lang"] if i == 0 else []))
            phrases = phrases.join(word, f"w{i}")
        found.append(phrases.select("lang", F.concat_ws(" ", *[f"_word{i}" for i in range(size)]).alias("phrase"), "a", "cut.l", "cut.r", "cut.score"))
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)

    # A language may hold most phrases, so its best ones are first picked in 64 parts.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    in_part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = rows.withColumn("rank", F.row_number().over(in_part)).where(F.col("rank") <= per_language)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= per_language)
    totals = all_words.groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
