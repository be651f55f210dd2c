"""Shared search for passages that repeat across documents.

Both repeat operators look for windows of a fixed length (in bytes or words) that
occur more than once. Comparing every window would shuffle the corpus many times
over. Instead every window names an anchor, the short gram with the smallest hash
in it. Equal windows name equal anchors, so a window can only repeat if its
anchor's gram does, and neighbouring windows mostly share one anchor. The steps:

1. Collect the distinct anchor grams of each document, each with its surroundings, and
   find those that occur again. Half of a window's rest lies on one side of its anchor, so
   a gram that has other surroundings on both sides elsewhere repeats no window.
2. Around each such anchor, cut out the passage of all windows that name it.
3. Passages meet by gram, where an operator of its own decides which windows repeat.
4. The spans found go back to their documents.

A gram brings one row per document and surroundings to step 1, and copies of whole
documents are set aside before, so no key dominates. The text itself is shuffled
once; all steps that need it read the same exchange.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.text import prefix_sums, span_hashes

NO_ID = -(1 << 63)  # stands for a null id, which sorts first

#: An anchor's code has 32 bits for its gram and 16 for what stands on each side of it. Short hashes shuffle
#: less; those that agree by chance cost a comparison and change no result.
GRAM_SHIFT, SIDE_BITS = 32, 0xFFFF

#: (first row, values to hash, text bounds, function that cuts out the bytes of [start, end)) per block of texts.
Units = Callable[[pa.Array], Iterator[tuple[int, np.ndarray, np.ndarray, Callable[[int, int], bytes]]]]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - width + reach], values[width - reach :]) if width > reach else values


def anchors(values: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, code, first window, last window) for each anchor, over all windows that lie within one text."""
    none = np.zeros(0, np.int64)
    if len(values) < window:
        return none, none, none, none
    sums, at = prefix_sums(values), np.arange(len(values) - gram + 1)
    grams = span_hashes(sums, at, at + gram)
    low = np.uint64(0xFFFFFFFF)
    chosen = sliding_minimum((grams & ~low) | at.astype(np.uint64), window - gram + 1)  # the leftmost of equals
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(chosen)]
    start = np.flatnonzero(np.arange(len(chosen)) + window <= bounds[1:][text])
    if not len(start):
        return none, none, none, none
    anchor = (chosen[start] & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    first = start[new]
    owner, place, reach = text[first], anchor[new], (window - gram + 1) // 2
    left = span_hashes(sums, np.maximum(place - reach, bounds[owner]), place + gram) & np.uint64(SIDE_BITS)
    right = span_hashes(sums, place, np.minimum(place + gram + reach, bounds[owner + 1])) & np.uint64(SIDE_BITS)
    codes = (grams[place] & ~low) | (left << np.uint64(16)) | right
    return owner, codes.view(np.int64), first, start[np.append(new[1:], len(start)) - 1]


def repeat_spans(
    docs: DataFrame, units: Units, window: int, gram: int, within: bool,
    resolve: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], id_col: str, text_col: str,
) -> DataFrame:
    """(doc_id, text, copied, spans) for every row of ``docs``.

    ``within`` says if repeats inside one document count. ``resolve`` gets rows (gram,
    doc, part, at, passage) sorted by gram, doc, at and part, and returns (doc, part, first,
    last) for runs of repeated windows. ``copied`` marks a document whose whole text
    has a smaller id elsewhere; it has no spans. Rows that share an id but not their
    text are documents of their own that count as equally early.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("part", F.hash("text"))
    texts = rows.withColumn("digest", F.sha2("text", 256)).select("doc", "part", "digest")
    firsts = texts.groupBy("digest").agg(F.min("doc").alias("first"))
    copies = texts.join(firsts, "digest").where("doc > first").select("doc", "part").distinct().checkpoint()
    own = rows.join(copies, ["doc", "part"], "left_anti")

    def list_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, values, bounds, _ in units(batch.column(2)):
                text, codes, *_ = anchors(values, bounds, window, gram)
                order = np.lexsort((codes, text))
                text, codes = text[order], codes[order]
                same_text = text[1:] == text[:-1]
                at = np.flatnonzero(np.append(True, ~same_text | (codes[1:] != codes[:-1]))[: len(text)])
                again = np.append(same_text & (codes[1:] >> GRAM_SHIFT == codes[:-1] >> GRAM_SHIFT), False)[at]
                owner = pa.array(row + text[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes[at]), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(again)], ["code", "doc", "part", "again"]
                )

    def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, parts = batch.column(0), batch.column(1)
            offsets = batch.column(3).offsets.to_numpy()
            wanted = batch.column(3).values.to_numpy()
            for row, values, bounds, cut in units(batch.column(2)):
                text, codes, first, last = anchors(values, bounds, window, gram)
                grams = codes >> GRAM_SHIFT
                chosen = []
                for t, s, e in zip(np.arange(len(bounds) - 1), *(np.searchsorted(text, np.arange(len(bounds) - 1), side) for side in ("left", "right")), strict=True):
                    some = wanted[offsets[row + t] : offsets[row + t + 1]]
                    if len(some):
                        chosen.append(s + np.flatnonzero(np.isin(grams[s:e], some)))
                if not chosen:
                    continue
                k = np.concatenate(chosen)
                owner = pa.array(row + text[k])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(grams[k]), docs.take(owner), parts.take(owner), pa.array(first[k] - bounds[text[k]]),
                        pa.array([cut(s, e + window) for s, e in zip(first[k].tolist(), last[k].tolist(), strict=True)], pa.binary()),
                    ],
                    ["gram", "doc", "part", "at", "passage"],
                )

    found = own.select("doc", "part", "text").mapInArrow(list_grams, "code bigint, doc bigint, part int, again boolean")
    gram_of = F.shiftright("code", GRAM_SHIFT)
    left, right = F.shiftright("code", 16).bitwiseAND(F.lit(SIDE_BITS)), F.col("code").bitwiseAND(F.lit(SIDE_BITS))
    grams = found.repartition(gram_of).select("doc", "part", "again", gram_of.alias("gram"), left.alias("left"), right.alias("right"))

    def elsewhere(side: str) -> Column:
        alike = Window.partitionBy("gram", side)
        return F.min("doc").over(alike) != F.max("doc").over(alike)

    shared = elsewhere("left") | elsewhere("right")
    if within:
        shared = shared | F.max("again").over(Window.partitionBy("gram"))
    repeated = grams.withColumn("shared", shared).where("shared")
    wanted = repeated.groupBy("doc", "part").agg(F.collect_list("gram").alias("grams"))
    spans = (
        own.join(wanted, ["doc", "part"])
        .select("doc", "part", "text", "grams")
        .mapInArrow(cut_passages, "gram bigint, doc bigint, part int, at bigint, passage binary")
        .repartition("gram")
        .sortWithinPartitions("gram", "doc", "at", "part")
        .mapInArrow(resolve, "doc bigint, part int, first bigint, last bigint")
        .groupBy("doc", "part")
        .agg(F.collect_list(F.struct("first", "last")).alias("spans"))
    )
    return (
        rows.join(spans, ["doc", "part"], "left")
        .join(copies.withColumn("copied", F.lit(True)), ["doc", "part"], "left")
        .select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id"), "text", F.coalesce("copied", F.lit(False)).alias("copied"), "spans")
    )


def merged(spans: list[dict] | None, window: int) -> list[tuple[int, int]]:
    """Maximal covered runs [start, end) of repeated windows given by first and last start."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["first"], s["last"] + window) for s in spans or []):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out
