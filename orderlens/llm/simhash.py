"""Near-duplicate documents by SimHash, searched with multi-index hashing.

Fingerprints are collapsed to the distinct ones first, so exact copies cost one
row. Each fingerprint is cut into segments, few enough bits apart that two
fingerprints within the allowed distance differ by at most two bits in one of
them. Every fingerprint files itself under that segment's value and under all
values one bit away; two that are within two bits then meet under a common
value, where their complete distance is verified.

A table entry that holds many fingerprints (variants of one text) is searched
breadth first: each one is compared only with those not reached yet, and links
to the smallest of its group are emitted instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.streams import whole_keys
from orderlens.workspace import work_root

BITS = 64


def simhash(text: str | None, shingle_words: int) -> int:
    """Bitwise majority over the XXH64 (seed 42) hashes of all word shingles, repeats included.

    Letters A-Z are lower-cased, words are separated by ASCII white space. A text with
    fewer words than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.array([digest(join(words[i : i + shingle_words]), 42) for i in range(n)], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, 1 << 16):
        part = np.unpackbits(hashes[i : i + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += part.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint bigint), one row per input row; a null text reads as empty."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "doc_id bigint, fingerprint bigint"
    )


def segment_keys(fingerprint: str, max_bits: int) -> F.Column:
    """The table entries of a fingerprint: each segment's value and all values one bit away."""
    segments = -(-(max_bits + 1) // 3)
    edges = [BITS * i // segments for i in range(segments + 1)]
    return F.concat(*[_segment_keys(F.col(fingerprint), i, edges[i], edges[i + 1]) for i in range(segments)])


def _segment_keys(fingerprint: F.Column, segment: int, low: int, high: int) -> F.Column:
    mask = (1 << (high - low)) - 1 if high - low < BITS else -1
    value = F.shiftrightunsigned(fingerprint, low).bitwiseAND(F.lit(mask))
    flips = F.array(*[F.lit(f if f < 1 << 63 else -(1 << 63)).cast("bigint") for f in (0, *(1 << b for b in range(high - low)))])
    return F.transform(flips, lambda flip: F.struct(F.lit(segment).alias("segment"), value.bitwiseXOR(flip).alias("value")))


def _links(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """For each group of distinct fingerprints connected by small distances: the others and its smallest."""
    left = np.sort(prints)
    while len(left) > 1:
        root, left, frontier, found = left[0], left[1:], [left[0]], []
        while frontier and len(left):
            near = np.bitwise_count(left ^ frontier.pop()) <= max_bits
            if near.any():
                new, left = left[near], left[~near]
                found.append(new)
                frontier.extend(new)
        if found:
            yield np.concatenate(found), root


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """(a, b): links that connect all fingerprints within ``max_bits`` of each other, directly or through others."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, rows in whole_keys(batches, ["segment", "value"]):
            found = rows.column("fingerprint").to_numpy().view(np.uint64)
            starts = np.flatnonzero(keys)
            sizes = np.diff(np.append(starts, len(found)))
            pairs = starts[sizes == 2]
            near = pairs[np.bitwise_count(found[pairs] ^ found[pairs + 1]) <= max_bits]
            a, b = [found[near]], [found[near + 1]]
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
                for others, root in _links(found[s : s + n], max_bits):
                    a.append(others)
                    b.append(np.full(len(others), root))
            a, b = np.concatenate(a), np.concatenate(b)
            edges = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)], axis=1), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], ["a", "b"])

    entries = prints.select("fingerprint").distinct().select("fingerprint", F.explode(segment_keys("fingerprint", max_bits)).alias("key"))
    return (
        entries.select("key.segment", "key.value", "fingerprint")
        .repartition("segment", "value")
        .sortWithinPartitions("segment", "value")
        .mapInArrow(scan, "a bigint, b bigint")
    )


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id reachable over links, the document itself
    included. Documents without words have fingerprint zero and link like any
    other. A repeated row gives repeated rows; a null id is kept and takes part,
    but never names a group unless all its ids are null.
    """
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    groups = connected_components(links(prints, max_bits))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    named = smallest.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    names = named.groupBy("component").agg(F.min("first").alias("component_id"))
    return prints.join(named.select("fingerprint", "component"), "fingerprint").join(names, "component").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id.

    Of repeated rows of that id the first by text stays, whatever their other columns
    say. The ids to drop are found first, so the texts are not sorted.
    """
    groups = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    keep = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("doc_id").agg(F.count("*").alias("copies")).checkpoint()
    kept = docs.join(keep.select(F.col("doc_id").alias("_kept"), "copies"), F.col(id_col).eqNullSafe(F.col("_kept")))
    repeated = keep.where("copies > 1").limit(1).count() > 0
    if repeated:
        first = Window.partitionBy("_kept").orderBy(text_col)
        kept = kept.withColumn("_place", F.row_number().over(first)).where("_place = 1").drop("_place")
    return kept.drop("_kept", "copies")
