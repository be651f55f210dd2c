"""MinHash fingerprints of documents, their likeness, and near-duplicate search with bands."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.components import connected_components
from orderlens.llm.streams import whole_keys
from orderlens.llm.text import mix, shingle_hashes, utf8_blocks, word_hashes, words

SHINGLE_WORDS = 5
PERMUTATIONS = 128
NO_ID = -(1 << 63)  # stands for a null id, which sorts first
BLOCK = 1 << 17  # shingle hashes of a block stay in the processor's cache

#: Multiply-add permutations of the 32-bit integers; an odd factor makes each one a bijection.
FACTORS = (mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
SHIFTS = mix(np.arange(1001, 1001 + PERMUTATIONS, dtype=np.uint64)).astype(np.uint32)


def signatures(column: pa.Array) -> np.ndarray:
    """One row of ``PERMUTATIONS`` 16-bit minima per text; all ones for a text without words."""
    out = np.full((len(column), PERMUTATIONS), 0xFFFF, np.uint16)
    for row, data, offsets in utf8_blocks(column, BLOCK):
        starts, ends, bounds = words(data, offsets)
        shingles, firsts = shingle_hashes(word_hashes(data, starts, ends), bounds, SHINGLE_WORDS)
        filled = np.flatnonzero(np.diff(firsts))
        if not len(filled):
            continue
        hashes, at = (shingles >> np.uint64(32)).astype(np.uint32), firsts[:-1][filled]
        permuted = np.empty_like(hashes)
        for k in range(PERMUTATIONS):
            np.multiply(hashes, FACTORS[k], out=permuted)
            np.add(permuted, SHIFTS[k], out=permuted)
            out[row + filled, k] = np.minimum.reduceat(permuted, at) >> np.uint32(16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal minima per row: the estimated Jaccard similarity of the shingle sets."""
    return (a == b).mean(axis=1)


def _hex(prints: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes().hex() for row in prints], pa.string())


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranges_per_partition: int = 4) -> DataFrame:
    """Rows sorted by id within ranges, so that each document is followed by the next one.

    Columns: part, tail, doc_id, text. The last document of a range is followed by a
    copy of the next range's first one with ``tail`` set; after the last document
    overall comes the first. Range borders are quantiles of the ids, so the text is
    shuffled once and no task gets more than its share.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    n = ranges_per_partition * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit(i / n) for i in range(1, n)])
    known = F.coalesce("doc_id", F.lit(NO_ID))
    least, borders = docs.agg(F.min(known), F.percentile_approx(known, steps, F.lit(20 * n))).first()
    borders = np.array(sorted({b for b in borders or [] if b > least}), np.int64)
    heads = np.append(borders, NO_ID if least is None else least)
    before = np.arange(len(heads))  # the range that each head follows; the overall first follows the last range

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy()
            part = np.searchsorted(borders, ids, "right")
            heading = np.flatnonzero(np.isin(ids, heads))
            order = {int(h): int(b) for h, b in zip(heads, before, strict=True)}
            tails = np.array([order[int(ids[i])] for i in heading], np.int64)
            for rows, parts, tail in ((batch, part, False), (batch.take(pa.array(heading)), tails, True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(parts, pa.int32()), pa.array(np.full(len(parts), tail)), *rows.columns], ["part", "tail", "doc_id", "text"]
                )

    return (
        docs.mapInArrow(scan, "part int, tail boolean, doc_id bigint, text string")
        .repartition("part")
        .sortWithinPartitions("part", "tail", "doc_id", "text")
    )


def edited_fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and an edited version of it, and say how alike they are.

    The edited text replaces the last half of the code points (rounded down) by the
    first as many of the next document in id order; after the last comes the first.
    A null text reads as empty; two texts without words are fully alike. Rows with
    equal ids follow each other in text order; rows with a null id come first and
    count as the smallest.
    """
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last document so far, which waits for its next one
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            n = rows.num_rows - 1
            held = rows.slice(n).to_batches()[0]
            part, tail = rows.column("part").to_numpy(), rows.column("tail").to_numpy()
            full = np.flatnonzero(~tail[:n] & (part[:n] == part[1:]))
            if not len(full):
                continue
            texts = [t or "" for t in rows.column("text").to_pylist()]
            edited = []
            for i in full:
                text, half = texts[i], len(texts[i]) // 2
                edited.append(text[: len(text) - half] + texts[i + 1][:half])
            own, new = signatures(pa.array(texts, pa.large_string())), signatures(pa.array(edited, pa.large_string()))
            columns = [
                rows.column("doc_id").take(pa.array(full)).combine_chunks(),
                pa.array([len(texts[i]) for i in full], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                _hex(own[full]),
                _hex(new),
                pa.array(likeness(own[full], new)),
                pa.array(likeness(own[full], own[full + 1])),
            ]
            yield pa.RecordBatch.from_arrays([c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns], names)

    schema = "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return with_next_text(docs, id_col, text_col).mapInArrow(scan, schema)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, bands: int = 32, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, class_id): documents connected by five-word shingle sets of Jaccard ``similarity`` or more.

    Exact copies are collapsed first. Texts whose signatures agree in a whole band
    meet in one bucket; there the similarity of their complete shingle sets is
    verified, comparing each text only with those not reached yet, so a bucket of
    variants gives one link per text and not all pairs. ``class_id`` is the smallest
    id of the group. Texts without words are copies of each other only if equal.
    """
    width = PERMUTATIONS // bands
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.sha2("text", 256))
    firsts = docs.groupBy("digest").agg(F.min("doc_id").alias("node"), F.min("text").alias("text"))

    def band_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in utf8_blocks(batch.column(1), BLOCK):
                starts, ends, bounds = words(data, offsets)
                shingles, at = shingle_hashes(word_hashes(data, starts, ends), bounds, SHINGLE_WORDS)
                nodes = batch.column(0).slice(row, len(at) - 1)
                keys = signatures(batch.column(1).slice(row, len(at) - 1)).reshape(len(nodes), bands, width)
                filled = np.flatnonzero(np.diff(at))
                sets = pa.array([np.unique(shingles[at[i] : at[i + 1]]).tobytes() for i in filled], pa.binary())
                for band in range(bands):
                    key = pa.array([keys[i, band].tobytes() for i in filled], pa.binary())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(filled), band, np.int32)), key, nodes.take(pa.array(filled)), sets], ["band", "key", "node", "shingles"]
                    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for new, rows in whole_keys(batches, ["band", "key"], rows=10_000):
            starts = np.append(np.flatnonzero(new), len(new))
            nodes, links = rows.column("node").to_pylist(), []
            for s, e in zip(starts, starts[1:], strict=False):
                if e - s < 2:
                    continue
                sets = {i: np.frombuffer(rows.column("shingles")[int(i)].as_py(), np.uint64) for i in range(s, e)}
                left = list(sets)
                while left:
                    frontier = [left.pop()]
                    while frontier and left:
                        i, far = frontier.pop(), []
                        for j in left:
                            common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                            if common >= similarity * (len(sets[i]) + len(sets[j]) - common):
                                frontier.append(j)
                                links.append((nodes[i], nodes[j]))
                            else:
                                far.append(j)
                        left = far
            yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], pa.schema([("a", pa.int64()), ("b", pa.int64())]))

    buckets = firsts.select("node", "text").mapInArrow(band_rows, "band int, key binary, node bigint, shingles binary")
    links = buckets.repartition("band", "key").sortWithinPartitions("band", "key").mapInArrow(verify, "a bigint, b bigint")
    groups = connected_components(links)
    classes = firsts.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("class_id"))
    return docs.select("doc_id", "digest").join(classes, "digest").select("doc_id", "class_id")
