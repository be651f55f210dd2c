"""Named queries over a folder of corpus tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import collocations, decontamination, labelled, language_model, minhash, mixing, quality, repeated_bytes
from orderlens.llm import repeated_words, resampling, secret_scan, simhash, token_counts, toxicity
from orderlens.workspace import work_root


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    work_root(spark)  # makes the session's checkpoint folder known
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good, by cross-entropy difference."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return language_model.cross_entropy_difference(labelled.marked(docs.select("doc_id", "text"), labels.where("quality = 1"), "is_target"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.toxicity_scores(docs, toxicity.train(docs, _table(spark, tables_dir, "labels")))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MinHash fingerprint of every document and its edited version, and their likeness."""
    return minhash.edited_fingerprints(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontamination.benchmark_matches(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = _table(spark, tables_dir, "documents")
    return quality.quality_scores(docs, quality.train(docs, _table(spark, tables_dir, "labels")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents drawn for a mixture with tempered source, language and topic weights, with their chance."""
    docs = mixing.profile(_table(spark, tables_dir, "documents"))
    return mixing.mixed(docs.select("doc_id", "source", "lang", "topic", "tokens").checkpoint())


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spans of secrets in every document."""
    return secret_scan.span_digests(secret_scan.secret_spans(_table(spark, tables_dir, "documents")))


def repeated_byte_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte passages that an earlier document has."""
    cut = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed")
    found = repeated_bytes.without_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", cut, F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")


def repeated_word_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without runs of words that occurred before."""
    cut = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed")
    return repeated_words.without_repeats(_table(spark, tables_dir, "documents")).select("doc_id", "n_words", cut, "kept_sha256")


def target_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its weight towards the benchmark texts, and the rank of those drawn: a quarter of the longer ones."""
    docs, target = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    return resampling.resample_scores(docs, target, percent=25, seed=7).select("doc_id", "n_features", "weight", "score", "rank")


def document_token_counts(spark: SparkSession, tables_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and if it is longer than ``limit`` tokens.

    The model is by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.token_counts(_table(spark, tables_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words per language."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))
