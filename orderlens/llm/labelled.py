"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many labelled documents are used to fit a classifier.
MAX_TRAINING_ROWS = 10_000

#: Up to so many ids are sent to all tasks; more are joined in a shuffle.
MAX_SENT_IDS = 4_000_000


def marked(docs: DataFrame, ids: DataFrame, flag: str) -> DataFrame:
    """``docs`` with a column ``flag`` that is true where ``ids`` has the document's ``doc_id``.

    The texts stay where they are unless there are very many ids. Then they travel
    once and are kept, since whoever reads them several times would shuffle them anew.
    """
    ids = ids.select("doc_id", F.lit(True).alias(flag)).distinct().checkpoint()
    few = ids.count() <= MAX_SENT_IDS
    found = docs.join(F.broadcast(ids) if few else ids, "doc_id", "left").withColumn(flag, F.coalesce(flag, F.lit(False)))
    return found if few else found.checkpoint()


def held_out(id_column: str | F.Column) -> F.Column:
    """True for the fifth of all ids whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary") if isinstance(id_column, str) else id_column) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """(label, text) of up to ``max_rows`` labelled documents outside the held-out fifth.

    The rows are a pseudo-random choice that is the same in every run. The sample's
    ids are few enough to be broadcast, so the documents are not shuffled.
    """
    sample = (
        labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col(label).cast("int").alias("label"))
        .where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out("doc_id"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(max_rows)
    )
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(sample), "doc_id").select("label", "text")
