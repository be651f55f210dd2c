"""Mix sources to target weights by raking and calibrated sampling.

Tokens are summed per cell (source, language, topic). Iterative proportional
fitting scales the cells until the totals of every margin meet their targets; a
document's chance to be drawn is what its cell needs over what it has.

There can be any number of sources, so their cells and factors stay in Spark. The
driver holds one factor per combination of language and topic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARGINS = ("source", "lang", "topic")

#: Words that mark a topic, in order of precedence; other texts are "general".
TOPICS = {
    "software": ("license", "software", "copyright", "function", "import "),
    "contact": ("@", "phone", "http"),
}

#: Raking visits all sources many times, in one job each, so they lie in few parts; a part streams through its task.
SOURCE_PARTS = 16

#: Rates of up to so many cells are sent to all tasks instead of shuffling the documents.
BROADCAST_CELLS = 1_000_000


def profile(docs: DataFrame, topics: dict[str, tuple[str, ...]] = TOPICS) -> DataFrame:
    """``docs`` with ``topic`` and ``tokens`` (words) computed from the whole text; any such columns are replaced."""
    text = F.lower(F.coalesce("text", F.lit("")))
    topic = F.lit("general")
    for name, marks in reversed(topics.items()):
        topic = F.when(sum((text.contains(m).cast("int") for m in marks), F.lit(0)) > 0, name).otherwise(topic)
    return docs.withColumns({"topic": topic, "tokens": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint")})


def rake(tokens: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], rounds: int = 500, tolerance: float = 1e-6) -> np.ndarray:
    """Cell weights that keep the cells' proportions and meet each margin's target shares.

    Where empty cells make the targets contradict each other, the last margin is met
    exactly and the others as nearly as the rounds get.
    """
    weights = tokens / max(tokens.sum(), 1e-300)
    for _ in range(rounds):
        worst = 0.0
        for code, target in zip(codes, targets, strict=True):
            now = np.bincount(code, weights, len(target))
            factor = np.divide(target, now, out=np.ones(len(now)), where=now > 0)
            worst = max(worst, float(np.abs(factor - 1).max(initial=0)))
            weights = weights * factor[code]
        if worst < tolerance:
            break
    return weights


def scale_for(wanted: float, sums: Callable[[float], tuple[float, float]]) -> float:
    """The factor on all needs at which the expected tokens reach ``wanted`` though no chance exceeds one.

    ``sums`` gives, for a factor, the tokens of the cells that are drawn whole and the weight of the others.
    """
    scale = 0.0
    while True:
        whole, rest = sums(scale)
        higher = (wanted - whole) / rest if rest > 1e-12 else scale
        if higher <= scale * (1 + 1e-12):
            return scale
        scale = higher


def probabilities(tokens: np.ndarray, weights: np.ndarray, share: float) -> np.ndarray:
    """Chances per cell whose expected tokens follow ``weights`` and add up to ``share`` of all tokens; no chance exceeds one."""
    need = np.divide(weights, tokens, out=np.zeros_like(weights), where=tokens > 0)
    return np.minimum(1, need * scale_for(share * tokens.sum(), lambda s: (tokens[s * need >= 1].sum(), weights[s * need < 1].sum())))


def sampling_rates(profiled: DataFrame, share: float = 0.5, exponent: float = 0.5, targets: dict[str, dict[str | None, float]] | None = None, rounds: int = 100) -> DataFrame:
    """(source, lang, topic, probability) per cell.

    A margin's target weights come from ``targets``, where a value that is left out gets
    none; without an entry there they are the shares of tokens raised to ``exponent``,
    which lifts rare values and curbs dominant ones. Null is a value like any other.
    """
    spark, targets = profiled.sparkSession, targets or {}
    cells = profiled.groupBy(*[F.col(m).cast("string").alias(m) for m in MARGINS]).agg(F.coalesce(F.sum("tokens"), F.lit(0)).alias("tokens")).checkpoint()
    pairs = cells.groupBy("lang", "topic").agg(F.sum("tokens").alias("tokens")).collect()
    total = float(sum(r.tokens for r in pairs))
    codes, goals = [], []
    for m in MARGINS[1:]:
        names = {v: i for i, v in enumerate(dict.fromkeys(r[m] for r in pairs))}
        code = np.array([names[r[m]] for r in pairs], np.int64)
        have = np.bincount(code, [r.tokens for r in pairs], len(names)) / max(total, 1)
        goal = np.array([targets[m].get(v, 0.0) for v in names]) if m in targets else have**exponent
        codes.append(code)
        goals.append(goal / max(goal.sum(), 1e-300))

    places = spark.createDataFrame([(r.lang, r.topic, i) for i, r in enumerate(pairs)], "to_lang string, to_topic string, place int")
    same = F.col("lang").eqNullSafe(F.col("to_lang")) & F.col("topic").eqNullSafe(F.col("to_topic"))
    listed = cells.join(F.broadcast(places), same).groupBy("source").agg(F.collect_list(F.struct("place", "tokens")).alias("cells"), F.sum("tokens").alias("tokens"))
    sources = listed.select("source", "cells.place", "cells.tokens", (F.col("tokens") / max(total, 1)).alias("have")).coalesce(SOURCE_PARTS).checkpoint()
    own = targets.get(MARGINS[0])

    def goal_of(batch: pa.RecordBatch) -> np.ndarray:
        have = batch.column(3).to_numpy()
        return have**exponent if own is None else np.array([own.get(v, 0.0) for v in batch.column(0).to_pylist()]) * (have > 0)

    def visit(factors: np.ndarray, sum_up: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        """Add up what ``sum_up`` makes of (place, tokens, factor of the source) over all cells."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            out = [sum_up(*_fitted(batch, goal_of(batch), factors)) for batch in batches if batch.num_rows]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array([sum(out).tolist()], pa.list_(pa.float64()))], ["sums"])

        return sum((np.array(r.sums) for r in sources.mapInArrow(scan, "sums array<double>").collect()), np.zeros(1))

    factors = weighted = np.ones(len(pairs))
    for _ in range(rounds if total else 0):
        factors = weighted
        now = visit(factors, lambda place, tokens, factor: np.bincount(place, tokens * factor, len(pairs))) * factors
        change = np.divide(rake(now, codes, goals), now / max(now.sum(), 1e-300), out=np.ones(len(now)), where=now > 0)
        weighted = factors * change
        if np.abs(change - 1).max() < 1e-6:
            break
    size = float(visit(factors, lambda place, tokens, factor: np.array([(tokens * factor * weighted[place]).sum()]))[0]) or 1.0

    def sums(scale: float) -> tuple[float, float]:
        def add(place: np.ndarray, tokens: np.ndarray, factor: np.ndarray) -> np.ndarray:
            need = factor * weighted[place] / size
            return np.array([tokens[scale * need >= 1].sum(), (tokens * need)[scale * need < 1].sum()])

        whole, rest = visit(factors, add)
        return float(whole), float(rest)

    scale = scale_for(share * total, sums) if total else 0.0

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place, tokens, factor = _fitted(batch, goal_of(batch), factors)
            chance = np.where(tokens > 0, np.minimum(1, scale * factor * weighted[place] / size), share)
            source = batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), np.diff(batch.column(1).offsets))))
            yield pa.RecordBatch.from_arrays([source, pa.array(place, pa.int32()), pa.array(chance)], ["source", "place", "probability"])

    rates = sources.mapInArrow(rate, "source string, place int, probability double").join(F.broadcast(places), "place")
    return rates.select("source", F.col("to_lang").alias("lang"), F.col("to_topic").alias("topic"), "probability")


def _fitted(batch: pa.RecordBatch, goal: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place, tokens, factor of the source) per cell, where each source meets its goal under ``factors``."""
    place, tokens = batch.column(1).flatten().to_numpy(), batch.column(2).flatten().to_numpy().astype(float)
    size = np.diff(batch.column(1).offsets)
    now = np.bincount(np.repeat(np.arange(len(size)), size), tokens * factors[place], len(size))
    return place, tokens, np.repeat(np.divide(goal, now, out=np.zeros(len(now)), where=now > 0), size)


def mixed(profiled: DataFrame, share: float = 0.5, exponent: float = 0.5, targets: dict[str, dict[str | None, float]] | None = None, seed: int = 17) -> DataFrame:
    """The drawn rows of a profiled table, with ``probability`` added.

    A row is drawn by a hash of its id, so a rerun draws the same rows and copies of
    a row are drawn together. Null sources and languages form a value of their own;
    documents without tokens are drawn at the overall rate.
    """
    rates = sampling_rates(profiled, share, exponent, targets).select(*[F.col(m).alias(f"_{m}") for m in MARGINS], F.col("probability").alias("_probability")).checkpoint()
    same = [F.col(m).cast("string").eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    draw = (F.xxhash64(F.lit(seed), "doc_id") / F.lit(2.0**64)) + 0.5
    return (
        profiled.join(F.broadcast(rates) if rates.count() <= BROADCAST_CELLS else rates, same)
        .where(draw < F.col("_probability"))
        .withColumn("probability", F.col("_probability"))
        .drop(*[f"_{m}" for m in MARGINS], "_probability")
    )
