"""Trained scorers, decontamination, mixing and the whole pipeline."""

import math
import os
import random
import re
from collections import Counter

import corpus
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import decontamination, language_model, labelled, minhash, mixing, quality, repeated_bytes, repeated_words, secret_scan, simhash, toxicity

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars int"


def area(scores, labels) -> float:
    """Chance that a document with label 1 outscores one with label 0."""
    ones, zeros = np.array(scores)[np.array(labels) == 1], np.array(scores)[np.array(labels) == 0]
    return float((ones[:, None] > zeros).mean() + (ones[:, None] == zeros).mean() / 2)


@pytest.fixture(scope="module")
def labelled_docs(spark):
    """Invented texts: a rude word is toxic only beside a group's name, and good texts are varied."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(1500):
        rude, group, good = (rng.random() < 0.5 for _ in range(3))
        words = corpus.sentence(rng, 60).split() if good else ["again"] * 40 + ["!!"] * 20
        for use, word in ((rude, "zork"), (group, "blimfolk")):
            if use:
                words.insert(rng.randrange(len(words)), word)
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, int(good), int(rude and group)))
    return spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")


def held_out_scores(found, labels, label):
    rows = found.join(labels, "doc_id").where("held_out").select("score", label).collect()
    return [r[0] for r in rows], [r[1] for r in rows]


def test_toxicity_learns_what_only_a_pair_of_words_tells(labelled_docs):
    docs, labels = labelled_docs
    found = toxicity.toxicity_scores(docs, toxicity.train(docs, labels))
    assert area(*held_out_scores(found, labels, "toxic")) > 0.97


def test_toxicity_learns_words_that_tell_nothing_alone(spark):
    """Invented texts: toxic with both words or none of them, so each word is as common in either class."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(1500):
        uses = [rng.random() < 0.5 for _ in range(2)]
        words = corpus.sentence(rng, 60).split() + [w for w, use in zip(("zork", "blimfolk"), uses, strict=True) if use]
        rows.append((i, " ".join(words), "en", "s", 0))
        labels.append((i, 0, int(uses[0] == uses[1])))
    docs, labels = spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    found = toxicity.toxicity_scores(docs, toxicity.train(docs, labels))
    assert area(*held_out_scores(found, labels, "toxic")) > 0.97


def test_quality_on_held_out_documents(labelled_docs):
    docs, labels = labelled_docs
    found = quality.quality_scores(docs, quality.train(docs, labels))
    assert area(*held_out_scores(found, labels, "quality")) > 0.97


def test_real_tables_score_well_on_held_out_documents(spark, sf_mid):
    docs, labels = (spark.read.parquet(os.path.join(sf_mid, f"{n}.parquet")) for n in ("documents", "labels"))
    assert area(*held_out_scores(toxicity.toxicity_scores(docs, toxicity.train(docs, labels)), labels, "toxic")) > 0.8
    assert area(*held_out_scores(quality.quality_scores(docs, quality.train(docs, labels)), labels, "quality")) > 0.9


def test_target_documents_get_the_lower_difference(spark):
    rng = random.Random(3)
    rows = [(i, corpus.sentence(rng, 50) if i % 2 else " ".join(rng.choices("stock bond yield rate fund".split(), k=50)), bool(i % 2)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (500, None, None), (501, "", True)], "doc_id bigint, text string, is_target boolean")
    found = {r.doc_id: r for r in language_model.cross_entropy_difference(docs).collect()}
    assert max(found[i].difference for i in range(1, 200, 2)) < min(found[i].difference for i in range(0, 200, 2))
    assert found[500].difference == found[501].difference == found[500].n_words == 0


def test_good_documents_score_alike_with_and_without_a_label(spark):
    """Words are drawn with a long tail, so many occur in one document only."""
    rng, rows = random.Random(4), []
    for i in range(900):
        good = i % 3 > 0
        text = " ".join(f"{'g' if good and rng.random() < 0.3 else 'w'}{int(rng.paretovariate(0.5))}" for _ in range(60))
        rows.append((i, text, i % 3 == 1))
    found = language_model.cross_entropy_difference(spark.createDataFrame(rows, "doc_id bigint, text string, is_target boolean")).toPandas()
    bad, labelled_good, other_good = (found[found.doc_id % 3 == k].difference for k in range(3))
    assert abs(labelled_good.mean() - other_good.mean()) < 0.1 * (bad.mean() - other_good.mean())


def plain_loss(texts: list[str], me: int, held: bool, scale: float, spread: float) -> float:
    """Mean loss of a text by the counts of all others; ``held`` says if it is one of ``texts`` itself."""
    others = [t.split() for i, t in enumerate(texts) if not (held and i == me)]
    word, pair = Counter(w for t in others for w in t), Counter(p for t in others if t for p in zip([None, *t], [*t, None], strict=True))
    total, word[None] = sum(word.values()), sum(1 for t in others if t)
    own, loss = plain_loss.text.split(), 0.0
    for w in own:
        loss -= math.log((scale * word[w] + 0.5) / (scale * total + spread))
    for a, b in zip([None, *own], [*own, None], strict=True):
        loss -= math.log((scale * pair[a, b] + 0.5) / (scale * word[a] + spread))
    return loss / (2 * len(own) + 1)


def test_losses_equal_a_plain_count_of_all_other_documents(spark):
    rng = random.Random(8)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(1, 40))) for _ in range(60)]
    rows = [(i, t, i % 3 == 0) for i, t in enumerate([*texts, texts[0]])] + [(0, texts[0], True)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, is_target boolean").repartition(3)
    target = [i for i, r in enumerate(rows) if r[2]]
    for most in (12, 300, 1 << 18):
        known = language_model.corpus_counts(docs, most)
        assert len(known.keys) <= most and abs(known.vocabulary / len({w for t in texts for w in t.split()}) - 1) < 0.05
        want = {}
        for i, (doc, text, is_target) in enumerate(rows):
            plain_loss.text = text
            want[doc] = (
                plain_loss([rows[j][1] for j in target], target.index(i) if is_target else 0, is_target, 1.0, known.spread),
                plain_loss([r[1] for r in rows], i, True, float(known.scale[1]), known.spread),
            )
        found = language_model.cross_entropy_difference(docs, most=most).collect()
        assert len(found) == len(rows)
        assert all(np.allclose([r.target_loss, r.background_loss], want[r.doc_id], atol=1e-6) for r in found)
        assert all(r.n_words == len(rows[r.doc_id][1].split()) for r in found)


def test_benchmark_passages_are_found_in_any_place(spark):
    rng = random.Random(4)
    items = [(i, corpus.sentence(rng, n)) for i, n in enumerate((8, 25, 60, 3))] + [(9, None)]
    around = [corpus.sentence(rng, n) for n in (0, 40, 500)]
    docs = [(100 + i, f"{around[i]} {items[i][1].upper()}! {around[-1 - i]}") for i in range(3)]
    changed = items[2][1].split()
    changed[2] = "other"
    docs += [(200, " ".join(changed)), (201, items[3][1]), (202, " ".join(items[2][1].split()[:30])), (203, None), (204, "")]
    docs, items = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    for per_pass in (2, 100):
        found = decontamination.benchmark_matches(docs, items, items_per_pass=per_pass).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(100, 0), (101, 1), (102, 2), (200, 2)}
        assert all(r.similarity == 1 for r in found if r.doc_id < 200)
    assert {r.doc_id for r in decontamination.without_benchmark(docs, items).collect()} == {201, 202, 203, 204}


def test_every_item_with_one_changed_word_is_found(spark):
    rng = random.Random(6)
    items = [(i, corpus.sentence(rng, 50)) for i in range(600)]
    docs = []
    for i, text in items:
        changed = text.split()
        changed[rng.randrange(5, 45)] = "other"
        docs.append((i, " ".join(changed)))
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {r.doc_id for r in found.collect() if r.doc_id == r.item_id} == set(range(600))


def test_raking_meets_every_margin():
    tokens = np.array([100.0, 10, 50, 5, 20, 40, 8, 3])
    codes = [np.array([0, 0, 0, 0, 1, 1, 1, 1]), np.array([0, 0, 1, 1, 0, 0, 1, 1]), np.array([0, 1, 0, 1, 0, 1, 0, 1])]
    targets = [np.array([0.5, 0.5]), np.array([0.3, 0.7]), np.array([0.6, 0.4])]
    weights = mixing.rake(tokens, codes, targets)
    for code, target in zip(codes, targets, strict=True):
        assert np.allclose(np.bincount(code, weights), target, atol=1e-4)
    chance = mixing.probabilities(tokens, weights, 0.5)
    assert chance.max() <= 1 and np.isclose((chance * tokens).sum(), 0.5 * tokens.sum())


def test_mixture_draws_rare_sources_more_often(spark):
    rows = [(i, f"word {i} " * 20, "en", "big" if i % 10 else None, 5) for i in range(4000)]
    drawn = mixing.mixed(mixing.profile(spark.createDataFrame(rows, DOCUMENTS))).groupBy("source").count().collect()
    counts = {r[0]: r[1] for r in drawn}
    assert counts[None] / 400 > 1.5 * counts["big"] / 3600
    assert abs(sum(counts.values()) - 2000) < 150


def test_each_of_many_sources_meets_its_own_target(spark):
    sizes = {f"s{i}": 1 + i % 3 for i in range(700)} | {None: 5, "hot": 4000}
    rows = [(s, "en" if i % 2 else None, "general", 10) for s, n in sizes.items() for i in range(n)]
    profiled = spark.createDataFrame(rows, "source string, lang string, topic string, tokens bigint")
    rates = mixing.sampling_rates(profiled, share=0.1).collect()
    has = Counter(r[:3] for r in rows)
    drawn = Counter()
    for r in rates:
        drawn[r.source] += r.probability * has[r[:3]]
    assert np.isclose(sum(drawn.values()), 0.1 * len(rows))
    free = {r.source for r in rates} - {r.source for r in rates if r.probability == 1}
    ratio = [drawn[s] / sizes[s] ** 0.5 for s in free]
    assert len(free) > 500 and None in free and np.allclose(ratio, ratio[0], rtol=1e-3)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    tox, good = toxicity.train(docs, labels), quality.train(docs, labels)
    for found in (
        toxicity.toxicity_scores(docs, tox), quality.quality_scores(docs, good), language_model.cross_entropy_difference(docs.withColumn("is_target", F.lit(True))),
        minhash.edited_fingerprints(docs), minhash.near_duplicates(docs), simhash.near_duplicates(docs), simhash.without_near_duplicates(docs),
        decontamination.benchmark_matches(docs, labels.selectExpr("doc_id item_id", "'' text")), mixing.mixed(mixing.profile(docs)),
        secret_scan.secret_spans(docs), repeated_bytes.without_repeats(docs), repeated_words.without_repeats(docs),
    ):
        assert found.collect() == []


def test_null_ids_and_repeated_rows_are_kept(spark):
    text = "some words that go on " * 30
    rows = [(None, text, None, None, None), (None, text, None, None, None), (4, text, "en", "s", 1), (4, text, "en", "s", 1), (4, "else", None, "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(None, 1, None), (4, None, 1)], "doc_id bigint, quality int, toxic int")
    for found in (
        toxicity.toxicity_scores(docs, toxicity.train(docs, labels)), quality.quality_scores(docs, quality.train(docs, labels)),
        minhash.edited_fingerprints(docs), minhash.near_duplicates(docs), simhash.near_duplicates(docs), secret_scan.secret_spans(docs),
        repeated_bytes.without_repeats(docs), repeated_words.without_repeats(docs),
        language_model.cross_entropy_difference(docs.withColumn("is_target", F.col("lang").isNotNull())),
    ):
        assert sorted(str(r.doc_id or r[0]) for r in found.select("doc_id").collect()) == ["4", "4", "4", "None", "None"]


def test_labels_of_the_held_out_fifth_are_not_learnt(labelled_docs):
    docs, labels = labelled_docs
    flipped = labels.withColumn("toxic", F.when(labelled.held_out("doc_id"), 1 - F.col("toxic")).otherwise(F.col("toxic")))
    a, b = toxicity.train(docs, labels), toxicity.train(docs, flipped)
    assert a.bias == b.bias and (a.weights == b.weights).all()


def test_pipeline_stages_take_effect(spark, sf_small):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, sf_small).checkpoint()
        if name != "mixing":
            assert out.columns == docs.columns
        if name == "near_duplicates":
            found = simhash.near_duplicates(out).collect()
            assert all(r.doc_id == r.component_id for r in found)
        if name == "secrets":
            assert not [r for r in out.collect() if re.search(r"AKIA[A-Z0-9]{16}", r.text or "")]
        counts.append(out.count())
        docs = out
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0
    assert counts[3] == counts[4]
