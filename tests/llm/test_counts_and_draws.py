"""Token counts, phrases and importance resampling against plain single-machine versions."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import corpus
import numpy as np
import pytest
import sentencepiece

from orderlens.llm import collocations, resampling, token_counts

# Odd texts, made up for the tests.
ODD = [
    None, "", " ", "  ", "a ", " a", "a  b", "a   b  ", "tab\tand\nline\r\n end", "a▁b ▁ ▁▁ c▁", "</s> <s> <unk> <0x41>", "nul\0byte",
    "é é ñ 漢字 かな 😀👩‍👩‍👧  x　y", "x" * 5000, "word " * 40_000, "." * 300, "A.B,C;D:E!F?G",
]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_equal_the_encoder(spark, model_path):
    rng = random.Random(5)
    alphabet = ["a", "in", "the", " ", "  ", "▁", "\n", "é", "😀", "Z9", "token", ".", "\t"]
    texts = ODD + ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(400)]
    texts += [r[0] for r in corpus.made_up_documents(4)]
    docs = spark.createDataFrame([(t, i % 300, "x", 1) for i, t in enumerate(texts)], "text string, doc_id bigint, n_tokens string, n_bytes int")
    encoder = sentencepiece.SentencePieceProcessor(model_file=model_path)
    want = Counter((i % 300, len((t or "").encode()), len(encoder.encode(t or ""))) for i, t in enumerate(texts))
    assert Counter(tuple(r) for r in token_counts.token_counts(docs, model_path).collect()) == want
    assert token_counts.token_counts(docs.limit(0), model_path).count() == 0


def test_whole_tokens_are_proved(model_path):
    with open(model_path, "rb") as file:
        alone = token_counts.whole_tokens(file.read())
    encoder = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert len(alone) > 10_000 and all(len(ids) == 1 for ids in encoder.encode(alone))


def plain_features(text: str) -> tuple[int, list[int]]:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = words + [" ".join(p) for p in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def plain_resampling(docs: list[tuple], target: list, percent: int, seed: int) -> list[tuple]:
    s = Counter(b for _, t in docs for b in plain_features(t or "")[1])
    t = Counter(b for text in target for b in plain_features(text or "")[1])
    s_all, t_all = s.total() + 10_000, t.total() + 10_000
    rows = []
    for doc, text in docs:
        n_words, buckets = plain_features(text or "")
        gains = [math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        rows.append((doc, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return sorted((*r[:4], rank.get(r[0])) for r in rows)


@pytest.mark.parametrize("percent", [25, 100, 1])
def test_resampling(spark, percent):
    made = corpus.made_up_documents(3, 150)
    made += [(t, 10_000 + i, "s", 0) for i, t in enumerate([*ODD, "y" * 200 + " tail"])]
    docs = spark.createDataFrame(made, corpus.SCHEMA).repartition(5)
    target = [r[0] for r in corpus.made_up_documents(8, 9)]
    scores = resampling.resample_scores(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, seed=7)
    got = scores.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(tuple(r) for r in got) == plain_resampling([(r[1], r[0]) for r in made], target, percent, 7)
    chosen = resampling.resampled(docs, scores)
    assert chosen.columns == docs.columns and chosen.count() == sum(r["rank"] is not None for r in got)


def test_draw_with_ties_repeated_rows_and_null_ids(spark):
    rows = [(i % 7 if i % 10 else None, 30, 1, 0, i % 3) for i in range(200)] + [(5, 3, 1, 0, 99)]
    scored = spark.createDataFrame(rows, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint").repartition(4)
    drawn = [r for r in resampling.draw(scored, 40).collect() if r["rank"]]

    def key(r):
        return -r["score"], r["doc_id"] is None, r["doc_id"] or 0

    able = sorted((r for r in scored.collect() if r["n_words"] >= 20), key=key)
    assert sorted(r["rank"] for r in drawn) == list(range(1, 81))
    assert [key(r) for r in sorted(drawn, key=lambda r: r["rank"])] == [key(r) for r in able[:80]]


def test_resampling_of_empty_tables(spark):
    docs = spark.createDataFrame([("some words " * 20, 1), (None, None)], "text string, doc_id bigint")
    assert resampling.resample_scores(docs.limit(0), docs).count() == 0
    scores = resampling.resample_scores(docs, docs.limit(0), percent=100).collect()
    assert {r["doc_id"]: r["rank"] for r in scores} == {1: 1, None: None}


def plain_collocations(docs: list[tuple], min_count: int, longest: int, best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= min_count}
        rows = []
        for p, a in candidates.items():
            inside = any(
                len(q) > len(p) and 100 * n >= 50 * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
                for q, n in candidates.items()
            )
            if not inside:
                score, _, left, right = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations(spark, longest):
    rng = random.Random(longest)
    words = "river Stone cloud amber é😀 quiet-signal copper ñandú".split()
    fixed = ["amber cloud river", "Copper stone", "quiet-signal river é😀 stone"]
    docs = []
    for i in range(250):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randrange(1, 40))]
        docs.append((rng.choice(["en", "de", None, "und"]), "".join(p + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n"]) for p in parts)))
    docs += [(rng.choice(["en", None]), t) for t in ODD] + [docs[3]] * 5
    table = spark.createDataFrame([(*d, "w", 2) for d in docs], "lang string, text string, word string, n int").repartition(4)
    found = collocations.collocations(table, max_words=longest, per_language=30)
    assert sorted(tuple(r) for r in found.collect()) == plain_collocations(docs, 10, longest, 30)


def test_collocations_of_empty_tables_and_rare_words(spark):
    table = spark.createDataFrame([("en", "one two three"), (None, None)], "lang string, text string")
    assert collocations.collocations(table).count() == 0
    assert collocations.collocations(table.limit(0)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012_345, 234_567_890_123_456, 345_678_901_234_567
    groups = {
        1: spark.createDataFrame([(1, left), (2, right)], "w0 bigint, n bigint"),
        2: spark.createDataFrame([(1, 2, a)], "w0 bigint, w1 bigint, n bigint"),
    }
    row = collocations._scored(groups, 2).first()
    assert row["cut"]["score"] == 1_000_000 * a * a // (left * right)


def test_filter_keeps_every_frequent_phrase(spark):
    ids = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, (5000, 2))
    groups = spark.createDataFrame([tuple(map(int, r)) for r in ids], "w0 bigint, w1 bigint")
    columns = [ids[:, i].astype(np.int64).view(np.uint64) for i in (0, 1)]
    frequent = collocations.frequent_filter(groups, 2)
    assert collocations._passes(frequent, columns).all()
    assert collocations._passes(frequent, columns[::-1]).mean() < 0.01


def test_phrases_are_shuffled_in_packs(spark):
    rng = np.random.default_rng(3)
    texts = [np.concatenate([[0], rng.integers(1, 400, 2000)]).astype(np.uint64) for _ in range(40)]
    relation = spark.createDataFrame([(bytearray(t.tobytes()),) for t in texts], "words binary").repartition(3)
    want = Counter(pair for t in texts for pair in zip(t[1:-1].tolist(), t[2:].tolist()))
    found = collocations.count_phrases(relation, 2, None, 4)
    assert {(r["w0"], r["w1"]): r["n"] for r in found.collect()} == {p: n for p, n in want.items() if n >= 4}
    # A row per phrase would send nearly every occurrence by itself.
    assert collocations.packed_phrases(relation, 2, None).count() <= 3 * (1 << collocations.PARTS_BITS) < len(want)


def test_phrases_that_share_a_hash_stay_apart(monkeypatch):
    monkeypatch.setattr(collocations, "_phrase_hash", lambda columns: columns[0] % np.uint64(2))
    columns = [np.array(c, np.uint64) for c in ([1, 3, 1, 2, 3, 1], [5, 5, 5, 5, 5, 6])]
    _, (first, second), n = collocations._equal_phrases(columns, np.array([1, 1, 1, 1, 4, 1]))
    assert sorted(zip(first.tolist(), second.tolist(), n.tolist())) == [(1, 5, 2), (1, 6, 1), (2, 5, 1), (3, 5, 5)]
