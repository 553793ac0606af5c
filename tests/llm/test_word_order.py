"""Rejection by word order, on an invented language whose words follow each other by rule."""

import collections
import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from campaignlens.llm import quality_rules, word_exchange, word_model


def _language(rng):
    """A writer of made-up texts: every word has eight possible next words."""
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(300)]
    after = {w: rng.sample(words, 8) for w in words}

    def write(n):
        text = [rng.choice(words)]
        while len(text) < n:
            text.append(rng.choice(after[text[-1]]))
        return text
    return words, write


def test_shuffled_words_and_word_lists_are_rejected(spark, tmp_path):
    rng = random.Random(3)
    words, write = _language(rng)
    rows = [(i, "normal", " ".join(write(rng.randint(40, 200)))) for i in range(400)]
    for i in range(400, 425):
        mixed = write(120)
        rng.shuffle(mixed)
        rows.append((i, "shuffled", " ".join(mixed)))
        rows.append((i + 100, "list", " ".join(rng.choices(rng.sample(words, 10), k=60))))
    (spark.createDataFrame(rows, "doc_id long, kind string, text string")
     .withColumn("lang", F.lit("xx")).write.parquet(f"{tmp_path}/docs"))
    docs = spark.read.parquet(f"{tmp_path}/docs")
    found = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    kept = collections.Counter((kind, found[i].kept) for i, kind, _ in rows)
    assert not any(r.base_failed for r in found.values())
    assert kept["normal", True] >= 396
    assert kept["shuffled", False] == kept["list", False] == 25


def test_word_surprise_equals_plain_model(spark, tmp_path):
    rng = random.Random(4)
    _, write = _language(rng)
    texts = [" ".join(write(30)) for _ in range(60)] + ["", "one", "The the, THE", None]
    rows = [(t, "a" if i % 3 else None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "text string, lang string").fillna("")
    model = word_model.fit(docs)

    split = [[w for w in (t or "").lower().replace(",", " ").split()] for t, _ in rows]
    langs = [lang or "" for _, lang in rows]
    count = collections.Counter((lang, w) for s, lang in zip(split, langs) for w in s)
    # Words seen once are one word, whose name can't be a real one.
    split = [[(lang, w if count[lang, w] > 1 else " ") for w in s] for s, lang in zip(split, langs)]
    pairs = collections.Counter(p for s in split for p in zip(s, s[1:]))
    n = collections.Counter(pairs.values())
    y = n[1] / (n[1] + 2 * n[2])
    cut = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
    before = collections.Counter(b for _, b in pairs)
    followed = collections.Counter()
    for (a, _), times in pairs.items():
        followed[a] += times
    names = {(lang, w if k > 1 else " ") for (lang, w), k in count.items()}
    names |= {(lang, " ") for lang in langs}

    def alone(word):
        own = [w for w in names if w[0] == word[0]]
        total = sum(before[w] for w in own)
        free = sum(cut[min(before[w], 3)] for w in own) / total
        return (before[word] - cut[min(before[word], 3)]) / total + free / len(own)

    def chance(pair, without):
        a, b = pair
        used = sum(k - cut[min(k, 3)] for p, k in pairs.items() if p[0] == a and k > 1)
        k = pairs[pair] - without if pairs[pair] > 1 else 0
        return (k - cut[min(k, 3)]) / followed[a] + (1 - used / followed[a]) * alone(b)

    assert all(0.05 < c < k + 1 for k, c in enumerate(cut[1:]))
    some = next(a for a, _ in pairs)
    assert math.isclose(sum(chance((some, b), 0) for b in names if b[0] == some[0]), 1)
    got, sizes = model.surprise(pa.RecordBatch.from_pydict(
        {"text": [t or "" for t, _ in rows], "lang": langs}))
    for i, s in enumerate(split):
        own = collections.Counter(zip(s, s[1:]))
        assert sizes[i] == sum(own.values())
        if own:
            want = -sum(k * math.log10(chance(p, k)) for p, k in own.items()) / sizes[i]
            assert got[i] == pytest.approx(want, rel=1e-6)


def test_packed_pairs_come_back_whole():
    codes = np.unique(np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64))
    counts = np.arange(1, len(codes) + 1)
    # Neighbouring pairs take little more than the bytes in which they differ.
    near = np.arange(0, 5_000_000, 1000, dtype=np.uint64)
    assert len(word_model._pack(near, np.ones(len(near), np.int64))) < 2 * len(near)
    found, n = word_model._unpack(word_model._pack(codes, counts))
    assert (found == codes).all() and (n == counts).all()


def test_counts_are_not_shuffled_to_find_the_frequent_ones(spark, tmp_path):
    spark.range(100).selectExpr("id AS key", "id % 3 AS lang", "id AS n").write.parquet(f"{tmp_path}/counts")
    counts = spark.read.parquet(f"{tmp_path}/counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = word_model._frequent(counts, totals.hint("merge"), 0.0)
    assert "SortMergeJoin" not in frequent._jdf.queryExecution().executedPlan().toString()
    assert frequent.count() == 98


def test_spread_model_says_the_same_as_a_whole_one(spark, tmp_path):
    rng = random.Random(5)
    _, write = _language(rng)
    rows = [(i, rng.choice(["a", "b", None]), " ".join(write(rng.randint(1, 60)))) for i in range(300)]
    rows += [(300, "a", ""), (301, "c", "alone"), (302, "c", None), (303, "d", "never seen elsewhere")]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/docs")
    texts = quality_rules._texts(spark.read.parquet(f"{tmp_path}/docs"))
    part = texts.toArrow().combine_chunks().to_batches()[0]
    want, sizes = word_model.fit(texts).surprise(part)
    # Chunks of a few texts each, so that most words and pairs lie in several.
    found = word_exchange.surprises(texts, 50_000, f"{tmp_path}/found", chunk_bytes=2000)
    got = {r.row: r.word_surprise for r in found.collect()}
    assert len(got) == len(rows)
    for row, value, n in zip(part.column("row").to_pylist(), want, sizes):
        assert got[row] == (pytest.approx(value, rel=1e-9) if n else None)


def test_large_corpus_is_judged_like_a_small_one(spark, tmp_path, monkeypatch):
    rng = random.Random(6)
    _, write = _language(rng)
    rows = [(i, "xx", " ".join(write(40) if i % 9 else rng.choices(write(9), k=40))) for i in range(200)]
    spark.createDataFrame(rows, "doc_id long, lang string, text string").write.parquet(f"{tmp_path}/docs")
    docs = spark.read.parquet(f"{tmp_path}/docs")
    small = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    monkeypatch.setattr(quality_rules, "WHOLE_BYTES", 0)
    large = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert {i: r.kept for i, r in small.items()} == {i: r.kept for i, r in large.items()}
    assert all(large[i].word_surprise == pytest.approx(r.word_surprise) for i, r in small.items())


def test_rare_language_has_a_spelling_model_of_its_own(spark, tmp_path, monkeypatch):
    rng = random.Random(7)
    _, write = _language(rng)
    rows = [(i, "often", " ".join(write(30))) for i in range(400)]
    rare = [(400 + i, "rare", " ".join(rng.choices(["kwyjz", "qxhv", "bgpf", "zzkw"], k=30)))
            for i in range(3)]
    for name, some in (("all", rows + rare), ("rare", rare)):
        (spark.createDataFrame(some, "doc_id long, lang string, text string")
         .write.parquet(f"{tmp_path}/{name}"))
    alone = {r.doc_id: r.surprise for r in
             quality_rules.judge(spark.read.parquet(f"{tmp_path}/rare")).collect()}
    monkeypatch.setattr(quality_rules, "SLICE_BYTES", 300)
    among = {r.doc_id: r.surprise for r in
             quality_rules.judge(spark.read.parquet(f"{tmp_path}/all")).collect()}
    assert len(among) == 403
    assert {i: among[i] for i in alone} == pytest.approx(alone)
