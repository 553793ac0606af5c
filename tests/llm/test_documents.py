"""The document operators against plain Python versions, on small made-up rows.

The rows hold nulls in every column, empty and repeated texts, rows that share an
id, a long text, accents and odd white space, and extra columns whose names the
operators use themselves.
"""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from campaignlens.llm import (line_dedup, near_text, neural_lm, packing, quality_rules,
                              suffix_dedup, token_files)
from campaignlens.llm.tokens import tokenizer_path

WORD = re.compile("[^\x20\x09-\x0D]+")
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
NULL = -(1 << 63)


def _texts():
    rng = random.Random(5)
    words = [a + b for a in ("the", "Ion", "été", "ß", "qu") for b in ("", "s", "re", "n't", "ou,")]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 12, 40, 200]))) for _ in range(40)]
    shared = " ".join(rng.choices(words, k=25))
    texts += [texts[5], texts[5], texts[6] + " end", shared + "\n" + texts[7],
              texts[8] + "\n  " + shared.upper() + "\t", "", " \n\t", "one", "One", "x" * 70,
              "a" * 130, texts[9].replace("the", "thee", 1), "line of text\nline of text\n\n",
              " ".join(rng.choices(words, k=9000))]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (4, texts[5]), (None, texts[6]),
                                                    (90, None), (None, None)]
    rng.shuffle(rows)
    return rows


ROWS = _texts()


@pytest.fixture(scope="module")
def docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents")
    (spark.createDataFrame(ROWS, "doc_id long, text string")
     .withColumn("lang", F.when(F.col("doc_id") % 3 > 0, "en"))
     .withColumn("row", F.lit(None).cast("string")).withColumn("node", F.lit(1))
     .withColumn("keep", F.lit(2)).coalesce(2).write.parquet(path))
    return spark.read.parquet(path)


def _id(value):
    return NULL if value is None else value


def test_passages(docs):
    texts = [(_id(i), (t or "").encode()) for i, t in ROWS]
    first = {}
    for i, b in texts:
        for k in range(len(b) - 49):
            first[b[k:k + 50]] = min(first.get(b[k:k + 50], 1 << 62), i)
    expected = []
    for i, b in texts:
        gone = bytearray(len(b))
        for k in range(len(b) - 49):
            if first[b[k:k + 50]] < i:
                gone[k:k + 50] = b"\1" * 50
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        expected.append((len(b), sum(gone), spans, bytes(c for c, g in zip(b, gone) if not g)))
    found = suffix_dedup.remove_passages(docs).drop("row").collect()
    assert sorted((*r[:3], bytes(r[3])) for r in found) == sorted(expected)
    assert suffix_dedup.without_passages(docs).columns == docs.columns


def test_lines(docs):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOW)

    first = {}
    for i, t in ROWS:
        for line in (t or "").split("\n"):
            first[key(line)] = min(first.get(key(line), 1 << 62), _id(i))
    expected = []
    for i, t in ROWS:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or first[key(x)] == _id(i)]
        expected.append((_id(i), len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_dedup.drop_lines(docs).select("row.doc_id", "lines.*", "row.text").collect()
    assert sorted((_id(r[0]), *r[1:]) for r in found) == sorted(expected)


def test_near_copies(docs):
    sets = []
    for _, t in ROWS:
        w = WORD.findall((t or "").translate(LOW))
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if x and 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    smallest = {}
    for (i, _), g in zip(ROWS, group):
        if i is not None:
            smallest[g] = min(smallest.get(g, i), i)
    expected = [(_id(i), len(s), smallest.get(g, NULL)) for (i, _), s, g in zip(ROWS, sets, group)]
    found = near_text.group(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert sorted((_id(r[0]), r[1], _id(r[2])) for r in found) == sorted(expected)
    assert near_text.one_of_each(docs).count() == len(set(group))


def test_near_copies_with_a_passage_removed(spark, tmp_path):
    """Texts of sizes around every band start, and beginnings of them, against all pairs."""
    texts, sets = [], []
    for low in (near_text.band_limits(band)[0] for band in range(3, 20)):
        for n in (low - 1, low, low + low // 50 + 1, low + low // 6):
            for m in (-(-3 * n // 4) - 1, -(-3 * n // 4), n * 4 // 5, n * 9 // 10):
                words = [f"w{len(texts)}x{k}" for k in range(n + 4)]
                for size in (n, m):
                    texts.append(" ".join(words[:size + 4]))
                    sets.append({tuple(words[k:k + 5]) for k in range(size)})
    expected = [(k, k - 1 if k % 2 and 100 * len(sets[k - 1] & s) >= 75 * len(sets[k - 1] | s)
                 else k) for k, s in enumerate(sets)]
    (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
     .write.parquet(str(tmp_path / "documents")))
    found = near_text.group(spark.read.parquet(str(tmp_path / "documents")))
    assert sorted((r.doc_id, r.component_id) for r in found.collect()) == expected


def test_loose_copies_are_told_apart_before_they_are_compared(spark, tmp_path, monkeypatch):
    """Many texts that share most words, but few of them enough: the pairs compared stay few."""
    rng = random.Random(3)
    base, texts, sets = [f"w{k}" for k in range(160)], [], []
    for i in range(240):
        words = list(base)
        for k in rng.sample(range(4, 156), rng.choice([1, 4, 5, 6, 6])):
            words[k] = f"other{i}x{k}"
        texts.append(" ".join(words))
        sets.append({tuple(words[k:k + 5]) for k in range(156)})
    group = list(range(len(sets)))
    for a, x in enumerate(sets):
        for b, y in enumerate(sets[:a]):
            if 100 * len(x & y) >= 75 * len(x | y) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    compared, similar = [], near_text.similar

    def counted(pairs, sets):
        compared.append(pairs.count())
        return similar(pairs, sets)

    monkeypatch.setattr(near_text, "similar", counted)
    (spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
     .write.parquet(str(tmp_path / "documents")))
    found = near_text.group(spark.read.parquet(str(tmp_path / "documents"))).collect()
    assert [r.component_id for r in sorted(found, key=lambda r: r.doc_id)] == group
    assert len(set(group)) > 50
    assert max(compared) <= 3 * len(texts)


def test_fingerprints_differ_in_no_more_bits_than_the_sets_in_shingles():
    rng = np.random.default_rng(2)
    every = rng.integers(0, 1 << 63, 6000, dtype=np.uint64)
    sets = [np.sort(every[rng.random(6000) < share]) for share in (0, .001, .02, .02, .5, .9, 1)]
    sets.append(np.sort(np.append(sets[2], every[0] + np.uint64(1))))
    bounds = np.cumsum([0, *map(len, sets)])
    prints = near_text.fingerprints(np.concatenate(sets), bounds).view(np.uint64)
    for a, x in zip(prints, sets):
        for b, y in zip(prints, sets):
            assert np.bitwise_count(a ^ b).sum() <= len(np.setxor1d(x, y))
    assert np.bitwise_count(prints[2] ^ prints[-1]).sum() == 1


def test_quality_counts(docs):
    expected = []
    for i, t in ROWS:
        t = t or ""
        w = WORD.findall(t)
        windows = collections.Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        covered = {k + j for k in range(len(w) - 4) if windows[tuple(w[k:k + 5])] > 1
                   for j in range(5)}
        lines = [x for x in t.split("\n") if WORD.search(x)]
        expected.append((_id(i), len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)),
                         len(lines) - len(set(lines)), len(covered)))
    found = quality_rules.judge(docs).collect()
    assert sorted((_id(r[0]), *r[1:6]) for r in found) == sorted(expected)
    assert quality_rules.accepted(docs).columns == docs.columns


def test_scores(docs):
    texts = [(i, WORD.findall((t or "").translate(LOW)) + [None]) for i, t in ROWS]
    counts = collections.Counter()
    for i, w in texts:
        if i is None or zlib.crc32(str(i).encode()) % 10:
            counts.update(w)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    expected = sorted((_id(i), len(w), sum(counts[x] > 0 for x in w),
                       sum(math.log10((counts[x] + 0.1) / total) for x in w)) for i, w in texts)
    found = sorted((_id(r.doc_id), r.n_tokens, r.n_known, r.base_score)
                   for r in neural_lm.score(docs).collect())
    assert [r[:3] for r in found] == [r[:3] for r in expected]
    assert [r[3] for r in found] == pytest.approx([r[3] for r in expected])


def test_model_learns_every_word_of_a_text(spark, tmp_path):
    """With its end, each text has eight words, and each word follows from the two before."""
    spark.range(40_000).selectExpr("id AS doc_id", "'a b c d e f g' AS text").coalesce(1).write.parquet(
        str(tmp_path / "documents"))
    row = neural_lm.score(spark.read.parquet(str(tmp_path / "documents"))).first()
    assert row.base_score == pytest.approx(8 * math.log10(1 / 8), abs=0.01)
    assert row.score > 8 * math.log10(0.8)


def test_token_files(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    token_files.write(docs, str(tmp_path / "ids"), path)
    found = token_files.read(spark, str(tmp_path / "ids")).orderBy("start").collect()
    plain = Tokenizer.from_file(path)
    assert [_id(r.doc_id) for r in found] == sorted(_id(i) for i, _ in ROWS)
    assert [r.start for r in found] == [sum(len(x.ids) for x in found[:k]) for k in range(len(found))]
    assert sorted((_id(r.doc_id), r.ids) for r in found) == sorted(
        (_id(i), plain.encode(t or "", add_special_tokens=False).ids + [0]) for i, t in ROWS)


def test_packing(docs):
    packed = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json")).collect()
    ends = collections.defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        assert len(r.ids) == 2 * r.length
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    assert len(ends) <= sum(ends.values()) // 2048 + 2
    assert sum(r.piece == 0 for r in packed) == len(ROWS)


def test_empty_table(spark, docs, tmp_path):
    docs.limit(0).write.parquet(str(tmp_path / "none"))
    none = spark.read.schema(docs.schema).parquet(str(tmp_path / "none"))
    for work in (suffix_dedup.without_passages, line_dedup.drop_lines, near_text.one_of_each,
                 quality_rules.accepted, neural_lm.score,
                 lambda d: packing.pack_documents(d, tokenizer_path("word_bpe_49k.json"))):
        assert work(none).count() == 0


def test_digest_of_kept_bytes_matches_text(docs):
    kept = suffix_dedup.remove_passages(docs).filter("n_removed = 0").select("kept").collect()
    texts = {hashlib.sha256((t or "").encode()).digest() for _, t in ROWS}
    assert {hashlib.sha256(bytes(r[0])).digest() for r in kept} <= texts
