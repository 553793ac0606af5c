"""Packing into windows with the least slack, against plain encoding and exhaustive search."""

import itertools
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from campaignlens.llm.slack_packing import closest_fill, pack_documents, plan
from campaignlens.llm.tokens import tokenizer_path


def test_closest_fill_equals_exhaustive_search():
    rng = random.Random(1)
    for _ in range(200):
        counts = Counter(rng.randint(1, 12) for _ in range(rng.randint(0, 7)))
        room = rng.randint(0, 40)
        found = closest_fill(room, sorted(counts), counts)
        pieces = list(counts.elements())
        sums = {sum(c) for k in range(len(pieces) + 1) for c in itertools.combinations(pieces, k)}
        assert all(n <= counts[length] for length, n in found.items())
        assert sum(length * n for length, n in found.items()) == max(s for s in sums if s <= room)


@pytest.mark.parametrize("counts", [{}, {1: 1}, {16: 5}, {11: 1000}, {15: 999}, {2: 3, 4: 90, 14: 70},
                                    {k: 40 - k for k in range(1, 17)}])
def test_plan_uses_every_token_once_and_pads_only_the_end(counts):
    seen, fill = defaultdict(list), Counter()
    for cut, length, rank, count, start, size, sequence, offset in plan(counts, 16).tolist():
        for k in range(count):
            seen[length, rank + k].append((start, size))
            fill[sequence + k] += size
    assert Counter(length for length, _ in seen) == Counter(counts)
    for (length, _), parts in seen.items():
        assert [s for s, _ in sorted(parts)] == [0, *itertools.accumulate(
            n for _, n in sorted(parts))][:-1] and sum(n for _, n in parts) == length
    assert len(fill) == -(-sum(length * n for length, n in counts.items()) // 16)
    assert sorted(fill) == list(range(len(fill)))


def test_packed_documents_hold_all_ids(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(["Sample", "text", "über", "x1,", "\n"], k=rng.randint(0, 90)))
             for _ in range(120)]
    texts += ["", None, "word " * 3000, texts[0], texts[0]]
    rows = [(k, t, "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    path = tokenizer_path("word_bpe_49k.json")
    found = pack_documents(docs, path, 64).collect()
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found:
        ids = np.frombuffer(r.ids, "<u2")
        assert r.length == len(ids) and r.ids_crc32 == zlib.crc32(ids.astype("<u4"))
        pieces[r.doc_id].append((r.start, ids.tolist(), r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(texts):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        parts = sorted(pieces[k])
        assert [i for _, ids, _ in parts for i in ids] == want
        assert {n for _, _, n in parts} == {len(want)}
        assert [s for s, _, _ in parts] == [0, *itertools.accumulate(
            len(ids) for _, ids, _ in parts)][:-1]
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [0, *itertools.accumulate(
            n for _, n in sorted(parts))][:-1]
    total = sum(r.length for r in found)
    assert len(sequences) == -(-total // 64) and max(map(sum, (
        [n for _, n in parts] for parts in sequences.values()))) == 64


def test_repeated_ids_and_no_documents(spark):
    path = tokenizer_path("word_bpe_49k.json")
    schema = "doc_id long, text string"
    assert pack_documents(spark.createDataFrame([], schema), path).count() == 0
    rows = [(1, "one two")] * 3 + [(1, "three"), (None, "four")]
    found = pack_documents(spark.createDataFrame(rows, schema), path).collect()
    assert sorted(r.length for r in found) == [2, 2, 3, 3, 3]
    assert {r.sequence_id for r in found} == {0}
