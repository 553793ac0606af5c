"""Exact scores from remainders, and mined negatives against a plain search."""

import math
from collections import defaultdict

import numpy as np
import pytest

from campaignlens.llm import hard_negatives
from campaignlens.llm.hard_negatives import exact_product, mine, moduli, remainders


@pytest.mark.parametrize("size,top", [(1, 1), (64, 256), (64, 2 ** 24), (3000, 2 ** 20), (5, 2 ** 26)])
def test_products_from_remainders_are_exact(size, top):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-top, top + 1, (2, 40, size))
    a[0], b[0], b[1] = top, top, -top
    primes = moduli(min(size, hard_negatives.DEPTH), size * top * top)
    parts = (remainders(x.astype(float), primes) for x in (a, b))
    assert (exact_product(*parts, primes) == a @ b.T).all()


def plain_search(rows):
    good = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if i is not None and label is not None and v is not None
            and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in good:
        if i % 3:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in good)
        for s, j, _ in [r for r in ranked if r[2] == label and r[1] != i][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            out += [(i, j, k + 1, r[1], -s, -r[0]) for k, r in enumerate(near)]
    return sorted(out)


def test_equals_plain_search(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "MAX_ANCHORS", 20)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12))
    rows = [(k, int(rng.integers(0, 4)), (centres[k % 6] + rng.normal(size=12) / 3).tolist())
            for k in range(300)]
    rows += [(300 + k, 1, rows[k][2]) for k in range(20)]
    rows += [(900, 0, None), (903, None, rows[0][2]), (906, 0, [math.nan] * 12), (909, 1, [None] * 12),
             (912, 2, [math.inf] * 12), (915, 3, []), (918, 2, [1.0, 2.0]), (None, 1, rows[3][2]),
             (921, 9, rows[5][2])]
    table = spark.createDataFrame(
        [(*r, "x") for r in rows], "vec_id long, label int, embedding array<double>, score string")
    found = mine(table.repartition(5), "vec_id % 3 = 0").collect()
    by_name = [(r.anchor_id, r.positive_id, r["rank"], r.negative_id, r.positive_score, r.negative_score)
               for r in found]
    assert sorted(by_name) == plain_search(rows) and len(found) > 500


def test_no_rows_and_repeated_rows(spark):
    schema = "vec_id long, label int, embedding array<float>"
    assert mine(spark.createDataFrame([], schema), "vec_id % 3 = 0").count() == 0
    rows = [(0, 1, [1.0, 0.0])] * 2 + [(1, 1, [1.0, 0.0])] + [(k, 2, [0.9, 0.1]) for k in (4, 5, 5)]
    found = defaultdict(list)
    for r in mine(spark.createDataFrame(rows, schema), "vec_id = 0").collect():
        found[r.positive_id].append(r.negative_id)
    assert {k: sorted(v) for k, v in found.items()} == {1: [4, 4, 5, 5, 5, 5]}
