"""Skew-safe operators against brute-force Python on small random data with a hot key."""

import random

from pyspark.sql import functions as F

from campaignlens.operators.gaps import long_gaps
from campaignlens.operators.quantiles import kth_smallest
from campaignlens.operators.topk import top_k_per_group


def rows(seed=7, n=3000):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        group = 0 if rng.random() < 0.4 else rng.randint(1, 30)
        out.append((group, rng.randint(-5000, 200000), f"v{rng.randint(0, 60)}"))
    return out


def test_top_k_matches_sort(spark):
    data = rows()
    df = spark.createDataFrame(data, "g long, x long, s string")
    got = top_k_per_group(df, ["g"], [F.col("x").desc(), F.col("s")], 3, salt=4).collect()
    expected = []
    for g in {r[0] for r in data}:
        ranked = sorted((r for r in data if r[0] == g), key=lambda r: (-r[1], r[2]))[:3]
        expected += [(g, r[1], r[2], i + 1) for i, r in enumerate(ranked)]
    assert sorted((r.g, r.x, r.s, r.rank) for r in got) == sorted(expected)


def test_kth_smallest_matches_sort(spark):
    data = rows(11)
    df = spark.createDataFrame(data, "g long, x long, s string")
    counts = {}
    for g, x, _ in data:
        counts.setdefault(g, []).append(x)
    ranks = spark.createDataFrame([(g, (len(v) + 1) // 2) for g, v in counts.items()],
                                  "g long, k long")
    got = {r.g: r.x for r in kth_smallest(df, ["g"], "x", ranks, bucket_width=97).collect()}
    assert got == {g: sorted(v)[(len(v) + 1) // 2 - 1] for g, v in counts.items()}


def test_long_gaps_match_sorted_differences(spark):
    data = rows(5)
    df = spark.createDataFrame(data, "g long, x long, s string")
    got = sorted((r.g, r.gap) for r in long_gaps(df, ["g"], "x", 20000).collect())
    expected = []
    for g in {r[0] for r in data}:
        xs = sorted(r[1] for r in data if r[0] == g)
        expected += [(g, b - a) for a, b in zip(xs, xs[1:]) if b - a >= 20000]
    assert got == sorted(expected)
