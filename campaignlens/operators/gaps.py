"""Long gaps between successive instants per key, skew-safe.

Successive-gap questions are usually answered with ``lag`` over a window
sorted per key, which sends every instant of a key to one task.  When only
gaps of at least ``min_gap`` matter, the instants of a key can first be
reduced to the earliest and latest instant of each bucket of width
``min_gap``: two successive instants in the same bucket are less than
``min_gap`` apart, so every long gap runs from the latest instant of one
non-empty bucket to the earliest of the next.  The reduction is a partial
aggregation, and the window then runs over at most one row per bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def long_gaps(instants: DataFrame, key_cols, instant_col: str, min_gap: int) -> DataFrame:
    """Every gap of at least ``min_gap`` between successive instants of a key.

    ``instant_col`` is an integer instant (any unit; ``min_gap`` in the same
    unit, positive).  Returns ``key_cols`` and ``gap``.
    """
    if min_gap <= 0:
        raise ValueError("min_gap must be positive")
    key_cols = list(key_cols)
    t = F.col(instant_col)
    buckets = instants.groupBy(*key_cols, (t - F.pmod(t, F.lit(min_gap))).alias("__b")).agg(
        F.min(t).alias("__first"), F.max(t).alias("__last"))
    order = Window.partitionBy(*key_cols).orderBy("__b")
    gaps = buckets.withColumn("gap", F.col("__first") - F.lag("__last").over(order))
    return gaps.where(F.col("gap") >= min_gap).select(*key_cols, "gap")
