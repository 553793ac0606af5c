"""Top-k rows per group without sorting a whole group in one task.

A plain ``row_number`` window over a group sends the whole group to one
task.  When one group holds a large share of the rows (a campaign sent to
everyone, with personalised links), that task becomes the job.  Here the
ranking runs twice: first within ``salt`` hash slices of every group, keeping
at most ``k`` rows per slice, then over the at most ``k * salt`` survivors of
each group.  The result equals the plain window because every row of the
global top k is also in the top k of its slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols, order: list[Column], k: int,
                    rank_col: str = "rank", salt: int = 16,
                    salt_col: str = "__salt") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order), plus ``rank_col``."""
    group_cols = list(group_cols)
    salted = df.withColumn(salt_col, F.pmod(F.xxhash64(*df.columns), F.lit(salt)))
    first = Window.partitionBy(*group_cols, salt_col).orderBy(*order)
    candidates = (salted.withColumn(rank_col, F.row_number().over(first))
                  .where(F.col(rank_col) <= k).drop(rank_col, salt_col))
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(final))
            .where(F.col(rank_col) <= k))
