"""Exact order statistics per group without collecting a group into one task.

``percentile`` and sorting windows hold or sort every value of a group in
one task.  For integer values the k-th smallest can instead be found by
histogram refinement: count values per coarse bucket, locate the bucket that
holds rank k with a running sum over buckets, then count exact values inside
that bucket only.  Each step is a partial aggregation; the windows run over
bucket counts, whose number per group is bounded by the value range divided
by the bucket width, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kth_smallest(values: DataFrame, group_cols, value_col: str, ranks: DataFrame,
                 rank_col: str = "k", bucket_width: int = 4096) -> DataFrame:
    """Per group, the ``k``-th smallest (1-based) of the integer ``value_col``.

    ``ranks`` holds one row per group with its rank ``rank_col``.  Returns
    ``group_cols`` and ``value_col``.
    """
    group_cols = list(group_cols)
    v = values.select(*group_cols, F.col(value_col).cast("long").alias("__v"))
    v = v.withColumn("__b", F.floor(F.col("__v") / F.lit(bucket_width)))
    buckets = v.groupBy(*group_cols, "__b").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.partitionBy(*group_cols).orderBy("__b").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    located = (buckets.withColumn("__cum", F.sum("__n").over(running))
               .join(ranks.select(*group_cols, F.col(rank_col).alias("__k")), group_cols)
               .where((F.col("__cum") >= F.col("__k"))
                      & (F.col("__cum") - F.col("__n") < F.col("__k")))
               .select(*group_cols, "__b",
                       (F.col("__k") - (F.col("__cum") - F.col("__n"))).alias("__k_in")))
    inside = (v.join(located.select(*group_cols, "__b"), group_cols + ["__b"])
              .groupBy(*group_cols, "__v").agg(F.count(F.lit(1)).alias("__n")))
    exact = Window.partitionBy(*group_cols).orderBy("__v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (inside.withColumn("__cum", F.sum("__n").over(exact))
            .join(located.select(*group_cols, "__k_in"), group_cols)
            .where((F.col("__cum") >= F.col("__k_in"))
                   & (F.col("__cum") - F.col("__n") < F.col("__k_in")))
            .select(*group_cols, F.col("__v").alias(value_col)))
