"""Connected components of a link table, by moving links towards the smallest node.

Each round runs two steps.  First every node hands its larger neighbours over to
the smallest node around it, then it joins the smallest of its smaller
neighbours and takes the others along.  Both keep what is connected, and the
links end up as one star per component.  The number of rounds grows with the
logarithm of the longest path, and no step gathers a component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.session import new_run_dir


def _to_smallest(links: DataFrame) -> DataFrame:
    """``node`` and the smallest of its neighbours in ``links`` (``node``, ``near``)."""
    return links.groupBy("node").agg(F.min("near").alias("least"))


def component_stars(links: DataFrame) -> DataFrame:
    """Every linked ``node`` but the smallest of its component, with that smallest as ``near``.

    ``links`` holds pairs ``a``, ``b`` in any order; loops and repeats are harmless.
    """
    spark = links.sparkSession
    path, turn, before = new_run_dir(spark, "components"), 0, None
    stars = (links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
             .where("node <> near").distinct())
    while True:
        # A stored table cuts the lineage, and forgets size estimates that would multiply.
        stars.write.parquet(f"{path}/{turn}")
        stars, turn = spark.read.parquet(f"{path}/{turn}"), turn + 1
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.union(stars.select("near", "node"))
        handed = (both.join(_to_smallest(both), "node").where("near > node")
                  .select(F.col("near").alias("node"), F.least("node", "least").alias("near"))
                  .distinct())
        least = _to_smallest(handed)
        stars = (handed.join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
                 .where("node <> near").union(least).distinct())


def with_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Every ``node`` with its ``component`` (smallest node reachable) and the component's ``size``."""
    placed = nodes.join(component_stars(links), "node", "left").select(
        "node", F.coalesce("near", "node").alias("component"))
    return placed.join(placed.groupBy("component").agg(F.count("*").alias("size")), "component").select(
        "node", "component", "size")
