"""Connected components of a link table.

The links are dealt out evenly to groups of bounded size, and each group is cut
down to one link per node.  Joins and aggregations then connect the groups; if
there is only one, nothing is left for them to do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.session import shared_dir

#: Links that one task cuts down at a time.
GROUP_LINKS = 1 << 20


def nearest(table: pa.Table) -> pa.Table:
    """Every node of the links ``a``, ``b`` with the smallest node they connect it to."""
    n = table.num_rows
    nodes, place = np.unique(np.concatenate([table.column("a").to_numpy(),
                                             table.column("b").to_numpy()]), return_inverse=True)
    a, b = place[:n], place[n:]
    root = np.arange(len(nodes))
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
        a, b = root[a], root[b]
        a, b = a[a != b], b[a != b]
    return pa.table({"node": nodes, "component": nodes[root]})


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for links ``a``, ``b``.

    ``links`` must be a stored table, since it is counted first.  Between groups,
    every node takes the smallest label around it and then the label of its
    label, so long chains shrink to half in each round.
    """
    shared_dir(links.sparkSession)
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long")).filter("a <> b")
    groups = links.count() // GROUP_LINKS + 1
    near = (links.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(groups)))
            .applyInArrow(nearest, "node long, component long"))
    if groups == 1:
        return near.checkpoint()
    links = near.select(F.col("node").alias("a"), F.col("component").alias("b"))
    both = links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct()
    both = both.checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("node"), F.min("b")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both.b == labels.node)
                .groupBy("a").agg(F.min("component").alias("near")))
        step = (labels.join(near, labels.node == near.a)
                .select("node", "component", F.least("component", "near").alias("next")))
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("far"))
        new = (step.join(jump, "next", "left")
               .select("node", F.col("component").alias("old"),
                       F.least("next", "far").alias("component")).checkpoint())
        labels = new.select("node", "component")
        if new.filter("component <> old").isEmpty():
            return labels
