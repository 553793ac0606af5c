"""Approximate distinct counts for dashboards over very large event tables.

``approx_count_distinct`` is a HyperLogLog++ sketch: each task builds a
small fixed-size sketch per group and the sketches merge after the shuffle,
so memory per group stays constant however many rows or contacts a group
has.  The default relative standard deviation is 1%, so a 5% tolerance is
five standard deviations; a larger ``rsd`` gives smaller sketches.

That fixed size (13 KB at 1%) suits a few groups.  A task that meets every
campaign would hold one for each, so those counts use ``hll_sketch_agg``, whose
sketches are small for small groups and are built one after another.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.plans.reports import DEFAULT_START, YEAR_END, event_campaign_pairs

RSD = 0.01


def approx_delivered_reach(events: DataFrame, campaigns: DataFrame,
                           start: str = DEFAULT_START, end: str = YEAR_END,
                           rsd: float = RSD) -> DataFrame:
    """Estimated distinct receiving contacts per mailing type, campaigns sent in range."""
    pairs = event_campaign_pairs(events, campaigns, "delivered", start, end)
    return pairs.groupBy("type_mailing").agg(
        F.approx_count_distinct("contactId", rsd).cast("double").alias("reach_estimate"))


def approx_campaign_openers(events: DataFrame, rsd: float = RSD) -> DataFrame:
    """Estimated distinct openers per campaign with an open row.

    There are many campaigns, most with few openers, so the sketches are of the kind
    that starts small and grows with what it has seen.
    """
    opens = events.where(F.col("type") == F.lit("opened"))
    # 2^k registers give a relative standard deviation of about 1.04 / sqrt(2^k).
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    sketch = F.hll_sketch_agg("contactId", F.lit(registers))
    return opens.groupBy("campaignId").agg(
        F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("openers_estimate"))
