"""Campaigns that share their readers: strongly overlapping audiences and clusters of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.components import with_components
from campaignlens.operators.reporting import small_side
from campaignlens.operators.topk import top_k_per_group
from campaignlens.session import shared_dir

#: Openers that two campaigns must share to count as strongly overlapping.
MIN_SHARED = 20


def campaign_openers(events: DataFrame) -> DataFrame:
    """The distinct contacts with an open row, per campaign."""
    return events.where(F.col("type") == F.lit("opened")).select("campaignId", "contactId").distinct()


def audience_overlap(events: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """All pairs of campaigns with at least ``min_shared`` common openers, and exact counts.

    Pairing the campaigns of every contact would cost most for the few contacts
    who open nearly everything, and tell least.  So the openers of a campaign are
    ordered by how many campaigns they open, and its ``min_shared - 1`` busiest
    ones are set apart.  Two campaigns can't reach ``min_shared`` through these
    alone, so a contact set apart in both makes no pair.  It still counts: the
    short lists of busiest openers are compared for the pairs found otherwise.
    """
    shared_dir(events.sparkSession)
    openers = campaign_openers(events).checkpoint()
    sizes = openers.groupBy("campaignId").agg(F.count("*").alias("openers")).where(
        F.col("openers") >= min_shared)
    openers = openers.join(small_side(sizes), "campaignId")
    activity = openers.groupBy("contactId").agg(F.count("*").alias("campaigns")).where("campaigns > 1")
    openers = openers.join(activity, "contactId").checkpoint()
    busiest = top_k_per_group(openers, ["campaignId"], [F.desc("campaigns"), F.col("contactId")],
                              min_shared - 1).select("campaignId", "contactId", F.lit(True).alias("busy"))
    marked = (openers.select("campaignId", "contactId").join(busiest, ["campaignId", "contactId"], "left")
              .withColumn("busy", F.coalesce("busy", F.lit(False))).checkpoint())
    per_campaign = small_side(
        marked.groupBy("campaignId").agg(F.collect_list(F.when(F.col("busy"), F.col("contactId"))).alias("busy"))
        .join(sizes, "campaignId"))
    first, second = (marked.select(F.col("campaignId").alias(f"campaign_{s}"), "contactId",
                                   F.col("busy").alias(f"busy_{s}")) for s in "ab")
    pairs = (first.join(second, "contactId")
             .where("campaign_a < campaign_b AND NOT (busy_a AND busy_b)")
             .groupBy("campaign_a", "campaign_b").agg(F.count("*").alias("found")))
    for s in "ab":
        pairs = pairs.join(per_campaign.select(
            F.col("campaignId").alias(f"campaign_{s}"), F.col("openers").alias(f"openers_{s}"),
            F.col("busy").alias(f"busy_{s}")), f"campaign_{s}")
    shared = F.col("found") + F.size(F.array_intersect("busy_a", "busy_b"))
    union = F.col("openers_a") + F.col("openers_b") - F.col("shared")
    return (pairs.withColumn("shared", shared.cast("long")).where(F.col("shared") >= min_shared)
            .select("campaign_a", "campaign_b", "openers_a", "openers_b", "shared",
                    (F.col("shared") / union).cast("double").alias("jaccard")))


def audience_components(events: DataFrame, min_shared: int = MIN_SHARED) -> DataFrame:
    """Audience clusters: every opened campaign with the smallest campaign linked to it.

    Campaigns are linked when they share at least ``min_shared`` openers, directly
    or through others.  ``size`` counts the campaigns of the cluster.
    """
    links = audience_overlap(events, min_shared).select(
        F.col("campaign_a").alias("a"), F.col("campaign_b").alias("b"))
    opened = campaign_openers(events).select(F.col("campaignId").alias("node")).distinct()
    return with_components(opened, links).withColumnRenamed("node", "campaignId")


AUDIENCE_OVERLAP_SQL = """
WITH o AS (SELECT DISTINCT campaignId, contactId FROM campaign_events WHERE type = 'opened'),
n AS (SELECT campaignId, count(*) AS openers FROM o GROUP BY campaignId),
p AS (SELECT a.campaignId AS campaign_a, b.campaignId AS campaign_b, count(*) AS shared
      FROM o a JOIN o b ON a.contactId = b.contactId AND a.campaignId < b.campaignId
      GROUP BY ALL HAVING count(*) >= 20)
SELECT campaign_a, campaign_b, x.openers AS openers_a, y.openers AS openers_b, shared,
       shared / CAST(x.openers + y.openers - shared AS DOUBLE) AS jaccard
FROM p JOIN n x ON x.campaignId = campaign_a JOIN n y ON y.campaignId = campaign_b
"""

AUDIENCE_COMPONENTS_SQL = f"""
WITH RECURSIVE pairs AS MATERIALIZED ({AUDIENCE_OVERLAP_SQL}),
links AS (SELECT campaign_a AS a, campaign_b AS b FROM pairs UNION ALL SELECT campaign_b, campaign_a FROM pairs),
reached AS (SELECT DISTINCT campaignId AS node, campaignId AS other FROM campaign_events WHERE type = 'opened'
            UNION SELECT node, b FROM reached JOIN links ON other = a),
least AS (SELECT node AS campaignId, min(other) AS component FROM reached GROUP BY node)
SELECT campaignId, component, count(*) OVER (PARTITION BY component) AS size FROM least
"""
