"""Per-campaign engagement and link analytics over the stored events table.

Distinct counts are computed in two levels: first one row per campaign and
contact (partial aggregation collapses a heavy contact's rows in every
task), then sums per campaign.  This avoids the row expansion Spark uses for
several distinct aggregates at once, and keeps a hot campaign from landing
whole in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import ACTU, VILLE, epoch_seconds, has_marker, url_host
from campaignlens.operators.topk import top_k_per_group
from campaignlens.plans import oracle

DELIVERED, OPENED, CLICKED = "delivered", "opened", "clicked"


def _is(kind: str):
    return F.coalesce(F.col("type") == F.lit(kind), F.lit(False))


def valid_clicks(events: DataFrame) -> DataFrame:
    """Click rows whose link is neither null, empty nor the legacy text ``NULL``."""
    return events.where((F.col("type") == F.lit(CLICKED)) & F.col("link").isNotNull()
                        & ~F.col("link").isin("", "NULL"))


def campaign_engagement(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per sent campaign with events: reach, openers, clickers, rows and unique rates.

    Events are reduced to one row per campaign before the join with the sent ones.
    """
    sent_ids = campaigns.select(F.col("id").alias("campaignId")).distinct()
    pair = events.groupBy("campaignId", "contactId").agg(
        F.max(_is(DELIVERED).cast("int")).alias("d"),
        F.max(_is(OPENED).cast("int")).alias("o"),
        F.max(_is(CLICKED).cast("int")).alias("c"),
        F.count_if(_is(OPENED)).alias("open_rows"),
        F.count_if(_is(CLICKED)).alias("click_rows"),
    )
    per = pair.groupBy("campaignId").agg(
        F.sum("d").cast("long").alias("delivered_contacts"),
        F.sum("o").cast("long").alias("openers"),
        F.sum("c").cast("long").alias("clickers"),
        F.sum("open_rows").cast("long").alias("open_rows"),
        F.sum("click_rows").cast("long").alias("click_rows"),
    ).join(sent_ids, "campaignId", "left_semi")
    reach = F.col("delivered_contacts")
    return per.select(
        "*",
        F.when(reach > 0, F.col("openers") / reach).cast("double").alias("open_rate"),
        F.when(reach > 0, F.col("clickers") / reach).cast("double").alias("click_rate"),
    )


def link_clicks(events: DataFrame) -> DataFrame:
    """Click rows, summed click counts and distinct clickers per campaign and exact link."""
    return valid_clicks(events).groupBy("campaignId", "link").agg(
        F.count(F.lit(1)).alias("click_rows"),
        F.sum("count").alias("click_count"),
        F.count_distinct("contactId").alias("contacts"),
    )


def top_links_per_campaign(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` links of each campaign with the most distinct clickers; ties by link text."""
    per_link = valid_clicks(events).groupBy("campaignId", "link").agg(
        F.count_distinct("contactId").alias("contacts"))
    ranked = top_k_per_group(per_link, ["campaignId"],
                             [F.col("contacts").desc(), F.col("link").asc()], k)
    return ranked.select("campaignId", F.col("rank").cast("int"), "link", "contacts")


def click_hosts(events: DataFrame) -> DataFrame:
    """Click rows, distinct clickers and campaigns per destination host (ASCII-lower-cased)."""
    return valid_clicks(events).withColumn("host", url_host("link")).groupBy("host").agg(
        F.count(F.lit(1)).alias("click_rows"),
        F.count_distinct("contactId").alias("contacts"),
        F.count_distinct("campaignId").alias("campaigns"),
    )


def frequent_links(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Links holding at least ``min_share`` of all valid click rows, with their row count.

    Counts are exact (a partially aggregated count per link); the total is
    one scalar aggregate.
    """
    clicks = valid_clicks(events)
    per_link = clicks.groupBy("link").agg(F.count(F.lit(1)).alias("rows"))
    total = clicks.count()
    bound = F.lit(Decimal(repr(min_share))) * F.lit(total)
    return per_link.where(F.col("rows") >= bound).select(
        "link", F.col("rows").cast("double").alias("est_rows"))


_VALID_CLICKS = (
    "SELECT * FROM campaign_events WHERE type = 'clicked' AND link IS NOT NULL "
    "AND link NOT IN ('', 'NULL')"
)

CAMPAIGN_ENGAGEMENT_SQL = f"""
WITH sent AS (SELECT DISTINCT id FROM ({oracle.SENT_CAMPAIGNS}) s),
per AS (SELECT campaignId,
          CAST(count(DISTINCT contactId) FILTER (WHERE type = 'delivered') AS BIGINT) AS delivered_contacts,
          CAST(count(DISTINCT contactId) FILTER (WHERE type = 'opened') AS BIGINT) AS openers,
          CAST(count(DISTINCT contactId) FILTER (WHERE type = 'clicked') AS BIGINT) AS clickers,
          CAST(count(*) FILTER (WHERE type = 'opened') AS BIGINT) AS open_rows,
          CAST(count(*) FILTER (WHERE type = 'clicked') AS BIGINT) AS click_rows
        FROM campaign_events WHERE campaignId IN (SELECT id FROM sent) GROUP BY campaignId)
SELECT *, CASE WHEN delivered_contacts > 0 THEN openers / delivered_contacts END AS open_rate,
          CASE WHEN delivered_contacts > 0 THEN clickers / delivered_contacts END AS click_rate
FROM per
"""

LINK_CLICKS_SQL = f"""
SELECT campaignId, link, CAST(count(*) AS BIGINT) AS click_rows,
       CAST(sum(count) AS BIGINT) AS click_count,
       CAST(count(DISTINCT contactId) AS BIGINT) AS contacts
FROM ({_VALID_CLICKS}) c GROUP BY campaignId, link
"""

TOP_LINKS_PER_CAMPAIGN_SQL = f"""
WITH per AS (SELECT campaignId, link, CAST(count(DISTINCT contactId) AS BIGINT) AS contacts
             FROM ({_VALID_CLICKS}) c GROUP BY campaignId, link),
ranked AS (SELECT *, row_number() OVER (PARTITION BY campaignId
                                        ORDER BY contacts DESC, link ASC) AS rank FROM per)
SELECT campaignId, CAST(rank AS INTEGER) AS rank, link, contacts FROM ranked WHERE rank <= 3
"""

CLICK_HOSTS_SQL = f"""
SELECT CASE WHEN contains(link, '://') THEN translate(
         regexp_extract(link, '^.*?://([^/?#:]*)', 1),
         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS host,
       CAST(count(*) AS BIGINT) AS click_rows, CAST(count(DISTINCT contactId) AS BIGINT) AS contacts,
       CAST(count(DISTINCT campaignId) AS BIGINT) AS campaigns
FROM ({_VALID_CLICKS}) c GROUP BY 1
"""


def send_hour_response(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Open rate by the UTC hour of the send and mailing type, for choosing send times.

    Campaigns are the distinct sent ids whose ``sentDate`` is valid; a campaign
    whose copies disagree takes its earliest send and is city-personalised when
    any copy is.  ``deliveries`` counts distinct delivered contact-campaign
    pairs, ``opened`` the delivered pairs that also have an open row, and
    ``open_rate`` their ratio.
    """
    sends = campaigns.groupBy(F.col("id").alias("campaignId")).agg(
        F.min(epoch_seconds("sentDate")).alias("send_s"),
        F.max(has_marker("subject")).alias("city"),
    ).where(F.col("send_s").isNotNull()).select(
        "campaignId",
        F.floor(F.pmod("send_s", F.lit(86400)) / 3600).cast("int").alias("send_hour"),
        F.when(F.col("city"), F.lit(VILLE)).otherwise(F.lit(ACTU)).alias("type_mailing"))
    pairs = events.groupBy("campaignId", "contactId").agg(
        F.max(_is(DELIVERED)).alias("d"), F.max(_is(OPENED)).alias("o"))
    per_campaign = pairs.where("d").groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("deliveries"), F.count_if("o").alias("opened"))
    per = per_campaign.join(sends, "campaignId").groupBy("send_hour", "type_mailing").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("deliveries").alias("deliveries"),
        F.sum("opened").alias("opened"),
    )
    return per.withColumn("open_rate", (F.col("opened") / F.col("deliveries")).cast("double"))


SEND_HOUR_RESPONSE_SQL = f"""
WITH s AS (SELECT id AS campaignId,
                  min(epoch({oracle.utc_timestamp('sentDate')})) AS send_s,
                  bool_or({oracle.type_mailing('subject')} = 'VILLE') AS city
           FROM ({oracle.SENT_CAMPAIGNS}) c GROUP BY id
           HAVING min(epoch({oracle.utc_timestamp('sentDate')})) IS NOT NULL),
p AS (SELECT campaignId, contactId, bool_or(type = 'delivered') AS d, bool_or(type = 'opened') AS o
      FROM campaign_events WHERE campaignId IN (SELECT campaignId FROM s)
      GROUP BY campaignId, contactId)
SELECT CAST(floor((CAST(floor(s.send_s) AS BIGINT) % 86400) / 3600) AS INTEGER) AS send_hour,
       CASE WHEN s.city THEN 'VILLE' ELSE 'ACTU' END AS type_mailing,
       CAST(count(DISTINCT p.campaignId) AS BIGINT) AS campaigns,
       CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(*) FILTER (WHERE p.o) AS BIGINT) AS opened,
       count(*) FILTER (WHERE p.o) / count(*) AS open_rate
FROM p JOIN s USING (campaignId) WHERE p.d GROUP BY 1, 2
"""
