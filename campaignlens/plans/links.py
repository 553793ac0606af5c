"""Links as they are placed in the newsletters, with their clicks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaignlens.plans import oracle
from campaignlens.plans.export import latest_copies
from campaignlens.sources import listings

# A link tag up to its closing bracket, and the quoted address in it; letters
# match in either case.
_TAG = r"(?i)<a\s[^>]*>"
_ADDRESS = r'(?i)\shref="([^"]*)"'


def html_links(html: Column) -> Column:
    """The address of every link tag in order; tags without an address are left out."""
    tags = F.regexp_extract_all(html, F.lit(_TAG), F.lit(0))
    found = F.transform(tags, lambda tag: F.replace(
        F.regexp_extract(tag, _ADDRESS, 1), F.lit("&amp;"), F.lit("&")))
    return F.filter(found, lambda link: link != "")


def placed_link_clicks(campaign_pages: DataFrame, events: DataFrame) -> DataFrame:
    """Position, placements and clicks of every link in the HTML of the sent campaigns.

    Only the addresses leave the scan, not the HTML.  Clicks are reduced to one row
    per campaign, link and contact before they are counted, so a link that everyone
    clicked is counted in many tasks.
    """
    elements = listings.campaign_elements(
        campaign_pages, "id", "status", "modifiedAt", "htmlContent", with_position=True)
    sent = elements.where(listings.is_sent("status")).withColumn("links", html_links(F.col("htmlContent")))
    placed = (latest_copies(sent, "id", "links")
              .select(F.col("id").alias("campaignId"), F.posexplode("links").alias("pos", "link"))
              .groupBy("campaignId", "link")
              .agg((F.min("pos") + 1).cast("long").alias("position"), F.count("*").alias("placements")))
    clicks = (events.where(F.col("type") == F.lit("clicked"))
              .groupBy("campaignId", "link", "contactId").agg(F.count("*").alias("n"))
              .groupBy("campaignId", "link")
              .agg(F.sum("n").alias("click_rows"), F.count("*").alias("clickers")))
    return placed.join(clicks, ["campaignId", "link"], "left").select(
        "campaignId", "link", "position", "placements",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("click_rows", "clickers")])


PLACED_LINK_CLICKS_SQL = f"""
WITH el AS (SELECT page_offset, pos, c.* FROM (
              SELECT page_offset, generate_subscripts(campaigns, 1) AS pos, unnest(campaigns) AS c
              FROM campaign_pages) u WHERE c.status = 'sent'),
ranked AS (SELECT id, htmlContent, row_number() OVER (PARTITION BY id ORDER BY
             epoch_ns({oracle.utc_timestamp('modifiedAt')}) DESC NULLS LAST,
             page_offset DESC, pos DESC) AS rn FROM el),
found AS (SELECT id, list_filter(list_transform(
            regexp_extract_all(htmlContent, '(?i)<a[\\s\\x0b][^>]*>'),
            lambda t: replace(regexp_extract(t, '(?i)[\\s\\x0b]href="([^"]*)"', 1), '&amp;', '&')),
            lambda l: l <> '') AS links FROM ranked WHERE rn = 1),
placed AS (SELECT id AS campaignId, link, min(pos) AS position, count(*) AS placements
           FROM (SELECT id, unnest(links) AS link, generate_subscripts(links, 1) AS pos FROM found) f
           GROUP BY ALL)
SELECT campaignId, p.link, position, placements, count(e.contactId) AS click_rows,
       count(DISTINCT e.contactId) AS clickers
FROM placed p LEFT JOIN (SELECT * FROM campaign_events WHERE type = 'clicked') e USING (campaignId, link)
GROUP BY ALL
"""
