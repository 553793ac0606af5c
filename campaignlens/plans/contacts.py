"""Per-contact analytics: activity, list hygiene, tracking gaps, heavy inboxes."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import has_marker
from campaignlens.operators.reporting import small_side
from campaignlens.plans import oracle
from campaignlens.sources import listings

DELIVERED, OPENED, CLICKED = "delivered", "opened", "clicked"


def _is(kind: str):
    return F.coalesce(F.col("type") == F.lit(kind), F.lit(False))


def _per_pair(events: DataFrame) -> DataFrame:
    """One row per contact and campaign with per-type row counts (partial aggregation)."""
    return events.groupBy("contactId", "campaignId").agg(
        F.count_if(_is(DELIVERED)).alias("delivered"),
        F.count_if(_is(OPENED)).alias("opened"),
        F.count_if(_is(CLICKED)).alias("clicked"),
        F.count(F.lit(1)).alias("rows"),
    )


def contact_activity_summary(events: DataFrame) -> DataFrame:
    """Deliveries, opens, clicks and distinct campaigns per contact."""
    return _per_pair(events).groupBy("contactId").agg(
        F.sum("delivered").cast("long").alias("delivered"),
        F.sum("opened").cast("long").alias("opened"),
        F.sum("clicked").cast("long").alias("clicked"),
        F.count(F.lit(1)).alias("campaigns"),
    )


def inactive_contacts(events: DataFrame, min_delivered: int = 5) -> DataFrame:
    """Contacts with deliveries of at least ``min_delivered`` campaigns and no open or click."""
    per = _per_pair(events).groupBy("contactId").agg(
        F.count_if(F.col("delivered") > 0).alias("delivered_campaigns"),
        F.max((F.col("opened") + F.col("clicked")) > 0).alias("engaged"),
    )
    return per.where((F.col("delivered_campaigns") >= min_delivered) & ~F.col("engaged")).select(
        "contactId", "delivered_campaigns")


def unreached_contacts(contact_pages: DataFrame, events: DataFrame) -> DataFrame:
    """Listed contacts without any delivery, with their e-mail blacklist flag."""
    listed = listings.contact_elements(contact_pages, "emailBlacklisted").groupBy(
        "contactId").agg(F.max("emailBlacklisted").alias("email_blacklisted"))
    reached = events.where(F.col("type") == F.lit(DELIVERED)).select("contactId").distinct()
    return listed.join(reached, "contactId", "left_anti")


def unlisted_active_contacts(contact_pages: DataFrame, events: DataFrame) -> DataFrame:
    """Contacts with events who appear on no saved contact page."""
    listed = listings.contact_ids(contact_pages)
    per = _per_pair(events).groupBy("contactId").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("campaigns"),
    )
    return per.join(listed, "contactId", "left_anti")


def clicks_without_open(events: DataFrame) -> DataFrame:
    """Contact and campaign pairs with click rows but no open row."""
    per = _per_pair(events)
    return per.where((F.col("clicked") > 0) & (F.col("opened") == 0)).select(
        "contactId", "campaignId", F.col("clicked").alias("click_rows"))


def opens_without_delivery(events: DataFrame) -> DataFrame:
    """Contact and campaign pairs with open rows but no delivery row."""
    per = _per_pair(events)
    return per.where((F.col("opened") > 0) & (F.col("delivered") == 0)).select(
        "contactId", "campaignId", F.col("opened").alias("open_rows"))


def heavy_contacts(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Contacts holding at least ``min_share`` of all event rows (seed inboxes, scanners)."""
    total = events.count()
    per = events.groupBy("contactId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(_is(OPENED)).alias("opened"),
        F.count_if(_is(DELIVERED)).alias("delivered"),
    )
    # Decimal arithmetic, so a count exactly at the share boundary is kept.
    bound = F.lit(Decimal(repr(min_share))) * F.lit(total)
    return per.where(F.col("rows") >= bound).select(
        "contactId", "rows",
        (F.col("rows") / F.lit(total)).cast("double").alias("share"),
        F.when(F.col("delivered") > 0, F.col("opened") / F.col("delivered"))
        .cast("double").alias("opened_per_delivered"),
    )


def blacklisted_deliveries(contact_pages: DataFrame, events: DataFrame) -> DataFrame:
    """Deliveries to contacts flagged e-mail blacklisted on at least one listing."""
    flagged = listings.contact_elements(contact_pages, "emailBlacklisted").where(
        F.coalesce(F.col("emailBlacklisted"), F.lit(False))).select("contactId")
    deliveries = events.where(F.col("type") == F.lit(DELIVERED)).groupBy("contactId").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("campaignId").alias("campaigns"),
    )
    return deliveries.join(flagged, "contactId", "left_semi")


def opens_per_contact_histogram(events: DataFrame) -> DataFrame:
    """Number of contacts per number of open rows (0 included)."""
    per = events.groupBy("contactId").agg(F.count_if(_is(OPENED)).alias("opens"))
    return per.groupBy("opens").agg(F.count(F.lit(1)).alias("contacts"))


def city_campaigns(campaign_pages: DataFrame) -> DataFrame:
    """Ids of the sent campaigns whose subject names the reader's city."""
    return (listings.sent_campaign_elements(campaign_pages, "id", "subject")
            .where(has_marker("subject")).select(F.col("id").alias("campaignId")).distinct())


def city_mailings_without_city(events: DataFrame, campaign_pages: DataFrame,
                               contact_pages: DataFrame) -> DataFrame:
    """City-personalised campaigns delivered to listed contacts who have no city."""
    city = F.col("attributes.VILLE")
    no_city_listing = (F.col("attributes").isNull() | city.isNull()
                       | (F.trim(city) == F.lit("")))
    without_city = (listings.contact_elements(contact_pages, "attributes")
                    .groupBy("contactId").agg(F.bool_and(no_city_listing).alias("none"))
                    .where("none").select("contactId"))
    deliveries = (events.where(F.col("type") == F.lit(DELIVERED))
                  .join(small_side(city_campaigns(campaign_pages)), "campaignId", "left_semi")
                  .groupBy("campaignId", "contactId").agg(F.count(F.lit(1)).alias("rows"))
                  .join(without_city, "contactId", "left_semi"))
    return deliveries.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.sum("rows").alias("deliveries"),
    )


def contact_cities(contact_pages: DataFrame) -> DataFrame:
    """Each listed contact with the city of its latest listing, if it has one.

    The latest listing is on the page with the greatest offset, at the latest
    place.  Cities are in lower case without outer spaces.
    """
    listed = listings.contact_elements(contact_pages, "attributes")
    city = F.lower(F.trim("attributes.VILLE"))
    latest = F.max_by(F.struct(city.alias("city")), F.struct("page_offset", "pos"))
    return (listed.groupBy("contactId").agg(latest.alias("latest"))
            .select("contactId", "latest.city").where("city <> ''"))


def city_engagement(events: DataFrame, campaign_pages: DataFrame, contact_pages: DataFrame) -> DataFrame:
    """Per city: contacts living there, and how many got and opened a mailing that names it.

    Events are reduced to one row per contact before they meet the cities.
    """
    active = (events.where(F.col("type").isin(DELIVERED, OPENED))
              .join(small_side(city_campaigns(campaign_pages)), "campaignId", "left_semi")
              .groupBy("contactId").agg(F.bool_or(_is(DELIVERED)).alias("reached"),
                                        F.bool_or(_is(OPENED)).alias("opened")))
    counts = contact_cities(contact_pages).join(active, "contactId", "left").groupBy("city").agg(
        F.count("*").alias("contacts"), F.count_if("reached").alias("reached"),
        F.count_if("opened").alias("openers"))
    return counts.withColumn("open_rate", F.try_divide("openers", "reached").cast("double"))


_CONTACTS = "SELECT page_offset, unnest(contacts) AS c FROM contact_pages"

CONTACT_ACTIVITY_SUMMARY_SQL = """
SELECT contactId, CAST(count(*) FILTER (WHERE type = 'delivered') AS BIGINT) AS delivered,
       CAST(count(*) FILTER (WHERE type = 'opened') AS BIGINT) AS opened,
       CAST(count(*) FILTER (WHERE type = 'clicked') AS BIGINT) AS clicked,
       CAST(count(DISTINCT campaignId) AS BIGINT) AS campaigns
FROM campaign_events GROUP BY contactId
"""

INACTIVE_CONTACTS_SQL = """
SELECT contactId, CAST(count(DISTINCT campaignId) FILTER (WHERE type = 'delivered') AS BIGINT)
       AS delivered_campaigns
FROM campaign_events GROUP BY contactId
HAVING count(DISTINCT campaignId) FILTER (WHERE type = 'delivered') >= 5
   AND count(*) FILTER (WHERE type IN ('opened', 'clicked')) = 0
"""

UNREACHED_CONTACTS_SQL = f"""
SELECT c.id AS contactId, bool_or(c.emailBlacklisted) AS email_blacklisted
FROM ({_CONTACTS}) u
WHERE c.id NOT IN (SELECT contactId FROM campaign_events WHERE type = 'delivered')
GROUP BY c.id
"""

UNLISTED_ACTIVE_CONTACTS_SQL = f"""
SELECT contactId, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT campaignId) AS BIGINT) AS campaigns
FROM campaign_events
WHERE contactId NOT IN (SELECT c.id FROM ({_CONTACTS}) u WHERE c.id IS NOT NULL)
GROUP BY contactId
"""

CLICKS_WITHOUT_OPEN_SQL = """
SELECT contactId, campaignId, CAST(count(*) FILTER (WHERE type = 'clicked') AS BIGINT) AS click_rows
FROM campaign_events GROUP BY contactId, campaignId
HAVING count(*) FILTER (WHERE type = 'clicked') > 0 AND count(*) FILTER (WHERE type = 'opened') = 0
"""

OPENS_WITHOUT_DELIVERY_SQL = """
SELECT contactId, campaignId, CAST(count(*) FILTER (WHERE type = 'opened') AS BIGINT) AS open_rows
FROM campaign_events GROUP BY contactId, campaignId
HAVING count(*) FILTER (WHERE type = 'opened') > 0 AND count(*) FILTER (WHERE type = 'delivered') = 0
"""

HEAVY_CONTACTS_SQL = """
WITH n AS (SELECT count(*) AS n FROM campaign_events),
per AS (SELECT contactId, count(*) AS rows, count(*) FILTER (WHERE type = 'opened') AS o,
               count(*) FILTER (WHERE type = 'delivered') AS d
        FROM campaign_events GROUP BY contactId)
SELECT contactId, CAST(rows AS BIGINT) AS rows, rows / n.n AS share,
       CASE WHEN d > 0 THEN o / d END AS opened_per_delivered
FROM per, n WHERE rows >= 0.01 * n.n
"""

BLACKLISTED_DELIVERIES_SQL = f"""
SELECT contactId, CAST(count(*) AS BIGINT) AS deliveries,
       CAST(count(DISTINCT campaignId) AS BIGINT) AS campaigns
FROM campaign_events
WHERE type = 'delivered' AND contactId IN (SELECT c.id FROM ({_CONTACTS}) u WHERE c.emailBlacklisted)
GROUP BY contactId
"""

OPENS_PER_CONTACT_HISTOGRAM_SQL = """
SELECT CAST(opens AS BIGINT) AS opens, CAST(count(*) AS BIGINT) AS contacts
FROM (SELECT contactId, count(*) FILTER (WHERE type = 'opened') AS opens
      FROM campaign_events GROUP BY contactId) p GROUP BY opens
"""

CITY_MAILINGS_WITHOUT_CITY_SQL = f"""
WITH city AS (SELECT DISTINCT id FROM ({oracle.SENT_CAMPAIGNS}) s
              WHERE {oracle.type_mailing('subject')} = 'VILLE'),
nocity AS (SELECT c.id AS contactId FROM ({_CONTACTS}) u GROUP BY c.id
           HAVING bool_and(c.attributes IS NULL OR c.attributes.VILLE IS NULL
                           OR trim(c.attributes.VILLE) = ''))
SELECT campaignId, CAST(count(DISTINCT contactId) AS BIGINT) AS contacts,
       CAST(count(*) AS BIGINT) AS deliveries
FROM campaign_events
WHERE type = 'delivered' AND campaignId IN (SELECT id FROM city)
  AND contactId IN (SELECT contactId FROM nocity)
GROUP BY campaignId
"""

CITY_ENGAGEMENT_SQL = f"""
WITH l AS (SELECT c.id AS contactId, lower(trim(c.attributes.VILLE, ' ')) AS city,
             row_number() OVER (PARTITION BY c.id ORDER BY page_offset DESC, pos DESC) AS rn
           FROM (SELECT page_offset, generate_subscripts(contacts, 1) AS pos, unnest(contacts) AS c
                 FROM contact_pages) u),
e AS (SELECT contactId, bool_or(type = 'delivered') AS reached, bool_or(type = 'opened') AS opened
      FROM campaign_events WHERE campaignId IN (
        SELECT id FROM ({oracle.SENT_CAMPAIGNS}) s WHERE {oracle.type_mailing('subject')} = 'VILLE')
      GROUP BY contactId)
SELECT city, count(*) AS contacts, count(*) FILTER (WHERE reached) AS reached,
       count(*) FILTER (WHERE opened) AS openers,
       count(*) FILTER (WHERE opened) / nullif(count(*) FILTER (WHERE reached), 0)::DOUBLE AS open_rate
FROM l LEFT JOIN e USING (contactId) WHERE rn = 1 AND city <> '' GROUP BY city
"""
