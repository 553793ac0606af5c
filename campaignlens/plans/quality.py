"""Data-quality checks of the stored events table and of the saved listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens import schemas
from campaignlens.functions import is_iso_time, subject_marker_names
from campaignlens.plans import oracle
from campaignlens.sources import listings


def duplicate_event_rows(events: DataFrame) -> DataFrame:
    """Distinct event rows occurring at least twice (nulls equal), with their copies."""
    cols = schemas.EVENTS.fieldNames()
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(
        F.col("copies") >= 2)


def split_by_time_validity(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, invalid)`` rows of an events table by ISO-8601 validity of ``time``."""
    ok = is_iso_time("time")
    return events.where(ok), events.where(~ok)


def quarantine_invalid_times(events: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rows with an invalid ``time`` to a quarantine table; return the valid rows."""
    valid, invalid = split_by_time_validity(events)
    invalid.write.mode("overwrite").parquet(quarantine_path)
    return valid


def unparsable_event_times(invalid_rows: DataFrame) -> DataFrame:
    """Per distinct invalid time text: its rows and distinct contacts."""
    return invalid_rows.groupBy("time").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("contactId").alias("contacts"),
    )


def repeated_contact_listings(contact_pages: DataFrame) -> DataFrame:
    """Contacts listed more than once, with the first and last page offset holding them."""
    per = listings.contact_elements(contact_pages).groupBy("contactId").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min("page_offset").alias("first_offset"),
        F.max("page_offset").alias("last_offset"),
    )
    return per.where(F.col("listings") > 1)


def repeated_campaign_listings(campaign_pages: DataFrame) -> DataFrame:
    """Campaigns listed more than once: listings, sent listings and distinct versions."""
    el = listings.campaign_elements(campaign_pages, "id", "status", "modifiedAt")
    per = el.groupBy("id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(listings.is_sent("status")).alias("sent_listings"),
        (F.count_distinct("modifiedAt")
         + F.max(F.col("modifiedAt").isNull().cast("long"))).alias("versions"),
    )
    return per.where(F.col("listings") > 1)


def _listing_stats(pages: DataFrame, array_col: str, label: str) -> DataFrame:
    size = F.when(F.col(array_col).isNull(), F.lit(0)).otherwise(F.size(array_col))
    page_stats = pages.agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("elements"),
        F.min("count").alias("min_count"),
        F.max("count").alias("max_count"),
    ).withColumn("listing", F.lit(label))
    ids = pages.select(F.explode(f"{array_col}.id").alias("id")).agg(
        F.count_distinct("id").alias("distinct_ids")).withColumn("listing", F.lit(label))
    return page_stats.join(ids, "listing").select(
        "listing", "pages", "elements", "distinct_ids", "min_count", "max_count",
        (F.col("elements") - F.col("distinct_ids")).alias("repeated"))


def listing_consistency(contact_pages: DataFrame, campaign_pages: DataFrame) -> DataFrame:
    """Pages, elements, distinct ids and reported totals of both listings."""
    return (_listing_stats(contact_pages, "contacts", "contacts")
            .unionByName(_listing_stats(campaign_pages, "campaigns", "campaigns")))


def subject_markers(campaign_pages: DataFrame) -> DataFrame:
    """Personalisation markers in subjects of sent campaigns: campaigns and listings."""
    el = (listings.campaign_elements(campaign_pages, "id", "subject", "status")
          .where(listings.is_sent("status") & F.col("subject").isNotNull()))
    markers = el.select("id", F.explode(subject_marker_names("subject")).alias("marker"))
    return markers.groupBy("marker").agg(
        F.count_distinct("id").alias("campaigns"),
        F.count(F.lit(1)).alias("listings"),
    )


DUPLICATE_EVENT_ROWS_SQL = """
SELECT contactId, campaignId, count, time, link, type, CAST(count(*) AS BIGINT) AS copies
FROM campaign_events GROUP BY ALL HAVING count(*) >= 2
"""

REPEATED_CONTACT_LISTINGS_SQL = """
SELECT c.id AS contactId, CAST(count(*) AS BIGINT) AS listings,
       min(page_offset) AS first_offset, max(page_offset) AS last_offset
FROM (SELECT page_offset, unnest(contacts) AS c FROM contact_pages) u
GROUP BY c.id HAVING count(*) > 1
"""

REPEATED_CAMPAIGN_LISTINGS_SQL = """
SELECT c.id AS id, CAST(count(*) AS BIGINT) AS listings,
       CAST(count(*) FILTER (WHERE c.status = 'sent') AS BIGINT) AS sent_listings,
       CAST(count(DISTINCT c.modifiedAt) + max(CASE WHEN c.modifiedAt IS NULL THEN 1 ELSE 0 END)
            AS BIGINT) AS versions
FROM (SELECT unnest(campaigns) AS c FROM campaign_pages) u
GROUP BY c.id HAVING count(*) > 1
"""

LISTING_CONSISTENCY_SQL = """
WITH cp AS (SELECT count(*) AS pages, coalesce(sum(len(contacts)), 0) AS elements,
                   min(count) AS min_count, max(count) AS max_count FROM contact_pages),
ci AS (SELECT count(DISTINCT c.id) AS d FROM (SELECT unnest(contacts) AS c FROM contact_pages) u),
kp AS (SELECT count(*) AS pages, coalesce(sum(len(campaigns)), 0) AS elements,
              min(count) AS min_count, max(count) AS max_count FROM campaign_pages),
ki AS (SELECT count(DISTINCT c.id) AS d FROM (SELECT unnest(campaigns) AS c FROM campaign_pages) u)
SELECT 'contacts' AS listing, CAST(pages AS BIGINT) AS pages, CAST(elements AS BIGINT) AS elements,
       CAST(d AS BIGINT) AS distinct_ids, min_count, max_count, CAST(elements - d AS BIGINT) AS repeated
FROM cp, ci
UNION ALL
SELECT 'campaigns', pages, elements, d, min_count, max_count, elements - d FROM kp, ki
"""

SUBJECT_MARKERS_SQL = """
WITH el AS (SELECT row_number() OVER () AS el_id, c.id AS id, c.subject AS subject
            FROM (SELECT unnest(campaigns) AS c FROM campaign_pages) u
            WHERE c.status = 'sent' AND c.subject IS NOT NULL),
m AS (SELECT DISTINCT el_id, id, translate(trim(split_part(x, '|', 1)),
             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS marker
      FROM (SELECT el_id, id, unnest(regexp_extract_all(subject, '(?s)\\{\\{(.*?)\\}\\}', 1)) AS x
            FROM el) t)
SELECT marker, CAST(count(DISTINCT id) AS BIGINT) AS campaigns, CAST(count(*) AS BIGINT) AS listings
FROM m GROUP BY marker
"""

UNPARSABLE_EVENT_TIMES_SQL = f"""
SELECT time, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT contactId) AS BIGINT) AS contacts
FROM campaign_events WHERE {oracle.utc_timestamp('time')} IS NULL GROUP BY time
"""


CONFLICT_FIELDS = ("name", "subject", "sentDate", "status")


def campaign_version_conflicts(campaign_pages: DataFrame) -> DataFrame:
    """Campaign ids listed more than once whose copies disagree on a field that matters.

    Per id: ``listings`` and the number of distinct values (null counting as
    one) of ``name``, ``subject``, ``sentDate`` and ``status``.  Only ids with
    more than one value in at least one of them are returned: their reports
    depend on which copy a job picks.
    """
    el = listings.campaign_elements(campaign_pages, "id", *CONFLICT_FIELDS)
    per = el.groupBy("id").agg(
        F.count(F.lit(1)).alias("listings"),
        *[(F.count_distinct(f) + F.max(F.col(f).isNull().cast("long"))).alias(f"{f}_values")
          for f in CONFLICT_FIELDS])
    differs = None
    for f in CONFLICT_FIELDS:
        cond = F.col(f"{f}_values") > 1
        differs = cond if differs is None else differs | cond
    return per.where((F.col("listings") > 1) & differs)


CAMPAIGN_VERSION_CONFLICTS_SQL = """
WITH el AS (SELECT c.id AS id, c.name AS name, c.subject AS subject, c.sentDate AS sentDate,
                   c.status AS status
            FROM (SELECT unnest(campaigns) AS c FROM campaign_pages) u),
per AS (SELECT id, count(*) AS listings,
               count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS n,
               count(DISTINCT subject) + max(CASE WHEN subject IS NULL THEN 1 ELSE 0 END) AS s,
               count(DISTINCT sentDate) + max(CASE WHEN sentDate IS NULL THEN 1 ELSE 0 END) AS d,
               count(DISTINCT status) + max(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS t
        FROM el GROUP BY id)
SELECT id, CAST(listings AS BIGINT) AS listings, CAST(n AS BIGINT) AS name_values,
       CAST(s AS BIGINT) AS subject_values, CAST(d AS BIGINT) AS sentDate_values,
       CAST(t AS BIGINT) AS status_values
FROM per WHERE listings > 1 AND (n > 1 OR s > 1 OR d > 1 OR t > 1)
"""
