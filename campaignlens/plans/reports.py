"""The engagement reports over the stored ``events`` and ``campaigns`` tables.

Rules shared by every report:

* An open is a **row**: totals count rows, whatever the row's ``count`` says,
  and repeated rows count each time.
* Events are paired with **every** campaign row of the same id (a campaign
  listed twice counts twice); events of unknown campaigns drop out.
* The date bounds compare the ``sentDate`` **text**, so a time on the end day
  is out while a bare end date is in.
* The month is the campaign's **UTC send month**, never the event's.
* The mailing type is ``VILLE`` when the subject holds the city marker
  (ASCII case ignored), else ``ACTU``.  Types never combine.

Plan shape: the month and mailing type are derived on the campaign side, the
events side is filtered on ``type`` (a partition column once exported) and
pruned to two columns, and the join is left to adaptive execution, which
broadcasts the campaign side when its measured size allows and otherwise
sort-merge joins with skew splitting.  Every grouping level aggregates
partially before its shuffle, so a contact holding a large share of the rows
never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import classify_mailing, utc_month
from campaignlens.operators.reporting import (
    count_by_contact_month,
    count_by_mailing_type,
    count_distinct_contacts,
    filter_event_type,
    filter_sent_range,
    flag_all_months,
    join_events_campaigns,
    sort_contact_month,
    sum_flags_by_contact,
    with_threshold_flags,
)
from campaignlens.plans import oracle
from campaignlens.sources.listings import campaign_buckets, is_sent

DEFAULT_START = "2022-01-01"
EXPORT_END = "2023-03-12"
YEAR_END = "2022-12-31"

OPENED = "opened"
DELIVERED = "delivered"
CLICKED = "clicked"


def event_campaign_pairs(events: DataFrame, campaigns: DataFrame, event_type: str,
                         start: str, end: str) -> DataFrame:
    """Events of one type paired with each campaign row of the same id, sent in range.

    Columns: ``campaignId``, ``contactId``, ``month``, ``type_mailing``.
    """
    buckets = campaign_buckets(filter_sent_range(campaigns, start, end))
    ev = filter_event_type(events, event_type).select("contactId", "campaignId")
    return join_events_campaigns(ev, buckets)


def _flags(thresholds: tuple[int, int]) -> dict[str, int]:
    low, high = thresholds
    return {"open_1": low, "open_5": high}


def monthly_opens_from_pairs(pairs: DataFrame,
                             thresholds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Monthly opens from opened pairs already restricted to the date range."""
    totals = count_by_contact_month(pairs)
    return sort_contact_month(with_threshold_flags(totals, "total", _flags(thresholds)))


def monthly_opens(events: DataFrame, campaigns: DataFrame, start: str = DEFAULT_START,
                  end: str = EXPORT_END, thresholds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Open rows per contact and UTC send month with the two threshold flags, sorted."""
    pairs = event_campaign_pairs(events, campaigns, OPENED, start, end)
    return monthly_opens_from_pairs(pairs, thresholds)


def active_months_from_pairs(pairs: DataFrame,
                             thresholds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Active months from opened pairs already restricted to the date range."""
    low, high = thresholds
    monthly = count_by_contact_month(pairs, name="n")
    return sum_flags_by_contact(monthly, "n", {"months_open_1": low, "months_open_5": high})


def active_months(events: DataFrame, campaigns: DataFrame, start: str = DEFAULT_START,
                  end: str = YEAR_END, thresholds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Per contact, send months with at least one and at least five opens."""
    pairs = event_campaign_pairs(events, campaigns, OPENED, start, end)
    return active_months_from_pairs(pairs, thresholds)


LOYAL_COLUMNS = (
    "nb_contacts_who_opened_at_least_one_NL_in_the_year",
    "nb_contacts_who_opened_at_least_one_NL_each_month",
    "nb_contacts_who_opened_at_least_5_NL_each_month",
)

REACH_COLUMN = "nb_contacts_who_received_at_least_one_NL_in_the_year"


def loyal_readers_from_pairs(pairs: DataFrame, n_months: int = 12,
                             thresholds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Loyal readers from opened pairs already restricted to the date range."""
    low, high = thresholds
    monthly = count_by_contact_month(pairs, by=("type_mailing",), name="n")
    months = sum_flags_by_contact(monthly, "n", {"m_low": low, "m_high": high},
                                  by=("type_mailing",))
    flags = flag_all_months(months, ("m_low", "m_high"), n_months)
    return count_by_mailing_type(flags, LOYAL_COLUMNS[0],
                                 {LOYAL_COLUMNS[1]: "m_low", LOYAL_COLUMNS[2]: "m_high"})


def loyal_readers(events: DataFrame, campaigns: DataFrame, start: str = DEFAULT_START,
                  end: str = YEAR_END, n_months: int = 12,
                  thresholds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Per mailing type: openers, openers of every month, and 5-times openers of every month.

    "Every month" means exactly ``n_months`` UTC month buckets within one
    mailing type; a contact with a thirteenth bucket fails.
    """
    pairs = event_campaign_pairs(events, campaigns, OPENED, start, end)
    return loyal_readers_from_pairs(pairs, n_months, thresholds)


def delivered_reach_from_pairs(pairs: DataFrame) -> DataFrame:
    """Delivered reach from delivered pairs already restricted to the date range."""
    return count_distinct_contacts(pairs, ["type_mailing"], REACH_COLUMN).select(
        REACH_COLUMN, "type_mailing")


def delivered_reach(events: DataFrame, campaigns: DataFrame, start: str = DEFAULT_START,
                    end: str = YEAR_END) -> DataFrame:
    """Per mailing type, exact distinct contacts with a delivery of a campaign sent in range."""
    pairs = event_campaign_pairs(events, campaigns, DELIVERED, start, end)
    return delivered_reach_from_pairs(pairs)


def monthly_opens_by_type(events: DataFrame, campaigns: DataFrame,
                          start: str = DEFAULT_START, end: str = YEAR_END,
                          thresholds: tuple[int, int] = (1, 5)) -> DataFrame:
    """Open rows per contact, UTC send month and mailing type, with both flags."""
    pairs = event_campaign_pairs(events, campaigns, OPENED, start, end)
    totals = count_by_contact_month(pairs, by=("type_mailing",))
    return with_threshold_flags(totals, "total", _flags(thresholds)).select(
        "contactId", "month", "type_mailing", "total", "open_1", "open_5")


def monthly_reach_by_type(events: DataFrame, campaigns: DataFrame,
                          start: str = DEFAULT_START, end: str = YEAR_END) -> DataFrame:
    """Distinct receiving contacts and distinct campaigns per UTC send month and type."""
    pairs = event_campaign_pairs(events, campaigns, DELIVERED, start, end)
    return pairs.groupBy("month", "type_mailing").agg(
        F.count_distinct("contactId").alias("contacts"),
        F.count_distinct("campaignId").alias("campaigns"),
    )


def campaign_send_months(campaigns: DataFrame) -> DataFrame:
    """Per sent campaign row: id, sentDate, UTC send month and mailing type."""
    return campaigns.select(
        "id", "sentDate",
        utc_month("sentDate").alias("month"),
        classify_mailing("subject").alias("type_mailing"),
    )


def campaign_calendar(campaigns: DataFrame) -> DataFrame:
    """Sent campaigns per UTC send month and mailing type: distinct ids and listings."""
    return campaign_send_months(campaigns).groupBy("month", "type_mailing").agg(
        F.count_distinct("id").alias("campaigns"),
        F.count(F.lit(1)).alias("listings"),
    )


OVERLAP_GROUPS = ("ACTU only", "VILLE only", "both")


def mailing_type_overlap(events: DataFrame, campaigns: DataFrame, start: str = DEFAULT_START,
                         end: str = YEAR_END) -> DataFrame:
    """How many openers in range read only ACTU, only VILLE, or both mailing types.

    Always three rows.  One global aggregate with partial aggregation, then
    the three counts are unpivoted.
    """
    pairs = event_campaign_pairs(events, campaigns, OPENED, start, end)
    per_contact = pairs.groupBy("contactId").agg(
        F.max(F.col("type_mailing") == F.lit("ACTU")).alias("actu"),
        F.max(F.col("type_mailing") == F.lit("VILLE")).alias("ville"),
    )
    counts = per_contact.agg(
        F.count_if(F.col("actu") & ~F.col("ville")).alias("a"),
        F.count_if(~F.col("actu") & F.col("ville")).alias("v"),
        F.count_if(F.col("actu") & F.col("ville")).alias("b"),
    )
    return counts.select(F.inline(F.array(
        F.struct(F.lit(OVERLAP_GROUPS[0]).alias("types"), F.col("a").alias("contacts")),
        F.struct(F.lit(OVERLAP_GROUPS[1]).alias("types"), F.col("v").alias("contacts")),
        F.struct(F.lit(OVERLAP_GROUPS[2]).alias("types"), F.col("b").alias("contacts")),
    )))


def orphan_event_campaigns(events: DataFrame, campaign_elements: DataFrame) -> DataFrame:
    """Campaign ids of the events table that match no sent campaign.

    ``campaign_elements`` holds ``id`` and ``status`` of every listed element.
    ``listed`` tells whether the id is listed with some other status.
    """
    sent_ids = campaign_elements.where(is_sent("status")).select(
        F.col("id").alias("campaignId")).distinct()
    listed_ids = campaign_elements.select(F.col("id").alias("campaignId")).distinct()
    per_campaign = events.groupBy("campaignId").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("contactId").alias("contacts"),
    )
    orphans = per_campaign.join(sent_ids, "campaignId", "left_anti")
    listed = listed_ids.withColumn("listed", F.lit(True))
    return orphans.join(listed, "campaignId", "left").select(
        "campaignId", "rows", "contacts", F.coalesce("listed", F.lit(False)).alias("listed"))


_SENT = oracle.SENT_CAMPAIGNS


def _pairs_sql(event_type: str, end: str) -> str:
    return (
        f"SELECT e.contactId AS contactId, e.campaignId AS campaignId, "
        f"{oracle.utc_month('s.sentDate')} AS month, "
        f"{oracle.type_mailing('s.subject')} AS type_mailing "
        f"FROM campaign_events e JOIN ({_SENT}) s ON e.campaignId = s.id "
        f"WHERE e.type = '{event_type}' AND s.sentDate BETWEEN '{DEFAULT_START}' AND '{end}'"
    )


MONTHLY_OPENS_SQL = f"""
WITH pairs AS ({_pairs_sql(OPENED, EXPORT_END)})
SELECT contactId, month, CAST(count(*) AS BIGINT) AS total,
       CAST(CASE WHEN count(*) >= 1 THEN 1 ELSE 0 END AS INTEGER) AS open_1,
       CAST(CASE WHEN count(*) >= 5 THEN 1 ELSE 0 END AS INTEGER) AS open_5
FROM pairs GROUP BY contactId, month ORDER BY contactId NULLS FIRST, month NULLS FIRST
"""

ACTIVE_MONTHS_SQL = f"""
WITH pairs AS ({_pairs_sql(OPENED, YEAR_END)}),
monthly AS (SELECT contactId, month, count(*) AS n FROM pairs GROUP BY contactId, month)
SELECT contactId,
       CAST(sum(CASE WHEN n >= 1 THEN 1 ELSE 0 END) AS BIGINT) AS months_open_1,
       CAST(sum(CASE WHEN n >= 5 THEN 1 ELSE 0 END) AS BIGINT) AS months_open_5
FROM monthly GROUP BY contactId
"""

LOYAL_READERS_SQL = f"""
WITH pairs AS ({_pairs_sql(OPENED, YEAR_END)}),
monthly AS (SELECT contactId, type_mailing, month, count(*) AS n
            FROM pairs GROUP BY contactId, type_mailing, month),
flags AS (SELECT contactId, type_mailing,
                 CASE WHEN sum(CASE WHEN n >= 1 THEN 1 ELSE 0 END) = 12 THEN 1 ELSE 0 END AS a1,
                 CASE WHEN sum(CASE WHEN n >= 5 THEN 1 ELSE 0 END) = 12 THEN 1 ELSE 0 END AS a5
          FROM monthly GROUP BY contactId, type_mailing)
SELECT type_mailing,
       CAST(count(*) AS BIGINT) AS {LOYAL_COLUMNS[0]},
       CAST(sum(a1) AS BIGINT) AS {LOYAL_COLUMNS[1]},
       CAST(sum(a5) AS BIGINT) AS {LOYAL_COLUMNS[2]}
FROM flags GROUP BY type_mailing
"""

DELIVERED_REACH_SQL = f"""
WITH pairs AS ({_pairs_sql(DELIVERED, YEAR_END)})
SELECT CAST(count(DISTINCT contactId) AS BIGINT) AS {REACH_COLUMN}, type_mailing
FROM pairs GROUP BY type_mailing
"""

MONTHLY_OPENS_BY_TYPE_SQL = f"""
WITH pairs AS ({_pairs_sql(OPENED, YEAR_END)})
SELECT contactId, month, type_mailing, CAST(count(*) AS BIGINT) AS total,
       CAST(CASE WHEN count(*) >= 1 THEN 1 ELSE 0 END AS INTEGER) AS open_1,
       CAST(CASE WHEN count(*) >= 5 THEN 1 ELSE 0 END AS INTEGER) AS open_5
FROM pairs GROUP BY contactId, month, type_mailing
"""

MONTHLY_REACH_BY_TYPE_SQL = f"""
WITH pairs AS ({_pairs_sql(DELIVERED, YEAR_END)})
SELECT month, type_mailing, CAST(count(DISTINCT contactId) AS BIGINT) AS contacts,
       CAST(count(DISTINCT campaignId) AS BIGINT) AS campaigns
FROM pairs GROUP BY month, type_mailing
"""

CAMPAIGN_SEND_MONTHS_SQL = f"""
SELECT id, sentDate, {oracle.utc_month('sentDate')} AS month,
       {oracle.type_mailing('subject')} AS type_mailing
FROM ({_SENT}) s
"""

CAMPAIGN_CALENDAR_SQL = f"""
SELECT {oracle.utc_month('sentDate')} AS month, {oracle.type_mailing('subject')} AS type_mailing,
       CAST(count(DISTINCT id) AS BIGINT) AS campaigns, CAST(count(*) AS BIGINT) AS listings
FROM ({_SENT}) s GROUP BY 1, 2
"""

MAILING_TYPE_OVERLAP_SQL = f"""
WITH pairs AS ({_pairs_sql(OPENED, YEAR_END)}),
per AS (SELECT contactId, bool_or(type_mailing = 'ACTU') AS a, bool_or(type_mailing = 'VILLE') AS v
        FROM pairs GROUP BY contactId),
g AS (SELECT * FROM (VALUES ('ACTU only'), ('VILLE only'), ('both')) t(types))
SELECT g.types, CAST(count(per.contactId) AS BIGINT) AS contacts
FROM g LEFT JOIN per ON (g.types = 'ACTU only' AND per.a AND NOT per.v)
                     OR (g.types = 'VILLE only' AND per.v AND NOT per.a)
                     OR (g.types = 'both' AND per.a AND per.v)
GROUP BY g.types
"""

ORPHAN_EVENT_CAMPAIGNS_SQL = f"""
WITH el AS (SELECT c.id AS id, c.status AS status
            FROM (SELECT unnest(campaigns) AS c FROM campaign_pages) u),
per AS (SELECT campaignId, CAST(count(*) AS BIGINT) AS rows,
               CAST(count(DISTINCT contactId) AS BIGINT) AS contacts
        FROM campaign_events GROUP BY campaignId)
SELECT campaignId, rows, contacts,
       campaignId IN (SELECT id FROM el WHERE id IS NOT NULL) AS listed
FROM per
WHERE campaignId NOT IN (SELECT id FROM el WHERE status = 'sent' AND id IS NOT NULL)
"""
