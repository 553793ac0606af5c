"""Building blocks the engagement reports are composed of.

Each is a small DataFrame-to-DataFrame step: a filter, the event-campaign
join, one grouping level, or the final sort.  The reports in
:mod:`campaignlens.plans.reports` chain them, and callers can chain them
differently (other thresholds, other groupings) without rewriting a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions import threshold_flag


# Campaign rows (an id and a few short columns, under 100 bytes each) that are
# sent to every executor; beyond it the join strategy is left to Spark.
MAX_BROADCAST_CAMPAIGNS = 500_000


def small_side(campaigns: DataFrame, max_rows: int = MAX_BROADCAST_CAMPAIGNS) -> DataFrame:
    """``campaigns``, marked for broadcast when their row count is checked to be small.

    Spark estimates the campaign side from the size of its files, most of which
    is HTML that no report reads, and would shuffle all events instead.
    """
    return F.broadcast(campaigns) if campaigns.count() <= max_rows else campaigns


def filter_event_type(events: DataFrame, event_type: str) -> DataFrame:
    """Rows whose ``type`` equals ``event_type`` exactly (case-sensitive)."""
    return events.where(F.col("type") == F.lit(event_type))


def filter_sent_range(campaigns: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Campaign rows whose ``sentDate`` **text** lies between the bounds, inclusive.

    The bounds are strings, so ``2022-12-31T09:00...`` sorts after
    ``2022-12-31`` and is left out, while a bare ``2022-12-31`` is kept.
    """
    df = campaigns
    if start is not None:
        df = df.where(F.col("sentDate") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("sentDate") <= F.lit(end))
    return df


def join_events_campaigns(events: DataFrame, campaign_buckets: DataFrame,
                          how: str = "inner") -> DataFrame:
    """Each event paired with every campaign row of its ``campaignId``.

    ``campaign_buckets`` holds ``id`` and the campaign-side columns to carry.
    A campaign listed twice pairs twice.  With the date filter applied to the
    campaign side, a left join would keep only matched rows anyway, so the
    default is the inner join.  A campaign column that the events have too gets
    the prefix ``campaign``: ``type`` becomes ``campaignType``.
    """
    names = {c: f"campaign{c[0].upper()}{c[1:]}" for c in campaign_buckets.columns
             if c == "id" or c in events.columns}
    right = small_side(campaign_buckets.withColumnsRenamed(names | {"id": "campaignId"}))
    return events.join(right, "campaignId", how)


def count_by_contact_month(pairs: DataFrame, by=(), name: str = "total") -> DataFrame:
    """Rows per contact, month and the extra ``by`` columns (every row counts once)."""
    return pairs.groupBy("contactId", "month", *by).agg(F.count(F.lit(1)).alias(name))


def with_threshold_flags(df: DataFrame, total: str, thresholds: dict[str, int]) -> DataFrame:
    """Add one 0/1 column per named threshold: 1 when ``total`` reaches it."""
    return df.withColumns({name: threshold_flag(total, k) for name, k in thresholds.items()})


def sum_flags_by_contact(monthly: DataFrame, total: str, thresholds: dict[str, int],
                         by=()) -> DataFrame:
    """Per contact (and ``by``): the number of months reaching each threshold."""
    return monthly.groupBy("contactId", *by).agg(*[
        F.sum(threshold_flag(total, k)).cast("long").alias(name)
        for name, k in thresholds.items()])


def flag_all_months(month_counts: DataFrame, columns, n_months: int = 12) -> DataFrame:
    """Replace each month count by 1 when it is exactly ``n_months``, else 0."""
    return month_counts.withColumns({
        c: F.when(F.col(c) == n_months, 1).otherwise(0) for c in columns})


def count_by_mailing_type(flags: DataFrame, count_name: str, sums: dict[str, str]) -> DataFrame:
    """Per ``type_mailing``: the number of rows and the sums of the flag columns."""
    return flags.groupBy("type_mailing").agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.sum(src).cast("long").alias(dst) for dst, src in sums.items()])


def count_distinct_contacts(pairs: DataFrame, by, name: str) -> DataFrame:
    """Exact number of distinct ``contactId`` per group."""
    return pairs.groupBy(*by).agg(F.count_distinct("contactId").alias(name))


def sort_contact_month(df: DataFrame) -> DataFrame:
    """Ascending by contact, then month (nulls first)."""
    return df.orderBy("contactId", "month")
