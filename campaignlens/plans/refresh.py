"""Entry point of the reports: compute the four reports and write each as a table.

All four reports read opened or delivered events paired with the campaigns
sent in their date range, and every range lies within the widest one.  The
refresh therefore scans and joins the events table once: the pairs of the
widest range, with the campaign's ``sentDate`` text, are staged in the shared
folder, and each report filters the stage to its own event type and range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.functions import classify_mailing, utc_month
from campaignlens.operators.reporting import filter_sent_range, join_events_campaigns
from campaignlens.plans import reports
from campaignlens.sources import sinks

REPORT_NAMES = ("monthly_opens", "active_months", "loyal_readers", "delivered_reach")


def shared_pairs(events: DataFrame, campaigns: DataFrame, start: str, end: str) -> DataFrame:
    """Opened and delivered events paired with campaign rows sent in ``[start, end]``."""
    in_range = filter_sent_range(campaigns, start, end)
    buckets = in_range.select(
        "id", "sentDate",
        utc_month("sentDate").alias("month"),
        classify_mailing("subject").alias("type_mailing"),
    )
    ev = events.where(F.col("type").isin(reports.OPENED, reports.DELIVERED)).select(
        "contactId", "campaignId", "type")
    return join_events_campaigns(ev, buckets)


def _slice(pairs: DataFrame, event_type: str, start: str, end: str) -> DataFrame:
    return filter_sent_range(pairs.where(F.col("type") == F.lit(event_type)), start, end)


def report_refresh(spark: SparkSession, events: DataFrame, campaigns: DataFrame,
                   target_dir: str) -> DataFrame:
    """Write each report to ``target_dir/<name>`` (replacing it); one row per report.

    A report with no rows still replaces its table with an empty one.
    ``rows`` is counted on the written table, from Parquet metadata.
    """
    start = reports.DEFAULT_START
    widest = max(reports.EXPORT_END, reports.YEAR_END)
    stage_path = f"{target_dir}/_pairs"
    pairs = sinks.stage(shared_pairs(events, campaigns, start, widest), stage_path)
    opened_q1 = _slice(pairs, reports.OPENED, start, reports.EXPORT_END)
    opened_year = _slice(pairs, reports.OPENED, start, reports.YEAR_END)
    delivered_year = _slice(pairs, reports.DELIVERED, start, reports.YEAR_END)
    results = {
        "monthly_opens": reports.monthly_opens_from_pairs(opened_q1),
        "active_months": reports.active_months_from_pairs(opened_year),
        "loyal_readers": reports.loyal_readers_from_pairs(opened_year),
        "delivered_reach": reports.delivered_reach_from_pairs(delivered_year),
    }
    counts = []
    for name in REPORT_NAMES:
        path = f"{target_dir}/{name}"
        results[name].write.mode("overwrite").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    sinks.drop_own_stage(spark, stage_path)
    return spark.createDataFrame(counts, "report STRING, rows BIGINT")


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) r"


REPORT_REFRESH_SQL = "\nUNION ALL\n".join([
    _count_sql("monthly_opens", reports.MONTHLY_OPENS_SQL),
    _count_sql("active_months", reports.ACTIVE_MONTHS_SQL),
    _count_sql("loyal_readers", reports.LOYAL_READERS_SQL),
    _count_sql("delivered_reach", reports.DELIVERED_REACH_SQL),
])
