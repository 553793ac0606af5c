"""Entry points of the streaming jobs: functions of ``(spark, tables_dir)``.

Each runs its stream over the table files of ``tables_dir`` until caught up
(``availableNow``), with its checkpoint and result under a fresh folder of
the shared work folder, and returns the result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens import schemas
from campaignlens.session import new_run_dir
from campaignlens.sources import listings
from campaignlens.sources.tables import read_events, read_table
from campaignlens.streaming import aggregates, ingest


def _table_glob(tables_dir: str, name: str) -> str:
    """A pattern that matches a table alone, whether it is one file or a folder of parts.

    A file stream accepts a single file only by a pattern.
    """
    return f"{tables_dir}/{name}.parque[t]"


def stream_event_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events table appended from a stream of saved responses, exactly once across restarts."""
    run = new_run_dir(spark, "stream_event_ingest")
    query = ingest.start_event_ingest(spark, _table_glob(tables_dir, "stat_responses"),
                                      f"{run}/events", f"{run}/checkpoint")
    query.awaitTermination()
    return read_events(spark, f"{run}/events").select(*schemas.EVENTS.fieldNames())


def _sent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.sent_campaigns(read_table(spark, tables_dir, "campaign_pages"))


def stream_monthly_opens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly opens per contact and UTC send month, maintained from an event stream."""
    run = new_run_dir(spark, "stream_monthly_opens")
    query = aggregates.start_monthly_opens(spark, _table_glob(tables_dir, "campaign_events"),
                                           _sent(spark, tables_dir),
                                           f"{run}/result", f"{run}/checkpoint")
    query.awaitTermination()
    return aggregates.read_monthly_opens(spark, f"{run}/result")


def stream_campaign_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-campaign reach, openers and clickers (exact), maintained from an event stream."""
    run = new_run_dir(spark, "stream_campaign_engagement")
    query = aggregates.start_campaign_engagement(spark, _table_glob(tables_dir, "campaign_events"),
                                                 _sent(spark, tables_dir),
                                                 f"{run}/result", f"{run}/checkpoint")
    query.awaitTermination()
    return aggregates.read_campaign_engagement(spark, f"{run}/result")
