"""Streams resume from their checkpoint without losing or repeating rows."""

import datetime as dt

import pytest

from campaignlens import schemas
from campaignlens.plans import engagement, reports
from campaignlens.sources.tables import read_table
from campaignlens.sources import listings
from campaignlens.sources.responses import parse_body
from campaignlens.streaming import aggregates, ingest, jobs
from conftest import data_dir
from helpers import bag


def test_aggregates_resume(spark, scratch):
    events = read_table(spark, data_dir("odd"), "campaign_events")
    campaigns = listings.sent_campaigns(read_table(spark, data_dir("odd"), "campaign_pages"))
    parts = events.randomSplit([0.6, 0.4], seed=5)
    inbox = f"{scratch}/inbox"
    opens = (spark, inbox, campaigns, f"{scratch}/mo", f"{scratch}/ck1")
    engaged = (spark, inbox, campaigns, f"{scratch}/ce", f"{scratch}/ck2")
    for part in parts:
        part.write.mode("append").parquet(inbox)
        aggregates.start_monthly_opens(*opens).awaitTermination()
        aggregates.start_campaign_engagement(*engaged).awaitTermination()
    assert bag(aggregates.read_monthly_opens(spark, f"{scratch}/mo").collect()) == bag(
        reports.monthly_opens(events, campaigns).collect())
    assert bag(aggregates.read_campaign_engagement(spark, f"{scratch}/ce").collect()) == bag(
        engagement.campaign_engagement(events, campaigns).collect())


def test_ingest_stops_on_malformed_body(spark, scratch):
    # Made-up responses, one of them corrupted on purpose.
    bad = spark.createDataFrame(
        [(1, "2022-01-01", "2022-03-31", dt.datetime(2023, 3, 20), "{oops")],
        schemas.STAT_RESPONSES)
    inbox = f"{scratch}/inbox"
    bad.write.parquet(inbox)
    query = ingest.start_event_ingest(spark, inbox, f"{scratch}/events", f"{scratch}/ckpt")
    try:
        query.awaitTermination()
        failed = query.exception() is not None
    except Exception:
        failed = True
    assert failed


def test_streams_read_tables_stored_as_folders(spark, scratch):
    source = data_dir("sf0.001")
    for table in ("campaign_events", "campaign_pages", "stat_responses"):
        (spark.read.parquet(f"{source}/{table}.parquet").repartition(3)
         .write.parquet(f"{scratch}/{table}.parquet"))
    for job in (jobs.stream_event_ingest_job, jobs.stream_monthly_opens_job):
        rows, single = (sorted(map(str, job(spark, d).collect())) for d in (scratch, source))
        assert rows and rows == single


@pytest.mark.parametrize("body", ["", "  ", "{} trailing", "{}{}", '{"delivered":[]}]'])
def test_invalid_bodies_fail(spark, body):
    # The bodies are made up: truncated or joined downloads.
    row = spark.createDataFrame([(body,)], "body string")
    with pytest.raises(Exception):
        row.select(parse_body("body")).collect()


def test_aggregates_without_opens_are_empty(spark, scratch):
    events = read_table(spark, data_dir("odd"), "campaign_events").where("type = 'none'")
    campaigns = listings.sent_campaigns(read_table(spark, data_dir("odd"), "campaign_pages"))
    events.write.parquet(f"{scratch}/inbox")
    args = (spark, f"{scratch}/inbox", campaigns)
    aggregates.start_monthly_opens(*args, f"{scratch}/mo", f"{scratch}/c1").awaitTermination()
    aggregates.start_campaign_engagement(*args, f"{scratch}/ce", f"{scratch}/c2").awaitTermination()
    assert aggregates.read_monthly_opens(spark, f"{scratch}/mo").collect() == []
    assert aggregates.read_campaign_engagement(spark, f"{scratch}/ce").collect() == []
