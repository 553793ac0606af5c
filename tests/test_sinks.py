"""Table refresh, validation before overwrite, and keyed merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from campaignlens import schemas
from campaignlens.sources import sinks
from helpers import bag

T0 = dt.datetime(2023, 3, 20, 9, 0)
T1 = dt.datetime(2023, 4, 2, 9, 0)

# Made-up statistics bodies.
WITH_CLICK = ('{"delivered": [{"campaignId": 1, "eventTime": "2022-02-01T10:00:00Z"}],'
              ' "clicked": [{"campaignId": 1, "links": [{"count": 1,'
              ' "eventTime": "2022-02-01T11:00:00Z", "url": "https://example.org/x"}]}]}')
NO_CLICK = '{"delivered": [{"campaignId": 2, "eventTime": "2022-02-03T10:00:00Z"}]}'
NULL_CAMPAIGN = '{"delivered": [{"campaignId": null, "eventTime": "2022-02-03T10:00:00Z"}]}'


def responses(spark, rows):
    return spark.createDataFrame(rows, schemas.STAT_RESPONSES)


def one(spark, body, contact=1, start="2022-01-01", end="2022-03-31", fetched=T0):
    return responses(spark, [(contact, start, end, fetched, body)])


def campaign_pages(spark, elements, offset=0, modified=None):
    camps = [(i, f"name {i}", subject, "classic", status, None, "2022-02-01T09:00:00Z",
              None, None, modified, None, None, "") for i, status, subject in elements]
    return spark.createDataFrame([(offset, 100, T0, len(camps), camps)], schemas.CAMPAIGN_PAGES)


def test_campaign_version_conflicts(spark):
    from campaignlens.plans.quality import campaign_version_conflicts
    same = campaign_pages(spark, [(1, "sent", "a"), (2, "sent", "b")])
    moved = campaign_pages(spark, [(1, "sent", "a"), (2, "sent", "B")], offset=100,
                           modified="2022-03-01T00:00:00Z")
    rows = campaign_version_conflicts(same.unionByName(moved)).collect()
    assert [(r.id, r.listings, r.subject_values, r.name_values) for r in rows] == [(2, 2, 2, 1)]


def test_report_refresh_tables_equal_the_reports(spark, scratch):
    from campaignlens.plans import jobs, refresh
    from campaignlens.sources import listings
    from campaignlens.sources.sinks import path_exists
    from campaignlens.sources.tables import read_table
    from conftest import data_dir

    tables = data_dir("odd")
    events = read_table(spark, tables, "campaign_events")
    campaigns = listings.sent_campaigns(read_table(spark, tables, "campaign_pages"))
    counts = {r.report: r.rows for r in
              refresh.report_refresh(spark, events, campaigns, f"{scratch}/r").collect()}
    for name in refresh.REPORT_NAMES:
        written = spark.read.parquet(f"{scratch}/r/{name}")
        direct = getattr(jobs, f"{name}_job")(spark, tables)
        assert bag(written.collect()) == bag(direct.collect()) and counts[name] == written.count()
    assert not path_exists(spark, f"{scratch}/r/_pairs")


@pytest.mark.parametrize("partitioned", [False, True])
def test_merge_survives_a_stop_while_overwriting(spark, scratch, monkeypatch, partitioned):
    table = f"{scratch}/table"

    def merge(rows, run):
        updates = spark.createDataFrame(rows, "id long, v string, part int")
        if partitioned:
            sinks.merge_partitions(spark, updates, table, f"{scratch}/{run}", ("id",), ("part",))
        else:
            sinks.merge_by_key(spark, updates, table, f"{scratch}/{run}", ("id",), "table")

    def stored():
        rows = spark.read.parquet(table).select("id", "v", "part").collect()
        return sorted(tuple(r) for r in rows)

    merge([(i, "old", i % 3) for i in range(9)], "first")
    real = sinks._overwrite

    def stopped(rows, path, partition_by, mode):
        # What a crash leaves: old rows of the written partitions are gone, few new ones are there.
        real(rows.withColumn("v", F.lit("lost")).dropDuplicates(["part"]), path, partition_by, mode)
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "_overwrite", stopped)
    with pytest.raises(KeyboardInterrupt):
        merge([(1, "new", 1)], "second")
    assert len(stored()) < 9
    monkeypatch.setattr(sinks, "_overwrite", real)
    want = [(i, "new" if i == 1 else "old", i % 3) for i in range(9)]
    merge([(1, "new", 1)], "second")
    assert stored() == want
    merge([(2, "new", 2)], "third")
    assert stored() == [(i, "new" if i in (1, 2) else "old", i % 3) for i in range(9)]
    assert not sinks.finish_overwrite(spark, table)
