"""Physical plan properties of the reports."""

import pytest

from campaignlens.operators.reporting import join_events_campaigns
from campaignlens.plans import jobs
from conftest import data_dir

REPORTS = ["monthly_opens", "active_months", "loyal_readers", "delivered_reach"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_reports_stay_in_the_jvm(spark, name):
    text = plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text


@pytest.mark.parametrize("name", REPORTS)
def test_only_monthly_opens_sorts_globally(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001"))
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    assert ("Sort [" in optimized) == (name == "monthly_opens")


def test_event_type_filter_reaches_the_scan(spark):
    text = plan(jobs.delivered_reach_job(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(type), EqualTo(type,delivered)" in text


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                "FlatMapGroupsInPandas", "PythonUDF")

BATCH_JOBS = sorted(
    name[:-4] for name in dir(jobs)
    if name.endswith("_job") and name not in {"open_propensity_model_job",
                                                "engagement_segments_job"})


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_jobs(spark, name):
    df = getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001"))
    text = plan(df)
    assert not any(node in text for node in PYTHON_NODES), name


SKEW_SAFE = ["contact_activity_summary", "best_open_hour", "campaign_engagement",
             "inactive_contacts", "heavy_contacts", "reactivated_contacts", "active_months"]


@pytest.mark.parametrize("name", SKEW_SAFE)
def test_event_rows_are_partially_aggregated_before_shuffles(spark, name):
    """No shuffle moves raw event rows: each sits directly above a partial aggregate."""
    lines = plan(getattr(jobs, f"{name}_job")(spark, data_dir("sf0.001"))).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert shuffles, name
    for i in shuffles:
        child = "\n".join(lines[i + 1:i + 4])
        assert "HashAggregate" in child, (name, lines[i], child)


def test_events_are_not_shuffled_by_campaign(spark):
    """Even where Spark takes the campaign files for too large to broadcast."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        for job in (jobs.monthly_opens_job, jobs.loyal_readers_job, jobs.delivered_reach_job):
            text = plan(job(spark, data_dir("sf0.001")))
            assert "BroadcastHashJoin" in text and "hashpartitioning(campaignId" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_joined_campaign_columns_have_names_of_their_own(spark):
    events = spark.createDataFrame([(1, 5, "opened")], "contactId long, campaignId long, type string")
    campaigns = spark.createDataFrame([(5, "classic")], "id long, type string")
    row = join_events_campaigns(events, campaigns).first()
    assert (row.type, row.campaignType) == ("opened", "classic")
