"""Exact results when one contact holds a third of all event rows.

The skewed table is derived from the odd sample: a made-up seed inbox takes
over a third of its rows.  Every job is compared with its DuckDB statement.
"""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from campaignlens.plans import contacts, engagement, jobs, reports, timing
from conftest import TABLES, data_dir, duck
from helpers import bag

CASES = {
    "monthly_opens": reports.MONTHLY_OPENS_SQL,
    "loyal_readers": reports.LOYAL_READERS_SQL,
    "campaign_engagement": engagement.CAMPAIGN_ENGAGEMENT_SQL,
    "top_links_per_campaign": engagement.TOP_LINKS_PER_CAMPAIGN_SQL,
    "contact_activity_summary": contacts.CONTACT_ACTIVITY_SUMMARY_SQL,
    "best_open_hour": timing.BEST_OPEN_HOUR_SQL,
    "first_open_delay": timing.FIRST_OPEN_DELAY_SQL,
    "reactivated_contacts": timing.REACTIVATED_CONTACTS_SQL,
    "longest_open_streak": timing.LONGEST_OPEN_STREAK_SQL,
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    source = data_dir("odd")
    events = spark.read.parquet(f"{source}/campaign_events.parquet")
    hot = F.pmod(F.xxhash64("contactId", "campaignId", "time"), F.lit(3)) == 0
    events.withColumn("contactId", F.when(hot, F.lit(777)).otherwise(F.col("contactId"))) \
        .repartition(6).write.parquet(f"{folder}/campaign_events.parquet")
    for t in TABLES:
        if t != "campaign_events":
            shutil.copy(os.path.join(source, f"{t}.parquet"), f"{folder}/{t}.parquet")
    return folder


def test_hot_contact_holds_a_third(spark, skewed):
    ev = spark.read.parquet(f"{skewed}/campaign_events.parquet")
    assert ev.where("contactId = 777").count() >= 0.3 * ev.count()


@pytest.mark.parametrize("name", sorted(CASES))
def test_exact_under_skew(spark, skewed, name):
    got = getattr(jobs, f"{name}_job")(spark, skewed).collect()
    assert bag(got) == bag(duck(skewed).execute(CASES[name]).fetchall())
