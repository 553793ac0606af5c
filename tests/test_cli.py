"""The command line runs a job and writes its result."""
from conftest import data_dir


def test_views_answer_sql(spark):
    from campaignlens.plans import jobs
    from campaignlens.sources.tables import register_views
    from helpers import bag

    assert "events" in register_views(spark, data_dir("sf0.001"))
    by_sql = spark.sql("""
        SELECT e.contactId, count(*) AS n
        FROM events e JOIN campaigns c ON e.campaignId = c.id
        WHERE e.type = 'opened' AND c.sentDate BETWEEN '2022-01-01' AND '2023-03-12'
        GROUP BY e.contactId""")
    totals = jobs.monthly_opens_job(spark, data_dir("sf0.001")).groupBy("contactId").sum("total")
    assert bag(by_sql.collect()) == bag(totals.collect())
