"""Learned models: held-out quality and output invariants."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from campaignlens.plans import jobs
from conftest import data_dir


def test_propensity_beats_chance_on_later_sends(spark):
    scored = jobs.open_propensity_model_job(spark, data_dir("sf0.01")).cache()
    test = scored.where(F.col("split") == "test").select(
        F.col("opened").cast("double").alias("label"),
        F.col("open_probability").alias("rawPrediction"))
    assert test.count() > 0
    assert BinaryClassificationEvaluator().evaluate(test) > 0.65
    probs = [r.open_probability for r in scored.collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)


def test_propensity_scores_each_delivery_once(spark):
    scored = jobs.open_propensity_model_job(spark, data_dir("odd"))
    events = spark.read.parquet(f"{data_dir('odd')}/campaign_events.parquet")
    keys = scored.groupBy("contactId", "campaignId").count()
    assert keys.where("count > 1").count() == 0
    delivered = events.where("type = 'delivered'").select("contactId", "campaignId").distinct()
    assert keys.join(delivered, ["contactId", "campaignId"], "left_anti").count() == 0


def test_segments_cover_contacts_and_rank_by_engagement(spark):
    seg = jobs.engagement_segments_job(spark, data_dir("sf0.01")).cache()
    events = spark.read.parquet(f"{data_dir('sf0.01')}/campaign_events.parquet")
    assert seg.count() == events.select("contactId").distinct().count()
    assert seg.select("contactId").distinct().count() == seg.count()
    means = [r[1] for r in seg.groupBy("segment").agg(F.avg("open_rate")).orderBy("segment")
             .collect()]
    assert len(means) == 4 and means == sorted(means)
