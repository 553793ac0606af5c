"""Streaming aggregates kept up to date as stored event rows arrive.

Both jobs run a stateful streaming aggregation in update mode: each
micro-batch emits only the groups whose totals changed, with their new
cumulative values.  ``foreachBatch`` merges those rows into a result table
keyed by the group, rewriting only the hash partitions that hold changed
keys.  Re-running a batch after a failure writes the same totals again, so
the result is exactly-once although ``foreachBatch`` is at-least-once.  The
state lives in the checkpoint and survives restarts; late rows simply update
their group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from campaignlens import schemas
from campaignlens.functions import threshold_flag
from campaignlens.operators.reporting import filter_sent_range
from campaignlens.plans.reports import DEFAULT_START, EXPORT_END
from campaignlens.sources import sinks
from campaignlens.sources.listings import campaign_buckets
from campaignlens.streaming.ingest import read_stream

RESULT_BUCKETS = 16


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(col), F.lit(buckets)).cast("int")


def start_monthly_opens(spark: SparkSession, events_path: str, campaigns: DataFrame,
                        result_path: str, checkpoint_path: str, file_glob: str | None = None,
                        start: str = DEFAULT_START, end: str = EXPORT_END,
                        available_now: bool = True,
                        buckets: int = RESULT_BUCKETS) -> StreamingQuery:
    """Monthly opens per contact and UTC send month, maintained from an event stream.

    The result table is split into ``buckets`` hash buckets of the contact; a
    batch rewrites only the buckets holding changed keys, so more buckets mean
    smaller rewrites for large results.
    """
    stream = read_stream(spark, events_path, schemas.EVENTS, file_glob)
    months = campaign_buckets(filter_sent_range(campaigns, start, end)).select(
        F.col("id").alias("campaignId"), "month")
    pairs = (stream.where(F.col("type") == F.lit("opened"))
             .select("contactId", "campaignId").join(months, "campaignId"))
    totals = pairs.groupBy("contactId", "month").agg(F.count(F.lit(1)).alias("total"))

    def merge(batch: DataFrame, epoch: int) -> None:
        updates = batch.select(
            "contactId", "month", "total",
            threshold_flag("total", 1).alias("open_1"),
            threshold_flag("total", 5).alias("open_5"),
            _bucket("contactId", buckets).alias("bucket"))
        sinks.merge_partitions(batch.sparkSession, updates, result_path,
                               f"{checkpoint_path}/_merge/{epoch}", ("contactId", "month"),
                               ("bucket",))

    writer = (totals.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The result table of a stream; empty when no batch has written a row yet."""
    if not sinks.path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*T.StructType.fromDDL(schema).names)


def read_monthly_opens(spark: SparkSession, result_path: str) -> DataFrame:
    return _read_result(spark, result_path, "contactId BIGINT, month DATE, total BIGINT, "
                                            "open_1 INT, open_5 INT")


def _is(kind: str):
    return F.coalesce(F.col("type") == F.lit(kind), F.lit(False))


def start_campaign_engagement(spark: SparkSession, events_path: str, campaigns: DataFrame,
                              result_path: str, checkpoint_path: str,
                              file_glob: str | None = None,
                              available_now: bool = True,
                              buckets: int = RESULT_BUCKETS) -> StreamingQuery:
    """Per-campaign reach, openers and clickers (exact), maintained from an event stream.

    The streaming state is one row per campaign and contact; distinct counts
    per campaign are recomputed, in each batch, only for the campaigns whose
    contacts changed, from the merged per-pair table.  Both tables are split
    into ``buckets`` hash buckets of the campaign.
    """
    stream = read_stream(spark, events_path, schemas.EVENTS, file_glob)
    sent_ids = campaigns.select(F.col("id").alias("campaignId")).distinct()
    pair = stream.join(sent_ids, "campaignId", "left_semi").groupBy(
        "campaignId", "contactId").agg(
        F.max(_is("delivered").cast("int")).alias("d"),
        F.max(_is("opened").cast("int")).alias("o"),
        F.max(_is("clicked").cast("int")).alias("c"),
        F.sum(_is("opened").cast("long")).alias("open_rows"),
        F.sum(_is("clicked").cast("long")).alias("click_rows"),
    )
    pairs_path = f"{result_path}_pairs"

    def merge(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        staging = f"{checkpoint_path}/_merge/{epoch}"
        updates = batch.withColumn("bucket", _bucket("campaignId", buckets))
        sinks.merge_partitions(session, updates, pairs_path, f"{staging}/pairs",
                               ("campaignId", "contactId"), ("bucket",))
        # Semi-joining on the bucket too lets partition pruning skip the
        # bucket folders that no changed campaign hashes to.
        touched = updates.select("campaignId", "bucket").distinct()
        all_pairs = session.read.schema(updates.schema).parquet(pairs_path)
        per = all_pairs.join(touched, ["bucket", "campaignId"], "left_semi").groupBy(
            "campaignId", "bucket").agg(
            F.sum("d").cast("long").alias("delivered_contacts"),
            F.sum("o").cast("long").alias("openers"),
            F.sum("c").cast("long").alias("clickers"),
            F.sum("open_rows").cast("long").alias("open_rows"),
            F.sum("click_rows").cast("long").alias("click_rows"),
        )
        reach = F.col("delivered_contacts")
        result = per.withColumns({
            "open_rate": F.when(reach > 0, F.col("openers") / reach).cast("double"),
            "click_rate": F.when(reach > 0, F.col("clickers") / reach).cast("double"),
        })
        sinks.merge_partitions(session, result, result_path, f"{staging}/result",
                               ("campaignId",), ("bucket",))

    writer = (pair.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_campaign_engagement(spark: SparkSession, result_path: str) -> DataFrame:
    return _read_result(spark, result_path,
                        "campaignId BIGINT, delivered_contacts BIGINT, openers BIGINT, "
                        "clickers BIGINT, open_rows BIGINT, click_rows BIGINT, "
                        "open_rate DOUBLE, click_rate DOUBLE")
