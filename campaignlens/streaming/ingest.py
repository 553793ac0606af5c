"""Streaming ingest of saved statistics responses into the events table.

Responses are read as a file stream.  Each micro-batch is decoded with the
declared schema (``FAILFAST``: a malformed body fails the batch, which is
then not committed), flattened and normalised exactly as the batch export
does, and appended to the events table, partitioned by type, through the
Parquet file sink.  The sink and the checkpoint together make every input
row contribute exactly once across stops and restarts; readers of the table
only see committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from campaignlens import schemas
from campaignlens.plans.export import export_event_rows


def read_stream(spark: SparkSession, path: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def require_present(df: DataFrame, columns, table: str) -> DataFrame:
    """Fail the batch when a required column is null, instead of writing the row."""
    checked = {
        c: F.when(F.col(c).isNull(),
                  F.raise_error(F.lit(f"{table}: null in required column {c}")))
        .otherwise(F.col(c))
        for c in columns
    }
    return df.withColumns(checked)


def start_event_ingest(spark: SparkSession, responses_path: str, events_path: str,
                       checkpoint_path: str, file_glob: str | None = None,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once caught up."""
    stream = read_stream(spark, responses_path, schemas.STAT_RESPONSES, file_glob,
                         max_files_per_trigger)
    events = require_present(export_event_rows(stream), schemas.EVENTS_REQUIRED, "events")
    writer = (events.writeStream.format("parquet")
              .option("checkpointLocation", checkpoint_path)
              .partitionBy("type").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(events_path)
