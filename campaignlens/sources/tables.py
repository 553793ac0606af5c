"""Readers of the input tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from campaignlens import schemas

TABLE_SCHEMAS = {
    "fetch_periods": schemas.FETCH_PERIODS,
    "contact_pages": schemas.CONTACT_PAGES,
    "campaign_pages": schemas.CAMPAIGN_PAGES,
    "stat_responses": schemas.STAT_RESPONSES,
    "campaign_events": schemas.EVENTS,
    "problem_responses": schemas.PROBLEM_RESPONSES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the input tables of a folder with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored events table (flat or partitioned by ``type``)."""
    return spark.read.schema(schemas.EVENTS).parquet(path)


def read_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored campaigns table."""
    return spark.read.schema(schemas.CAMPAIGNS).parquet(path)


def register_views(spark: SparkSession, tables_dir: str) -> list[str]:
    """Temporary views for ad hoc Spark SQL over a folder of tables.

    ``events`` is the stored events table, ``campaigns`` the sent campaign
    rows in the shape of the exported campaigns table, and the saved input
    tables keep their own names.  Returns the view names.
    """
    from campaignlens.sources.listings import sent_campaigns

    views = {name: read_table(spark, tables_dir, name) for name in TABLE_SCHEMAS}
    views["events"] = views["campaign_events"]
    views["campaigns"] = sent_campaigns(views["campaign_pages"])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)
