"""Row numbers that stay the same every time a stored table is read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPLITS = "spark.sql.files.minPartitionNum"


def hold_splits(spark: SparkSession) -> None:
    """Keep the session from cutting files anew when executors come or go.

    Without the setting, Spark cuts the files of a small table by the number of
    cores it has at the moment, and rows would get other numbers on a second read.
    A value that the session already has stays.
    """
    if spark.conf.get(_SPLITS, None) is None:
        spark.conf.set(_SPLITS, str(spark.sparkContext.defaultParallelism))


def row_number(docs: DataFrame) -> Column:
    """A number for every row of a stored table; every read of it gives the same ones."""
    hold_splits(docs.sparkSession)
    return F.monotonically_increasing_id()


def numbered(docs: DataFrame) -> DataFrame:
    """``row``, the number of each row, and the whole row as ``doc``."""
    return docs.select(row_number(docs).alias("row"), F.struct("*").alias("doc"))
