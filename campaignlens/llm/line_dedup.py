"""Remove lines that an earlier document already holds.

Lines are compared by two independent 64-bit hashes.  The hashes are spread
over tasks by range and sorted by document and position, so each task streams
through the copies of a line and knows the first document at once.  What comes
back is not text but a compressed bitmap per document of the lines to keep.
A very common line may span several tasks: its part at the start of a task is
left open, and settled by the first document over all tasks.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.session import new_run_dir

#: Shorter lines, such as headings and single words, may repeat freely.
MIN_CHARS = 10

_SPACE = " \t\n\x0b\x0c\r"
_KEY = ["h1", "h2"]


def line_key(line: Column) -> Column:
    """A line without ASCII white space around it, and with A-Z lower-cased."""
    return F.translate(F.btrim(line, F.lit(_SPACE)), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def _repeats(batches):
    """Rows of sorted copies that are not in the first document, and open ones.

    ``state`` is 1 for a repeat, 0 for a row of the task's first key, which may
    have begun in an earlier task, and -1 for the first row of the last key.
    """
    first_key = key = first_doc = None
    tail = None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        h1, h2, doc = (batch.column(c).to_numpy() for c in ("h1", "h2", "doc"))
        if first_key is None:
            first_key = (h1[0], h2[0])
        new = np.ones(n, dtype=bool)
        new[1:] = (h1[1:] != h1[:-1]) | (h2[1:] != h2[:-1])
        new[0] = key != (h1[0], h2[0])
        starts = np.flatnonzero(new)
        run = np.cumsum(new) - 1
        firsts = np.where(run >= 0, doc[starts[run]] if len(starts) else 0, first_doc or 0)
        is_open = (h1 == first_key[0]) & (h2 == first_key[1])
        if len(starts):
            tail = batch.slice(int(starts[-1]), 1)
        key, first_doc = (h1[-1], h2[-1]), firsts[-1]
        pick = np.flatnonzero(is_open | (doc > firsts))
        state = pa.array(np.where(is_open[pick], 0, 1).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [*batch.take(pa.array(pick)).columns, state], names=[*batch.schema.names, "state"])
    if tail is not None:
        yield pa.RecordBatch.from_arrays([*tail.columns, pa.array([-1], pa.int32())],
                                         names=[*tail.schema.names, "state"])


def _bitmaps(batches):
    """Compressed bitmaps, one bit per line up to the last dropped one; 1 keeps a line."""
    for batch in batches:
        maps = []
        for gone in batch.column("gone"):
            places = gone.values.to_numpy()
            keep = np.ones(places.max() // 8 * 8 + 8, dtype=bool)
            keep[places] = False
            maps.append(zlib.compress(np.packbits(keep).tobytes(), 1))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("text_hash"), pa.array(maps, pa.binary())],
            names=["doc", "text_hash", "keep"])


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc``, ``text_hash`` and the bitmap ``keep`` of every document that loses lines.

    ``docs`` has ``doc`` (a number without nulls), ``text_hash`` and ``text``.
    """
    spark = docs.sparkSession
    lines = docs.select("doc", "text_hash", F.posexplode(F.split("text", "\n", -1)))
    keyed = (lines.select("doc", "text_hash", "pos", line_key(F.col("col")).alias("key"))
             .filter(F.char_length("key") >= min_chars)
             .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"),
                     "doc", "text_hash", "pos"))
    order = [*_KEY, "doc", "text_hash", "pos"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "line_dedup")
    (keyed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInArrow(_repeats, "h1 long, h2 long, doc long, text_hash long, pos int, state int")
     .write.parquet(path))
    marks = spark.read.parquet(path)
    # Open rows belong to at most one key per task, so this side has a row per task at most.
    firsts = (marks.filter("state < 1").groupBy(*_KEY).agg(F.min("doc").alias("first")))
    settled = (marks.filter("state = 0").join(F.broadcast(firsts), _KEY)
               .filter("doc > first"))
    gone = (marks.filter("state = 1").select("doc", "text_hash", "pos")
            .union(settled.select("doc", "text_hash", "pos"))
            .groupBy("doc", "text_hash").agg(F.collect_list("pos").alias("gone")))
    return gone.mapInArrow(_bitmaps, "doc long, text_hash long, keep binary")


def _kept(texts: pd.Series, maps: pd.Series) -> pd.DataFrame:
    kept, dropped = [], []
    for text, packed in zip(texts, maps):
        if packed is not None:
            lines = text.split("\n")
            keep = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8))[:len(lines)]
            gone = np.flatnonzero(keep == 0)
            text = "\n".join(np.delete(np.array(lines, dtype=object), gone))
            dropped.append(len(gone))
        else:
            dropped.append(0)
        kept.append(text)
    return pd.DataFrame({"text": kept, "dropped": dropped})


def drop_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The rows of ``docs`` with repeated lines removed from ``text``.

    Adds ``n_lines`` (before) and ``n_dropped``, in a struct ``lines`` beside
    the struct ``row`` of all other columns, so that no name can clash.  Rows
    that share a ``doc_id`` count as one document, a null id as the smallest.
    A null text becomes an empty one.
    """
    rows = docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("text_hash", F.xxhash64("text"))
    maps = keep_bitmaps(rows.select("doc", "text_hash", "text"), min_chars)
    kept = F.pandas_udf(_kept, "text string, dropped long")
    joined = (rows.join(maps, ["doc", "text_hash"], "left")
              .withColumn("kept", kept("text", "keep")))
    return joined.select(
        F.col("row").withField("text", F.col("kept.text")).alias("row"),
        F.struct(F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines"),
                 F.col("kept.dropped").alias("n_dropped")).alias("lines"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its lines, how many an earlier document holds, and a digest of the rest."""
    kept = drop_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("row.doc_id", "lines.n_lines", "lines.n_dropped",
                       F.sha2(F.col("row.text").cast("binary"), 256).alias("kept_sha256"))
