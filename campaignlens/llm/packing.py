"""Best-fit packing of documents into training sequences of fixed length.

Where a document goes depends only on its length, so the packing is planned on
the histogram of lengths, longest first, each into the sequences with the least
room that still fits it.  The plan says how many pieces of each length go to
which run of sequences at which offset.  The documents then take the planned
slots by their rank among pieces of the same length.  The histogram has at most
one row per length, so planning does not grow with the number of documents.
"""

from __future__ import annotations

import bisect
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.texts import in_chunks, text_bytes
from campaignlens.llm.tokens import library_encoder, tokenizer_path
from campaignlens.session import new_run_dir

SEQUENCE_LENGTH = 2048


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Slots for ``counts[length]`` pieces: rows of length, first rank, count, sequence, offset.

    A row gives pieces ``rank .. rank + count`` of a length one place each in the
    sequences from ``sequence`` on, all at the same offset.
    """
    room: dict[int, list[tuple[int, int]]] = {}
    sizes: list[int] = []
    slots: list[tuple[int, int, int, int, int]] = []
    opened = 0

    def leave(free: int, first: int, count: int) -> None:
        if free and count:
            if free not in room:
                room[free] = []
                bisect.insort(sizes, free)
            room[free].append((first, count))

    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            fit = bisect.bisect_left(sizes, length)
            if fit == len(sizes):
                each = size // length
                full, over = divmod(left, each)
                for k in range(each):
                    takes = full + (k < over)
                    if takes:
                        slots.append((length, rank, takes, opened, k * length))
                        rank += takes
                leave(size - each * length, opened, full)
                leave(size - over * length, opened + full, int(over > 0))
                opened += full + (over > 0)
                break
            free = sizes[fit]
            first, count = room[free].pop()
            if not room[free]:
                del room[free], sizes[fit]
            takes = min(count, left)
            slots.append((length, rank, takes, first, size - free))
            leave(free, first + takes, count - takes)
            leave(free - length, first, takes)
            rank, left = rank + takes, left - takes
    return np.array(slots, np.int64).reshape(-1, 5)


def tokenized_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH,
                     end_id: int = 0, with_ids: bool = True) -> DataFrame:
    """Every document as token pieces of at most ``size``; only longer ones are cut.

    Columns: doc_id, piece, start, length, ids_crc32, and the 16-bit ids as bytes.
    A null text counts as empty and leaves the closing ``end_id`` alone.
    """
    def run(batches):
        coder = library_encoder(tokenizer, ignore_case=True, drop_space=True)
        for part in in_chunks(batches):
            ids, bounds = coder.encode(*text_bytes(part.column("text")))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            n = np.diff(bounds)
            pieces = -(-n // size)
            row = np.repeat(np.arange(len(n)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = bounds[:-1][row] + piece * size
            last = np.minimum(first + size, bounds[1:][row])
            wide = ids.astype("<u4")
            columns = [part.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()),
                       pa.array(piece * size), pa.array(last - first),
                       pa.array([zlib.crc32(wide[a:b]) for a, b in zip(first, last)], pa.int64())]
            if with_ids:
                columns.append(pa.array([ids[a:b].astype("<u2").tobytes()
                                         for a, b in zip(first, last)], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long"
                             + ", ids binary" * with_ids))


def assign(pieces: DataFrame, size: int = SEQUENCE_LENGTH) -> DataFrame:
    """The pieces with the ``sequence_id`` and ``offset`` that the plan gives them.

    ``pieces`` must be a stored table, as it is read three times.  Ranks within
    a length are counted in salted groups, so a length that most pieces share
    does not gather in one task.
    """
    spark = pieces.sparkSession
    salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(salts)))
    groups = salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
    ahead = groups.select("length", "salt", (F.sum("n").over(
        Window.partitionBy("length").orderBy("salt")) - F.col("n")).alias("ahead"))
    histogram = {r["length"]: r["n"] for r in
                 pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = plan(histogram, size)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]
    shared = spark.sparkContext.broadcast(slots)
    place = Window.partitionBy("length", "salt").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (salted.withColumn("rank", F.row_number().over(place) - 1)
              .join(ahead, ["length", "salt"])
              .withColumn("rank", F.col("rank") + F.col("ahead")).drop("ahead", "salt"))
    schema = f"{', '.join(f'{n} {t}' for n, t in pieces.dtypes)}, sequence_id long, offset long"
    names = [*pieces.columns, "sequence_id", "offset"]

    def run(batches):
        table = shared.value
        # Lengths stay below 2^20 and ranks below 2^43, so both fit one sortable number.
        order = (table[:, 0] << 43) + table[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            key = (batch.column("length").to_numpy() << 43) + rank
            slot = table[np.searchsorted(order, key, "right") - 1]
            found = {"sequence_id": pa.array(slot[:, 3] + rank - slot[:, 1]),
                     "offset": pa.array(slot[:, 4])}
            yield pa.RecordBatch.from_arrays(
                [found[n] if n in found else batch.column(n) for n in names], names=names)

    return ranked.mapInArrow(run, schema)


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_LENGTH,
                   with_ids: bool = True) -> DataFrame:
    """Pack all documents into as few sequences of ``size`` tokens as best fit finds."""
    spark = docs.sparkSession
    path = new_run_dir(spark, "packing")
    tokenized_pieces(docs, tokenizer, size, with_ids=with_ids).write.parquet(path)
    return assign(spark.read.parquet(path), size)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 2,048 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=False)
