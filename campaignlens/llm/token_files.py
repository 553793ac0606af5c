"""Token ids in compact binary segments that can be read block by block.

Ids are stored in patched frame-of-reference blocks of 128.  Each block keeps
its smallest id and packs the differences at the width that holds nine in ten
of them; the few larger ones go to a list of exceptions, with their place and
their full difference.  The start of every block is indexed, so a reader can
jump to a position without unpacking what lies before it.

A segment is one binary value and holds whole documents in order of their ids;
Spark writes and reads the segments as a table, so any store it reaches will do.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.texts import in_chunks, text_bytes
from campaignlens.llm.tokens import library_encoder, tokenizer_path
from campaignlens.session import new_run_dir

BLOCK = 128
#: The place, in sorted order, of the difference that sets a block's width.
WIDTH_RANK = 115
MAGIC = b"PFB1"


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits needed for each 16-bit value."""
    return np.ceil(np.log2(values.astype(np.float64) + 1)).astype(np.uint8)


def pack(ids: np.ndarray) -> bytes:
    """Ids (16-bit) as patched frame-of-reference blocks with an index of their starts."""
    n = len(ids)
    blocks = -(-n // BLOCK)
    head = MAGIC + struct.pack("<II", n, blocks)
    if not n:
        return head
    values = np.append(ids, np.full(blocks * BLOCK - n, ids[-1], ids.dtype)).reshape(blocks, BLOCK)
    low = values.min(axis=1)
    rest = (values - low[:, None]).astype(">u2")
    width = _widths(np.partition(rest.astype(np.uint16), WIDTH_RANK, axis=1)[:, WIDTH_RANK])
    row, place = np.nonzero(rest >= (np.uint32(1) << width.astype(np.uint32))[:, None])
    starts = np.append(0, np.cumsum(width.astype(np.int64) * (BLOCK // 8)))
    body = np.zeros(starts[-1], np.uint8)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        bits = np.unpackbits(rest[same].view(np.uint8), axis=1).reshape(len(same), BLOCK, 16)
        packed = np.packbits(bits[:, :, 16 - w:].reshape(len(same), -1), axis=1)
        body[starts[same][:, None] + np.arange(packed.shape[1])] = packed
    exceptions = np.bincount(row, minlength=blocks).astype(np.uint8)
    return b"".join([head, low.astype("<u2").tobytes(), width.tobytes(), exceptions.tobytes(),
                     starts[:-1].astype("<u4").tobytes(), struct.pack("<I", len(row)),
                     place.astype(np.uint8).tobytes(), rest[row, place].astype("<u2").tobytes(),
                     body.tobytes()])


def unpack(data: bytes) -> np.ndarray:
    """The ids that :func:`pack` stored."""
    if data[:4] != MAGIC:
        raise ValueError("not a block of packed token ids")
    n, blocks = struct.unpack_from("<II", data, 4)
    if not n:
        return np.zeros(0, np.uint16)
    at = 12

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(data, kind, count, at)
        at += found.nbytes
        return found

    low, width, exceptions = take("<u2", blocks), take("u1", blocks), take("u1", blocks)
    starts, patched = take("<u4", blocks), take("<u4", 1)[0]
    place, large = take("u1", patched), take("<u2", patched)
    body = np.frombuffer(data, np.uint8, offset=at)
    rest = np.zeros((blocks, BLOCK), np.uint16)
    for w in np.unique(width[width > 0]):
        same = np.flatnonzero(width == w)
        packed = body[starts[same][:, None] + np.arange(int(w) * (BLOCK // 8))]
        bits = np.zeros((len(same), BLOCK, 16), np.uint8)
        bits[:, :, 16 - w:] = np.unpackbits(packed, axis=1).reshape(len(same), BLOCK, w)
        rest[same] = np.packbits(bits.reshape(len(same), -1), axis=1).view(">u2")
    rest[np.repeat(np.arange(blocks), exceptions), place] = large
    return (rest + low[:, None]).reshape(-1)[:n]


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every text, end each document with ``end_id`` and write segments to ``path``.

    Documents are stored in ascending ``doc_id`` order (null first; rows that
    share an id lie side by side).  A null text is stored as empty.
    """
    def run(batches):
        coder = library_encoder(tokenizer)
        part = TaskContext.get().partitionId()
        for number, chunk in enumerate(in_chunks(batches)):
            ids, bounds = coder.encode(*text_bytes(chunk.column("text")))
            closed = np.insert(ids, bounds[1:], end_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([number], pa.int32()),
                 pa.array([len(closed)], pa.int64()),
                 pa.array([chunk.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())),
                 pa.array([pack(closed)], pa.binary())],
                names=["part", "segment", "n_ids", "doc_ids", "lengths", "ids"])

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    (texts.repartitionByRange(parts, *order).sortWithinPartitions(*order)
     .mapInArrow(run, "part int, segment int, n_ids long, doc_ids array<long>, "
                      "lengths array<long>, ids binary")
     .write.option("compression", "none").option("parquet.block.size", 16 << 20).parquet(path))


def read(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids before it), ``n_tokens``, ``ids_crc32``, ``ids``.

    ``ids_crc32`` covers the ids as little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(path)
    # One row per written part, so this window is small however many documents there are.
    parts = (segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
             .select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("ahead")))
    within = Window.partitionBy("part").orderBy("segment")
    starts = (segments.select("part", "segment", "n_ids")
              .withColumn("before", F.sum("n_ids").over(within) - F.col("n_ids"))
              .join(parts, "part")
              .select("part", "segment", (F.col("before") + F.col("ahead")).alias("first")))

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row] for name in batch.schema.names}
                ids = unpack(one["ids"].as_buffer())
                lengths = one["lengths"].values.to_numpy()
                ends = np.cumsum(lengths)
                wide = ids.astype("<u4")
                columns = [
                    one["doc_ids"].values, pa.array(one["first"].as_py() + ends - lengths),
                    pa.array(lengths),
                    pa.array([zlib.crc32(wide[e - n:e]) for e, n in zip(ends, lengths)],
                             pa.int64())]
                if with_ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.append(0, ends).astype(np.int32)),
                        pa.array(ids.astype(np.int32))))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids
    return (segments.drop("n_ids").join(starts, ["part", "segment"])
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"
                             + ", ids array<int>" * with_ids))


def round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then read the files back."""
    path = new_run_dir(spark, "token_files")
    write(spark.read.parquet(f"{tables_dir}/documents.parquet"), path,
          tokenizer_path("byte_bpe_50k.json"))
    return read(spark, path, with_ids=False)
