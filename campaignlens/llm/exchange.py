"""Packed numbers that travel between chunks of text and hash buckets.

Some operators must learn, for millions of hashes in every chunk of text, what
the rest of the corpus holds.  A row per hash would be slow, so the hashes of a
chunk are sorted, cut by bucket and sent as one binary value per bucket.  Every
hash goes out once per chunk, however often the chunk has it, so a very common
one stays small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SCHEMA = "bucket long, chunk long, data binary"


def by_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash; depends on its upper half only."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def cut(records: np.ndarray, bucket: np.ndarray, chunk: int) -> pa.RecordBatch:
    """``records`` as one row per bucket; ``bucket`` must be sorted."""
    edges = np.flatnonzero(np.diff(bucket)) + 1
    starts = np.append(0, edges)[:len(edges) + bool(len(bucket))]
    parts = [records[a:b].tobytes() for a, b in zip(starts, np.append(edges, len(bucket)))]
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[starts]), pa.array(np.full(len(starts), chunk)),
         pa.array(parts, pa.binary())], names=["bucket", "chunk", "data"])


def joined(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All records of a bucket's rows, and the chunk that each came from."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in table.column("data")]
    records = np.concatenate(parts) if parts else np.zeros(0, kind)
    return records, np.repeat(table.column("chunk").to_numpy(), [len(p) for p in parts])
