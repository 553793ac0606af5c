"""Near-duplicate vectors by hashing to points of the E8 lattice.

Each of several tables projects the vectors at random to eight dimensions and
rounds them to the densest lattice there.  E8 is two shifted copies of the
checkerboard lattice, so a vector has a nearest point in either; looking in both
cells catches neighbours that a cell border parts.  Vectors that share a cell
are compared exactly, in blocks, and only pairs above the threshold leave it.
Equal vectors are merged first, so many copies cost no more than one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.graph import components
from campaignlens.llm.texts import mix
from campaignlens.session import new_run_dir

MIN_COSINE = 0.9
TABLES = 24
#: Edge length of the lattice, for vectors of 64 components; larger cells find more pairs
#: and compare more.  Projections of shorter vectors keep more of a distance.
SCALE = 0.18
#: Vectors compared at once within a cell.
BLOCK = 1024


def checkerboard(points: np.ndarray) -> np.ndarray:
    """The nearest point to each row whose coordinates are whole and have an even sum."""
    near = np.rint(points)
    gap = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(gap[odd]).argmax(axis=1)
    near[odd, worst] += np.where(gap[odd, worst] < 0, -1, 1)
    return near


def cells(vectors: np.ndarray, table: int, scale: float) -> np.ndarray:
    """Two cell numbers per vector: of its nearest point in either half of E8."""
    rng = np.random.default_rng([table, vectors.shape[1]])
    axes = np.linalg.qr(rng.normal(size=(vectors.shape[1], min(8, vectors.shape[1]))))[0]
    points = np.zeros((len(vectors), 8))
    points[:, :axes.shape[1]] = vectors @ axes / scale
    found = []
    for half in (0.0, 0.5):
        corner = (2 * (checkerboard(points - half) + half)).astype(np.int64).view(np.uint64)
        key = np.full(len(vectors), table, np.uint64)
        for k in range(8):
            key = mix(key * np.uint64(31) + corner[:, k])
        found.append(key.view(np.int64))
    return np.stack(found, axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of equal length from binary little-endian doubles, scaled to length 1."""
    vectors = np.stack([np.frombuffer(v.as_buffer(), "<f8") for v in column])
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _pairs_in_cell(table: pa.Table) -> pa.Table:
    """Linked pairs among the vectors of one cell."""
    node = table.column("node").to_numpy()
    left, right, size = [], [], table.column("size").to_numpy()
    for dim in np.unique(size):
        same = np.flatnonzero(size == dim)
        ids = node[same]
        vectors = _matrix(table.column("vector").take(pa.array(same)).combine_chunks())
        for i in range(0, len(ids), BLOCK):
            for j in range(i, len(ids), BLOCK):
                a, b = np.nonzero(vectors[i:i + BLOCK] @ vectors[j:j + BLOCK].T >= MIN_COSINE)
                a, b = ids[i + a], ids[j + b]
                keep = (a < b) | ((a > b) & (i != j))
                left.append(np.minimum(a, b)[keep])
                right.append(np.maximum(a, b)[keep])
    none = [np.zeros(0, np.int64)]
    return pa.table({"a": np.concatenate(left or none), "b": np.concatenate(right or none)})


def edge_length(size: int) -> float:
    """The edge of the lattice for vectors of ``size`` components, with the same recall for all."""
    return SCALE * (64 / max(size, 8)) ** 0.5


def near_pairs(vectors: DataFrame, tables: int = TABLES) -> DataFrame:
    """Distinct pairs ``a < b`` of ``node`` whose cosine is at least MIN_COSINE."""
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                size = part.column("size").to_numpy()
                for dim in np.unique(size):
                    own = part.take(pa.array(np.flatnonzero(size == dim)))
                    matrix = _matrix(own.column("vector"))
                    for table in range(tables):
                        for half in cells(matrix, table, edge_length(int(dim))).T:
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(half), *own.columns], names=["cell", *own.schema.names])

    placed = vectors.select("node", "size", "vector").mapInArrow(
        run, "cell long, node long, size int, vector binary")
    return (placed.groupBy("cell").applyInArrow(_pairs_in_cell, "a long, b long").distinct())


def link(embeddings: DataFrame) -> DataFrame:
    """Per vector its links, component and whether it is the one to keep.

    Vectors that are null, empty, zero or hold a null or non-finite number link
    with nothing, and neither do vectors of different lengths.  Rows that share
    a ``vec_id`` are told apart by their vectors.
    """
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(F.col("vec_id").cast("long"), vector.alias("v"),
                             usable.alias("usable"))

    def pack(batches):
        for batch in batches:
            packed = [np.array(v, "<f8").tobytes() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(packed, pa.binary()),
                 pa.array([len(p) // 8 for p in packed], pa.int32())],
                names=["vec_id", "vector", "size"])

    packed = rows.filter("usable").select("vec_id", "v").mapInArrow(
        pack, "vec_id long, vector binary, size int")
    path = new_run_dir(spark, "lattice")
    (packed.withColumn("node", F.xxhash64("vector")).write.parquet(f"{path}/vectors"))
    stored = spark.read.parquet(f"{path}/vectors")
    groups = stored.groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("vector").alias("vector"),
        F.first("size").alias("size"))
    near_pairs(groups).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    sizes = groups.select("node", "copies", "first")
    both = pairs.union(pairs.select("b", "a"))
    partners = (both.join(sizes.select(F.col("node").alias("b"), "copies"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("partners")))
    labels = sizes.join(components(pairs), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = labels.groupBy("component").agg(F.min("first").alias("component_id"))
    known = (labels.join(smallest, "component").join(partners, "node", "left")
             .select("node", "component_id",
                     (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links")))
    linked = stored.select("vec_id", "node").join(known, "node").select(
        "vec_id", "n_links", "component_id")
    alone = rows.filter("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9, and keep one of each component."""
    return link(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
