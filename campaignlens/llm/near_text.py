"""Group documents whose sets of five-word shingles are at least three quarters alike.

Two sets that similar differ in at most (|A| + |B|) / 7 shingles.  Each set is
folded by XOR into a sketch with many more parts than shingles, per band of
sizes.  The parts in which two sketches differ never outnumber the shingles in
which the sets do, so the sketches of a similar pair must agree in a part that
is not empty.  Sets that share such a part are candidates.

First, one cheap exact test removes most documents: of half of all shingles,
chosen by hash, a document with a partner has at most a quarter of its size
that no other document holds.  Candidates are then compared exactly.  In a
few rounds every document meets one member of its parts, which connects large
groups without forming their pairs.  Documents that share a part but are not
connected by then are compared pair by pair, unless the parts that each has
ahead of the shared one, or short fingerprints of both sets, already show that they
are too different.  Only the rarest parts of a sketch are looked at, just enough that
a similar pair must still meet in one.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm import exchange
from campaignlens.llm.graph import components
from campaignlens.llm.rows import numbered, row_number
from campaignlens.llm.texts import (LOWER, in_chunks, mix, shingles, span_hashes, text_bytes,
                                    words)
from campaignlens.session import new_run_dir

WIDTH = 5
#: Rounds in which every document is compared with one member of its parts.
ROUNDS = 3
#: Sets up to this many rows are sent to every executor instead of shuffling the texts.
MAX_BROADCAST_ROWS = 2_000_000
#: Shingles that meet in one group when those of a single document are looked for.
BUCKET_SHINGLES = 1 << 20
#: Parts of a sketch for every shingle of its set.
SPARSE = 1 << 16
#: Chance that shingles of a similar pair meet in more parts than allowed for.
MISS = 1e-12
#: Steps in which the rare parts of two sets are added up before they are compared.
GRADES = 4
#: Length of a set's fingerprint in 64-bit numbers.
PRINT_WORDS = 16
_PRINT = [f"print_{k}" for k in range(PRINT_WORDS)]


def shingle_sets(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, and the texts' bounds in them."""
    data, edges = text_bytes(part.column("text"))
    data = LOWER[data]
    starts, ends, bounds = words(data, edges)
    found, bounds = shingles(span_hashes(data, starts, ends), bounds, WIDTH)
    row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
    order = np.lexsort((found, row))
    found, row = found[order], row[order]
    new = np.ones(len(found), dtype=bool)
    new[1:] = (found[1:] != found[:-1]) | (row[1:] != row[:-1])
    return found[new], np.searchsorted(row[new], np.arange(part.num_rows + 1))


def fingerprints(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each set a row of bits, each telling whether an odd number of its shingles fell there.

    A shingle that only one of two sets has changes one bit, so two fingerprints never
    differ in more bits than the sets do in shingles.
    """
    width, n = 64 * PRINT_WORDS, len(bounds) - 1
    place = np.repeat(np.arange(n) * width, np.diff(bounds))
    place, times = np.unique(place + (mix(found ^ np.uint64(5)) % np.uint64(width)).astype(np.int64),
                             return_counts=True)
    bits = np.zeros(n * width, np.uint8)
    bits[place] = times & 1
    return np.packbits(bits).view(np.int64).reshape(n, PRINT_WORDS)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_number(docs).alias("row"),
                       F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))


def profiles(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles`` and ``node``, a hash of the whole shingle set."""
    def run(batches):
        for part in in_chunks(batches):
            found, bounds = shingle_sets(part)
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found ^ np.uint64(77)))])
            node = mix((total[bounds[1:]] - total[bounds[:-1]])
                       + np.diff(bounds).astype(np.uint64)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), pa.array(np.diff(bounds)),
                 pa.array(node)], names=["row", "doc_id", "n_shingles", "node"])

    return _texts(docs).mapInArrow(run, "row long, doc_id long, n_shingles long, node long")


_SEEN = np.dtype([("hash", "<u8"), ("place", "<i2")])


def lonely_shingles(docs: DataFrame, buckets: int) -> DataFrame:
    """Per ``row`` the shingles, of the half chosen by hash, that no other document holds.

    The shingles meet in ``buckets`` groups, each of which a task holds at once.
    """

    def send(batches):
        for part in in_chunks(batches):
            for first in range(0, part.num_rows, 1 << 15):
                rows = part.slice(first, 1 << 15)
                found, bounds = shingle_sets(rows)
                place = np.repeat(np.arange(rows.num_rows), np.diff(bounds))
                half = (found & np.uint64(1)) == 0
                found, place = found[half], place[half]
                order = np.argsort(found)
                found, place = found[order], place[order]
                new = np.ones(len(found), dtype=bool)
                new[1:] = found[1:] != found[:-1]
                at = np.flatnonzero(new)
                shared = np.diff(np.append(at, len(found))) > 1
                records = np.zeros(len(at), _SEEN)
                records["hash"], records["place"] = found[at], np.where(shared, -1, place[at])
                yield exchange.cut(records, exchange.by_bucket(found[at], buckets),
                                   rows.column("row")[0].as_py())

    def count(table: pa.Table) -> pa.Table:
        records, chunk = exchange.joined(table, _SEEN)
        order = np.argsort(records["hash"])
        hashes = records["hash"][order]
        alone = np.ones(len(hashes), dtype=bool)
        alone[1:] &= hashes[1:] != hashes[:-1]
        alone[:-1] &= hashes[1:] != hashes[:-1]
        pick = order[alone]
        pick = pick[records["place"][pick] >= 0]
        pick = pick[np.argsort(chunk[pick], kind="stable")]
        cut = exchange.cut(records["place"][pick], chunk[pick], 0)
        return pa.table({"chunk": cut.column("bucket"), "data": cut.column("data")})

    def total(table: pa.Table) -> pa.Table:
        n = np.bincount(np.concatenate([np.frombuffer(x.as_buffer(), "<i2")
                                        for x in table.column("data")]))
        place = np.flatnonzero(n)
        return pa.table({"row": table.column("chunk")[0].as_py() + place, "lonely": n[place]})

    return (_texts(docs).select("row", "text").mapInArrow(send, exchange.SCHEMA)
            .groupBy("bucket").applyInArrow(count, "chunk long, data binary")
            .groupBy("chunk").applyInArrow(total, "row long, lonely long"))


def band_of(size: int) -> int:
    """The band that holds a set size; each band reaches to 4/3 of its start."""
    band, low = 0, 1
    while (high := low * 4 // 3 + 1) <= size:
        band, low = band + 1, high
    return band


@functools.cache
def band_limits(band: int) -> tuple[int, int, int]:
    """Smallest set size of a band, number of parts of its sketches, and ``slack``.

    A shingle that only one of two sets has can also spoil the part of one that
    both have.  More than ``slack`` of a similar pair's shingles do so with a
    chance below ``MISS``, by the union bound.
    """
    low = 1
    for _ in range(band):
        low = low * 4 // 3 + 1
    high = low * 4 // 3
    most, slack = 2 * high // 7, 0
    while slack < most and (math.log(math.comb(most, slack + 1))
                            - (slack + 1) * math.log(SPARSE)) > math.log(MISS):
        slack += 1
    return low, SPARSE * high, slack


def sketch_parts(found: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each band a partner may lie in, with the keys of the set's filled sketch parts there."""
    keys = []
    for band in {band_of(len(found)), band_of(len(found) * 4 // 3)}:
        part = mix(found) % np.uint64(band_limits(band)[1])
        order = np.argsort(part)
        part = part[order]
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        folded = np.bitwise_xor.reduceat(found[order], first)
        keys.append((band, mix(mix(folded) + part[first] * np.uint64(1 << 8) + np.uint64(band))))
    return keys


def similar(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that are similar enough, compared shingle by shingle.

    Long sets are compared row by row inside Spark, since a batch of pairs handed to
    Python would hold both sets of each at once.
    """
    left = sets.select(F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("set").alias("set_b"))
    # 100 * same >= 75 * (n_a + n_b - same)
    return (pairs.join(left, "a").join(right, "b")
            .filter("100 * least(n_a, n_b) >= 75 * greatest(n_a, n_b)")
            .filter("175L * size(array_intersect(set_a, set_b)) >= 75 * (n_a + n_b)")
            .select("a", "b"))


def links(docs: DataFrame, rows: DataFrame, path: str) -> DataFrame:
    """Links between the distinct sets of ``rows`` that connect every similar pair."""
    spark = docs.sparkSession
    few = rows.count() <= MAX_BROADCAST_ROWS
    chosen = _texts(docs).join(F.broadcast(rows) if few else rows, "row")

    def to_sets(batches):
        for part in in_chunks(batches):
            found, bounds = shingle_sets(part)
            sets = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array(np.diff(bounds)), sets,
                 *(pa.array(word) for word in fingerprints(found, bounds).T)],
                names=["node", "n", "set", *_PRINT])

    (chosen.select("node", "text")
     .mapInArrow(to_sets, "node long, n long, set array<long>, "
                 + ", ".join(f"{word} long" for word in _PRINT))
     .write.parquet(f"{path}/sets"))
    sets = spark.read.parquet(f"{path}/sets")

    def to_parts(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                rows = batch.slice(first, 512)
                found = [(node, n, band, keys) for node, n, packed in
                         zip(*(rows.column(c) for c in ("node", "n", "set")))
                         for band, keys in sketch_parts(packed.values.to_numpy().view(np.uint64))]
                sizes = [len(keys) for *_, keys in found]
                node, n = (np.repeat([x[k].as_py() for x in found], sizes) for k in range(2))
                low, _, slack = (np.repeat(x, sizes) for x in
                                 zip(*(band_limits(band) for _, _, band, _ in found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([x[3] for x in found]).view(np.int64)),
                     pa.array(node), pa.array(n), pa.array(low), pa.array(slack),
                     pa.array(np.repeat(sizes, sizes))],
                    names=["part", "node", "n", "low", "slack", "filled"])

    held = sets.select("node", "n", "set").mapInArrow(
        to_parts, "part long, node long, n long, low long, slack long, filled long")
    # Parts with the same members give the same comparisons; one of them stands for all.
    shared = (held.groupBy("part", "low").agg(
        F.count("*").alias("members"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("who")).filter("members > 1"))
    one_each = shared.groupBy("who", "members", "low").agg(
        F.min("part").alias("part"), F.count("*").alias("weight"))
    _rarest(held.join(one_each.drop("who", "low"), "part")).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")

    labels = None
    for turn in range(ROUNDS + 1):
        labelled = parts.withColumn("component", F.col("node")) if labels is None else (
            parts.join(labels, "node", "left")
            .withColumn("component", F.coalesce("component", "node")))
        pairs = _pivot_pairs(labelled, turn) if turn < ROUNDS else _open_pairs(labelled, sets)
        similar(pairs, sets).write.parquet(f"{path}/links/turn={turn}")
        if not spark.read.parquet(f"{path}/links/turn={turn}").isEmpty():
            labels = components(spark.read.parquet(f"{path}/links").select("a", "b"))
    return labels


def _rarest(parts: DataFrame) -> DataFrame:
    """Of each set's parts the rarest ones, as many as a similar set can lack, and one more.

    ``ahead`` counts the set's parts that are rarer.  Parts that no other set has
    are the rarest of all.  A set of ``n`` shingles has at most (4n - 3m) / 7 that
    a similar one of ``m`` lacks, so the rarest part that both have is among these.
    A set from the band below meets only sets of at least ``low`` here; one of the
    band itself also meets smaller ones, down to three quarters of its size.
    """
    of_set = Window.partitionBy("node", "low")
    ahead = (F.col("filled") - F.sum("weight").over(of_set)
             + F.sum("weight").over(of_set.orderBy("members", "part")) - F.col("weight"))
    return (parts.withColumn("ahead", ahead.cast("long"))
            .filter("7 * (ahead - slack) <= 4 * n - 3 * if(n < low, low, ceil(3 * n / 4))")
            .select("part", "node", "n", "low", "slack", "weight", "ahead",
                    F.expr("7 * ahead - n").alias("excess")))


def _pivot_pairs(labelled: DataFrame, turn: int) -> DataFrame:
    """Every node with the member it shares most parts with, of one member picked per part.

    The first turn picks the member with the fewest rarer parts.  If two members
    have little enough besides the part to be similar, each is similar to that one.
    """
    order = F.struct(F.col("excess") / F.col("n") if turn == 0 else F.lit(0.0),
                     F.xxhash64(F.lit(turn), "node"))
    heads = (labelled.groupBy("part").agg(
        F.min_by(F.struct("node", "component", "n", "excess"), order).alias("head"),
        F.min("component").alias("low_component"), F.max("component").alias("high_component"))
        .filter("low_component < high_component"))
    best = (labelled.join(heads, "part")
            .filter("component <> head.component and excess + head.excess <= 7 * slack "
                    "and 100 * least(n, head.n) >= 75 * greatest(n, head.n)")
            .groupBy("node", F.col("head.node").alias("head")).agg(F.sum("weight").alias("shared"))
            .groupBy("node").agg(F.max_by("head", F.struct("shared", "head")).alias("head")))
    return best.select(F.least("node", "head").alias("a"), F.greatest("node", "head").alias("b")).distinct()


def _open_pairs(labelled: DataFrame, sets: DataFrame) -> DataFrame:
    """All pairs not connected yet that can be similar by the rarest part they share.

    What two sets have ahead of that part, the other one lacks.  Together this is
    at most a seventh of their sizes, so their ``excess`` adds up to nothing but
    slack.  Members of a part are joined by grades of it, so that only those
    meet whose sum can be small enough.  Their fingerprints may not differ in more
    than a seventh of the sizes either.  In a large group of loose copies this
    leaves out nearly all pairs that are not similar, before they become rows.
    """
    split = (labelled.groupBy("part").agg(F.min("component").alias("first"),
                                          F.max("component").alias("last"))
             .filter("first < last").select("part"))
    step = F.greatest(F.lit(1), F.floor(F.col("low") / GRADES))
    rows = (labelled.join(split, "part").withColumn("grade", F.floor(F.col("excess") / step))
            .withColumn("most", F.floor(7 * F.col("slack") / step) - F.col("grade"))
            .join(sets.select("node", *_PRINT), "node"))
    left, right = (rows.select("part", "slack", "grade", "most", *(
        F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "component", "excess", "grade", *_PRINT)))
        for side in "ab")
    apart = " + ".join(f"bit_count({word}_a ^ {word}_b)" for word in _PRINT)
    right = right.filter("grade <= most").withColumn("grade", F.explode(F.sequence("grade", "most")))
    return (left.drop("most", "slack").join(right, ["part", "grade"])
            .filter("component_a <> component_b and (grade_a > grade_b or node_a < node_b) "
                    "and excess_a + excess_b <= 7 * slack "
                    "and 100 * least(n_a, n_b) >= 75 * greatest(n_a, n_b) "
                    f"and 7 * ({apart}) <= n_a + n_b")
            .select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b"))
            .distinct())


def group(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id``, ``n_shingles``, ``component_id`` and ``component`` of every document.

    ``row`` is its row number, ``component_id`` the smallest
    doc_id in its group, and ``component`` a number that only the group has.
    Documents with the same set form one node.  A text without words has an
    empty set, links with nothing and has no ``component``.  ``docs`` must be a
    stored table, since it is read several times.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "near_text")
    profiles(docs).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    total = sizes.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BUCKET_SHINGLES)
    sizes.join(lonely_shingles(docs, buckets), "row", "left").write.parquet(f"{path}/profiles")
    known = spark.read.parquet(f"{path}/profiles")
    rows = (known.filter("n_shingles > 0 and coalesce(lonely, 0) * 4 <= n_shingles")
            .groupBy("node").agg(F.min("row").alias("row")))
    labels = links(docs, rows, path)
    nodes = known.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first"))
    if labels is None:
        placed = nodes.withColumn("component", F.col("node"))
    else:
        placed = nodes.join(labels, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "component").select("node", "component_id", "component")
    empty = known.filter("n_shingles = 0").select(
        "row", "doc_id", "n_shingles", F.col("doc_id").alias("component_id"),
        F.lit(None).cast("long").alias("component"))
    return (known.filter("n_shingles > 0").join(named, "node")
            .select("row", "doc_id", "n_shingles", "component_id", "component").union(empty))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of each group; texts without words all stay."""
    groups = group(docs)
    first = (groups.filter("component is not null").groupBy("component")
             .agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row"))
    rows = first.union(groups.filter("component is null").select("row"))
    return numbered(docs).join(rows, "row").select("doc.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near copies that every document belongs to."""
    return group(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row", "component")
