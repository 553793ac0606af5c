"""Hard negatives: rows that score almost as high as a true match, but have another label.

Vectors are held as whole numbers, so scores are exact and ties are real.  A
matrix product of whole numbers is exact in 32-bit floats only while its sums
stay below 2^24.  The product is therefore taken on remainders modulo a few
primes, each small enough for that, and the signed score is put together from
its remainders.  Anchors go out in blocks of bounded size, and every task keeps
no more than the best few rows for each anchor and score window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from campaignlens.session import new_run_dir

#: Whole numbers per unit of a component.
SCALE = 256
#: Positives of an anchor, and negatives of a positive.
KEEP = 5
#: A negative scores from this share of its positive's score up to all of it.
LEAST_PERCENT = 80
#: Squared length below which a hundred times any score fits 64 bits.
MAX_SQUARE = float(1 << 56)
#: Anchor vectors sent out at once, in bytes, and at most so many of them.
ANCHOR_BYTES, MAX_ANCHORS = 16 << 20, 8192
#: Components multiplied at once; longer vectors are summed up in pieces.
DEPTH = 1024
#: Anchors and rows in one matrix product.
TILE = 1024

NONE = np.iinfo(np.int64).min + 1


def moduli(depth: int, bound: int) -> list[int]:
    """Odd primes whose products of ``depth`` remainders stay exact and tell ``-bound..bound`` apart."""
    top = 2 * int((2 ** 24 / max(depth, 1)) ** 0.5) + 1
    found, product = [], 1
    for n in range(top, 2, -2):
        if product > 2 * bound:
            break
        if all(n % k for k in range(3, int(n ** 0.5) + 1, 2)):
            found.append(n)
            product *= n
    return found


def centred(x: np.ndarray, prime: int) -> np.ndarray:
    """Remainders of whole 64-bit floats, from ``-prime // 2`` to ``prime // 2``."""
    return x - prime * np.rint(x / prime)


def exact_product(a: np.ndarray, b: np.ndarray, primes: list[int]) -> np.ndarray:
    """``a @ b.T`` for whole numbers, through 32-bit products of their remainders.

    ``a`` and ``b`` hold the remainders of each prime in turn, as 32-bit floats.
    """
    score, unit, digits = np.zeros((a.shape[1], b.shape[1]), np.int64), 1, []
    for k, prime in enumerate(primes):
        rest = np.zeros(score.shape)
        for first in range(0, a.shape[2], DEPTH):
            rest += a[k, :, first:first + DEPTH] @ b[k, :, first:first + DEPTH].T
        rest = centred(rest, prime)
        for digit, earlier in zip(digits, primes):
            rest = centred((rest - digit) * pow(earlier, -1, prime), prime)
        digits.append(rest)
        score += rest.astype(np.int64) * unit
        unit *= prime
    return score


def remainders(vectors: np.ndarray, primes: list[int]) -> np.ndarray:
    return np.stack([centred(vectors, p).astype(np.float32) for p in primes])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Binary 32-bit components as rows of ``size``; shorter vectors end in zeros."""
    out = np.zeros((len(column), size))
    for row, value in zip(out, column):
        own = np.frombuffer(value.as_buffer(), "<i4")
        row[:len(own)] = own
    return out


def whole_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label``, the vector in whole numbers, its squared length and size."""
    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                part = batch.slice(first, 4096)
                vectors = part.column("embedding")
                size = vectors.value_lengths().to_numpy()
                flat = np.floor(SCALE * vectors.flatten().to_numpy())
                edges = np.concatenate([[0], np.cumsum(size)])
                with np.errstate(over="ignore"):
                    square = np.bincount(np.repeat(np.arange(len(size)), size),
                                         np.minimum(flat * flat, MAX_SQUARE), len(size))
                good = np.flatnonzero(square < MAX_SQUARE)
                data = [flat[a:b].astype("<i4").tobytes() for a, b in
                        zip(edges[good].tolist(), edges[good + 1].tolist())]
                own = part.take(pa.array(good))
                yield pa.RecordBatch.from_arrays(
                    [own.column("vec_id"), own.column("label"), pa.array(data, pa.binary()),
                     pa.array(square[good].astype(np.int64)), pa.array(size[good], pa.int32())],
                    names=["vec_id", "label", "vector", "square", "size"])

    numbers = rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                          F.col("embedding").cast("array<double>"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (numbers.filter("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL")
            .filter(finite)
            .mapInArrow(run, "vec_id long, label long, vector binary, square long, size int"))


@dataclass(frozen=True)
class Anchors:
    """A block of anchors with the score windows in which rows are sought for each."""

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _merge(scores: np.ndarray, ids: np.ndarray, anchor: np.ndarray, score: np.ndarray,
           vec_id: np.ndarray) -> None:
    """Put new rows into the best of each anchor: high scores first, then small ids."""
    touched, keep = np.unique(anchor), scores.shape[1]
    anchor = np.concatenate([np.repeat(touched, keep), anchor])
    score = np.concatenate([scores[touched].ravel(), score])
    vec_id = np.concatenate([ids[touched].ravel(), vec_id])
    order = np.lexsort((vec_id, -score, anchor))
    anchor, score, vec_id = anchor[order], score[order], vec_id[order]
    place = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
    best = place < keep
    scores[anchor[best], place[best]] = score[best]
    ids[anchor[best], place[best]] = vec_id[best]


def best_rows(vectors: DataFrame, anchors: Anchors, primes: list[int], same_label: bool,
              keep: int = KEEP) -> DataFrame:
    """The ``keep`` best rows in each score window: anchor and window number, vec_id, score.

    With ``same_label`` rows must share the anchor's label and have another id,
    otherwise they must have another label.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(anchors)

    def run(batches):
        own = shared.value
        scores = np.full((*own.low.shape, keep), NONE)
        ids = np.full(scores.shape, np.iinfo(np.int64).max)
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                part = batch.slice(start, TILE)
                vec_id, label = (part.column(n).to_numpy() for n in ("vec_id", "label"))
                rows = remainders(_matrix(part.column("vector"), own.parts.shape[2]), primes)
                for first in range(0, len(own.ids), TILE):
                    block = slice(first, first + TILE)
                    score = exact_product(own.parts[:, block], rows, primes)
                    fits = (own.labels[block, None] == label) == same_label
                    if same_label:
                        fits &= own.ids[block, None] != vec_id
                    for w in range(own.low.shape[1]):
                        least = np.maximum(own.low[block, w], scores[block, w, -1])
                        a, r = np.nonzero(fits & (score >= least[:, None])
                                          & (score <= own.high[block, w, None]))
                        if len(a):
                            _merge(scores[block, w], ids[block, w], a, score[a, r], vec_id[r])
        anchor, window, place = np.nonzero(scores > NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor), pa.array(window), pa.array(ids[anchor, window, place]),
             pa.array(scores[anchor, window, place])],
            names=["anchor", "window", "vec_id", "score"])

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return (vectors.select("vec_id", "label", "vector")
            .mapInArrow(run, "anchor long, window long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep))


def mine(rows: DataFrame, is_anchor: str, keep: int = KEEP,
         least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives of the rows that fulfil the SQL condition ``is_anchor``.

    ``rows`` has vec_id, label and embedding; other columns are ignored.  An
    anchor's positives are the ``keep`` other rows of its label that score
    highest with it.  For each positive, the ``keep`` best rows of other labels
    are returned that score at least ``least_percent`` of the positive's score
    and no more than it.  A score is the inner product of the vectors, each
    component times SCALE and rounded down; ties go to the smaller vec_id.

    Rows with a null id or label, or with a vector that is null, holds null or
    non-finite components or is longer than about a million, take no part.
    Vectors of unequal size are compared as if the shorter ended in zeros.  A
    repeated row counts each time, but never as another row of its own id.
    """
    spark = rows.sparkSession
    path = new_run_dir(spark, "hard_negatives")
    whole_vectors(rows).write.parquet(f"{path}/vectors")
    vectors = spark.read.parquet(f"{path}/vectors")
    size, square, n = vectors.agg(
        F.coalesce(F.max("size"), F.lit(0)), F.coalesce(F.max("square"), F.lit(0)),
        F.count(F.when(F.expr(is_anchor), 1))).first()
    # Scores lie within the longest squared length, which was summed up in floats.
    primes = moduli(min(size, DEPTH), square + square // 1000 + 1)
    blocks = -(-n // min(MAX_ANCHORS, max(1, ANCHOR_BYTES // (4 * len(primes) * max(size, 1))))) or 1
    for block in range(blocks):
        chosen = vectors.filter(F.expr(is_anchor)).filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        ids, labels = (chosen.column(c).to_numpy() for c in ("vec_id", "label"))
        anchors = Anchors(ids, labels, remainders(_matrix(chosen.column("vector"), size), primes),
                          np.full((len(ids), 1), NONE), np.full((len(ids), 1), -NONE))
        positives = best_rows(vectors, anchors, primes, True, keep).toArrow()
        anchor, place, score = (positives.column(c).to_numpy() for c in ("anchor", "rank", "score"))
        low, high = np.full((len(ids), keep), 1), np.zeros((len(ids), keep), np.int64)
        low[anchor, place - 1], high[anchor, place - 1] = -(-least_percent * score // 100), score
        pairs = spark.createDataFrame(pa.table({
            "anchor": anchor, "window": place.astype(np.int64) - 1, "anchor_id": ids[anchor],
            "positive_id": positives.column("vec_id"), "positive_score": score}))
        found = best_rows(vectors, replace(anchors, low=low, high=high), primes, False, keep)
        (found.join(F.broadcast(pairs), ["anchor", "window"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                 "positive_score", F.col("score").alias("negative_score"))
         .write.mode("append").parquet(f"{path}/found"))
    return spark.read.parquet(f"{path}/found")
