"""Language-model scores of documents, from a log-bilinear model and word counts.

A small neural model predicts the class of each word from the classes of the
two words before it; counts over the whole corpus give the word within its
class.  The most frequent words have a class of their own, all others share
some by hash.  The model is trained with noise-contrastive estimation on the
executors, each on its own texts from the same start, and the results are
averaged by Spark.  Its energies are sums over the two places, so the exact
normaliser of every pair of classes comes from one product of two matrices.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm.rows import row_number
from campaignlens.llm.texts import LOWER, in_chunks, mix, span_hashes, text_bytes, words
from campaignlens.session import new_run_dir

#: Words with a class of their own, and classes that all other words share.
OWN_CLASSES, SHARED_CLASSES = 896, 128
CLASSES = OWN_CLASSES + SHARED_CLASSES
#: Words whose counts every executor holds; other counts are joined.
COMMON_WORDS = 50_000
DIMENSIONS = 24
BATCH, NOISE, RATE = 2048, 64, 0.15
SMOOTHING = 0.1
#: Stands for the end of a text, which counts as a word.
END = np.uint64(0x0E4D0F7E87)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; a null id is not."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def word_hashes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, each text closed by END, and the texts' bounds."""
    data, edges = text_bytes(part.column("text"))
    data = LOWER[data]
    starts, ends, bounds = words(data, edges)
    return (np.insert(span_hashes(data, starts, ends), bounds[1:], END),
            bounds + np.arange(len(bounds)))


@dataclass
class Vocabulary:
    """Common words by sorted hash with their counts and classes, and totals by class."""

    keys: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def tokens(self) -> int:
        return int(self.class_tokens.sum())

    @property
    def distinct(self) -> int:
        return int(self.class_words.sum())

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The count of each word (-1: not among the common ones) and its class."""
        place = np.minimum(np.searchsorted(self.keys, hashes), max(len(self.keys) - 1, 0))
        known = (self.keys[place] == hashes) if len(self.keys) else np.zeros(len(hashes), bool)
        shared = OWN_CLASSES + (hashes % np.uint64(SHARED_CLASSES)).astype(np.int64)
        if not len(self.keys):
            return np.full(len(hashes), -1), shared
        own = np.where(known, self.own[place], -1)
        return np.where(known, self.counts[place], -1), np.where(own >= 0, own, shared)


def count_words(texts: DataFrame, path: str) -> DataFrame:
    """``word`` (hash) and ``n`` over all training texts, stored at ``path``."""
    def run(batches):
        for part in in_chunks(batches, size=8 << 20):
            pieces = [word_hashes(p)[0] for p in in_chunks([part])]
            found, n = np.unique(np.concatenate(pieces), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)],
                                             names=["word", "n"])

    (texts.filter("not held_out").select("text").mapInArrow(run, "word long, n long")
     .groupBy("word").agg(F.sum("n").alias("n")).write.parquet(path))
    return texts.sparkSession.read.parquet(path)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The common words, and tokens and distinct words of every class."""
    top = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toPandas()
    keys = top["word"].to_numpy().view(np.uint64)
    n = top["n"].to_numpy().astype(np.int64)
    own = np.where(np.arange(len(keys)) < OWN_CLASSES, np.arange(len(keys)), -1)
    # SHARED_CLASSES is a power of two, so the remainder is the same for signed hashes.
    shared = (counts.groupBy(F.pmod("word", F.lit(SHARED_CLASSES)).alias("class"))
              .agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas())
    tokens, distinct = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64)
    tokens[OWN_CLASSES + shared["class"]] = shared["n"]
    distinct[OWN_CLASSES + shared["class"]] = shared["words"]
    single = own >= 0
    moved = OWN_CLASSES + (keys[single] % np.uint64(SHARED_CLASSES)).astype(np.int64)
    np.subtract.at(tokens, moved, n[single])
    np.subtract.at(distinct, moved, 1)
    tokens[own[single]], distinct[own[single]] = n[single], 1
    order = np.argsort(keys)
    return Vocabulary(keys[order], n[order], own[order], tokens, distinct)


def contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes one and two words back; before a text stands the class that ended the last."""
    end = classes[bounds[1] - 1] if len(classes) else 0
    one, two = np.roll(classes, 1), np.roll(classes, 2)
    one[bounds[:-1]] = end
    two[bounds[:-1]] = end
    second = bounds[:-1] + 1
    two[second[second < bounds[1:]]] = end
    return one, two


def sums_by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of every class."""
    place = classes[:, None] * DIMENSIONS + np.arange(DIMENSIONS)
    return np.bincount(place.ravel(), rows.ravel(), CLASSES * DIMENSIONS).astype(
        np.float32).reshape(CLASSES, DIMENSIONS)


class Model:
    """Energies ``q[w] . (a1 * r[one] + a2 * r[two]) + b[w]`` over word classes."""

    def __init__(self, noise: np.ndarray, flat: np.ndarray | None = None):
        k, d = CLASSES, DIMENSIONS
        self.noise = noise
        rng = np.random.default_rng(7)
        if flat is None:
            flat = np.concatenate([rng.normal(0, 0.1, 2 * k * d), np.ones(2 * d), np.log(noise)])
        self.flat = flat.astype(np.float32)
        self.q = self.flat[:k * d].reshape(k, d)
        self.r = self.flat[k * d:2 * k * d].reshape(k, d)
        self.a = self.flat[2 * k * d:2 * k * d + 2 * d].reshape(2, d)
        self.b = self.flat[2 * k * d + 2 * d:]

    def train(self, batches, seed: int) -> int:
        """One pass of noise-contrastive steps with AdaGrad; returns the words used."""
        rng = np.random.default_rng(seed)
        past = {name: np.full_like(getattr(self, name), 1e-2) for name in "qrab"}
        cumulative = np.cumsum(self.noise)
        log_noise = np.log(NOISE * self.noise).astype(np.float32)
        used = 0
        for word, one, two in batches:
            x = np.minimum(np.searchsorted(cumulative, rng.random(NOISE)), CLASSES - 1)
            r1, r2 = self.r[one], self.r[two]
            h = self.a[0] * r1 + self.a[1] * r2
            real = 1 / (1 + np.exp(np.einsum("nd,nd->n", h, self.q[word])
                                   + self.b[word] - log_noise[word]))
            fake = -1 / (1 + np.exp(log_noise[x] - self.b[x] - h @ self.q[x].T))
            to_h = real[:, None] * self.q[word] + fake @ self.q[x]
            grads = {
                "q": sums_by_class(np.append(word, x), np.concatenate([real[:, None] * h, fake.T @ h])),
                "r": (sums_by_class(one, to_h) * self.a[0] + sums_by_class(two, to_h) * self.a[1]),
                "a": np.stack([np.einsum("nd,nd->d", to_h, r1), np.einsum("nd,nd->d", to_h, r2)]),
                "b": np.bincount(np.append(word, x), np.append(real, fake.sum(0)), CLASSES)
                .astype(np.float32)}
            for name, grad in grads.items():
                grad /= len(word) ** 0.5
                past[name] += grad * grad
                getattr(self, name)[...] += RATE * grad / np.sqrt(past[name])
            used += len(word)
        return used

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """log10 energies by (one, word) with the bias in, by (two, word), and normalisers."""
        first = (self.a[0] * self.r) @ self.q.T + self.b
        second = (self.a[1] * self.r) @ self.q.T
        high, low = first.max(1, keepdims=True), second.max(1, keepdims=True)
        total = np.log(np.exp(first - high) @ np.exp(second - low).T) + high + low.T
        return tuple((t / np.log(10)).astype(np.float32) for t in (first, second, total))


def fit(texts: DataFrame, words_known: Vocabulary) -> Model:
    """Train on every executor's own texts and average the parameters, weighted by words."""
    noise = (words_known.class_tokens + 1.0) / (words_known.class_tokens + 1.0).sum()
    shared = texts.sparkSession.sparkContext.broadcast(words_known)

    def samples(batches):
        held = []
        for part in in_chunks(batches):
            hashes, bounds = word_hashes(part)
            classes = shared.value.look_up(hashes)[1]
            triples = np.stack([classes, *contexts(classes, bounds)])
            held.append(triples)
            if sum(t.shape[1] for t in held) >= BATCH:
                ready = np.concatenate(held, axis=1)
                ready = ready[:, np.argsort(mix(np.arange(ready.shape[1], dtype=np.uint64)))]
                full = ready.shape[1] // BATCH * BATCH
                for first in range(0, full, BATCH):
                    yield ready[:, first:first + BATCH]
                held = [ready[:, full:]]
        if held and held[0].shape[1]:
            yield np.concatenate(held, axis=1)

    def run(batches):
        model = Model(noise)
        used = model.train(samples(batches), 1)
        if used:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(model.flat))), pa.array(model.flat.astype(np.float64) * used),
                 pa.array(np.full(len(model.flat), used))], names=["place", "value", "used"])

    parts = (texts.filter("not held_out").select("text")
             .mapInArrow(run, "place long, value double, used long")
             .groupBy("place").agg((F.sum("value") / F.sum("used")).alias("value"))
             .orderBy("place").toPandas())
    return Model(noise, parts["value"].to_numpy() if len(parts) else None)


def score(docs: DataFrame) -> DataFrame:
    """Per document its tokens, known tokens, a smoothed unigram score and the model's.

    Both scores are log10 probabilities of the whole text with its end.  A null
    text counts as empty and is just an end.  Repeated rows are scored each.
    ``docs`` must be a stored table, since it is read several times.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"),
                        held_out(F.col("doc_id")).alias("held_out"),
                        row_number(docs).alias("row"))
    counts = count_words(texts, new_run_dir(spark, "word_counts"))
    known = vocabulary(counts)
    model = fit(texts, known)
    mass = known.class_tokens + SMOOTHING * (known.class_words + 1)
    shared = spark.sparkContext.broadcast((known, *model.tables(), np.log10(mass)))

    def run(batches):
        table, first, second, total, log_mass = shared.value
        for part in in_chunks(batches):
            hashes, bounds = word_hashes(part)
            n, classes = table.look_up(hashes)
            one, two = contexts(classes, bounds)
            neural = (first[one, classes] + second[two, classes] - total[one, two]
                      - log_mass[classes])
            common = n >= 0
            row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            logs = np.where(common, np.log10(np.maximum(n, 0) + SMOOTHING), 0.0)
            size = part.num_rows
            number = part.column("row").to_numpy()
            (rare_row, rare_word), again = _pairs(row[~common], hashes[~common])
            zeros = np.zeros(len(again))
            # One row per text carries its sums; its word is random and meets no count.
            own = mix(number.astype(np.uint64) + np.uint64(1 << 62)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([number, number[rare_row]])),
                 pa.array(np.concatenate([own, rare_word.view(np.int64)])),
                 pa.array(np.concatenate([np.zeros(size, np.int64), again])),
                 pa.array(np.concatenate([np.diff(bounds), zeros.astype(np.int64)])),
                 pa.array(np.concatenate([np.bincount(row[common], minlength=size),
                                          zeros.astype(np.int64)])),
                 pa.array(np.concatenate([np.bincount(row, logs, size), zeros])),
                 pa.array(np.concatenate([np.bincount(row, neural, size), zeros]))],
                names=["row", "word", "times", "n_tokens", "n_common", "logs", "neural"])

    parts = texts.select("row", "text").mapInArrow(
        run, "row long, word long, times long, n_tokens long, n_common long, logs double, "
             "neural double")
    log_count = F.col("logs") + F.col("times") * F.log10(
        F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))
    sums = (parts.join(counts, "word", "left").groupBy("row").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_common") + F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0))
        .alias("n_known"),
        F.sum(log_count).alias("logs"), F.sum("neural").alias("neural")))
    scale = float(np.log10(known.tokens + SMOOTHING * (known.distinct + 1)))
    return texts.select("row", "doc_id", "held_out").join(sums, "row").select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(known.tokens).alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("logs") + F.col("neural")).alias("score"))


def _pairs(row: np.ndarray, hashes: np.ndarray):
    """Distinct pairs of text and word, and how often each occurs."""
    order = np.lexsort((hashes, row))
    row, hashes = row[order], hashes[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return (row[first], hashes[first]), np.diff(np.append(first, len(row)))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents by models that learn from nine tenths of them."""
    return score(spark.read.parquet(f"{tables_dir}/documents.parquet"))
