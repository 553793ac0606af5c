"""How surprising the word order of a text is for its language.

A modified Kneser-Ney model of word pairs, counted by Spark over all documents.
A word is a run of letters, digits and other signs without ASCII punctuation, in
lower case, and belongs to the language of its document.  All words and pairs that
occur twice are in the model.  Words that occur once say nothing about other texts, and
those of a language count as one word; a pair that occurs once gets the probability that
its first word leaves for pairs not in the model, so probabilities still add up to one.

The model is kept as sorted arrays of word hashes and pair numbers and looked up
by binary search, so it is for a corpus of bounded size.  For longer ones
:mod:`campaignlens.llm.word_exchange` gives the same numbers.

A text is always judged without its own pairs: what it alone says is as surprising as if
it had never been counted.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.llm import exchange
from campaignlens.llm.texts import LOWER, in_chunks, mix, span_hashes, text_bytes, words
from campaignlens.session import new_run_dir
from campaignlens.sources.sinks import drop_own_stage

_FOLD = LOWER.copy()
_FOLD[[c for c in range(33, 127) if not chr(c).isalnum()]] = 32
_HALF = np.uint64(32)
_LOWER_HALF = np.uint64(2**32 - 1)
#: Pairs that one task adds up at a time.
BUCKET_PAIRS = 2_000_000


def _language_hashes(part: pa.RecordBatch) -> np.ndarray:
    """The hash of every text's language."""
    langs = part.column("lang").dictionary_encode()
    names = np.array([zlib.crc32(name.encode()) for name in langs.dictionary.to_pylist()],
                     dtype=np.uint64)
    return mix(names + np.uint64(1))[langs.indices.to_numpy()]


def _word_hashes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of every word, the hash of its language, and the row it lies in."""
    data, edges = text_bytes(part.column("text"))
    data = _FOLD[data]
    starts, ends, bounds = words(data, edges)
    row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
    lang = _language_hashes(part)[row]
    return mix(span_hashes(data, starts, ends) + lang), lang, row


def _place(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each key is among the sorted ones, and whether it is there at all."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), dtype=bool)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


def _pairs(part: pa.RecordBatch, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every pair of neighbouring words as one number, and the row it lies in."""
    hashes, lang, row = _word_hashes(part)
    place, found = _place(known, hashes)
    place = np.where(found, place, _place(known, lang)[0]).astype(np.uint64)
    inside = row[:-1] == row[1:]
    return ((place[:-1] << _HALF) | place[1:])[inside], row[:-1][inside]


def _discounts(n1: int, n2: int, n3: int, n4: int) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and 3 or more."""
    if not (n1 and n2 and n3 and n4):
        return np.array([0.0, 0.5, 0.75, 1.0])
    y = n1 / (n1 + 2 * n2)
    return np.array([0.0, *np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                                   0.05, [1, 2, 3])])


@dataclass
class WordPairs:
    """The model: known words (sorted hashes) and known pairs (sorted numbers)."""

    words: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray
    discounts: np.ndarray
    #: Per word: how often it is followed by another, the share of that which known pairs
    #: leave over, and its probability where the word before it says nothing.
    followed: np.ndarray
    left: np.ndarray
    alone: np.ndarray

    def surprise(self, part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log10 probability of each text's words, and their number."""
        pairs, row = _pairs(part, self.words)
        place, found = _place(self.pairs, pairs)
        own = np.zeros(len(pairs), np.int64)
        if found.any():
            _, which, times = np.unique(place[found] * part.num_rows + row[found],
                                        return_inverse=True, return_counts=True)
            own[found] = times[which]
        others = np.zeros(len(pairs), np.int64)
        others[found] = np.maximum(self.counts[place[found]] - own[found], 0)
        first = (pairs >> _HALF).astype(np.int64)
        second = (pairs & _LOWER_HALF).astype(np.int64)
        chance = ((others - self.discounts[np.minimum(others, 3)]) / self.followed[first]
                  + self.left[first] * self.alone[second])
        n = np.bincount(row, minlength=part.num_rows)
        return np.bincount(row, -np.log10(chance), part.num_rows) / np.maximum(n, 1), n


def _counted_words(docs: DataFrame, path: str) -> DataFrame:
    """``key``, ``lang`` and ``n`` of every word in all texts, stored at ``path``.

    A language's own hash stands for all its words here, and later for its rare ones.
    """
    def run(batches):
        for part in in_chunks(batches):
            hashes, lang, _ = _word_hashes(part)
            keys, lang = np.concatenate([hashes, lang]), np.concatenate([lang, lang])
            found, first, n = np.unique(keys, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(lang[first].view(np.int64)), pa.array(n)],
                names=["key", "lang", "n"])

    (docs.select("lang", "text").mapInArrow(run, "key long, lang long, n long")
     .groupBy("key").agg(F.min("lang").alias("lang"), F.sum("n").alias("n")).write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _pack(codes: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted numbers and their counts, as steps whose equal bytes lie together."""
    steps = np.diff(codes, prepend=np.uint64(0))
    return zstandard.compress(b"".join(x.view(np.uint8).reshape(-1, 8).T.tobytes()
                                       for x in (steps, counts.astype(np.uint64))), 1)


def _unpack(packed: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(2, 8, -1)
    steps, counts = (np.ascontiguousarray(x.T).view(np.uint64).reshape(-1) for x in planes)
    return np.cumsum(steps, dtype=np.uint64), counts


def _counted_pairs(docs: DataFrame, model, n_words: int, path: str) -> DataFrame:
    """``key``, ``lang`` and ``n`` of every pair in all texts, stored at ``path``.

    ``model`` is the broadcast of the known words and their languages.  Most pairs are
    rare, so nearly all of them travel: a chunk of text sends its pairs as one packed
    value for each bucket, in a third of the bytes that a row for each pair takes.
    """
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                  n_words // BUCKET_PAIRS)

    def send(batches):
        known, _ = model.value
        for part in in_chunks(batches):
            keys, n = np.unique(_pairs(part, known)[0], return_counts=True)
            bucket = exchange.by_bucket(mix(keys), buckets)
            codes = (keys >> _HALF) * np.uint64(len(known)) + (keys & _LOWER_HALF)
            order = np.argsort(bucket, kind="stable")
            found, first = np.unique(bucket[order], return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array([_pack(codes[own], n[own])
                                            for own in np.split(order, first[1:])[:len(found)]],
                                           pa.binary())], names=["bucket", "data"])

    def add_up(table: pa.Table) -> pa.Table:
        known, langs = model.value
        codes, counts = (np.concatenate(x) for x in
                         zip(*(_unpack(x.as_buffer()) for x in table.column("data"))))
        found, which = np.unique(codes, return_inverse=True)
        first, second = np.divmod(found, np.uint64(len(known)))
        return pa.table({"key": ((first << _HALF) | second).view(np.int64),
                         "lang": langs[first.astype(np.int64)].view(np.int64),
                         "n": np.bincount(which, counts, len(found)).astype(np.int64)})

    (docs.select("lang", "text").mapInArrow(send, "bucket long, data binary")
     .groupBy("bucket").applyInArrow(add_up, "key long, lang long, n long").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _frequent(counts: DataFrame, totals: DataFrame, share: float = 0.0) -> DataFrame:
    """The rows of ``counts`` with two occurrences, and at least ``share`` if it is given."""
    every = F.lit(totals.agg(F.sum("total")).first()[0] or 0)
    # A row for each language; without the hint Spark begins to shuffle all counts for the join.
    return counts.join(F.broadcast(totals), "lang").filter(
        F.col("n") >= F.greatest(F.lit(2.0), share * F.sqrt(F.col("total") * every)))


def fit(docs: DataFrame) -> WordPairs:
    """Count the model over all rows of ``docs`` (``lang`` and ``text``, neither null).

    The whole model reaches the driver, so ``docs`` must be of bounded size.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "word_model")

    counts = _counted_words(docs, f"{path}/words")
    totals = counts.filter("key = lang").select("lang", F.col("n").alias("total"))
    # At most half of the corpus's words, and a row for each language, reach the driver.
    table = (_frequent(counts.filter("key != lang"), totals).select("key", "lang")
             .unionByName(totals.select(F.col("lang").alias("key"), "lang")).toArrow().to_pandas())
    known = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, word_lang = known[order], table["lang"].to_numpy(np.int64)[order]
    shared = spark.sparkContext.broadcast((known, word_lang.view(np.uint64)))

    n_words = totals.agg(F.sum("total")).first()[0] or 0
    pairs = _counted_pairs(docs, shared, n_words, f"{path}/pairs")
    discounts = _discounts(*pairs.agg(*[F.count_if(F.col("n") == k) for k in range(1, 5)]).first())

    def per_word(word, value) -> np.ndarray:
        """``value`` over the pairs of each known word; one row a word reaches the driver."""
        found = pairs.groupBy(word.alias("word")).agg(value.alias("value")).toArrow().to_pandas()
        out = np.zeros(len(known))
        out[found["word"].to_numpy(np.int64)] = found["value"].to_numpy(np.float64)
        return out

    followed = np.maximum(per_word(F.shiftright("key", 32), F.sum("n")), 1)
    before = per_word(F.col("key").bitwiseAND(F.lit(2**32 - 1)), F.count("*"))
    table = _frequent(pairs, totals).select("key", "n").toArrow().to_pandas().sort_values("key")
    seen, n = table["key"].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy(np.int64)
    used = np.bincount((seen >> _HALF).astype(np.int64), n - discounts[np.minimum(n, 3)], len(known))

    lang = np.unique(word_lang, return_inverse=True)[1]
    taken = discounts[np.minimum(before, 3).astype(np.int64)]
    total = np.maximum(np.bincount(lang, before), 1)[lang]
    # What the discount frees, or all where no pair was seen, goes evenly to a language's words.
    free = 1 - np.bincount(lang, before - taken)[lang] / total
    alone = (before - taken) / total + free / np.bincount(lang)[lang]
    # The counts made above are in the model now, and would take up the shared folder.
    drop_own_stage(spark, path)
    return WordPairs(known, seen, n, discounts, followed, 1 - used / followed, alone)
