"""How surprising the word order of each text is, in a corpus of any size.

The model is that of :mod:`campaignlens.llm.word_model`, with every word and pair that
occurs twice.  Here it stays spread over buckets.  A chunk of text sends each of its words
or pairs once, as packed arrays, and gets back what the whole corpus has, in the same
order.  It learns so, one after the other, the numbers of its words, how often its pairs
occur, and what follows and precedes its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import word_model
from campaignlens.llm.exchange import by_bucket
from campaignlens.llm.texts import in_chunks, mix
from campaignlens.session import new_run_dir
from campaignlens.sources.sinks import drop_own_stage

#: Bytes of text in a chunk: larger ones repeat more of their words and pairs.
CHUNK = 8 << 20
#: Bytes of text for every bucket at most.
BUCKET_BYTES = 12_000_000
#: Chunks meet their answers in so many turns, since a shuffle of all takes much disk.
TURNS = 3

_PARCEL = "chunk long, what string, bucket long, data array<binary>, tally array<long>"
_NAMES = ["chunk", "what", "bucket", "data", "tally"]


def _squeeze(values: np.ndarray) -> bytes:
    """Whole numbers below 2^32 in little space: their equal bytes lie together."""
    planes = values.astype(np.uint32).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 3)


def _loosen(packed: pa.Scalar) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).reshape(-1).astype(np.int64)


def _parcels(rows: list[tuple]) -> pa.Table:
    columns = zip(*rows) if rows else [()] * 5
    kinds = [pa.int64(), pa.string(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64())]
    return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=_NAMES)


def _questions(chunk: int, what: str, bucket: np.ndarray, arrays: list[np.ndarray]) -> pa.Table:
    """A parcel for each bucket (which are sorted) with its part of every array."""
    found, first = np.unique(bucket, return_index=True)
    ends = np.append(first[1:], len(bucket))
    return _parcels([(chunk, what, b, [_squeeze(x[i:j]) for x in arrays], None)
                     for b, i, j in zip(found.tolist(), first, ends)])


def _asked(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """The arrays of all parcels of a bucket, end to end, and where each parcel ends."""
    parcels = [[_loosen(x) for x in data] for data in table.column("data")]
    return [np.concatenate(x) for x in zip(*parcels)], np.cumsum([len(p[0]) for p in parcels])


def _answers(table: pa.Table, what: str, ends: np.ndarray, arrays: list[np.ndarray],
             tallies: list[tuple[int, list[int]]]) -> pa.Table:
    """To every chunk that asked, its part of the arrays; and tallies by some number."""
    bucket = table.column("bucket")[0].as_py()
    parts = zip(*(np.split(x, ends[:-1]) for x in arrays))
    return _parcels([(chunk, what, bucket, [_squeeze(x) for x in part], None)
                     for chunk, part in zip(table.column("chunk").to_pylist(), parts)]
                    + [(of, "tally", bucket, None, tally) for of, tally in tallies])


def _received(table: pa.Table, what: str) -> tuple[list[np.ndarray], np.ndarray]:
    """The arrays that came to a chunk, in the order of buckets, and the bucket of each value."""
    whats, buckets = table.column("what").to_pylist(), table.column("bucket").to_pylist()
    order = sorted((b, i) for i, b in enumerate(buckets) if whats[i] == what)
    parcels = [[_loosen(x) for x in table.column("data")[i]] for _, i in order]
    return ([np.concatenate(x) for x in zip(*parcels)],
            np.repeat([b for b, _ in order], [len(p[0]) for p in parcels]))


def _state(table: pa.Table) -> list[np.ndarray]:
    """The arrays that a chunk keeps, each whole."""
    at = table.column("what").to_pylist().index("state")
    return [_loosen(x) for x in table.column("data")[at]]


def _chunk_words(part: pa.RecordBatch):
    """Sorted hashes of a chunk's words and languages, and how often each occurs.

    Then the place among them of every word and of every text's language, and the number
    of words in each text.  A language counts twice, so that it always has a number.
    """
    pieces = [(word_model._word_hashes(p), p.num_rows) for p in in_chunks([part])]
    sizes = np.concatenate([np.bincount(x[2], minlength=n) for x, n in pieces])
    langs = word_model._language_hashes(part)
    every = np.concatenate([*(x[0] for x, _ in pieces), langs, langs])
    found, place, n = np.unique(every, return_inverse=True, return_counts=True)
    n_words = len(every) - 2 * len(langs)
    return found, n, place[:n_words], place[n_words:n_words + len(langs)], sizes


def _ask_words(buckets: int, chunk_bytes: int):
    def run(batches):
        for part in in_chunks(batches, size=chunk_bytes):
            found, n, *_ = _chunk_words(part)
            halves = [found >> np.uint64(32), found & np.uint64(2**32 - 1), np.minimum(n, 2)]
            yield from _questions(part.column("row")[0].as_py(), "words",
                                  by_bucket(found, buckets), halves).to_batches()
    return run


def _number_words(table: pa.Table) -> pa.Table:
    """Number the words of a bucket that occur twice in the corpus; others get 0."""
    (upper, lower, n), ends = _asked(table)
    _, which = np.unique((upper.astype(np.uint64) << np.uint64(32)) | lower.astype(np.uint64),
                         return_inverse=True)
    known = np.bincount(which, n) > 1
    return _answers(table, "numbers", ends, [np.where(known, np.cumsum(known), 0)[which]], [])


def _keep_places(chunk_bytes: int):
    def run(batches):
        for part in in_chunks(batches, size=chunk_bytes):
            *_, place, lang, sizes = _chunk_words(part)
            yield from _parcels([(part.column("row")[0].as_py(), "state", 0,
                                  [_squeeze(x) for x in (place, lang, sizes)],
                                  None)]).to_batches()
    return run


def _name_words(buckets: int):
    """Give a chunk's words their numbers; a word that occurs once is its language's rare one."""
    def run(table: pa.Table) -> pa.Table:
        place, lang, sizes = _state(table)
        (rank,), bucket = _received(table, "numbers")
        number = np.where(rank > 0, rank * buckets + bucket, 0)
        words, langs = number[place], number[lang]
        words = np.where(words > 0, words, np.repeat(langs, sizes))
        known, place, n = np.unique(np.concatenate([words, langs]), return_inverse=True,
                                    return_counts=True)
        # Frequent words come first, so that most places are small numbers.
        order = np.argsort(-n, kind="stable")
        place = np.argsort(order)[place]
        state = [known[order], place[:len(words)], place[len(words):], sizes]
        return _parcels([(table.column("chunk")[0].as_py(), "state", 0,
                          [_squeeze(x) for x in state], None)])
    return run


def _by_number(bucket: np.ndarray, buckets: int) -> np.ndarray:
    """Places in the order of buckets; numpy sorts short numbers much faster."""
    return np.argsort(bucket.astype(np.min_scalar_type(buckets)), kind="stable")


class _Pairs:
    """The pairs of a chunk: each different one, and for every occurrence which it is."""

    def __init__(self, state: list[np.ndarray], buckets: int):
        words, place, lang, self.sizes = state
        self.words, sorted_place = np.unique(words, return_inverse=True)
        self.place, self.lang = sorted_place[place], sorted_place[lang]
        row = np.repeat(np.arange(len(self.sizes)), self.sizes)
        inside = row[:-1] == row[1:]
        self.row = row[:-1][inside]
        codes = (self.place[:-1] * len(self.words) + self.place[1:])[inside]
        codes, self.which, self.n = np.unique(codes, return_inverse=True, return_counts=True)
        self.first, self.second = np.divmod(codes, max(len(self.words), 1))
        whole = (self.words[self.first] << 32) | self.words[self.second]
        self.bucket = by_bucket(mix(whole.astype(np.uint64)), buckets)
        #: The order in which pairs are asked for, and answers come.
        self.order = _by_number(self.bucket, buckets)

    def word_langs(self) -> np.ndarray:
        """The number of each word's language."""
        out = np.zeros(len(self.words), np.int64)
        out[self.place] = np.repeat(self.words[self.lang], self.sizes)
        out[self.lang] = self.words[self.lang]
        return out

    def counted(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """How often the corpus has each pair, and whether this chunk answers for it."""
        out = np.zeros((2, len(self.n)), np.int64)
        if len(self.n):
            out[:, self.order] = _received(table, "pairs")[0]
        return out[0], out[1] > 0


def _ask_pairs(buckets: int):
    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                own = pa.Table.from_batches([batch.slice(i, 1)])
                pairs = _Pairs(_state(own), buckets)
                at = pairs.order
                yield from _questions(own.column("chunk")[0].as_py(), "pairs", pairs.bucket[at],
                                      [pairs.words[pairs.first[at]], pairs.words[pairs.second[at]],
                                       pairs.n[at]]).to_batches()
    return run


def _count_pairs(table: pa.Table) -> pa.Table:
    """Add up a bucket's pairs; the first chunk that has a pair answers for it."""
    (first, second, n), ends = _asked(table)
    _, at, which = np.unique((first << 32) | second, return_index=True, return_inverse=True)
    total = np.bincount(which, n).astype(np.int64)
    answers = np.zeros(len(n), np.int64)
    answers[at] = 1
    return _answers(table, "pairs", ends, [total[which], answers],
                    [(0, [int(np.count_nonzero(total == k)) for k in range(1, 5)])])


def _ask_neighbours(buckets: int):
    """Per word: how often another follows, in how many pairs seen once, twice and more often
    it is first, and in how many pairs it is second."""
    def run(table: pa.Table) -> pa.Table:
        pairs = _Pairs(_state(table), buckets)
        total, own = pairs.counted(table)
        size = len(pairs.words)
        sums = [np.bincount(pairs.first, pairs.n, size),
                *(np.bincount(pairs.first[own & (np.minimum(total, 3) == k)], minlength=size)
                  for k in (1, 2, 3)), np.bincount(pairs.second[own], minlength=size)]
        order = _by_number(pairs.words % buckets, buckets)
        return _questions(table.column("chunk")[0].as_py(), "neighbours",
                          (pairs.words % buckets)[order],
                          [x[order] for x in (pairs.words, pairs.word_langs(), *sums)])
    return run


def _add_neighbours(table: pa.Table) -> pa.Table:
    """Add up the words of a bucket, and tally each language's."""
    (words, lang, *sums), ends = _asked(table)
    _, at, which = np.unique(words, return_index=True, return_inverse=True)
    sums = [np.bincount(which, x).astype(np.int64) for x in sums]
    tallies = []
    for name in np.unique(lang[at]).tolist():
        before = sums[-1][lang[at] == name]
        tallies.append((name, [len(before), int(before.sum()),
                               *(int(np.count_nonzero(np.minimum(before, 3) == k))
                                 for k in (1, 2, 3))]))
    return _answers(table, "neighbours", ends, [x[which] for x in sums], tallies)


def _score(buckets: int, discounts: np.ndarray, languages: dict[int, list[int]]):
    def run(table: pa.Table) -> pa.Table:
        pairs = _Pairs(_state(table), buckets)
        total, _ = pairs.counted(table)
        order = _by_number(pairs.words % buckets, buckets)
        sums = np.zeros((5, len(order)))
        sums[:, order] = _received(table, "neighbours")[0]
        followed, *seen, before = sums
        followed = np.maximum(followed, 1)
        left = sum(d * x for d, x in zip([1.0, *discounts[2:]], seen)) / followed
        left = np.where(sums[0] > 0, left, 1.0)

        names, which = np.unique(pairs.word_langs(), return_inverse=True)
        size, every, *levels = np.array([languages[x] for x in names.tolist()], np.float64).T
        every = np.maximum(every, 1)
        taken = sum(d * x for d, x in zip(discounts[1:], levels))
        free = np.where(sum(levels) > 0, taken / every, 1.0) / size
        alone = ((before - discounts[np.minimum(before, 3).astype(np.int64)]) / every[which]
                 + free[which])

        # A text is judged without its own pairs.
        at, times = np.unique(pairs.row * max(len(pairs.n), 1) + pairs.which, return_counts=True)
        row, pair = np.divmod(at, max(len(pairs.n), 1))
        others = total[pair] - times
        first, second = pairs.first[pair], pairs.second[pair]
        chance = ((others - discounts[np.minimum(others, 3)]) / followed[first]
                  + left[first] * alone[second])
        n = np.bincount(row, times, len(pairs.sizes))
        surprise = np.bincount(row, -times * np.log10(chance), len(n)) / np.maximum(n, 1)
        return pa.table({"row": table.column("chunk")[0].as_py() + np.arange(len(n)),
                         "word_surprise": pa.array(surprise, mask=n == 0)})
    return run


@contextmanager
def _short_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove shuffle files as soon as the job that wrote them has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def surprises(docs: DataFrame, size: int, path: str, chunk_bytes: int = CHUNK) -> DataFrame:
    """``row`` and ``word_surprise`` of every text, stored at ``path``.

    ``docs`` has ``row`` (see :mod:`campaignlens.llm.rows`), ``lang`` and ``text``, neither
    null, and about ``size`` bytes of text.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "word_exchange")
    buckets = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    texts = docs.select("row", "lang", "text")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    def by_chunk(*parcels: DataFrame):
        return reduce(DataFrame.unionByName, parcels).filter("what != 'tally'").groupBy("chunk")

    def in_turns(step, schema: str, target: str, *parcels: DataFrame) -> DataFrame:
        for turn in range(TURNS):
            own = F.pmod(F.hash("chunk"), F.lit(TURNS)) == turn
            (by_chunk(*(p.filter(own) for p in parcels)).applyInArrow(step, schema)
             .write.mode("append").parquet(target))
        return spark.read.parquet(target)

    def tallies(answers: DataFrame, n: int) -> dict[int, list[int]]:
        sums = [F.sum(F.col("tally")[k]) for k in range(n)]
        return {r[0]: list(r[1:]) for r in
                answers.filter("what = 'tally'").groupBy("chunk").agg(*sums).collect()}

    with _short_shuffles(spark):
        numbers = (texts.mapInArrow(_ask_words(buckets, chunk_bytes), _PARCEL)
                   .groupBy("bucket").applyInArrow(_number_words, _PARCEL))
        chunks = stored(by_chunk(texts.mapInArrow(_keep_places(chunk_bytes), _PARCEL), numbers)
                        .applyInArrow(_name_words(buckets), _PARCEL), "chunks")
        pairs = stored(chunks.mapInArrow(_ask_pairs(buckets), _PARCEL)
                       .groupBy("bucket").applyInArrow(_count_pairs, _PARCEL), "pairs")
        questions = in_turns(_ask_neighbours(buckets), _PARCEL, f"{work}/questions", chunks, pairs)
        neighbours = stored(questions.groupBy("bucket").applyInArrow(_add_neighbours, _PARCEL),
                            "neighbours")
        discounts = word_model._discounts(*tallies(pairs, 4).get(0, [0] * 4))
        # A row for each language reaches the driver.
        score = _score(buckets, discounts, tallies(neighbours, 5))
        found = in_turns(score, "row long, word_surprise double", path, chunks, pairs, neighbours)
    drop_own_stage(spark, work)
    return found
