"""Reject documents by repetition rules and by their perplexity for their language.

Two modified Kneser-Ney models judge a text by limits of its language.  One looks at
word order (see :mod:`campaignlens.llm.word_model`) and rejects word lists, shuffled
words and the like.  It has an upper limit only: copies of a text make its words
expected, and one of them should stay.  The other looks at spelling and has a lower
limit too.

The spelling model has symbol trigrams, counted over all documents of
each language.  Symbols are the 26 letters, classes of other ASCII characters
and the bytes of accented and other letters, 64 in all, so a model never has
more than 64^3 entries however much text it is counted from.  It is kept as
sorted arrays of trigram numbers with their log-probabilities and looked up by
binary search.  Text far below the usual perplexity of its language repeats
itself; text far above is noise or another language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import word_exchange, word_model
from campaignlens.llm.rows import numbered, row_number
from campaignlens.llm.texts import IS_SPACE, in_chunks, mix, span_hashes, text_bytes, words
from campaignlens.session import new_run_dir

MIN_WORDS = 10
#: Most words, in percent, that may lie in five-word windows found twice in a text.
MAX_REPEAT_PERCENT = 20
#: A band reaches this many median deviations (and at least LEAST_BAND) from the median,
#: and further for short texts, whose perplexity varies more: by SHORT_TEXT / sqrt(characters).
BAND_DEVIATIONS = 12.0
LEAST_BAND = 0.1
SHORT_TEXT = 6.0
#: Words may be this many median deviations (and at least LEAST_BAND) more surprising than
#: the median, and SHORT_WORDS / sqrt(words) more than that.
WORD_DEVIATIONS = 3.0
SHORT_WORDS = 3.0
#: Every task has the spelling models of languages with at least this share of the documents.
#: Texts of the others meet their language's model in groups of about SLICE_BYTES.
MIN_LANGUAGE_SHARE = 0.01
SLICE_BYTES = 32 << 20
#: Every task has the whole word model of a corpus of at most this many bytes.
WHOLE_BYTES = 16 << 20

N = 64
SYMBOL = np.full(256, 31, np.int64)
SYMBOL[IS_SPACE] = 0
for _letter in range(26):
    SYMBOL[[65 + _letter, 97 + _letter]] = 1 + _letter
SYMBOL[48:58] = 27
SYMBOL[[ord(c) for c in ".!?"]] = 28
SYMBOL[[ord(c) for c in ",;:'\"()-"]] = 29
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 30
SYMBOL[128:] = 32 + np.arange(128) % 32

_IS_SIGN = np.zeros(256, dtype=bool)
_IS_SIGN[[ord(c) for c in "#*$%&|<>"]] = True


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Set flags within each text."""
    total = np.concatenate([[0], np.cumsum(flags)])
    return total[edges[1:]] - total[edges[:-1]]


def _repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which have occurred before."""
    _, first, which, count = np.unique(keys, return_index=True, return_inverse=True,
                                       return_counts=True)
    later = np.ones(len(keys), dtype=bool)
    later[first] = False
    return count[which] > 1, later


def measure(data: np.ndarray, edges: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per text that the repetition rules use."""
    n = len(edges) - 1
    starts, ends, bounds = words(data, edges)
    row = np.repeat(np.arange(n), np.diff(bounds))
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))
    hashes = span_hashes(data, starts, ends)
    in_window = np.zeros(len(starts), dtype=bool)
    if len(starts) >= 5:
        last = len(starts) - 4
        window = salt[row[:last]]
        for k in range(5):
            window = mix(window + hashes[k:last + k])
        window_at = np.flatnonzero(row[:last] == row[4:])
        twice, _ = _repeated(window[window_at])
        for k in range(5):
            in_window[window_at[twice] + k] = True
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate([edges[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - ((data[line_ends - 1] == 10) if len(line_ends) else 0)
    line_row = np.searchsorted(edges, line_starts, "right") - 1
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends, line_row = (x[has_word] for x in (line_starts, line_ends, line_row))
    _, later = _repeated(mix(span_hashes(data, line_starts, line_ends) + salt[line_row]))
    return {"n_words": np.diff(bounds),
            "word_chars": _sums(~IS_SPACE[data] & ((data & 0xC0) != 0x80), edges),
            "n_symbols": _sums(_IS_SIGN[data], edges),
            "n_dup_lines": np.bincount(line_row[later], minlength=n),
            "n_repeat_words": np.bincount(row[in_window], minlength=n)}


def trigrams(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of every symbol trigram within a text, and the text it lies in."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbols = SYMBOL[data]
    row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    inside = row[:-2] == row[2:]
    return ((symbols[:-2] * N + symbols[1:-1]) * N + symbols[2:])[inside], row[:-2][inside]


@dataclass
class Trigrams:
    """A trigram model: sorted numbers of seen trigrams, and what the others fall back to."""

    seen: np.ndarray
    log_seen: np.ndarray
    log_pair: np.ndarray
    log_backoff: np.ndarray

    def log10(self, numbers: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.seen, numbers), len(self.seen) - 1)
        other = self.log_backoff[numbers // N] + self.log_pair[numbers % (N * N)]
        return np.where(self.seen[place] == numbers, self.log_seen[place], other)


def _discounts(counts: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 1, 2 and 3 or more (index 0: nothing)."""
    n = np.array([np.count_nonzero(counts == k) for k in range(1, 5)], np.float64)
    if not n.all():
        return np.array([0.0, 0.5, 0.75, 1.0])
    y = n[0] / (n[0] + 2 * n[1])
    return np.array([0.0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.05, k)
                            for k in range(1, 4))])


def _smooth(counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the last symbol for each context (row), and each context's backoff."""
    discount = _discounts(counts)[np.minimum(counts, 3).astype(np.int64)]
    total = counts.sum(axis=-1, keepdims=True)
    freed = np.where(total > 0, discount.sum(axis=-1, keepdims=True) / np.maximum(total, 1), 1.0)
    return (counts - discount) / np.maximum(total, 1) + freed * lower, freed


def kneser_ney(seen: np.ndarray, counts: np.ndarray) -> Trigrams:
    """The model of the trigrams ``seen`` (sorted numbers) with their counts."""
    full = np.zeros(N * N * N)
    full[seen] = counts
    full = full.reshape(N, N, N)
    before_pair = np.count_nonzero(full, axis=0).astype(np.float64)
    before_one = np.count_nonzero(before_pair, axis=0).astype(np.float64)
    single, _ = _smooth(before_one, np.full(N, 1 / N))
    pair, _ = _smooth(before_pair, single)
    triple, freed = _smooth(full, pair)
    return Trigrams(seen, np.log10(triple.reshape(-1)[seen]).astype(np.float32),
                    np.log10(pair.reshape(-1)).astype(np.float32),
                    np.log10(freed.reshape(-1)).astype(np.float32))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_number(docs).alias("row"), F.col("doc_id").cast("long"),
                       F.coalesce("lang", F.lit("")).alias("lang"),
                       F.coalesce("text", F.lit("")).alias("text"))


def common_languages(texts: DataFrame) -> tuple[list[str], bool]:
    """Languages with at least the least share of the documents, and whether there are others."""
    sizes = texts.groupBy("lang").agg(F.count("*").alias("n"))
    shared, n = sizes.select(F.sum("n"), F.count("*")).first()
    common = [r["lang"] for r in
              sizes.filter(F.col("n") >= (shared or 0) * MIN_LANGUAGE_SHARE).collect()]
    return common, len(common) < n


def fit(texts: DataFrame) -> dict[str, Trigrams]:
    """A model for each language of ``texts``, which has few of them."""
    def run(batches):
        total: dict[str, np.ndarray] = {}
        for part in in_chunks(batches):
            numbers, row = trigrams(*text_bytes(part.column("text")))
            langs = part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[row]
            for k, name in enumerate(langs.dictionary.to_pylist()):
                total[name] = total.get(name, 0) + np.bincount(numbers[lang == k],
                                                               minlength=N ** 3)
        for name, counts in total.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                names=["lang", "trigram", "n"])

    # At most 1 / MIN_LANGUAGE_SHARE languages of 64^3 trigrams each reach the driver.
    table = (texts.select("lang", "text").mapInArrow(run, "lang string, trigram long, n long")
             .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas())
    models = {}
    for name, own in table.groupby("lang"):
        own = own.sort_values("trigram")
        models[name] = kneser_ney(own["trigram"].to_numpy(), own["n"].to_numpy())
    return models


def rare_surprises(texts: DataFrame) -> DataFrame:
    """``row`` and ``rare_surprise`` by spelling, for texts of any number of languages."""
    def count(batches):
        for part in in_chunks(batches):
            numbers, row = trigrams(*text_bytes(part.column("text")))
            langs = part.column("lang").dictionary_encode()
            found, n = np.unique(langs.indices.to_numpy()[row] * N ** 3 + numbers,
                                 return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [langs.dictionary.take(pa.array(found // N ** 3)), pa.array(found % N ** 3),
                 pa.array(n)], names=["lang", "trigram", "n"])

    def score(own: pa.Table, counts: pa.Table) -> pa.Table:
        out = [pa.table({"row": pa.array([], pa.int64()), "rare_surprise": pa.array([], pa.float64())})]
        if own.num_rows and counts.num_rows:
            counts = counts.sort_by("trigram")
            model = kneser_ney(counts["trigram"].to_numpy(), counts["n"].to_numpy())
            for part in in_chunks(own.to_batches()):
                numbers, row = trigrams(*text_bytes(part.column("text")))
                n = np.bincount(row, minlength=part.num_rows)
                total = np.bincount(row, -model.log10(numbers), part.num_rows)
                out.append(pa.table({"row": part.column("row"), "rare_surprise": pa.array(
                    total / np.maximum(n, 1), mask=n == 0)}))
        return pa.concat_tables(out)

    slices = texts.groupBy("lang").agg(
        (F.sum(F.octet_length("text")) / SLICE_BYTES + 1).cast("long").alias("slices"))
    counts = (texts.select("lang", "text").mapInArrow(count, "lang string, trigram long, n long")
              .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).join(slices, "lang")
              .select("lang", "trigram", "n",
                      F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")))
    placed = texts.join(slices, "lang").select("row", "text", "lang",
                                               (F.col("row") % F.col("slices")).alias("slice"))
    return (placed.groupBy("lang", "slice").cogroup(counts.groupBy("lang", "slice"))
            .applyInArrow(score, "row long, rare_surprise double"))


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SURPRISES = ["surprise", "word_surprise"]


def measured(texts: DataFrame, models: dict[str, Trigrams],
             word_pairs: word_model.WordPairs | None) -> DataFrame:
    """Per document the counts of :func:`measure` and its log10 perplexities.

    ``surprise`` is that of its spelling, ``word_surprise`` that of its words.  They are
    null where the model is not given.
    """
    shared = texts.sparkSession.sparkContext.broadcast((models, word_pairs))

    def run(batches):
        known, word_pairs = shared.value
        for part in in_chunks(batches):
            data, edges = text_bytes(part.column("text"))
            counts = measure(data, edges)
            numbers, row = trigrams(data, edges)
            langs = part.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()
            total = np.full(part.num_rows, np.nan)
            for k, name in enumerate(langs.dictionary.to_pylist()):
                if name in known:
                    own = lang[row] == k
                    total[lang == k] = np.bincount(row[own], -known[name].log10(numbers[own]),
                                                   part.num_rows)[lang == k]
            n = np.bincount(row, minlength=part.num_rows)
            surprise = pa.array(total / np.maximum(n, 1), mask=(n == 0) | np.isnan(total))
            by_words, n_pairs = (word_pairs.surprise(part) if word_pairs else
                                 np.zeros((2, part.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("lang"),
                 *(pa.array(counts[c].astype(np.int64)) for c in _COUNTS), surprise,
                 pa.array(by_words, mask=n_pairs == 0)],
                names=["row", "doc_id", "lang", *_COUNTS, *_SURPRISES])

    return texts.mapInArrow(run, "row long, doc_id long, lang string, "
                            + "".join(f"{c} long, " for c in _COUNTS)
                            + "surprise double, word_surprise double")


def base_failed():
    """The repetition rules, as a column over the counts."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def bands(measures: DataFrame, column: str, deviations: float) -> dict[str, tuple[float, float]]:
    """Lowest and highest usual value of ``column`` per language, from its exact median.

    Values are counted in steps of 0.001, so the medians are those of all
    documents and take a bounded number of rows to find.
    """
    steps = (measures.filter(~base_failed() & F.col(column).isNotNull())
             .groupBy("lang", F.round(F.col(column) * 1000).cast("int").alias("step"))
             .agg(F.count("*").alias("n")).toPandas())
    found = {}
    for name, own in steps.groupby("lang"):
        def middle(values, weights):
            order = np.argsort(values)
            passed = np.cumsum(weights[order])
            return values[order][np.searchsorted(passed, passed[-1] / 2)]

        value, weight = own["step"].to_numpy() / 1000, own["n"].to_numpy()
        median = middle(value, weight)
        reach = max(deviations * middle(np.abs(value - median), weight), LEAST_BAND)
        found[name] = (float(median - reach), float(median + reach))
    return found


def _measures(texts: DataFrame, path: str) -> DataFrame:
    """What :func:`measured` gives, with both perplexities of every text.

    Models that are too large for every task are asked text by text, and what they say of
    words is stored beside ``path``.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common, others = common_languages(texts)
    is_common = F.col("lang").isin(common)
    whole = size <= WHOLE_BYTES
    found = measured(texts, fit(texts.filter(is_common)), word_model.fit(texts) if whole else None)
    if not whole:
        found = found.drop("word_surprise").join(
            word_exchange.surprises(texts, size, f"{path}-words"), "row")
    if others:
        found = (found.join(rare_surprises(texts.filter(~is_common)), "row", "left")
                 .withColumn("surprise", F.coalesce("surprise", "rare_surprise"))
                 .drop("rare_surprise"))
    return found


def judge(docs: DataFrame) -> DataFrame:
    """Per document its counts, ``base_failed``, ``kept`` and both log10 perplexities.

    A null text has no words and fails the base rules.  Documents without a
    language share the model of all others without one.  Repeated rows stay.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "quality_rules")
    _measures(_texts(docs), path).write.parquet(path)
    measures = spark.read.parquet(path)
    by_words = bands(measures, "word_surprise", WORD_DEVIATIONS)
    limits = spark.createDataFrame(
        [(lang, *band, by_words.get(lang, (None, None))[1])
         for lang, band in bands(measures, "surprise", BAND_DEVIATIONS).items()],
        "lang string, low double, high double, words_high double")
    slack = SHORT_TEXT / F.sqrt(F.col("word_chars") + F.lit(1))
    spelled = F.col("surprise").between(F.col("low") - slack, F.col("high") + slack)
    ordered = F.col("word_surprise") <= (F.col("words_high")
                                         + SHORT_WORDS / F.sqrt(F.col("n_words") + F.lit(1)))
    inside = F.coalesce(spelled, F.lit(True)) & F.coalesce(ordered, F.lit(True))
    return (measures.join(F.broadcast(limits), "lang", "left")
            .withColumn("base_failed", base_failed())
            .select("doc_id", *_COUNTS, "base_failed",
                    (~F.col("base_failed") & inside).alias("kept"), "lang", *_SURPRISES, "row"))


def accepted(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that :func:`judge` keeps."""
    return numbered(docs).join(judge(docs).filter("kept").select("row"), "row").select("doc.*")


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by repetition and by the perplexity band of its language."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("row")
