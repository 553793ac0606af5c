"""Remove passages that a document shares with an earlier one, by suffix arrays.

A passage is a run of bytes covered by 50-byte strings that also start in a
document with a smaller id.  Equal strings must meet in one task, without
sending every position of every text there.  So each string is represented by
the 16 bytes in it with the smallest hash, its anchor: equal strings have equal
anchors.  Anchors found in one document only are dropped.  The text around the
others goes to the anchor's bucket, where a suffix array over all of it puts
equal strings side by side, and adjacent common prefixes of 50 bytes tell which
are equal.  The marked ranges return to the chunk of text that they came from.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignlens.llm import exchange
from campaignlens.llm.rows import numbered, row_number
from campaignlens.llm.suffixes import common_prefix, suffix_array
from campaignlens.llm.texts import in_chunks, mix, span_hashes, text_bytes

LENGTH = 50
ANCHOR = 16
#: Anchors that one string can have, and bytes of text around one that matter.
CHOICES = LENGTH - ANCHOR + 1
AROUND = ANCHOR + 2 * (CHOICES - 1)

#: A bucket's contexts are sorted in this many groups, by anchor, to bound memory.
GROUPS = 16
#: Bytes of text in a chunk, and of text for every bucket at most.
CHUNK, BUCKET_BYTES = 1 << 20, 8 << 20
#: Compression of text on its way between tasks.
LEVEL = 3

_CONTEXT = np.dtype([("group", "u1"), ("start", "<i4"), ("size", "u1"), ("doc", "<i8"),
                     ("text", "u1", AROUND)])
_RANGE = np.dtype([("start", "<i4"), ("end", "<i4")])
_CHUNK = "chunk long, docs binary, edges binary, text binary, data binary"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and text number of every anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none.view(np.uint64), none
    place = np.arange(len(data) - ANCHOR + 1)
    hashes = span_hashes(data, place, place + ANCHOR)
    least = _smallest(hashes, CHOICES)
    # The largest minimum of the strings around a place is its own hash exactly if one has it.
    edge = np.zeros(CHOICES - 1, np.uint64)
    chosen = ~_smallest(~np.concatenate([edge, least, edge]), CHOICES) == hashes
    row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    at = np.flatnonzero(chosen)
    at = at[row[at] == row[at + ANCHOR - 1]]
    return at, hashes[at], row[at]


def _rows(docs: DataFrame) -> DataFrame:
    return docs.select(row_number(docs).alias("row"),
                       F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text"))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each anchor.

    Anchors are the smallest of many hashes, so their own order would fill the first
    buckets only; they are mixed again.  The last bit is a flag and doesn't count.
    """
    return exchange.by_bucket(mix(hashes | np.uint64(1)), buckets)


def _ask(buckets: int):
    """Distinct anchors of each chunk; the last bit tells whether two of its texts have one."""
    def run(batches):
        for part in in_chunks(batches, size=CHUNK):
            _, hashes, row = anchors(*text_bytes(part.column("text")))
            order = np.lexsort((row, hashes | np.uint64(1)))
            hashes, row = (hashes | np.uint64(1))[order], row[order]
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
            last = np.append(first[1:], len(hashes)) - 1 if len(first) else first
            found = hashes[first] - (row[first] == row[last]).astype(np.uint64)
            bucket = _bucket(found, buckets)
            order = np.argsort(bucket, kind="stable")
            yield exchange.cut(found[order], bucket[order], part.column("row")[0].as_py())
    return run


def _shared_anchors(table: pa.Table) -> pa.Table:
    """Per chunk its anchors that another chunk or another of its texts has too."""
    found, chunk = exchange.joined(table, np.dtype("<u8"))
    order = np.argsort(found)
    found, chunk = found[order], chunk[order]
    plain = found | np.uint64(1)
    same = plain[1:] == plain[:-1]
    shared = np.zeros(len(found), dtype=bool)
    shared[1:] |= same
    shared[:-1] |= same
    shared |= (found & np.uint64(1)) == 1
    return _by_chunk(plain[shared], chunk[shared])


def _by_chunk(records: np.ndarray, chunk: np.ndarray) -> pa.Table:
    order = np.argsort(chunk, kind="stable")
    cut = exchange.cut(records[order], chunk[order], 0)
    return pa.table({"chunk": cut.column("bucket"), "data": cut.column("data")})


def _texts(batches):
    """Chunks of compressed text with the ids and edges of their documents."""
    for part in in_chunks(batches, size=CHUNK):
        data, edges = text_bytes(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("row").slice(0, 1),
             pa.array([part.column("doc").to_numpy().tobytes()], pa.binary()),
             pa.array([edges.tobytes()], pa.binary()),
             pa.array([zstandard.compress(data.tobytes(), LEVEL)], pa.binary()),
             pa.array([None], pa.binary())], names=["chunk", "docs", "edges", "text", "data"])


def _open_chunk(table: pa.Table, kind: np.dtype):
    """The text of a chunk with its documents, and all records that came for it."""
    parts, text = [], None
    for row in table.select(["docs", "edges", "text", "data"]).to_pylist():
        if row["text"] is None:
            parts.append(np.frombuffer(row["data"], kind))
        else:
            text = row
    records = np.concatenate(parts) if parts else np.zeros(0, kind)
    return (np.frombuffer(zstandard.decompress(text["text"]), np.uint8),
            np.frombuffer(text["edges"], np.int64), np.frombuffer(text["docs"], np.int64), records)


def _squeezed(contexts: np.ndarray) -> bytes:
    """Compressed contexts, field by field, since equal fields compress best together."""
    return zstandard.compress(b"".join(contexts[f].tobytes() for f in _CONTEXT.names), LEVEL)


def _unsqueezed(packed: pa.Buffer) -> np.ndarray:
    data, at = zstandard.decompress(packed), 0
    contexts = np.zeros(len(data) // _CONTEXT.itemsize, _CONTEXT)
    for name in _CONTEXT.names:
        field = contexts[name]
        contexts[name] = np.frombuffer(data, field.dtype, field.size, at).reshape(field.shape)
        at += field.nbytes
    return contexts


def _contexts(buckets: int):
    """The text around every shared anchor, for the anchor's bucket."""
    def run(table: pa.Table) -> pa.Table:
        data, edges, docs, shared = _open_chunk(table, np.dtype("<u8"))
        place, hashes, row = anchors(data, edges)
        shared = np.sort(shared)
        if len(shared):
            at = np.minimum(np.searchsorted(shared, hashes | np.uint64(1)), len(shared) - 1)
            pick = shared[at] == hashes | np.uint64(1)
        else:
            pick = np.zeros(len(hashes), dtype=bool)
        start = np.maximum(place - (CHOICES - 1), edges[row])
        end = np.minimum(place + LENGTH, edges[row + 1])
        pick = np.flatnonzero(pick & (end - start >= LENGTH))
        bucket = _bucket(hashes[pick], buckets)
        order = np.lexsort((hashes[pick], bucket))
        pick, bucket = pick[order], bucket[order]
        start, end = start[pick], end[pick]
        records = np.zeros(len(pick), _CONTEXT)
        records["group"] = hashes[pick] % np.uint64(GROUPS)
        records["start"], records["size"], records["doc"] = start, end - start, docs[row[pick]]
        inside = np.arange(AROUND) < (end - start)[:, None]
        around = np.minimum(start[:, None] + np.arange(AROUND), max(len(data) - 1, 0))
        records["text"] = np.where(inside, data[around], 0) if len(pick) else 0
        cut = exchange.cut(records, bucket, table.column("chunk")[0].as_py())
        packed = [_squeezed(np.frombuffer(x.as_buffer(), _CONTEXT)) for x in cut.column("data")]
        return pa.table({"bucket": cut.column("bucket"), "chunk": cut.column("chunk"),
                         "data": pa.array(packed, pa.binary())})
    return run


def repeated_ranges(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of each context covered by strings of an earlier document, and their contexts.

    Contexts that are equal are sorted once, under their smallest document.
    """
    none = np.zeros(0, _RANGE), np.zeros(0, np.int64)
    if not len(contexts):
        return none
    raw = np.concatenate([contexts["size"][:, None], contexts["text"]], axis=1)
    raw = np.ascontiguousarray(raw).view(np.dtype((np.void, AROUND + 1))).reshape(-1)
    _, sample, which = np.unique(raw, return_index=True, return_inverse=True)
    smallest = np.full(len(sample), np.iinfo(np.int64).max)
    np.minimum.at(smallest, which, contexts["doc"])
    size = contexts["size"][sample].astype(np.int64)
    symbols = np.zeros((len(sample), AROUND + 1), np.int16)
    symbols[:, :AROUND] = contexts["text"][sample].astype(np.int16) + 1
    symbols[np.arange(AROUND + 1) >= size[:, None]] = 0
    symbols = symbols.reshape(-1)
    order = suffix_array(symbols, LENGTH)
    text, offset = np.divmod(order, AROUND + 1)
    full = offset + LENGTH <= size[text]
    order, text, offset = order[full], text[full], offset[full]
    new = np.append(True, common_prefix(symbols, order[:-1], order[1:], LENGTH) < LENGTH)
    first = np.minimum.reduceat(smallest[text], np.flatnonzero(new))[np.cumsum(new) - 1]
    earliest = np.full((len(sample), CHOICES + 2), np.iinfo(np.int64).max)
    earliest[text, offset + 1] = first
    gone = earliest[which] < contexts["doc"][:, None]
    context, begin = np.nonzero(gone[:, 1:] & ~gone[:, :-1])
    _, stop = np.nonzero(gone[:, :-1] & ~gone[:, 1:])
    ranges = np.zeros(len(begin), _RANGE)
    ranges["start"] = contexts["start"][context] + begin
    ranges["end"] = contexts["start"][context] + stop - 1 + LENGTH
    return ranges, context


def _compare(table: pa.Table) -> pa.Table:
    """Per chunk the ranges that repeat an earlier document, from one bucket's contexts."""
    parts = [_unsqueezed(x.as_buffer()) for x in table.column("data")]
    chunk = np.repeat(table.column("chunk").to_numpy(), [len(p) for p in parts])
    contexts = np.concatenate(parts)
    found, source = [], []
    for group in range(GROUPS):
        own = np.flatnonzero(contexts["group"] == group)
        ranges, context = repeated_ranges(contexts[own])
        found.append(ranges)
        source.append(chunk[own[context]])
    return _by_chunk(np.concatenate(found), np.concatenate(source))


def _remove(table: pa.Table) -> pa.Table:
    return _without_ranges(table, lambda kept: pa.array(kept, pa.binary()))


def _remove_characters(table: pa.Table) -> pa.Table:
    """Like :func:`_remove`, but as text; a character that lost some of its bytes goes too."""
    return _without_ranges(table, lambda kept: pa.array([k.decode(errors="ignore") for k in kept],
                                                        pa.string()))


def _without_ranges(table: pa.Table, finish) -> pa.Table:
    """What is left of every text of a chunk, and how much went."""
    data, edges, docs, ranges = _open_chunk(table, _RANGE)
    depth = np.bincount(ranges["start"], minlength=len(data) + 1).astype(np.int64)
    depth -= np.bincount(ranges["end"], minlength=len(data) + 1)
    gone = np.cumsum(depth)[:len(data)] > 0
    begins = gone.copy()
    begins[1:] &= ~gone[:-1]
    heads = edges[:-1][np.diff(edges) > 0]
    begins[heads] = gone[heads]
    removed, spans = (np.append(0, np.cumsum(x))[edges] for x in (gone, begins))
    kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(edges, edges[1:])]
    return pa.table({
        "row": table.column("chunk")[0].as_py() + np.arange(len(docs)), "n_bytes": np.diff(edges),
        "n_removed": np.diff(removed), "n_spans": np.diff(spans), "kept": finish(kept)})


def remove_passages(docs: DataFrame, as_text: bool = False) -> DataFrame:
    """Per row of ``docs`` what is left of its text after removing repeated passages.

    Columns: ``row`` (its row number), n_bytes, n_removed,
    n_spans and the bytes ``kept`` (a string with ``as_text``).  A null text counts as empty, a null id as
    the smallest, and rows that share an id as one document.  ``docs`` must be a
    stored table, since it is read three times.
    """
    rows = _rows(docs)
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    shared = (rows.select("row", "text").mapInArrow(_ask(buckets), exchange.SCHEMA)
              .groupBy("bucket").applyInArrow(_shared_anchors, "chunk long, data binary"))
    texts = rows.mapInArrow(_texts, _CHUNK)

    def with_texts(answers: DataFrame) -> DataFrame:
        return texts.unionByName(answers, allowMissingColumns=True).groupBy("chunk")

    ranges = (with_texts(shared).applyInArrow(_contexts(buckets), exchange.SCHEMA)
              .groupBy("bucket").applyInArrow(_compare, "chunk long, data binary"))
    return with_texts(ranges).applyInArrow(
        _remove_characters if as_text else _remove,
        "row long, n_bytes long, n_removed long, n_spans long, kept "
        + ("string" if as_text else "binary"))


def without_passages(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with repeated passages removed from ``text``."""
    kept = remove_passages(docs, as_text=True).select("row", "kept")
    return numbered(docs).join(kept, "row").select(
        F.col("doc").withField("text", F.col("kept")).alias("doc")).select("doc.*")


def remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the bytes that repeat an earlier one, and a digest of the rest."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    ids = docs.select(row_number(docs).alias("row"), "doc_id")
    # The digest is taken before the join, so that no text is shuffled for it.
    left = remove_passages(docs).select(
        "row", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
    return ids.join(left, "row").drop("row")
