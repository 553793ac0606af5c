"""Packing with the least slack: documents fill windows of fixed length to the brim.

Each window starts with the longest piece left.  A subset-sum over the lengths
of the others, kept as the bits of one number, finds what fills the rest most
closely, and the sums kept on the way tell how many pieces of each length that
takes.  The same filling is repeated for as many windows as there are pieces
for it, so planning depends on the lengths that occur and not on the number of
documents.  Where no choice fills a window, the longest other piece is cut to
close the gap; only the last window needs padding.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaignlens.llm.texts import in_chunks, text_bytes
from campaignlens.llm.tokens import library_encoder, tokenizer_path
from campaignlens.session import new_run_dir

WINDOW = 4096
END_ID = 2

#: Bits for the rank of a piece among those of its length, in a slot's sort key.
RANK_BITS = 40


def closest_fill(room: int, lengths: list[int], counts: dict[int, int]) -> Counter:
    """How many pieces of each length sum to ``room``, or come closest below it.

    ``lengths`` are those to use of ``counts``, in rising order.
    """
    sums, steps, mask = 1, [], (2 << room) - 1
    for length in reversed(lengths[:bisect.bisect(lengths, room)]):
        left, copies = min(counts[length], room // length), 1
        while left and not sums >> room:
            copies = min(copies, left)
            steps.append((length, copies, sums))
            sums |= sums << length * copies & mask
            left, copies = left - copies, 2 * copies
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, Counter()
    for length, copies, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += copies
            total -= length * copies
    return chosen


def plan(counts: dict[int, int], window: int = WINDOW) -> np.ndarray:
    """Slots for ``counts[length]`` pieces of each length up to ``window``.

    A row holds: cut, length, rank, count, start, size, sequence, offset.  It
    gives the pieces ``rank .. rank + count`` of a length one place each in the
    sequences from ``sequence`` on, with their ``size`` tokens from ``start``.
    ``cut`` numbers the parts of a piece; most have only part 0.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    runs = {length: [(0, length, 0, n, 0)] for length, n in left.items()}
    lengths = sorted(left)
    slots, sequence = [], 0

    def place(length: int, repeats: int, size: int, offset: int) -> None:
        """Put the next ``size`` tokens of ``repeats`` pieces with ``length`` tokens left."""
        left[length] -= repeats
        first = sequence
        while repeats:
            cut, source, rank, have, start = runs[length].pop()
            used = min(have, repeats)
            slots.append((cut, source, rank, used, start, size, first, offset))
            if used < have:
                runs[length].append((cut, source, rank + used, have - used, start))
            if size < length:
                if not left[length - size]:
                    bisect.insort(lengths, length - size)
                left[length - size] += used
                runs.setdefault(length - size, []).append(
                    (cut + 1, source, rank, used, start + size))
            repeats, first = repeats - used, first + used
        if not left[length]:
            del lengths[bisect.bisect_left(lengths, length)]

    while lengths:
        longest = lengths[-1]
        left[longest] -= 1
        chosen = closest_fill(window - longest, lengths, left)
        left[longest] += 1
        chosen[longest] += 1
        gap = window - sum(length * n for length, n in chosen.items())
        donor = next((length for length in reversed(lengths) if left[length] > chosen[length]),
                     0) if gap else 0
        needs = chosen + Counter([donor] if donor else [])
        repeats = min(left[length] // n for length, n in needs.items())
        offset = 0
        for length, n in chosen.items():
            for _ in range(n):
                place(length, repeats, length, offset)
                offset += length
        if donor:
            place(donor, repeats, gap, offset)
        sequence += repeats
    return np.array(slots, np.int64).reshape(-1, 8)


def token_pieces(docs: DataFrame, tokenizer: str, window: int = WINDOW,
                 end_id: int = END_ID) -> DataFrame:
    """The token ids of every document, cut where it is longer than ``window``.

    Columns: doc_id, start, length, doc_tokens, and the 16-bit ids as bytes.  A
    null text counts as empty and leaves the closing ``end_id`` alone.
    """
    def run(batches):
        coder = library_encoder(tokenizer, ignore_case=True, drop_space=True)
        for part in in_chunks(batches):
            ids, bounds = coder.encode(*text_bytes(part.column("text")))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u2")
            bounds = bounds + np.arange(len(bounds))
            size = np.diff(bounds)
            pieces = -(-size // window)
            row = np.repeat(np.arange(len(size)), pieces)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            edges = np.append(bounds[row] + start, len(ids))
            packed = pa.Array.from_buffers(pa.binary(), len(row), [
                None, pa.py_buffer((2 * edges).astype(np.int32)), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row)), pa.array(start),
                 pa.array(np.diff(edges)), pa.array(size[row]), packed],
                names=["doc_id", "start", "length", "doc_tokens", "ids"])

    return (docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary"))


def with_ranks(pieces: DataFrame) -> DataFrame:
    """The pieces with their ``rank``, from 0, among those of the same length.

    Ranks are counted in groups dealt by hash and shifted by the size of the
    groups before, so a length that most pieces share fills many tasks.
    """
    groups = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(groups)))
    sizes = dealt.groupBy("length", "group").agg(F.count("*").alias("n"))
    before = sizes.select("length", "group", (F.sum("n").over(
        Window.partitionBy("length").orderBy("group")) - F.col("n")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "start", "ids"))
    return (dealt.withColumn("own", own).join(before, ["length", "group"])
            .withColumn("rank", F.col("own") - 1 + F.col("before")).drop("own", "before", "group"))


def _slot_keys(cut: np.ndarray | int, length: np.ndarray, rank: np.ndarray) -> np.ndarray:
    return ((np.int64(cut) << 16) + length << RANK_BITS) + rank


def pack_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW,
                   end_id: int = END_ID) -> DataFrame:
    """All documents' token ids, placed in sequences of at most ``window`` tokens.

    One row per piece: doc_id, start (in the document), length, ids_crc32,
    doc_tokens, sequence_id, offset (in the sequence) and the 16-bit ids.
    Documents with a null id or a repeated one are packed like all others, an
    empty or null text as its closing id alone, and no documents give no rows.
    Columns other than doc_id and text are ignored.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "slack_packing")
    token_pieces(docs, tokenizer, window, end_id).write.parquet(path)
    pieces = spark.read.parquet(path)
    slots = plan({r["length"]: r["n"] for r in
                  pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}, window)
    keys = _slot_keys(slots[:, 0], slots[:, 1], slots[:, 2])
    order = np.argsort(keys)
    shared = spark.sparkContext.broadcast((keys[order], slots[order]))

    def run(batches):
        keys, slots = shared.value
        for part in in_chunks(batches, "ids"):
            length, rank = (part.column(n).to_numpy() for n in ("length", "rank"))
            row, cut = np.arange(part.num_rows), 0
            while len(row):
                at = np.searchsorted(keys, _slot_keys(cut, length[row], rank[row]), "right") - 1
                _, source, first, count, start, size, sequence, offset = slots[at].T
                ahead = rank[row] - first
                used = (slots[at, 0] == cut) & (source == length[row]) & (ahead < count)
                row, at, start, size = row[used], at[used], start[used], size[used]
                ids = [part.column("ids")[i].as_buffer()[2 * a:2 * (a + n)]
                       for i, a, n in zip(row.tolist(), start.tolist(), size.tolist())]
                crc = [zlib.crc32(np.frombuffer(x, "<u2").astype("<u4")) for x in ids]
                take = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(take),
                     pa.array(part.column("start").to_numpy()[row] + start), pa.array(size),
                     pa.array(crc, pa.int64()), part.column("doc_tokens").take(take),
                     pa.array((sequence + ahead)[used]), pa.array(offset[used]),
                     pa.array([x.to_pybytes() for x in ids], pa.binary())],
                    names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                           "offset", "ids"])
                cut += 1

    return with_ranks(pieces).mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
             "sequence_id long, offset long, ids binary")


def packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 4,096 tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json")).drop("ids")
