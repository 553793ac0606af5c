"""Repair of conversations whose turns are missing, repeated, empty or mislabelled.

A repaired conversation is empty or has an optional system turn and then user
and assistant turns by turns, ending with the assistant.  Every edit has a
price.  The cheapest price from each point on is found from the end backwards;
edits that keep to it link the points of a conversation to a graph.  An audit
is the string of edit letters along a path, and each point of the graph links
on by one edit per letter at most.  Points are ranked by their least audit of
one letter, then two, four and so on, each rank built from two of half the
length, while the links double their reach in step.  Conversations of equal rank
share their audit, which is read along the doubled links once.

Turns are kept in chunks of bounded size.  Most conversations are one chunk.
For a longer one, a chunk is first summed up by what it costs to pass from each
role to each other one, so that only these few numbers run along the whole
conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.session import new_run_dir

#: Turns in a chunk, and about how many bytes of text.
CHUNK_TURNS, CHUNK_BYTES = 4096, 2 << 20

DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
#: Edits in the order of their letters; the end of an audit comes before all.
LETTERS = np.array(["", "D", "I", "K", "R"])
NEVER = 1 << 40

# What a repaired conversation holds so far: nothing, a system turn, or a user
# or assistant turn last.  It may end empty or after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
MAY_END = np.array([True, False, False, True])
#: After a rerole or an insert, which take the role that is due.
DUE = np.array([USER, USER, ASSISTANT, USER])
#: Roles that may follow each other.
LAWFUL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
#: After keeping a turn of another role, system, user or assistant; -1: not allowed.
KEPT = np.array([[-1, -1, -1, -1], [SYSTEM, -1, -1, -1], [USER, USER, -1, USER],
                 [-1, -1, ASSISTANT, -1]])
#: What is known of each chunk: faults, illegal neighbours, distinct turn numbers and the least and
#: greatest, roles at both ends, the price of the edits, their letters, and the turns they leave.
FACTS = {"blank": "long", "duplicate": "long", "truncated": "long", "illegal": "long",
         "numbers": "long", "first_turn": "long", "last_turn": "long", "first_role": "long",
         "last_role": "long", "cost": "long", "audit": "string",
         "repaired": "array<struct<role: string, text: string>>"}
#: Prices of ending after each state.
END_PRICE = np.array([0, 2 * INSERT, INSERT, 0])
REPAIRED = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
NAMES = {USER: "user", ASSISTANT: "assistant"}

BLANK, DUPLICATE, CUT_SHORT = 1, 2, 3


def later_costs(initial: np.ndarray, fault: np.ndarray, bounds: np.ndarray,
                after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cheapest price from each point on, and the least cheapest edit with where it leads.

    Chunk ``c`` holds the turns ``bounds[c]:bounds[c + 1]`` and has one point more
    than turns, each of four states.  ``after`` prices the states at its end; a
    negative price means that the conversation ends there.  Returns prices,
    edits (as places in LETTERS) and points, all flat.
    """
    n = np.diff(bounds)
    first = bounds[:-1] + np.arange(len(n))
    price = np.full((bounds[-1] + len(n), 4), NEVER)
    letter = np.zeros(price.shape, np.int8)
    link = np.arange(price.size).reshape(price.shape)
    last = after[:, 0] < 0
    ends = first + n
    price[ends] = np.where(last[:, None], np.where(MAY_END, 0, NEVER), after)

    def insert(cost: np.ndarray) -> np.ndarray:
        for _ in range(2):
            cost = np.minimum(cost, INSERT + cost[:, DUE])
        return cost

    price[ends[last]] = insert(price[ends[last]])
    open_end = ends[last, None] * 4 + np.arange(4)
    adds = ~MAY_END & np.ones((len(open_end), 1), bool)
    letter.flat[open_end[adds]] = 2
    link.flat[open_end[adds]] = (open_end - np.arange(4) + DUE)[adds]
    for k in range(int(n.max(initial=0)) - 1, -1, -1):
        rows = np.flatnonzero(n > k)
        at, turn = first[rows] + k, bounds[rows] + k
        then = price[at + 1]
        extra = np.where(fault[turn] == CUT_SHORT, TRUNCATED, 0)
        extra[(fault[turn] == BLANK) | (fault[turn] == DUPLICATE)] = NEVER
        kept = KEPT[initial[turn]]
        keep = np.where(kept < 0, NEVER, np.take_along_axis(then, kept, 1)) + extra[:, None]
        rerole = REROLE + extra[:, None] + then[:, DUE]
        best = insert(np.minimum(np.minimum(DELETE + then, keep), rerole))
        own, due = at[:, None] * 4, np.broadcast_to(DUE, best.shape)
        ways = np.stack([DELETE + then, INSERT + best[:, DUE], keep, rerole])
        goes = np.stack([own + 4 + np.arange(4), own + due, own + 4 + kept, own + 4 + due])
        way = (ways == best).argmax(axis=0)
        price[at], letter[at] = best, way + 1
        link[at] = np.take_along_axis(goes, way[None], 0)[0]
    return price.ravel(), letter.ravel(), link.ravel()


def least_audits(letter: np.ndarray, link: np.ndarray, starts: np.ndarray,
                 longest: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The audits from ``starts``: for each the number of its own, and all distinct ones.

    Also returns the points that the paths end in.  An audit is an array of places
    in LETTERS.
    """
    rank, far, links, reach = letter.astype(np.int64), link, [], 1
    while reach < longest:
        links.append(far)
        rank = np.unique(rank * (rank.max() + 1) + rank[far], return_inverse=True)[1]
        far, reach = far[far], 2 * reach
    _, sample, own = np.unique(rank[starts], return_index=True, return_inverse=True)
    path = starts[sample, None]
    for jump in links:
        path = np.concatenate([path, jump[path]], axis=1)
    audits = [row[row > 0] for row in letter[path]]
    return own, far[starts], audits


def repairs(initial: np.ndarray, fault: np.ndarray, bounds: np.ndarray, after: np.ndarray,
            entry: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Audit, price and last state of each chunk that is entered in the state ``entry``.

    Chunks of similar length are handled together, since paths are padded to
    the longest.
    """
    n = np.diff(bounds)
    audits: list[np.ndarray] = [np.zeros(0, np.int8)] * len(n)
    price, leaves = np.zeros(len(n), np.int64), np.zeros(len(n), np.int64)
    classes = np.ceil(np.log2(n + 1)).astype(int)
    for one in np.unique(classes):
        rows = np.flatnonzero(classes == one)
        size = n[rows]
        edges = np.concatenate([[0], np.cumsum(size)])
        turns = np.arange(edges[-1]) + np.repeat(bounds[rows] - edges[:-1], size)
        cost, letter, link = later_costs(initial[turns], fault[turns], edges, after[rows])
        starts = (edges[:-1] + np.arange(len(rows))) * 4 + entry[rows]
        own, ends, found = least_audits(letter, link, starts, 2 * int(size.max()) + 3)
        for row, number in zip(rows.tolist(), own.tolist()):
            audits[row] = found[number]
        price[rows], leaves[rows] = cost[starts] - cost[ends], ends % 4
    return audits, price, leaves


def turn_chunks(turns: DataFrame) -> DataFrame:
    """Conversations as arrays of turns in order: conv_id, chunk, part, turns.

    Turns are in order of ``turn`` with nulls first, then of role and text.
    ``part`` is false for a chunk known to be a whole conversation.  Chunk
    numbers rise along a conversation.
    """
    fields = ["turn", "role", "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, begun = TaskContext.get().partitionId() << 32, None, True

        def packed(table: pa.RecordBatch, edges: list[int], part: list[bool]) -> pa.RecordBatch:
            rows = table.slice(0, edges[-1])
            inner = pa.StructArray.from_arrays([rows.column(f) for f in fields], fields)
            return pa.RecordBatch.from_arrays(
                [rows.column("conv_id").take(pa.array(edges[:-1])),
                 pa.array(np.arange(chunk, chunk + len(part))), pa.array(part),
                 pa.ListArray.from_arrays(pa.array(edges, pa.int32()), inner)],
                names=["conv_id", "chunk", "part", "turns"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = batch if held is None else pa.Table.from_batches(
                [held, batch]).combine_chunks().to_batches()[0]
            codes = table.column("conv_id").dictionary_encode(
                null_encoding="encode").indices.to_numpy()
            starts = np.flatnonzero(np.diff(codes, prepend=-1)).tolist()
            total = np.cumsum(pc.binary_length(table.column("text")).to_numpy())
            edges, part, cut = [0], [], begun
            for first, last in zip(starts, [*starts[1:], table.num_rows]):
                while first < last:
                    before = total[first - 1] if first else 0
                    end = max(first + 1, int(np.searchsorted(total, before + CHUNK_BYTES, "right")))
                    first = min(last, end, first + CHUNK_TURNS)
                    cut = cut or first < last
                    edges.append(first)
                    part.append(cut)
                cut = False
            # The last chunk waits for the rest of its conversation.
            begun = part.pop()
            edges.pop()
            if part:
                yield packed(table, edges, part)
                chunk += len(part)
            held = table.slice(edges[-1])
        if held is not None:
            yield packed(held, [0, held.num_rows], [True])

    key = ["conv_id", "turn", "role"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", F.col("turn").cast("long"),
                         *[F.coalesce(f, F.lit("")).alias(f) for f in ("role", "text")])
            .repartitionByRange(*key, F.substring("text", 1, 64))
            .sortWithinPartitions(*key, "text")
            .mapInArrow(run, f"conv_id {kind}, chunk long, part boolean, "
                             "turns array<struct<turn: long, role: string, text: string>>"))


def _facts(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
    """Role and fault of every turn of a batch of chunks, and the bounds of the chunks."""
    lists = batch.column("turns")
    size = lists.value_lengths().to_numpy()
    bounds = np.concatenate([[0], np.cumsum(size)])
    role, text = (lists.flatten().field(f) for f in ("role", "text"))
    bare = pc.utf8_trim(text, characters=" \t\n\x0b\x0c\r")
    ended = pc.is_in(pc.utf8_slice_codeunits(bare, -1), pa.array([".", "!", "?"], bare.type))
    letters = pa.array(["s", "u", "a"], role.type)
    initial = pc.index_in(pc.utf8_slice_codeunits(role, 0, 1), letters).fill_null(-1).to_numpy() + 1
    chunk = np.repeat(np.arange(len(size)), size)
    names, which = (x.dictionary_encode().indices.to_numpy().astype(np.int64) for x in (role, text))
    key = (chunk * (names.max(initial=0) + 1) + names) * (which.max(initial=0) + 1) + which
    repeat = np.ones(len(key), bool)
    repeat[np.unique(key, return_index=True)[1]] = False
    fresh = batch.column("fresh")
    for k in np.flatnonzero(fresh.is_valid()).tolist():
        repeat[bounds[k]:bounds[k + 1]] = True
        repeat[bounds[k] + np.array(fresh[k].as_py(), np.int64)] = False
    fault = np.where(ended.to_numpy(zero_copy_only=False), 0, CUT_SHORT)
    fault[repeat] = DUPLICATE
    fault[pc.equal(bare, "").to_numpy(zero_copy_only=False)] = BLANK
    return {"initial": initial, "fault": fault, "bounds": bounds}


def _small(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices of at most 2,000 chunks."""
    for batch in batches:
        for first in range(0, batch.num_rows, 2000):
            yield batch.slice(first, 2000)


def _states(column: pa.Array, missing: int) -> np.ndarray:
    """Four numbers per chunk; ``missing`` in all four where there are none."""
    return np.array([x or [missing] * 4 for x in column.to_pylist()], np.int64).reshape(-1, 4)


def _passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What it costs to pass through a chunk from each state to each other one."""
    for batch in _small(batches):
        facts, found = _facts(batch), []
        starts = (facts["bounds"][:-1] + np.arange(batch.num_rows))[:, None] * 4 + np.arange(4)
        for leave in range(4):
            after = np.full((batch.num_rows, 4), NEVER)
            after[:, leave] = 0
            found.append(later_costs(after=after, **facts)[0][starts])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("chunk"),
             pa.array(np.stack(found, axis=2).reshape(-1, 16).tolist(), pa.list_(pa.int64()))],
            names=["conv_id", "chunk", "costs"])


def _from_end(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The price of each state at the end of a chunk; chunks come last first."""
    before, after = None, END_PRICE
    for batch in batches:
        out = []
        for conv_id, costs in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "costs"))):
            last = before != (conv_id,)
            before, after = (conv_id,), END_PRICE if last else after
            out.append([-1] * 4 if last else after.tolist())
            after = np.minimum((np.reshape(costs, (4, 4)) + after).min(axis=1), NEVER)
        yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(out, pa.list_(pa.int64()))],
                                         names=["chunk", "after"])


def _exits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which the least path leaves a chunk, for each state it may enter in."""
    for batch in _small(batches):
        facts, after = _facts(batch), _states(batch.column("after"), -1)
        found = [repairs(after=after, entry=np.full(batch.num_rows, k), **facts)[2]
                 for k in range(4)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("chunk"),
             pa.array(np.stack(found, axis=1).tolist(), pa.list_(pa.int64()))],
            names=["conv_id", "chunk", "exits"])


def _from_start(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The state in which each chunk is entered; chunks come in order."""
    before, state = None, START
    for batch in batches:
        out = []
        for conv_id, exits in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "exits"))):
            state = START if before != (conv_id,) else state
            before = (conv_id,)
            out.append(state)
            state = exits[state]
        yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(out, pa.int64())],
                                         names=["chunk", "entry"])


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each chunk and its turns after them."""
    for batch in _small(batches):
        facts = _facts(batch)
        initial, fault, bounds = (facts[n] for n in ("initial", "fault", "bounds"))
        entry = batch.column("entry").fill_null(START).to_numpy()
        audits, price, _ = repairs(after=_states(batch.column("after"), -1), entry=entry, **facts)
        turns = batch.column("turns").flatten()
        roles, texts = (turns.field(f).to_pylist() for f in ("role", "text"))
        kept = []
        for chunk, (turn, state) in enumerate(zip(bounds[:-1].tolist(), entry.tolist())):
            out = []
            for letter in LETTERS[audits[chunk]].tolist():
                if letter == "K":
                    state = int(KEPT[initial[turn], state])
                    out.append({"role": roles[turn], "text": texts[turn]})
                elif letter != "D":
                    state = int(DUE[state])
                    out.append({"role": NAMES[state], "text": texts[turn] if letter == "R" else ""})
                turn += letter != "I"
            kept.append(out)
        lawful = (KEPT[initial[1:], initial[:-1]] >= 0) & (initial[:-1] > 0)
        lawful[bounds[1:-1] - 1] = True
        number = turns.field("turn")
        valid, value = number.is_valid().to_numpy(zero_copy_only=False), number.fill_null(0).to_numpy()
        new = valid.copy()
        new[1:] &= (value[1:] != value[:-1]) | ~valid[:-1]
        new[bounds[:-1]] = valid[bounds[:-1]]
        chunk = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        *counts, numbered = (np.bincount(chunk[np.flatnonzero(x)], minlength=batch.num_rows) for x in (
            fault == BLANK, fault == DUPLICATE, fault == CUT_SHORT, ~lawful, new, valid))
        # Null turn numbers come first, so the others end the chunk.
        ends = [pa.array(value[at], mask=numbered == 0) for at in (
            np.minimum(bounds[1:] - numbered, bounds[1:] - 1), bounds[1:] - 1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), batch.column("chunk"), batch.column("part"),
             *map(pa.array, counts), *ends, pa.array(initial[bounds[:-1]].astype(np.int64)),
             pa.array(initial[bounds[1:] - 1].astype(np.int64)), pa.array(price),
             pa.array(["".join(LETTERS[a]) for a in audits], pa.string()), pa.array(kept, REPAIRED)],
            names=["conv_id", "chunk", "part", *FACTS])


def _schema(turns: DataFrame, **columns: str) -> str:
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ", ".join(f"{n} {t}" for n, t in {"conv_id": kind, **columns}.items())


def repair(turns: DataFrame) -> DataFrame:
    """Cheapest repair of every conversation: one row per chunk of at most 4,096 turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    turn without text is blank, one whose role and text came earlier is a
    duplicate, and one that does not end in ``.``, ``!`` or ``?`` is truncated;
    only the first fault counts.  Blank and duplicate turns are deleted.
    Keeping a turn is free, rerole costs 1, deletion 2 and an inserted empty turn
    5, and a truncated turn that stays costs 5 more.  Among equally cheap repairs
    the audit that comes first in ASCII order is taken.

    Turns are in order of ``turn``, nulls first, and where it is equal in order of
    role and text.  A null role fits nowhere and a null text is blank.  Turns with
    a null conv_id form one conversation.  No turns give no rows.
    """
    spark = turns.sparkSession
    path = new_run_dir(spark, "turn_repair")
    turn_chunks(turns).write.parquet(f"{path}/chunks")
    chunks = spark.read.parquet(f"{path}/chunks")
    listed = (chunks.filter("part").select("conv_id", "chunk", F.posexplode("turns").alias("pos", "t")))
    fresh = (listed.groupBy("conv_id", "t.role", F.md5("t.text").alias("digest"))
             .agg(F.min(F.struct("chunk", "pos")).alias("first"))
             .groupBy("first.chunk").agg(F.collect_list("first.pos").alias("fresh"))
             .withColumnRenamed("chunk", "of"))
    (chunks.filter("part").join(fresh, F.col("chunk") == F.col("of"), "left").drop("of")
     .withColumn("fresh", F.coalesce("fresh", F.array().cast("array<int>")))
     .write.parquet(f"{path}/parts"))
    parts = spark.read.parquet(f"{path}/parts")
    after = (parts.mapInArrow(_passages, _schema(turns, chunk="long", costs="array<long>"))
             .repartition("conv_id").sortWithinPartitions("conv_id", F.desc("chunk"))
             .mapInArrow(_from_end, "chunk long, after array<long>"))
    parts = parts.join(after, "chunk")
    entry = (parts.mapInArrow(_exits, _schema(turns, chunk="long", exits="array<long>"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
             .mapInArrow(_from_start, "chunk long, entry long"))
    whole = chunks.filter("NOT part").selectExpr(
        "*", "CAST(NULL AS array<int>) AS fresh", "CAST(NULL AS array<long>) AS after",
        "CAST(NULL AS long) AS entry")
    return whole.unionByName(parts.join(entry, "chunk")).mapInArrow(
        _repaired, _schema(turns, chunk="long", part="boolean", **FACTS))


TOTALS = {"gaps": "long", "blank": "long", "duplicate": "long", "truncated": "long",
          "illegal": "long", "cost": "long", "audit": "string", "repaired_sha256": "string"}


def _totals(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its chunks, which come in order."""
    before, row, last, digest, names = None, {}, {}, None, ["conv_id", *TOTALS]

    def closed() -> dict:
        spread = row["high"] - row["low"] + 1 - row["numbers"] if row["numbers"] else 0
        return row | {"gaps": spread, "audit": "".join(row["audit"]),
                      "repaired_sha256": digest.hexdigest()}

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in zip(
            names, [conv_type, *[pa.int64()] * 6, pa.string(), pa.string()])], names=names)

    for batch in batches:
        out, conv_type = [], batch.schema.field("conv_id").type
        for chunk in batch.to_pylist():
            lines = "\n".join(f"{t['role']}:{t['text']}" for t in chunk["repaired"]).encode()
            if before != (chunk["conv_id"],):
                if before:
                    out.append(closed())
                before, last, digest, begun = (chunk["conv_id"],), {}, hashlib.sha256(), False
                row = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost", "numbers"], 0)
                row |= {"conv_id": chunk["conv_id"], "audit": [], "low": None}
            else:
                row["illegal"] += (last["last_role"], chunk["first_role"]) not in LAWFUL
                row["numbers"] -= chunk["first_turn"] is not None and (
                    last["last_turn"] == chunk["first_turn"])
            for name in ("blank", "duplicate", "truncated", "illegal", "cost", "numbers"):
                row[name] += chunk[name]
            row["low"] = chunk["first_turn"] if row["low"] is None else row["low"]
            row["high"] = chunk["last_turn"]
            row["audit"].append(chunk["audit"])
            if chunk["repaired"]:
                digest.update(b"\n" * begun + lines)
                begun = True
            last = chunk
        yield batch_of(out)
    if before:
        yield batch_of([closed()])


def repair_totals(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults, price, audit and a digest of the repaired text of every conversation.

    Columns: conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate, truncated, illegal (neighbours whose roles don't
    follow each other), cost, audit and repaired_sha256 (of ``role:text`` lines).
    Ids in ``conversations`` that have no turns get zeros and empty texts.
    """
    chunks = repair(turns)
    schema = _schema(turns, **TOTALS)
    found = chunks.filter("NOT part").mapInArrow(_totals, schema).union(
        chunks.filter("part").repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
        .mapInArrow(_totals, schema))
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left")
            .select(F.col("id").alias("conv_id"), *[
                F.coalesce(n, F.lit(empty.get(n, 0))).alias(n) for n in TOTALS]))
