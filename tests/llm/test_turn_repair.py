"""Conversation repair against a search through all edits.  All turns are made up for the test."""

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from campaignlens.llm import turn_repair
from campaignlens.llm.turn_repair import repair_totals

LEGAL = {"su", "ua", "au"}


def cheapest(turns):
    """Price, audit and lines of the best repair, by uniform-cost search over (price, audit)."""
    faults, seen = [], set()
    for _, role, text in turns:
        bare = (text or "").strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role or "", text) in seen
                      else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role or "", text))
    queue, done = [(0, "", 0, "", ())], set()
    while queue:
        cost, audit, at, last, lines = heapq.heappop(queue)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(turns) and last in ("", "a"):
            return faults, cost, audit, "\n".join(lines)
        due = "assistant" if last == "u" else "user"
        heapq.heappush(queue, (cost + 5, audit + "I", at, due[0], (*lines, due + ":")))
        if at == len(turns):
            continue
        _, role, text = turns[at]
        heapq.heappush(queue, (cost + 2, audit + "D", at + 1, last, lines))
        if faults[at] in ("blank", "duplicate"):
            continue
        extra = 5 * (faults[at] == "truncated")
        heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, due[0], (*lines, f"{due}:{text}")))
        first = (role or "")[:1]
        if first and (last + first in LEGAL or not last and first in "su"):
            heapq.heappush(queue, (cost + extra, audit + "K", at + 1, first, (*lines, f"{role}:{text}")))


def expected(rows):
    talks = defaultdict(list)
    for conv, turn, role, text in rows:
        talks[conv].append((turn, role, text))
    for conv, turns in talks.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
        faults, cost, audit, text = cheapest(turns)
        numbers = {t for t, _, _ in turns if t is not None}
        initials = [(r or " ")[:1] for _, r, _ in turns]
        yield (conv, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
               *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
               sum(a + b not in LEGAL for a, b in zip(initials, initials[1:])), cost, audit,
               hashlib.sha256(text.encode()).hexdigest())


def made_up(rng, conv, n):
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    for k in range(n):
        role = ["user", "assistant"][k % 2] if rng.random() < 0.7 else rng.choice(roles)
        text = rng.choice(["Yes.", "No!", "", None, " \n", "cut of", f"Word {rng.randint(0, 9)}?"]
                          ) if rng.random() < 0.5 else f"Über {k}. "
        yield conv, rng.choice([k, k, k, None, k // 2]), role, text


@pytest.mark.parametrize("limit", [4096, 3])
def test_equals_search_through_all_edits(spark, monkeypatch, limit):
    monkeypatch.setattr(turn_repair, "CHUNK_TURNS", limit)
    rng = random.Random(limit)
    rows = [r for conv in range(250) for r in made_up(rng, conv, rng.randint(1, 12))]
    rows += [r for conv in (None, 900) for r in made_up(rng, conv, 60)]
    table = spark.createDataFrame([(*r, 0) for r in rows],
                                  "conv_id long, turn long, role string, text string, chunk int")
    found = [tuple(r) for r in repair_totals(table).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)


def test_conversations_without_turns(spark):
    schema = "conv_id string, turn int, role string, text string"
    none, ids = spark.createDataFrame([], schema), spark.createDataFrame([("x",)], "conv_id string")
    assert repair_totals(none).count() == 0
    (row,) = repair_totals(none, ids).collect()
    assert tuple(row) == ("x", 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def test_long_conversation(spark):
    turns = [("a", k, ["user", "assistant"][k % 2], f"Turn {k}." if k % 50 else "x" * 9000) for k in range(9000)]
    schema = "conv_id string, turn int, role string, text string"
    (row,) = repair_totals(spark.createDataFrame(turns, schema)).collect()
    assert (row.conv_id, row.gaps, row.duplicate, row.truncated, row.illegal) == ("a", 0, 179, 1, 0)
    assert re.fullmatch("[DIKR]{9000,}", row.audit)
