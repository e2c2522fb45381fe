"""Repairs of conversations against a search over all edits. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from cellfeed.llm.turn_repair import repair_digests, repair_turns

TURNS = "conv_id long, turn long, role string, text string, position string"
ANSWER = {"user": "assistant", "assistant": "user"}


def faults(turns: list[tuple[str, str]]) -> list[str]:
    found, seen = [], set()
    for role, text in turns:
        words = text.strip(" \t\n\x0b\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "fine" if words[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(turns: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, letters and hash of the first cheapest repair, by a search in order of cost and letters."""
    kinds, done = faults(turns), set()
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, last, lines = heapq.heappop(heap)
        if at == len(turns) and last in ("", "assistant"):
            return cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()
        if (at, last) in done:
            continue
        done.add((at, last))
        due = ANSWER.get(last, "user")
        heapq.heappush(heap, (cost + 5, audit + "I", at, due, (*lines, due + ":")))
        if at < len(turns):
            (role, text), kind = turns[at], kinds[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, last, lines))
            if kind in ("fine", "truncated"):
                extra = 5 if kind == "truncated" else 0
                heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, due, (*lines, due + ":" + text)))
                if role == due or (role == "system" and not last):
                    heapq.heappush(heap, (cost + extra, audit + "K", at + 1, role, (*lines, role + ":" + text)))


@pytest.mark.parametrize("chunk_turns", [1 << 18, 3])
def test_repairs_are_the_cheapest_and_first(spark, chunk_turns):
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "system", "tool", " ", ""], ["Yes.", "No!", "cut off", "", " \n", "😀?", "a: b."]
    rows = [(conv, rng.choice([None, *range(12)]), rng.choice(roles[:2] * 4 + roles), rng.choice(texts), "x") for conv in range(80) for _ in range(rng.randrange(1, 14))]
    rows += [(None, 1, None, "Hello.", "x"), (None, 1, "user", None, "x"), (None, 3, "assistant", "Hi.", "x"), (200, None, "user", "One.", "x"), (201, 0, "user", "Hm. " * 50_000, "x")]
    rows += [(202, k, "user" if k % 2 else "assistant", f"{k}.", "x") for k in range(40)]
    edits, summaries = repair_turns(spark.createDataFrame(rows, TURNS), chunk_turns)
    digests = {r["conv_id"]: r for r in repair_digests(edits).collect()}
    found = {r["conv_id"]: r for r in summaries.collect()}
    assert set(found) == set(digests) == {r[0] for r in rows}
    for conv, summary in found.items():
        own = sorted((t is not None, t or 0, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in rows if c == conv)
        turns, numbers = [(r, x) for _, _, r, x in own], [t for known, t, _, _ in own if known]
        kinds = faults(turns)
        assert (summary["cost"], digests[conv]["audit"], digests[conv]["repaired_sha256"]) == cheapest(turns)
        assert [summary[k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        assert summary["gaps"] == (max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0)
        initials = [r[:1] for r, _ in turns]
        assert summary["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and summary["n_turns"] == len(turns)


def test_edits_keep_the_turns_they_name(spark):
    rows = [(1, 0, "user", "Hello.", "x"), (1, 1, "user", "Hello.", "x"), (1, 2, "user", "Still there?", "x")]
    edits, _ = repair_turns(spark.createDataFrame(rows, TURNS))
    assert [tuple(r) for r in edits.orderBy("position", "part").collect()] == [
        (1, 0, 0, "K", 0, "user", "Hello."), (1, 1, 0, "D", 1, "user", "Hello."), (1, 2, 0, "R", 2, "assistant", "Still there?")]


def test_no_turns_no_repairs(spark):
    edits, summaries = repair_turns(spark.createDataFrame([], TURNS))
    assert edits.count() == summaries.count() == repair_digests(edits).count() == 0
