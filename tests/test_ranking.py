"""Ranks and running aggregates agree with a brute-force computation whichever way the rows
are cut into blocks, including a hot group that holds most rows."""

from __future__ import annotations

import random

import pytest

from cellfeed.operators import ranking


@pytest.fixture(params=["one_block", "inline_bounds", "range_sort"])
def blocks(request, monkeypatch):
    if request.param == "inline_bounds":
        monkeypatch.setattr(ranking, "ROWS_PER_BLOCK", 40)
    elif request.param == "range_sort":
        monkeypatch.setattr(ranking, "ROWS_PER_BLOCK", 40)
        monkeypatch.setattr(ranking, "MAX_INLINE_BLOCKS", 1)
    return request.param


def _data(seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(600):
        g = "hot" if rnd.random() < 0.6 else f"g{rnd.randint(0, 9)}"
        v = None if rnd.random() < 0.2 else rnd.randint(-50, 50)
        rows.append((g, i * 7 + rnd.randint(0, 3) * 0, v))
    return rows


def test_running_sum_and_top2(spark, blocks):
    rows = _data()
    df = spark.createDataFrame(rows, "g string, at long, v long")
    got_sum = {(r.g, r.at): r.s for r in ranking.running_sum(
        df.fillna(0, ["v"]), ["g"], [("at", True)], "v", "s").collect()}
    got_max = {(r.g, r.at): r.m for r in ranking.running_max(df, ["g"], [("at", True)], "v", "m").collect()}
    got_top = {(r.g, r.at): (r.m1, r.m2) for r in ranking.running_top2(
        df, ["g"], [("at", True)], "v", "m1", "m2").collect()}
    seen: dict[str, list] = {}
    for g, at, v in sorted(rows, key=lambda r: (r[0], r[1])):
        seen.setdefault(g, []).append(v)
        vals = [x for x in seen[g] if x is not None]
        top = sorted(vals, reverse=True)
        assert got_sum[(g, at)] == sum(vals)
        assert got_max[(g, at)] == (max(vals) if vals else None)
        assert got_top[(g, at)] == (top[0] if top else None, top[1] if len(top) > 1 else None)


def test_descending_running_top2(spark, blocks):
    rows = _data(5)
    df = spark.createDataFrame(rows, "g string, at long, v long")
    got = {(r.g, r.at): r.m1 for r in ranking.running_top2(df, ["g"], [("at", False)], "v", "m1", "m2").collect()}
    for g, at, _ in rows:
        later = [v for gg, a, v in rows if gg == g and a >= at and v is not None]
        assert got[(g, at)] == (max(later) if later else None)


def test_global_and_group_rank(spark, blocks):
    rows = _data(7)
    df = spark.createDataFrame(rows, "g string, at long, v long")
    ranked = {r.at: r.rank for r in ranking.global_rank(df, [("at", False)]).collect()}
    assert [ranked[a] for a in sorted(ranked, reverse=True)] == list(range(1, len(rows) + 1))
    grouped = {(r.g, r.at): r.rank for r in ranking.group_rank(df, ["g"], [("at", True)]).collect()}
    for g in {r[0] for r in rows}:
        ats = sorted(a for gg, a, _ in rows if gg == g)
        assert [grouped[(g, a)] for a in ats] == list(range(1, len(ats) + 1))
