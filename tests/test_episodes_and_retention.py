"""Stretches above a limit and weekly retention against plain loops over made-up rows."""

from __future__ import annotations

import random
from datetime import date, timedelta
from itertools import groupby

import pytest

from cellfeed.operators.episodes import episodes_above
from cellfeed.operators.post_search import search_posts
from cellfeed.plans.user_jobs import weekly_retention


@pytest.mark.parametrize("block_ms", [1, 7, 1000, 10**9])
def test_episodes_do_not_depend_on_blocks(spark, block_ms):
    rng = random.Random(4)
    series = {key: [(ts, rng.choice([1.0, 50.0, 50.5, 99.0])) for ts in sorted(rng.sample(range(-40, 200), n))]
              for key, n in [("10001", 90), ("10002", 1), ("", 30)]}
    series["low"], series["high"] = [(5, 50.0)], [(t, 60.0) for t in range(0, 90, 9)]
    expected = set()
    for key, readings in series.items():
        for high, run in groupby(readings, lambda r: r[1] > 50):
            run = list(run)
            if high:
                expected.add((key, run[0][0], run[-1][0], len(run), max(v for _, v in run), round(sum(v for _, v in run) / len(run), 9)))
    readings = spark.createDataFrame([(k, t, v) for k, rows in series.items() for t, v in rows], "row_key string, ts long, value double")
    found = episodes_above(readings, 50.0, block_ms).collect()
    assert {(*tuple(r)[:5], round(r["mean"], 9)) for r in found} == expected and len(found) == len(expected)
    assert episodes_above(readings.limit(0), 50.0, block_ms).isEmpty()


def test_retention_has_every_week_from_the_first(spark):
    day = 86_400_000
    # Day 4 is the first Monday of the epoch. Nobody is active in the third week, and calls before the epoch count too.
    calls = [("a", 4 * day), ("a", 4 * day), ("a", 25 * day), ("b", 11 * day - 1), ("c", 11 * day), ("d", -4 * day), ("d", -3 * day - 1)]
    found = {tuple(r) for r in weekly_retention(spark.createDataFrame(calls, "uid string, ts long")).collect()}
    week = [date(1969, 12, 22) + timedelta(7 * i) for i in range(6)]
    active = {0: [1, 0, 0, 0, 0, 0], 2: [2, 0, 0, 1], 3: [1, 0, 0]}
    assert found == {(week[c], week[c + i], counts[0], n) for c, counts in active.items() for i, n in enumerate(counts)}
    assert weekly_retention(spark.createDataFrame([], "uid string, ts long")).isEmpty()


def test_search_with_odd_texts(spark):
    posts = [("a", 1, "Rare words, rare!"), ("b", 1, "words"), ("b", 2, "words"), ("c", 9, ""), ("d", 3, "wordsmith été \U0001d54f1")]
    table = spark.createDataFrame(posts, "author string, ts long, content string")
    found = [tuple(r)[:4] for r in search_posts(table, ["RARE rare", "words", "words", "?!", "none", "ÉTÉ"], 2).orderBy("query", "rank").collect()]
    assert found == [("ÉTÉ", 1, "d", 3), ("RARE rare", 1, "a", 1), ("words", 1, "b", 2), ("words", 2, "b", 1)]
    assert search_posts(table.limit(0), ["words"]).isEmpty() and search_posts(table, []).isEmpty()
