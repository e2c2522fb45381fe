"""Mixes of sources against targets shared round by round. All documents are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cellfeed.llm.fair_mixing import mix_sources

DOCS = "doc_id long, source string, n long, size string"


def targets_by_rounds(sizes: dict) -> dict:
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, left, sharing = {}, sum(sizes.values()), set(sizes)
    while sharing:
        level = left / sum(weight[s] for s in sharing)
        full = {s for s in sharing if weight[s] * level > 3 * sizes[s]}
        if not full:
            return targets | {s: weight[s] * level for s in sharing}
        targets |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        sharing -= full
    return targets


@pytest.mark.parametrize("scales", [[1, 1, 1, 1, 1], [1, 50, 2000, 3, 0]])
def test_sources_come_near_their_targets(spark, scales):
    rng = random.Random(1)
    names = ["a", "b", "é", "", None]
    rows = [(k, names[k % 5], rng.randrange(20) * scales[k % 5], "x") for k in range(3000)] + [(None, "a", 5, "x"), (7, "a", 5, "x"), (7, "a", None, "x")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs, F.col("n")).collect()
    sizes = {s: sum(r[2] or 0 for r in rows if r[1] == s) for s in names}
    wanted = targets_by_rounds(sizes)
    assert Counter((r["doc_id"], r["size"]) for r in mixed) == Counter((r[0], r[2] or 0) for r in rows)
    for source in names:
        own = [r for r in mixed if r["source"] == source]
        assert {(r["source_size"], round(r["target"], 3)) for r in own} == {(sizes[source], round(wanted[source], 3))}
        assert abs(sum(r["size"] * len(r["finish_times"]) for r in own) - wanted[source]) <= 2 * max(r["size"] for r in own)
        assert all(len(r["finish_times"]) <= 3 for r in own)
    assert sorted(map(tuple, mixed), key=str) == sorted(map(tuple, mix_sources(docs.repartition(5), F.col("n")).collect()), key=str)
    # Any beginning of the mix holds the sources in proportion.
    order = sorted((time, r["source"] or "", r["size"]) for r in mixed for time in r["finish_times"] if r["source"] in ("a", "b"))
    half = order[:len(order) // 2]
    share = sum(size for _, source, size in half if source == "a") / sum(size for _, _, size in half)
    assert abs(share - wanted["a"] / (wanted["a"] + wanted["b"])) < 0.05


def test_nothing_to_mix(spark):
    assert mix_sources(spark.createDataFrame([], DOCS), F.col("n")).count() == 0
    assert [r["finish_times"] for r in mix_sources(spark.createDataFrame([(1, None, 0, "x")], DOCS), F.col("n")).collect()] == [[]]
