"""Hard negatives against scores of all pairs. All vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellfeed.llm import hard_negatives
from cellfeed.llm.hard_negatives import MultiIndex, fit_codebook, mine_hard_negatives

ITEMS = "vec_id long, embedding array<float>, label int, rank string"


def all_pairs(rows: list[tuple]) -> list[tuple]:
    known = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, v, label, _ in rows
             if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for anchor, label, vector in {i: (i, label, v) for i, label, v in sorted(known, reverse=True) if i % 10 == 0}.values():
        ranked = sorted((-score(vector, v), i, other) for i, other, v in known)
        for p, (near, positive, _) in enumerate([r for r in ranked if r[2] == label and r[1] != anchor][:5]):
            inside = [(i, -s) for s, i, other in ranked if other != label and -30 * near <= -100 * s <= -90 * near]
            found += [(anchor, positive, k + 1, i, -near, s, p + 1) for k, (i, s) in enumerate(inside[:10])]
    return sorted(found)


@pytest.mark.parametrize("scale, block", [(1.0, 1 << 14), (3e5, 7)])
def test_negatives_match_all_pairs(spark, monkeypatch, scale, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", block)
    rng = random.Random(2)
    centres = [[rng.gauss(0, 1) for _ in range(7)] for _ in range(5)]
    rows = [(i, [scale * (c + rng.gauss(0, 0.4)) for c in rng.choice(centres)], rng.randrange(3), "x") for i in range(300)]
    rows += [(301, rows[10][1], 1, "x"), (301, rows[10][1], 1, "x"), (310, None, 1, "x"), (320, [1.0, None], 1, "x"), (330, [math.nan] * 7, 1, "x"),
             (340, [math.inf] * 7, 2, "x"), (350, rows[0][1], None, "x"), (None, rows[0][1], 1, "x"), (360, [], 1, "x"), (370, [scale, 2 * scale], 0, "x"), (380, [0.0] * 7, 9, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, ITEMS).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == all_pairs(rows)


def test_cells_come_by_falling_bound_and_the_search_ends_early():
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(centre, 0.1, (500, 8)) for centre in (-40, 0, 40)])
    index = MultiIndex(np.arange(1500), np.zeros(1500), vectors, [fit_codebook(h, 6) for h in (vectors[:, :4], vectors[:, 4:])])
    query, seen, scored = vectors[-1], 0, []
    for bound, rows in index.cells(query):
        assert (index.vectors[rows] @ query <= bound + 1e-6).all() and (not scored or bound <= scored[-1])
        scored.append(bound)
        seen += rows.stop - rows.start
    assert seen == 1500
    looked = []
    index.best(query, lambda rows: looked.append(rows.stop - rows.start) or np.ones(rows.stop - rows.start, bool), [(0, 10**9)], 3)
    assert sum(looked) <= 1000


def test_no_vectors_no_negatives(spark):
    assert mine_hard_negatives(spark.createDataFrame([], ITEMS), F.lit(True)).count() == 0
