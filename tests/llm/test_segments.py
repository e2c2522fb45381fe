"""Maximal scoring segments against their definition, and on long texts."""

from __future__ import annotations

import random
import time

import numpy as np

from cellfeed.llm.toxic_segments import maximal_segments


def by_definition(scores: list[int], low: int, high: int) -> list[tuple[int, int, float]]:
    """The best segment, shortest and then first of equals, and those on either side of it."""
    found = [(-sum(scores[a:b]), b - a, a) for a in range(low, high) for b in range(a + 1, high + 1) if sum(scores[a:b]) > 0]
    if not found:
        return []
    score, length, first = min(found)
    return by_definition(scores, low, first) + [(first, first + length, float(-score))] + by_definition(scores, first + length, high)


def test_segments_match_their_definition():
    rng = random.Random(6)
    for _ in range(300):
        scores = [rng.randrange(-6, 6) for _ in range(rng.randrange(14))]
        assert maximal_segments(np.array(scores, float)) == by_definition(scores, 0, len(scores))


def test_many_gains_take_linear_time():
    n = 100_000
    rising, falling = np.tile([3.0, -1.0], n), np.tile([1.0, -3.0], n)
    start = time.perf_counter()
    assert len(maximal_segments(rising)) == 1 and len(maximal_segments(falling)) == n
    assert time.perf_counter() - start < 5
