"""Graph jobs against brute-force computations, and the estimating jobs against their
stated error bounds."""

from __future__ import annotations

import math
import re

import numpy as np
from pyspark.sql import functions as F

from cellfeed.operators import feed, graph, text
from cellfeed.plans import feed_jobs
from cellfeed.sources.tables import read_table


def _edges(spark, data_dir):
    return feed.live_edges(feed.valid_actions(read_table(spark, data_dir, "feed_actions")))


def test_pagerank_matches_dense_power_iteration(spark, small):
    edges = _edges(spark, small)
    got = {r.user: r.score for r in graph.pagerank(edges).collect()}
    pairs = {(r.follower, r.author) for r in edges.collect() if r.follower != r.author}
    nodes = sorted({u for p in pairs for u in p})
    idx = {u: i for i, u in enumerate(nodes)}
    n = len(nodes)
    out = np.zeros(n)
    for a, _ in pairs:
        out[idx[a]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        nxt = np.full(n, (1 - 0.85) / n + 0.85 * rank[out == 0].sum() / n)
        for a, b in pairs:
            nxt[idx[b]] += 0.85 * rank[idx[a]] / out[idx[a]]
        done = np.abs(nxt - rank).max() < 1e-12
        rank = nxt
        if done:
            break
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    assert max(abs(got[u] - rank[idx[u]]) for u in nodes) < 1e-7


def test_components_of_a_small_graph(spark):
    # Made-up users: two groups and a lone self-follower.
    edges = spark.createDataFrame([("b", "a"), ("c", "b"), ("x", "y"), ("s", "s")], "follower string, author string")
    got = {r.user: (r.component, r.size) for r in graph.connected_components(edges).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "x": ("x", 2), "y": ("x", 2), "s": ("s", 1)}


def test_reach_counts_every_hop(spark):
    edges = spark.createDataFrame([("f1", "a"), ("f2", "a"), ("g1", "f1"), ("a", "g1"), ("h", "g1")],
                                  "follower string, author string")
    src = spark.createDataFrame([("a",)], "source string")
    got = [(r.hop, r.new_users, r.total) for r in graph.reach_within_hops(edges, src, 3).orderBy("hop").collect()]
    assert got == [(1, 2, 2), (2, 1, 3), (3, 1, 4)]


def test_approx_distinct_followers_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    est = {r.author: r.est_followers for r in feed_jobs.approx_distinct_followers(spark, data_dir).collect()}
    calls = feed.edge_calls(feed.valid_actions(read_table(spark, data_dir, "feed_actions")))
    exact = {r.author: r.n for r in calls.where("action = 'follow'").groupBy("author")
             .agg(F.countDistinct("follower").alias("n")).collect()}
    assert set(est) == set(exact)
    for a, n in exact.items():
        assert abs(est[a] - n) <= (0.05 * n if n >= 1000 else 50)


def test_approx_post_length_quantiles_within_rank_error(spark, small):
    got = {r.client: r for r in feed_jobs.approx_post_length_quantiles(spark, small).collect()}
    pubs = (feed.valid_actions(read_table(spark, small, "feed_actions")).where("action = 'publish'")
            .dropDuplicates(["seq"]).select("client", F.length("content").alias("n")).collect())
    groups = {}
    for r in pubs:
        groups.setdefault(r.client, []).append(r.n)
    assert set(got) == set(groups)
    for client, lens in groups.items():
        lens = sorted(lens)
        n = len(lens)
        assert got[client].n == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            v = got[client][name]
            lo = sum(1 for x in lens if x < v)
            hi = sum(1 for x in lens if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_every_frequent_word_is_found(spark):
    lines = spark.createDataFrame([(" ".join(f"w{k}" for k in range(30)),)] * 50 + [("rare",)], "value string")
    assert {r.word: r.est_count for r in text.heavy_words(lines).collect()} == {f"w{k}": 50 for k in range(30)}
