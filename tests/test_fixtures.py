"""Small hand-built scenarios for the cell store, the feed, text splitting, pairs, JSON
people, message codecs and JDBC range reads. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from cellfeed.functions.codec import decode_int32, encode_int32
from cellfeed.operators import cells, feed, records, text
from cellfeed.plans.feed_jobs import author_posts
from cellfeed.sources.tables import CELL_DELETES, CELL_PUTS, FEED_ACTIONS, TABLE_FAMILIES

FAMILIES = [("station", "info", 1), ("t", "info", 2), ("goods", "info", 1), ("goods", "meta", 1)]


def _families(spark):
    return spark.createDataFrame(FAMILIES, TABLE_FAMILIES)


def _puts(spark, rows):
    return spark.createDataFrame(rows, CELL_PUTS)


def _deletes(spark, rows):
    return spark.createDataFrame(rows, CELL_DELETES)


def _cells(df):
    return sorted((r.row_key, r.family, r.qualifier, r.ts, r.value) for r in df.collect())


STATIONS = [(1, "station", "10001", "info", "pm", 1, "18"), (3, "station", "10001", "info", "noise", 2, "61"),
            (5, "station", "10002", "info", "pm", 3, "27.5"), (7, "station", "10002", "info", "noise", 4, "39"),
            (9, "station", "10003", "info", "pm", 5, "12"), (11, "station", "10003", "info", "noise", 6, "66")]


def test_stations_scan_delete_and_lookup(spark):
    puts = _puts(spark, STATIONS)
    store = cells.build_store(puts, _deletes(spark, []), _families(spark))
    assert len(_cells(cells.newest(store))) == 6
    deleted = cells.build_store(puts, _deletes(spark, [(12, "station", "row", "10001", None, None, None)]),
                                _families(spark))
    got = _cells(deleted)
    assert len(got) == 4 and all(r[0] != "10001" for r in got)
    row = {r[2]: r[4] for r in got if r[0] == "10002"}
    assert row == {"noise": "39", "pm": "27.5"}


VERSIONS = [(1, "t", "r", "info", "c", 10, "a"), (3, "t", "r", "info", "c", 30, "b"),
            (5, "t", "r", "info", "c", 20, "c"), (7, "t", "r", "info", "c", 30, "d")]


def test_versions_limit_lookup_and_column_delete(spark):
    store = cells.build_store(_puts(spark, VERSIONS), _deletes(spark, []), _families(spark))
    assert [(r[3], r[4]) for r in _cells(store)] == [(20, "c"), (30, "d")]
    assert [r[4] for r in _cells(cells.newest(store))] == ["d"]
    at = {t: [r[4] for r in _cells(store.where(F.col("ts") == t))] for t in (20, 10, 25)}
    assert at == {20: ["c"], 10: [], 25: []}
    gone = cells.build_store(_puts(spark, VERSIONS), _deletes(spark, [(8, "t", "column", "r", "info", "c", None)]),
                             _families(spark))
    assert _cells(gone) == []


def test_delete_hides_only_earlier_puts(spark):
    puts = _puts(spark, [(1, "t", "r", "info", "c", 10, "old"), (5, "t", "r", "info", "c", 5, "later")])
    store = cells.build_store(puts, _deletes(spark, [(2, "t", "row", "r", None, None, None)]), _families(spark))
    assert [r[4] for r in _cells(store)] == ["later"]


def test_undeclared_family_is_rejected(spark):
    puts = _puts(spark, [(1, "t", "r", "info", "c", 1, "ok"), (3, "t", "r", "Info", "c", 1, "bad"),
                         (5, "t", "r", "stats", "c", 1, "bad")])
    accepted, rejected = cells.split_puts(puts, _families(spark))
    assert sorted(r.value for r in accepted.collect()) == ["ok"]
    assert rejected.count() == 2


def test_upsert_replaces_and_reapplying_changes_nothing(spark):
    fams = _families(spark)
    existing = cells.build_store(_puts(spark, VERSIONS[:2]), _deletes(spark, []), fams)
    batch = _puts(spark, VERSIONS[2:])
    once = cells.merge_puts(existing, batch, fams)
    twice = cells.merge_puts(once, batch, fams)
    assert _cells(once) == _cells(twice) == [("r", "info", "c", 20, "c"), ("r", "info", "c", 30, "d")]


def test_column_copy_keeps_only_chosen_columns(spark):
    puts = _puts(spark, [(1, "goods", "r1", "info", "name", 1, "n"), (3, "goods", "r1", "info", "color", 1, "red"),
                         (5, "goods", "r1", "info", "price", 1, "9"), (7, "goods", "r2", "meta", "name", 1, "m")])
    store = cells.build_store(puts, _deletes(spark, []), _families(spark))
    copy = store.where((F.col("family") == "info") & F.col("qualifier").isin("name", "color"))
    assert _cells(copy) == [("r1", "info", "color", 1, "red"), ("r1", "info", "name", 1, "n")]


def test_key_range_and_contains_are_literal(spark):
    df = spark.createDataFrame([("10001",), ("100010",), ("10010",), ("1001",)], "row_key string")
    # Byte order: "1001" sorts between "10001" and "10010", "10010" itself is excluded.
    assert sorted(r.row_key for r in cells.key_range(df, "10001", "10010").collect()) == ["10001", "100010", "1001"]
    keys = spark.createDataFrame([("G00-0000012",), ("g00-0000013",), ("G00X0000014",)], "row_key string")
    assert cells.key_contains(keys, "G00-000001").count() == 2


def _actions(spark, rows):
    data = [(seq, act, uid, None if tgt is None else [tgt], content, ts, None, "web")
            for seq, act, uid, tgt, ts, content in rows]
    return spark.createDataFrame(data, FEED_ACTIONS).withColumn(
        "received_at", F.col("received_at").cast("timestamp_ntz"))


FEED = [(1, "publish", "1001", None, 1000, "a1"), (2, "publish", "1002", None, 2000, "b1"),
        (3, "follow", "1001", "1002", 3000, None), (4, "follow", "1001", "1003", 3000, None),
        (5, "publish", "1003", None, 4000, "c2"), (6, "publish", "1003", None, 5000, "c3"),
        (7, "publish", "1003", None, 6000, "c4")]


def _timeline(df):
    return [r.content for r in df.orderBy("follower", "author", F.col("ts").desc()).collect()]


def test_feed_scenario(spark):
    valid = feed.valid_actions(_actions(spark, FEED))
    posts = feed.posts(valid)
    assert sorted(r.content for r in posts.where("author = '1003'").collect()) == ["c2", "c3", "c4"]
    assert _timeline(feed.replay_timelines(valid)) == ["b1", "c4", "c3"]
    unfollowed = feed.valid_actions(_actions(spark, FEED + [(8, "unfollow", "1001", "1003", 7000, None)]))
    assert _timeline(feed.replay_timelines(unfollowed)) == ["b1"]
    again = FEED + [(8, "unfollow", "1001", "1003", 7000, None), (9, "follow", "1001", "1003", 8000, None),
                    (10, "follow", "1001", "1003", 9000, None)]
    assert _timeline(feed.replay_timelines(feed.valid_actions(_actions(spark, again)))) == ["b1", "c4", "c3"]


def test_empty_unfollow_covers_authors_named_before(spark):
    rows = FEED + [(8, "unfollow", "1001", None, 7000, None), (9, "follow", "1001", "1002", 8000, None)]
    raw = _actions(spark, rows).withColumn(
        "targets", F.when(F.col("seq") == 8, F.array().cast("array<string>")).otherwise(F.col("targets")))
    assert _timeline(feed.replay_timelines(feed.valid_actions(raw))) == ["b1"]


def test_author_matching_exact_and_substring(spark):
    post_df = spark.createDataFrame([("100", 5, "x"), ("1001", 6, "x"), ("2100", 7, "x"), ("101", 8, "x")],
                                    "author string, ts long, content string").withColumn(
        "post_key", feed.post_key(F.col("author"), F.col("ts")))
    req = spark.createDataFrame([("100",)], "request string")
    exact = author_posts(post_df, req, "exact")
    sub = author_posts(post_df, req, "substring")
    assert [r.author for r in exact.collect()] == ["100"]
    assert sorted(r.author for r in sub.collect()) == ["100", "2100"]


def test_validation_reasons(spark):
    rows = [(1, " Publish", "1", None, 1, "x"), (2, "publish", None, None, 1, "x"),
            (3, "repost", "1", None, 1, "x"), (4, "publish", "1", None, 1, None), (5, None, "1", None, 1, "x")]
    report = {r.seq: r.reason for r in feed.validation_report(_actions(spark, rows)).collect()}
    assert report == {1: None, 2: "null_uid", 3: "bad_action", 4: "no_content", 5: "bad_action"}


LINES = [("",), (" ",), (" a",), ("a  b ",), ("a\tb",)]


def test_pairs_sum_and_count(spark):
    pairs = spark.createDataFrame([("test1", 57), ("test1", 123), ("test1", 6), ("test2", 34), ("test2", 54),
                                   ("test3", 5), ("big", 2_000_000_000), ("big", 2_000_000_000), ("nul", None)],
                                  "key string, value int")
    got = {r["key"]: (r["sum"], r["count"]) for r in records.sum_count(pairs).collect()}
    assert got == {"test1": (186, 3), "test2": (88, 2), "test3": (5, 1), "big": (4_000_000_000, 2),
                   "nul": (None, 0)}


def test_message_key_codec(spark):
    df = spark.createDataFrame([(1,), (256,), (-1,), (None,), (2147483647,), (-2147483648,)], "k int")
    enc = df.select("k", encode_int32(F.col("k")).alias("b"))
    got = {r.k: (None if r.b is None else bytes(r.b).hex().upper()) for r in enc.collect()}
    assert got[1] == "00000001" and got[256] == "00000100" and got[-1] == "FFFFFFFF" and got[None] is None
    back = enc.select("k", decode_int32(F.col("b")).alias("d")).collect()
    assert all(r.k == r.d for r in back)


def test_words_by_count_ranks_ties_by_word(spark):
    lines = spark.createDataFrame([("b a c",), ("a b",), ("d",)], "value string")
    ranked = text.words_by_count(text.word_count(lines)).orderBy("rank").collect()
    assert [(r.rank, r.word, r["count"]) for r in ranked] == [(1, "a", 2), (2, "b", 2), (3, "c", 1), (4, "d", 1)]
