"""Physical plan properties: filters and projections reach the scan, top-n ranking is cut
before the shuffle, and no plan evaluates Python per row or pairs every row with every row."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from cellfeed.operators import cells, feed, skew
from cellfeed.plans import cell_jobs
from cellfeed.sources.tables import read_table
from tests.conftest import rows


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_timeline_plan(spark, small):
    plan = _plan(feed.replay_timelines(feed.valid_actions(read_table(spark, small, "feed_actions"))))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert not any(f in plan for f in FORBIDDEN)


def test_range_scan_pushes_key_bounds_to_parquet(spark, small):
    plan = _plan(cell_jobs.cell_range_scan(spark, small))
    assert "GreaterThanOrEqual(row_key,10001)" in plan and "LessThan(row_key,10010)" in plan
    assert "EqualTo(tbl,station)" in plan


@pytest.fixture
def small_splits(spark):
    """Settings under which adaptive execution treats small test data as it does large tables."""
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"}
    before = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _hot(share: int, name: str):
    """A key that ``share`` tenths of the ids have, and 50 others."""
    return F.when(F.col("id") % 10 < share, F.lit(name)).otherwise((F.col("id") % 50).cast("string"))


def _hot_author(spark):
    """Made-up graph in which one author has most followers, and posts of all authors."""
    edges = spark.range(0, 20000, 1, 8).select(F.col("id").cast("string").alias("follower"), _hot(7, "777").alias("author"))
    posts = spark.range(250).select(F.when(F.col("id") < 5, F.lit("777")).otherwise((F.col("id") % 50).cast("string")).alias("author"),
                                    F.col("id").alias("ts"), F.lit("x").alias("content"), F.col("id").alias("seq"))
    return edges, posts.withColumn("post_key", feed.post_key(F.col("author"), F.col("ts")))


def test_hot_author_join_is_split(spark, small_splits):
    edges, posts = _hot_author(spark)
    result = feed.timelines(edges, posts)
    rows = result.collect()
    assert len(rows) == 20000 * 2 and {r.ts for r in rows if r.author == "777"} == {3, 4}
    assert "skew=true" in _plan(result)


def test_hot_follower_join_is_split(spark, small_splits):
    calls = spark.range(0, 20000, 1, 8).select(
        F.col("id").alias("seq"), F.when(F.col("id") % 100 == 99, F.lit("unfollow")).otherwise(F.lit("follow")).alias("action"), _hot(7, "777").alias("uid"),
        F.when(F.col("id") % 100 == 99, F.array().cast("array<string>")).otherwise(F.array(F.col("id").cast("string"))).alias("targets"))
    result = feed.live_edges(calls)
    assert {r.last_seq for r in result.where("follower = '777'").collect()} == {i for i in range(20000) if i % 10 < 7}
    assert result.count() < 20000 and result.collect() and "skew=true" in _plan(result)


def test_wide_row_join_is_split(spark, small_splits):
    ids = spark.range(0, 20000, 1, 8)
    versions = ids.select((F.col("id") % 2).cast("string").alias("tbl"), _hot(7, "wide").alias("row_key"), F.lit("f").alias("family"),
                          F.col("id").cast("string").alias("qualifier"), F.lit(1).alias("ts"), F.lit("v").alias("value"), F.col("id").alias("seq"))
    deletes = spark.createDataFrame([("0", "wide", None, None, "row", 9999)], "tbl string, row_key string, family string, qualifier string, kind string, seq long")
    result = cells.apply_deletes(versions, deletes)
    assert len(result.collect()) == 20000 - sum(i % 10 < 7 and i % 2 == 0 for i in range(10000))
    assert "skew=true" in _plan(result)
    result = cells.delete_rows(versions, deletes)
    assert len(result.collect()) == 20000 - sum(i % 10 < 7 and i % 2 == 0 for i in range(20000))
    assert "skew=true" in _plan(result)


def test_salted_join_spreads_hot_keys(spark, monkeypatch):
    edges, posts = _hot_author(spark)
    plain = sorted(map(tuple, edges.join(posts, "author").collect()))
    monkeypatch.setattr(skew, "SALTS", 8)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1000)
    monkeypatch.setattr(skew, "HOT_FRACTION", 0.5)
    assert [r.author for r in skew.hot_keys(edges, "author").collect()] == ["777"]
    result = skew.salted_join(edges, posts, "author", ["follower"])
    assert sorted(map(tuple, result.collect())) == plain
    assert "xxhash64(follower" in _plan(result)


def test_written_store_tables_prune_by_family(spark, small):
    cell_jobs.cell_table_load(spark, small).count()
    db = sorted(d.name for d in spark.catalog.listDatabases() if d.name.startswith("cells_"))[-1]
    table = spark.table(f"{db}.profile")
    props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {db}.profile").collect()}
    assert props["families"] == "info,meta" and props["max_versions.meta"] == "2"
    plan = _plan(table.where(F.col("family") == "meta").select("row_key", "value"))
    assert "PartitionFilters: [isnotnull(family" in plan and "(family#" in plan
    assert "ReadSchema: struct<row_key:string,value:string>" in plan


def test_cells_are_not_shuffled_by_family(spark, small_splits):
    """All cells have one of few families, so a join that deals them out by family leaves them in few tasks."""
    families = spark.createDataFrame([("0", "f", 2), ("1", "f", 2)], "tbl string, family string, max_versions int")
    number = F.col("id")
    puts = spark.range(0, 20000, 1, 4).select(
        number.alias("seq"), (number % 2).cast("string").alias("tbl"), (number % 5000).cast("string").alias("row_key"),
        F.when(number % 10 == 0, F.lit("other")).otherwise(F.lit("f")).alias("family"), F.lit("q").alias("qualifier"), number.alias("ts"), F.lit("v").alias("value"))
    deletes = spark.createDataFrame([], "tbl string, row_key string, family string, qualifier string, kind string, seq long")
    store = cells.build_store(puts, deletes, families)
    assert store.count() == 2 * 4500 and cells.split_puts(puts, families)[1].count() == 2000
    assert not re.search(r"(SortMergeJoin|ShuffledHashJoin) \[tbl#\d+, family#\d+\]", _plan(store))


def test_sized_join_bounds_the_joined_rows_of_a_task(spark):
    fans = spark.createDataFrame([(f"u{i}", "hub" if i % 2 else f"m{i % 7}") for i in range(2000)] + [("alone", None)], "user string, mid string")
    follows = spark.createDataFrame([("hub", f"c{i}") for i in range(40)] + [(f"m{i}", "c") for i in range(7)] + [(None, "c")],
                                    "mid string, candidate string")
    joined, tasks = skew.sized_join(fans, follows, "mid", ["user"], rows_per_task=1000)
    assert tasks == 41
    assert rows(joined.select("user", "mid", "candidate")) == rows(fans.join(follows, "mid").select("user", "mid", "candidate"))
    # The hub alone makes 40,000 rows, which any join by key leaves in one task.
    assert max(r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()) < 10_000
