"""Jobs about the feed's users: who stays active, what is stored about them, and which posts a search finds.

Each public job takes ``(spark, data_dir)`` where ``data_dir`` holds the raw tables as ``<name>.parquet``.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfeed.operators import cells, feed
from cellfeed.operators.post_search import search_posts
from cellfeed.operators.skew import lookup_join
from cellfeed.plans.io import job, write_parquet
from cellfeed.session import new_work_dir
from cellfeed.sources.tables import read_table

SEARCHES = ("ka", "Lo, ru", "mi vo mi")


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.valid_actions(read_table(spark, data_dir, "feed_actions"))


def weekly_retention(calls: DataFrame) -> DataFrame:
    """Per week in which users made their first call, and each week from then to the last: cohort, week, users, active.

    ``calls`` has ``uid`` and ``ts`` (epoch ms). Weeks start on Monday in UTC and are named by that date.
    """
    # Day 0 of the epoch is a Thursday, three days into its week.
    number = F.floor((F.col("ts") / F.lit(86_400_000) + 3) / 7).cast("int")
    weeks = calls.select("uid", number.alias("week"))
    last = weeks.agg(F.max("week")).scalar()
    active = (weeks.groupBy("uid").agg(F.min("week").alias("cohort"), F.collect_set("week").alias("weeks"))
              .select("cohort", F.explode("weeks").alias("week"))
              .groupBy("cohort", "week").agg(F.count(F.lit(1)).alias("active")))
    calendar = (active.where(F.col("cohort") == F.col("week"))
                .select("cohort", F.col("active").alias("users"), F.explode(F.sequence("cohort", last)).alias("week")))
    monday = {c: F.date_from_unix_date(F.col(c) * 7 - 3).alias(c) for c in ("cohort", "week")}
    return (calendar.join(active, ["cohort", "week"], "left")
            .select(*monday.values(), "users", F.coalesce("active", F.lit(0)).alias("active")))


@job
def user_retention_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users of each starting week are still active in every later week."""
    return weekly_retention(_valid(spark, data_dir))


@job
def post_search(spark: SparkSession, data_dir: str, queries: tuple[str, ...] = SEARCHES) -> DataFrame:
    """The ten posts that match each search text best."""
    return search_posts(feed.posts(_valid(spark, data_dir)), list(queries))


def data_of_users(profile: DataFrame, posts: DataFrame, edges: DataFrame, users: DataFrame) -> DataFrame:
    """Everything the stored tables hold about ``users`` (column ``user``): user, part, name, ts, value.

    ``profile`` holds the cells of the profile table, ``edges`` the live pairs with the ``ts`` of their follow. A user about whom
    nothing is stored has no rows.
    """
    nothing = F.lit(None).cast("string")
    parts = [
        profile.select(F.col("row_key").alias("user"), F.lit("profile").alias("part"),
                       F.concat("family", F.lit(":"), "qualifier").alias("name"), "ts", "value"),
        posts.select(F.col("author").alias("user"), F.lit("post").alias("part"), F.col("post_key").alias("name"), "ts",
                     F.col("content").alias("value")),
        edges.select(F.col("follower").alias("user"), F.lit("followee").alias("part"), F.col("author").alias("name"), "ts",
                     nothing.alias("value")),
        edges.select(F.col("author").alias("user"), F.lit("fan").alias("part"), F.col("follower").alias("name"), "ts",
                     nothing.alias("value")),
    ]
    return functools.reduce(DataFrame.unionByName, [lookup_join(part, users, "user", "left_semi") for part in parts])


def write_export(export: DataFrame, out: str) -> DataFrame:
    """Write the rows of each user to a folder of their own, ``owner=<user>`` under ``out``, ready to be handed out, and return all rows.

    The rows are also stored as one table, ``<out>-rows``: reading them back from the folders would list and open one or more files a user.
    """
    rows = write_parquet(export, f"{out}-rows")
    # Rebalancing gathers a user's rows in few files, and splits the rows of a user who has very many.
    (rows.withColumn("owner", F.col("user")).hint("rebalance", "owner")
     .write.mode("overwrite").partitionBy("owner").parquet(out))
    return rows


def _store_user_tables(spark: SparkSession, data_dir: str, out: str) -> dict[str, DataFrame]:
    """The tables ``profile``, ``posts`` and ``edges``, built from the logs and written under ``out``."""
    puts, deletes = (read_table(spark, data_dir, name).where("tbl = 'profile'") for name in ("cell_puts", "cell_deletes"))
    valid = _valid(spark, data_dir)
    followed = valid.where("action = 'follow'").select(F.col("seq").alias("last_seq"), "ts").dropDuplicates(["last_seq"])
    tables = {"profile": cells.build_store(puts, deletes, read_table(spark, data_dir, "table_families")).select(*cells.CELL_COLUMNS),
              "posts": feed.posts(valid), "edges": feed.live_edges(valid).join(followed, "last_seq")}
    return {name: write_parquet(table, f"{out}/{name}") for name, table in tables.items()}


@job
def user_data_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export what is stored about every user whose profile a delete call names.

    The tables are stored once; a request reads them and not the logs.
    """
    out = new_work_dir(spark, "user_data_export")
    stored = _store_user_tables(spark, data_dir, f"{out}/stored")
    requests = (read_table(spark, data_dir, "cell_deletes").where("tbl = 'profile' AND row_key IS NOT NULL")
                .select(F.col("row_key").alias("user")).distinct())
    return write_export(data_of_users(**stored, users=requests), f"{out}/export")
