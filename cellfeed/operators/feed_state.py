"""Stored feed state that new calls are merged into.

The state is three tables: ``posts``, ``decisions`` (the last call naming each pair) and
``wipes`` (each user's last empty unfollow). Each keeps the highest seq of its key, so calls merge
in any order and merging the same calls again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfeed.operators import feed
from cellfeed.operators.skew import lookup_join

State = dict[str, DataFrame]


def merge_posts(df: DataFrame) -> DataFrame:
    return df.groupBy("author", "ts").agg(F.max_by("content", "seq").alias("content"), F.max("seq").alias("seq"))


def merge_decisions(df: DataFrame) -> DataFrame:
    return (df.groupBy("follower", "author")
            .agg(F.max_by("action", "seq").alias("action"), F.max("seq").alias("seq")))


def merge_wipes(df: DataFrame) -> DataFrame:
    return df.groupBy("follower").agg(F.max("seq").alias("seq"))


MERGES = {"posts": merge_posts, "decisions": merge_decisions, "wipes": merge_wipes}


def state_of(valid: DataFrame) -> State:
    """The state after the calls in ``valid`` alone."""
    return {"posts": feed.posts(valid).select("author", "ts", "content", "seq"),
            "decisions": merge_decisions(feed.edge_calls(valid)), "wipes": merge_wipes(feed.wipes(valid))}


def apply_calls(stored: State, valid: DataFrame) -> State:
    """``stored`` after the further calls in ``valid``; earlier calls are not needed."""
    new = state_of(valid)
    return {name: merge(stored[name].unionByName(new[name])) for name, merge in MERGES.items()}


def live_edges(state: State) -> DataFrame:
    """The follow graph of ``state``: follower, author, last_seq."""
    wipes = state["wipes"].withColumnRenamed("seq", "wipe_seq")
    return (lookup_join(state["decisions"], wipes, "follower", "left")
            .where((F.col("action") == F.lit("follow"))
                   & (F.col("wipe_seq").isNull() | (F.col("wipe_seq") < F.col("seq"))))
            .select("follower", "author", F.col("seq").alias("last_seq")))


def keyed_posts(state: State) -> DataFrame:
    """The posts of ``state`` with their ``post_key``."""
    return state["posts"].withColumn("post_key", feed.post_key(F.col("author"), F.col("ts")))
