"""Continuous timelines from the action log read as a stream.

Everything that timelines need is the last call of some key: the last publish of an author and time, the last call that
names a follower and author, each user's last empty unfollow. One query keeps these by key, so late calls, and
copies in later batches, change nothing. Timelines are joined from the kept state whenever they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellfeed.operators import feed, feed_state
from cellfeed.streaming.keyed_state import keep, kept, latest, run

KEYS = T.StructType([T.StructField("part", T.StringType()), T.StructField("uid", T.StringType()), T.StructField("author", T.StringType()),
                     T.StructField("ts", T.LongType())])


def _changes(valid: DataFrame) -> DataFrame:
    """What each call changes: part, uid, author, ts, value, seq. A follow or unfollow changes a row for each name."""
    publish = F.col("action") == "publish"
    wipe = ~publish & (F.size("targets") == 0)
    one = F.struct(F.when(publish, "post").otherwise("wipe").alias("part"), F.lit(None).cast("string").alias("author"),
                   F.when(publish, F.col("ts")).alias("ts"), F.when(publish, F.col("content")).alias("value"))
    named = F.transform("targets", lambda t: F.struct(F.lit("edge").alias("part"), t.alias("author"), F.lit(None).cast("long").alias("ts"), F.col("action").alias("value")))
    rows = F.when(publish | (wipe & (F.col("action") == "unfollow")), F.array(one)).otherwise(named)
    return valid.select("uid", "seq", F.explode(rows).alias("c")).select("c.part", "uid", "c.author", "c.ts", "c.value", "seq")


def watch_feed(actions: DataFrame, root: str, interval: str | None = "5 seconds") -> list[StreamingQuery]:
    """Take in new calls every ``interval`` until the returned queries are stopped, or with no interval those that
    are there now. Calls that break a rule are appended to a quarantine table with the reason."""
    spark = actions.sparkSession
    state = latest(_changes(feed.valid_actions(actions)), KEYS.fieldNames(), "value", "seq")
    rejected = feed.classify_actions(actions).where(F.col("reason").isNotNull()).drop("act", "tgts")
    return [keep(state, f"{root}/checkpoint", interval),
            run(rejected.writeStream.format("parquet").option("path", f"{root}/quarantine"), spark, f"{root}/rejecting", interval)]


def timelines(spark: SparkSession, root: str) -> DataFrame:
    """Every user's timeline so far: follower, author, ts, content."""
    state = kept(spark, f"{root}/checkpoint", KEYS, ("value", "string"), ("seq", "long"))
    part = lambda name: state.where(F.col("part") == name)
    parts = {"posts": part("post").select(F.col("uid").alias("author"), "ts", F.col("value").alias("content"), "seq"),
             "decisions": part("edge").select(F.col("uid").alias("follower"), "author", F.col("value").alias("action"), "seq"),
             "wipes": part("wipe").select(F.col("uid").alias("follower"), "seq")}
    return (feed.timelines(feed_state.live_edges(parts), feed_state.keyed_posts(parts))
            .select("follower", "author", "ts", "content"))
