"""Mends the feed tables that follow from others: fans from followees, inboxes from followees and posts.

A publish, follow or unfollow writes several tables, and one that stops in between leaves them in disagreement. Posts and followees
are written first, so they decide.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellfeed.operators import feed
from cellfeed.session import new_work_dir
from cellfeed.sources.versions import numbered_dirs, replace_table


def disagreements(followees: DataFrame, fans: DataFrame, right_inbox: DataFrame, inbox: DataFrame) -> DataFrame:
    """Every pair whose fan row or inbox pointers are not as they should be: follower, author, fan, pointers_added, pointers_removed.

    ``fan`` is ``added``, ``removed`` or ``kept``, or null where only pointers of a pair without either row are removed. A pair has
    as many pointers as an inbox keeps per author, so that its lists stay short.
    """
    no_time = F.lit(None).cast("long")
    sides = {"followee": followees, "fan": fans, "right": right_inbox, "stored": inbox}
    marked = [table.select("follower", "author", F.lit(side).alias("side"), F.col("ts") if "ts" in table.columns else no_time.alias("ts"))
              for side, table in sides.items()]

    def there(side: str) -> F.Column:
        return F.count_if(F.col("side") == F.lit(side)) > 0

    def pointers(side: str) -> F.Column:
        return F.collect_set(F.when(F.col("side") == F.lit(side), F.col("ts")))

    pairs = (functools.reduce(DataFrame.unionByName, marked).groupBy("follower", "author")
             .agg(there("followee").alias("follows"), there("fan").alias("known"), pointers("right").alias("right"), pointers("stored").alias("stored")))
    fan = (F.when(F.col("follows") & F.col("known"), F.lit("kept")).when(F.col("follows"), F.lit("added")).when(F.col("known"), F.lit("removed")))
    return (pairs.select("follower", "author", fan.alias("fan"),
                         F.size(F.array_except("right", "stored")).cast("long").alias("pointers_added"),
                         F.size(F.array_except("stored", "right")).cast("long").alias("pointers_removed"))
            .where(F.col("fan").isin("added", "removed") | (F.col("pointers_added") + F.col("pointers_removed") > 0)))


def repair_tables(spark: SparkSession, path: str) -> DataFrame:
    """Mend the tables ``fans`` and ``inbox`` at ``path`` to agree with ``posts`` and ``followees``, and return every pair that changed.

    Each mended table replaces the stored one as a whole. After a stop between the two, the next run mends what is left and reports only
    that; with nothing left it writes nothing.
    """
    stored = {name: spark.read.parquet(f"{path}/{name}/v={numbered_dirs(spark, f'{path}/{name}', 'v=')[-1]}")
              for name in ("posts", "followees", "fans", "inbox")}
    out = new_work_dir(spark, "feed_repair")
    # Sorted tables take a small part of their size in memory on disk, by which Spark would choose to broadcast them.
    inbox = feed.timelines(stored["followees"].hint("merge"), stored["posts"]).select("follower", "author", "ts", "post_key")
    inbox.write.parquet(f"{out}/inbox")
    inbox = spark.read.parquet(f"{out}/inbox")
    disagreements(stored["followees"], stored["fans"], inbox, stored["inbox"]).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    if not changes.where("fan IN ('added', 'removed')").isEmpty():
        replace_table(stored["followees"].select("author", "follower").repartitionByRange("author", "follower")
                      .sortWithinPartitions("author", "follower"), f"{path}/fans")
    if not changes.where("pointers_added + pointers_removed > 0").isEmpty():
        replace_table(inbox.repartitionByRange("follower", "author").sortWithinPartitions("follower", "author"), f"{path}/inbox")
    return changes
