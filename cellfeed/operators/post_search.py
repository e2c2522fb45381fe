"""Full-text search over posts, ranked by BM25.

Posts are read once for all searches. Only words that some search asks for leave a post's row, and its text joins
the few best posts at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfeed.session import new_work_dir

#: How fast repeats of a word stop counting, and how much long posts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def search_words(text: Column) -> Column:
    """The words of ``text``: longest runs of letters, marks and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)), lambda w: F.lower(w))


def search_posts(posts: DataFrame, queries: list[str], k: int = 10) -> DataFrame:
    """The ``k`` best posts for each of ``queries``: query, rank, author, ts, content, score.

    ``posts`` has one row per (author, ts) with its ``content``. A post scores the sum over the query's distinct words of
    their rarity times their saturated count, rounded to six decimals; equal scores are ranked by newest ts, then author.
    A query without words, or whose words no post has, finds nothing.
    """
    spark = posts.sparkSession
    asked = (spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
             .select("query", F.explode(F.array_distinct(search_words(F.col("query")))).alias("word")))
    # As long as the searches themselves.
    wanted = F.array(*[F.lit(r["word"]) for r in asked.select("word").distinct().collect()]).cast("array<string>")
    found = posts.withColumn("words", search_words(F.col("content"))).select(
        "author", "ts", "content", F.size("words").alias("length"),
        F.filter("words", lambda w: F.array_contains(wanted, w)).alias("hits"))
    out = new_work_dir(spark, "post_search") + "/posts"
    found.write.parquet(out)
    found = spark.read.parquet(out)

    total, mean_length = found.agg(F.count(F.lit(1)), F.avg("length")).first()
    counts = (found.where(F.size("hits") > 0)
              .select("author", "ts", "length", "hits", F.explode(F.array_distinct("hits")).alias("word"))
              .withColumn("times", F.size(F.filter("hits", lambda w: w == F.col("word")))).drop("hits"))
    posts_with = counts.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (F.lit(total) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weights = asked.join(posts_with, "word").select("query", "word", rarity.alias("rarity"))
    slowed = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length))
    # One row per query and word, so it fits in every task.
    scores = (counts.join(F.broadcast(weights), "word")
              .groupBy("query", "author", "ts")
              .agg(F.round(F.sum(F.col("rarity") * (SATURATION + 1) * F.col("times") / (F.col("times") + slowed)), 6).alias("score")))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.desc("ts"), "author")
    top = scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= F.lit(k))
    # At most k rows per query.
    return (found.select("author", "ts", "content").join(F.broadcast(top), ["author", "ts"])
            .select("query", "rank", "author", "ts", "content", "score"))
