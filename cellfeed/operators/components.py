"""Connected components by alternating stars.

Every round links the neighbours of a node to the smallest of them, first the larger ones, then
the smaller ones. All components become stars around their smallest node after a number of
rounds that grows with the logarithm of the graph, not with its diameter. Rounds are written to
shared storage, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfeed.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = f"{new_work_dir(df.sparkSession, 'components')}/links"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def star_links(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every node of the undirected ``edges`` that is not the smallest of its
    component; ``root`` is that smallest node. Self-loops and edges with a null are ignored."""
    links = _stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                    .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("least", "node").alias("least"))
        large = (both.join(least, "node").where(F.col("root") > F.col("node"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")).where("node != root").distinct())
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = (large.join(least, "node").where(F.col("root") != F.col("least"))
                 .select(F.col("root").alias("node"), F.col("least").alias("root")))
        links = _stored(small.unionByName(least.withColumnRenamed("least", "root")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == state:
            return links
        state = now
