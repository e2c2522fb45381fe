"""Graph algorithms over a follow graph ``(follower, author)`` as iterated DataFrame joins.

Each round's state refers to the previous state twice (once per side of a join), so its
plan would double every round; iterative jobs therefore ``checkpoint()`` the state to the
session's checkpoint folder every round, which also lets a round restart from stored state
after an executor is lost. Only scalars (a change count, a dangling mass) reach the Spark
driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfeed.operators.components import star_links
from cellfeed.operators.skew import sized_join
from cellfeed.session import keep, work_root



def _cut(df: DataFrame) -> DataFrame:
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def two_hop_suggestions(edges: DataFrame, k: int = 5) -> DataFrame:
    """Per user u, the k accounts c most followed by the accounts u follows, excluding u and
    accounts u already follows: user, rank, candidate, score (= distinct middle accounts)."""
    e = keep(edges.select("follower", "author").distinct())
    first = e.select(F.col("follower").alias("user"), F.col("author").alias("mid"))
    second = e.select(F.col("follower").alias("mid"), F.col("author").alias("candidate"))
    paths, tasks = sized_join(first, second, "mid", ["user"])
    # The followed accounts are counted along with the paths, as pairs with an edge, instead of being joined to all pairs.
    pairs = (paths.where(F.col("candidate") != F.col("user")).select("user", "candidate", F.lit(False).alias("edge"))
             .unionByName(e.select(F.col("follower").alias("user"), F.col("author").alias("candidate"), F.lit(True).alias("edge"))))
    scored = (pairs.repartition(tasks, "user", "candidate").groupBy("user", "candidate")
              .agg(F.count(F.lit(1)).alias("score"), F.bool_or("edge").alias("edge")).where(~F.col("edge")))
    w = Window.partitionBy("user").orderBy(F.col("score").desc(), F.col("candidate"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= F.lit(k))
            .select("user", F.col("rank").cast("int"), "candidate", "score"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected graph: user, component (smallest id in byte order), size."""
    users = edges.select(F.col("follower").alias("user")).union(edges.select("author")).where("user is not null").distinct()
    labels = (users.join(star_links(edges, "follower", "author").withColumnRenamed("node", "user"), "user", "left")
              .select("user", F.coalesce("root", "user").alias("component")))
    return labels.join(labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "component").select("user", "component", "size")


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-9, max_rounds: int = 1000) -> DataFrame:
    """PageRank over ``follower -> author`` edges (self-loops dropped): user, score.

    A node without out-edges spreads its rank evenly over all nodes, so scores sum to 1.
    Iterates until the largest change of any score is below ``tol``.
    """
    e = (edges.where(F.col("follower") != F.col("author"))
         .select(F.col("follower").alias("src"), F.col("author").alias("dst")).distinct())
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    nodes = (e.select(F.col("src").alias("user")).union(e.select(F.col("dst").alias("user"))).distinct()
             .join(out_deg.withColumnRenamed("src", "user"), "user", "left")
             .withColumn("deg", F.coalesce("deg", F.lit(0))).persist())
    n = nodes.count()
    if n == 0:
        return nodes.select("user", F.lit(0.0).alias("score"))
    links = e.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("deg")).alias("w")).persist()
    ranks = _cut(nodes.withColumn("score", F.lit(1.0 / n)))
    dangling = ranks.where(F.col("deg") == 0).agg(F.sum("score")).first()[0] or 0.0
    for i in range(max_rounds):
        incoming = (links.join(ranks.select(F.col("user").alias("src"), "score"), "src")
                    .groupBy(F.col("dst").alias("user")).agg(F.sum(F.col("score") * F.col("w")).alias("inc")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = (ranks.join(incoming, "user", "left")
               .select("user", "deg", F.col("score").alias("old"),
                       (F.lit(base) + F.lit(damping) * F.coalesce("inc", F.lit(0.0))).alias("score")))
        new = _cut(new)
        delta, dangling = new.agg(F.max(F.abs(F.col("score") - F.col("old"))),
                                  F.sum(F.when(F.col("deg") == 0, F.col("score")))).first()
        dangling = dangling or 0.0
        ranks = new.drop("old")
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still move by {delta} after {max_rounds} rounds")
    return ranks.select("user", "score")


def reach_within_hops(edges: DataFrame, sources: DataFrame, k: int = 3) -> DataFrame:
    """Breadth-first reach from each source over follower links (f is one hop from a when
    f follows a): source, hop, new_users (first reached at that hop, the source excluded),
    total (reached within that hop), for every hop 1..k."""
    fans = edges.select(F.col("author").alias("user"), F.col("follower").alias("next")).distinct().persist()
    src = sources.select(F.col("source")).distinct()
    visited = _cut(src.select("source", F.col("source").alias("user")))
    frontier = visited
    counts = []
    for hop in range(1, k + 1):
        step = (frontier.join(fans, "user").select("source", F.col("next").alias("user")).distinct()
                .join(visited, ["source", "user"], "left_anti"))
        step = _cut(step)
        counts.append(step.groupBy("source").agg(F.count(F.lit(1)).alias("new_users"))
                      .withColumn("hop", F.lit(hop)))
        visited = _cut(visited.unionByName(step))
        frontier = step
    per_hop = counts[0]
    for c in counts[1:]:
        per_hop = per_hop.unionByName(c)
    grid = src.select("source", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("hop"))
    filled = (grid.join(per_hop, ["source", "hop"], "left")
              .withColumn("new_users", F.coalesce("new_users", F.lit(0)).cast("long")))
    w = Window.partitionBy("source").orderBy("hop").rowsBetween(Window.unboundedPreceding, 0)
    return filled.select("source", F.col("hop").cast("int"), "new_users",
                         F.sum("new_users").over(w).cast("long").alias("total"))
