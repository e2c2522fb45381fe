"""Mixing of sources to target weights by weighted fair queueing.

Each source is a queue of its documents in shuffled order, read again from the start when it runs out. A document's
virtual finish time is the number of tokens that its source has given by then, divided by the source's target. Reading all
sources by finish time therefore keeps them in proportion at every point of the mix, and the mix ends where its
tokens reach the budget.

Sources share the budget by weight. A target stops at a number of repeats of its source, and what is left over goes to the
others by weight: every target is the lesser of that limit and one common level times the weight.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfeed.llm.common import stored
from cellfeed.operators.ranking import global_rank, running_sum

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source`` and ``source_size``, one row each) with the ``target`` of each: all sizes shared by ``weights``, which repeat over the
    sources by name, null last, and at most ``max_repeats`` times a source's size."""
    named = sources.withColumns({"_missing": F.col("source").isNull().cast("int"), "_name": F.coalesce("source", F.lit(""))})
    ranked = global_rank(named, [("_missing", True), ("_name", True)], "_rank", split_depth=2)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights)).cast("int"))
    ranked = ranked.withColumns({"_weight": weight, "_limit": F.col("source_size").cast("double") * max_repeats})
    ranked = stored(ranked.withColumn("_full_at", F.col("_limit") / F.col("_weight")), "source-weights")
    size, whole = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0)), F.coalesce(F.sum("_weight"), F.lit(0.0))).first()
    # Sources fill up in this order as the level rises; the level is where the first one is not full.
    order = [("_full_at", True), ("_rank", True)]
    filled = running_sum(running_sum(ranked, [], order, "_weight", "_weights"), [], order, "_limit", "_limits")
    level = (size - F.col("_limits") + F.col("_limit")) / (whole - F.col("_weights") + F.col("_weight"))
    level = filled.select("_full_at", level.alias("_level")).where("_full_at > _level").agg(F.min_by("_level", "_full_at")).first()[0]
    return ranked.select("source", "source_size", F.least("_limit", F.col("_weight") * (level or 0.0)).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS,
                id_column: str = "doc_id", source_column: str = "source") -> DataFrame:
    """Each document with the virtual ``finish_times`` of the copies that the mix takes of it, at most ``max_repeats``.

    ``size`` is a document's number of tokens; null counts as 0, and such documents are not taken. The result has the id, ``source``, ``size``,
    ``source_size``, the source's ``target`` and ``finish_times``; exploded and sorted by finish time, it is the mix in reading order. The mix
    holds as many tokens as ``docs``. The order in a source is a hash of the id, so runs agree; rows that repeat an id follow each
    other. A null source is one of its own.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    rows = stored(docs.select(F.col(id_column), F.col(source_column).cast("string").alias("source"), F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
                              key.alias("_source"), F.xxhash64(F.lit("mix"), F.col(id_column).cast("string")).alias("_place")), "document-sizes")
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats), "source-targets")
    target_key = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")
    queued = running_sum(rows, ["_source"], [("_place", True), ("size", True)], "size", "_given")
    queued = stored(queued.join(targets.select(target_key, "source_size", "target"), "_source"), "queues")

    finish = lambda copy: (copy * F.col("source_size") + F.col("_given")) / F.col("target")
    copies = F.sequence(F.lit(0), F.lit(max_repeats - 1))
    place = ["finish", "_source", "_place", "size"]
    entries = queued.where("size > 0 and target > 0").select("size", "_source", "_place", F.explode(F.transform(copies, finish)).alias("finish"))
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    read = running_sum(entries, [], [(c, True) for c in place], "size", "_read", split_depth=3)
    last = read.where(F.col("_read") <= budget).agg(F.max(F.struct(*place))).first()[0]
    if last is None:
        taken = F.array().cast("array<double>")
    else:
        bound = F.struct(*[F.lit(last[c]).alias(c) for c in place])
        at = lambda time: F.struct(time.alias("finish"), *place[1:])
        taken = F.when((F.col("size") > 0) & (F.col("target") > 0), F.filter(F.transform(copies, finish), lambda time: at(time) <= bound)).otherwise(F.array())
    return queued.select(id_column, "source", "size", "source_size", "target", taken.alias("finish_times"))
