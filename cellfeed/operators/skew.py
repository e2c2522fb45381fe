"""Joins that split hot keys across tasks.

:func:`lookup_join` is for a side with few rows for each key. Such a side is mostly an aggregate by
that key, whose partitioning the join would reuse; then neither side can be split. Dealing
it out anew gives both sides a shuffle of their own, and adaptive execution splits every partition that
turns out too large, whatever its keys are.

:func:`salted_join` is for joins whose output is much larger than their input, which sizes of shuffled
partitions do not show. A key holding a large share of one side's rows (a popular author's followers) would put all
of them in one join task. The ``1 / fraction`` keys with most rows (above a floor) are found
with one partial aggregate and a bounded top-k in the same query; every key left out holds
less than ``fraction`` of the rows, and the list is short enough to broadcast. Rows of a hot key on the big side are spread over ``salts`` buckets by a hash of
other columns, and the small side's rows for that key are copied once per bucket; every
other key joins as usual in bucket 0.

:func:`sized_join` is for joins whose output also grows faster than its input, such as paths over two edges. It counts the
joined rows first, and uses as many tasks as they need.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_FRACTION = 0.001
SALTS = 64
# Below this many rows a key is never split: one task handles it comfortably.
MIN_HOT_ROWS = 100_000
# Joined rows that a task of a sized join makes. A task that then groups them holds as many groups at most.
ROWS_PER_TASK = 2_000_000


def _keys(key: str | list[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def lookup_join(big: DataFrame, small: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """``big.join(small, key, how)`` where adaptive execution can split the rows of ``big``; ``how``
    is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
    return big.join(small.hint("rebalance"), key, how)


def hot_keys(df: DataFrame, key: str | list[str], fraction: float | None = None,
             min_rows: int | None = None) -> DataFrame:
    """The ``1 / fraction`` keys of ``df`` with most rows, among keys with at least
    ``min_rows`` rows: the key columns.

    Any key left out holds fewer rows than each of the kept ones, hence less than
    ``fraction`` of all rows when the list is full. The result is lazy and at most
    ``1 / fraction`` rows long.
    """
    fraction = HOT_FRACTION if fraction is None else fraction
    min_rows = MIN_HOT_ROWS if min_rows is None else min_rows
    limit = max(1, int(1 / fraction))
    counts = df.groupBy(*_keys(key)).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= F.lit(min_rows)).orderBy(F.col("_n").desc()).limit(limit)
            .select(*_keys(key)))


def salted_join(big: DataFrame, small: DataFrame, key: str | list[str], spread_by: list[str], how: str = "inner",
                fraction: float | None = None, salts: int | None = None, min_rows: int | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with hot keys of ``big`` split over ``salts`` tasks.

    ``spread_by`` names columns of ``big`` whose hash spreads a hot key's rows; ``how`` is
    ``inner`` or ``left`` (the big side is kept).
    """
    salts = SALTS if salts is None else salts
    hot = F.broadcast(hot_keys(big, key, fraction, min_rows).withColumn("_hot", F.lit(True)))
    keys = _keys(key)
    b = (big.join(hot, keys, "left")
         .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*spread_by), F.lit(salts)))
                     .otherwise(F.lit(0)).cast("int"))
         .drop("_hot"))
    s = (small.join(hot, keys, "left")
         .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                                        .otherwise(F.array(F.lit(0)))))
         .drop("_hot"))
    return b.join(s, [*keys, "_salt"], how).drop("_salt")


def sized_join(big: DataFrame, small: DataFrame, key: str, spread_by: list[str], rows_per_task: int | None = None) -> tuple[DataFrame, int]:
    """``big.join(small, key)`` with about ``rows_per_task`` joined rows in a task, and the number of tasks.

    The rows of ``big`` whose key alone makes more are spread by a hash of ``spread_by``, and the rows of ``small`` with that key are
    copied to each part. Both sides are read twice, as the joined rows are counted first.
    """
    rows_per_task = ROWS_PER_TASK if rows_per_task is None else rows_per_task
    count = F.count(F.lit(1))
    made = (big.groupBy(key).agg(count.alias("_n")).join(small.groupBy(key).agg(count.alias("_m")), key)
            .select(key, "_n", (F.col("_n") * F.col("_m")).alias("_rows")))
    total = made.agg(F.sum("_rows")).first()[0] or 0
    tasks = max(int(big.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(total / rows_per_task))
    # At most total / rows_per_task keys make more than a task's rows.
    large = F.broadcast(made.where(F.col("_rows") > F.lit(rows_per_task))
                        .select(key, F.least(F.ceil(F.col("_rows") / F.lit(rows_per_task)), "_n").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    b = big.join(large, key, "left").withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts)).drop("_parts")
    s = (small.join(large, key, "left")
         .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("_parts"))
    on = [key, "_part"]
    return b.repartition(tasks, *on).join(s.repartition(tasks, *on), on).drop("_part"), tasks
