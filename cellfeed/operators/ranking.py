"""Ranks and running aggregates over a whole table or within groups, without one task per
group.

A window ``row_number()`` over a group sends the whole group to one task, which stalls on a
hot key. Here rows are first cut into blocks of about ``ROWS_PER_BLOCK`` rows that follow
the sort order ``(group, order)``, so even one huge group spans many blocks. Windows run per
(block, group); a small table of per-block totals (one row per block and group) carries
what earlier blocks contributed.

Blocks come from one of three cuts, all deterministic so every use of the block id agrees:

* small inputs are a single block;
* larger inputs are cut at boundaries taken from a bounded sample, inlined as literals;
* inputs needing more blocks than can be inlined are range-sorted once and checkpointed
  to the shared checkpoint folder, the block being the sort partition.

The input is persisted (memory, spilling to disk) while its size is measured, so the count,
the sample and the windows share one computation of its lineage.

``order`` is a list of ``(column, ascending)``; the first ``split_depth`` order columns
(with the group) form the cut key and must be non-null.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfeed.session import keep, work_root

ROWS_PER_BLOCK = 1_000_000
MAX_INLINE_BLOCKS = 64
SAMPLES_PER_BLOCK = 32

Order = list[tuple[str, bool]]


def order_columns(order: Order) -> list[Column]:
    return [F.col(c).asc_nulls_first() if asc else F.col(c).desc_nulls_last() for c, asc in order]


def _compare(a: tuple, b: tuple, dirs: list[bool]) -> int:
    for x, y, asc in zip(a, b, dirs):
        if x != y:
            less = x < y
            return (-1 if less else 1) if asc else (1 if less else -1)
    return 0


def _at_or_after(key: list[tuple[str, bool]], bound: tuple) -> Column:
    """Whether a row's key is at or after ``bound`` in the key's sort order."""
    expr = F.lit(True)
    for (c, asc), v in reversed(list(zip(key, bound))):
        after = F.col(c) > F.lit(v) if asc else F.col(c) < F.lit(v)
        expr = after | ((F.col(c) == F.lit(v)) & expr)
    return expr


def with_blocks(df: DataFrame, group: list[str], order: Order, split_depth: int = 1) -> DataFrame:
    """``df`` with ``_pid``, a block id non-decreasing along (group, order)."""
    key = [(g, True) for g in group] + order[:split_depth]
    # Counting, sampling and the windows all read the input: keep one computed copy
    # (memory, spilling to disk) instead of recomputing its lineage three times.
    df = keep(df)
    n = df.count()
    blocks = math.ceil(n / ROWS_PER_BLOCK)
    if blocks <= 1:
        return df.withColumn("_pid", F.lit(0))
    if blocks <= MAX_INLINE_BLOCKS:
        fraction = min(1.0, SAMPLES_PER_BLOCK * blocks / n)
        sample = [tuple(r) for r in df.select(*[c for c, _ in key]).sample(fraction=fraction, seed=17).collect()]
        dirs = [asc for _, asc in key]
        sample.sort(key=functools.cmp_to_key(lambda a, b: _compare(a, b, dirs)))
        bounds = [sample[(i * len(sample)) // blocks] for i in range(1, blocks)] if sample else []
        pid = F.lit(0)
        for b in bounds:
            pid = pid + _at_or_after(key, b).cast("int")
        return df.withColumn("_pid", pid)
    work_root(df.sparkSession)
    return (df.repartitionByRange(blocks, *order_columns(key))
            .withColumn("_pid", F.spark_partition_id())
            .checkpoint(eager=True))


def global_rank(df: DataFrame, order: Order, name: str = "rank", split_depth: int = 1) -> DataFrame:
    """Add a 1-based ``name`` numbering rows in ``order`` (which should be total)."""
    s = with_blocks(df, [], order, split_depth)
    local = Window.partitionBy("_pid").orderBy(*order_columns(order))
    s = s.withColumn("_local", F.row_number().over(local))
    starts = (s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_off", F.coalesce(
                  F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0))))
    # One row per block: bounded by the block count.
    return (s.join(F.broadcast(starts.select("_pid", "_off")), "_pid")
            .withColumn(name, F.col("_off") + F.col("_local"))
            .drop("_pid", "_local", "_off"))


def group_rank(df: DataFrame, group: list[str], order: Order, name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` numbering rows within each ``group`` in ``order``."""
    ones = df.withColumn("_one", F.lit(1))
    return running_sum(ones, group, order, "_one", name).drop("_one").withColumn(name, F.col(name).cast("int"))


def _running(df: DataFrame, group: list[str], order: Order, value: str, name: str, split_depth: int,
             agg, combine) -> DataFrame:
    s = with_blocks(df, group, order, split_depth)
    keys = ["_pid"] + group
    local = Window.partitionBy(*keys).orderBy(*order_columns(order)).rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_local", agg(value).over(local))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    totals = (s.groupBy(*keys).agg(agg(value).alias("_tot"))
              .withColumn("_before", agg("_tot").over(before))
              .select(*keys, "_before"))
    return (s.join(totals, keys)
            .withColumn(name, combine(F.col("_before"), F.col("_local")))
            .drop("_pid", "_local", "_before"))


def running_sum(df: DataFrame, group: list[str], order: Order, value: str, name: str,
                split_depth: int = 1) -> DataFrame:
    """Add ``name`` = sum of ``value`` over the group's rows up to and including this one in
    ``order`` (which should be total within a group)."""
    return _running(df, group, order, value, name, split_depth, F.sum,
                    lambda before, local: F.coalesce(before, F.lit(0)) + local)


def running_max(df: DataFrame, group: list[str], order: Order, value: str, name: str,
                split_depth: int = 1) -> DataFrame:
    """Add ``name`` = largest non-null ``value`` over the group's rows up to and including
    this one in ``order`` (null while there is none)."""
    return _running(df, group, order, value, name, split_depth, F.max, F.greatest)


def _both_min(a: Column, b: Column) -> Column:
    """min(a, b), null when either is null (``least`` alone would skip the null)."""
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def _top2_merge(p1: Column, p2: Column, l1: Column, l2: Column) -> tuple[Column, Column]:
    """Two largest of the sets {p1 >= p2} and {l1 >= l2}; nulls are absent values."""
    first = F.greatest(p1, l1)
    second = F.greatest(_both_min(p1, l1), p2, l2)
    return first, second


def running_top2(df: DataFrame, group: list[str], order: Order, value: str, first: str, second: str,
                 split_depth: int = 1) -> DataFrame:
    """Add the largest and second largest non-null ``value`` over the group's rows up to and
    including this one in ``order``.

    Uses second_max(x_1..x_k) = max over j <= k of min(x_j, max(x_1..x_{j-1})), which needs
    only running maxima, so it runs as window aggregates inside each block; each block's top
    two per group carry the earlier blocks forward.
    """
    s = with_blocks(df, group, order, split_depth)
    keys = ["_pid"] + group
    cols = order_columns(order)
    upto = Window.partitionBy(*keys).orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    prev = Window.partitionBy(*keys).orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    s = (s.withColumn("_pm", F.max(value).over(prev))
         .withColumn("_t", _both_min(F.col(value), F.col("_pm")))
         .withColumn("_l1", F.max(value).over(upto))
         .withColumn("_l2", F.max("_t").over(upto))
         .drop("_pm", "_t"))
    summary = (s.groupBy(*keys).agg(F.max("_l1").alias("_a"), F.max("_l2").alias("_b"))
               .select(*keys, F.explode(F.array("_a", "_b")).alias("_v")))
    across = Window.partitionBy(*group).orderBy("_pid", F.col("_v").desc_nulls_last())
    carried = (summary
               .withColumn("_pm", F.max("_v").over(across.rowsBetween(Window.unboundedPreceding, -1)))
               .withColumn("_t", _both_min(F.col("_v"), F.col("_pm")))
               .withColumn("_c1", F.max("_v").over(across.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("_c2", F.max("_t").over(across.rowsBetween(Window.unboundedPreceding, 0)))
               .groupBy(*keys).agg(F.max("_c1").alias("_c1"), F.max("_c2").alias("_c2")))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(-1, -1)
    carried = (carried.withColumn("_p1", F.max("_c1").over(before))
               .withColumn("_p2", F.max("_c2").over(before))
               .select(*keys, "_p1", "_p2"))
    s = s.join(carried, keys)
    a, b = _top2_merge(F.col("_p1"), F.col("_p2"), F.col("_l1"), F.col("_l2"))
    return (s.withColumn(first, a).withColumn(second, b)
            .drop("_pid", "_l1", "_l2", "_p1", "_p2"))
