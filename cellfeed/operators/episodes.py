"""Stretches of successive readings above a limit.

A stretch goes on until a reading at or below the limit, so it is named by how many such readings came before it. These
are counted within blocks of time and summed over the blocks before: a series of any length is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfeed.operators.skew import lookup_join


def episodes_above(readings: DataFrame, limit: float, block_ms: int = 86_400_000) -> DataFrame:
    """Every longest run of successive readings above ``limit``: row_key, start_ts, end_ts, readings, peak, mean.

    ``readings`` has one row per (row_key, ts) with a number, never null, in ``value``. ``block_ms`` changes no result.
    """
    block = F.floor(F.col("ts") / F.lit(block_ms)).alias("block")
    high = F.col("value") > F.lit(limit)
    blocks = readings.select("row_key", block, "ts", "value", high.alias("high"))
    so_far = Window.partitionBy("row_key", "block").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = (blocks.withColumn("breaks", F.count_if(~F.col("high")).over(so_far)).where("high")
            .groupBy("row_key", "block", "breaks")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("readings"),
                 F.max("value").alias("peak"), F.sum("value").alias("total")))
    earlier = Window.partitionBy("row_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (blocks.groupBy("row_key", "block").agg(F.count_if(~F.col("high")).alias("n"))
              .select("row_key", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return (lookup_join(runs, before, ["row_key", "block"])
            .groupBy("row_key", (F.col("before") + F.col("breaks")).alias("run"))
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("readings").alias("readings"),
                 F.max("peak").alias("peak"), (F.sum("total") / F.sum("readings")).alias("mean"))
            .drop("run"))
