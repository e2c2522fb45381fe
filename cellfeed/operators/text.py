"""Word and character counts, rankings and sketches over a table of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellfeed.functions.text import chars, words
from cellfeed.operators.ranking import global_rank


def split_words(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: file, line_no, pos (1-based), word."""
    return (lines.select("file", "line_no", F.posexplode(words(F.col("value"))).alias("p", "word"))
            .select("file", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "word"))


def split_chars(lines: DataFrame) -> DataFrame:
    """One row per character occurrence: file, line_no, pos (1-based code point), ch."""
    return (lines.select("file", "line_no", F.posexplode(chars(F.col("value"))).alias("p", "ch"))
            .select("file", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "ch"))


def word_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """word, count over all lines; partial counts are combined map-side before the shuffle."""
    return (lines.select(F.explode(words(F.col(col))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def char_count(lines: DataFrame, col: str = "value") -> DataFrame:
    """ch, count over all lines."""
    return (lines.select(F.explode(chars(F.col(col))).alias("ch"))
            .groupBy("ch").agg(F.count(F.lit(1)).alias("count")))


def words_by_count(counts: DataFrame) -> DataFrame:
    """Every word ranked by count descending, ties by word: rank, word, count."""
    ranked = global_rank(counts, [("count", False), ("word", True)], "rank", split_depth=2)
    return ranked.select(F.col("rank").cast("long"), "word", "count")


def top_words(counts: DataFrame, k: int = 5) -> DataFrame:
    """The k most frequent words: rank, word, count (ties by word)."""
    order = [F.col("count").desc(), F.col("word")]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "word", "count")


def heavy_words(lines: DataFrame, support: float = 0.005, col: str = "value") -> DataFrame:
    """Every word with at least one and a half times ``support`` of all occurrences, with its count.

    Candidates come from Spark's frequent-items sketch, which keeps at most 1/support
    entries per partition and misses no word above the support; the candidates (a list of
    at most 1/support words) are then counted exactly in one more pass.
    """
    occ = lines.select(F.explode(words(F.col(col))).alias("word"))
    total = occ.count()
    if total == 0:
        return occ.select("word", F.lit(0).cast("long").alias("est_count")).limit(0)
    cands = occ.stat.freqItems(["word"], support)
    cand_df = cands.select(F.explode("word_freqItems").alias("word")).distinct()
    counted = (occ.join(F.broadcast(cand_df), "word")
               .groupBy("word").agg(F.count(F.lit(1)).alias("est_count")))
    floor = total * (support * 1.5)
    return counted.where(F.col("est_count") >= F.lit(floor))


def distinct_words(lines: DataFrame, col: str = "value", rsd: float = 0.005) -> DataFrame:
    """One row: est_distinct (HyperLogLog++ estimate of distinct words) and total occurrences."""
    occ = lines.select(F.explode(words(F.col(col))).alias("word"))
    return occ.agg(F.approx_count_distinct("word", rsd).cast("double").alias("est_distinct"),
                   F.count(F.lit(1)).alias("total"))
