"""An index that finds row keys by any text inside them.

It holds every piece of three characters of every key, sorted by piece, so that a search reads only the row groups with its own
pieces. Keys are padded at the end: each of their characters starts a piece, which texts of one or two characters are found by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfeed.operators import cells
from cellfeed.operators.skew import lookup_join

PIECE = 3
PADDING = "\u0000" * PIECE


def _pieces(text: Column, count: Column) -> Column:
    """The first ``count`` overlapping pieces of ``text``, each once."""
    return F.array_distinct(F.transform(F.sequence(F.lit(1), count), lambda i: F.substring(text, i, F.lit(PIECE))))


def write_key_index(store: DataFrame, path: str) -> DataFrame:
    """Write the index of all row keys of ``store`` (tbl, row_key) to the new folder ``path``: piece, tbl, row_key."""
    key = F.lower("row_key")
    pieces = _pieces(F.concat(key, F.lit(PADDING)), F.length(key) + 1)
    (store.select(*cells.ROW).where(F.col("row_key").isNotNull()).distinct().select(F.explode(pieces).alias("piece"), *cells.ROW)
     .repartitionByRange("piece", *cells.ROW).sortWithinPartitions("piece", *cells.ROW).write.parquet(path))
    return store.sparkSession.read.parquet(path)


def keys_with_pieces(index: DataFrame, text: str) -> DataFrame:
    """The keys that hold all pieces of ``text``, ignoring case: tbl, row_key. Few of them may not hold the text itself."""
    lowered = F.lower(F.lit(text))
    short, pieces = index.sparkSession.range(1).select(
        F.when(F.length(lowered) < PIECE, lowered), F.when(F.length(lowered) >= PIECE, _pieces(lowered, F.length(lowered) - PIECE + 1))).first()
    if pieces is None:
        return index.where(F.col("piece").startswith(short)).select(*cells.ROW).distinct()
    found = index.where(F.col("piece").isin(pieces)).groupBy(*cells.ROW).agg(F.count(F.lit(1)).alias("n"))
    return found.where(F.col("n") == F.lit(len(pieces))).select(*cells.ROW)


def rows_containing(store: DataFrame, index: DataFrame, text: str) -> DataFrame:
    """The cells of ``store`` whose row key contains ``text``, ignoring case, found through ``index``."""
    return cells.key_contains(lookup_join(store, keys_with_pieces(index, text), cells.ROW, "left_semi"), text)
