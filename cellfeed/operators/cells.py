"""A versioned wide-column store as long-form cells.

A table is the DataFrame ``(tbl, row_key, family, qualifier, ts, value)``: one row per
retained version of a column. It is derived from two logs:

* puts ``(seq, tbl, row_key, family, qualifier, ts, value)``; a put to a family that is not
  declared for its table is rejected;
* deletes ``(seq, tbl, kind, row_key, family, qualifier)``; a ``row`` delete removes every
  cell of the row and a ``column`` delete every version of the column, among puts with a
  smaller seq only; later puts survive.

Per ``(tbl, row_key, family, qualifier, ts)`` the highest-seq put wins, and each column keeps
the ``max_versions`` newest versions declared for its family. The surviving puts of a column
are exactly those newer than its last delete, so deletes reduce to two max-seq aggregates
joined on the row and column keys; no put is ever compared with every delete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellfeed.operators.skew import lookup_join

ROW = ["tbl", "row_key"]
COLUMN = ["tbl", "row_key", "family", "qualifier"]
VERSION = COLUMN + ["ts"]
CELL_COLUMNS = ["tbl", "row_key", "family", "qualifier", "ts", "value"]


def _declared(families: DataFrame) -> DataFrame:
    """The declared families, sent to every task: they are few, so a shuffle by family would gather all cells in a few tasks."""
    return F.broadcast(families.select("tbl", "family", "max_versions").dropDuplicates(["tbl", "family"]))


def split_puts(puts: DataFrame, families: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) puts by whether (tbl, family) is declared, case-sensitively."""
    fams = _declared(families).select("tbl", "family")
    return puts.join(fams, ["tbl", "family"], "left_semi"), puts.join(fams, ["tbl", "family"], "left_anti")


def latest_versions(puts: DataFrame) -> DataFrame:
    """Per (tbl, row_key, family, qualifier, ts): the highest-seq put's value, and its seq.

    Copies of a put share a seq and a value, so this also removes redelivered puts.
    """
    return (puts.groupBy(*VERSION)
            .agg(F.max_by("value", "seq").alias("value"), F.max("seq").alias("seq")))


def apply_deletes(versions: DataFrame, deletes: DataFrame) -> DataFrame:
    """Drop versions whose put came before a delete of their row or column."""
    row_del = (deletes.where(F.col("kind") == F.lit("row"))
               .groupBy(*ROW).agg(F.max("seq").alias("_row_del")))
    col_del = (deletes.where(F.col("kind") == F.lit("column"))
               .groupBy(*COLUMN).agg(F.max("seq").alias("_col_del")))
    return (lookup_join(versions, row_del, ROW, "left").join(col_del, COLUMN, "left")
            .where((F.col("_row_del").isNull() | (F.col("seq") > F.col("_row_del")))
                   & (F.col("_col_del").isNull() | (F.col("seq") > F.col("_col_del"))))
            .drop("_row_del", "_col_del"))


def version_rank() -> Column:
    """1 for a column's newest version, 2 for the next, by ts."""
    return F.row_number().over(Window.partitionBy(*COLUMN).orderBy(F.col("ts").desc()))


def retain_versions(versions: DataFrame, families: DataFrame, default_limit: int | None = None) -> DataFrame:
    """Keep each column's ``max_versions`` newest versions; adds ``version`` (1 = newest).

    Columns of undeclared families keep ``default_limit`` versions, or are dropped when it is
    None. The largest declared limit is also applied as a literal so Catalyst can cut each
    column to that many rows before the shuffle.
    """
    cap = families.agg(F.max("max_versions")).first()[0] or 0
    if default_limit is not None:
        cap = max(cap, default_limit)
    how = "inner" if default_limit is None else "left"
    limited = versions.join(_declared(families), ["tbl", "family"], how)
    if default_limit is not None:
        limited = limited.withColumn("max_versions", F.coalesce("max_versions", F.lit(default_limit)))
    return (limited.withColumn("version", version_rank())
            .where((F.col("version") <= F.lit(cap)) & (F.col("version") <= F.col("max_versions")))
            .drop("max_versions"))


def build_store(puts: DataFrame, deletes: DataFrame, families: DataFrame) -> DataFrame:
    """Every retained cell: tbl, row_key, family, qualifier, ts, value, seq, version."""
    accepted, _ = split_puts(puts, families)
    return retain_versions(apply_deletes(latest_versions(accepted), deletes), families)


def newest(store: DataFrame) -> DataFrame:
    """The newest retained version of every column."""
    return store.where(F.col("version") == F.lit(1))


def merge_puts(existing: DataFrame, batch_puts: DataFrame, families: DataFrame) -> DataFrame:
    """Upsert a batch of accepted puts into retained cells (which carry their seq).

    A batch put to an existing (row, column, ts) replaces its value when its seq is higher;
    new ts values add versions; then the version limits apply again. Other columns of a row
    stay as they are. Applying the same batch twice gives the same cells.
    """
    cells = existing.select(*CELL_COLUMNS, "seq")
    merged = latest_versions(cells.unionByName(batch_puts.select(*CELL_COLUMNS, "seq")))
    return retain_versions(merged, families)


def apply_calls(stored: DataFrame, puts: DataFrame, deletes: DataFrame, families: DataFrame) -> DataFrame:
    """Retained cells after puts and deletes that all came later than those behind ``stored``.

    A version that a limit dropped earlier never returns: later deletes cover it as well as the
    newer versions that pushed it out. Applying the same calls twice gives the same cells.
    """
    accepted, _ = split_puts(puts, families)
    fresh = apply_deletes(latest_versions(accepted), deletes)
    left = delete_rows(stored, deletes.where(F.col("kind") == F.lit("row")))
    left = delete_columns(left, deletes.where(F.col("kind") == F.lit("column")))
    older = left.select(*CELL_COLUMNS, F.lit(-1).cast("long").alias("seq"))
    return retain_versions(latest_versions(older.unionByName(fresh)), families).select(*CELL_COLUMNS)


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Cells added, removed or given another value: the version's key, old_value, new_value."""
    absent = F.lit(None).cast("string")
    both = (before.select(*VERSION, F.col("value").alias("old_value"), absent.alias("new_value"))
            .unionByName(after.select(*VERSION, absent.alias("old_value"), F.col("value").alias("new_value"))))
    return (both.groupBy(*VERSION).agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove every cell of the rows in ``keys`` (tbl, row_key); unknown keys are ignored."""
    return lookup_join(cells, keys.select(*ROW).distinct(), ROW, "left_anti")


def delete_columns(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Remove every version of the columns in ``targets`` (tbl, row_key, family, qualifier)."""
    return cells.join(targets.select(*COLUMN).distinct(), COLUMN, "left_anti")


def key_contains(cells: DataFrame, text: str) -> DataFrame:
    """Cells whose row key contains ``text``, ignoring case; a literal match."""
    return cells.where(F.lower(F.col("row_key")).contains(F.lower(F.lit(text))))


def key_range(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in byte order."""
    return cells.where((F.col("row_key") >= F.lit(start)) & (F.col("row_key") < F.lit(stop)))
