"""Cell store jobs: build tables from the put and delete logs, read and change them.

Each public function takes ``(spark, data_dir)`` where ``data_dir`` holds ``cell_puts``,
``cell_deletes`` and ``table_families`` as Parquet, and returns its result as a DataFrame.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellfeed.functions.quantiles import median_distinct
from cellfeed.operators import cells
from cellfeed.operators.episodes import episodes_above
from cellfeed.operators.ranking import global_rank
from cellfeed.plans.io import job, write_parquet
from cellfeed.session import new_work_dir
from cellfeed.sources.cell_tables import LOOKUP_OPTIONS, drop_tables, table_contents
from cellfeed.sources.tables import read_table
from cellfeed.sources.versions import create_table, read_table_at, replace_table

CELLS = T.StructType([T.StructField(c, T.LongType() if c == "ts" else T.StringType()) for c in cells.CELL_COLUMNS])


def _logs(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "cell_puts"), read_table(spark, data_dir, "cell_deletes"),
            read_table(spark, data_dir, "table_families"))


def _store(spark: SparkSession, data_dir: str) -> DataFrame:
    puts, deletes, families = _logs(spark, data_dir)
    return cells.build_store(puts, deletes, families)


def _cells_out(df: DataFrame) -> DataFrame:
    return df.select(*cells.CELL_COLUMNS)


def median_put_seq(puts: DataFrame):
    """The median of the distinct put seqs, the default split point of the put log."""
    return median_distinct(puts, "seq")


def write_store_tables(spark: SparkSession, store: DataFrame, families: DataFrame, out_dir: str,
                       database: str) -> DataFrame:
    """Write each store table as a catalog table partitioned by family, created only if
    absent, with its families and version limits in the table properties.

    The store is written once, partitioned by table, and each table is created from its
    partition of that write.
    """
    staged = write_parquet(store.select(*cells.CELL_COLUMNS)
                           .repartitionByRange("tbl", "family", "row_key", "qualifier")
                           .sortWithinPartitions("tbl", "family", "row_key", "qualifier", F.col("ts").desc()),
                           f"{out_dir}/_staged", partition_by=["tbl"])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{out_dir}/{database}'")
    options = ", ".join(f"'{key}' = '{value}'" for key, value in LOOKUP_OPTIONS.items())
    # The declarations are catalog metadata: one short list per table.
    declared: dict[str, list[tuple[str, int]]] = {}
    for row in families.select("tbl", "family", "max_versions").distinct().collect():
        declared.setdefault(row["tbl"], []).append((row["family"], row["max_versions"]))
    for tbl, fams in sorted(declared.items()):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", tbl):
            raise ValueError(f"table name {tbl!r} is not a plain identifier")
        props = ", ".join([f"'families' = '{','.join(f for f, _ in sorted(fams))}'"]
                          + [f"'max_versions.{f}' = '{n}'" for f, n in sorted(fams)])
        view = f"_cells_{tbl}"
        staged.where(F.col("tbl") == F.lit(tbl)).drop("tbl").createOrReplaceTempView(view)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{tbl} USING parquet OPTIONS ({options}) "
                  f"PARTITIONED BY (family) TBLPROPERTIES ({props}) "
                  f"AS SELECT row_key, qualifier, ts, value, family FROM {view}")
        spark.catalog.dropTempView(view)
    return staged.select(*cells.CELL_COLUMNS)


@job
def cell_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every store table from the logs and write it; rejected puts are quarantined."""
    return load_tables(spark, data_dir, "cell_table_load")[0]


def load_tables(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, str]:
    """All cells, and the new database that holds them as tables; both are made for the job ``name``."""
    puts, deletes, families = _logs(spark, data_dir)
    out = new_work_dir(spark, name)
    accepted, rejected = cells.split_puts(puts, families)
    write_parquet(rejected.dropDuplicates(["seq"])
                  .withColumn("reason", F.lit("undeclared_family")), f"{out}/rejected_puts")
    store = cells.retain_versions(cells.apply_deletes(cells.latest_versions(accepted), deletes), families)
    database = "cells_" + out.rsplit("-", 1)[-1]
    return write_store_tables(spark, store, families, out, database), database


@job
def cell_table_drop(spark: SparkSession, data_dir: str, names: tuple[str, ...] = ("goods", "Profile", "archive", "goods")) -> DataFrame:
    """Build the store tables, drop those with exactly these ``names`` and list the families of the others with their
    contents. Names without a table are written to a table of their own."""
    _, database = load_tables(spark, data_dir, "cell_table_drop")
    missing = drop_tables(spark, database, list(names))
    spark.createDataFrame([(name,) for name in missing], "name string").write.parquet(new_work_dir(spark, "cell_table_drop") + "/names_without_table")
    return table_contents(spark, database)


@job
def cell_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of every column of every row of every table."""
    return _cells_out(cells.newest(_store(spark, data_dir)))


@job
def cell_range_scan(spark: SparkSession, data_dir: str, tbl: str = "station",
                    start: str = "10001", stop: str = "10010") -> DataFrame:
    """Newest cells of rows with ``start <= row_key < stop`` (byte order) in one table."""
    store = cells.key_range(_store(spark, data_dir).where(F.col("tbl") == F.lit(tbl)), start, stop)
    return _cells_out(cells.newest(store))


@job
def cell_scan_time_range(spark: SparkSession, data_dir: str, start: int = 1772323200000,
                         stop: int = 1775001600000) -> DataFrame:
    """Each column's newest retained version with ``start <= ts < stop`` (March 2026 by default)."""
    inside = _store(spark, data_dir).where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(stop)))
    newest = inside.groupBy(*cells.COLUMN).agg(F.max("ts").alias("newest"), F.max_by("value", "ts").alias("value"))
    return _cells_out(newest.withColumnRenamed("newest", "ts"))


def update_cells(spark: SparkSession, path: str, puts: DataFrame, deletes: DataFrame, families: DataFrame) -> DataFrame:
    """Apply later puts and deletes to the cell table at ``path`` and return the changed cells."""
    before = read_table_at(spark, path, CELLS)
    return cells.changes(before, replace_table(cells.apply_calls(before, puts, deletes, families), path))


@job
def cell_table_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the calls after the median put to the stored cells of those before; return what changed.

    Rejected puts are quarantined. The table of earlier calls is made only if absent.
    """
    puts, deletes, families = _logs(spark, data_dir)
    cut = F.lit(int(median_put_seq(puts)))
    out = new_work_dir(spark, "cell_table_update")
    earlier, later = F.col("seq") <= cut, F.col("seq") > cut
    create_table(spark, f"{out}/cells", CELLS,
                 lambda: _cells_out(cells.build_store(puts.where(earlier), deletes.where(earlier), families)))
    _, rejected = cells.split_puts(puts.where(later), families)
    write_parquet(rejected.dropDuplicates(["seq"]), f"{out}/rejected_puts")
    return update_cells(spark, f"{out}/cells", puts.where(later), deletes.where(later), families)


@job
def cell_get_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest cells of every row named by a delete call, existing or not."""
    _, deletes, _ = _logs(spark, data_dir)
    requests = deletes.select(*cells.ROW).distinct()
    return _cells_out(cells.newest(_store(spark, data_dir)).join(requests, cells.ROW, "left_semi"))


@job
def cell_get_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value of every column named by a column delete call."""
    _, deletes, _ = _logs(spark, data_dir)
    requests = deletes.where(F.col("kind") == F.lit("column")).select(*cells.COLUMN).distinct()
    return _cells_out(cells.newest(_store(spark, data_dir)).join(requests, cells.COLUMN, "left_semi"))


@job
def cell_get_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every retained version, numbered from the newest, of the rows named by delete calls."""
    _, deletes, _ = _logs(spark, data_dir)
    requests = deletes.select(*cells.ROW).distinct()
    hits = _store(spark, data_dir).join(requests, cells.ROW, "left_semi")
    return hits.select(*cells.CELL_COLUMNS, F.col("version").cast("int"))


@job
def cell_get_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retained cells whose ts equals a requested (tbl, row_key, ts) exactly.

    The requests are the distinct (tbl, row_key, ts) of accepted puts.
    """
    puts, _, families = _logs(spark, data_dir)
    accepted, _ = cells.split_puts(puts, families)
    requests = accepted.select("tbl", "row_key", "ts").distinct()
    return _cells_out(_store(spark, data_dir).join(requests, ["tbl", "row_key", "ts"], "left_semi"))


@job
def cell_family_filter(spark: SparkSession, data_dir: str, tbl: str = "profile",
                       family: str = "meta") -> DataFrame:
    """One family's newest cells with qualifiers as data: row_key, qualifier, ts, value."""
    store = _store(spark, data_dir).where((F.col("tbl") == F.lit(tbl)) & (F.col("family") == F.lit(family)))
    return cells.newest(store).select("row_key", "qualifier", "ts", "value")


@job
def cell_copy_columns(spark: SparkSession, data_dir: str, tbl: str = "goods", family: str = "info",
                      qualifiers: tuple[str, ...] = ("name", "color")) -> DataFrame:
    """Copy chosen columns of one table, every retained version with key and ts, into a new
    store table."""
    out = new_work_dir(spark, "cell_copy_columns")
    store = _store(spark, data_dir).where(
        (F.col("tbl") == F.lit(tbl)) & (F.col("family") == F.lit(family))
        & F.col("qualifier").isin(*qualifiers))
    copy = store.select("row_key", "family", "qualifier", "ts", "value")
    return write_parquet(copy.repartitionByRange("row_key").sortWithinPartitions("row_key", "qualifier"),
                         f"{out}/copy")


@job
def cell_retain_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest versions of each column of the raw put log (no validation or deletes), as many
    as the family declares, one for undeclared families, ranked from the newest."""
    puts, _, families = _logs(spark, data_dir)
    kept = cells.retain_versions(cells.latest_versions(puts), families, default_limit=1)
    return kept.select(*cells.CELL_COLUMNS, F.col("version").cast("int").alias("rank"))


@job
def cell_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the puts after the median put into the table built from the calls before it.

    Writes the merged table; rejected batch puts are quarantined.
    """
    puts, deletes, families = _logs(spark, data_dir)
    out = new_work_dir(spark, "cell_upsert")
    cut = median_put_seq(puts)
    existing = cells.build_store(puts.where(F.col("seq") <= F.lit(cut)),
                                 deletes.where(F.col("seq") <= F.lit(cut)), families)
    accepted, rejected = cells.split_puts(puts.where(F.col("seq") > F.lit(cut)), families)
    write_parquet(rejected.dropDuplicates(["seq"]), f"{out}/rejected_puts")
    merged = cells.merge_puts(existing, accepted, families)
    return _cells_out(write_parquet(merged, f"{out}/table"))


def _unlimited_table(spark: SparkSession, data_dir: str) -> DataFrame:
    puts, _, families = _logs(spark, data_dir)
    accepted, _ = cells.split_puts(puts, families)
    return cells.latest_versions(accepted)


@job
def cell_delete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of all accepted puts (no version limit) less every row a row delete names."""
    _, deletes, _ = _logs(spark, data_dir)
    keys = deletes.where(F.col("kind") == F.lit("row"))
    return _cells_out(cells.delete_rows(_unlimited_table(spark, data_dir), keys))


@job
def cell_delete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of all accepted puts (no version limit) less every column a column delete names."""
    _, deletes, _ = _logs(spark, data_dir)
    targets = deletes.where(F.col("kind") == F.lit("column"))
    return _cells_out(cells.delete_columns(_unlimited_table(spark, data_dir), targets))


@job
def cell_multi_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows fetched for a list of requests in request order: the delete calls by seq, each
    naming (tbl, row_key); repeated requests repeat and misses give nothing."""
    _, deletes, _ = _logs(spark, data_dir)
    requests = global_rank(deletes.select("seq", *cells.ROW), [("seq", True)], "position")
    hits = requests.join(cells.newest(_store(spark, data_dir)), cells.ROW)
    return hits.select(F.col("position").cast("long"), *cells.CELL_COLUMNS)


@job
def cell_key_contains(spark: SparkSession, data_dir: str, text: str = "G00-000001") -> DataFrame:
    """Newest cells of rows whose key contains ``text``, ignoring case."""
    return _cells_out(cells.newest(cells.key_contains(_store(spark, data_dir), text)))


@job
def cell_table_as_of_seq(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store as it stood after the median put call."""
    puts, deletes, families = _logs(spark, data_dir)
    cut = median_put_seq(puts)
    store = cells.build_store(puts.where(F.col("seq") <= F.lit(cut)),
                              deletes.where(F.col("seq") <= F.lit(cut)), families)
    return _cells_out(store)


# Station measurements turned into typed columns.
STATION_QUALIFIERS = ("pm", "noise", "temp", "humidity")
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def parse_decimal(col: F.Column) -> F.Column:
    """Text as a double when, trimmed, it is a decimal number; null otherwise."""
    t = F.trim(col)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


@job
def station_readings_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station with its newest pm, noise, temp and humidity as doubles."""
    store = cells.newest(_store(spark, data_dir)).where(
        (F.col("tbl") == F.lit("station")) & (F.col("family") == F.lit("info"))
        & F.col("qualifier").isin(*STATION_QUALIFIERS))
    aggs = [F.max(F.when(F.col("qualifier") == F.lit(q), parse_decimal(F.col("value")))).alias(q)
            for q in STATION_QUALIFIERS]
    return store.groupBy("row_key").agg(*aggs, F.max("ts").alias("updated_ts"))


@job
def cell_column_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table column: rows holding it, retained versions and value bytes (UTF-8)."""
    per_row = (_store(spark, data_dir)
               .groupBy("tbl", "family", "qualifier", "row_key")
               .agg(F.count(F.lit(1)).alias("v"), F.sum(F.octet_length("value")).alias("b")))
    return per_row.groupBy("tbl", "family", "qualifier").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("v").cast("long").alias("versions"),
        F.sum("b").cast("long").alias("bytes"))


def plain_number(col: F.Column) -> F.Column:
    """Text as a double when, without surrounding spaces, it is digits with an optional minus sign and point; null otherwise."""
    text = F.trim(col)
    return F.when(text.rlike(r"^-?[0-9]+([.][0-9]+)?\z"), text.cast("double"))


@job
def station_readings_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station, measure and UTC day of all readings ever put: numbers, other values, and the
    lowest, highest and mean number. The last put of one (station, measure, time) is its reading."""
    puts = read_table(spark, data_dir, "cell_puts").where("tbl = 'station' AND family = 'info'")
    readings = puts.groupBy("row_key", "qualifier", "ts").agg(F.max_by("value", "seq").alias("value"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("ts") / 86_400_000).cast("int"))
    return (readings.select("row_key", "qualifier", day.alias("day"), plain_number(F.col("value")).alias("number"))
            .groupBy("row_key", "qualifier", "day")
            .agg(F.count("number").alias("readings"), F.count_if(F.col("number").isNull()).alias("rejected"),
                 F.min("number").alias("low"), F.max("number").alias("high"), F.avg("number").alias("mean")))


@job
def station_alert_episodes(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Every stretch of successive ``pm`` readings of a station above ``limit``, over all readings ever put.

    The last put of one (station, time) is its reading; values that are no numbers are passed over.
    """
    puts = read_table(spark, data_dir, "cell_puts").where("tbl = 'station' AND family = 'info' AND qualifier = 'pm'")
    readings = (puts.groupBy("row_key", "ts").agg(F.max_by("value", "seq").alias("value"))
                .withColumn("value", plain_number(F.col("value"))).where(F.col("value").isNotNull()))
    return episodes_above(readings, limit)
