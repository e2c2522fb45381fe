"""Store tables as the catalog keeps them: reading rows, listing families, dropping tables.

A table is partitioned by family and sorted by row key, and its Parquet files carry a Bloom filter of their
row keys, so that a lookup skips every row group without the key. The families that a table declares and how many
versions each keeps are table properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Options under which tables are written: the filter of a row group with up to a million keys takes about a megabyte.
LOOKUP_OPTIONS = {"parquet.bloom.filter.enabled#row_key": "true", "parquet.bloom.filter.expected.ndv#row_key": "1000000",
                  "parquet.bloom.filter.max.bytes": "2097152", "parquet.bloom.filter.adaptive.enabled": "true"}
FAMILIES = "tbl string, family string, max_versions int"


def table_names(spark: SparkSession, database: str) -> list[str]:
    """The store tables of ``database``."""
    return sorted(t.name for t in spark.catalog.listTables(database) if not t.isTemporary)


def table_families(spark: SparkSession, database: str) -> DataFrame:
    """The families that each table of ``database`` declares: tbl, family, max_versions."""
    found = []
    for name in table_names(spark, database):
        properties = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {database}.{name}").collect()}
        found += [(name, family, int(properties[f"max_versions.{family}"])) for family in properties.get("families", "").split(",") if family]
    return spark.createDataFrame(found, FAMILIES)


def stored_row(spark: SparkSession, database: str, tbl: str, row_key: str, versions: int = 1) -> DataFrame:
    """The newest ``versions`` of every column of one row: family, qualifier, ts, value. A key that is not there has none."""
    newest = Window.partitionBy("family", "qualifier").orderBy(F.desc("ts"))
    return (spark.table(f"{database}.{tbl}").where(F.col("row_key") == F.lit(row_key))
            .withColumn("_version", F.row_number().over(newest)).where(F.col("_version") <= versions)
            .select("family", "qualifier", "ts", "value"))


def drop_tables(spark: SparkSession, database: str, names: list[str]) -> list[str]:
    """Drop the tables of ``database`` with these exact ``names``, and their data; returns the names without a table."""
    there = set(table_names(spark, database))
    for name in there.intersection(names):
        spark.sql(f"DROP TABLE {database}.{name} PURGE")
    return sorted(set(names) - there)


def table_contents(spark: SparkSession, database: str) -> DataFrame:
    """Every declared family with what its table holds: tbl, family, max_versions, rows (with cells in it), cells."""
    families = table_families(spark, database)
    held = spark.createDataFrame([], "tbl string, family string, row_key string")
    for name in table_names(spark, database):
        held = held.unionByName(spark.table(f"{database}.{name}").select(F.lit(name).alias("tbl"), "family", "row_key"))
    counts = (held.groupBy("tbl", "family", "row_key").agg(F.count(F.lit(1)).alias("cells"))
              .groupBy("tbl", "family").agg(F.count(F.lit(1)).alias("rows"), F.sum("cells").alias("cells")))
    return families.join(counts, ["tbl", "family"], "left").select(
        "tbl", "family", "max_versions", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "cells")])
