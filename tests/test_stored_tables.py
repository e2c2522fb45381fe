"""Tables that are changed in place of being rebuilt, and reads from stored tables. All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cellfeed.plans.cell_jobs import  write_store_tables
from cellfeed.sources.cell_tables import drop_tables, stored_row, table_contents, table_families, table_names


@pytest.fixture(scope="module")
def database(spark):
    """Two tables with even row numbers as keys, and one without cells."""
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    name = "cells_" + os.path.basename(out).replace("-", "_")
    families = spark.createDataFrame([("readings", "info", 2), ("readings", "meta", 1), ("other", "info", 1), ("blank", "info", 3)], "tbl string, family string, max_versions int")
    cells = spark.range(0, 20_000, 2).select(F.lit("readings").alias("tbl"), F.format_string("%06d", "id").alias("row_key"), F.lit("info").alias("family"),
                                             F.lit("q").alias("qualifier"), F.explode(F.expr("array(1L, 2L)")).alias("ts"), F.col("id").cast("string").alias("value"))
    write_store_tables(spark, cells.unionByName(cells.where("row_key <= '000002' and ts = 1").withColumn("tbl", F.lit("other"))), families, out, name)
    return name


def rows_scanned(df) -> int:
    """Rows that the scan of ``df`` took out of its files."""
    df.collect()
    plan, found = df._jdf.queryExecution().executedPlan(), 0
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        if node.getClass().getSimpleName() == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node.getClass().getSimpleName().endswith("QueryStageExec"):
            nodes.append(node.plan())
        elif node.getClass().getSimpleName() == "FileSourceScanExec":
            found += node.metrics().apply("numOutputRows").value()
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return found


def test_lookups_skip_row_groups_without_the_key(spark, database):
    assert [tuple(r) for r in stored_row(spark, database, "readings", "000100").collect()] == [("info", "q", 2, "100")]
    assert stored_row(spark, database, "readings", "000100", versions=5).count() == 2
    assert rows_scanned(spark.table(f"{database}.readings").where("row_key >= '000101'").select("row_key")) > 0
    # Odd keys lie between those of each row group, so only its Bloom filter can tell that they are absent.
    skipped = [rows_scanned(spark.table(f"{database}.readings").where(F.col("row_key") == f"{key:06d}").select("row_key")) for key in range(101, 121, 2)]
    assert skipped.count(0) >= 8


def test_tables_are_listed_and_dropped_by_exact_name(spark, database):
    assert {tuple(r) for r in table_contents(spark, database).collect()} == {
        ("readings", "info", 2, 10_000, 20_000), ("readings", "meta", 1, 0, 0), ("other", "info", 1, 2, 2), ("blank", "info", 3, 0, 0)}
    assert drop_tables(spark, database, ["other", "Readings", "none", "other"]) == ["Readings", "none"]
    assert table_names(spark, database) == ["blank", "readings"]
    assert {tuple(r) for r in table_families(spark, database).collect()} == {("readings", "info", 2), ("readings", "meta", 1), ("blank", "info", 3)}
