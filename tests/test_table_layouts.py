"""Layouts that let lookups skip files, and the index of key pieces, give the rows of a full scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cellfeed.operators.cells import key_contains
from cellfeed.plans.cell_jobs import cell_table_load
from cellfeed.sources.clustering import write_clustered
from cellfeed.sources.key_index import rows_containing, write_key_index
from tests.conftest import rows


@pytest.fixture(scope="module")
def store(spark, small, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cells") / "store")
    # Made-up keys: empty, short, with letters whose lower case is longer, with wildcards.
    odd = [("goods", k, "info", "name", 1, "x") for k in ("", "a", "Ab", "İstanbul", "100%_x", "aaaa", "g\U0001d54f")]
    loaded = cell_table_load(spark, small)
    loaded.unionByName(spark.createDataFrame(odd, loaded.schema)).write.parquet(path)
    return spark.read.parquet(path)


def test_index_finds_what_a_scan_finds(spark, store, tmp_path):
    index = write_key_index(store, str(tmp_path / "index"))
    for text in ["G00-000001", "g00", "0-0", "77", "7", "", "aaa", "AB", "İs", "%_", "b\u0000", "\U0001d54f", "nowhere"]:
        assert rows(rows_containing(store, index, text)) == rows(key_contains(store, text)), text
    # Pieces reach the scan as filters.
    plan = rows_containing(store, index, "G00-000001")._jdf.queryExecution().executedPlan().toString()
    assert "In(piece, [" in plan


def test_lookups_by_key_and_by_time_skip_files(spark, store, tmp_path):
    table = write_clustered(store, str(tmp_path / "clustered"), ["row_key", "ts"], 16)
    assert rows(table) == rows(store)
    spans = table.groupBy(F.col("_metadata.file_path")).agg(*[f(c).alias(f"{n}_{c}") for c in ("row_key", "ts")
                                                             for n, f in (("lo", F.min), ("hi", F.max))]).collect()
    assert len(spans) > 8
    for column in ("row_key", "ts"):
        wanted = [r[0] for r in store.select(column).distinct().orderBy(F.rand(3)).limit(50).collect()]
        read = sum(s[f"lo_{column}"] <= v <= s[f"hi_{column}"] for v in wanted for s in spans)
        assert read < 0.6 * len(wanted) * len(spans), column
    assert write_clustered(store.limit(0), str(tmp_path / "none"), ["row_key", "ts"], 4).isEmpty()
