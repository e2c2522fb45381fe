"""Exported users each have a folder of their own. All users and values are made up."""

from __future__ import annotations

import os

from cellfeed.plans.user_jobs import write_export
from tests.conftest import rows


def test_each_user_has_a_folder_and_the_rows_come_from_one_table(spark, tmp_path):
    export = spark.createDataFrame([(f"u{i % 20}", "post", f"u{i % 20}_{i}", i, None if i % 3 else "text") for i in range(60)],
                                   "user string, part string, name string, ts long, value string")
    found = write_export(export, f"{tmp_path}/export")
    assert rows(found) == rows(export)
    assert {name for name in os.listdir(tmp_path / "export") if "=" in name} == {f"owner=u{i}" for i in range(20)}
    assert rows(spark.read.schema(export.schema).parquet(f"{tmp_path}/export").select(*export.columns)) == rows(export)
    assert not any("owner=" in path for path in found.inputFiles())
