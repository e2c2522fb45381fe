"""Late records, repeated batches, long chains and lines that are not one object. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cellfeed.operators.graph import connected_components
from cellfeed.sources.tables import TOPIC_RECORDS
from cellfeed.streaming import message_streams


def _files(spark, schema, batches) -> str:
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i, rows in enumerate(batches):
        part = f"{root}/part{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.utime(f"{part}/{name}", (1_700_000_000 + i, 1_700_000_000 + i))
    return root


def test_records_weeks_behind_are_kept_and_repeats_drop(spark):
    now = dt.datetime(2026, 5, 1)
    row = lambda offset, days, part: (bytes([0, 0, 0, 7]), b"x", "t", part, offset, now - dt.timedelta(days=days))
    src = _files(spark, TOPIC_RECORDS, [[row(1, 0, 0), row(1, 0, 0)], [row(1, 30, 1), row(1, 0, 0)]])
    stream = lambda: message_streams.topic_stream(spark, f"{src}/*", "parquet", files_per_batch=1)
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    message_streams.consume(stream(), root)
    assert sorted((r["partition"], r["offset"]) for r in message_streams.consumed(spark, root).collect()) == [(0, 1), (1, 1)]
    message_streams.count_keys(stream(), f"{root}/keys")
    assert [(r["key"], r["count"]) for r in message_streams.key_counts(spark, f"{root}/keys").collect()] == [(7, 2)]


def test_long_chain_is_one_component(spark):
    chain = spark.range(400).select(F.format_string("%04d", "id").alias("follower"), F.format_string("%04d", F.col("id") + 1).alias("author"))
    found = connected_components(chain)
    assert {(r["component"], r["size"]) for r in found.collect()} == {("0000", 401)} and found.count() == 401
