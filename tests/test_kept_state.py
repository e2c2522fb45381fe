"""State kept by streaming queries: late repeats, restarts and runs at an interval. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from cellfeed.sources.tables import  TOPIC_RECORDS
from cellfeed.streaming import cell_stream, message_streams
from cellfeed.streaming.keyed_state import merge_intervals

START = dt.datetime(2026, 5, 1)


@pytest.fixture
def root() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def arrive(spark, folder: str, name: str, schema, rows: list[tuple]) -> None:
    """One more file in a stream's folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part={name}")


def stream(spark, folder: str, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/part=*")


def test_intervals_hold_exactly_the_numbers_added():
    rng, seen = random.Random(3), set()
    starts = ends = np.zeros(0, np.int64)
    for _ in range(50):
        new = sorted({rng.randrange(400) for _ in range(rng.randrange(12))} - seen, key=lambda _: rng.random())
        starts, ends = merge_intervals(starts, ends, np.array(new, np.int64))
        seen |= set(new)
        assert [n for a, b in zip(starts, ends) for n in range(a, b)] == sorted(seen)
        assert (starts[1:] > ends[:-1]).all()


def test_a_repeat_many_batches_later_is_passed_once_and_nothing_is_read_again(spark, root):
    record = lambda offset, value=b"x", partition=0: (bytes([255, 255, 255, 254]), value, "t", partition, offset, START)
    for i in range(6):
        arrive(spark, f"{root}/in", str(i), TOPIC_RECORDS, [record(i), record(i), record(0), record(10 + i, b"\xff" if i == 2 else None), record(1 << 40, b"far", i)])
        # Each run is a restart, and finds only the newest file unread.
        query = message_streams.consume(stream(spark, f"{root}/in", TOPIC_RECORDS), f"{root}/job")
        assert query.lastProgress is None or query.lastProgress["numInputRows"] in (0, 5)
    found = [(r["partition"], r["offset"], r["key"], r["value"]) for r in message_streams.consumed(spark, f"{root}/job").collect()]
    assert len(found) == 18 and set(found) == {row for i in range(6) for row in ((0, i, -2, "x"), (0, 10 + i, -2, None), (i, 1 << 40, -2, "far"))}
    assert [r["offset"] for r in message_streams.consumed(spark, f"{root}/job", undecodable=True).collect()] == [12]


def topic_rows(records: list[tuple]) -> dict:
    """The store after ``records`` one by one, in order of timestamp, partition and offset."""
    rows: dict[tuple, dict] = {}
    for key, value, topic, partition, offset, at in sorted(set(records), key=lambda r: (r[5], r[3], r[4])):
        if key is None or len(key) != 4 or value == b"\xff":
            continue
        row = rows.setdefault((topic, str(int.from_bytes(key, "big", signed=True))), {})
        if value is None:
            row.clear()
        else:
            row[int((at - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1))] = value.decode()
    return {(*row, ts, text) for row, cells in rows.items() for ts, text in sorted(cells.items())[-3:]}


def test_topic_tables_match_records_applied_one_by_one(spark, root):
    rng = random.Random(8)
    records = [(rng.choice([None, b"\0", *[(n % (1 << 32)).to_bytes(4, "big") for n in (-1, 0, 7)]]), rng.choice([None, b"\xff", *[b"v%d" % k for k in range(12)]]),
                rng.choice("st"), p, o, START + dt.timedelta(milliseconds=rng.randrange(8), microseconds=rng.randrange(999))) for p in range(3) for o in range(60)]
    rng.shuffle(records)
    for i, part in enumerate([records[:80], records[60:], records[:20]]):
        arrive(spark, f"{root}/in", str(i), TOPIC_RECORDS, part)
        cell_stream.watch_topics(stream(spark, f"{root}/in", TOPIC_RECORDS), f"{root}/job", None)
    assert {tuple(r) for r in cell_stream.topic_tables(spark, f"{root}/job").collect()} == topic_rows(records)
    assert spark.read.parquet(f"{root}/job/quarantine").where(F.octet_length("key") == 4).select("value").distinct().count() == 1
