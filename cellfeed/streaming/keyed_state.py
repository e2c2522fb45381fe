"""State that streaming queries keep by key, and its contents as tables.

A query aggregates its stream by key in update mode, so that each micro-batch touches only the keys it
names. Spark keeps the state in RocksDB and saves each batch's changes to the checkpoint; its state reader
then returns the state of the newest complete batch, also while the query runs. Results are
therefore kept, never counted anew from what came before.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import StructType

from cellfeed.streaming.runner import run_available, run_every

STORE = "spark.sql.streaming.stateStore"
#: Consecutive numbers that one key of the repeat filter covers: a busy partition's records spread over many tasks.
NUMBERS_PER_KEY = 1 << 18


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Settings that a query takes over when it first starts; the number of state partitions then stays."""
    wanted = {f"{STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
              f"{STORE}.rocksdb.changelogCheckpointing.enabled": "true",
              "spark.sql.shuffle.partitions": str(min(int(spark.conf.get("spark.sql.shuffle.partitions")), max(8, spark.sparkContext.defaultParallelism)))}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def run(writer: DataStreamWriter, spark: SparkSession, checkpoint: str, interval: str | None = None) -> StreamingQuery:
    """Run a query with state: over the input that is there now, or every ``interval`` until its ``stop()``."""
    with _state_settings(spark):
        return run_every(writer, checkpoint, interval) if interval else run_available(writer, checkpoint)


def keep(state: DataFrame, checkpoint: str, interval: str | None = None, changes: str | None = None) -> StreamingQuery:
    """Keep the aggregate ``state`` of a stream. The keys that a batch changes are also written to ``changes``,
    one folder a batch, if that is given."""
    writer = state.writeStream.outputMode("update")
    if changes:
        writer = writer.foreachBatch(lambda batch, number: batch.write.mode("overwrite").parquet(f"{changes}/batch_id={number}"))
    else:
        writer = writer.format("noop")
    return run(writer, state.sparkSession, checkpoint, interval)


def kept(spark: SparkSession, checkpoint: str, keys: StructType, *values: tuple[str, str]) -> DataFrame:
    """The state kept at ``checkpoint``: its ``keys``, and ``values`` as pairs of name and type in the order of the aggregate."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], StructType(keys.fields)).select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in values])
    found = state.schema["value"].dataType.fieldNames()
    return state.select("key.*", *[F.col("value")[field].cast(kind).alias(name) for field, (name, kind) in zip(found, values)])


def latest(changes: DataFrame, keys: list[str], value: str, order: str | Column) -> DataFrame:
    """Per key the ``value`` that came last by ``order``: repeats and late changes leave it as it is."""
    return changes.groupBy(*keys).agg(F.max_by(value, order).alias(value))


class SeenNumbers(StatefulProcessor):
    """Passes each number of a key once. What was seen is kept as merged intervals, so a gapless log takes a few bytes."""

    def __init__(self, number: str, columns: list[str]) -> None:
        self.number, self.columns = number, columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "starts array<long>, ends array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        starts, ends = (np.array(x, np.int64) for x in (self.seen.get() if self.seen.exists() else ([], [])))
        for batch in rows:
            numbers = batch[self.number].to_numpy(np.int64)
            at = np.searchsorted(starts, numbers, "right") - 1
            known = (at >= 0) & (numbers < ends[at]) if len(starts) else np.zeros(len(numbers), bool)
            fresh = ~known & ~batch.duplicated(self.number).to_numpy()
            starts, ends = merge_intervals(starts, ends, numbers[fresh])
            yield batch.loc[fresh, self.columns]
        self.seen.update((starts.tolist(), ends.tolist()))

    def close(self) -> None:
        pass


def merge_intervals(starts: np.ndarray, ends: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Disjoint half-open intervals, in order, with new ``numbers`` added and neighbours joined."""
    starts, ends = np.concatenate([starts, numbers]), np.concatenate([ends, numbers + 1])
    order = np.argsort(starts)
    starts, ends = starts[order], ends[order]
    opens = np.concatenate([[True], starts[1:] != ends[:-1]])[:len(starts)]
    return starts[opens], ends[np.concatenate([opens[1:], [True]])[:len(ends)]]


def drop_repeats(stream: DataFrame, group: list[str], number: str) -> DataFrame:
    """``stream`` with each ``number`` (an integer, never null) of a ``group`` once, however late a repeat comes.

    Rows pass through pandas: an integer column with nulls is exact up to 2**53.
    """
    parted = stream.withColumn("_part", F.floor(F.col(number) / NUMBERS_PER_KEY))
    return parted.groupBy(*group, "_part").transformWithStateInPandas(SeenNumbers(number, stream.columns), stream.schema, "Append", "None")
