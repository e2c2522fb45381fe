"""Helpers shared by the corpus operators: reading tables, storing intermediate results on
shared storage, Arrow maps that append columns, and gapless numbering without one task per group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellfeed.session import new_work_dir
from cellfeed.sources.tables import table_path

#: Bytes of input that one call of a mapped function gets at most, beyond its last rows.
CHUNK_BYTES = 4 << 20
#: Rows by which chunks grow, and entries that a task's caches of words keep.
SLICE_ROWS = 256
CACHED_WORDS = 150_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``benchmark`` or ``labels``)."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder on shared storage and read back: later passes neither
    repeat its work nor depend on executors that have gone."""
    path = f"{new_work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_bucket(column: str, modulus: int) -> Column:
    """``crc32`` of the id as text, modulo ``modulus``: a split that no row order changes."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % modulus


def append_columns(df: DataFrame, make: Callable[[], Callable[[pa.Table], dict]],
                   fields: list[T.StructField], chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``df`` with computed columns, each chunk of rows in one call.

    ``make()`` runs once per task and returns a function from a chunk to its new columns. An
    input column whose name equals a new one, in any case, is replaced.
    """
    new = {f.name.lower() for f in fields}
    keep = [f for f in df.schema.fields if f.name.lower() not in new]
    names = [f.name for f in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute, held, size = make(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(held).combine_chunks()
            added = compute(table)
            columns = [table.column(n) for n in names] + [added[f.name] for f in fields]
            out = pa.Table.from_arrays(columns, names=names + [f.name for f in fields])
            yield from out.to_batches()

        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                held.append(batch.slice(at, SLICE_ROWS))
                size += held[-1].nbytes
                if size >= chunk_bytes:
                    yield from flush()
                    held, size = [], 0
        if held:
            yield from flush()

    return df.mapInArrow(run, T.StructType(keep + fields))


def byte_texts(table: pa.Table, column: str) -> list[bytes]:
    """The texts of a chunk as UTF-8 bytes, nulls as empty."""
    return [x or b"" for x in table.column(column).cast(pa.binary()).to_pylist()]


def sample_per_group(df: DataFrame, group: str, id_column: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each non-null ``group``, or all of a smaller one: those whose hash of
    ``id_column`` lies under the group's share. The same ids give the same sample, in any order."""
    sizes = df.where(F.col(group).isNotNull()).groupBy(F.col(group).alias("_group")).agg((F.lit(rows) / F.count(F.lit(1))).alias("_share"))
    place = F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1 << 30)) / (1 << 30)
    return df.join(F.broadcast(sizes), F.col(group) == F.col("_group")).where(place < F.col("_share")).drop("_group", "_share")


def sample_rows(df: DataFrame, id_column: str, rows: int) -> DataFrame:
    """About ``rows`` rows, or all of a smaller table, chosen by a hash of ``id_column``."""
    share = rows / max(df.count(), 1)
    return df.where(F.pmod(F.xxhash64(F.col(id_column).cast("string")), F.lit(1 << 30)) < share * (1 << 30))


def number_rows(df: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """``df`` with gapless numbers from 0 in each ``group``, by ``order`` within hashed chunks.

    A group is numbered by many tasks: each chunk on its own, after the sizes of the chunks
    before it. ``df`` is read twice and so should be a stored table.
    """
    chunks = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    df = df.withColumn("_chunk", F.pmod(F.hash(*order), F.lit(chunks)))
    sizes = df.groupBy(group, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, "_chunk").orderBy(*order)
    return (df.withColumn("_row", F.row_number().over(inside) - 1)
            .join(offsets, [group, "_chunk"])
            .withColumn(name, F.col("_row") + F.col("_before")).drop("_chunk", "_row", "_before"))
