"""Continuous cell store: puts and deletes applied from streams.

The last put of every version and the last delete of every row and column are kept by key, so puts and
deletes may arrive in any order and any number of times. The store is the kept puts that no later delete covers, up to the
version limits, whenever it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cellfeed.functions.codec import decode_int32, decode_utf8, utf8_is_valid
from cellfeed.operators import cells
from cellfeed.operators.skew import lookup_join
from cellfeed.streaming.keyed_state import keep, kept, latest, run

KEYS = T.StructType([T.StructField("kind", T.StringType()), *[T.StructField(c, T.StringType()) for c in cells.COLUMN], T.StructField("ts", T.LongType())])
RECORD_KEYS = T.StructType([T.StructField("kind", T.StringType()), *[T.StructField(c, T.StringType()) for c in cells.ROW], T.StructField("ts", T.LongType())])
#: Newest versions that a row built from a topic keeps.
RECORD_VERSIONS = 3


def watch_cells(puts: DataFrame, deletes: DataFrame, root: str, interval: str | None = "5 seconds") -> StreamingQuery:
    """Take in new puts and deletes every ``interval`` until the returned query is stopped, or with no
    interval those that are there now."""
    # Nullable like the kind of a delete, so that the state's schema stays the same when a batch has only one of them.
    put = F.when(F.col("seq").isNotNull(), "put").alias("kind")
    changes = (puts.select(put, *cells.CELL_COLUMNS, "seq")
               .unionByName(deletes.select("kind", *cells.COLUMN, F.lit(None).cast("long").alias("ts"), F.lit(None).cast("string").alias("value"), "seq")))
    return keep(latest(changes, KEYS.fieldNames(), "value", "seq"), f"{root}/checkpoint", interval)


def _kept_puts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    state = kept(spark, f"{root}/checkpoint", KEYS, ("value", "string"), ("seq", "long"))
    return state.where("kind = 'put'").drop("kind"), state.where("kind != 'put'")


def store(spark: SparkSession, root: str, families: DataFrame) -> DataFrame:
    """The cells so far, of declared ``families`` only: tbl, row_key, family, qualifier, ts, value."""
    puts, deletes = _kept_puts(spark, root)
    return cells.retain_versions(cells.apply_deletes(puts, deletes), families).select(*cells.CELL_COLUMNS)


def rejected_puts(spark: SparkSession, root: str, families: DataFrame) -> DataFrame:
    """The last puts of versions whose family is not declared."""
    return cells.split_puts(_kept_puts(spark, root)[0], families)[1]


def watch_topics(records: DataFrame, root: str, interval: str | None = "5 seconds") -> list[StreamingQuery]:
    """Take in records of keyed topics as puts every ``interval`` until the returned queries are stopped, or with no
    interval those that are there now.

    A record is a put into the table named like its topic, with its key as row; one without a value deletes the row. Records
    count in order of timestamp, partition and offset. Those without a four-byte key, or whose value is not
    UTF-8, go to a quarantine table.
    """
    usable = F.coalesce((F.octet_length("key") == 4) & F.coalesce(utf8_is_valid(F.col("value")), F.lit(True)), F.lit(False))
    put = F.col("value").isNotNull()
    changes = records.where(usable).select(
        F.when(put, "put").otherwise("row").alias("kind"), F.col("topic").alias("tbl"), decode_int32(F.col("key")).cast("string").alias("row_key"),
        F.when(put, F.floor(F.unix_micros(F.col("timestamp").cast("timestamp")) / 1000)).alias("ts"), decode_utf8(F.col("value")).alias("value"),
        F.struct("timestamp", "partition", "offset").alias("place"))
    rejected = records.where(~usable).writeStream.format("parquet").option("path", f"{root}/quarantine")
    return [keep(latest(changes, RECORD_KEYS.fieldNames(), "value", "place"), f"{root}/checkpoint", interval),
            run(rejected, records.sparkSession, f"{root}/rejecting", interval)]


def topic_tables(spark: SparkSession, root: str, versions: int = RECORD_VERSIONS) -> DataFrame:
    """The rows kept from topics so far, with their newest ``versions``: tbl, row_key, ts, value."""
    state = kept(spark, f"{root}/checkpoint", RECORD_KEYS, ("value", "string"), ("place", "struct<timestamp: timestamp_ntz, partition: int, offset: long>"))
    deleted = state.where("kind = 'row'").select(*cells.ROW, F.col("place").alias("_deleted"))
    left = lookup_join(state.where("kind = 'put'"), deleted, cells.ROW, "left").where("_deleted is null or place > _deleted")
    newest = Window.partitionBy(*cells.ROW).orderBy(F.desc("ts"))
    return left.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") <= versions).select(*cells.ROW, "ts", "value")
