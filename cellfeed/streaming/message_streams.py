"""Keyed message topics consumed as streams.

Progress lives in the query checkpoint (offsets for a broker source, the file log for a
folder source) instead of consumer auto-commit, so a restarted job resumes where the last
committed micro-batch ended. A redelivered record repeats its topic, partition and offset; the
stream remembers the offsets it has seen as intervals and passes each record once, however late
its repeat comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cellfeed.functions.codec import decode_int32
from cellfeed.operators import messages
from cellfeed.sources.tables import TOPIC_RECORDS
from cellfeed.sources.versions import make_folder
from cellfeed.streaming.keyed_state import drop_repeats, keep, kept, run
from cellfeed.streaming.runner import run_available, run_every


def topic_stream(spark: SparkSession, source: str, fmt: str = "kafka", options: dict[str, str] | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Records of a topic as a stream: a broker subscription (``fmt='kafka'`` with
    ``subscribe`` and broker options) or a folder of files with the record columns."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.load()
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.schema(TOPIC_RECORDS).load(source)


def consume(records: DataFrame, root: str, interval: str | None = None) -> StreamingQuery:
    """Append each record once, decoded, to the table that :func:`consumed` reads: from the records that
    are there now, or every ``interval`` until the query's ``stop()``."""
    wire = records.select(*TOPIC_RECORDS.fieldNames())
    decoded = messages.decoded(drop_repeats(wire, ["topic", "partition"], "offset"))
    writer = decoded.writeStream.format("parquet").partitionBy("value_ok").option("path", f"{root}/records")
    return run(writer, records.sparkSession, f"{root}/checkpoint", interval)


def consumed(spark: SparkSession, root: str, undecodable: bool = False) -> DataFrame:
    """The records so far: topic, partition, offset, key, value, timestamp. A value that is not valid
    UTF-8 is null; ``undecodable`` returns only such records."""
    schema = "topic string, partition int, offset long, key int, value string, timestamp timestamp_ntz, value_ok boolean"
    records = spark.read.schema(schema).parquet(make_folder(spark, f"{root}/records"))
    return (records.where(~F.col("value_ok")) if undecodable else records).drop("value_ok")


def count_keys(records: DataFrame, root: str, interval: str | None = None) -> list[StreamingQuery]:
    """Keep the number of distinct records of every topic and key, which :func:`key_counts` reads. One query passes
    each record once, and one counts what it passed."""
    spark, once = records.sparkSession, make_folder(records.sparkSession, f"{root}/once")
    fresh = drop_repeats(records.select("topic", "partition", "offset", "key"), ["topic", "partition"], "offset")
    first = run(fresh.writeStream.format("parquet").option("path", once), spark, f"{root}/checkpoint", interval)
    counts = spark.readStream.schema(fresh.schema).parquet(once).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("count"))
    return [first, keep(counts, f"{root}/counts", interval)]


def key_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records so far of every topic and key (null keys as their own): topic, key, count."""
    keys = StructType([TOPIC_RECORDS["topic"], TOPIC_RECORDS["key"]])
    return kept(spark, f"{root}/counts", keys, ("count", "long")).withColumn("key", decode_int32(F.col("key")))


def publish_stream(spark: SparkSession, rows: DataFrame, key: str, value: str, topic: str, target: str,
                   checkpoint: str, fmt: str = "kafka", options: dict[str, str] | None = None,
                   interval: str | None = None) -> StreamingQuery:
    """Publish a streaming table's rows to ``topic`` as keyed records: a broker topic (``fmt='kafka'`` with broker
    options) or files of that format at ``target``. Rows that are there now are published, or new ones every
    ``interval`` until the query's ``stop()``. The checkpoint makes delivery at least once across restarts."""
    records = messages.to_records(rows, key, value, topic)
    writer = records.writeStream.format(fmt).options(**(options or {}))
    if fmt != "kafka":
        writer = writer.option("path", target)
    return run_every(writer, checkpoint, interval) if interval else run_available(writer, checkpoint)
