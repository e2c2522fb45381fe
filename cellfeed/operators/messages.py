"""Keyed message log operators over Kafka's record columns
(key, value, topic, partition, offset, timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellfeed.functions.codec import decode_int32, decode_utf8, encode_int32, encode_utf8, utf8_is_valid

RECORD_ID = ["topic", "partition", "offset"]


def to_records(df: DataFrame, key: str, value: str, topic: str) -> DataFrame:
    """Rows to wire records: key as 4-byte big-endian integer, value as UTF-8, topic."""
    return df.select(encode_int32(F.col(key)).alias("key"), encode_utf8(F.col(value)).alias("value"),
                     F.lit(topic).alias("topic"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One record per (topic, partition, offset); redelivered copies are identical."""
    return records.dropDuplicates(RECORD_ID)


def decoded(records: DataFrame) -> DataFrame:
    """topic, partition, offset, key (int), value (text), timestamp, value_ok."""
    return records.select("topic", "partition", "offset", decode_int32(F.col("key")).alias("key"),
                          decode_utf8(F.col("value")).alias("value"), "timestamp",
                          F.coalesce(utf8_is_valid(F.col("value")), F.lit(True)).alias("value_ok"))


def latest_per_key(records: DataFrame) -> DataFrame:
    """Compacted topic: per (topic, key) the latest record by timestamp, then partition,
    then offset; a null value deletes the key. Null keys are not compacted."""
    keyed = distinct_records(records).where(F.col("key").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    last = (keyed.groupBy("topic", "key")
            .agg(F.max_by(F.struct("value", "partition", "offset"), order).alias("r")))
    return (last.where(F.col("r.value").isNotNull())
            .select("topic", decode_int32(F.col("key")).alias("key"),
                    decode_utf8(F.col("r.value")).alias("value"),
                    F.col("r.partition").alias("partition"), F.col("r.offset").alias("offset")))


def partition_stats(records: DataFrame) -> DataFrame:
    """Per (topic, partition): records, offset range, missing offsets, null keys, redelivered
    copies and first and last timestamps.

    Copies collapse per record first, so the second aggregate sees one row per record.
    """
    per_record = (records.groupBy(*RECORD_ID)
                  .agg(F.count(F.lit(1)).alias("copies"), F.first(F.col("key").isNull()).alias("null_key"),
                       F.min("timestamp").alias("ts")))
    stats = per_record.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("null_key"), 1)).alias("null_keys"),
        (F.sum("copies") - F.count(F.lit(1))).alias("redelivered"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return stats.select("topic", "partition", "records", "min_offset", "max_offset",
                        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
                        "null_keys", F.col("redelivered").cast("long"), "first_ts", "last_ts")
