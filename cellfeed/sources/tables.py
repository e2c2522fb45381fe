"""Readers for the raw input tables, each with its declared schema.

Declaring the schema keeps the column types stable whatever a writer inferred, and lets the
Parquet scan prune to the columns a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("targets", T.ArrayType(T.StringType())),
    T.StructField("content", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("client", T.StringType()),
])

CELL_PUTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tbl", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("value", T.StringType()),
])

CELL_DELETES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("tbl", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("issued_at", T.TimestampNTZType()),
])

TABLE_FAMILIES = T.StructType([
    T.StructField("tbl", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("max_versions", T.IntegerType()),
])

TEXT_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

KEY_PAIRS = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.IntegerType()),
])

PERSON_JSON = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

STATION_DB = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

SCHEMAS = {
    "feed_actions": FEED_ACTIONS,
    "cell_puts": CELL_PUTS,
    "cell_deletes": CELL_DELETES,
    "table_families": TABLE_FAMILIES,
    "text_lines": TEXT_LINES,
    "key_pairs": KEY_PAIRS,
    "person_json": PERSON_JSON,
    "station_db": STATION_DB,
    "topic_records": TOPIC_RECORDS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
