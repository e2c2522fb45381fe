"""Relational operators over keyed pairs and records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_count(pairs: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Per key: sum of non-null values as a 64-bit integer and their count.

    The sum is taken over 64-bit values, so large 32-bit inputs never wrap; a key whose
    values are all null has a null sum and a count of 0. Seeding from the first value or from
    zero gives the same result; both are this one partial-then-final aggregate.
    """
    return pairs.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias("sum"),
                                  F.count(value).alias("count"))


def typed_project(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Keep only ``columns``, cast to the given types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def older_than(people: DataFrame, age: float) -> DataFrame:
    """People whose numeric age exceeds ``age``; a null age never passes."""
    return people.where(F.col("age") > F.lit(age)).select("line_no", "name", "age")
