"""Writing job outputs and reading them back."""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellfeed.session import release_cached


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` (replacing an earlier attempt at the same path) and return
    the written table read back, so callers get a plan with its lineage cut."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def job(fn: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a job: helper caches left by earlier jobs are released before it starts."""
    @functools.wraps(fn)
    def run(*args, **kwargs) -> DataFrame:
        release_cached()
        return fn(*args, **kwargs)
    return run
