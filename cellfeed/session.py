"""Session construction and the shared work folder.

Jobs that write tables or checkpoints put them under one root folder. On a cluster that root
must be shared storage; it is taken from ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session time, adaptive execution with partition
# coalescing and skew-join splitting, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64MB",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.maxPlanStringLength": "200000",
}


def build_session(master: str | None = None, app_name: str = "cellfeed",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not _is_local(spark) and not shuffle_partitions and "spark.sql.shuffle.partitions" not in conf:
        # Spark's default of 200 would make multi-terabyte shuffle partitions on a cluster;
        # start wide and let adaptive execution coalesce small shuffles to the advisory size.
        if spark.conf.get("spark.sql.shuffle.partitions") == "200":
            wide = max(2000, 4 * spark.sparkContext.defaultParallelism)
            spark.conf.set("spark.sql.shuffle.partitions", str(wide))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """Root folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one. A local session without it
    gets a new private folder, recorded back into the session so later calls agree. A
    cluster session without it is an error: a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running cellfeed jobs")
    root = tempfile.mkdtemp(prefix="cellfeed-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    path = f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


# Intermediate results cached by helpers while a job builds its plan (block inputs, hot-key
# counts); released when the next job starts, so a long session does not accumulate them.
_CACHED: list[DataFrame] = []


def keep(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> DataFrame:
    """Cache ``df`` for the current job and register it for release."""
    df = df.persist(level)
    _CACHED.append(df)
    return df


def release_cached() -> None:
    """Drop the helper caches of earlier jobs. DataFrames built on them stay valid: if run
    again they recompute from their lineage."""
    while _CACHED:
        _CACHED.pop().unpersist()
