"""Spark session settings the job is tuned for, and where it keeps its files."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Settings every session running the job should have. Times are UTC, adaptive
# execution re-plans joins and coalesces shuffle partitions at run time and
# splits skewed join partitions, Arrow carries batches to the one Python step.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.ui.enabled": "false",
}

STORE_CONF = "spark.capcost.store"

# Rows that one task groups or sorts in memory, and about what they take in a
# shuffle, where metrics shrink to some 15 bytes a row.
SHARE_ROWS = 500_000
SHARE_BYTES = "8m"


def build_session(master: str | None = None, app_name: str = "capcost", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`);
    where none is named, a folder inside the session's warehouse folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if path:
        return path
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a checkpoint folder when the cluster named none: the
    one `checkpoint_dir` chooses. A folder already set is left alone."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir(spark))


def store_root(spark: SparkSession) -> str:
    """Root folder of the tables the job writes: `spark.capcost.store` when set,
    else a folder in the cluster's shared checkpoint folder, else the session's
    warehouse folder."""
    own = spark.conf.get(STORE_CONF, None)
    if own:
        return own
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if shared:
        return f"{shared.rstrip('/')}/capcost-store"
    return spark.conf.get("spark.sql.warehouse.dir")


def shares(rows: DataFrame, least: int = 1) -> int:
    """How many tasks the rows need for each to get about `SHARE_ROWS`, and `least` at least."""
    return max(least, rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / SHARE_ROWS))


def in_shares(rows: DataFrame, *keys: str, least: int = 1) -> DataFrame:
    """Rows dealt out by `keys` to so many tasks that each gets about `SHARE_ROWS`, and to `least` at least.

    Metrics compress to a few bytes a row, so a task that reads one piece of a
    file can hold tens of millions of them; grouping them there would fill its memory."""
    return rows.repartition(shares(rows, least), *keys)


@contextmanager
def merging_to_shares(spark: SparkSession) -> Iterator[None]:
    """While this lasts, adaptive execution merges shuffled pieces into tasks of about `SHARE_BYTES` only."""
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, SHARE_BYTES)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def ensure_importable(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver found it.

    Python steps created after this call carry the package's parent folder on
    their PYTHONPATH. On a cluster whose executors have the package installed
    (or shipped with --py-files) this changes nothing.
    """
    env = spark.sparkContext.environment
    here = str(Path(__file__).resolve().parent.parent)
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if here not in paths:
        env["PYTHONPATH"] = os.pathsep.join([here, *paths])
