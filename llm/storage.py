"""Where the text operators read tables from and keep intermediate ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from capcost.session import checkpoint_dir, ensure_checkpoint_dir, ensure_importable


#: Spark's setting for deleting a query's shuffle files as soon as it ends.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The parquet table `<folder>/<name>.parquet`, by any path that Spark can read."""
    ensure_importable(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the cluster's shared folder and read back.

    Later steps start from the stored files, so a lost executor repeats only
    the tasks after them and nothing upstream runs twice. What was shuffled on
    the way is of no more use then, and Spark deletes it at once.

    Store a table with one row per key before it joins the rows it was
    aggregated from. A join fresh from the aggregation keeps its partitioning,
    and all rows of a frequent key go to one task; stored rows have none, so
    adaptive execution splits such a key over many tasks.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/text-{uuid.uuid4().hex}"
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of a small table that an iteration goes on from."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
