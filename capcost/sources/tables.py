"""Readers of the input tables.

Each table is one parquet dataset named `<folder>/<table>.parquet`. It is read
with its declared schema, so column pruning and filter pushdown reach the scan
and a wrongly typed file fails loudly instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capcost import schemas


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    schema = schemas.TABLES[table]
    return spark.read.schema(schema).parquet(table_path(folder, table))


def metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rolled-up capacity datapoints in long form, one row per series, metric and period."""
    return read_table(spark, folder, "metrics")


def metrics_batch(spark: SparkSession, folder: str) -> DataFrame:
    """A later delivery of rolled-up datapoints, same columns as `metrics`."""
    return read_table(spark, folder, "metrics_batch")


def datapoints(spark: SparkSession, folder: str) -> DataFrame:
    """Raw observations before rollup, in arrival order."""
    return read_table(spark, folder, "datapoints")


def run_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests to run the cost job."""
    return read_table(spark, folder, "run_requests")
