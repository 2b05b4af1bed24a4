"""Ordinary parquet tables partitioned by day, or by the delivery that brought their rows.

A write replaces the partitions its rows belong to and leaves all others as
they are. Spark puts the new files in place when all of them are complete, so
rows may be read from the partitions that they will replace, and doing a write
again after a failure gives the same table.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from capcost import session as S


def path_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder))


def _read(spark: SparkSession, path: str, schema: T.StructType, folders: Iterable[str]) -> DataFrame:
    found = [f for f in folders if path_exists(spark, f)]
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*found).select(*schema.names)


def read_parts(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table's rows; none where nothing was ever written."""
    return _read(spark, path, schema, [path])


def read_days(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[date | None]) -> DataFrame:
    """The rows of some days of a table partitioned by `day` first; other days' files are not even listed."""
    return _read(spark, path, schema, [f"{path}/day={d or '__HIVE_DEFAULT_PARTITION__'}" for d in days])


def write_parts(rows: DataFrame, path: str, *by: str) -> None:
    """Write the partitions that the rows belong to, in place of any there are."""
    # Rebalancing gives each partition few files and splits large ones over tasks.
    with S.merging_to_shares(rows.sparkSession):
        rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)
