"""Exactly-once micro-batch output into partitioned tables.

Each micro-batch writes partitions that carry its id. When Spark replays a
micro-batch after a failure or a restart, the same partitions are written
again, so nothing is counted twice. Readers combine the rows per key; no Spark
state store has to hold running totals, however late an observation arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capcost.functions import columns as X
from capcost.sources.daily import read_days, write_parts
from capcost.sources.store import TableStore


def delta_writer(store: TableStore, table: str, transform: Callable[[DataFrame, int], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function adding `transform(batch, batch_id)` to `table` once per micro-batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_parts(transform(batch, batch_id).withColumn("batch", F.lit(batch_id)), store.table_path(table), "batch")

    return write


def accept_new(store: TableStore, table: str, batch: DataFrame, batch_id: int, arrived: str) -> DataFrame:
    """The distinct rows of a micro-batch that no earlier one brought, added to `table` once.

    The table is partitioned by the day on which rows arrived. Equal rows have
    equal arrival times, so only the days on which the micro-batch's rows
    arrived are listed and compared, however old those are. A replayed
    micro-batch gets the rows it was given the first time.
    """
    spark, path = batch.sparkSession, store.table_path(table)
    schema = T.StructType([*batch.schema.fields, T.StructField("day", T.DateType()), T.StructField("batch", T.LongType())])
    fresh = batch.dropDuplicates().withColumn("day", X.utc_date(arrived))
    days = [r["day"] for r in fresh.select("day").distinct().collect()]
    seen = read_days(spark, path, schema, days).where(F.col("batch") < batch_id).alias("seen")
    same = reduce(Column.__and__, (F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}")) for c in fresh.columns))
    write_parts(fresh.alias("new").join(seen, same, "left_anti").withColumn("batch", F.lit(batch_id)), path, "day", "batch")
    return read_days(spark, path, schema, days).where(F.col("batch") == batch_id).select(*batch.columns)
