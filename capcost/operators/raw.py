"""Checks and summaries of raw observations before rollup."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capcost import config as C
from capcost import schemas
from capcost.functions import columns as X
from capcost.operators import ingest


EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _micros(dt: datetime) -> int:
    """Microseconds since the epoch; a naive datetime is read as UTC."""
    if dt.tzinfo is None:
        dt = dt.replace(tzinfo=timezone.utc)
    return (dt - EPOCH) // timedelta(microseconds=1)


def datapoints_validation(datapoints: DataFrame, span_start: datetime, span_end: datetime) -> DataFrame:
    """Every observation with `ok` and the first failing check as `reason`:
    'metric', 'value_null', 'value_negative', 'outside_span' ([span_start, span_end) UTC)."""
    lo = F.timestamp_micros(F.lit(_micros(span_start)))
    hi = F.timestamp_micros(F.lit(_micros(span_end)))
    reason = (
        F.when(~F.col("metric_name").isin(*C.CAPACITY_METRICS), F.lit("metric"))
        .when(F.col("value").isNull(), F.lit("value_null"))
        .when(F.col("value") < 0, F.lit("value_negative"))
        .when((F.col("ts") < lo) | (F.col("ts") >= hi), F.lit("outside_span"))
    )
    return datapoints.select(*schemas.DATAPOINTS_COLUMNS, reason.isNull().alias("ok"), reason.alias("reason"))


def datapoints_dedup(datapoints: DataFrame) -> DataFrame:
    """Each distinct observation once (all six columns, nulls equal) with its number of copies."""
    return datapoints.groupBy(*schemas.DATAPOINTS_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def late_observations(datapoints: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Arrival delay per table and UTC day of the event."""
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return datapoints.groupBy("table_name", X.utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(delay > late_seconds, 1)).alias("late_rows"),
        F.max(delay).alias("max_delay"),
        F.count(F.when(X.utc_date("received_at") > X.utc_date("ts"), 1)).alias("rows_after_day"),
    )


def raw_vs_rollup_reconciliation(datapoints: DataFrame, metrics: DataFrame) -> DataFrame:
    """Hourly consumed totals from raw observations against those stored in metrics."""
    key = ["name", "metric_name", "timestamp"]
    raw = (
        ingest.rollup_consumed_minute(datapoints)
        .groupBy("name", "metric_name", X.hour_start("timestamp").alias("timestamp"))
        .agg(F.sum("unit").alias("raw_unit"))
    )
    stored = (
        metrics.where(X.is_consumed("metric_name") & F.col("unit").isNotNull())
        .select(*schemas.METRICS_COLUMNS)
        .distinct()
        .groupBy("name", "metric_name", X.hour_start("timestamp").alias("timestamp"))
        .agg(F.sum("unit").alias("stored_unit"))
    )
    return raw.join(stored, key, "full").select(
        *key,
        "raw_unit",
        "stored_unit",
        (F.coalesce("raw_unit", F.lit(0.0)) - F.coalesce("stored_unit", F.lit(0.0))).alias("difference"),
    )


def approx_distinct_series_per_day(datapoints: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate active series per metric and UTC day (HyperLogLog++, relative
    standard deviation `rsd`), with the exact observation count."""
    series = F.struct(F.col("table_name"), F.col("index_name"))
    return datapoints.groupBy("metric_name", X.utc_date("ts").alias("day")).agg(
        F.approx_count_distinct(series, rsd).alias("series"), F.count(F.lit(1)).alias("rows")
    )


def approx_top_tables_by_consumption(datapoints: DataFrame, k: int = 20, min_share: float = 0.01) -> DataFrame:
    """The heaviest consumers: up to k tables by summed consumed units, each
    holding at least `min_share` of the total.

    One pass: the per-table sums are combined inside each task before the
    shuffle, so what moves is one partial sum per table and task; the number of
    tables is far below the number of observations. Weights are exact, which
    is within any approximation bound.
    """
    weights = (
        datapoints.where(X.is_consumed("metric_name") & F.col("value").isNotNull())
        .groupBy("table_name")
        .agg(F.sum("value").alias("weight"))
    )
    total = weights.agg(F.sum("weight")).scalar()
    heavy = weights.where(F.col("weight") >= F.lit(min_share) * total)
    return heavy.orderBy(F.col("weight").desc(), F.col("table_name")).limit(k)
