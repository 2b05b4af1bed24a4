"""Shapes of consumption per series: peaks, percentiles, bursts, weekly profile,
unusual minutes and a seasonal forecast.

Per-series ordering work (windows) runs on minute-level rows of one series,
whose number is bounded by the collected span; everything else is a
partially aggregated group-by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capcost import config as C
from capcost.functions import columns as X
from capcost.operators import estimate

SERIES = ["name", "metric_name"]


def _consumed(metrics: DataFrame) -> DataFrame:
    return metrics.where(X.is_consumed("metric_name") & F.col("unit").isNotNull())


def _minute_sums(metrics: DataFrame) -> DataFrame:
    """Per (series, timestamp): the units summed (repeats add up) and the row count."""
    return _consumed(metrics).groupBy(*SERIES, "timestamp").agg(F.sum("unit").alias("units"), F.count(F.lit(1)).alias("rows"))


def peak_minute_per_series(metrics: DataFrame) -> DataFrame:
    """The busiest minute of each consumed series (earliest on ties)."""
    best = _minute_sums(metrics).groupBy(*SERIES).agg(
        F.min_by(F.struct("timestamp", "units"), F.struct(-F.col("units"), F.col("timestamp"))).alias("b")
    )
    return best.select(
        *SERIES,
        F.col("b.timestamp").alias("timestamp"),
        F.col("b.units").alias("peak_unit"),
        (F.col("b.units") / F.lit(60.0)).alias("peak_per_second"),
    )


def daily_peak_to_average(metrics: DataFrame) -> DataFrame:
    """Per series and UTC day: the peak minute against the mean over all 1,440 minutes."""
    daily = _minute_sums(metrics).groupBy(*SERIES, X.utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("minutes"), F.max("units").alias("peak"), (F.sum("units") / F.lit(1440.0)).alias("mean")
    )
    return daily.withColumn("ratio", F.when(F.col("mean") != 0, F.col("peak") / F.col("mean")))


def weekday_hour_profile(metrics: DataFrame) -> DataFrame:
    """Per series, ISO weekday and UTC hour of day: total units, contributing days, mean per day."""
    return (
        _consumed(metrics)
        .groupBy(*SERIES, X.utc_weekday("timestamp").alias("weekday"), X.utc_hour_of_day("timestamp").alias("hour"))
        .agg(F.sum("unit").alias("total"), F.count_distinct(X.utc_date("timestamp")).alias("days"))
        .withColumn("mean_per_hour", F.col("total") / F.col("days"))
    )


def activity_sessions(metrics: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts of activity per consumed series, split where more than `gap_minutes`
    pass between distinct timestamps.

    Sessions are numbered from 1 per series. The numbering is a running count
    of session starts, computed in two levels so no task holds a whole
    series: starts within each UTC day by a window over that day's
    timestamps, and the count carried into each day by a window over a small
    per-day table (its first timestamp starts a session when the gap from the
    previous day's last one is long enough)."""
    gap_us = gap_minutes * 60_000_000
    minutes = (
        _consumed(metrics)
        .groupBy(*SERIES, X.utc_date("timestamp").alias("day"), "timestamp")
        .agg(F.sum("unit").alias("units"), F.count(F.lit(1)).alias("rows"))
    )
    w = Window.partitionBy(*SERIES, "day").orderBy("timestamp")
    prev = F.lag("timestamp").over(w)
    inner = F.when(prev.isNotNull() & (F.unix_micros("timestamp") - F.unix_micros(prev) > gap_us), 1).otherwise(0)
    local = minutes.withColumn("_start", inner).withColumn(
        "_local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    wd = Window.partitionBy(*SERIES).orderBy("day")
    days = local.groupBy(*SERIES, "day").agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.sum("_start").alias("_inner")
    )
    before = F.lag("_last").over(wd)
    opens = F.when(before.isNull() | (F.unix_micros("_first") - F.unix_micros(before) > gap_us), 1).otherwise(0)
    days = days.withColumn("_opens", opens).select(
        *SERIES,
        "day",
        (F.coalesce(F.sum(F.col("_opens") + F.col("_inner")).over(wd.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         + F.col("_opens")).alias("_offset"),
    )
    numbered = local.join(days, [*SERIES, "day"]).withColumn("session", (F.col("_offset") + F.col("_local")).cast("bigint"))
    return numbered.groupBy(*SERIES, "session").agg(
        F.min("timestamp").alias("start"),
        F.max("timestamp").alias("end"),
        F.sum("rows").alias("rows"),
        F.sum("units").alias("units"),
    )


def consumption_percentiles(metrics: DataFrame, percents: Sequence[int] = (50, 95, 99), cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Exact nearest-rank percentiles of units per second per series.

    The p-th percentile is the smallest u with at least p percent of the rows at
    or below it, decided in integer arithmetic (100 * rows at or below >= p * n).
    Only (series, distinct unitps) counts are shuffled and ordered.
    """
    counts = estimate.normalised_units(metrics, cfg).groupBy(*SERIES, "unitps").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy(*SERIES).orderBy("unitps")
    cum = counts.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))).withColumn(
        "n", F.sum("c").over(Window.partitionBy(*SERIES))
    )
    aggs = [F.min(F.when(F.lit(100) * F.col("cum") >= F.lit(p) * F.col("n"), F.col("unitps"))).alias(f"p{p}") for p in percents]
    return cum.groupBy(*SERIES).agg(F.first("n").alias("n"), *aggs, F.max("unitps").alias("max")).select(
        *SERIES, "n", *[f"p{p}" for p in percents], "max"
    )


def approx_consumption_percentiles(
    metrics: DataFrame, percents: Sequence[int] = (50, 95, 99), accuracy: int = 1000, cfg: C.CostConfig = C.DEFAULT
) -> DataFrame:
    """Percentiles of units per second per series from a mergeable quantile
    sketch (rank error about 1/accuracy), with exact n and max; one aggregation
    for every series at once."""
    rows = estimate.normalised_units(metrics, cfg)
    q = F.percentile_approx("unitps", [p / 100.0 for p in percents], accuracy)
    out = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("unitps").alias("max"))
    return out.select(*SERIES, "n", *[F.col("q")[i].cast("bigint").alias(f"p{p}") for i, p in enumerate(percents)], "max")


def consumption_anomalies(
    metrics: DataFrame, window_rows: int = 60, min_history: int = 30, threshold: float = 4.0, cfg: C.CostConfig = C.DEFAULT
) -> DataFrame:
    """Minutes whose units per second stand far above the series' recent history.

    Per series in replay order, the mean and standard deviation of the previous
    `window_rows` rates form the baseline; a minute is flagged when it has at
    least `min_history` rows of history, its rate exceeds twice the baseline
    mean and its z-score exceeds `threshold`. These are the spikes that make
    the replay scale out. Long series are windowed in chunks that carry the
    rows their frames reach back to, as in the replay.
    """
    framed, keys = estimate.trailing_frame_rows(metrics, window_rows, cfg)
    hist = Window.partitionBy(*keys).orderBy("i").rowsBetween(-window_rows, -1)
    rows = (
        framed.withColumn("history", F.count("unitps").over(hist))
        .withColumn("baseline", F.avg("unitps").over(hist))
        .withColumn("spread", F.stddev_pop("unitps").over(hist))
        .where(~F.col("context"))
    )
    z = F.try_divide(F.col("unitps") - F.col("baseline"), F.col("spread"))
    flagged = rows.withColumn("zscore", z).where(
        (F.col("history") >= min_history)
        & (F.col("unitps") > F.lit(2.0) * F.col("baseline"))
        & (F.coalesce(F.col("zscore"), F.lit(float("inf"))) > threshold)
    )
    return flagged.select("name", "metric_name", "timestamp", "unit", "unitps", "baseline", "spread", "zscore")


HOUR, WEEK = 3_600_000_000, 7 * 24 * 3_600_000_000


def _seasonal_forecast(hourly: DataFrame, end: int, hours: int) -> DataFrame:
    """Hourly sums of each series for the `hours` hours from `end`, all in epoch microseconds.

    `hourly` has one row (series, t, unit) per hour with rows before `end`. The
    forecast for an hour is the mean over the same hour of the week since the
    series began, hours without rows counting as zero; where the series is too
    short to have that hour, it is the mean over all its hours.
    """
    slots = hourly.groupBy(*SERIES, F.pmod("t", F.lit(WEEK)).alias("slot")).agg(F.sum("unit").alias("slot_units"))
    series = hourly.groupBy(*SERIES).agg(F.min("t").alias("first"), F.sum("unit").alias("units"))
    future = series.withColumn("at", F.explode(F.sequence(F.lit(end), F.lit(end + (hours - 1) * HOUR), F.lit(HOUR))))
    joined = future.withColumn("slot", F.pmod("at", F.lit(WEEK))).join(slots, [*SERIES, "slot"], "left")
    # How often this hour of the week lies between the series' first hour and the end of the data.
    times = F.floor((F.col("at") - F.col("first")) / F.lit(WEEK)) - F.ceil((F.col("at") - F.lit(end - HOUR)) / F.lit(WEEK)) + 1
    mean = F.col("units") / ((F.lit(end) - F.col("first")) / F.lit(HOUR))
    return joined.select(*SERIES, "at", F.when(times > 0, F.coalesce("slot_units", F.lit(0.0)) / times).otherwise(mean).alias("forecast_unit"))


def _hourly_units(metrics: DataFrame) -> tuple[DataFrame, int]:
    """Consumed units per series and hour (t, epoch microseconds), and the end of the last hour."""
    hourly = _consumed(metrics).groupBy(*SERIES, F.unix_micros(X.hour_start("timestamp")).alias("t")).agg(F.sum("unit").alias("unit"))
    last = _consumed(metrics).agg(F.max(F.unix_micros(X.hour_start("timestamp")))).first()[0]
    return hourly, (last or 0) + HOUR


def consumption_forecast(metrics: DataFrame, horizon_days: int = 7, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Forecast of each series' hourly consumption, priced in both capacity modes.

    All series are forecast for the same hours, the `horizon_days` days after
    the last hour of the data, from their means per hour of the week.
    Provisioned capacity is what serves the forecast at the target utilisation,
    at least the minimum.
    """
    hourly, end = _hourly_units(metrics)
    capacity = F.greatest(F.lit(cfg.minimum_units), F.col("forecast_unit") / F.lit(3600.0) * F.lit(100.0 / cfg.utilisation))
    return _seasonal_forecast(hourly, end, horizon_days * 24).select(
        *SERIES,
        F.timestamp_micros("at").alias("timestamp"),
        "forecast_unit",
        X.ondemand_cost("forecast_unit", "metric_name", cfg).alias("ondemand_cost"),
        (capacity * X.provisioned_rate("metric_name", cfg)).alias("provisioned_cost"),
    )


def forecast_backtest(metrics: DataFrame) -> DataFrame:
    """The forecast of the last seven days, made without them, beside what was
    consumed and what the same hour a week earlier would have predicted.

    One row per hour of those days and series that had begun before them.
    """
    hourly, end = _hourly_units(metrics)
    cut = end - WEEK
    forecast = _seasonal_forecast(hourly.where(F.col("t") < F.lit(cut)), cut, 7 * 24)
    # Each hour's sum counts as the actual one of its own hour and as the baseline of the hour a week later.
    known = hourly.where(F.col("t") >= F.lit(cut - WEEK)).select(
        *SERIES,
        F.when(F.col("t") < F.lit(cut), F.col("t") + F.lit(WEEK)).otherwise(F.col("t")).alias("at"),
        F.when(F.col("t") >= F.lit(cut), F.col("unit")).alias("actual"),
        F.when(F.col("t") < F.lit(cut), F.col("unit")).alias("baseline"),
    )
    known = known.groupBy(*SERIES, "at").agg(F.sum("actual").alias("actual"), F.sum("baseline").alias("baseline"))
    zero = F.lit(0.0)
    return forecast.join(known, [*SERIES, "at"], "left").select(
        *SERIES,
        F.timestamp_micros("at").alias("timestamp"),
        F.coalesce("actual", zero).alias("actual"),
        F.coalesce("baseline", zero).alias("baseline"),
        F.greatest("forecast_unit", zero).alias("forecast"),
    )
