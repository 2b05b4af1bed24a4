"""Hourly prices of every table and index, on-demand and provisioned.

The comparison is built in one pass for both directions: consumed minutes are
summed per (name, hour, direction), the replayed estimate is averaged per
(name, hour, direction), actual provisioned rows are matched on the same key,
and the two sides are joined on it. Keeping one key order for the hourly
aggregates and both joins lets Spark reuse a single hash partitioning instead
of re-shuffling between steps, and the minute-level data is reduced 60-fold
by partial aggregation before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capcost import config as C
from capcost.functions import columns as X
from capcost.operators import estimate as E

HOUR_KEY = ["name", "timestamp", "direction"]


def hourly_ondemand_cost(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Per (name, consumed metric, hour): the unit sum (nulls ignored, repeats
    counted) and its on-demand price."""
    return (
        metrics.where(X.is_consumed("metric_name"))
        .groupBy("name", X.hour_start("timestamp").alias("timestamp"), "metric_name")
        .agg(F.sum("unit").alias("unit"))
        .select("name", "timestamp", "metric_name", "unit", X.ondemand_cost("unit", "metric_name", cfg).alias("cost"))
    )


def _hourly_estimate_by_direction(estimate: DataFrame, cfg: C.CostConfig, extra: list | None = None) -> DataFrame:
    avg = F.avg("estunit")
    floor = F.lit(float(cfg.minimum_units))
    return (
        estimate.groupBy(
            *(extra or []), "name", X.hour_start("timestamp").alias("timestamp"), X.direction("metric_name").alias("direction")
        )
        .agg(F.when(avg < floor, floor).otherwise(avg).alias("estunit"))
        .withColumn(
            "metric_name",
            F.when(F.col("direction") == C.READ, F.lit(C.PROVISIONED_READ)).otherwise(F.lit(C.PROVISIONED_WRITE)),
        )
    )


def hourly_estimate(estimate: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Mean replayed capacity per (name, hour, direction), raised to the minimum,
    named as the provisioned metric of its direction."""
    return _hourly_estimate_by_direction(estimate, cfg).select("name", "timestamp", "metric_name", "estunit")


def _actual_provisioned(metrics: DataFrame) -> DataFrame:
    """Distinct actual provisioned units per (name, timestamp, direction).

    Partial aggregation removes repeated deliveries before the shuffle.
    """
    return (
        metrics.where(X.is_provisioned("metric_name"))
        .select("name", "timestamp", X.direction("metric_name").alias("direction"), "unit")
        .distinct()
    )


def _actual_or_estimated_by_direction(
    estimate: DataFrame, metrics: DataFrame, cfg: C.CostConfig, extra: list | None = None
) -> DataFrame:
    est = _hourly_estimate_by_direction(estimate, cfg, extra)
    actual = _actual_provisioned(metrics).withColumnRenamed("unit", "actual")
    rate = X.provisioned_rate("metric_name", cfg)
    # Only rows stamped exactly on the hour can match; each distinct actual unit
    # gives one row, an hour without a match keeps one row with a null unit.
    return est.join(actual, HOUR_KEY, "left").select(
        *(extra or []),
        "name",
        "timestamp",
        "direction",
        "metric_name",
        F.col("actual").alias("unit"),
        F.coalesce("actual", "estunit").alias("estunit"),
        (F.col("actual") * rate).alias("cost"),
        (F.coalesce("actual", "estunit") * rate).alias("estcost"),
        F.when(F.col("actual").isNotNull(), F.lit(C.PROVISIONED)).otherwise(F.lit(C.ONDEMAND)).alias("mode"),
    )


def actual_or_estimated(estimate: DataFrame, metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Per series hour: the actually provisioned capacity when recorded on the
    hour, else the hourly estimate, with its price and the hour's mode."""
    return _actual_or_estimated_by_direction(estimate, metrics, cfg).select(
        "name", "timestamp", "metric_name", "unit", "estunit", "cost", "estcost", "mode"
    )


def cost_comparison_from_estimate(
    estimate: DataFrame, metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT, targets: list | None = None
) -> DataFrame:
    """Every consumed table-hour priced on-demand and provisioned.

    Rows are unique without a final distinct: the consumed side has one row
    per key and the provisioned side one row per distinct actual unit, and two
    provisioned rows of a key always differ in mode or in units.

    With `targets`, the estimate carries a `target` column (one replay per
    utilisation target) and the comparison is made for every target, the
    consumed hours being repeated once per target.
    """
    extra = ["target"] if targets else []
    consumed = (
        metrics.where(X.is_consumed("metric_name"))
        .groupBy("name", X.hour_start("timestamp").alias("timestamp"), X.direction("metric_name").alias("direction"))
        .agg(F.sum("unit").alias("ondemandunit"))
    )
    if targets:
        consumed = consumed.withColumn("target", F.explode(F.array(*[F.lit(int(t)) for t in targets])))
    provisioned = _actual_or_estimated_by_direction(estimate, metrics, cfg, extra).select(
        *extra,
        *HOUR_KEY,
        F.col("estcost").alias("provisionedcost"),
        F.col("metric_name").alias("Provisionedmetric_name"),
        "mode",
        F.col("estunit").alias("provisionedunit"),
    )
    consumed_metric = F.when(F.col("direction") == C.READ, F.lit(C.CONSUMED_READ)).otherwise(F.lit(C.CONSUMED_WRITE))
    joined = consumed.join(provisioned, extra + HOUR_KEY, "left").withColumn("metric_name", consumed_metric)
    ondemand = X.ondemand_cost("ondemandunit", "metric_name", cfg)
    return joined.select(
        *extra,
        "name",
        "timestamp",
        "metric_name",
        ondemand.alias("ondemandcost"),
        "provisionedcost",
        "Provisionedmetric_name",
        "mode",
        "ondemandunit",
        "provisionedunit",
        X.basetable("name").alias("basetable"),
        F.when(F.col("mode") == C.ONDEMAND, ondemand).alias("ondemandactualcost"),
        F.when(F.col("mode") == C.PROVISIONED, F.col("provisionedcost")).alias("provisionedactualcost"),
    )


def cost_comparison(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    return cost_comparison_from_estimate(E.estimate_capacity(metrics, cfg), metrics, cfg)


# ---------------------------------------------------------------- summaries of the comparison


def cost_by_direction(costs: DataFrame) -> DataFrame:
    """Total costs and units per consumed metric and current mode (null mode is a group)."""
    return costs.groupBy("metric_name", "mode").agg(
        F.sum("ondemandcost").alias("ondemandcost"),
        F.sum("provisionedcost").alias("provisionedcost"),
        F.sum("ondemandunit").alias("ondemandunit"),
        F.sum("provisionedunit").alias("provisionedunit"),
        F.count(F.lit(1)).alias("hours"),
    )


def daily_cost_by_table(costs: DataFrame) -> DataFrame:
    """Daily on-demand and provisioned cost per series and direction."""
    return costs.groupBy("name", "basetable", "metric_name", X.utc_date("timestamp").alias("day")).agg(
        F.sum("ondemandcost").alias("ondemandcost"),
        F.sum("provisionedcost").alias("provisionedcost"),
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("mode") == C.PROVISIONED, 1)).alias("provisioned_hours"),
    )


def hourly_account_cost(costs: DataFrame) -> DataFrame:
    """What the account paid per hour in its current modes, against all
    on-demand and all provisioned."""
    actual = F.coalesce("ondemandactualcost", "provisionedactualcost", F.lit(0.0))
    return costs.groupBy("timestamp").agg(
        F.sum(actual).alias("actualcost"),
        F.sum("ondemandcost").alias("ondemandcost"),
        F.sum("provisionedcost").alias("provisionedcost"),
        F.count_distinct("name", "metric_name").alias("series"),
    )
