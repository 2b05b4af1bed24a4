"""Reserved against normal pricing of the account's provisioned capacity.

Capacity is summed over all tables per direction and hour, then summarised per
direction. The hourly groups are few (two directions times the hours of the
span) whatever the number of tables, and partial aggregation collapses each
task's rows into them before the shuffle, so the account-wide sums never
concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capcost import config as C
from capcost.functions import columns as X
from capcost.operators.cost import hourly_ondemand_cost


def _summary(hourly: DataFrame, metric: str, unit: str, cfg: C.CostConfig) -> DataFrame:
    """max/min/avg of hourly sums per metric, hour count, and the four costs:
    reserved and normal price of the minimum level, per hour and over all hours."""
    summed = hourly.groupBy(metric).agg(
        F.max(unit).alias("max"),
        F.min(unit).alias("min"),
        F.avg(unit).alias("avg"),
        F.count("timestamp").alias("hours"),
    )
    reserved = F.col("min") * X.by_direction(metric, cfg.reserved_read_rate, cfg.reserved_write_rate, 0.0)
    normal = F.col("min") * X.by_direction(metric, cfg.provisioned_read_rate, cfg.provisioned_write_rate, 0.0)
    return summed.select(
        metric,
        "max",
        "min",
        "avg",
        "hours",
        reserved.alias("reservedcost"),
        normal.alias("normalcost"),
        (reserved * F.col("hours")).alias("totalreservedcost"),
        (normal * F.col("hours")).alias("totalnormalcost"),
    )


def account_hourly_capacity(metrics: DataFrame) -> DataFrame:
    """Recorded provisioned capacity of the whole account per direction and hour,
    with the number of series that recorded it."""
    return (
        metrics.where(X.is_provisioned("metric_name"))
        .groupBy("metric_name", X.hour_start("timestamp").alias("timestamp"))
        .agg(F.sum("unit").alias("unit"), F.count_distinct("name").alias("series"))
    )


def _actual_hourly(metrics: DataFrame) -> DataFrame:
    return (
        metrics.where(X.is_provisioned("metric_name"))
        .groupBy("metric_name", X.hour_start("timestamp").alias("timestamp"))
        .agg(F.sum("unit").alias("unit"))
    )


def reserved_actual(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Reserved pricing of the recorded hourly capacity, per direction."""
    return _summary(_actual_hourly(metrics), "metric_name", "unit", cfg)


def _estimated_hourly(costs: DataFrame) -> DataFrame:
    return (
        costs.where(F.col("ondemandcost") > F.col("provisionedcost"))
        .groupBy("Provisionedmetric_name", X.hour_start("timestamp").alias("timestamp"))
        .agg(F.sum("provisionedunit").alias("provisionedunit"))
    )


def reserved_estimate(costs: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Reserved pricing of the hourly capacity of the table-hours where
    on-demand was dearer, per direction."""
    return _summary(_estimated_hourly(costs), "Provisionedmetric_name", "provisionedunit", cfg)


def reserved_cost(costs: DataFrame, metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Estimated and actual reserved pricing side by side, one row per recorded
    direction. Both sides have at most one row per direction, so the join is a
    broadcast of a side with a fixed bound."""
    est = reserved_estimate(costs, cfg)
    act = reserved_actual(metrics, cfg)
    e = {c: F.col(f"e.{c}") for c in est.columns}
    a = {c: F.col(f"a.{c}") for c in act.columns}
    joined = act.alias("a").join(F.broadcast(est.alias("e")), a["metric_name"] == e["Provisionedmetric_name"], "left")
    return joined.select(
        a["metric_name"].alias("metric_name"),
        e["max"].alias("estmax"),
        e["min"].alias("estmin"),
        e["avg"].alias("estavg"),
        a["max"].alias("max"),
        a["min"].alias("min"),
        a["avg"].alias("avg"),
        e["reservedcost"].alias("estreservedcost"),
        e["normalcost"].alias("estnormalcost"),
        a["reservedcost"].alias("reservedcost"),
        a["normalcost"].alias("normalcost"),
        e["totalreservedcost"].alias("totalestreservedcost"),
        e["totalnormalcost"].alias("totalestnormalcost"),
        a["totalreservedcost"].alias("totalreservedcost"),
        a["totalnormalcost"].alias("totalnormalcost"),
    )


def reserved_break_even(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Per direction, the whole reserved level R minimising
    hours * R * reserved rate + sum over hours of max(0, hourly sum - R) * normal rate.

    The cost is convex and piecewise linear in R with breaks at the hourly sums,
    so the best whole level is 0, the largest allowed level, or a floor or
    ceiling of an hourly sum. Each candidate is priced with running totals over
    the hourly sums in descending order -- a window per direction over at most
    three rows per hour of the span -- instead of trying every level.
    """
    hourly = _actual_hourly(metrics).where(F.col("unit").isNotNull())
    stats = hourly.groupBy("metric_name").agg(
        F.count(F.lit(1)).alias("n"), F.floor(F.max("unit")).alias("top")
    )
    hours = hourly.join(stats, "metric_name").select("metric_name", F.col("unit").alias("v"), F.lit(1).alias("is_hour"), "n", "top")
    cands = (
        hours.select("metric_name", F.explode(F.array(F.floor("v"), F.ceil("v"), F.lit(0), F.col("top"))).alias("r"), "n", "top")
        .where((F.col("r") >= 0) & (F.col("r") <= F.col("top")))
        .distinct()
        .select("metric_name", F.col("r").cast("double").alias("v"), F.lit(0).alias("is_hour"), "n", "top")
    )
    # Hours before candidates at equal values: an hour at exactly R adds nothing.
    w = (
        Window.partitionBy("metric_name")
        .orderBy(F.col("v").desc(), F.col("is_hour").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rr = X.by_direction("metric_name", cfg.reserved_read_rate, cfg.reserved_write_rate)
    nr = X.by_direction("metric_name", cfg.provisioned_read_rate, cfg.provisioned_write_rate)
    priced = (
        hours.unionByName(cands)
        .withColumn("cnt", F.sum("is_hour").over(w))
        .withColumn("tot", F.sum(F.col("v") * F.col("is_hour")).over(w))
        .where(F.col("is_hour") == 0)
        .select(
            "metric_name",
            F.col("v").cast("bigint").alias("r"),
            (F.col("n") * F.col("v") * rr + (F.col("tot") - F.col("v") * F.col("cnt")) * nr).alias("cost"),
        )
    )
    best = priced.groupBy("metric_name").agg(
        F.min_by(F.struct("cost", "r"), F.struct("cost", "r")).alias("b"),
        F.max(F.when(F.col("r") == 0, F.col("cost"))).alias("no_reserve_cost"),
    )
    return best.select(
        "metric_name",
        F.col("b.r").alias("best_level"),
        F.col("b.cost").alias("best_cost"),
        "no_reserve_cost",
    )


def reserved_coverage_by_hour(metrics: DataFrame, levels: DataFrame | None = None, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """Per direction and hour, how much of the recorded account-wide capacity
    a reserved level covers and what the hour costs with it.

    `levels` holds one `level` per provisioned `metric_name`; by default the
    break-even levels of `reserved_break_even`. The reserved level is paid
    every hour whether used or not; capacity above it is paid at the normal
    provisioned rate. Hours whose recorded units are all null have no sum and
    are left out, as in the break-even search. Summed over the hours,
    `total_cost` is the break-even search's cost of that level.
    """
    if levels is None:
        levels = reserved_break_even(metrics, cfg).select("metric_name", F.col("best_level").alias("level"))
    hourly = _actual_hourly(metrics).where(F.col("unit").isNotNull())
    rr = X.by_direction("metric_name", cfg.reserved_read_rate, cfg.reserved_write_rate)
    nr = X.by_direction("metric_name", cfg.provisioned_read_rate, cfg.provisioned_write_rate)
    level = F.col("level")
    uncovered = F.greatest(F.col("unit") - level, F.lit(0.0))
    # One level per direction: the broadcast side has at most two rows.
    return hourly.join(F.broadcast(levels), "metric_name").select(
        "metric_name",
        "timestamp",
        F.col("unit").alias("capacity"),
        level.alias("reserved_level"),
        F.least(F.col("unit"), level.cast("double")).alias("covered"),
        uncovered.alias("uncovered"),
        (level * rr).alias("reserved_cost"),
        (uncovered * nr).alias("uncovered_cost"),
        (level * rr + uncovered * nr).alias("total_cost"),
        (F.col("unit") * nr).alias("normal_cost"),
    )


def account_chargeback(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """What each base table owes of the account's cost.

    The account reserves, per direction, the least capacity of any recorded
    hour. An hour's price is shared by the units each table had provisioned,
    so all get the same part of the reservation's saving. Consumption in hours
    without recorded capacity is charged on-demand. Null and negative capacity
    counts as not recorded. listcost is the capacity's price without a reservation.
    """
    hour = ["metric_name", "timestamp"]
    capacity = (
        metrics.where(X.is_provisioned("metric_name") & (F.col("unit") >= 0))
        .groupBy("name", "metric_name", X.hour_start("timestamp").alias("timestamp"))
        .agg(F.sum("unit").alias("unit"))
    )
    hours = capacity.groupBy(*hour).agg(F.sum("unit").alias("total"))
    least = hours.groupBy("metric_name").agg(F.min("total").alias("least"))
    normal = X.provisioned_rate("metric_name", cfg)
    reserved = X.by_direction("metric_name", cfg.reserved_read_rate, cfg.reserved_write_rate, 0.0)
    price = F.col("least") * reserved + (F.col("total") - F.col("least")) * normal
    # An hour without any units costs nothing.
    prices = hours.join(least, "metric_name").select(*hour, F.coalesce(F.try_divide(price, "total"), F.lit(0.0)).alias("price"))
    table, zero = X.basetable("name").alias("basetable"), F.lit(0.0)
    provisioned = capacity.join(prices, hour).select(
        table, (F.col("unit") * F.col("price")).alias("capacitycost"), (F.col("unit") * normal).alias("listcost"), zero.alias("ondemandcost")
    )
    recorded = capacity.select("name", "timestamp", X.direction("metric_name").alias("direction"), F.lit(True).alias("recorded"))
    consumed = hourly_ondemand_cost(metrics, cfg).withColumn("direction", X.direction("metric_name"))
    ondemand = consumed.join(recorded, ["name", "timestamp", "direction"], "left").select(
        table, zero.alias("capacitycost"), zero.alias("listcost"), F.when(F.col("recorded").isNull(), F.col("cost")).otherwise(zero).alias("ondemandcost")
    )
    costs = ["capacitycost", "listcost", "ondemandcost"]
    owed = provisioned.unionByName(ondemand).groupBy("basetable").agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in costs])
    return owed.withColumn("totalcost", F.col("capacitycost") + F.col("ondemandcost"))
