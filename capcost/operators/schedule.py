"""Capacity by timetable: a weekly schedule per series, and planned mode changes per base table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capcost import config as C
from capcost.functions import columns as X
from capcost.operators import cost, estimate, profile

SERIES = ["name", "metric_name"]


def scheduled_capacity_cost(metrics: DataFrame, cfg: C.CostConfig = C.DEFAULT) -> DataFrame:
    """A weekly capacity schedule per series, priced beside autoscaling and on-demand.

    The schedule gives each hour of the week the capacity that serves its mean
    consumption at the target utilisation. All three options are priced over
    the hours in which the series consumed anything; `scheduledshort` and
    `autoscalingshort` are the units consumed above a minute's capacity.
    """
    consumed = estimate.consumed_rows(metrics)
    weekly = profile.weekday_hour_profile(metrics).select(
        *SERIES,
        "weekday",
        "hour",
        F.greatest(F.col("mean_per_hour") / 3600 / cfg.utilisation * 100, F.lit(cfg.minimum_units)).alias("scheduled"),
    )
    scaled = cost.hourly_estimate(estimate.estimate_capacity(metrics, cfg), cfg).select(
        "name", X.consumed_metric().alias("metric_name"), F.col("timestamp").alias("at"), "estunit"
    )
    at = F.col("at")
    hours = scaled.withColumn("weekday", X.utc_weekday(at)).withColumn("hour", X.utc_hour_of_day(at)).join(weekly, [*SERIES, "weekday", "hour"])

    def short(capacity: str):
        return F.sum(F.greatest(F.col("unit") - F.lit(float(cfg.period)) * F.col(capacity), F.lit(0.0)))

    # Few distinct hours per series remain after this step, however many rows an hour has.
    hourly = (
        consumed.withColumn("at", X.hour_start("timestamp"))
        .join(hours, [*SERIES, "at"])
        .groupBy(*SERIES, "at", "scheduled", "estunit")
        .agg(F.sum("unit").alias("units"), short("scheduled").alias("scheduledshort"), short("estunit").alias("autoscalingshort"))
    )
    rate = X.provisioned_rate("metric_name", cfg)
    return hourly.groupBy(*SERIES).agg(
        F.count(F.lit(1)).alias("hours"),
        F.sum(F.col("scheduled") * rate).alias("scheduledcost"),
        F.sum(F.col("estunit") * rate).alias("autoscalingcost"),
        F.sum(X.ondemand_cost("units", "metric_name", cfg)).alias("ondemandcost"),
        F.sum("scheduledshort").alias("scheduledshort"),
        F.sum("autoscalingshort").alias("autoscalingshort"),
    )


MODE_PLAN = (
    "basetable string, hours bigint, ondemandcost double, provisionedcost double, plancost double, changes bigint, "
    "firstmode string, timetable array<struct<timestamp: timestamp, mode: string>>"
)


def cheapest_timetable(at: np.ndarray, costs: np.ndarray, apart: int) -> tuple[float, int, list[int]]:
    """Least cost, first mode (0 or 1) and change positions of a timetable whose changes lie `apart` or more.

    `at` holds the hours in ascending order, `costs` one column per mode. For
    each hour and mode it finds the cheapest way to change to that mode there;
    the change before it is the best of those old enough, whose running
    minimum moves along with the hours.
    """
    n = len(at)
    spent = np.vstack([np.zeros(2), np.cumsum(costs, axis=0)])
    until = np.full((n, 2), np.inf)  # cost before hour i, when i changes to the mode
    before = np.full((n, 2), -1)  # the change before that one, -1 for none
    best, best_at, old = [0.0, 0.0], [-1, -1], 1
    for i in range(1, n):
        while old < i and at[old] <= at[i] - apart:
            for m in (0, 1):
                if until[old, m] - spent[old, m] < best[m]:
                    best[m], best_at[m] = until[old, m] - spent[old, m], old
            old += 1
        for m in (0, 1):
            until[i, m], before[i, m] = best[1 - m] + spent[i, 1 - m], best_at[1 - m]
    stay = int(np.argmin(spent[n]))
    total, last, mode = spent[n, stay], -1, stay
    if n > 1:
        ends = until + spent[n] - spent[:n]
        i, m = np.unravel_index(np.argmin(ends), ends.shape)
        if ends[i, m] < total:
            total, last, mode = ends[i, m], int(i), int(m)
    changes = []
    while last >= 0:
        changes.append(last)
        last, mode = int(before[last, mode]), 1 - mode
    return float(total), mode, changes[::-1]


def mode_switch_plan(costs: DataFrame, hours_apart: int = 24) -> DataFrame:
    """Per base table, the cheapest timetable of capacity modes whose changes lie
    at least `hours_apart` hours apart, against staying in one mode.

    A table and its indexes share one mode. `firstmode` and `timetable` (each
    change with its hour) say what to do. Only hourly sums reach the search, so
    a group has one row per hour of the data.
    """
    modes = [C.ONDEMAND, C.PROVISIONED]
    hourly = costs.groupBy("basetable", "timestamp").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("ondemandcost", "provisionedcost")]
    )

    def plan(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("at", ignore_index=True)
        each = pdf[["ondemandcost", "provisionedcost"]].to_numpy()
        total, first, changes = cheapest_timetable(pdf["at"].to_numpy(), each, hours_apart * 3_600_000_000)
        stay = np.cumsum(each, axis=0)[-1]
        timetable = [{"timestamp": pdf["timestamp"][i], "mode": modes[(first + k + 1) % 2]} for k, i in enumerate(changes)]
        row = (pdf["basetable"][0], len(pdf), stay[0], stay[1], total, len(changes), modes[first], timetable)
        return pd.DataFrame([row], columns=[c.split()[0] for c in MODE_PLAN.split(", ", 7)])

    return hourly.withColumn("at", F.unix_micros("timestamp")).groupBy("basetable").applyInPandas(plan, MODE_PLAN)
