"""Planned capacity: mode timetables, the forecast's backtest and the nightly history."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

from capcost import jobs
from capcost.operators import cost, profile, profile_sql, schedule
from compare import assert_same_rows, duck, spark_pdf


def cheapest_by_trying_all(at, costs, apart):
    def allowed(modes):
        changes = [at[i] for i in range(1, len(at)) if modes[i] != modes[i - 1]]
        return all(b - a >= apart for a, b in zip(changes, changes[1:]))

    return min(sum(c[m] for c, m in zip(costs, modes)) for modes in itertools.product((0, 1), repeat=len(at)) if allowed(modes))


def test_timetables_are_as_cheap_as_the_best_of_all():
    rng = np.random.default_rng(5)
    for _ in range(150):
        n = int(rng.integers(1, 11))
        at = np.sort(rng.choice(20, n, replace=False))
        costs = rng.integers(0, 6, (n, 2)).astype(float)
        apart = int(rng.integers(1, 8))
        total, mode, changes = schedule.cheapest_timetable(at, costs, apart)
        assert total == cheapest_by_trying_all(at, costs, apart)
        assert all(b - a >= apart for a, b in zip(at[changes], at[changes][1:])) and 0 not in changes
        spent = 0.0
        for i in range(n):
            mode = 1 - mode if i in changes else mode
            spent += costs[i, mode]
        assert spent == total


def test_backtest_hours_match_duckdb(spark, tiny, odd):
    for folder in (tiny, odd):
        got = spark_pdf(jobs.forecast_backtest(spark, folder))
        assert got["forecast"].notna().all() and (got["forecast"] >= 0).all()
        assert_same_rows(got.drop(columns="forecast"), duck(profile_sql.BACKTEST_HOURS_SQL, folder))


def test_backtest_predicts_a_repeating_week(spark):
    hours = pd.date_range("2026-03-02 05:00", periods=21 * 24 + 3, freq="h")
    table = pd.DataFrame({"timestamp": hours, "unit": [float(100 * h.dayofweek + h.hour) for h in hours]})
    table = table[table["timestamp"].dt.hour != 4].assign(name="weekly", metric_name="ConsumedReadCapacityUnits", statistic="Sum")
    got = spark_pdf(profile.forecast_backtest(spark.createDataFrame(table)))
    assert len(got) == 168 and np.allclose(got["forecast"], got["actual"]) and np.allclose(got["baseline"], got["actual"])
