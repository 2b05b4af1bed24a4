"""Approximate queries within their error bounds; open-ended queries by their purpose."""

from __future__ import annotations

import numpy as np
import pandas as pd

from capcost import jobs
from capcost.operators import profile
from capcost.operators import raw_sql
from compare import duck, spark_pdf


def test_distinct_series_within_five_percent(spark, sf001):
    got = spark_pdf(jobs.approx_distinct_series_per_day(spark, sf001))
    exact = duck(raw_sql.EXACT_DISTINCT_SERIES_PER_DAY_SQL, sf001)
    both = got.merge(exact, on=["metric_name", "day"], suffixes=("", "_exact"))
    assert len(both) == len(exact) == len(got)
    assert (both["rows"] == both["rows_exact"]).all()
    assert (abs(both["series"] - both["series_exact"]) <= 0.05 * both["series_exact"]).all()


def test_top_tables_bounds(spark, sf001):
    got = spark_pdf(jobs.approx_top_tables_by_consumption(spark, sf001))
    exact = duck(raw_sql.EXACT_TABLE_WEIGHTS_SQL, sf001)
    total = exact["weight"].sum()
    assert len(got) <= 20
    heavy = set(exact.loc[exact["weight"] > 0.05 * total, "table_name"])
    assert heavy <= set(got["table_name"])
    true = exact.set_index("table_name")["weight"]
    for t, w in zip(got["table_name"], got["weight"]):
        assert true[t] >= 0.01 * total
        assert true[t] - 0.01 * total <= w <= true[t] * (1 + 1e-12)


def test_percentile_ranks_within_one_percent(spark, sf001):
    approx = spark_pdf(jobs.approx_consumption_percentiles(spark, sf001))
    exact = spark_pdf(jobs.consumption_percentiles(spark, sf001)).set_index(["name", "metric_name"])
    units = spark_pdf(jobs.normalised_units(spark, sf001))
    for (name, metric), g in units.groupby(["name", "metric_name"]):
        u = np.sort(g["unitps"].to_numpy())
        n = len(u)
        row = approx[(approx["name"] == name) & (approx["metric_name"] == metric)].iloc[0]
        assert row["n"] == n and row["max"] == u[-1] == exact.loc[(name, metric), "max"]
        for p in (50, 95, 99):
            nearest = int(np.ceil(p * n / 100))
            q = row[f"p{p}"]
            lo, hi = np.searchsorted(u, q, "left") + 1, np.searchsorted(u, q, "right")
            assert lo <= hi, "reported value does not occur in the series"
            assert min(abs(r - nearest) for r in (lo, hi)) <= 0.01 * n or lo <= nearest <= hi


def test_anomalies_are_spikes_over_recent_history(spark, sf001):
    got = spark_pdf(jobs.consumption_anomalies(spark, sf001))
    assert (got["unitps"] > 2 * got["baseline"]).all()
    assert ((got["zscore"] > 4) | got["zscore"].isna()).all()


def test_anomalies_find_a_planted_spike_and_nothing_else(spark):
    """A made-up series alternates between two rates, with one spike among them."""
    minutes = pd.date_range("2026-03-02", periods=200, freq="min")
    units = [600.0 + 60 * (i % 2) for i in range(200)]
    units[120] = 30_000.0
    table = pd.DataFrame({"timestamp": minutes, "unit": units}).assign(name="t", metric_name="ConsumedReadCapacityUnits", statistic="Sum")
    got = spark_pdf(profile.consumption_anomalies(spark.createDataFrame(table)))
    assert list(got["timestamp"]) == [minutes[120]] and got["unitps"][0] == 500


def test_forecast_covers_the_week_after_the_data_for_every_series(spark, sf001):
    got = spark_pdf(jobs.consumption_forecast(spark, sf001))
    hourly = spark_pdf(jobs.hourly_ondemand_cost(spark, sf001))
    want = pd.date_range(hourly["timestamp"].max() + pd.Timedelta(hours=1), periods=7 * 24, freq="h")
    for _, g in got.groupby(["name", "metric_name"]):
        assert sorted(g["timestamp"]) == list(want)
    assert (got["forecast_unit"] >= 0).all() and (got["provisioned_cost"] > 0).all()


def test_forecast_of_a_weekly_pattern(spark):
    """One series repeats a made-up week, one stops early, one has only the last hour."""
    hours = pd.date_range("2026-03-02", periods=21 * 24, freq="h")
    units = [float(100 * h.dayofweek + h.hour) for h in hours]
    rows = [("weekly", h, u) for h, u in zip(hours, units)] + [("stopped", h, 7.0) for h in hours[: 7 * 24]] + [("new", hours[-1], 5.0)]
    table = pd.DataFrame(rows, columns=["name", "timestamp", "unit"]).assign(metric_name="ConsumedReadCapacityUnits", statistic="Sum")
    got = spark_pdf(profile.consumption_forecast(spark.createDataFrame(table))).sort_values("timestamp")
    weekly = got[got["name"] == "weekly"]
    assert np.allclose(weekly["forecast_unit"], [100 * t.dayofweek + t.hour for t in weekly["timestamp"]])
    assert np.allclose(got[got["name"] == "stopped"]["forecast_unit"], 7 / 3)
    assert np.allclose(got[got["name"] == "new"]["forecast_unit"], 5)
