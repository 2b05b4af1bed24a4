"""The replay against a literal, row-by-row statement of the autoscaling rule."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from capcost import schemas
from capcost.operators import estimate as E

T0 = datetime(2026, 3, 1, tzinfo=timezone.utc)
READ = "ConsumedReadCapacityUnits"


def literal_estimates(units: list[float], util: int = 70) -> list[float]:
    """The rule exactly as stated, recomputing every window from the full lists."""
    u = [round(int(x) / 60) for x in units]

    def s(x):
        return x / util * 100

    e: list[float] = []
    for i in range(len(u)):
        if i == 0:
            v = s(u[0])
        elif i <= 2:
            v = 5.0
        else:
            lo, hi = s(min(u[i - 2], u[i - 1])), s(max(u[i - 2], u[i - 1]))
            v = hi if lo >= e[i - 1] else e[i - 1]
            if i >= 60 and not any(e[j] < e[j - 1] for j in range(i - 59, i)):
                v = min(v, s(max(u[i - 15:i])))
        e.append(v)
    return e


def series_rows(name: str, units: list[float], metric: str = READ) -> list[tuple]:
    return [(metric, "Sum", T0 + timedelta(minutes=k), name, float(x)) for k, x in enumerate(units)]


def replay(spark, rows) -> dict:
    df = spark.createDataFrame(rows, schemas.METRICS)
    out = E.estimate_capacity(df).collect()
    by_series: dict = {}
    for r in sorted(out, key=lambda r: (r.name, r.metric_name, r.timestamp, r.unit)):
        by_series.setdefault((r.name, r.metric_name), []).append(r.estunit)
    return by_series


def spiky(n: int, seed: int) -> list[float]:
    rnd = random.Random(seed)
    level = 600
    out = []
    for _ in range(n):
        level = max(0, level + rnd.choice([-300, -60, 0, 60, 600, 3000]))
        out.append(float(level + rnd.randint(0, 59)))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 14, 15, 16, 59, 60, 61, 62, 200, 700])
def test_every_boundary_length(spark, n):
    units = spiky(n, n)
    got = replay(spark, series_rows("t", units))[("t", READ)]
    assert got == literal_estimates(units)


def test_many_series_in_one_pass_match_the_literal_rule(spark):
    rows, expected = [], {}
    for k in range(30):
        units = spiky(50 + 17 * k, 1000 + k)
        metric = READ if k % 2 else "ConsumedWriteCapacityUnits"
        rows += series_rows(f"tbl{k % 7}:idx{k}", units, metric)
        expected[(f"tbl{k % 7}:idx{k}", metric)] = literal_estimates(units)
    assert replay(spark, rows) == expected


def test_scale_in_happens_and_is_blocked_for_sixty_rows(spark):
    units = [6000.0] * 3 + [60000.0] * 40 + [600.0] * 200
    got = replay(spark, series_rows("t", units))[("t", READ)]
    assert got == literal_estimates(units)
    drops = [i for i in range(1, len(got)) if got[i] < got[i - 1]]
    assert drops and all(b - a >= 60 for a, b in zip(drops[1:], drops[2:]))


def test_half_even_units_per_second(spark):
    rows = series_rows("t", [150.0, 210.0, 179.9, -150.0, 89.0])
    out = E.normalised_units(spark.createDataFrame(rows, schemas.METRICS)).orderBy("timestamp").collect()
    assert [r.unitps for r in out] == [2, 4, 3, -2, 1]


def test_ties_nulls_and_provisioned_only_series(spark):
    # Made-up rows: a repeated minute with two units, a null unit, and a
    # series that only has provisioned capacity.
    base = series_rows("t", [600.0, 1200.0, 1800.0, 2400.0, 3000.0])
    tie = [(READ, "Sum", T0 + timedelta(minutes=2), "t", 120.0)]
    null = [(READ, "Sum", T0 + timedelta(minutes=3), "t", None)]
    prov = [("ProvisionedReadCapacityUnits", "Average", T0, "p", 50.0)]
    got = replay(spark, base + tie + null + prov)
    assert set(got) == {("t", READ)}
    ordered = [600.0, 1200.0, 120.0, 1800.0, 2400.0, 3000.0]
    assert got[("t", READ)] == literal_estimates(ordered)


def test_result_does_not_depend_on_partitioning(spark):
    rows = []
    for k in range(12):
        rows += series_rows(f"s{k}", spiky(120, k))
    df = spark.createDataFrame(rows, schemas.METRICS)
    a = sorted(E.estimate_capacity(df.repartition(1)).collect())
    b = sorted(E.estimate_capacity(df.repartition(7)).collect())
    assert a == b


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=400_000), min_size=1, max_size=150))
def test_random_series_match_the_literal_rule(spark, values):
    units = [float(v) for v in values]
    assert replay(spark, series_rows("h", units))[("h", READ)] == literal_estimates(units)


def test_several_targets_in_one_replay_match_single_target_replays(spark):
    units = spiky(300, 7)
    df = spark.createDataFrame(series_rows("t", units), schemas.METRICS)
    got = {}
    for r in E.estimate_for_targets(df, [50, 70, 90]).collect():
        got.setdefault(r.target, []).append((r.timestamp, r.estunit))
    for t in (50, 70, 90):
        assert [v for _, v in sorted(got[t])] == literal_estimates(units, t)
