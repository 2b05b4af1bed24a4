"""Modes and reservations chosen together, against trying every plan."""

from __future__ import annotations

import itertools
from datetime import datetime, timedelta

import numpy as np
import pytest

from capcost import config as C
from capcost import jobs, schemas
from capcost.operators import account_plan

NORMAL = {C.CONSUMED_READ: C.DEFAULT.provisioned_read_rate, C.CONSUMED_WRITE: C.DEFAULT.provisioned_write_rate}
RESERVED = {C.CONSUMED_READ: C.DEFAULT.reserved_read_rate, C.CONSUMED_WRITE: C.DEFAULT.reserved_write_rate}


def account_cost(rows, provisioned, levels):
    """The plan's cost as it is defined; a level of None means the cheapest one."""
    hours = {r[1] for r in rows}
    cost = sum(max(r[3] or 0, 0) for r in rows if r[0] not in provisioned)
    chosen = []
    for metric, level in levels.items():
        used = {h: 0.0 for h in hours}
        for table, hour, m, _, _, units in rows:
            if m == metric and table in provisioned:
                used[hour] += max(units or 0, 0)

        def paid(r):
            return sum(r * RESERVED[metric] + max(0, s - r) * NORMAL[metric] for s in used.values())

        if level is None:
            level = min(range(int(max(used.values(), default=0)) + 2), key=paid)
        chosen.append(level)
        cost += paid(level)
    return cost, chosen


def made_up_costs(rng, tables, hours):
    """Hourly costs of made-up tables: steady, idle and spiky ones, with null and negative values."""
    rows = []
    for t in range(tables):
        steady, dearness = int(rng.integers(1, 40)), float(rng.choice([0.3, 0.55, 0.9, 1.5]))
        for h in range(hours):
            for metric in C.CONSUMED_METRICS:
                units = float(rng.choice([steady, steady * 3, 0.5], p=[0.8, 0.1, 0.1]))
                ondemand = units * NORMAL[metric] * dearness * rng.uniform(0.8, 1.2)
                if rng.random() < 0.1:
                    continue
                odd = rng.random()
                units, ondemand = (None, ondemand) if odd < 0.03 else (-1.0, -1.0) if odd < 0.05 else (units, ondemand)
                at = datetime(2026, 3, 1) + timedelta(hours=h)
                rows.append((f"t{t}", at, metric, ondemand, None if units is None else units * NORMAL[metric], units))
    return rows


COLUMNS = "basetable string, timestamp timestamp, metric_name string, ondemandcost double, provisionedcost double, provisionedunit double"


def assert_promises(rows, plan):
    """The cheapest levels for the modes, no table worth switching alone, never dearer than separate choices."""
    one = plan[0]
    provisioned = {r["basetable"] for r in plan if r["mode"] == C.PROVISIONED}
    free = dict.fromkeys(C.CONSUMED_METRICS)
    levels = dict(zip(C.CONSUMED_METRICS, (one["reservedread"], one["reservedwrite"]), strict=True))
    cost, _ = account_cost(rows, provisioned, levels)
    assert one["accountcost"] == pytest.approx(cost, rel=1e-9)
    assert cost == pytest.approx(account_cost(rows, provisioned, free)[0], rel=1e-9)
    separate = sum(min(r["ondemandcost"], r["provisionedcost"]) for r in plan)
    assert one["separatecost"] == pytest.approx(separate) and one["accountcost"] <= one["separatecost"]
    for r in plan:
        switched = account_cost(rows, provisioned ^ {r["basetable"]}, levels)[0]
        assert cost - switched <= 0.01 * r["ondemandcost"] + 1e-9
    return cost


def test_plans_of_few_tables_against_all_plans(spark):
    rng = np.random.default_rng(6)
    gaps = []
    for tables in (1, 2, 5, 9, 10):
        rows = made_up_costs(rng, tables, 6)
        found = account_plan.account_capacity_plan(spark.createDataFrame(rows, COLUMNS)).collect()
        names = sorted({r[0] for r in rows})
        assert sorted(r["basetable"] for r in found) == names
        cost = assert_promises(rows, found)
        free = dict.fromkeys(C.CONSUMED_METRICS)
        best = min(account_cost(rows, set(p), free)[0] for k in range(len(names) + 1) for p in itertools.combinations(names, k))
        gaps.append(cost / best - 1)
    assert max(gaps) < 0.02


def test_a_reservation_makes_a_mode_cheaper_that_is_dearer_alone(spark):
    """Two steady made-up tables, each a little cheaper on-demand: reserved together they cost half."""
    rows = [(t, datetime(2026, 3, 1, h), C.CONSUMED_READ, 10 * NORMAL[C.CONSUMED_READ] * 0.9, 10 * NORMAL[C.CONSUMED_READ], 10.0) for t in "ab" for h in range(24)]
    found = account_plan.account_capacity_plan(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r["mode"] for r in found} == {C.PROVISIONED} and {r["reservedread"] for r in found} == {20}
    assert found[0]["accountcost"] == pytest.approx(24 * 20 * RESERVED[C.CONSUMED_READ])


def test_plan_of_many_tables_keeps_its_promises(spark):
    rows = made_up_costs(np.random.default_rng(7), 150, 8)
    assert_promises(rows, account_plan.account_capacity_plan(spark.createDataFrame(rows, COLUMNS).repartition(7)).collect())


def test_plan_of_nothing(spark):
    found = account_plan.account_capacity_plan(spark.createDataFrame([], COLUMNS))
    assert found.collect() == [] and found.columns == schemas.ACCOUNT_CAPACITY_PLAN.names


def test_plan_of_the_odd_tables(spark, odd):
    found = jobs.account_capacity_plan(spark, odd)
    assert found.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.ACCOUNT_CAPACITY_PLAN.fields]
    rows = [tuple(r) for r in jobs.cost_comparison(spark, odd).select(*(c.split()[0] for c in COLUMNS.split(", "))).collect()]
    assert_promises(rows, found.collect())
