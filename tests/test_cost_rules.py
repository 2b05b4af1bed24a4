"""Pricing rules on small made-up tables that reach the unusual cases."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from capcost import schemas
from capcost.operators import cost, estimate, reserved

T0 = datetime(2026, 3, 2, 10, tzinfo=timezone.utc)
CR, CW = "ConsumedReadCapacityUnits", "ConsumedWriteCapacityUnits"
PR, PW = "ProvisionedReadCapacityUnits", "ProvisionedWriteCapacityUnits"


def minutes(name, metric, units, start=T0):
    return [(metric, "Sum", start + timedelta(minutes=k), name, u) for k, u in enumerate(units)]


@pytest.fixture(scope="module")
def table(spark):
    rows = []
    # Series a: an hour with two different actual units, one of them null, and a repeated actual row.
    rows += minutes("a", CR, [6000.0] * 60)
    rows += [(PR, "Average", T0, "a", 100.0), (PR, "Average", T0, "a", 100.0), (PR, "Average", T0, "a", None)]
    # Series b: an actual row stamped off the hour never matches; tiny use keeps the estimate at the floor.
    rows += minutes("b:idx", CW, [6.0] * 10)
    rows += [(PW, "Average", T0 + timedelta(minutes=30), "b:idx", 40.0)]
    # Series c: consumed rows whose units are all null -> no estimate, no mode.
    rows += [(CR, "Sum", T0 + timedelta(hours=1), "c", None)]
    # Series d: provisioned capacity only.
    rows += [(PW, "Average", T0, "d", 10.0)]
    return spark.createDataFrame(rows, schemas.METRICS)


def test_actual_units_give_one_row_each(table):
    out = cost.cost_comparison(table).where("name = 'a'").collect()
    modes = sorted((r.mode, r.provisionedunit) for r in out)
    est = [u for m, u in modes if m == "Ondemand"][0]
    assert modes == [("Ondemand", est), ("Provisioned", 100.0)]
    assert all(r.ondemandunit == 360000.0 for r in out)
    assert all(abs(r.ondemandcost - 360000.0 / 1e6 * 0.25) < 1e-15 for r in out)


def test_off_hour_rows_never_match_and_floor_applies(table):
    (r,) = cost.cost_comparison(table).where("name = 'b:idx'").collect()
    assert r.mode == "Ondemand" and r.provisionedunit == 5.0
    assert r.basetable == "b" and r.ondemandactualcost == r.ondemandcost and r.provisionedactualcost is None
    assert r.Provisionedmetric_name == PW and r.metric_name == CW


def test_provisioned_only_series_is_not_priced(table):
    assert cost.cost_comparison(table).where("name = 'd'").count() == 0


def test_reserved_keeps_actual_metrics_without_estimate(table):
    costs = cost.cost_comparison(table)
    got = {r.metric_name: r for r in reserved.reserved_cost(costs, table).collect()}
    assert set(got) == {PR, PW}
    # Recorded capacity is summed per hour over all names, off-hour rows included (10 + 40).
    assert got[PW].estmin is None and got[PW].min == 50.0


def test_estimate_needs_a_unit(table):
    est = estimate.estimate_capacity(table)
    assert est.where("name = 'c'").count() == 0 and est.where("name = 'd'").count() == 0
