"""Hour-by-hour reserved coverage agrees with the break-even search it starts from."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from capcost.operators import reserved
from capcost.sources import tables


def test_hourly_costs_add_up_to_the_break_even_cost(spark, sf001):
    metrics = tables.metrics(spark, sf001)
    best = {r.metric_name: r.best_cost for r in reserved.reserved_break_even(metrics).collect()}
    hourly = reserved.reserved_coverage_by_hour(metrics)
    summed = {r.metric_name: r.cost for r in hourly.groupBy("metric_name").agg(F.sum("total_cost").alias("cost")).collect()}
    assert set(summed) == set(best) and best
    for m, cost in summed.items():
        assert math.isclose(cost, best[m], rel_tol=1e-9)
    rows = hourly.collect()
    assert all(math.isclose(r.covered + r.uncovered, r.capacity, rel_tol=1e-12) for r in rows)


def test_a_chosen_level_is_applied_to_every_hour(spark, sf001):
    metrics = tables.metrics(spark, sf001)
    levels = spark.createDataFrame([("ProvisionedReadCapacityUnits", 0)], "metric_name string, level bigint")
    rows = reserved.reserved_coverage_by_hour(metrics, levels).collect()
    assert rows and {r.metric_name for r in rows} == {"ProvisionedReadCapacityUnits"}
    # With nothing reserved every hour is paid in full at the normal rate.
    assert all(r.reserved_cost == 0 and math.isclose(r.total_cost, r.normal_cost) for r in rows)
