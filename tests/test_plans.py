"""Shapes of the physical plans that matter at scale."""

from __future__ import annotations

from capcost.operators import cost, estimate
from capcost.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_replay_shares_the_window_shuffle(spark, sf001):
    text = plan(estimate.estimate_capacity(tables.metrics(spark, sf001)))
    assert "FlatMapGroupsInPandas" in text
    # One hash exchange on the series key feeds both the window and the grouped map.
    assert text.count("Exchange hashpartitioning(name") == 1
    assert text.count("Sort [name") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    text = plan(cost.hourly_ondemand_cost(tables.metrics(spark, sf001)))
    assert "PushedFilters: [In(metric_name" in text
    assert "statistic" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_metrics_are_scanned_once_per_role_in_the_comparison(spark, sf001):
    text = plan(cost.cost_comparison(tables.metrics(spark, sf001)))
    # Consumed rows feed the replay and the on-demand side; provisioned rows feed the actual side.
    assert text.count("FileScan parquet") <= 3


def test_split_series_shuffle_their_rows_once(spark, sf001):
    from dataclasses import replace

    from capcost import config as C

    cfg = replace(C.DEFAULT, replay_split_rows=500)
    text = plan(estimate.estimate_capacity(tables.metrics(spark, sf001), cfg))
    # The rows are shuffled and numbered once, then checkpointed; the chunk
    # table, the transfers and the replay read that copy with its partitioning.
    assert "REPARTITION_BY_NUM" not in text
    assert text.count("FlatMapGroupsInPandas") == 3
