"""Replaying long series in parallel chunks gives exactly the sequential replay."""

from __future__ import annotations

import math
import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest

from capcost import config as C
from capcost import schemas
from capcost.operators import chunk_state as CS
from capcost.operators import estimate as E
from test_estimator import READ, T0, literal_estimates, series_rows, spiky

# Split every series with more than 40 rows into ten-minute chunks.
SPLIT = replace(C.DEFAULT, replay_split_rows=40, replay_chunk_seconds=600)


def _scaled_stats(u: list[int], util: int = 70):
    def s(x):
        return x / util * 100

    nan = math.nan
    first = [s(x) for x in u]
    lo = [s(min(u[max(0, i - 2):i])) if i else nan for i in range(len(u))]
    hi = [s(max(u[max(0, i - 2):i])) if i else nan for i in range(len(u))]
    cap = [s(max(u[max(0, i - 15):i])) if i else nan for i in range(len(u))]
    return first, lo, hi, cap


def _concrete(pos, first, lo, hi, cap, p, t, warm=5.0, cooldown=60):
    prev, last = p, t
    for r, i in enumerate(pos):
        if i == 0:
            e = first[r]
        elif i <= 2:
            e = warm
        else:
            e = hi[r] if lo[r] >= prev else prev
            if i >= cooldown and last < i - (cooldown - 1) and cap[r] < e:
                e = cap[r]
        if i >= 1 and e < prev:
            last = i
        prev = e
    return prev, last


def _rates(rnd: random.Random, n: int) -> list[int]:
    kind = rnd.random()
    if kind < 0.3:
        return [rnd.choice([0, 1, 2, 5, 10, 50]) for _ in range(n)]
    if kind < 0.6:
        level, out = 10, []
        for _ in range(n):
            level = max(0, level + rnd.choice([-5, -1, 0, 0, 0, 1, 5, 30]))
            out.append(level)
        return out
    return [rnd.randint(0, 100) for _ in range(n)]


def test_transfer_gives_the_exit_state_of_every_entry_state():
    rnd = random.Random(7)
    for _ in range(400):
        u = _rates(rnd, rnd.randint(70, 500))
        first, lo, hi, cap = _scaled_stats(u)
        k = rnd.randint(0, len(u) - 1)
        m = rnd.randint(k + 1, len(u))
        pos = list(range(k, m))
        pieces = CS.transfer(pos, first[k:m], lo[k:m], hi[k:m], cap[k:m], 5.0, 60)
        if k == 0:
            entries = [(math.nan, CS.NO_DECREASE)]
        else:
            values = [0.0, 5.0, 1e12, *rnd.sample(first, 5), *(rnd.uniform(0, 200) for _ in range(4))]
            falls = [CS.NO_DECREASE, k - 1, k - 30, k - 59, k - 60]
            entries = [(p, t) for p in values for t in falls if t == CS.NO_DECREASE or t >= 1]
        for p, t in entries:
            want = _concrete(pos, first[k:m], lo[k:m], hi[k:m], cap[k:m], p, t)
            got = CS.apply(pieces, k, p, t, 60)
            assert got[0] == want[0]
            # A fall older than the cooldown window blocks nothing; only the newer ones must agree.
            assert max(got[1], m - 60) == max(want[1], m - 60)


def _replay(spark, rows, cfg):
    df = spark.createDataFrame(rows, schemas.METRICS)
    out: dict = {}
    for r in sorted(E.estimate_capacity(df, cfg).collect(), key=lambda r: (r.name, r.metric_name, r.timestamp, r.unit)):
        out.setdefault((r.name, r.metric_name), []).append(r.estunit)
    return out


# Chunks sized by rows: about 25 rows each, whatever the series' rate.
BY_ROWS = replace(C.DEFAULT, replay_split_rows=40, replay_chunk_rows=25)


@pytest.mark.parametrize("cfg", [SPLIT, BY_ROWS], ids=["ten_minutes", "by_rows"])
def test_split_series_match_the_literal_rule(spark, cfg):
    rows, expected = [], {}
    for k in range(8):
        units = spiky(30 + 97 * k, 500 + k)
        rows += series_rows(f"s{k}", units)
        expected[(f"s{k}", READ)] = literal_estimates(units)
    assert _replay(spark, rows, cfg) == expected


@pytest.mark.parametrize("cfg", [SPLIT, BY_ROWS], ids=["ten_minutes", "by_rows"])
def test_split_series_with_gaps_copies_and_tiny_chunks(spark, cfg):
    # Made-up rows: a series whose ten-minute chunks hold 1 to 40 rows, with
    # repeated minutes and long quiet gaps between bursts.
    rnd = random.Random(3)
    rows = []
    minute = 0
    for _ in range(300):
        minute += rnd.choice([1, 1, 1, 2, 7, 25])
        for _ in range(rnd.choice([1, 1, 1, 2, 4])):
            unit = float(rnd.choice([0, 60, 600, 6000, 60000]) + rnd.randint(0, 59))
            rows.append((READ, "Sum", T0 + timedelta(minutes=minute), "g", unit))
    rows.sort(key=lambda r: (r[2], r[4]))
    ordered = [r[4] for r in rows]
    assert _replay(spark, rows, cfg)[("g", READ)] == literal_estimates(ordered)


def test_trailing_rates_cross_chunk_boundaries(spark):
    units = spiky(200, 11)
    df = spark.createDataFrame(series_rows("t", units), schemas.METRICS)
    u = [round(int(x) / 60) for x in units]
    got = sorted(E.trailing_stats(df, SPLIT).collect(), key=lambda r: r.i)
    assert [r.i for r in got] == list(range(200))
    for r in got:
        i = r.i
        assert r.prev2_min == (min(u[max(0, i - 2):i]) if i else None)
        assert r.prev2_max == (max(u[max(0, i - 2):i]) if i else None)
        assert r.prev15_max == (max(u[max(0, i - 15):i]) if i else None)


def test_several_targets_over_split_series(spark):
    units = spiky(260, 5)
    df = spark.createDataFrame(series_rows("t", units), schemas.METRICS)
    got: dict = {}
    for r in E.estimate_for_targets(df, [50, 70, 90], SPLIT).collect():
        got.setdefault(r.target, []).append((r.timestamp, r.estunit))
    for t in (50, 70, 90):
        assert [v for _, v in sorted(got[t])] == literal_estimates(units, t)


@pytest.mark.parametrize("width", [60, 600, 3600])
def test_target_search_does_not_depend_on_splitting(spark, width):
    rows = []
    for k in range(4):
        rows += series_rows(f"s{k}", spiky(150 + 40 * k, 900 + k))
    df = spark.createDataFrame(rows, schemas.METRICS)
    whole = sorted(E.utilisation_target_search(df, range(40, 101, 5)).collect())
    split = sorted(E.utilisation_target_search(df, range(40, 101, 5), replace(SPLIT, replay_chunk_seconds=width)).collect())
    assert whole == split


def test_anomalies_do_not_depend_on_splitting(spark, sf001):
    from capcost.operators import profile
    from capcost.sources import tables
    from compare import assert_same_rows, spark_pdf

    metrics = tables.metrics(spark, sf001)
    whole = spark_pdf(profile.consumption_anomalies(metrics))
    hourly = replace(C.DEFAULT, replay_split_rows=500, replay_chunk_seconds=3600)
    split = spark_pdf(profile.consumption_anomalies(metrics, cfg=hourly))
    assert len(whole) > 0
    assert_same_rows(split, whole, rtol=0, atol=0)


def test_trailing_frames_see_the_rows_before_their_chunk(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = []
    for k in range(3):
        rows += series_rows(f"s{k}", spiky(90 + 50 * k, 40 + k))
    df = spark.createDataFrame(rows, schemas.METRICS)
    framed, keys = E.trailing_frame_rows(df, 20, replace(SPLIT, replay_chunk_seconds=300))
    w = Window.partitionBy(*keys).orderBy("i").rowsBetween(-20, -1)
    got = {
        (r.name, r.i): (r.n, r.s)
        for r in framed.select("name", "i", "context", F.count("unitps").over(w).alias("n"), F.sum("unitps").over(w).alias("s"))
        .where(~F.col("context"))
        .collect()
    }
    for k in range(3):
        u = [round(int(x) / 60) for x in spiky(90 + 50 * k, 40 + k)]
        for i in range(len(u)):
            prev = u[max(0, i - 20):i]
            assert got[(f"s{k}", i)] == (len(prev), sum(prev) if prev else None)


@pytest.mark.parametrize("tables_dir", ["sf001", "odd"])
def test_split_estimate_equals_whole_estimate_on_the_tables(spark, request, tables_dir):
    from capcost.sources import tables
    from compare import assert_same_rows, spark_pdf

    metrics = tables.metrics(spark, request.getfixturevalue(tables_dir))
    whole = spark_pdf(E.estimate_capacity(metrics))
    hourly = replace(C.DEFAULT, replay_split_rows=50, replay_chunk_seconds=3600)
    assert_same_rows(spark_pdf(E.estimate_capacity(metrics, hourly)), whole, rtol=0, atol=0)


def test_rule_of_every_row_does_not_depend_on_splitting(spark, sf001):
    from capcost.sources import tables
    from compare import assert_same_rows, spark_pdf

    metrics = tables.metrics(spark, sf001)
    whole = spark_pdf(E.estimate_with_branches(metrics))
    hourly = replace(C.DEFAULT, replay_split_rows=50, replay_chunk_seconds=3600)
    assert_same_rows(spark_pdf(E.estimate_with_branches(metrics, hourly)), whole, rtol=0, atol=0)


def test_a_burst_is_cut_into_chunks_of_even_size(spark):
    """A made-up month of hourly rows with nine tenths of all rows in one hour."""
    start, rng = datetime(2026, 3, 1), random.Random(9)
    at = [start + timedelta(hours=h) for h in range(300)] + [start + timedelta(hours=111, microseconds=rng.randrange(3_600_000_000)) for _ in range(2_700)]
    df = spark.createDataFrame([(C.CONSUMED_READ, "Sum", t, "a", float(rng.randrange(100_000))) for t in at], schemas.METRICS)
    cfg = replace(C.DEFAULT, replay_split_rows=500, replay_chunk_rows=100)
    sizes = [r["count"] for r in E.replay_rows(df, cfg).groupBy("chunk").count().collect()]
    assert sum(sizes) == 3_000 and max(sizes) <= 200
    assert sorted(E.estimate_capacity(df, cfg).collect()) == sorted(E.estimate_capacity(df).collect())
