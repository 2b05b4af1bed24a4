"""Sessions and gaps that cross UTC midnight, where per-day work meets the per-series totals."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from capcost import schemas
from capcost.operators import profile

READ = "ConsumedReadCapacityUnits"
MIDNIGHT = datetime(2026, 3, 2, tzinfo=timezone.utc)
# Collected timestamps come back as naive UTC datetimes.
NAIVE = MIDNIGHT.replace(tzinfo=None)


def _rows(minutes: list[int], name: str = "t") -> list[tuple]:
    return [(READ, "Sum", MIDNIGHT + timedelta(minutes=m), name, 60.0) for m in minutes]


def test_a_burst_over_midnight_is_one_session(spark):
    # Made-up minutes: a burst from 23:50 to 00:10, a quiet hour, a burst the
    # next day at 01:10, a repeated minute, then a day with a single minute.
    minutes = list(range(-10, 11)) + [10, 70, 71] + [60 * 24 * 2 + 5]
    df = spark.createDataFrame(_rows(minutes), schemas.METRICS)
    got = sorted(profile.activity_sessions(df, 30).collect(), key=lambda r: r.session)
    assert [r.session for r in got] == [1, 2, 3]
    assert [r.rows for r in got] == [22, 2, 1]
    assert got[0].start == NAIVE - timedelta(minutes=10) and got[0].end == NAIVE + timedelta(minutes=10)
