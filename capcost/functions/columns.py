"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Time bucketing is done on epoch seconds, which makes every
hour, minute and day boundary a UTC one whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from capcost import config as C


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time


def _floor_micros(ts: str | Column, period_micros: int) -> Column:
    """Epoch microseconds of `ts` rounded down to a multiple of `period_micros`, in integer arithmetic."""
    us = F.unix_micros(col(ts))
    return us - F.pmod(us, F.lit(period_micros))


def floor_to(ts: str | Column, seconds: int) -> Column:
    """Start of the `seconds`-long period holding `ts`; periods are aligned to the epoch."""
    return F.timestamp_micros(_floor_micros(ts, seconds * 1_000_000))


def hour_start(ts: str | Column) -> Column:
    return floor_to(ts, 3600)


DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def _utc_days(ts: str | Column) -> Column:
    """Whole days since the epoch (exact: the dividend is a multiple of a day)."""
    return (_floor_micros(ts, DAY_MICROS) / F.lit(DAY_MICROS)).cast("int")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of `ts` in UTC."""
    return F.date_from_unix_date(_utc_days(ts))


def utc_hour_of_day(ts: str | Column) -> Column:
    hours = (_floor_micros(ts, HOUR_MICROS) / F.lit(HOUR_MICROS)).cast("bigint")
    return F.pmod(hours, F.lit(24)).cast("int")


def utc_weekday(ts: str | Column) -> Column:
    """ISO weekday in UTC, 1 = Monday .. 7 = Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(_utc_days(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def parse_utc_timestamp(text: str | Column) -> Column:
    """Parse exactly `YYYY-MM-DD HH:MM:SS` as a UTC instant; anything else gives null."""
    pattern = r"^(\d{4})-(\d{2})-(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"
    t = col(text)
    fields = [F.regexp_extract(t, pattern, i).cast("int") for i in range(1, 7)]
    parsed = F.try_make_timestamp(*fields[:5], fields[5].cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(t.rlike(pattern), parsed)


# ---------------------------------------------------------------- names


def series_name(table: str | Column = "table_name", index: str | Column = "index_name") -> Column:
    """`table`, or `table:index` for a secondary index."""
    t, i = col(table), col(index)
    return F.when(i.isNull(), t).otherwise(F.concat(t, F.lit(":"), i))


def basetable(name: str | Column = "name") -> Column:
    """Table part of a series name: the text before the first ':'."""
    return F.split_part(col(name), F.lit(":"), F.lit(1))


def index_part(name: str | Column = "name") -> Column:
    """Index part of a series name, null for the table itself."""
    n = col(name)
    cut = F.instr(n, ":")
    return F.when(cut > 0, n.substr(cut + 1, F.length(n)))


def direction(metric: str | Column = "metric_name") -> Column:
    """'Read' or 'Write' for the four capacity metrics, null for anything else."""
    m = col(metric)
    return (
        F.when(m.isin(C.CONSUMED_READ, C.PROVISIONED_READ), F.lit(C.READ))
        .when(m.isin(C.CONSUMED_WRITE, C.PROVISIONED_WRITE), F.lit(C.WRITE))
    )


def is_consumed(metric: str | Column = "metric_name") -> Column:
    return col(metric).isin(*C.CONSUMED_METRICS)


def is_provisioned(metric: str | Column = "metric_name") -> Column:
    return col(metric).isin(*C.PROVISIONED_METRICS)


def consumed_metric(metric: str | Column = "metric_name") -> Column:
    m = col(metric)
    return (
        F.when(m == C.PROVISIONED_READ, F.lit(C.CONSUMED_READ))
        .when(m == C.PROVISIONED_WRITE, F.lit(C.CONSUMED_WRITE))
        .otherwise(m)
    )


def statistic_for(metric: str | Column = "metric_name") -> Column:
    """'Sum' for consumed metrics, 'Average' for provisioned ones."""
    return F.when(is_consumed(metric), F.lit(C.SUM)).when(is_provisioned(metric), F.lit(C.AVERAGE))


# ---------------------------------------------------------------- units and prices


def units_per_second(unit: str | Column = "unit", period: int = 60) -> Column:
    """Whole units per second: the sum truncated toward zero, divided by the
    period and rounded half to even (150/60 = 2.5 gives 2, 210/60 = 3.5 gives 4)."""
    return F.bround(col(unit).cast("bigint") / F.lit(float(period)), 0).cast("bigint")


def by_direction(metric: str | Column, read_value: float, write_value: float, otherwise=None) -> Column:
    """Pick a per-direction constant for a consumed or provisioned metric name."""
    d = direction(metric)
    expr = F.when(d == C.READ, F.lit(read_value)).when(d == C.WRITE, F.lit(write_value))
    return expr if otherwise is None else expr.otherwise(F.lit(otherwise))


def provisioned_rate(metric: str | Column, cfg: C.CostConfig = C.DEFAULT) -> Column:
    return by_direction(metric, cfg.provisioned_read_rate, cfg.provisioned_write_rate)


def ondemand_cost(unit: str | Column, metric: str | Column, cfg: C.CostConfig = C.DEFAULT) -> Column:
    """On-demand price of a unit sum: units / 1e6 * rate per million."""
    rate = by_direction(metric, cfg.ondemand_read_rate, cfg.ondemand_write_rate)
    return col(unit) / F.lit(1_000_000.0) * rate
