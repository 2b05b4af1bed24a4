"""DuckDB statements of the consumption-profile queries, used as independent checks."""

from capcost.functions.duckdb_sql import utc_day, utc_hour_of_day, utc_weekday

CONSUMED = "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits')"
UNITPS = "CAST(round_even(CAST(trunc(unit) AS BIGINT) / 60.0, 0) AS BIGINT)"

MINUTE_SUMS_CTE = f"""
minute_sums AS (
    SELECT name, metric_name, "timestamp", sum(unit) AS units, count(*) AS rows
    FROM metrics WHERE metric_name IN {CONSUMED} AND unit IS NOT NULL
    GROUP BY name, metric_name, "timestamp"
)"""

PEAK_MINUTE_PER_SERIES_SQL = f"""
WITH {MINUTE_SUMS_CTE},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY name, metric_name ORDER BY units DESC, "timestamp") AS r FROM minute_sums
)
SELECT name, metric_name, "timestamp", units AS peak_unit, units / 60.0 AS peak_per_second FROM ranked WHERE r = 1
"""

DAILY_PEAK_TO_AVERAGE_SQL = f"""
WITH {MINUTE_SUMS_CTE},
daily AS (
    SELECT name, metric_name, {utc_day('"timestamp"')} AS day, count(*) AS minutes, max(units) AS peak,
           sum(units) / 1440.0 AS mean
    FROM minute_sums GROUP BY name, metric_name, {utc_day('"timestamp"')}
)
SELECT *, CASE WHEN mean <> 0 THEN peak / mean END AS ratio FROM daily
"""

WEEKDAY_HOUR_PROFILE_SQL = f"""
SELECT name, metric_name, {utc_weekday('"timestamp"')} AS weekday, {utc_hour_of_day('"timestamp"')} AS hour,
       sum(unit) AS total, count(DISTINCT {utc_day('"timestamp"')}) AS days,
       sum(unit) / count(DISTINCT {utc_day('"timestamp"')}) AS mean_per_hour
FROM metrics WHERE metric_name IN {CONSUMED} AND unit IS NOT NULL
GROUP BY name, metric_name, {utc_weekday('"timestamp"')}, {utc_hour_of_day('"timestamp"')}
"""


def activity_sessions_sql(gap_minutes: int = 30) -> str:
    return f"""
WITH {MINUTE_SUMS_CTE},
flagged AS (
    SELECT *, CASE WHEN lag("timestamp") OVER w IS NULL
                     OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) > {gap_minutes * 60_000_000}
                   THEN 1 ELSE 0 END AS starts
    FROM minute_sums WINDOW w AS (PARTITION BY name, metric_name ORDER BY "timestamp")
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY name, metric_name ORDER BY "timestamp"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT name, metric_name, CAST(session AS BIGINT) AS session, min("timestamp") AS start, max("timestamp") AS "end",
       sum(rows) AS rows, sum(units) AS units
FROM numbered GROUP BY name, metric_name, session
"""


ACTIVITY_SESSIONS_SQL = activity_sessions_sql()

# Every hour of the last seven days per series that began before them; the forecast itself is left out.
BACKTEST_HOURS_SQL = f"""
WITH hourly AS (
    SELECT name, metric_name, date_trunc('hour', "timestamp") AS h, sum(unit) AS units
    FROM metrics WHERE metric_name IN {CONSUMED} AND unit IS NOT NULL GROUP BY ALL
),
cut AS (SELECT max(h) - INTERVAL 167 HOUR AS cut FROM hourly),
hours AS (SELECT unnest(generate_series(cut, cut + INTERVAL 167 HOUR, INTERVAL 1 HOUR)) AS h FROM cut),
series AS (SELECT DISTINCT name, metric_name FROM hourly, cut WHERE h < cut)
SELECT s.name, s.metric_name, hours.h AS "timestamp", coalesce(a.units, 0) AS actual, coalesce(b.units, 0) AS baseline
FROM series s CROSS JOIN hours
LEFT JOIN hourly a ON a.name = s.name AND a.metric_name = s.metric_name AND a.h = hours.h
LEFT JOIN hourly b ON b.name = s.name AND b.metric_name = s.metric_name AND b.h = hours.h - INTERVAL 168 HOUR
"""

CONSUMPTION_PERCENTILES_SQL = f"""
WITH u AS (
    SELECT name, metric_name, {UNITPS} AS unitps FROM metrics
    WHERE metric_name IN {CONSUMED} AND unit IS NOT NULL
),
ranked AS (
    SELECT name, metric_name, unitps,
           row_number() OVER (PARTITION BY name, metric_name ORDER BY unitps) AS k,
           count(*) OVER (PARTITION BY name, metric_name) AS n
    FROM u
)
SELECT name, metric_name, max(n) AS n,
       min(unitps) FILTER (WHERE 100 * k >= 50 * n) AS p50,
       min(unitps) FILTER (WHERE 100 * k >= 95 * n) AS p95,
       min(unitps) FILTER (WHERE 100 * k >= 99 * n) AS p99,
       max(unitps) AS max
FROM ranked GROUP BY name, metric_name
"""
