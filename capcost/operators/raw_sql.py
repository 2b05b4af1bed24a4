"""DuckDB statements of the raw-observation checks, used as independent checks."""

from capcost.functions.duckdb_sql import hour, minute, utc_day

CAPACITY = (
    "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits', "
    "'ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits')"
)
CONSUMED = "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits')"
NAME = "CASE WHEN index_name IS NULL THEN table_name ELSE table_name || ':' || index_name END"
COLUMNS = "metric_name, table_name, index_name, ts, value, received_at"


def datapoints_validation_sql(span_start: str = "2026-03-01 00:00:00", span_end: str = "2026-03-31 00:00:00") -> str:
    lo = f"epoch_us(timezone('UTC', CAST('{span_start}' AS TIMESTAMP)))"
    hi = f"epoch_us(timezone('UTC', CAST('{span_end}' AS TIMESTAMP)))"
    return f"""
WITH checked AS (
    SELECT {COLUMNS},
           CASE WHEN metric_name NOT IN {CAPACITY} THEN 'metric'
                WHEN value IS NULL THEN 'value_null'
                WHEN value < 0 THEN 'value_negative'
                WHEN epoch_us(ts) < {lo} OR epoch_us(ts) >= {hi} THEN 'outside_span' END AS reason
    FROM datapoints
)
SELECT {COLUMNS}, reason IS NULL AS ok, reason FROM checked
"""


DATAPOINTS_VALIDATION_SQL = datapoints_validation_sql()

DATAPOINTS_DEDUP_SQL = f"""
SELECT {COLUMNS}, count(*) AS copies FROM datapoints GROUP BY ALL
"""

LATE_OBSERVATIONS_SQL = f"""
SELECT table_name, {utc_day('ts')} AS day, count(*) AS rows,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(ts)) / 1000000.0 > 3600) AS late_rows,
       max((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS max_delay,
       count(*) FILTER (WHERE {utc_day('received_at')} > {utc_day('ts')}) AS rows_after_day
FROM datapoints GROUP BY table_name, {utc_day('ts')}
"""

RAW_VS_ROLLUP_RECONCILIATION_SQL = f"""
WITH obs AS (SELECT DISTINCT * FROM datapoints WHERE metric_name IN {CONSUMED} AND value IS NOT NULL),
minutes AS (
    SELECT metric_name, {NAME} AS name, {minute('ts')} AS "timestamp", sum(value) AS unit
    FROM obs GROUP BY metric_name, {NAME}, {minute('ts')}
),
raw_side AS (
    SELECT name, metric_name, {hour('"timestamp"')} AS "timestamp", sum(unit) AS raw_unit
    FROM minutes GROUP BY name, metric_name, {hour('"timestamp"')}
),
stored AS (
    SELECT name, metric_name, {hour('"timestamp"')} AS "timestamp", sum(unit) AS stored_unit
    FROM (SELECT DISTINCT * FROM metrics WHERE metric_name IN {CONSUMED} AND unit IS NOT NULL)
    GROUP BY name, metric_name, {hour('"timestamp"')}
)
SELECT coalesce(r.name, s.name) AS name, coalesce(r.metric_name, s.metric_name) AS metric_name,
       coalesce(r."timestamp", s."timestamp") AS "timestamp", raw_unit, stored_unit,
       coalesce(raw_unit, 0) - coalesce(stored_unit, 0) AS difference
FROM raw_side r FULL OUTER JOIN stored s
  ON r.name = s.name AND r.metric_name = s.metric_name AND r."timestamp" = s."timestamp"
"""

# Exact counts; the approximate query is checked against these within its error bound.
EXACT_DISTINCT_SERIES_PER_DAY_SQL = f"""
SELECT metric_name, {utc_day('ts')} AS day, count(DISTINCT (table_name, index_name)) AS series, count(*) AS rows
FROM datapoints GROUP BY metric_name, {utc_day('ts')}
"""

EXACT_TABLE_WEIGHTS_SQL = f"""
SELECT table_name, sum(value) AS weight FROM datapoints
WHERE metric_name IN {CONSUMED} AND value IS NOT NULL GROUP BY table_name
"""

DISTINCT_DATAPOINTS_SQL = f"""
SELECT DISTINCT {COLUMNS} FROM datapoints
"""
