"""DuckDB statements of the metrics checks and descriptions, used as independent checks."""

from capcost.functions.duckdb_sql import hour

CAPACITY = (
    "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits', "
    "'ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits')"
)
CONSUMED = "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits')"
PROVISIONED = "('ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits')"
DIRECTION = "CASE WHEN metric_name LIKE '%Read%' THEN 'Read' ELSE 'Write' END"

METRICS_DISTINCT_SQL = """
SELECT DISTINCT metric_name, statistic, "timestamp", name, unit FROM metrics
"""

METRICS_VALIDATION_SQL = f"""
WITH keyed AS (
    SELECT *, count(DISTINCT unit) OVER (PARTITION BY metric_name, name, "timestamp") AS units FROM metrics
),
checked AS (
    SELECT metric_name, statistic, "timestamp", name, unit,
           CASE WHEN metric_name NOT IN {CAPACITY} THEN 'metric'
                WHEN statistic IS DISTINCT FROM (CASE WHEN metric_name IN {CONSUMED} THEN 'Sum' ELSE 'Average' END) THEN 'statistic'
                WHEN unit IS NULL THEN 'unit_null'
                WHEN unit < 0 THEN 'unit_negative'
                WHEN units > 1 THEN 'conflict' END AS reason
    FROM keyed
)
SELECT metric_name, statistic, "timestamp", name, unit, reason IS NULL AS ok, reason FROM checked
"""

OFF_HOUR_PROVISIONED_ROWS_SQL = f"""
SELECT metric_name, name, "timestamp", unit, {hour('"timestamp"')} AS hour,
       (epoch_us("timestamp") - epoch_us({hour('"timestamp"')})) / 1000000.0 AS offset_seconds
FROM metrics
WHERE metric_name IN {PROVISIONED} AND epoch_us("timestamp") % 3600000000 <> 0
"""

PROVISIONED_ONLY_SERIES_SQL = f"""
SELECT name, {DIRECTION} AS direction, count(*) AS provisioned_rows, min("timestamp") AS first, max("timestamp") AS last
FROM metrics p
WHERE metric_name IN {PROVISIONED}
  AND NOT EXISTS (
      SELECT 1 FROM metrics c
      WHERE c.name = p.name AND c.metric_name IN {CONSUMED}
        AND (CASE WHEN c.metric_name LIKE '%Read%' THEN 'Read' ELSE 'Write' END) = {DIRECTION.replace('metric_name', 'p.metric_name')}
  )
GROUP BY name, {DIRECTION}
"""

SERIES_DIMENSIONS_SQL = """
SELECT name, metric_name, split_part(name, ':', 1) AS basetable,
       CASE WHEN strpos(name, ':') > 0 THEN substr(name, strpos(name, ':') + 1) END AS index_name,
       count(*) AS rows, min("timestamp") AS first, max("timestamp") AS last
FROM metrics GROUP BY name, metric_name
"""

SERIES_COVERAGE_SQL = f"""
WITH minutes AS (
    SELECT name, metric_name, "timestamp", count(*) AS n FROM metrics
    WHERE metric_name IN {CONSUMED} GROUP BY name, metric_name, "timestamp"
),
steps AS (
    SELECT *, (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER (PARTITION BY name, metric_name ORDER BY "timestamp"))) / 1000000.0 AS step
    FROM minutes
)
SELECT name, metric_name, sum(n) AS rows, count(*) AS distinct_minutes, min("timestamp") AS first, max("timestamp") AS last,
       count(*) FILTER (WHERE step > 60) AS gaps,
       coalesce(max(step / 60.0) FILTER (WHERE step > 60), 0.0) AS longest_gap_minutes
FROM steps GROUP BY name, metric_name
"""

NAME_CASE_COLLISIONS_SQL = """
WITH bases AS (SELECT split_part(name, ':', 1) AS basetable, count(*) AS rows FROM metrics GROUP BY 1)
SELECT lower(basetable) AS folded, count(*) AS spellings, sum(rows) AS rows
FROM bases GROUP BY lower(basetable) HAVING count(*) >= 2
"""
