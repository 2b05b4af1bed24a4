"""DuckDB statements of the utilisation queries, used as independent checks."""

from capcost.functions.duckdb_sql import hour
from capcost.operators.cost_sql import COST_CTES

CONSUMED = "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits')"
PROVISIONED = "('ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits')"
DIRECTION = "CASE WHEN metric_name LIKE '%Read%' THEN 'Read' ELSE 'Write' END"

PROVISIONED_HOURLY_CTE = f"""
prov AS (
    SELECT name, {DIRECTION} AS direction, "timestamp", avg(unit) AS provisioned
    FROM metrics WHERE metric_name IN {PROVISIONED} AND epoch_us("timestamp") % 3600000000 = 0
    GROUP BY name, {DIRECTION}, "timestamp"
)"""

UTILISATION_CTES = f"""{PROVISIONED_HOURLY_CTE},
cons AS (
    SELECT name, {DIRECTION} AS direction, {hour('"timestamp"')} AS "timestamp", sum(unit) AS consumed
    FROM metrics WHERE metric_name IN {CONSUMED}
    GROUP BY name, {DIRECTION}, {hour('"timestamp"')}
),
util AS (
    SELECT c.name, c.direction, c."timestamp", c.consumed, p.provisioned, c.consumed / 3600.0 AS used_per_second,
           CASE WHEN p.provisioned <> 0 THEN 100.0 * (c.consumed / 3600.0) / p.provisioned END AS utilisation
    FROM cons c JOIN prov p ON p.name = c.name AND p.direction = c.direction AND p."timestamp" = c."timestamp"
)"""

PROVISIONED_UTILISATION_HOURLY_SQL = f"""
WITH {UTILISATION_CTES}
SELECT * FROM util
"""


def over_provisioned_hours_sql(threshold: float = 20.0) -> str:
    return f"""
WITH {UTILISATION_CTES}
SELECT name, direction, count(*) AS hours, count(*) FILTER (WHERE utilisation < {threshold}) AS low_hours,
       avg(utilisation) AS mean_utilisation,
       sum(CASE WHEN provisioned - used_per_second > 0 THEN provisioned - used_per_second ELSE 0 END) AS wasted_unit_hours
FROM util WHERE utilisation IS NOT NULL GROUP BY name, direction
"""


OVER_PROVISIONED_HOURS_SQL = over_provisioned_hours_sql()

THROTTLE_RISK_MINUTES_SQL = f"""
WITH {PROVISIONED_HOURLY_CTE}
SELECT m.name, p.direction, m."timestamp", m.unit / 60.0 AS per_second, p.provisioned,
       m.unit / 60.0 - p.provisioned AS excess
FROM metrics m JOIN prov p
  ON p.name = m.name AND p.direction = (CASE WHEN m.metric_name LIKE '%Read%' THEN 'Read' ELSE 'Write' END)
 AND p."timestamp" = {hour('m."timestamp"')}
WHERE m.metric_name IN {CONSUMED} AND m.unit IS NOT NULL AND p.provisioned IS NOT NULL
  AND m.unit / 60.0 > p.provisioned
"""

ESTIMATE_VS_ACTUAL_CAPACITY_SQL = f"""
WITH RECURSIVE {COST_CTES}, {PROVISIONED_HOURLY_CTE}
SELECT e.name, e.metric_name, e."timestamp", e.estunit AS estimate, p.provisioned AS actual,
       p.provisioned - e.estunit AS gap, p.provisioned / e.estunit AS ratio
FROM hourly_est e JOIN prov p
  ON p.name = e.name AND p.direction = (CASE WHEN e.metric_name LIKE '%Read%' THEN 'Read' ELSE 'Write' END)
 AND p."timestamp" = e."timestamp"
"""
