"""DuckDB statements of the cost queries, used as independent checks.

They follow the priced-hour definitions directly: each direction's provisioned
hours are the hourly estimate joined to the raw actual rows, with identical
rows removed afterwards.
"""

from capcost.functions.duckdb_sql import hour, utc_day
from capcost.operators.estimate_sql import estimate_ctes

PROVISIONED = "('ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits')"
CONSUMED = "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits')"
PROV_RATE = "(CASE WHEN {m} = 'ProvisionedReadCapacityUnits' THEN 1.3E-4 WHEN {m} = 'ProvisionedWriteCapacityUnits' THEN 6.5E-4 END)"
OD_RATE = "(CASE WHEN {m} = 'ConsumedReadCapacityUnits' THEN CAST(0.25 AS DOUBLE) WHEN {m} = 'ConsumedWriteCapacityUnits' THEN CAST(1.25 AS DOUBLE) END)"
TO_PROVISIONED = (
    "(CASE WHEN {m} = 'ConsumedReadCapacityUnits' THEN 'ProvisionedReadCapacityUnits' "
    "WHEN {m} = 'ConsumedWriteCapacityUnits' THEN 'ProvisionedWriteCapacityUnits' ELSE {m} END)"
)


def cost_ctes(source: str = "metrics", targets: str = "(SELECT 70 AS target)") -> str:
    """CTEs up to `cost_comparison` (with a `target` column) over table `source`."""
    return f"""{estimate_ctes(source, targets)},
hourly_est AS (
    SELECT target, name, {hour('"timestamp"')} AS "timestamp", {TO_PROVISIONED.format(m='metric_name')} AS metric_name,
           CASE WHEN avg(estunit) < 5 THEN 5 ELSE avg(estunit) END AS estunit
    FROM estimate GROUP BY target, name, {hour('"timestamp"')}, metric_name
),
actual_rows AS (
    SELECT name, "timestamp", metric_name, unit FROM {source} WHERE metric_name IN {PROVISIONED}
),
aoe AS (
    SELECT DISTINCT e.target, e.name, e."timestamp", e.metric_name, a.unit,
           coalesce(a.unit, e.estunit) AS estunit,
           a.unit * {PROV_RATE.format(m='e.metric_name')} AS cost,
           coalesce(a.unit, e.estunit) * {PROV_RATE.format(m='e.metric_name')} AS estcost,
           CASE WHEN a.unit * {PROV_RATE.format(m='e.metric_name')} IS NULL THEN 'Ondemand' ELSE 'Provisioned' END AS mode
    FROM hourly_est e
    LEFT JOIN actual_rows a ON a.name = e.name AND a.metric_name = e.metric_name AND a."timestamp" = e."timestamp"
),
consumed_hourly AS (
    SELECT name, {hour('"timestamp"')} AS "timestamp", metric_name, sum(unit) AS unit,
           sum(unit) / 1000000 * {OD_RATE.format(m='metric_name')} AS cost
    FROM {source} WHERE metric_name IN {CONSUMED}
    GROUP BY name, {hour('"timestamp"')}, metric_name
),
cost_comparison AS (
    SELECT DISTINCT t.target, c.name, c."timestamp", c.metric_name, c.cost AS ondemandcost, p.estcost AS provisionedcost,
           p.metric_name AS "Provisionedmetric_name", p.mode, c.unit AS ondemandunit, p.estunit AS provisionedunit,
           split_part(c.name, ':', 1) AS basetable,
           CASE WHEN p.mode = 'Ondemand' THEN c.cost END AS ondemandactualcost,
           CASE WHEN p.mode = 'Provisioned' THEN p.estcost END AS provisionedactualcost
    FROM consumed_hourly c
    CROSS JOIN est_targets t
    LEFT JOIN aoe p ON p.target = t.target AND p.name = c.name AND p."timestamp" = c."timestamp"
         AND p.metric_name = {TO_PROVISIONED.format(m='c.metric_name')}
)"""


COST_CTES = cost_ctes()
COLUMNS = (
    'name, "timestamp", metric_name, ondemandcost, provisionedcost, "Provisionedmetric_name", mode, '
    "ondemandunit, provisionedunit, basetable, ondemandactualcost, provisionedactualcost"
)

HOURLY_ONDEMAND_COST_SQL = f"""
SELECT name, {hour('"timestamp"')} AS "timestamp", metric_name, sum(unit) AS unit,
       sum(unit) / 1000000 * {OD_RATE.format(m='metric_name')} AS cost
FROM metrics WHERE metric_name IN {CONSUMED}
GROUP BY name, {hour('"timestamp"')}, metric_name
"""

HOURLY_ESTIMATE_SQL = f"""
WITH RECURSIVE {COST_CTES}
SELECT name, "timestamp", metric_name, estunit FROM hourly_est
"""

ACTUAL_OR_ESTIMATED_SQL = f"""
WITH RECURSIVE {COST_CTES}
SELECT name, "timestamp", metric_name, unit, estunit, cost, estcost, mode FROM aoe
"""

COST_COMPARISON_SQL = f"""
WITH RECURSIVE {COST_CTES}
SELECT {COLUMNS} FROM cost_comparison
"""

SCHEDULED_CAPACITY_COST_SQL = f"""
WITH RECURSIVE {COST_CTES},
used AS (
    SELECT name, metric_name, {hour('"timestamp"')} AS h, unit, {utc_day('"timestamp"')} AS day
    FROM metrics WHERE metric_name IN {CONSUMED} AND unit IS NOT NULL
),
slots AS (
    SELECT name, metric_name, isodow(h) AS dow, extract(hour FROM h) AS hod,
           greatest(5, sum(unit) / count(DISTINCT day) / 3600 / 70 * 100) AS scheduled
    FROM used GROUP BY ALL
),
hours AS (
    SELECT u.name, u.metric_name, u.h, sum(u.unit) AS units, any_value(s.scheduled) AS scheduled, any_value(e.estunit) AS estunit,
           sum(greatest(u.unit - 60 * s.scheduled, 0)) AS s_short, sum(greatest(u.unit - 60 * e.estunit, 0)) AS a_short
    FROM used u
    JOIN slots s ON s.name = u.name AND s.metric_name = u.metric_name AND s.dow = isodow(u.h) AND s.hod = extract(hour FROM u.h)
    JOIN hourly_est e ON e.name = u.name AND e."timestamp" = u.h AND e.metric_name = {TO_PROVISIONED.format(m='u.metric_name')}
    GROUP BY u.name, u.metric_name, u.h
)
SELECT name, metric_name, count(*) AS hours,
       sum(scheduled * {PROV_RATE.format(m=TO_PROVISIONED.format(m='metric_name'))}) AS scheduledcost,
       sum(estunit * {PROV_RATE.format(m=TO_PROVISIONED.format(m='metric_name'))}) AS autoscalingcost,
       sum(units / 1000000 * {OD_RATE.format(m='metric_name')}) AS ondemandcost,
       sum(s_short) AS scheduledshort, sum(a_short) AS autoscalingshort
FROM hours GROUP BY name, metric_name
"""

COST_BY_DIRECTION_SQL = f"""
WITH RECURSIVE {COST_CTES}
SELECT metric_name, mode, sum(ondemandcost) AS ondemandcost, sum(provisionedcost) AS provisionedcost,
       sum(ondemandunit) AS ondemandunit, sum(provisionedunit) AS provisionedunit, count(*) AS hours
FROM cost_comparison GROUP BY metric_name, mode
"""

DAILY_COST_BY_TABLE_SQL = f"""
WITH RECURSIVE {COST_CTES}
SELECT name, basetable, metric_name, {utc_day('"timestamp"')} AS day,
       sum(ondemandcost) AS ondemandcost, sum(provisionedcost) AS provisionedcost,
       count(*) AS hours, count(*) FILTER (WHERE mode = 'Provisioned') AS provisioned_hours
FROM cost_comparison GROUP BY name, basetable, metric_name, {utc_day('"timestamp"')}
"""

HOURLY_ACCOUNT_COST_SQL = f"""
WITH RECURSIVE {COST_CTES}
SELECT "timestamp",
       sum(coalesce(ondemandactualcost, provisionedactualcost, 0)) AS actualcost,
       sum(ondemandcost) AS ondemandcost, sum(provisionedcost) AS provisionedcost,
       count(DISTINCT (name, metric_name)) AS series
FROM cost_comparison GROUP BY "timestamp"
"""
