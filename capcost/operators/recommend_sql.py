"""DuckDB statements of the recommendation queries, used as independent checks."""

from capcost.functions.duckdb_sql import utc_day
from capcost.operators.cost_sql import cost_ctes


def mode_ctes(source: str = "metrics", targets: str = "(SELECT 70 AS target)", by_day: bool = False) -> str:
    day = f", {utc_day('\"timestamp\"')}" if by_day else ""
    day_col = f", {utc_day('\"timestamp\"')} AS day" if by_day else ""
    day_ref = ", day" if by_day else ""
    return f"""{cost_ctes(source, targets)},
mode_sums AS (
    SELECT target, name, basetable, mode AS currentmode{day_col},
           sum(provisionedcost) AS provisionedcost, sum(ondemandcost) AS ondemandcost
    FROM cost_comparison GROUP BY target, name, mode, basetable{day}
),
mode_prop AS (
    SELECT *, CASE WHEN ondemandcost < provisionedcost THEN 'Ondemand'
                   WHEN ondemandcost > provisionedcost THEN 'Provisioned' END AS purposedmode
    FROM mode_sums
),
mode_recommendation AS (
    SELECT target, name, basetable{day_ref}, provisionedcost, ondemandcost, currentmode, purposedmode,
           CASE WHEN purposedmode <> currentmode AND purposedmode = 'Provisioned'
                    THEN 100 * (provisionedcost - ondemandcost) / ondemandcost
                WHEN purposedmode <> currentmode AND purposedmode = 'Ondemand'
                    THEN 100 * (ondemandcost - provisionedcost) / provisionedcost END AS diff,
           CASE WHEN purposedmode = 'Provisioned' THEN provisionedcost
                WHEN purposedmode = 'Ondemand' THEN ondemandcost ELSE 0 END AS estcost,
           CASE WHEN currentmode = 'Provisioned' THEN provisionedcost
                WHEN currentmode = 'Ondemand' THEN ondemandcost ELSE 0 END AS currentcost
    FROM mode_prop
)"""


MODE_CTES = mode_ctes()
MODE_COLUMNS = "name, basetable, provisionedcost, ondemandcost, currentmode, purposedmode, diff, estcost, currentcost"

MODE_RECOMMENDATION_SQL = f"""
WITH RECURSIVE {MODE_CTES}
SELECT {MODE_COLUMNS} FROM mode_recommendation
"""

MODE_RECOMMENDATION_BY_DAY_SQL = f"""
WITH RECURSIVE {mode_ctes(by_day=True)}
SELECT name, basetable, day, provisionedcost, ondemandcost, currentmode, purposedmode, diff, estcost, currentcost
FROM mode_recommendation
"""

COST_BY_UTILISATION_TARGET_SQL = f"""
WITH RECURSIVE {mode_ctes(targets="(SELECT CAST(unnest([50, 60, 70, 80, 90]) AS INTEGER) AS target)")}
SELECT target, name, currentmode, purposedmode, provisionedcost, ondemandcost, estcost FROM mode_recommendation
"""

MODE_RECOMMENDATION_BY_TARGET_AND_DAY_SQL = f"""
WITH RECURSIVE {mode_ctes(targets="(SELECT CAST(unnest([50, 60, 70, 80, 90]) AS INTEGER) AS target)", by_day=True)}
SELECT target, day, name, basetable, currentmode, purposedmode, provisionedcost, ondemandcost, diff, estcost, currentcost
FROM mode_recommendation
"""

MODE_BY_BASETABLE_SQL = f"""
WITH RECURSIVE {MODE_CTES},
sums AS (
    SELECT basetable, sum(provisionedcost) AS provisionedcost, sum(ondemandcost) AS ondemandcost,
           sum(currentcost) AS currentcost, sum(estcost) AS estcost, count(DISTINCT name) AS series
    FROM mode_recommendation GROUP BY basetable
),
prop AS (
    SELECT *, CASE WHEN ondemandcost < provisionedcost THEN 'Ondemand'
                   WHEN ondemandcost > provisionedcost THEN 'Provisioned' END AS purposedmode
    FROM sums
)
SELECT basetable, provisionedcost, ondemandcost, currentcost, estcost, series, purposedmode,
       currentcost - CASE WHEN purposedmode = 'Ondemand' THEN ondemandcost
                          WHEN purposedmode = 'Provisioned' THEN provisionedcost ELSE currentcost END AS saving
FROM prop
"""

SAVINGS_SUMMARY_SQL = f"""
WITH RECURSIVE {MODE_CTES}
SELECT currentmode, purposedmode, count(*) AS rows, sum(currentcost) AS currentcost, sum(estcost) AS estcost,
       sum(CASE WHEN purposedmode IS NOT NULL THEN currentcost - estcost ELSE 0 END) AS saving
FROM mode_recommendation GROUP BY currentmode, purposedmode
"""

TOP_SAVINGS_TABLES_SQL = f"""
WITH RECURSIVE {MODE_CTES},
movers AS (
    SELECT *, currentcost - estcost AS saving FROM mode_recommendation
    WHERE purposedmode IS NOT NULL AND currentmode IS NOT NULL AND purposedmode <> currentmode
),
ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY saving DESC, CAST(name AS BLOB), currentmode) AS INTEGER) AS rank, *
    FROM movers
)
SELECT rank, name, basetable, currentmode, purposedmode, currentcost, estcost, saving, diff
FROM ranked WHERE rank <= 20
"""

MODE_SWITCHES_SQL = f"""
WITH RECURSIVE {MODE_CTES},
hourly AS (
    SELECT name, metric_name, "timestamp",
           CASE WHEN bool_or(mode = 'Provisioned') THEN 'Provisioned' ELSE max(mode) END AS mode
    FROM cost_comparison GROUP BY name, metric_name, "timestamp"
),
lagged AS (
    SELECT *, lag("timestamp") OVER w AS previous, lag(mode) OVER w AS from_mode
    FROM hourly WINDOW w AS (PARTITION BY name, metric_name ORDER BY "timestamp")
)
SELECT name, metric_name, "timestamp", previous, from_mode, mode AS to_mode
FROM lagged WHERE previous IS NOT NULL AND mode IS DISTINCT FROM from_mode
"""

INDEX_COST_SHARE_SQL = f"""
WITH RECURSIVE {MODE_CTES},
sums AS (
    SELECT basetable,
           sum(CASE WHEN strpos(name, ':') = 0 THEN currentcost ELSE 0 END) AS table_cost,
           sum(CASE WHEN strpos(name, ':') > 0 THEN currentcost ELSE 0 END) AS index_cost,
           count(DISTINCT CASE WHEN strpos(name, ':') > 0 THEN name END) AS indexes
    FROM mode_recommendation GROUP BY basetable
)
SELECT basetable, table_cost, index_cost, indexes,
       CASE WHEN table_cost + index_cost <> 0 THEN index_cost / (table_cost + index_cost) END AS index_share
FROM sums
"""

RECOMMENDATION_BACKTEST_SQL = f"""
WITH RECURSIVE {MODE_CTES},
hours AS (
    SELECT basetable, CAST(date_trunc('week', {utc_day('"timestamp"')}) AS DATE) AS week,
           coalesce(ondemandcost, 0) AS od, coalesce(provisionedcost, 0) AS pc,
           CASE mode WHEN 'Ondemand' THEN coalesce(ondemandcost, 0) WHEN 'Provisioned' THEN coalesce(provisionedcost, 0) ELSE 0 END AS paid
    FROM cost_comparison
),
weeks AS (SELECT basetable, week, sum(od) AS od, sum(pc) AS pc, sum(paid) AS paid FROM hours GROUP BY ALL),
chosen AS (
    SELECT w.*, (SELECT CASE WHEN sum(b.pc) < sum(b.od) THEN 'Provisioned' WHEN count(*) > 0 THEN 'Ondemand' END
                 FROM weeks b WHERE b.basetable = w.basetable AND b.week < w.week) AS mode
    FROM weeks w
)
SELECT basetable, week, mode, CASE mode WHEN 'Provisioned' THEN pc ELSE od END AS followedcost,
       od AS ondemandcost, pc AS provisionedcost, paid AS paidcost
FROM chosen WHERE mode IS NOT NULL
"""

COST_CHANGE_DRIVERS_SQL = f"""
WITH RECURSIVE {MODE_CTES},
ranked AS (
    SELECT *, epoch_us("timestamp") // 3600000000 AS hour, row_number() OVER (
        PARTITION BY name, metric_name, "timestamp" ORDER BY provisionedcost DESC NULLS LAST, mode DESC NULLS LAST) AS place
    FROM cost_comparison
),
hours AS (
    SELECT basetable, name, metric_name, hour, mode, coalesce(ondemandcost, 0) AS od, coalesce(provisionedcost, 0) AS pc,
           CASE mode WHEN 'Ondemand' THEN coalesce(ondemandcost, 0) WHEN 'Provisioned' THEN coalesce(provisionedcost, 0) ELSE 0 END AS cost,
           (SELECT max(hour) FROM ranked) - hour AS age
    FROM ranked WHERE place = 1
),
paired AS (
    SELECT coalesce(a.basetable, b.basetable) AS basetable, a.cost AS now, b.cost AS before,
           CASE b.mode WHEN 'Ondemand' THEN a.od WHEN 'Provisioned' THEN a.pc ELSE 0 END AS kept
    FROM (SELECT * FROM hours WHERE age < 168) a
    FULL JOIN (SELECT * FROM hours WHERE age BETWEEN 168 AND 335) b
      ON a.name = b.name AND a.metric_name = b.metric_name AND a.hour = b.hour + 168
)
SELECT basetable, sum(coalesce(before, 0)) AS earliercost, sum(coalesce(now, 0)) AS latestcost,
       sum(CASE WHEN now IS NOT NULL AND before IS NOT NULL THEN kept - before ELSE 0 END) AS usagechange,
       sum(CASE WHEN now IS NOT NULL AND before IS NOT NULL THEN now - kept ELSE 0 END) AS modechange,
       sum(CASE WHEN before IS NULL THEN now ELSE 0 END) AS addedcost,
       sum(CASE WHEN now IS NULL THEN before ELSE 0 END) AS endedcost
FROM paired GROUP BY basetable
"""
