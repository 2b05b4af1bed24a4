"""DuckDB statements of the replay queries, used as independent checks.

The recursion is written as a recursive common table expression that walks
each series one position at a time, the literal form of the rule.
"""

CONSUMED = "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits')"


def estimate_ctes(source: str = "metrics", targets: str = "(SELECT 70 AS target)") -> str:
    """CTEs `est_pos` (rows with position and trailing rates) and `estimate`
    (rows with their replayed estimate), one replay per target of `targets`."""
    s = "CAST({x} AS DOUBLE) / t.target * 100"
    lo, hi, cap = s.format(x="p.prev2_min"), s.format(x="p.prev2_max"), s.format(x="p.prev15_max")
    return f"""
est_src AS (
    SELECT metric_name, statistic, "timestamp", name, unit,
           CAST(round_even(CAST(trunc(unit) AS BIGINT) / 60.0, 0) AS BIGINT) AS unitps
    FROM {source}
    WHERE metric_name IN {CONSUMED} AND unit IS NOT NULL
),
est_pos AS (
    SELECT *,
           row_number() OVER w - 1 AS i,
           min(unitps) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS prev2_min,
           max(unitps) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS prev2_max,
           max(unitps) OVER (w ROWS BETWEEN 15 PRECEDING AND 1 PRECEDING) AS prev15_max
    FROM est_src
    WINDOW w AS (PARTITION BY name, metric_name ORDER BY "timestamp", unit, statistic)
),
est_targets AS {targets},
est_rec(target, name, metric_name, i, estunit, prev_estunit, last_dec, branch) AS (
    SELECT t.target, p.name, p.metric_name, p.i, CAST(p.unitps AS DOUBLE) / t.target * 100,
           CAST(NULL AS DOUBLE), CAST(-1000000 AS BIGINT), 'first'
    FROM est_pos p, est_targets t WHERE p.i = 0
    UNION ALL
    SELECT s.target, s.name, s.metric_name, s.i, s.e, s.pe,
           CASE WHEN s.e < s.pe THEN s.i ELSE s.ld END, s.branch
    FROM (
        SELECT r.target, p.name, p.metric_name, p.i, r.estunit AS pe, r.last_dec AS ld,
               CASE
                   WHEN p.i <= 2 THEN 5.0
                   WHEN p.i >= 60 AND r.last_dec < p.i - 59
                        AND {cap} < (CASE WHEN {lo} >= r.estunit THEN {hi} ELSE r.estunit END) THEN {cap}
                   WHEN {lo} >= r.estunit THEN {hi}
                   ELSE r.estunit
               END AS e,
               CASE
                   WHEN p.i <= 2 THEN 'warmup'
                   WHEN p.i >= 60 AND r.last_dec < p.i - 59
                        AND {cap} < (CASE WHEN {lo} >= r.estunit THEN {hi} ELSE r.estunit END) THEN 'scale_in'
                   WHEN {lo} >= r.estunit THEN 'scale_out'
                   ELSE 'carry'
               END AS branch
        FROM est_rec r
        JOIN est_pos p ON p.name = r.name AND p.metric_name = r.metric_name AND p.i = r.i + 1
        JOIN est_targets t ON t.target = r.target
    ) s
),
estimate AS (
    SELECT r.target, p.metric_name, p.statistic, p."timestamp", p.name, p.unit, p.unitps, r.estunit,
           p.i, r.prev_estunit, r.branch, p.prev2_min, p.prev2_max
    FROM est_pos p JOIN est_rec r ON p.name = r.name AND p.metric_name = r.metric_name AND p.i = r.i
)"""


ESTIMATE_CTES = estimate_ctes()

NORMALISED_UNITS_SQL = f"""
SELECT metric_name, statistic, "timestamp", name, unit,
       CAST(round_even(CAST(trunc(unit) AS BIGINT) / 60.0, 0) AS BIGINT) AS unitps
FROM metrics
WHERE metric_name IN {CONSUMED} AND unit IS NOT NULL
"""

TRAILING_STATS_SQL = f"""
WITH {ESTIMATE_CTES}
SELECT name, metric_name, "timestamp", unit, i, unitps, prev2_min, prev2_max, prev15_max FROM est_pos
"""

ESTIMATE_CAPACITY_SQL = f"""
WITH RECURSIVE {ESTIMATE_CTES}
SELECT metric_name, statistic, "timestamp", name, unit, unitps, estunit FROM estimate
"""

SCALE_IN_EVENTS_SQL = f"""
WITH RECURSIVE {ESTIMATE_CTES}
SELECT name, metric_name, "timestamp", i, estunit, prev_estunit, prev_estunit - estunit AS "drop"
FROM estimate WHERE estunit < prev_estunit
"""

ESTIMATOR_BRANCHES_SQL = f"""
WITH RECURSIVE {ESTIMATE_CTES}
SELECT name, metric_name, branch, count(*) AS rows FROM estimate GROUP BY name, metric_name, branch
"""

UTILISATION_TARGET_SEARCH_SQL = f"""
WITH RECURSIVE {estimate_ctes(targets="(SELECT CAST(range AS INTEGER) AS target FROM range(10, 101))")},
per_target AS (
    SELECT name, metric_name, target,
           count(*) FILTER (WHERE i >= 3 AND estunit < unitps) AS short
    FROM estimate GROUP BY name, metric_name, target
)
SELECT name, metric_name,
       max(target) FILTER (WHERE short = 0) AS best_target,
       max(short) FILTER (WHERE target = 70) AS uncovered_rows
FROM per_target GROUP BY name, metric_name
"""

SCALE_OUT_EVENTS_SQL = f"""
WITH RECURSIVE {ESTIMATE_CTES}
SELECT name, metric_name, "timestamp", i, prev2_min AS rate_min, prev2_max AS rate_max, prev_estunit, estunit,
       estunit - prev_estunit AS rise
FROM estimate WHERE branch = 'scale_out'
"""
