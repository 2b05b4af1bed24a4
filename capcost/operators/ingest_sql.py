"""DuckDB statements of the ingestion and request queries, used as independent checks.

Parameterised statements are built by functions; the constants hold the
statements for the jobs' default parameters.
"""

from capcost.functions.duckdb_sql import floor_seconds
from capcost.operators.recommend_sql import MODE_COLUMNS, mode_ctes

CAPACITY = (
    "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits', "
    "'ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits')"
)
CONSUMED = "('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits')"
PROVISIONED = "('ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits')"
NAME = "CASE WHEN index_name IS NULL THEN table_name ELSE table_name || ':' || index_name END"


def list_series_sql(metric: str, table: str = "all") -> str:
    where = "" if table == "all" else f" AND table_name = '{table}'"
    return f"""
SELECT DISTINCT table_name, index_name, {NAME} AS name, '{metric}' AS metric_name
FROM datapoints WHERE metric_name = '{metric}'{where}
"""


def rollup_sql(metrics: str, seconds: int, statistic: str, where: str = "") -> str:
    agg = "sum(value)" if statistic == "Sum" else "avg(value)"
    return f"""
WITH obs AS (SELECT DISTINCT * FROM datapoints WHERE metric_name IN {metrics} AND value IS NOT NULL{where})
SELECT metric_name, '{statistic}' AS statistic, {floor_seconds('ts', seconds)} AS "timestamp", {NAME} AS name, {agg} AS unit
FROM obs GROUP BY metric_name, {NAME}, {floor_seconds('ts', seconds)}
"""


def rollup_range_sql(metric: str, end: str, days: int, period: int, statistic: str) -> str:
    end_us = f"epoch_us(timezone('UTC', CAST('{end}' AS TIMESTAMP)))"
    where = f" AND epoch_us(ts) >= {end_us} - {days} * 86400000000 AND epoch_us(ts) < {end_us}"
    return rollup_sql(f"('{metric}')", period, statistic, where)


LIST_SERIES_SQL = list_series_sql("ConsumedReadCapacityUnits")
LIST_SERIES_FOR_TABLE_SQL = list_series_sql("ConsumedReadCapacityUnits", "orders-main")
ROLLUP_CONSUMED_MINUTE_SQL = rollup_sql(CONSUMED, 60, "Sum")
ROLLUP_PROVISIONED_HOUR_SQL = rollup_sql(PROVISIONED, 3600, "Average")
ROLLUP_RANGE_SQL = rollup_range_sql("ConsumedWriteCapacityUnits", "2026-03-31 00:00:00", 30, 300, "Sum")

VALIDATED_CTE = r"""
validated AS (
    SELECT request_id,
           CASE WHEN lower(trim(actiontype)) IN ('insert', 'overwrite') THEN lower(trim(actiontype)) END AS action,
           CASE WHEN lower(trim(source_table)) = 'all' THEN 'all' ELSE trim(source_table) END AS target,
           CASE WHEN regexp_full_match(endtime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN timezone('UTC', try_strptime(endtime, '%Y-%m-%d %H:%M:%S')) END AS "end",
           CASE WHEN "interval" BETWEEN 1 AND 366 THEN "interval" END AS days,
           dest_table AS destination, requested_at
    FROM run_requests
),
checked AS (
    SELECT *, CASE WHEN action IS NULL THEN 'action'
                   WHEN target IS NULL OR target = '' THEN 'target'
                   WHEN "end" IS NULL THEN 'end'
                   WHEN days IS NULL THEN 'days' END AS reason
    FROM validated
),
valid_ordered AS (
    SELECT *, row_number() OVER (ORDER BY requested_at, request_id) AS seq FROM checked WHERE reason IS NULL
)"""

RUN_REQUEST_VALIDATION_SQL = f"""
WITH {VALIDATED_CTE}
SELECT request_id, action, target, "end", days, destination, reason IS NULL AS valid, reason FROM checked
"""


def request_rows_cte(requests: str = "(SELECT * FROM valid_ordered WHERE seq = 1)") -> str:
    """CTE `ingested`: the rolled-up rows of each request in `requests`, with its request_id."""
    consumed = "metric_name IN " + CONSUMED
    period = f"CASE WHEN {consumed} THEN {floor_seconds('ts', 60)} ELSE {floor_seconds('ts', 3600)} END"
    return f"""
chosen AS {requests},
req_obs AS (
    SELECT DISTINCT r.request_id, d.*
    FROM datapoints d JOIN chosen r
      ON epoch_us(d.ts) >= epoch_us(r."end") - r.days * 86400000000 AND epoch_us(d.ts) < epoch_us(r."end")
     AND (r.target = 'all' OR d.table_name = r.target)
    WHERE d.metric_name IN {CAPACITY} AND d.value IS NOT NULL
),
ingested AS (
    SELECT request_id, metric_name, CASE WHEN {consumed} THEN 'Sum' ELSE 'Average' END AS statistic,
           {period} AS "timestamp", {NAME} AS name,
           CASE WHEN {consumed} THEN sum(value) ELSE avg(value) END AS unit
    FROM req_obs GROUP BY request_id, metric_name, {NAME}, {period}
)"""


INGEST_METRICS_SQL = f"""
WITH {VALIDATED_CTE}, {request_rows_cte()}
SELECT metric_name, statistic, "timestamp", name, unit FROM ingested
"""

CAPACITY_COST_ALL_REQUESTS_SQL = f"""
WITH {VALIDATED_CTE},
last_overwrite AS (
    SELECT destination, max(seq) AS s FROM valid_ordered WHERE action = 'overwrite' GROUP BY destination
),
{request_rows_cte('''(
    SELECT v.* FROM valid_ordered v LEFT JOIN last_overwrite l ON l.destination = v.destination
    WHERE v.seq >= coalesce(l.s, 0)
)''')}
SELECT c.destination, i.metric_name, i.statistic, i."timestamp", i.name, i.unit
FROM ingested i JOIN chosen c ON c.request_id = i.request_id
"""

CAPACITY_COST_RUN_SQL = f"""
WITH RECURSIVE {VALIDATED_CTE}, {request_rows_cte()},
dest AS (
    SELECT metric_name, statistic, "timestamp", name, unit FROM metrics
    WHERE (SELECT action FROM chosen) = 'insert'
    UNION ALL
    SELECT metric_name, statistic, "timestamp", name, unit FROM ingested
),
{mode_ctes("dest")}
SELECT {MODE_COLUMNS} FROM mode_recommendation
"""
