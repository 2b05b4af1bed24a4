"""DuckDB statements of the delivery queries, used as independent checks."""

from capcost.operators.estimate_sql import estimate_ctes

COLUMNS = 'metric_name, statistic, "timestamp", name, unit'

INGEST_METRICS_APPEND_SQL = f"""
SELECT {COLUMNS} FROM metrics UNION ALL SELECT {COLUMNS} FROM metrics_batch
"""

INGEST_METRICS_OVERWRITE_SQL = f"""
SELECT {COLUMNS} FROM metrics_batch
"""

METRICS_BATCH_UPSERT_SQL = """
WITH m AS (SELECT metric_name, name, "timestamp", max(unit) AS unit FROM metrics GROUP BY ALL),
     b AS (SELECT metric_name, name, "timestamp", max(unit) AS unit FROM metrics_batch GROUP BY ALL),
     k AS (SELECT metric_name, name, "timestamp" FROM m UNION SELECT metric_name, name, "timestamp" FROM b)
SELECT k.metric_name,
       CASE WHEN k.metric_name IN ('ConsumedReadCapacityUnits', 'ConsumedWriteCapacityUnits') THEN 'Sum'
            WHEN k.metric_name IN ('ProvisionedReadCapacityUnits', 'ProvisionedWriteCapacityUnits') THEN 'Average' END AS statistic,
       k."timestamp", k.name, coalesce(b.unit, m.unit) AS unit
FROM k
LEFT JOIN m ON m.metric_name = k.metric_name AND m.name = k.name AND m."timestamp" = k."timestamp"
LEFT JOIN b ON b.metric_name = k.metric_name AND b.name = k.name AND b."timestamp" = k."timestamp"
"""

ESTIMATE_AFTER_BATCH_SQL = f"""
WITH RECURSIVE appended AS (
    SELECT {COLUMNS} FROM metrics UNION ALL SELECT {COLUMNS} FROM metrics_batch
),
{estimate_ctes("appended")}
SELECT metric_name, statistic, "timestamp", name, unit, unitps, estunit FROM estimate
"""
