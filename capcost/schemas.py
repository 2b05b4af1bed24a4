"""Declared schemas of the tables the job reads and writes.

Tables are read with these schemas rather than inferred ones, and columns are
always addressed by name.
"""

from pyspark.sql import types as T

METRICS = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("statistic", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("unit", T.DoubleType()),
    ]
)
METRICS_COLUMNS = [f.name for f in METRICS.fields]

DATAPOINTS = T.StructType(
    [
        T.StructField("metric_name", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("index_name", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
DATAPOINTS_COLUMNS = [f.name for f in DATAPOINTS.fields]

RUN_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("source_table", T.StringType()),
        T.StructField("actiontype", T.StringType()),
        T.StructField("endtime", T.StringType()),
        T.StructField("interval", T.LongType()),
        T.StructField("dest_table", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

# Stored estimate table: the consumed metrics rows plus units per second and
# the replayed capacity estimate.
ESTIMATE = T.StructType(
    METRICS.fields
    + [
        T.StructField("unitps", T.LongType()),
        T.StructField("estunit", T.DoubleType()),
    ]
)
ESTIMATE_COLUMNS = [f.name for f in ESTIMATE.fields]

COST_COMPARISON = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("metric_name", T.StringType()),
        T.StructField("ondemandcost", T.DoubleType()),
        T.StructField("provisionedcost", T.DoubleType()),
        T.StructField("Provisionedmetric_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("ondemandunit", T.DoubleType()),
        T.StructField("provisionedunit", T.DoubleType()),
        T.StructField("basetable", T.StringType()),
        T.StructField("ondemandactualcost", T.DoubleType()),
        T.StructField("provisionedactualcost", T.DoubleType()),
    ]
)

MODE_RECOMMENDATION = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("basetable", T.StringType()),
        T.StructField("provisionedcost", T.DoubleType()),
        T.StructField("ondemandcost", T.DoubleType()),
        T.StructField("currentmode", T.StringType()),
        T.StructField("purposedmode", T.StringType()),
        T.StructField("diff", T.DoubleType()),
        T.StructField("estcost", T.DoubleType()),
        T.StructField("currentcost", T.DoubleType()),
    ]
)

RESERVED_COST = T.StructType(
    [T.StructField("metric_name", T.StringType())]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "estmax", "estmin", "estavg", "max", "min", "avg",
            "estreservedcost", "estnormalcost", "reservedcost", "normalcost",
            "totalestreservedcost", "totalestnormalcost", "totalreservedcost", "totalnormalcost",
        )
    ]
)

ACCOUNT_CAPACITY_PLAN = T.StructType(
    [
        T.StructField("basetable", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("ondemandcost", T.DoubleType()),
        T.StructField("provisionedcost", T.DoubleType()),
        T.StructField("reservedread", T.LongType()),
        T.StructField("reservedwrite", T.LongType()),
        T.StructField("accountcost", T.DoubleType()),
        T.StructField("separatecost", T.DoubleType()),
    ]
)

# Metrics rows after the checks: each row with whether it passed and why not.
CHECKED_METRICS = T.StructType(
    METRICS.fields + [T.StructField("ok", T.BooleanType()), T.StructField("reason", T.StringType())]
)

RUN_LOG = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)

TABLES = {
    "metrics": METRICS,
    "metrics_batch": METRICS,
    "datapoints": DATAPOINTS,
    "run_requests": RUN_REQUESTS,
}
