"""Ready-to-run jobs over a folder of input tables.

Every job takes a Spark session and the folder holding the parquet tables
(`metrics.parquet`, `metrics_batch.parquet`, `datapoints.parquet`,
`run_requests.parquet`) and returns a DataFrame. Jobs that store tables write
them under a new run folder of the session's table store (see
`capcost.session.store_root`), or in the `store` they are given: tables in one
store last from run to run, so inserts add up and a stopped collection goes on
where it was. Parameters a job needs beyond its tables have
the defaults listed below and can be passed as keyword arguments.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capcost import config as C
from capcost import schemas
from capcost import session as S
from capcost.operators import cost, estimate, ingest, quality, raw, recommend, requests, reserved
from capcost.operators import account_plan, profile, schedule, utilisation
from capcost.plans import daily_estimate, nightly, restatement
from capcost.plans import run as R
from capcost.sources import tables as T
from capcost.sources.store import TableStore
from capcost.streaming import queries as Q

# Defaults of the parameterised jobs.
LIST_METRIC = C.CONSUMED_READ
LIST_TABLE = "orders-main"
RANGE_METRIC = C.CONSUMED_WRITE
RANGE_END = "2026-03-31 00:00:00"
RANGE_DAYS = 30
RANGE_PERIOD = 300
RANGE_STATISTIC = C.SUM
SPAN_START = datetime(2026, 3, 1)
SPAN_END = datetime(2026, 3, 31)
TARGETS = (50, 60, 70, 80, 90)


def _metrics(spark, folder):
    return T.metrics(spark, folder)


def _costs(spark, folder, cfg=C.DEFAULT):
    return cost.cost_comparison(_metrics(spark, folder), cfg)


def _recommendations(spark, folder):
    return recommend.mode_recommendation(_costs(spark, folder))


# ---------------------------------------------------------------- series and rollups


def list_series(spark: SparkSession, folder: str, metric: str = LIST_METRIC) -> DataFrame:
    return ingest.list_series(T.datapoints(spark, folder), metric)


def list_series_for_table(spark: SparkSession, folder: str, metric: str = LIST_METRIC, table: str = LIST_TABLE) -> DataFrame:
    return ingest.list_series(T.datapoints(spark, folder), metric, table)


def rollup_consumed_minute(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rollup_consumed_minute(T.datapoints(spark, folder))


def rollup_provisioned_hour(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.rollup_provisioned_hour(T.datapoints(spark, folder))


def rollup_range(
    spark: SparkSession,
    folder: str,
    metric: str = RANGE_METRIC,
    end: str = RANGE_END,
    days: int = RANGE_DAYS,
    period: int = RANGE_PERIOD,
    statistic: str = RANGE_STATISTIC,
) -> DataFrame:
    return ingest.rollup_range(T.datapoints(spark, folder), metric, end, days, period, statistic)


# ---------------------------------------------------------------- requests and ingestion


def _checked_with_quarantine(spark: SparkSession, checked: DataFrame, table: str, passed: str) -> DataFrame:
    """Store the checked rows, the failing ones also as `<table>_quarantine`; return the stored rows."""
    store = TableStore.for_run(spark)
    store.overwrite_checked(table, f"{table}_quarantine", checked, passed)
    return store.read(table, checked.schema)


def run_request_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validated requests; the rejected ones are also stored as a quarantine table."""
    checked = requests.request_validation(T.run_requests(spark, folder))
    return _checked_with_quarantine(spark, checked, "run_requests_checked", "valid")


def _first_request(spark, folder):
    return R.first_valid_request(T.run_requests(spark, folder))


def _empty_metrics(spark):
    return spark.createDataFrame([], schemas.METRICS)


def ingest_metrics(spark: SparkSession, folder: str, request_id: int | None = None, store: TableStore | None = None) -> DataFrame:
    """Collect one valid request (default: the first submitted) into its destination table."""
    reqs = T.run_requests(spark, folder)
    request = R.first_valid_request(reqs if request_id is None else reqs.where(F.col("request_id") == request_id))
    if request is None:
        return _empty_metrics(spark)
    store = store or TableStore.for_run(spark)
    R.ingest_request(store, T.datapoints(spark, folder), request)
    return store.read(request.destination, schemas.METRICS)


def ingest_restart_after_stop(
    spark: SparkSession, folder: str, request_id: int | None = None, store: TableStore | None = None
) -> DataFrame:
    """Collect one request day by day with recorded progress (resumable)."""
    reqs = T.run_requests(spark, folder)
    request = R.first_valid_request(reqs if request_id is None else reqs.where(F.col("request_id") == request_id))
    if request is None:
        return _empty_metrics(spark)
    store = store or TableStore.for_run(spark)
    R.ingest_resumable(store, T.datapoints(spark, folder), request)
    return store.read(request.destination, schemas.METRICS)


def _new_tables(spark: SparkSession) -> str:
    """A new folder for tables partitioned by day."""
    return f"{S.store_root(spark).rstrip('/')}/daily-{uuid.uuid4().hex}"


def ingest_metrics_append(spark: SparkSession, folder: str) -> DataFrame:
    """The stored metrics table after appending the later delivery."""
    tables = _new_tables(spark)
    daily_estimate.append_metrics(tables, _metrics(spark, folder))
    daily_estimate.append_metrics(tables, T.metrics_batch(spark, folder))
    return daily_estimate.metrics_table(spark, tables)


def ingest_metrics_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """The stored metrics table after it is replaced by the later delivery."""
    tables = _new_tables(spark)
    daily_estimate.append_metrics(tables, _metrics(spark, folder))
    daily_estimate.replace_metrics(tables, T.metrics_batch(spark, folder))
    return daily_estimate.metrics_table(spark, tables)


def metrics_batch_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The stored metrics table after merging the later delivery by key; days without new rows keep their files."""
    tables = _new_tables(spark)
    daily_estimate.merge_metrics(tables, _metrics(spark, folder))
    daily_estimate.merge_metrics(tables, T.metrics_batch(spark, folder))
    return daily_estimate.metrics_table(spark, tables)


def capacity_cost_all_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid request run in order; the final rows of each destination."""
    store = TableStore.for_run(spark)
    reqs = T.run_requests(spark, folder)
    outcomes = R.run_all_requests(store, T.datapoints(spark, folder), reqs)
    destinations = sorted({r.destination for r in outcomes.select("destination").distinct().collect()})
    return R.stored_destinations(store, destinations)


def run_capacity_cost(
    spark: SparkSession, folder: str, request_id: int | None = None, store: TableStore | None = None
) -> R.RunResult | None:
    """The whole job for one request (default: the first valid one), starting a
    new destination from the metrics table. The result says where each table is
    stored and what it is called in the catalog; an invalid request has none."""
    reqs = T.run_requests(spark, folder)
    if request_id is None:
        first = R.first_valid_request(reqs)
        if first is None:
            return None
        request_id = first.request_id
    return R.capacity_cost_run(
        store or TableStore.for_run(spark), T.datapoints(spark, folder), reqs, request_id, T.table_path(folder, "metrics")
    )


def capacity_cost_run(spark: SparkSession, folder: str, request_id: int | None = None, store: TableStore | None = None) -> DataFrame:
    """The mode recommendation of `run_capacity_cost`; no rows for an invalid request."""
    result = run_capacity_cost(spark, folder, request_id, store)
    return result.recommendation if result else spark.createDataFrame([], schemas.MODE_RECOMMENDATION)


def nightly_cost_history(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The recommendations of every night, each from what had arrived by then."""
    return nightly.run_nights(store or TableStore.for_run(spark), T.datapoints(spark, folder))


# ---------------------------------------------------------------- metrics checks


def metrics_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return quality.metrics_distinct(_metrics(spark, folder))


def metrics_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Checked rows; failing rows are also stored as a quarantine table."""
    checked = quality.metrics_validation(_metrics(spark, folder))
    return _checked_with_quarantine(spark, checked, "metrics_checked", "ok")


def off_hour_provisioned_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.off_hour_provisioned_rows(_metrics(spark, folder))


def provisioned_only_series(spark: SparkSession, folder: str) -> DataFrame:
    return quality.provisioned_only_series(_metrics(spark, folder))


def series_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.series_dimensions(_metrics(spark, folder))


def series_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.series_coverage(_metrics(spark, folder))


def name_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.name_case_collisions(_metrics(spark, folder))


# ---------------------------------------------------------------- raw observations


def datapoints_validation(spark: SparkSession, folder: str, span_start: datetime = SPAN_START, span_end: datetime = SPAN_END) -> DataFrame:
    """Checked observations; rejected ones are also stored as a quarantine table."""
    checked = raw.datapoints_validation(T.datapoints(spark, folder), span_start, span_end)
    return _checked_with_quarantine(spark, checked, "datapoints_checked", "ok")


def datapoints_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return raw.datapoints_dedup(T.datapoints(spark, folder))


def late_observations(spark: SparkSession, folder: str) -> DataFrame:
    return raw.late_observations(T.datapoints(spark, folder))


def raw_vs_rollup_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return raw.raw_vs_rollup_reconciliation(T.datapoints(spark, folder), _metrics(spark, folder))


def approx_distinct_series_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return raw.approx_distinct_series_per_day(T.datapoints(spark, folder))


def approx_top_tables_by_consumption(spark: SparkSession, folder: str) -> DataFrame:
    return raw.approx_top_tables_by_consumption(T.datapoints(spark, folder))


# ---------------------------------------------------------------- estimate


def normalised_units(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.normalised_units(_metrics(spark, folder))


def trailing_stats(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.trailing_stats(_metrics(spark, folder)).select(
        "name", "metric_name", "timestamp", "unit", "i", "unitps", "prev2_min", "prev2_max", "prev15_max"
    )


def estimate_capacity(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed estimate, stored as the estimate table with its declared types."""
    est = estimate.estimate_capacity(_metrics(spark, folder))
    store = TableStore.for_run(spark)
    store.overwrite("metrics_estimate", est.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ESTIMATE.fields]))
    return store.read("metrics_estimate", schemas.ESTIMATE)


def estimate_after_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The stored estimate after the later delivery is appended; only what it changes is replayed again."""
    tables = _new_tables(spark)
    daily_estimate.deliver(tables, _metrics(spark, folder))
    daily_estimate.deliver(tables, T.metrics_batch(spark, folder))
    return daily_estimate.estimate_table(spark, tables)


def scale_in_events(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.scale_in_events(_metrics(spark, folder))


def scale_out_events(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.scale_out_events(_metrics(spark, folder))


def estimator_branches(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.estimator_branches(_metrics(spark, folder))


def utilisation_target_search(spark: SparkSession, folder: str) -> DataFrame:
    return estimate.utilisation_target_search(_metrics(spark, folder))


# ---------------------------------------------------------------- cost


def hourly_ondemand_cost(spark: SparkSession, folder: str) -> DataFrame:
    return cost.hourly_ondemand_cost(_metrics(spark, folder))


def hourly_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return cost.hourly_estimate(estimate.estimate_capacity(_metrics(spark, folder)))


def actual_or_estimated(spark: SparkSession, folder: str) -> DataFrame:
    m = _metrics(spark, folder)
    return cost.actual_or_estimated(estimate.estimate_capacity(m), m)


def cost_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return _costs(spark, folder)


def cost_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """The hours whose stored costs or mode the later delivery changed, before and after."""
    tables = _new_tables(spark)
    restatement.restate(tables, _metrics(spark, folder))
    return restatement.restate(tables, T.metrics_batch(spark, folder))


def cost_by_direction(spark: SparkSession, folder: str) -> DataFrame:
    return cost.cost_by_direction(_costs(spark, folder))


def daily_cost_by_table(spark: SparkSession, folder: str) -> DataFrame:
    return cost.daily_cost_by_table(_costs(spark, folder))


def hourly_account_cost(spark: SparkSession, folder: str) -> DataFrame:
    return cost.hourly_account_cost(_costs(spark, folder))


def cost_by_utilisation_target(spark: SparkSession, folder: str, targets=TARGETS) -> DataFrame:
    return R.cost_by_utilisation_target(_metrics(spark, folder), targets)


def mode_recommendation_by_target_and_day(spark: SparkSession, folder: str, targets=TARGETS) -> DataFrame:
    return R.mode_recommendation_by_target_and_day(_metrics(spark, folder), targets)


# ---------------------------------------------------------------- recommendations


def mode_recommendation(spark: SparkSession, folder: str) -> DataFrame:
    """The recommendation, published as the temporary view `mode_recommendation`."""
    rec = _recommendations(spark, folder)
    rec.createOrReplaceTempView("mode_recommendation")
    return rec


def mode_recommendation_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.mode_recommendation_by_day(_costs(spark, folder))


def mode_by_basetable(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.mode_by_basetable(_recommendations(spark, folder))


def savings_summary(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.savings_summary(_recommendations(spark, folder))


def top_savings_tables(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.top_savings_tables(_recommendations(spark, folder))


def recommendation_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What following the recommendation week by week would have cost."""
    return recommend.recommendation_backtest(_costs(spark, folder))


def index_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.index_cost_share(_recommendations(spark, folder))


# ---------------------------------------------------------------- reserved capacity


def reserved_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return reserved.reserved_estimate(_costs(spark, folder))


def reserved_actual(spark: SparkSession, folder: str) -> DataFrame:
    return reserved.reserved_actual(_metrics(spark, folder))


def reserved_cost(spark: SparkSession, folder: str) -> DataFrame:
    m = _metrics(spark, folder)
    return reserved.reserved_cost(cost.cost_comparison(m), m)


def reserved_break_even(spark: SparkSession, folder: str) -> DataFrame:
    return reserved.reserved_break_even(_metrics(spark, folder))


def reserved_coverage_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour by hour, what the break-even reserved level covers and costs."""
    return reserved.reserved_coverage_by_hour(_metrics(spark, folder))


def account_capacity_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The mode of every base table and the account's reserved levels, chosen together."""
    return account_plan.account_capacity_plan(_costs(spark, folder))


def account_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """What each base table owes of the account's cost, with its part of the reservation's saving."""
    return reserved.account_chargeback(_metrics(spark, folder))


def account_hourly_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return reserved.account_hourly_capacity(_metrics(spark, folder))


# ---------------------------------------------------------------- utilisation


def provisioned_utilisation_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return utilisation.provisioned_utilisation_hourly(_metrics(spark, folder))


def over_provisioned_hours(spark: SparkSession, folder: str, threshold: float = 20.0) -> DataFrame:
    return utilisation.over_provisioned_hours(_metrics(spark, folder), threshold)


def throttle_risk_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return utilisation.throttle_risk_minutes(_metrics(spark, folder))


def estimate_vs_actual_capacity(spark: SparkSession, folder: str) -> DataFrame:
    m = _metrics(spark, folder)
    return utilisation.estimate_vs_actual_capacity(estimate.estimate_capacity(m), m)


# ---------------------------------------------------------------- consumption profiles


def peak_minute_per_series(spark: SparkSession, folder: str) -> DataFrame:
    return profile.peak_minute_per_series(_metrics(spark, folder))


def daily_peak_to_average(spark: SparkSession, folder: str) -> DataFrame:
    return profile.daily_peak_to_average(_metrics(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.weekday_hour_profile(_metrics(spark, folder))


def activity_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    return profile.activity_sessions(_metrics(spark, folder), gap_minutes)


def consumption_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.consumption_percentiles(_metrics(spark, folder))


def approx_consumption_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_consumption_percentiles(_metrics(spark, folder))


def consumption_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.consumption_anomalies(_metrics(spark, folder))


def consumption_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return profile.consumption_forecast(_metrics(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return profile.forecast_backtest(_metrics(spark, folder))


# ---------------------------------------------------------------- timetables


def scheduled_capacity_cost(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.scheduled_capacity_cost(_metrics(spark, folder))


def mode_switch_plan(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The cheapest mode timetable per base table; the timetables themselves are stored as `mode_timetable`."""
    store = store or TableStore.for_run(spark)
    plan = schedule.mode_switch_plan(_costs(spark, folder))
    store.overwrite("mode_timetable", plan)
    return store.read("mode_timetable", plan.schema).drop("firstmode", "timetable")


# ---------------------------------------------------------------- streaming
#
# Each job streams one input table through its streaming query until the
# table is fully read (available-now trigger) and returns the query's output
# table as it then stands. Given the same store and checkpoint folder again, it
# goes on with what has arrived since.


def _stream_source(folder: str, table: str) -> str:
    """A path pattern naming exactly one table for the file stream source."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def streaming_minute_rollup(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_rollup(spark, _stream_source(folder, "datapoints"), store, "minute_rollup",
                       checkpoint or Q.new_checkpoint(spark, "minute_rollup"), C.CONSUMED_METRICS, C.CONSUMED_PERIOD_SECONDS)
    q.awaitTermination()
    return Q.read_rollup(store, "minute_rollup", C.SUM)


def streaming_hourly_provisioned(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_rollup(spark, _stream_source(folder, "datapoints"), store, "provisioned_hour",
                       checkpoint or Q.new_checkpoint(spark, "provisioned_hour"), C.PROVISIONED_METRICS, C.PROVISIONED_PERIOD_SECONDS)
    q.awaitTermination()
    return Q.read_rollup(store, "provisioned_hour", C.AVERAGE)


def streaming_hourly_cost(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_hourly_cost(spark, _stream_source(folder, "metrics"), store, "hourly_cost", checkpoint or Q.new_checkpoint(spark, "hourly_cost"))
    q.awaitTermination()
    return Q.read_hourly_cost(store, "hourly_cost")


def streaming_dedup_datapoints(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_dedup(spark, _stream_source(folder, "datapoints"), store, "datapoints_once", checkpoint or Q.new_checkpoint(spark, "datapoints_once"))
    q.awaitTermination()
    return Q.read_dedup(store, "datapoints_once")


def streaming_capacity_estimate(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_capacity_estimate(spark, _stream_source(folder, "metrics"), store, "estimate_updates",
                                  checkpoint or Q.new_checkpoint(spark, "estimate_updates"))
    q.awaitTermination()
    return Q.read_capacity_estimate(store, "estimate_updates")


def cost_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Why each base table's cost changed from one week to the next."""
    return recommend.cost_change_drivers(_costs(spark, folder))


def mode_switches(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.mode_switches(_costs(spark, folder))


def index_cost_share(spark: SparkSession, folder: str) -> DataFrame:
    return recommend.index_cost_share(_recommendations(spark, folder))


# ---------------------------------------------------------------- reserved capacity


def reserved_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return reserved.reserved_estimate(_costs(spark, folder))


def reserved_actual(spark: SparkSession, folder: str) -> DataFrame:
    return reserved.reserved_actual(_metrics(spark, folder))


def reserved_cost(spark: SparkSession, folder: str) -> DataFrame:
    m = _metrics(spark, folder)
    return reserved.reserved_cost(cost.cost_comparison(m), m)


def reserved_break_even(spark: SparkSession, folder: str) -> DataFrame:
    return reserved.reserved_break_even(_metrics(spark, folder))


def reserved_coverage_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour by hour, what the break-even reserved level covers and costs."""
    return reserved.reserved_coverage_by_hour(_metrics(spark, folder))


def account_capacity_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The mode of every base table and the account's reserved levels, chosen together."""
    return account_plan.account_capacity_plan(_costs(spark, folder))


def account_chargeback(spark: SparkSession, folder: str) -> DataFrame:
    """What each base table owes of the account's cost, with its part of the reservation's saving."""
    return reserved.account_chargeback(_metrics(spark, folder))


def account_hourly_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return reserved.account_hourly_capacity(_metrics(spark, folder))


# ---------------------------------------------------------------- utilisation


def provisioned_utilisation_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return utilisation.provisioned_utilisation_hourly(_metrics(spark, folder))


def over_provisioned_hours(spark: SparkSession, folder: str, threshold: float = 20.0) -> DataFrame:
    return utilisation.over_provisioned_hours(_metrics(spark, folder), threshold)


def throttle_risk_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return utilisation.throttle_risk_minutes(_metrics(spark, folder))


def estimate_vs_actual_capacity(spark: SparkSession, folder: str) -> DataFrame:
    m = _metrics(spark, folder)
    return utilisation.estimate_vs_actual_capacity(estimate.estimate_capacity(m), m)


# ---------------------------------------------------------------- consumption profiles


def peak_minute_per_series(spark: SparkSession, folder: str) -> DataFrame:
    return profile.peak_minute_per_series(_metrics(spark, folder))


def daily_peak_to_average(spark: SparkSession, folder: str) -> DataFrame:
    return profile.daily_peak_to_average(_metrics(spark, folder))


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.weekday_hour_profile(_metrics(spark, folder))


def activity_sessions(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    return profile.activity_sessions(_metrics(spark, folder), gap_minutes)


def consumption_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.consumption_percentiles(_metrics(spark, folder))


def approx_consumption_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return profile.approx_consumption_percentiles(_metrics(spark, folder))


def consumption_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.consumption_anomalies(_metrics(spark, folder))


def consumption_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return profile.consumption_forecast(_metrics(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return profile.forecast_backtest(_metrics(spark, folder))


# ---------------------------------------------------------------- timetables


def scheduled_capacity_cost(spark: SparkSession, folder: str) -> DataFrame:
    return schedule.scheduled_capacity_cost(_metrics(spark, folder))


def mode_switch_plan(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """The cheapest mode timetable per base table; the timetables themselves are stored as `mode_timetable`."""
    store = store or TableStore.for_run(spark)
    plan = schedule.mode_switch_plan(_costs(spark, folder))
    store.overwrite("mode_timetable", plan)
    return store.read("mode_timetable", plan.schema).drop("firstmode", "timetable")


# ---------------------------------------------------------------- streaming
#
# Each job streams one input table through its streaming query until the
# table is fully read (available-now trigger) and returns the query's output
# table as it then stands. Given the same store and checkpoint folder again, it
# goes on with what has arrived since.


def _stream_source(folder: str, table: str) -> str:
    """A path pattern naming exactly one table for the file stream source."""
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def streaming_minute_rollup(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_rollup(spark, _stream_source(folder, "datapoints"), store, "minute_rollup",
                       checkpoint or Q.new_checkpoint(spark, "minute_rollup"), C.CONSUMED_METRICS, C.CONSUMED_PERIOD_SECONDS)
    q.awaitTermination()
    return Q.read_rollup(store, "minute_rollup", C.SUM)


def streaming_hourly_provisioned(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_rollup(spark, _stream_source(folder, "datapoints"), store, "provisioned_hour",
                       checkpoint or Q.new_checkpoint(spark, "provisioned_hour"), C.PROVISIONED_METRICS, C.PROVISIONED_PERIOD_SECONDS)
    q.awaitTermination()
    return Q.read_rollup(store, "provisioned_hour", C.AVERAGE)


def streaming_hourly_cost(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_hourly_cost(spark, _stream_source(folder, "metrics"), store, "hourly_cost", checkpoint or Q.new_checkpoint(spark, "hourly_cost"))
    q.awaitTermination()
    return Q.read_hourly_cost(store, "hourly_cost")


def streaming_dedup_datapoints(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_dedup(spark, _stream_source(folder, "datapoints"), store, "datapoints_once", checkpoint or Q.new_checkpoint(spark, "datapoints_once"))
    q.awaitTermination()
    return Q.read_dedup(store, "datapoints_once")


def streaming_capacity_estimate(spark: SparkSession, folder: str, store: TableStore | None = None, checkpoint: str | None = None) -> DataFrame:
    store = store or TableStore.for_run(spark)
    q = Q.start_capacity_estimate(spark, _stream_source(folder, "metrics"), store, "estimate_updates",
                                  checkpoint or Q.new_checkpoint(spark, "estimate_updates"))
    q.awaitTermination()
    return Q.read_capacity_estimate(store, "estimate_updates")
