"""Queries that plan, fetch, parse and validate reports from the analytics service."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilltrace.analysis import pulls
from tilltrace.operators import reports, web
from tilltrace.plans import reports as jobs
from tilltrace.plans.inputs import Inputs
from tilltrace.queries import RUN_DATE
from tilltrace.sinks.store import Store
from tilltrace.sources import report_service
from tilltrace.sources.tables import Tables


def _load_served_payloads(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    responses = Tables.from_folder(spark, folder).report_responses
    return reports.served_responses(responses).select(*columns, "body")


def _build_report_and_event_touches(
    spark: SparkSession, folder: str, day: date
) -> tuple[DataFrame, DataFrame]:
    tables = Tables.from_folder(spark, folder)
    responses = reports.served_responses(tables.report_responses, reports.in_pull(day))
    valid_rows = reports.good_rows(
        reports.parse_reports(responses.select("view_id", "body"))
    )
    return (
        reports.web_touches_from_reports(valid_rows, tables.sites),
        web.web_touches_from_events(tables.web_events, tables.sites, day),
    )


def report_windows(spark: SparkSession, folder: str, day: date = RUN_DATE) -> DataFrame:
    """Return each site's report windows and their response coverage for the pull on `day`."""
    tables = Tables.from_folder(spark, folder)
    windows = report_service.build_report_windows(tables.sites, day)
    responses = tables.report_responses.filter(col("as_of") == day)
    bound_cols = ("ago_start", "ago_end", "start_date", "end_date")
    return pulls.window_coverage(windows, responses).select(
        "site", "view_id", *bound_cols, "requests", "served", "coverage"
    )


def resolve_day_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each logged request's day offsets to calendar dates."""
    responses = Tables.from_folder(spark, folder).report_responses
    requests = responses.select("request_id", *report_service.WINDOW_COLUMNS).distinct()
    return report_service.resolve_day_offsets(requests, col("as_of"))


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch and store all report pages, with retries, by replaying the response log."""
    responses = Tables.from_folder(spark, folder).report_responses
    requests, service = report_service.replay_responses(responses)
    return jobs.pull_reports(
        requests, service, Store.scratch(spark), skip_exhausted=True
    )


def fetch_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch reports by replaying the response log and return the logged failed attempts."""
    tables = Tables.from_folder(spark, folder)
    store = Store.scratch(spark)
    requests, service = report_service.replay_responses(tables.report_responses)
    jobs.pull_reports(requests, service, store, skip_exhausted=True)
    return jobs.fetch_errors(store, tables.sites).drop("failed_at")


def retry_yield(spark: SparkSession, folder: str) -> DataFrame:
    """Report the pages recovered and API calls made by each additional retry in past pulls."""
    return pulls.retry_yield(Tables.from_folder(spark, folder).report_responses)


def flatten_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten successfully fetched reports into cells, each with its header's column name."""
    parsed = reports.parse_reports(_load_served_payloads(spark, folder, "request_id"))
    return reports.flatten_reports(reports.good_rows(parsed))


def union_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Union successfully fetched reports by column name into one wide table."""
    parsed = reports.parse_reports(
        _load_served_payloads(spark, folder, "view_id", "as_of")
    )
    return reports.widen_reports(reports.good_rows(parsed)).drop("report_no", "row_no")


def strip_column_prefix(spark: SparkSession, folder: str) -> DataFrame:
    """Return report rows with the service's column names, minus the optional namespace prefix."""
    parsed = reports.parse_reports(_load_served_payloads(spark, folder, "request_id"))
    column_mapping = {
        reports.NAME_PREFIX + name: name for name in reports.REPORT_COLUMNS.values()
    }
    wide_rows = reports.widen_reports(reports.good_rows(parsed), column_mapping)
    return reports.strip_column_prefix(wide_rows)


def report_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return malformed bodies, reports and rows from fetched payloads, with rejection reasons."""
    payloads = _load_served_payloads(spark, folder, "request_id", "view_id")
    return jobs.check_reports(payloads, Store.scratch(spark)).drop("text")


def web_touches_from_reports(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Build web touches from the pull on `day`, quarantining malformed data and failed requests."""
    inputs = Inputs.from_folder(spark, folder)
    return jobs.touches_from_logged_reports(inputs, Store.scratch(spark), day)


def web_touches(spark: SparkSession, folder: str, day: date = RUN_DATE) -> DataFrame:
    """Union the lookback window's web touches, with `route` set to 'reports' or 'events'."""
    report_touches, event_touches = _build_report_and_event_touches(spark, folder, day)
    return reports.union_reports(
        report_touches.withColumn("route", lit("reports")),
        event_touches.withColumn("route", lit("events")),
    )


def report_reconciliation(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Reconcile the service's reports with raw hits per site and day."""
    return pulls.report_reconciliation(
        *_build_report_and_event_touches(spark, folder, day)
    )


def web_touch_upsert(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Write reports pulled before `day`, upsert the rest and return the resulting table."""
    responses = Tables.from_folder(spark, folder).report_responses
    table = jobs.report_row_table(Store.scratch(spark), fold_every=1)
    for date_filter in (col("as_of") < day, col("as_of") >= day):
        jobs.merge_pulls(reports.served_responses(responses, date_filter), table)
    return table.read()
