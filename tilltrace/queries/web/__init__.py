"""Queries that derive web touches from raw hits."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilltrace.operators import web
from tilltrace.plans.inputs import Inputs
from tilltrace.plans.visits import write_visits
from tilltrace.queries import RUN_DATE
from tilltrace.sinks.store import Store
from tilltrace.sources.tables import Tables


def filter_event_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return hits in the order form event category."""
    return web.filter_event_category(Tables.from_folder(spark, folder).web_events)


def filter_lookback(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Return hits from registered views within the lookback window ending on `day`."""
    tables = Tables.from_folder(spark, folder)
    return web.filter_views(web.filter_lookback(tables.web_events, day), tables.sites)


def event_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count unique events and hits per view, category, visitor, label and day."""
    return web.event_report(
        Tables.from_folder(spark, folder).web_events, one_shuffle=True
    )


def report_to_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the order form event report for all dates to web touches."""
    tables = Tables.from_folder(spark, folder)
    report = web.event_report(web.filter_event_category(tables.web_events))
    return web.report_to_touches(report, tables.sites)


def web_touches_from_events(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Build web touches from raw hits within the lookback window ending on `day`."""
    tables = Tables.from_folder(spark, folder)
    return web.web_touches_from_events(tables.web_events, tables.sites, day)


def latest_web_touch(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Return each customer's latest web touch values within the lookback window."""
    return web.latest_web_touch(web_touches_from_events(spark, folder, day))


def sessionize_server_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize server logs and write each visit with the phone number from its last form."""
    visits = write_visits(Inputs.from_folder(spark, folder), Store.scratch(spark))
    return visits.drop("form_at", "end_day")
