"""Queries that run the daily job and build, write and deliver conversion events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tilltrace.operators import cleaning, conversions
from tilltrace.plans import daily, outbox
from tilltrace.plans.inputs import Inputs
from tilltrace.plans.reports import touches_from_logged_reports
from tilltrace.queries import RUN_DATE
from tilltrace.queries.conversions.receivers import (
    reliable_receiver,
    unreliable_receiver,
)
from tilltrace.sinks.store import Store
from tilltrace.sources.tables import Tables

_EVENT_COLUMNS = ("tracker", "cid", "category", "action", "label", "value")


def lookup_tracker(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each order's tracker by normalized site; unregistered sites get a null tracker."""
    tables = Tables.from_folder(spark, folder)
    orders = cleaning.normalize_sites(tables.orders)
    return conversions.lookup_tracker(orders, tables.sites).select(
        "date", "doc", "site", "tracker"
    )


def round_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's amount and the rounded integer `value` for its conversion event."""
    orders = Tables.from_folder(spark, folder).orders
    return conversions.round_amounts(orders.select("date", "doc", "amount"))


def conversion_events(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Build one conversion event per matched order on `day`."""
    inputs = Inputs.from_folder(spark, folder)
    attributed = inputs.attributed_on(day).withColumn("order_day", lit(day))
    return conversions.conversion_events(attributed, inputs.sites)


def write_conversions(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Write the events for `day` to the outbox with occurrence numbers and read them back."""
    events = conversion_events(spark, folder, day)
    return outbox.write_conversions(events, Store.scratch(spark), days=(day, day))


def deliver_conversions(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Send the outbox for `day` to an unreliable stub receiver and return the stored receipts."""
    store = Store.scratch(spark)
    outbox.write_conversions(
        conversion_events(spark, folder, day), store, days=(day, day)
    )
    receipts = outbox.resume_delivery(store, unreliable_receiver())
    return receipts.select(
        "run_date", *_EVENT_COLUMNS, "occurrence", "status_code", "error"
    )


def daily_conversions(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Run the daily job on logged reports with an unreliable stub receiver; return the receipts."""
    run = daily.run_daily(
        Inputs.from_folder(spark, folder),
        Store.scratch(spark),
        day,
        sender=unreliable_receiver(),
        web_source=touches_from_logged_reports,
    )
    return run.receipts.select(*_EVENT_COLUMNS, "occurrence", "status_code", "error")


def send_daily_test_conversions(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Send the previous day's conversions under the test category and return the receipts."""
    inputs = Inputs.from_folder(spark, folder)
    run = daily.rehearse_yesterday(
        inputs, Store.scratch(spark), day, reliable_receiver()
    )
    return run.receipts.select(*_EVENT_COLUMNS, "status_code")


def run_daily_dry_run(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Run the daily job without sending events and return each site's match rate."""
    return daily.run_daily(
        Inputs.from_folder(spark, folder), Store.scratch(spark), day
    ).match_stats


def backfill_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the outbox for all order days in a single job and read it back."""
    return outbox.backfill_conversions(
        Inputs.from_folder(spark, folder), Store.scratch(spark)
    )


def resume_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Send events from all days that are not marked as delivered in the delivery log."""
    inputs = Inputs.from_folder(spark, folder)
    store = Store.scratch(spark)
    outbox.backfill_conversions(inputs, store)
    log = inputs.raw.delivery_log
    receipts = outbox.resume_delivery(store, unreliable_receiver(), earlier_log=log)
    return receipts.select(
        "run_date",
        *_EVENT_COLUMNS,
        "occurrence",
        "earlier_attempts",
        "status_code",
        "error",
    )


def catch_up_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return events for late-arriving orders that missed their daily run."""
    events = outbox.late_order_catch_up(
        Inputs.from_folder(spark, folder), Store.scratch(spark)
    )
    return events.select("run_date", "days_late", "tracker", "label", "cid", "value")
