"""Exact analytics queries for matching, customers, journeys, data quality and delivery history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilltrace.analysis import (
    browsing,
    customers,
    deliveries,
    journeys,
    matching,
    quality,
)
from tilltrace.operators.conversions import conversion_events, number_occurrences
from tilltrace.plans.audiences import write_audiences
from tilltrace.plans.inputs import Inputs
from tilltrace.queries import RUN_DATE
from tilltrace.rules import LIVE_CATEGORY
from tilltrace.sinks.store import Store
from tilltrace.sources.tables import Tables


def match_rate_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each site's daily match rate with its trailing two weeks and flag anomalies."""
    return matching.match_rate_trend(Inputs.from_folder(spark, folder).customer_days)


def source_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate attributed orders and revenue by site and source."""
    return matching.source_contribution(Inputs.from_folder(spark, folder).customer_days)


def source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often each pair of sources has the same visitor ID for a shared customer."""
    return matching.source_agreement(
        Inputs.from_folder(spark, folder).registered_touches
    )


def source_ranking_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest every source ranking against the visitor who submitted the order form."""
    inputs = Inputs.from_folder(spark, folder)
    return matching.source_ranking_backtest(
        inputs.orders, inputs.registered_touches, inputs.forms
    )


def lookback_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each site's match rate for web lookback windows of 5 to 90 days."""
    return matching.lookback_sensitivity(
        Inputs.from_folder(spark, folder).customer_days
    )


def unmatched_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Classify unmatched orders by the reason no visitor was matched."""
    inputs = Inputs.from_folder(spark, folder)
    return matching.unmatched_reasons(
        inputs.orders, inputs.raw_touches, inputs.forms, inputs.sites
    )


def visitor_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return offline orders and revenue per visitor."""
    table = Store.scratch(spark).table("visitor_revenue")
    table.replace(
        matching.visitor_revenue(Inputs.from_folder(spark, folder).customer_days)
    )
    return table.read()


def attribution_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic sample of 20 attributed orders per site and attributed source."""
    return matching.attribution_audit_sample(
        Inputs.from_folder(spark, folder).attributed
    )


def web_order_verification(spark: SparkSession, folder: str) -> DataFrame:
    """Count each day's web order forms that were later confirmed by an actual order."""
    inputs = Inputs.from_folder(spark, folder)
    return customers.web_order_verification(inputs.orders, inputs.forms)


def session_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count daily sessions at each funnel stage: product view, cart, form and purchase."""
    inputs = Inputs.from_folder(spark, folder)
    return customers.session_funnel(inputs.orders, inputs.raw.web_events, inputs.sites)


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention and lifetime value by weekly acquisition cohort and attributed source."""
    return customers.customer_cohorts(Inputs.from_folder(spark, folder).customer_days)


def browsed_item_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate offline revenue to the items that each order's visitor viewed or added to a cart."""
    inputs = Inputs.from_folder(spark, folder)
    return browsing.browsed_item_revenue(
        inputs.customer_days, inputs.raw.web_events, inputs.sites
    )


def remarketing_audience(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Write and return visitors with recent cart activity, flagging those who later purchased."""
    return write_audiences(Inputs.from_folder(spark, folder), Store.scratch(spark), day)


def multi_touch_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per site and source under first-touch, last-touch and linear attribution."""
    inputs = Inputs.from_folder(spark, folder)
    return journeys.multi_touch_credit(inputs.orders, inputs.registered_touches)


def touch_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source sequences in customer journeys and the conversion rate of each."""
    inputs = Inputs.from_folder(spark, folder)
    return journeys.touch_paths(inputs.orders, inputs.registered_touches)


def markov_source_credit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each source's Markov removal effect on conversion probability per site."""
    inputs = Inputs.from_folder(spark, folder)
    return journeys.markov_source_credit(inputs.orders, inputs.registered_touches)


def touch_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid, undated, late and duplicate rows in each source's daily loads."""
    return quality.touch_quality(Tables.from_folder(spark, folder).touches())


def load_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each feed's completeness at end of day and up to a week later."""
    inputs = Inputs.from_folder(spark, folder)
    return quality.load_completeness(inputs.orders, inputs.touches, inputs.forms)


def unregistered_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Report sites missing from the registry and the orders and touches dropped as a result."""
    tables = Tables.from_folder(spark, folder)
    return quality.unregistered_sites(tables.sites, tables.orders, tables.touches())


def phone_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find customer key collisions caused by truncating phone numbers to ten digits."""
    tables = Tables.from_folder(spark, folder)
    return quality.phone_collisions(tables.orders, tables.touches())


def shared_visitor_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Report visitor IDs shared by three or more phone numbers and their attributed orders."""
    inputs = Inputs.from_folder(spark, folder)
    return quality.shared_visitor_ids(inputs.orders, inputs.touches)


def duplicate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate order documents and the resulting overstated value."""
    return quality.duplicate_orders(Inputs.from_folder(spark, folder).orders)


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders, web touches and delivery attempts per daily run."""
    inputs = Inputs.from_folder(spark, folder)
    raw = inputs.raw
    return deliveries.run_counts(
        inputs.orders, raw.web_events, raw.sites, raw.delivery_log
    )


def failed_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Report non-200 status codes and undelivered events per run."""
    return deliveries.failed_statuses(Tables.from_folder(spark, folder).delivery_log)


def delivery_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count delivered, failed and unsent events per run and tracker."""
    inputs = Inputs.from_folder(spark, folder)
    expected_events = number_occurrences(
        conversion_events(inputs.attributed, inputs.sites)
    )
    log = inputs.raw.delivery_log
    return deliveries.delivery_coverage(
        expected_events, log.filter(log.category == LIVE_CATEGORY)
    )


def conversion_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute adjustments for order documents delivered twice or with a stale value."""
    inputs = Inputs.from_folder(spark, folder)
    log = inputs.raw.delivery_log
    return deliveries.conversion_adjustments(inputs.attributed, inputs.sites, log)


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile sent conversions with those recorded by the analytics service."""
    tables = Tables.from_folder(spark, folder)
    return deliveries.delivery_reconciliation(
        tables.delivery_log, tables.web_events, tables.sites
    )


def delivery_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect periods in which the receiver rejected most events."""
    return deliveries.delivery_outages(Tables.from_folder(spark, folder).delivery_log)
