"""Queries based on probabilistic sketches and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilltrace.models import (
    amounts,
    forecast,
    linkage,
    propensity,
    segments,
    suspicious,
    visitor_choice,
)
from tilltrace.plans.inputs import Inputs
from tilltrace.queries import REVIEW_CUTOFF, TRAINING_CUTOFF
from tilltrace.sinks.store import Store
from tilltrace.sketches import distributions, known_customers, reach
from tilltrace.sources.tables import Tables


def approx_identity_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct phone numbers and visitor IDs per site and source, with totals."""
    return reach.estimate_identity_reach(
        Inputs.from_folder(spark, folder).registered_touches
    )


def approx_lookback_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Write a visitor sketch per site and day, then estimate visitors per lookback window."""
    tables = Tables.from_folder(spark, folder)
    sketch_table = Store.scratch(spark).table("visitor_sketches")
    reach.store_visitor_sketches(tables.web_events, tables.sites, sketch_table)
    return reach.lookback_visitors(sketch_table.read())


def approx_site_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate how many known phone numbers each pair of sites shares."""
    return reach.estimate_site_overlap(
        Inputs.from_folder(spark, folder).registered_touches
    )


def approx_heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: visitor IDs and phone numbers that appear in at least 0.2% of rows."""
    tables = Tables.from_folder(spark, folder)
    return distributions.find_frequent_keys(tables.web_events, tables.touches())


def approx_order_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-site percentiles of the lag between a customer's first touch and an order."""
    inputs = Inputs.from_folder(spark, folder)
    return distributions.order_lag_quantiles(inputs.orders, inputs.touches)


def approx_known_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Bloom filter of the full touch history and test each customer for membership."""
    inputs = Inputs.from_folder(spark, folder)
    bloom_filter_table = Store.scratch(spark).table("known_customers")
    bloom_filter_table.replace(
        known_customers.build_customer_bloom_filter(inputs.touches)
    )
    return known_customers.flag_known_customers(
        inputs.orders, bloom_filter_table.read()
    )


def learned_visitor_choice(
    spark: SparkSession, folder: str, day: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train on orders before `day` and predict which of a customer's IDs placed each later one."""
    inputs = Inputs.from_folder(spark, folder)
    touches = inputs.registered_touches
    return visitor_choice.learned_visitor_choice(
        inputs.orders, touches, inputs.forms, day
    )


def order_propensity(
    spark: SparkSession, folder: str, day: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each recent lead's probability of ordering in the two weeks starting on `day`."""
    inputs = Inputs.from_folder(spark, folder)
    return propensity.order_propensity(inputs.orders, inputs.registered_touches, day)


def missing_amount_estimate(
    spark: SparkSession, folder: str, day: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing order amounts with a model trained on orders before `day`."""
    return amounts.missing_amount_estimate(
        Inputs.from_folder(spark, folder).orders, day
    )


def order_volume_forecast(
    spark: SparkSession, folder: str, day: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return forecast and actual daily orders per site for the two weeks starting on `day`."""
    inputs = Inputs.from_folder(spark, folder)
    return forecast.order_volume_forecast(inputs.orders, inputs.sites, day)


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments.customer_segments(Inputs.from_folder(spark, folder).orders)


def suspicious_visitors(
    spark: SparkSession, folder: str, day: date = REVIEW_CUTOFF
) -> DataFrame:
    """Score visitor IDs for staff, bot or test activity, training on reviews before `day`."""
    tables = Tables.from_folder(spark, folder)
    hits = tables.web_events, tables.server_hits
    profiles = suspicious.visitor_profiles(tables.touches(), *hits, tables.sites)
    scored = suspicious.suspicious_visitors(profiles, tables.visitor_reviews, day)
    return scored.select("cid", "records", "verdict", "held_out", "score")


def learned_phone_linkage(
    spark: SparkSession, folder: str, day: date = REVIEW_CUTOFF
) -> DataFrame:
    """Predict match probabilities for order-touch key pairs, training on reviews before `day`."""
    tables = Tables.from_folder(spark, folder)
    linkage_inputs = tables.orders, tables.touches(), tables.match_reviews, tables.sites
    links = linkage.learned_phone_linkage(*linkage_inputs, hold_out_from=day)
    return links.drop("site_match", "gap_days", "cid")
