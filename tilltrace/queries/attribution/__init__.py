"""Queries that attribute orders to visitors."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilltrace.operators import attribution, web
from tilltrace.plans.inputs import Inputs
from tilltrace.queries import RUN_DATE
from tilltrace.rules import DEFAULT_RULES, Rules


def orders_with_cid(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the orders for `day` with the visitor ID of the highest-ranked touch."""
    inputs = Inputs.from_folder(spark, folder)
    return inputs.orders_with_cid(day, inputs.sites)


def attribute_orders(
    spark: SparkSession,
    folder: str,
    day: date = RUN_DATE,
    lookback_days: int = DEFAULT_RULES.lookback_days,
) -> DataFrame:
    """Attribute the orders for `day` using the ranked sources, falling back to web touches."""
    return Inputs.from_folder(
        spark, folder, Rules(lookback_days=lookback_days)
    ).attributed_on(day)


def join_touch_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders with each source's candidate visitor ID and the selected ID."""
    inputs = Inputs.from_folder(spark, folder)
    joined = attribution.join_touch_sources(inputs.orders, inputs.touches)
    cid_cols = [f"cid_{source}" for source in inputs.rules.source_names]
    return attribution.coalesce_source_ids(
        joined.select("date", "doc", "site", "phone", *cid_cols)
    )


def coalesce_source_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return all orders with the first non-null visitor ID in source priority order."""
    return join_touch_sources(spark, folder).select(
        "date", "doc", "site", "phone", "cid"
    )


def join_web_touches(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Return the orders for `day` with both their warehouse and web visitor IDs."""
    inputs = Inputs.from_folder(spark, folder)
    orders = inputs.orders_with_cid(day, inputs.sites)
    web_touches = web.web_touches_from_events(inputs.raw.web_events, inputs.sites, day)
    return attribution.join_web_touches(orders, web.latest_web_touch(web_touches))


def fallback_to_web_id(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Apply the web ID fallback as a separate step; the result matches `attribute_orders`."""
    return attribution.fallback_to_web_id(join_web_touches(spark, folder, day))


def filter_matched(spark: SparkSession, folder: str, day: date = RUN_DATE) -> DataFrame:
    """Return the orders for `day` that matched a visitor."""
    return attribution.filter_matched(attribute_orders(spark, folder, day))


def match_stats(spark: SparkSession, folder: str, day: date = RUN_DATE) -> DataFrame:
    """Compute each site's match rate for `day`."""
    return attribution.match_stats(attribute_orders(spark, folder, day))


def attribute_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each order to the highest-ranked touch as of the order time."""
    inputs = Inputs.from_folder(spark, folder)
    return attribution.attribute_at_order_time(inputs.orders, inputs.touches)


def reattribution_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose attributed visitor has changed since the end of the order day."""
    inputs = Inputs.from_folder(spark, folder)
    return attribution.reattribution_changes(inputs.orders, inputs.touches)
