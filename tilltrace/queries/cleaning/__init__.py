"""Queries that read, clean, load and erase orders and touches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilltrace.analysis import quality
from tilltrace.operators import cleaning
from tilltrace.plans import erasure, loads
from tilltrace.plans.inputs import Inputs
from tilltrace.queries import RUN_DATE
from tilltrace.sinks.folders import new_scratch_folder
from tilltrace.sinks.store import Store
from tilltrace.sources.tables import Tables


def scan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the business columns of all raw orders."""
    return Tables.from_folder(spark, folder).orders.drop("loaded_at")


def scan_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Read touches from all sources into a common schema, with source name and priority."""
    return Tables.from_folder(spark, folder).touches().drop("loaded_at")


def site_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validated site registry with order and touch counts per site."""
    tables = Tables.from_folder(spark, folder)
    return quality.registry_usage(tables.sites, tables.orders, tables.touches())


def normalize_phones(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each order's phone number to its last ten digits."""
    return cleaning.normalize_phones(scan_orders(spark, folder))


def normalize_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize each order's site to its hostname."""
    return cleaning.normalize_sites(scan_orders(spark, folder))


def filter_orders_with_phone(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders whose phone number contains at least one digit."""
    return cleaning.filter_orders_with_phone(scan_orders(spark, folder))


def filter_order_day(
    spark: SparkSession, folder: str, day: date = RUN_DATE
) -> DataFrame:
    """Return orders placed on `day` (UTC)."""
    return cleaning.filter_order_day(scan_orders(spark, folder), day)


def filter_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders from registered sites, with the site normalized."""
    sites = Tables.from_folder(spark, folder).sites
    return cleaning.filter_sites(normalize_sites(spark, folder), sites)


def filter_valid_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw touches that meet the minimum phone length and have a valid visitor ID."""
    return cleaning.filter_valid_touches(scan_touches(spark, folder))


def load_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned orders by day and quarantine invalid ones; return both with a status."""
    result = loads.load_orders(Inputs.from_folder(spark, folder), Store.scratch(spark))
    return result.all_rows().select(
        "order_day", "date", "doc", "site", "phone", "amount", "status"
    )


def load_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Write cleaned touches and quarantine invalid ones; return both with a status."""
    result = loads.load_touches(Inputs.from_folder(spark, folder), Store.scratch(spark))
    return result.all_rows().select(
        "source", "priority", "date", "site", "phone", "cid", "status"
    )


def erase_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Erase refunded customers from a scratch copy of the tables and count deletions per day."""
    inputs = Inputs.from_folder(spark, folder)
    erasure_requests = erasure.refunded_phones(inputs.raw.orders, inputs.rules)
    return erasure.erase_customers(inputs, erasure_requests, new_scratch_folder(spark))
