"""Validate and normalize raw orders and touches for matching."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, length, lit, when

from tilltrace.functions.days import day_start, utc_day
from tilltrace.functions.nulls import mark_non_nullable
from tilltrace.functions.text import clean_phone, clean_site, has_digit
from tilltrace.rules import DEFAULT_RULES, Rules

STATUS_OK = "ok"


def normalize_phones(
    df: DataFrame, column: str = "phone", keep: int = DEFAULT_RULES.phone_digits
) -> DataFrame:
    """Normalize a phone column to its last `keep` digits."""
    return df.withColumn(column, clean_phone(column, keep))


def normalize_sites(df: DataFrame, column: str = "site") -> DataFrame:
    """Normalize a site column to its host, stripping any trailing tag."""
    return df.withColumn(column, clean_site(column))


def has_key() -> Column:
    """Check that a row has a site and a phone containing a digit. Works on raw or cleaned rows."""
    return col("site").isNotNull() & has_digit("phone")


def filter_and_normalize_keys(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep rows that have a customer key, and normalize their site and phone."""
    phone = clean_phone("phone", rules.phone_digits)
    site = clean_site("site")
    return df.filter(has_key()).withColumns(
        {"phone": mark_non_nullable(phone), "site": mark_non_nullable(site)}
    )


def filter_orders_with_phone(orders: DataFrame) -> DataFrame:
    """Keep orders whose phone has at least one digit."""
    return orders.filter(has_digit("phone"))


def filter_order_day(
    orders: DataFrame, day: date, last_day: date | None = None
) -> DataFrame:
    """Keep orders from one UTC day, or from `day` through `last_day` inclusive."""
    end = (last_day or day) + timedelta(days=1)
    return orders.filter(
        (col("date") >= day_start(day)) & (col("date") < day_start(end))
    )


def filter_sites(
    df: DataFrame, sites: DataFrame | Sequence[str] | None = None
) -> DataFrame:
    """Keep rows whose normalized site is in a registry or list. None or [] keeps all rows."""
    if isinstance(sites, DataFrame):
        return df.join(sites.select("site"), "site", "left_semi").select(*df.columns)
    return df.filter(col("site").isin(list(sites))) if sites else df


def eligible_orders(
    orders: DataFrame,
    sites: DataFrame | Sequence[str] | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return normalized orders with a date, customer key and allowed site, adding `order_day`."""
    dated_orders = orders.filter("date IS NOT NULL").withColumn(
        "order_day", utc_day("date")
    )
    return filter_sites(filter_and_normalize_keys(dated_orders, rules), sites)


def _has_min_phone_length(min_length: int) -> Column:
    return length("phone") >= min_length


def has_real_id(placeholders: Sequence[str]) -> Column:
    """Check that a row's `cid` is neither null nor a placeholder."""
    return col("cid").isNotNull() & ~col("cid").isin(list(placeholders))


def filter_valid_touches(
    touches: DataFrame,
    min_length: int = DEFAULT_RULES.min_phone_length,
    placeholders: Sequence[str] = DEFAULT_RULES.placeholder_ids,
) -> DataFrame:
    """Keep touches whose raw phone meets `min_length` and whose ID is not null or a placeholder."""
    return touches.filter(has_real_id(placeholders) & _has_min_phone_length(min_length))


def valid_touches(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return touches that can link a customer to a visitor ID, with normalized keys."""
    filtered = filter_valid_touches(
        touches, rules.min_phone_length, rules.placeholder_ids
    )
    return filter_and_normalize_keys(filtered, rules)


def _first_failed_check(checks: dict[str, Column]) -> Column:
    """Return the name of the first check that is false or null, or 'ok' if all pass."""
    failures = (when(~check.eqNullSafe(True), name) for name, check in checks.items())
    return coalesce(*failures, lit(STATUS_OK))


def touch_status(rules: Rules = DEFAULT_RULES) -> Column:
    """Return 'ok' if `valid_touches` keeps a raw touch, otherwise the first rejection reason."""
    return _first_failed_check(
        {
            "short_phone": _has_min_phone_length(rules.min_phone_length),
            "bad_id": has_real_id(rules.placeholder_ids),
            "no_key": has_key(),
        }
    )


def _normalize_preserving_raw(df: DataFrame, rules: Rules) -> DataFrame:
    with_raw = df.withColumns({"raw_phone": col("phone"), "raw_site": col("site")})
    return normalize_sites(normalize_phones(with_raw, keep=rules.phone_digits))


def classify_touches(touches: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Normalize all touches and add `raw_phone`, `raw_site` and a validation `status`."""
    return _normalize_preserving_raw(
        touches.withColumn("status", touch_status(rules)), rules
    )


def classify_orders(
    orders: DataFrame, sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Normalize all orders and add `raw_phone`, `raw_site`, `order_day` and a validation `status`.

    The status is 'ok' if `eligible_orders` keeps the order, otherwise the first rejection reason.
    """
    status = _first_failed_check(
        {
            "no_date": col("date").isNotNull(),
            "no_phone": col("phone") != "",
            "unknown_site": col("tracker").isNotNull(),
        }
    )
    return (
        _normalize_preserving_raw(orders, rules)
        .join(sites.select("site", "tracker"), "site", "left")
        .withColumns({"order_day": utc_day("date"), "status": status})
        .drop("tracker")
    )
