"""Build web touches: order-form events whose label contains the customer's phone."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    dense_rank,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tilltrace.functions.nulls import mark_non_nullable
from tilltrace.functions.text import clean_phone, has_digit
from tilltrace.operators.skew import split_hot_groups
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY, Rules

_REPORT_KEY = ("view_id", "category", "client_id", "label", "event_date")


def filter_event_category(
    web_events: DataFrame, category: str = DEFAULT_RULES.form_category
) -> DataFrame:
    """Keep the hits that exactly match `category`, which excludes previously sent conversions."""
    return web_events.filter(col("category") == category)


def filter_lookback(
    df: DataFrame,
    as_of: date,
    days: int = DEFAULT_RULES.lookback_days,
    date_col: str = "event_date",
) -> DataFrame:
    """Keep the rows in the lookback window of `days` days ending on `as_of`, inclusive."""
    if days < 1:
        raise ValueError("the lookback must be at least one day")
    return df.filter(col(date_col).between(as_of - timedelta(days=days - 1), as_of))


def filter_views(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep the rows of registered views."""
    return df.join(sites.select("view_id"), "view_id", "left_semi").select(*df.columns)


def join_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Keep the rows of registered views, and add the view's `site`."""
    return df.join(sites.select("view_id", "site"), "view_id")


def event_report(web_events: DataFrame, one_shuffle: bool = False) -> DataFrame:
    """Count sessions (`unique_events`) and `hits` per view, category, visitor, label and day.

    A distinct count takes two shuffles, and most groups are too small to benefit from partial
    aggregation. With `one_shuffle`, only hot groups use a distinct count, but detecting them costs
    an extra scan. This is worthwhile for a full table, but not for a small filtered subset.
    """
    if not one_shuffle:
        return _count_by_aggregate(web_events)
    regular_df, hot_df = split_hot_groups(web_events, _REPORT_KEY)
    report = _count_by_window(regular_df)
    return report if hot_df is None else report.union(_count_by_aggregate(hot_df))


def _count_by_aggregate(hits: DataFrame) -> DataFrame:
    return hits.groupBy(*_REPORT_KEY).agg(
        count_distinct("session_id").alias("unique_events"), count("*").alias("hits")
    )


def _count_by_window(hits: DataFrame) -> DataFrame:
    """Count distinct sessions and hits per group using a window ordered by session.

    The last hit's dense rank is the distinct session count including null, which is subtracted.
    """
    # Put `client_id` first because Spark sorts on a prefix of the first column.
    group_window = Window.partitionBy(
        "client_id", "view_id", "category", "label", "event_date"
    )
    ordered_window = group_window.orderBy(asc_nulls_last("session_id"))
    session_count = dense_rank().over(ordered_window) - isnull("session_id").cast(
        "long"
    )
    running_counts = hits.select(
        *_REPORT_KEY,
        session_count.alias("unique_events"),
        row_number().over(ordered_window).cast("long").alias("hits"),
        lead(lit(False), default=True).over(ordered_window).alias("is_last"),
    )
    return running_counts.filter("is_last").drop("is_last")


def _to_web_touches(
    df: DataFrame, sites: DataFrame, rules: Rules, *passthrough_cols: str
) -> DataFrame:
    return join_site(df, sites).select(
        "site",
        clean_phone("label", rules.phone_digits).alias("phone"),
        col("client_id").alias("cid"),
        col("event_date").alias("date"),
        *passthrough_cols,
    )


def report_to_touches(
    report: DataFrame, sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert an event report to web touches: `site`, `phone`, `cid`, `date`, `unique_events`."""
    return _to_web_touches(report, sites, rules, "unique_events")


def web_touches_from_events(
    web_events: DataFrame, sites: DataFrame, as_of: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute web touches from the raw hits in the lookback window ending on `as_of`."""
    forms = filter_event_category(web_events, rules.form_category)
    recent_forms = filter_lookback(forms, as_of, rules.lookback_days)
    return report_to_touches(event_report(recent_forms), sites, rules)


def order_forms(
    web_events: DataFrame, sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert order-form hits with a customer key to web touches with `session_id` and `loaded_at`.

    Matching does not need a report's session counts, so it starts here to avoid their shuffles.
    """
    forms = filter_event_category(web_events, rules.form_category).filter(
        has_digit("label")
    )
    touches = _to_web_touches(forms, sites, rules, "session_id", "loaded_at")
    return touches.withColumn("phone", mark_non_nullable("phone"))


def web_rank() -> Column:
    """Return a sort key ranking web touches by latest day, then greatest id; null without an id."""
    return when(col("cid").isNotNull(), struct("date", "cid"))


def latest_web_touch(web_touches: DataFrame) -> DataFrame:
    """Return one row per customer key, with the latest non-null value of each column."""
    unique_events_rank = when(
        col("unique_events").isNotNull(), struct("date", "cid", "unique_events")
    )
    return (
        web_touches.dropna(subset=list(CUSTOMER_KEY))
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.max(web_rank())["cid"].alias("cid"),
            F.max("date").alias("date"),
            F.max(unique_events_rank)["unique_events"].alias("unique_events"),
        )
        .select("site", "phone", "cid", "date", "unique_events")
    )


def daily_web_ids(web_touches: DataFrame) -> DataFrame:
    """Return the greatest web id per customer key and day, which is all that matching needs."""
    valid_touches = web_touches.filter("cid IS NOT NULL AND date IS NOT NULL")
    return valid_touches.groupBy(*CUSTOMER_KEY, "date").agg(F.max("cid").alias("cid"))
