"""Attribute orders to visitor IDs.

Inputs must be cleaned: orders from `eligible_orders`, touches from `valid_touches`, and web touches
with `site`, `phone`, `cid` and `date`. Candidates are always aggregated to one row per join key
before they are joined to orders, so orders are never duplicated or dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    greatest,
    lit,
    struct,
    when,
)

from tilltrace.functions.days import utc_day
from tilltrace.functions.numbers import finite_or_null, percent, total
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.identity import best_touches, source_ids, touch_rank
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import (
    IS_FACT,
    MergeableAggregate,
    interleave,
    lookup_join,
    add_running_aggregates,
    salted_lookup_join,
)
from tilltrace.operators.web import web_rank
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY, NO_SOURCE, WEB_SOURCE
from tilltrace.sinks.folders import materialize

CUSTOMER_DAY_KEY = (*CUSTOMER_KEY, "order_day")


def orders_with_cid(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Add the ID of each customer's best touch to a day's orders, regardless of the touch date."""
    best_ids = best_touches(prefilter_by_keys(touches, orders)).select(
        *CUSTOMER_KEY, "cid"
    )
    return salted_lookup_join(orders, best_ids, CUSTOMER_KEY).select(
        "date", "doc", "site", "phone", "cid", "amount"
    )


def join_touch_sources(
    orders: DataFrame,
    touches: DataFrame,
    sources: Sequence[str] = DEFAULT_RULES.source_names,
) -> DataFrame:
    """Add the latest ID from each source to every order, as `cid_<source>`."""
    return salted_lookup_join(orders, source_ids(touches, sources), CUSTOMER_KEY)


def coalesce_source_ids(
    joined: DataFrame, sources: Sequence[str] = DEFAULT_RULES.source_names
) -> DataFrame:
    """Add `cid`: the first non-null ID in source priority order."""
    return joined.withColumn("cid", coalesce(*(f"cid_{source}" for source in sources)))


def _merge_indicator(has_web_touch: Column) -> Column:
    return when(has_web_touch, "both").otherwise("left_only")


def join_web_touches(orders: DataFrame, latest_web: DataFrame) -> DataFrame:
    """Left join the output of `orders_with_cid` with the output of `latest_web_touch`.

    The two IDs become `cid_warehouse` and `cid_web`. `exist` is 'both' if the key has a web touch,
    even one without an ID, and 'left_only' otherwise.
    """
    web_ids = latest_web.select(
        *CUSTOMER_KEY, col("cid").alias("cid_web"), lit(True).alias("on_web")
    )
    return lookup_join(orders, web_ids, CUSTOMER_KEY).select(
        "site",
        "doc",
        "phone",
        "amount",
        col("cid").alias("cid_warehouse"),
        "cid_web",
        _merge_indicator(col("on_web")).alias("exist"),
    )


def fallback_to_web_id(joined: DataFrame) -> DataFrame:
    """Add `cid`: the warehouse ID if present, otherwise the web ID."""
    return joined.withColumn("cid", coalesce("cid_warehouse", "cid_web"))


def attribute_orders(
    orders: DataFrame, touches: DataFrame, web_touches: DataFrame
) -> DataFrame:
    """Return a day's orders with their warehouse ID, web ID and resolved `cid`.

    Equivalent to chaining `orders_with_cid`, `join_web_touches` and `fallback_to_web_id`, but with
    one aggregation and one join. The day's orders are materialized once, and touch history is
    filtered to their customers before the shuffle.
    """
    orders = materialize(orders.select(*CUSTOMER_KEY, "doc", "amount"))
    candidates = union_by_name(
        touches.select(*CUSTOMER_KEY, touch_rank().alias("touch")),
        web_touches.select(*CUSTOMER_KEY, web_rank().alias("web")),
    )
    best_ids = (
        prefilter_by_keys(candidates, orders)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.max("touch")["cid"].alias("cid_warehouse"),
            F.max("web")["cid"].alias("cid_web"),
            bool_or(col("touch").isNull()).alias("on_web"),
        )
    )
    joined = salted_lookup_join(orders, best_ids, CUSTOMER_KEY).withColumn(
        "exist", _merge_indicator(col("on_web"))
    )
    return fallback_to_web_id(
        joined.select(
            "site", "doc", "phone", "amount", "cid_warehouse", "cid_web", "exist"
        )
    )


def _build_dated_candidates(touches: DataFrame, web_touches: DataFrame) -> DataFrame:
    """Return each candidate as a `touch` or `web` rank, with the first `order_day` it applies to.

    Warehouse touches apply regardless of date, so they get a null day, which sorts first.
    """
    return union_by_name(
        touches.select(*CUSTOMER_KEY, touch_rank().alias("touch")),
        web_touches.filter("cid IS NOT NULL AND date IS NOT NULL").select(
            *CUSTOMER_KEY,
            col("date").alias("order_day"),
            struct("date", "cid").alias("web"),
        ),
    )


def _web_touch_age_days() -> Column:
    return datediff("order_day", "web.date")


def _has_recent_web_touch(lookback_days: int) -> Column:
    return (_web_touch_age_days() < lookback_days).eqNullSafe(True)


def _resolve_attribution(lookback_days: int) -> list[Column]:
    """Resolve `cid` and `source` from the best `touch` and latest `web` rank as of each day."""
    has_web_match = _has_recent_web_touch(lookback_days)
    return [
        coalesce("touch.cid", when(has_web_match, col("web.cid"))).alias("cid"),
        coalesce(
            "touch.source", when(has_web_match, WEB_SOURCE).otherwise(NO_SOURCE)
        ).alias("source"),
    ]


def customer_days(
    orders: DataFrame,
    touches: DataFrame,
    web_touches: DataFrame,
    lookback_days: int = DEFAULT_RULES.lookback_days,
) -> DataFrame:
    """Return one row per customer key and `order_day`, attributed with that day's web lookback.

    Multi-day reports build on this, because a customer's orders on one day share a visitor ID.

    Columns in addition to the key and day:
        orders, revenue, first_order, last_order: aggregates of the day's orders.
        cid, source: the resolved ID and its source; null and 'none' if unmatched.
        sole: whether exactly one source had a candidate.
        web_age: days since the key's latest web touch with an ID, even outside the lookback.
    """
    timeline = union_by_name(
        orders.select(*CUSTOMER_DAY_KEY, col("date").alias("ordered_at"), "amount"),
        _build_dated_candidates(touches, web_touches),
    )
    daily = timeline.groupBy(*CUSTOMER_DAY_KEY).agg(
        count("ordered_at").alias("orders"),
        total(finite_or_null("amount")).alias("revenue"),
        F.min("ordered_at").alias("first_order"),
        F.max("ordered_at").alias("last_order"),
        F.max("touch").alias("touch"),
        F.min("touch.trust").alias("least_trust"),
        F.max("web").alias("web"),
    )
    # With one row per key and day, each window partition is bounded by the number of days.
    running_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("order_day")
    cumulative = daily.withColumns(
        {
            "touch": F.max("touch").over(running_window),
            "least_trust": F.min("least_trust").over(running_window),
            "web": F.max("web").over(running_window),
        }
    )
    has_web_match = _has_recent_web_touch(lookback_days)
    has_one_touch_source = col("touch.trust") == col("least_trust")
    return cumulative.filter("orders > 0").select(
        *CUSTOMER_KEY,
        "order_day",
        "orders",
        "revenue",
        "first_order",
        "last_order",
        *_resolve_attribution(lookback_days),
        when(col("touch").isNull(), has_web_match)
        .otherwise(has_one_touch_source & ~has_web_match)
        .alias("sole"),
        _web_touch_age_days().alias("web_age"),
    )


def attribute_each_day(
    orders: DataFrame,
    touches: DataFrame,
    web_touches: DataFrame,
    lookback_days: int = DEFAULT_RULES.lookback_days,
) -> DataFrame:
    """Add `cid` and `source` to orders across multiple days, using each day's own web lookback.

    Candidates are aggregated to one row per key and day. Orders are shuffled only once.
    """
    rank_columns = ("touch", "web")
    candidates = (
        _build_dated_candidates(touches, web_touches)
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in rank_columns))
    )
    timeline, partition_key = interleave(orders, candidates, CUSTOMER_KEY)
    running_window = Window.partitionBy(*partition_key).orderBy("order_day")
    cumulative = timeline.withColumns(
        {name: F.max(name).over(running_window) for name in rank_columns}
    )
    return cumulative.filter(IS_FACT).select(
        *orders.columns, *_resolve_attribution(lookback_days)
    )


def attribute_at_order_time(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Attribute each order to the best touch at or before its timestamp, ignoring later touches."""
    timeline = union_by_name(
        orders.select(*CUSTOMER_KEY, "date"),
        touches.filter("date IS NOT NULL").select(
            *CUSTOMER_KEY, "date", touch_rank().alias("touch")
        ),
    )
    per_timestamp = timeline.groupBy(*CUSTOMER_KEY, "date").agg(
        F.max("touch").alias("touch"), bool_or(col("touch").isNull()).alias("ordered")
    )
    best_as_of_order = (
        add_running_aggregates(
            per_timestamp,
            CUSTOMER_KEY,
            ["date"],
            before={"earlier": MergeableAggregate.max("touch")},
        )
        .filter("ordered")
        .select(*CUSTOMER_KEY, "date", greatest("touch", "earlier").alias("best"))
    )
    touch_date = col("best.date").alias("touch_date")
    return salted_lookup_join(orders, best_as_of_order, [*CUSTOMER_KEY, "date"]).select(
        "date", "doc", "site", "phone", "best.cid", "best.source", touch_date
    )


def reattribution_changes(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Return orders whose current best ID differs from the best loaded by the end of their day."""
    daily_loads = touches.groupBy(
        *CUSTOMER_KEY, utc_day("loaded_at").alias("order_day")
    ).agg(F.max(touch_rank()).alias("touch"))
    timeline, partition_key = interleave(orders, daily_loads, CUSTOMER_KEY)
    running_window = Window.partitionBy(*partition_key).orderBy("order_day")
    full_window = running_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    change_type = (
        when(col("was").isNull(), "found")
        .when(col("was.source") != col("now.source"), "better_source")
        .otherwise("same_source")
    )
    return (
        timeline.withColumns(
            {
                "was": F.max("touch").over(running_window),
                "now": F.max("touch").over(full_window),
            }
        )
        .filter(f"{IS_FACT} AND was.cid IS DISTINCT FROM now.cid")
        .select(
            "date",
            "doc",
            "site",
            "phone",
            col("was.cid").alias("cid_then"),
            col("was.source").alias("source_then"),
            col("now.cid").alias("cid_now"),
            col("now.source").alias("source_now"),
            change_type.alias("change"),
        )
    )


def filter_matched(attributed: DataFrame) -> DataFrame:
    """Keep orders that were matched to a visitor ID."""
    return attributed.filter(col("cid").isNotNull())


def with_matched_pct(counts: DataFrame) -> DataFrame:
    """Add `matched_pct`: the `matched` count as a percentage of `orders`."""
    return counts.withColumn("matched_pct", percent(col("matched"), col("orders")))


def match_stats(attributed: DataFrame) -> DataFrame:
    """Return the order count, matched count and match percentage for each site."""
    return with_matched_pct(
        attributed.groupBy("site").agg(
            count("*").alias("orders"), count("cid").alias("matched")
        )
    )
