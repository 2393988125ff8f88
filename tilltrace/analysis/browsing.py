"""Reports that link visitors' browsing activity to their subsequent offline orders."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    datediff,
    exists,
    explode,
    lit,
)

from tilltrace.operators import web
from tilltrace.operators.cleaning import filter_order_day, has_real_id
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import lookup_join, salted_lookup_join
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY, Rules
from tilltrace.sinks.folders import materialize

CART = "Cart"
ITEM_CATEGORIES = ("Product", CART)

_VISITOR = ["cid", "site"]
_VISITOR_DAY = [*_VISITOR, "order_day"]


def browsed_item_revenue(
    customer_days: DataFrame,
    web_events: DataFrame,
    sites: DataFrame,
    lookback_days: int = DEFAULT_RULES.lookback_days,
    categories: Sequence[str] = ITEM_CATEGORIES,
) -> DataFrame:
    """Aggregate matched `orders`, `visitors` and attributed `revenue` by site and browsed `item`.

    An order's amount is split equally among the items its visitor viewed or added to the cart
    within the lookback window. Orders with no such items are assigned to a null item, which
    preserves each site's total revenue.

    Hits are never joined to individual orders. They are aggregated to one row per visitor and
    item, then joined to one row per visitor. The date arrays on both sides are bounded by the
    number of calendar days.
    """
    sales = materialize(
        customer_days.filter("cid IS NOT NULL")
        .groupBy(*_VISITOR_DAY)
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    )
    hits = web_events.filter(
        col("category").isin(list(categories)) & col("label").isNotNull()
    )
    hits = web.join_site(hits, sites).selectExpr(
        "client_id AS cid", "site", "label", "event_date"
    )
    item_views = (
        prefilter_by_keys(hits, sales, key=_VISITOR)
        .groupBy(*_VISITOR, col("label").alias("item"))
        .agg(collect_set("event_date").alias("seen_on"))
    )
    order_days = sales.groupBy(*_VISITOR).agg(
        collect_list("order_day").alias("order_days")
    )

    def has_view_in_lookback(order_day: Column) -> Column:
        return exists(
            "seen_on",
            lambda view_day: datediff(order_day, view_day).between(
                0, lookback_days - 1
            ),
        )

    items = materialize(
        lookup_join(item_views, order_days, _VISITOR, "inner").select(
            *_VISITOR,
            "item",
            explode(F.filter("order_days", has_view_in_lookback)).alias("order_day"),
        )
    )
    sales = materialize(
        sales.join(items.groupBy(*_VISITOR_DAY).count(), _VISITOR_DAY, "left")
    )
    item_sales = union_by_name(
        salted_lookup_join(items, sales, _VISITOR_DAY, "inner"),
        sales.filter("count IS NULL"),
    )
    return item_sales.groupBy("site", "item").agg(
        F.sum("orders").alias("orders"),
        count_distinct("cid").alias("visitors"),
        F.sum(col("revenue") / coalesce("count", lit(1))).alias("revenue"),
    )


def remarketing_audience(
    orders: DataFrame,
    touches: DataFrame,
    web_events: DataFrame,
    sites: DataFrame,
    as_of: date,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return `last_cart` and `bought` for each visitor with a cart event in the lookback window.

    `bought` is true if any customer key ever linked to the visitor's ID by a touch or an order
    form has an order between `last_cart` and `as_of`. A single order therefore applies to all of
    the customer's browsers.
    """
    recent_events = web.filter_lookback(web_events, as_of, rules.lookback_days)
    carts = materialize(
        web.join_site(web.filter_event_category(recent_events, CART), sites)
        .withColumnRenamed("client_id", "cid")
        .filter(has_real_id(rules.placeholder_ids))
        .groupBy(*_VISITOR)
        .agg(F.max("event_date").alias("last_cart"))
    )
    identity_links = union_by_name(
        touches, web.order_forms(web_events, sites, rules).drop("date")
    )
    customer_keys = prefilter_by_keys(
        identity_links.select(*CUSTOMER_KEY, "cid"), carts, key=_VISITOR
    ).distinct()
    last_orders = (
        filter_order_day(orders, as_of - timedelta(days=rules.lookback_days - 1), as_of)
        .groupBy(*CUSTOMER_KEY)
        .agg(F.max("order_day").alias("last_order"))
    )
    has_purchased = (F.max("last_order") >= F.max("last_cart")).eqNullSafe(True)
    return (
        union_by_name(
            carts, lookup_join(customer_keys, last_orders, CUSTOMER_KEY, "inner")
        )
        .groupBy(*_VISITOR)
        .agg(F.max("last_cart").alias("last_cart"), has_purchased.alias("bought"))
        .filter("last_cart IS NOT NULL")
        .select("site", "cid", "last_cart", "bought")
    )
