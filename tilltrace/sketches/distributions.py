"""Approximate frequent keys and quantiles of the time from first touch to order."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
)

from tilltrace.functions.days import MICROS_PER_HOUR, micros_between
from tilltrace.functions.text import clean_phone, has_digit
from tilltrace.operators.skew import salted_lookup_join
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY, Rules
from tilltrace.sketches.merging import (
    MergeableAggregate,
    row_count,
    aggregate_in_two_stages,
)

# A KLL sketch of this size has a normalized rank error below 0.1%.
_KLL_SIZE = 4096


def find_frequent_items(items: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the frequent items per `kind`, with an `estimate` of each item's count.

    `min_support` is a fraction of the kind's rows. The frequent-items sketch is sized to keep its
    hard error bound below `min_support / 7`. Every item at or above `min_support` is therefore
    returned, and none below half of it.
    """
    max_items_tracked = math.ceil(20 / min_support)
    sketch = MergeableAggregate(
        expr(f"approx_top_k_accumulate(item, {max_items_tracked})"),
        lambda name: expr(f"approx_top_k_combine({name}, {max_items_tracked})"),
    )
    return (
        aggregate_in_two_stages(items, ["kind"], total=row_count(), sketch=sketch)
        .selectExpr(
            "kind",
            f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_support)})) AS (item, estimate)",
            "total",
        )
        .filter(col("estimate") >= 0.75 * min_support * col("total"))
    )


def find_frequent_keys(
    web_events: DataFrame,
    raw_touches: DataFrame,
    rules: Rules = DEFAULT_RULES,
    min_support: float = 0.002,
) -> DataFrame:
    """Return the most frequent visitor ids in web events and phone numbers in touches."""
    visitors = web_events.filter("client_id IS NOT NULL").select(
        lit("client_id"), "client_id"
    )
    phones = raw_touches.filter(has_digit("phone")).select(
        lit("phone"), clean_phone("phone", rules.phone_digits)
    )
    return find_frequent_items(visitors.union(phones).toDF("kind", "item"), min_support)


def order_lag_quantiles(
    orders: DataFrame, touches: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-site percentiles of hours from a customer's first touch to each later order."""
    first_touches = touches.groupBy(*CUSTOMER_KEY).agg(
        F.min("date").alias("first_touch")
    )
    lags = (
        salted_lookup_join(orders, first_touches, CUSTOMER_KEY, "inner")
        .select(
            "site",
            (micros_between("first_touch", "date") / MICROS_PER_HOUR).alias("hours"),
        )
        .filter("hours >= 0")
    )
    sketch = MergeableAggregate(
        kll_sketch_agg_double("hours", _KLL_SIZE),
        lambda name: kll_merge_agg_double(name, _KLL_SIZE),
    )
    estimates = (
        kll_sketch_get_quantile_double("lags", lit(p / 100)).alias(f"p{p}_hours")
        for p in percentiles
    )
    return aggregate_in_two_stages(
        lags, ["site"], orders=row_count(), lags=sketch
    ).select("site", "orders", *estimates)
