"""Reports on order match rates, source contribution and reasons for unmatched orders.

`customer_days` arguments are the output of `tilltrace.operators.attribution.customer_days`.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    get,
    inline,
    isnull,
    least,
    length,
    lit,
    map_from_arrays,
    row_number,
    split,
    struct,
    transform,
    unix_date,
    when,
    xxhash64,
)

from tilltrace.functions.numbers import total
from tilltrace.operators import cleaning
from tilltrace.operators.attribution import CUSTOMER_DAY_KEY
from tilltrace.operators.conversions import lookup_tracker
from tilltrace.operators.frames import union_by_name, with_totals
from tilltrace.operators.identity import source_ids
from tilltrace.operators.skew import IS_FACT, interleave, repeat_rows
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY, NO_SOURCE, WEB_SOURCE, Rules
from tilltrace.sinks.folders import materialize


def match_rate_trend(
    customer_days: DataFrame,
    baseline_days: int = 14,
    min_orders: int = 10,
    alert_threshold: Fraction = Fraction(3, 4),
) -> DataFrame:
    """Compare each site's daily match `rate` with a rolling `baseline` of prior calendar days.

    `alert` flags days with at least `min_orders` orders and a rate below `alert_threshold` times
    the baseline, which usually means that the site stopped forwarding visitor IDs.
    """
    daily_counts = customer_days.groupBy("site", "order_day").agg(
        F.sum("orders").alias("orders"),
        total(when(col("cid").isNotNull(), col("orders"))).alias("matched"),
    )
    site_window = Window.partitionBy("site").orderBy(unix_date("order_day"))
    baseline_window = site_window.rangeBetween(-baseline_days, -1)
    baseline_orders = F.sum("orders").over(baseline_window)
    baseline_matched = F.sum("matched").over(baseline_window)
    # Cross-multiply as decimals so that a rate exactly at the threshold never triggers an alert.
    decimal_type = "decimal(19, 0)"
    is_below_threshold = (
        col("matched").cast(decimal_type)
        * baseline_orders
        * alert_threshold.denominator
        < col("orders").cast(decimal_type)
        * baseline_matched
        * alert_threshold.numerator
    )
    return daily_counts.withColumns(
        {
            "rate": col("matched") / col("orders"),
            "baseline": baseline_matched / baseline_orders,
            "alert": (col("orders") >= min_orders)
            & is_below_threshold.eqNullSafe(True),
        }
    )


def source_contribution(customer_days: DataFrame) -> DataFrame:
    """Aggregate orders and revenue by site and attributed source, with totals.

    `sole_orders` counts orders that no other source could have matched.
    """
    return with_totals(
        customer_days,
        ["site", "source"],
        orders=F.sum("orders"),
        revenue=F.sum("revenue"),
        sole_orders=total(when(col("sole"), col("orders"))),
    )


def lookback_sensitivity(
    customer_days: DataFrame, lookbacks: Sequence[int] = range(5, 91, 5)
) -> DataFrame:
    """Compute the match `rate` per site and web lookback length from a single attribution run."""
    is_warehouse_match = ~col("source").isin(WEB_SOURCE, NO_SOURCE)
    orders_by_web_age = customer_days.groupBy(
        "site", is_warehouse_match.alias("in_warehouse"), "web_age"
    ).agg(F.sum("orders").alias("orders"))
    is_web_match = ~col("in_warehouse") & (col("web_age") < col("lookback_days"))
    return (
        orders_by_web_age.withColumn(
            "lookback_days", explode(lit(sorted(set(lookbacks))))
        )
        .groupBy("site", "lookback_days")
        .agg(
            F.sum("orders").alias("orders"),
            total(when(col("in_warehouse"), col("orders"))).alias("warehouse_matched"),
            total(when(is_web_match, col("orders"))).alias("web_matched"),
        )
        .withColumn("rate", expr("(warehouse_matched + web_matched) / orders"))
    )


def visitor_revenue(customer_days: DataFrame) -> DataFrame:
    """Aggregate attributed offline orders, distinct phones and revenue by site and visitor."""
    return (
        customer_days.filter(col("cid").isNotNull())
        .groupBy("cid", "site")
        .agg(
            F.sum("orders").alias("orders"),
            count_distinct("phone").alias("phones"),
            F.sum("revenue").alias("revenue"),
            F.min("first_order").alias("first_order"),
            F.max("last_order").alias("last_order"),
        )
        .select(
            "site", "cid", "orders", "phones", "revenue", "first_order", "last_order"
        )
    )


def source_agreement(
    touches: DataFrame, sources: Sequence[str] = DEFAULT_RULES.source_names
) -> DataFrame:
    """Compute customer key overlap and the visitor ID agreement rate by site and source pair."""
    if len(sources) < 2:
        raise ValueError("agreement needs at least two sources")
    pair_aggs = [
        struct(
            lit(a).alias("source_a"),
            lit(b).alias("source_b"),
            count(f"cid_{a}").alias("keys_a"),
            count(f"cid_{b}").alias("keys_b"),
            count(col(f"cid_{a}") == col(f"cid_{b}")).alias("shared_keys"),
            count_if(col(f"cid_{a}") == col(f"cid_{b}")).alias("agreeing_keys"),
        )
        for a, b in combinations(sources, 2)
    ]
    return (
        source_ids(touches, sources)
        .groupBy("site")
        .agg(array(*pair_aggs).alias("pairs"))
        .select("site", inline("pairs"))
        .filter("shared_keys > 0")
        .withColumn("agreement", col("agreeing_keys") / col("shared_keys"))
    )


def unmatched_reasons(
    orders: DataFrame,
    raw_touches: DataFrame,
    forms: DataFrame,
    sites: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each unmatched order with the first `reason` that applies:

    - 'invalid_touch': the customer key has touches, but none are valid;
    - 'unusable_web_event': the key has order forms, but none with an ID in the lookback window;
    - 'other_site': the phone has a valid touch, but on another site;
    - 'short_phone': the phone has too few digits;
    - 'never_seen': none of the above.
    """
    flagged_touches = raw_touches.withColumn(
        "valid", cleaning.touch_status(rules) == cleaning.STATUS_OK
    )
    # Group unregistered sites under null, so rows per phone are bounded by registered sites and days.
    touches = lookup_tracker(
        cleaning.filter_and_normalize_keys(flagged_touches, rules), sites
    ).select(
        "phone", when(col("tracker").isNotNull(), col("site")).alias("site"), "valid"
    )
    usable_form_day = when(col("cid").isNotNull(), col("date")).alias("order_day")
    customer_activity = (
        union_by_name(touches, forms.select(*CUSTOMER_KEY, usable_form_day))
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(bool_or("valid").alias("valid"), F.max("order_day").alias("form_day"))
    )
    timeline, partition_cols = interleave(orders, customer_activity, ["phone"])
    customer_window = Window.partitionBy(*partition_cols, "site").orderBy("order_day")
    unbounded_window = customer_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reason = (
        when(~col("valid_here"), "invalid_touch")
        .when(col("seen_here"), "unusable_web_event")
        .when(col("valid_anywhere"), "other_site")
        .when(length("phone") < rules.phone_digits, "short_phone")
        .otherwise("never_seen")
    )
    is_matched = col("valid_here") | (col("web_age") < rules.lookback_days)
    return (
        timeline.withColumn(
            "valid_anywhere", bool_or("valid").over(Window.partitionBy(*partition_cols))
        )
        .withColumns(
            {
                "valid_here": bool_or("valid").over(unbounded_window),
                "seen_here": bool_or(isnull(IS_FACT)).over(unbounded_window),
                "web_age": datediff(
                    "order_day", F.max("form_day").over(customer_window)
                ),
            }
        )
        .filter(col(IS_FACT) & ~is_matched.eqNullSafe(True))
        .select("date", "doc", "site", "phone", reason.alias("reason"))
    )


def attribution_audit_sample(
    attributed: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to `sample_size` orders per site and attributed source for manual review.

    Orders with the lowest hashes are selected, so the sample is deterministic. Each duplicate of
    an order is sampled independently. `weight` is the number of orders a sampled row represents.
    """
    stratum_key = ["site", "source"]
    order_cols = [*stratum_key, "date", "doc", "phone", "cid"]
    order_counts = materialize(
        attributed.groupBy(*order_cols).agg(count("*").alias("copies"))
    )
    stratum_sizes = order_counts.groupBy(*stratum_key).agg(
        F.sum("copies").alias("stratum_orders")
    )
    sample_window = Window.partitionBy(*stratum_key).orderBy(
        "ticket", *order_cols, "copy"
    )
    # Spark also applies the rank filter before the shuffle, so no task receives an entire stratum.
    sampled_orders = (
        repeat_rows(order_counts, "copies", "copy")
        .withColumn("ticket", xxhash64(lit(seed), *order_cols, "copy"))
        .withColumn("rank", row_number().over(sample_window))
        .filter(col("rank") <= sample_size)
    )
    weight = col("stratum_orders") / least("stratum_orders", lit(sample_size))
    return sampled_orders.join(stratum_sizes, stratum_key).select(
        *order_cols, "stratum_orders", weight.alias("weight")
    )


def source_ranking_backtest(
    orders: DataFrame,
    touches: DataFrame,
    forms: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Backtest the visitor match accuracy of every possible source `ranking` for each site.

    A case is a customer's order day where the order forms have exactly one valid visitor ID, used
    as the ground truth, and at least one source provides an ID. Cases are pre-aggregated by which
    sources are correct, so evaluating all rankings costs no more than evaluating one.
    """
    sources = rules.source_names
    valid_forms = forms.filter(cleaning.has_real_id(rules.placeholder_ids))
    cases = (
        union_by_name(
            orders.select(*CUSTOMER_DAY_KEY),
            valid_forms.selectExpr(*CUSTOMER_KEY, "date AS order_day", "cid"),
        )
        .groupBy(*CUSTOMER_DAY_KEY)
        .agg(
            F.max("cid").alias("true_cid"),
            ((F.min("cid") == F.max("cid")) & bool_or(isnull("cid"))).alias("is_case"),
        )
        .filter("is_case")
    )
    match_flags = array(
        *(col(f"cid_{source}") == col("true_cid") for source in sources)
    )
    rankings = [">".join(ranking) for ranking in permutations(sources)]
    ranked_match_flags = transform(
        split("ranking", ">"), lambda source: col("verdict_of")[source]
    )
    # With one case per key and day, rows per join key are bounded by the number of days.
    return (
        cases.join(source_ids(touches, sources), list(CUSTOMER_KEY))
        .groupBy("site", match_flags.alias("verdicts"))
        .agg(count("*").alias("cases"))
        .withColumn("verdict_of", map_from_arrays(lit(list(sources)), "verdicts"))
        .withColumn("ranking", explode(lit(rankings)))
        .withColumn("is_right", get(array_compact(ranked_match_flags), 0))
        .groupBy("site", "ranking", (col("ranking") == rankings[0]).alias("in_use"))
        .agg(
            F.sum("cases").alias("cases"),
            total(when(col("is_right"), col("cases"))).alias("correct"),
        )
        .withColumn("accuracy", col("correct") / col("cases"))
    )
