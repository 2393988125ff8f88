"""Reports on web order verification, conversion funnels and customer cohorts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    first,
    floor,
    lit,
    trunc,
    when,
)

from tilltrace.operators import web
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.skew import lookup_join
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY, Rules
from tilltrace.sinks.folders import materialize

# Funnel steps before the order form, as a mapping of output column name to event category.
FUNNEL_STEPS = {"saw_product": "Product", "filled_cart": "Cart"}


def _form_days_with_order_lag(
    orders: DataFrame, forms: DataFrame, lookback_days: int
) -> DataFrame:
    """Return the days until the next order (`wait`) for each customer key and form `event_date`.

    `wait` is null if no order follows within the lookback window.
    """
    timeline = union_by_name(
        forms.filter("date IS NOT NULL").select(
            *CUSTOMER_KEY, col("date").alias("event_date")
        ),
        orders.select(*CUSTOMER_KEY, col("order_day").alias("event_date"), "order_day"),
    )
    daily_activity = timeline.groupBy(*CUSTOMER_KEY, "event_date").agg(
        bool_or(col("order_day").isNull()).alias("has_form"),
        F.max("order_day").alias("order_day"),
    )
    # With one row per key and day, each window partition is bounded by the number of days.
    lookahead_window = Window.partitionBy(*CUSTOMER_KEY).orderBy(desc("event_date"))
    lag_days = datediff(F.min("order_day").over(lookahead_window), "event_date")
    return (
        daily_activity.withColumn("wait", when(lag_days < lookback_days, lag_days))
        .filter("has_form")
        .select(*CUSTOMER_KEY, "event_date", "wait")
    )


def web_order_verification(
    orders: DataFrame,
    forms: DataFrame,
    lookback_days: int = DEFAULT_RULES.lookback_days,
) -> DataFrame:
    """Count customers who submitted an order form, and those who then ordered, by site and day."""
    return (
        _form_days_with_order_lag(orders, forms, lookback_days)
        .groupBy("site", "event_date")
        .agg(
            count("*").alias("forms"),
            count("wait").alias("verified"),
            (count("wait") / count("*")).alias("verified_rate"),
            avg("wait").alias("mean_wait_days"),
        )
    )


def session_funnel(
    orders: DataFrame,
    web_events: DataFrame,
    sites: DataFrame,
    steps: Mapping[str, str] = FUNNEL_STEPS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count `sessions`, and those reaching each funnel step, by site and session start date.

    `steps` are followed by `sent_form` and `verified`. A session is verified if an offline order
    followed one of its forms within the lookback window. Sessions can skip steps, so each step is
    counted independently.
    """
    session_key = ["session_id", "site"]
    form_day_key = [*CUSTOMER_KEY, "event_date"]
    steps = {**steps, "sent_form": rules.form_category}
    hits = web.join_site(web_events.dropna(subset=["session_id", "event_date"]), sites)
    step_flags = (
        (col("category") == category).alias(step) for step, category in steps.items()
    )

    form_hits = web.order_forms(web_events, sites, rules).filter(
        "session_id IS NOT NULL"
    )
    forms = materialize(
        form_hits.select(*CUSTOMER_KEY, "date", "session_id").distinct()
    )
    verified_days = _form_days_with_order_lag(
        orders, forms, rules.lookback_days
    ).filter("wait IS NOT NULL")
    submissions = forms.withColumnRenamed("date", "event_date")
    verified_forms = lookup_join(
        submissions, verified_days, form_day_key, "left_semi"
    ).withColumn("verified", lit(True))

    step_cols = [*steps, "verified"]
    return (
        union_by_name(
            hits.select(*session_key, "event_date", *step_flags),
            verified_forms.select(*session_key, "verified"),
        )
        .groupBy(*session_key)
        .agg(
            F.min("event_date").alias("event_date"),
            *(bool_or(c).alias(c) for c in step_cols),
        )
        .groupBy("site", "event_date")
        .agg(count("*").alias("sessions"), *(count_if(c).alias(c) for c in step_cols))
    )


def customer_cohorts(customer_days: DataFrame) -> DataFrame:
    """Compute retention and lifetime value for weekly acquisition cohorts by site and source.

    The input is the output of `attribution.customer_days`. A customer's cohort is defined by the
    week and attributed source of their first order. For each `age_weeks` since that order, the
    result has the `customers` who ordered, their share of the cohort (`retention`), and the
    cumulative revenue per cohort member (`lifetime_value`).
    """
    # Both windows are bounded by the date range: one row per key and day, then per cohort and week.
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy("order_day")
    cohort_key = ["site", "source", "cohort_week"]
    cohort_window = Window.partitionBy(*cohort_key).orderBy("age_weeks")
    first_order_day = first("order_day").over(customer_window)
    cohort_size = first("customers").over(cohort_window)
    cohort_activity = customer_days.withColumns(
        {
            "source": first("source").over(customer_window),
            "cohort_week": trunc(first_order_day, "week"),
            "age_weeks": floor(datediff("order_day", first_order_day) / 7).cast("int"),
        }
    )
    return (
        cohort_activity.groupBy(*cohort_key, "age_weeks")
        .agg(
            count_distinct("phone").alias("customers"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").alias("revenue"),
        )
        .withColumn("retention", col("customers") / cohort_size)
        .withColumn(
            "lifetime_value", F.sum("revenue").over(cohort_window) / cohort_size
        )
    )
