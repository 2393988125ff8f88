"""Propensity model that predicts which recent leads will place an order."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    isnull,
    lit,
    log1p,
    when,
    zeroifnull,
)

from tilltrace.functions.days import MICROS_PER_DAY, day_start, micros_between
from tilltrace.models.logistic import fit_logistic
from tilltrace.operators.frames import union_by_name
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY
from tilltrace.sinks.folders import materialize


def _build_leads(
    orders: DataFrame,
    touches: DataFrame,
    cutoff: date,
    period_days: int,
    sources: Sequence[str],
) -> DataFrame:
    """Build the leads as of `cutoff`, plus `training` leads as of one period earlier.

    A lead is a customer with a touch but no order in the period before its cutoff. Only the
    `ordered` label uses data after that cutoff, and it looks ahead at most one period.
    """
    events = union_by_name(
        touches.select(*CUSTOMER_KEY, "date", "source"),
        orders.select(*CUSTOMER_KEY, "date"),
    )
    is_order = col("source").isNull()
    age = col("age")
    is_past = age > 0
    is_recent = (age > 0) & (age <= period_days)
    in_label_window = (age <= 0) & (age > -period_days)
    days_to_cutoff = micros_between("date", day_start(cutoff)) / MICROS_PER_DAY
    return (
        events.filter(col("date") < day_start(cutoff + timedelta(days=period_days)))
        .withColumn("training", explode(lit([False, True])))
        .withColumn(
            "age", days_to_cutoff - when(col("training"), period_days).otherwise(0)
        )
        .groupBy(*CUSTOMER_KEY, "training")
        .agg(
            bool_or(is_order & in_label_window).alias("ordered"),
            count_if(is_order & is_past).alias("orders"),
            F.min(when(is_order & is_past, age)).alias("order_age"),
            count_if(~is_order & is_past).alias("touches"),
            F.min(when(~is_order & is_past, age)).alias("touch_age"),
            *(
                count_if(is_recent & (col("source") == s)).alias(f"recent_{s}")
                for s in sources
            ),
        )
        .filter(
            (col("touch_age") <= period_days)
            & (isnull("order_age") | (col("order_age") > period_days))
        )
    )


def order_propensity(
    orders: DataFrame,
    touches: DataFrame,
    cutoff: date,
    period_days: int = 14,
    sources: Sequence[str] = DEFAULT_RULES.source_names,
) -> DataFrame:
    """Return each lead's `probability` of ordering within `period_days` of `cutoff`, and its `ordered` label.

    The model is trained on the previous period, whose outcomes are all known at the cutoff.
    """
    leads = materialize(_build_leads(orders, touches, cutoff, period_days, sources))
    features = {
        "touch_age": log1p("touch_age"),
        "touches": log1p("touches"),
        "has_ordered": col("orders") > 0,
        "orders": log1p("orders"),
        "order_age": log1p(zeroifnull("order_age")),
        **{f"recent_{source}": log1p(f"recent_{source}") for source in sources},
    }
    model = fit_logistic(leads.filter("training"), features, col("ordered"))
    return leads.filter("NOT training").select(
        "site", "phone", "ordered", model.probability().alias("probability")
    )
