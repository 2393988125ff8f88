"""Order amount estimation from customer and site spending history.

Uses a random-effects model: the log amount is a site mean plus a customer effect plus noise.
The customer and noise variances are estimated from the data and determine how strongly each
customer's mean is shrunk towards the site mean.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    log,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tilltrace.functions.days import day_start
from tilltrace.functions.numbers import finite_or_null
from tilltrace.operators.skew import lookup_join, salted_lookup_join
from tilltrace.rules import CUSTOMER_KEY
from tilltrace.sinks.folders import materialize

# Clamp log amounts so that estimates stay finite and positive.
_MAX_LOG_AMOUNT = 700.0


def _has_positive_amount() -> Column:
    return finite_or_null("amount") > 0


def estimate_amounts(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Add an `estimate` to each order, fitted on the finite, positive amounts in `history`."""
    log_amount = log("amount")
    customers = materialize(
        history.filter(_has_positive_amount())
        .groupBy(*CUSTOMER_KEY)
        .agg(
            count("*").alias("priced"),
            avg(log_amount).alias("customer_level"),
            var_pop(log_amount).alias("spread"),
        )
    )
    moments = customers.selectExpr(
        "avg(customer_level)",
        "var_pop(customer_level)",
        "try_divide(sum(spread * priced), sum(priced - 1))",
        "avg(1 / priced)",
    ).first()
    global_mean, var_of_means, noise_var, mean_inverse_count = (
        value or 0.0 for value in moments
    )
    customer_var = max(var_of_means - noise_var * mean_inverse_count, 0.0)

    # Add one pseudo-observation at the global mean to stabilize estimates for small sites.
    site_mean = (F.sum("customer_level") + global_mean) / (count("*") + 1)
    sites = customers.groupBy("site").agg(site_mean.alias("site_level"))
    prior_mean = coalesce("site_level", lit(global_mean))
    customer_weight = try_divide(
        lit(customer_var), customer_var + noise_var / col("priced")
    )
    log_estimate = prior_mean + zeroifnull(
        customer_weight * (col("customer_level") - prior_mean)
    )
    clamped = greatest(lit(-_MAX_LOG_AMOUNT), least(log_estimate, lit(_MAX_LOG_AMOUNT)))
    joined = lookup_join(
        salted_lookup_join(orders, customers.drop("spread"), CUSTOMER_KEY),
        sites,
        ["site"],
    )
    return joined.select(*orders.columns, exp(clamped).alias("estimate"))


def missing_amount_estimate(orders: DataFrame, cutoff: date) -> DataFrame:
    """Estimate missing order amounts (`kind` 'missing') from the orders before `cutoff`.

    Orders with a positive amount on or after the cutoff are included as 'held_out' for evaluation.
    """
    is_before_cutoff = col("date") < day_start(cutoff)
    kind = when(isnull("amount") | isnan("amount"), "missing").when(
        _has_positive_amount() & ~is_before_cutoff, "held_out"
    )
    candidates = orders.select(
        "date", "doc", "site", "phone", "amount", kind.alias("kind")
    )
    return estimate_amounts(
        candidates.filter("kind IS NOT NULL"), orders.filter(is_before_cutoff)
    )
