"""Predict which of a customer's visitor IDs placed an order.

An order form submitted on the order day identifies the correct ID and provides the label. Features
come only from touches, so the model also applies to orders without a form.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    isnull,
    lit,
    log,
    log1p,
    size,
    struct,
    transform,
    zeroifnull,
)

from tilltrace.functions.days import utc_day
from tilltrace.models.logistic import fit_logistic
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import lookup_join, salted_lookup_join
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY
from tilltrace.sinks.folders import materialize

# Default date for undated touches, so they are treated as very old.
_EPOCH_DATE = date(1970, 1, 1)

_CASE_KEY = [*CUSTOMER_KEY, "order_day"]


def _aggregate_known_ids(touches: DataFrame) -> DataFrame:
    """Collect `occasions` per customer key and ID, bounded by the number of days and sources."""
    day = coalesce(utc_day("date"), lit(_EPOCH_DATE)).alias("day")
    occasions = collect_set(struct(day, "source")).alias("occasions")
    return touches.groupBy(*CUSTOMER_KEY, "cid").agg(occasions)


def _build_labeled_cases(
    orders: DataFrame, known_ids: DataFrame, forms: DataFrame
) -> DataFrame:
    """Return order days of multi-ID customers where forms match exactly one ID, `true_cid`."""
    multi_id_keys = (
        known_ids.groupBy(*CUSTOMER_KEY)
        .agg(count("*").alias("candidates"))
        .filter("candidates > 1")
    )
    form_ids = forms.select(
        *CUSTOMER_KEY, "cid", col("date").alias("order_day")
    ).distinct()
    labeled = (
        union_by_name(
            lookup_join(form_ids, known_ids, [*CUSTOMER_KEY, "cid"], "left_semi"),
            orders.select(*_CASE_KEY),
        )
        .groupBy(*_CASE_KEY)
        .agg(
            F.max("cid").alias("true_cid"),
            ((F.min("cid") == F.max("cid")) & bool_or(isnull("cid"))).alias("is_case"),
        )
        .filter("is_case")
        .drop("is_case")
    )
    return labeled.join(multi_id_keys, list(CUSTOMER_KEY))


def _join_candidates(cases: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Join cases to their candidate IDs, salting hot keys. A key has at most one case per day."""
    return salted_lookup_join(
        prefilter_by_keys(known_ids, cases), cases, CUSTOMER_KEY, "inner"
    )


def _build_features(sources: Sequence[str]) -> dict[str, Column]:
    ages = transform("occasions.day", lambda day: datediff("order_day", day))
    days_before = array_min(F.filter(ages, lambda age: age >= 0))
    days_after = -array_max(F.filter(ages, lambda age: age < 0))
    return {
        **{
            f"from_{source}": array_contains("occasions.source", source)
            for source in sources
        },
        "occasions": log(size("occasions")),
        "candidates": log("candidates"),
        "seen_before": days_before.isNotNull(),
        "seen_after": days_after.isNotNull(),
        "days_before": log1p(zeroifnull(days_before)),
        "days_after": log1p(zeroifnull(days_after)),
    }


def score_candidates(
    orders: DataFrame,
    touches: DataFrame,
    forms: DataFrame,
    cutoff: date,
    sources: Sequence[str] = DEFAULT_RULES.source_names,
    max_training_candidates: int = 50,
) -> DataFrame:
    """Train on cases before `cutoff` and add a `score` to each candidate ID of the remaining cases.

    Cases with more than `max_training_candidates` IDs are scored but excluded from training: they
    come from dummy phone numbers, whose rows would outnumber those of all real customers.
    """
    known_ids = materialize(_aggregate_known_ids(touches))
    cases = materialize(
        _build_labeled_cases(orders, known_ids.drop("occasions"), forms)
    )
    is_before_cutoff = col("order_day") < cutoff
    training_cases = cases.filter(
        is_before_cutoff & (col("candidates") <= max_training_candidates)
    )
    is_true_cid = col("cid") == col("true_cid")
    model = fit_logistic(
        _join_candidates(training_cases, known_ids),
        _build_features(sources),
        is_true_cid,
    )
    scored = _join_candidates(cases.filter(~is_before_cutoff), known_ids).withColumn(
        "score", model.log_odds()
    )
    return scored.drop("occasions")


def learned_visitor_choice(
    orders: DataFrame, touches: DataFrame, forms: DataFrame, cutoff: date, **options
) -> DataFrame:
    """Return each case on or after `cutoff` with its top-ranked ID from `score_candidates`."""
    return (
        score_candidates(orders, touches, forms, cutoff, **options)
        .groupBy(*_CASE_KEY, "candidates", "true_cid")
        .agg(F.max(struct("score", "cid"))["cid"].alias("chosen_cid"))
        .select("site", "phone", "order_day", "candidates", "true_cid", "chosen_cid")
    )
