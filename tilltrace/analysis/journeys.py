"""Customer journey analysis: conversion paths and multi-touch attribution.

Each customer's touches are scanned only with `add_running_aggregates`, so hot keys are spread
across tasks and orders are never joined to individual touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    unix_micros,
    when,
)

from tilltrace.functions.days import MICROS_PER_DAY
from tilltrace.functions.numbers import finite_or_null, total
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.skew import SLICE, MergeableAggregate, add_running_aggregates
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY, NO_SOURCE, Rules
from tilltrace.sinks.folders import materialize

# A stage is a source priority or one of these sentinels, which sort before and after all sources.
_START_STAGE = 0
_ORDER_STAGE = 1_000_000

# Path hashes have 124 bits, using four prime moduli small enough to avoid multiplication overflow.
_HASH_MODULI = (2_147_483_647, 2_147_483_629, 2_147_483_587, 2_147_483_579)
_HASH_BASE = 1_000_003


def _order_paths(orders: DataFrame, touches: DataFrame, rules: Rules) -> DataFrame:
    """Summarize the touches in the lookback window for each customer key and order timestamp.

    The result has a touch count per source (`touches_<priority>`) and the stages of the `first`
    and `last` touches. Each order adds marker rows to the key's timeline at the start and end of
    its lookback window. The difference between their running counts is the window's touch count.
    """
    touch_counts = (
        touches.where("date IS NOT NULL")
        .groupBy(
            *CUSTOMER_KEY,
            unix_micros("date").alias("at"),
            col("priority").alias("stage"),
        )
        .agg(count_distinct("cid").alias("touches"))
    )
    lookback_start = f"ordered_at - {rules.lookback_days * MICROS_PER_DAY}"
    markers = (
        orders.groupBy(*CUSTOMER_KEY, unix_micros("date").alias("ordered_at"))
        .agg(
            count("*").alias("orders"), total(finite_or_null("amount")).alias("revenue")
        )
        .selectExpr(
            "*",
            f"stack(2, {lookback_start}, {_START_STAGE}, ordered_at, {_ORDER_STAGE}) AS (at, stage)",
        )
    )
    stage = col("stage")
    touch = when(col("touches").isNotNull(), struct("at", "stage"))
    count_aggs = {
        f"touches_{priority}": MergeableAggregate.sum(
            when(stage == priority, col("touches"))
        )
        for priority in range(1, len(rules.sources) + 1)
    }
    timeline = add_running_aggregates(
        union_by_name(touch_counts, markers),
        CUSTOMER_KEY,
        ["at", "stage"],
        before={"last": MergeableAggregate.max(touch), **count_aggs},
        after={"first": MergeableAggregate.min(touch)},
    )
    sign = when(stage == _ORDER_STAGE, 1).otherwise(-1)
    return (
        timeline.where("ordered_at IS NOT NULL")
        .groupBy(*CUSTOMER_KEY, "ordered_at")
        .agg(
            F.max("orders").alias("orders"),
            F.max("revenue").alias("revenue"),
            F.max(when(stage == _START_STAGE, col("first.stage"))).alias("first"),
            F.max(when(stage == _ORDER_STAGE, col("last.stage"))).alias("last"),
            *(F.sum(sign * col(name)).alias(name) for name in count_aggs),
        )
        .withColumn("length", expr(" + ".join(count_aggs)))
    )


def multi_touch_credit(
    orders: DataFrame, touches: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Attribute each site's revenue to sources using first-touch, last-touch and linear models.

    Orders with no touch in the preceding lookback window are attributed to the source 'none'.
    """

    def build_weights(
        source: str, first: Column, last: Column, linear: Column
    ) -> Column:
        return struct(
            lit(source).alias("source"),
            first.cast("double").alias("first"),
            last.cast("double").alias("last"),
            linear.cast("double").alias("linear"),
        )

    is_empty_path = col("length") == 0
    source_weights = [
        build_weights(NO_SOURCE, is_empty_path, is_empty_path, is_empty_path)
    ] + [
        build_weights(
            source,
            col("first") == priority,
            col("last") == priority,
            try_divide(f"touches_{priority}", "length"),
        )
        for priority, source in enumerate(rules.source_names, start=1)
    ]
    credit_aggs = (
        F.sum(col("revenue") * col(model)).alias(f"{model}_credit")
        for model in ("first", "last", "linear")
    )
    return (
        _order_paths(orders, touches, rules)
        .select("site", "orders", "revenue", inline(array(*source_weights)))
        .where("linear > 0")
        .groupBy("site", "source")
        .agg(F.sum("orders").alias("orders"), *credit_aggs)
    )


def _journey_steps(orders: DataFrame, touches: DataFrame) -> DataFrame:
    """Return each customer key's stage transitions, up to and including its first order.

    Each row is a transition from `previous` to a different `stage`. Keys with no touch before
    their first order produce no rows.
    """
    dated_touches = touches.where("date IS NOT NULL").select(
        *CUSTOMER_KEY, "date", col("priority").alias("stage")
    )
    first_orders = orders.groupBy(*CUSTOMER_KEY).agg(
        F.min("date").alias("date"), lit(_ORDER_STAGE).alias("stage")
    )
    timeline = add_running_aggregates(
        union_by_name(dated_touches.distinct(), first_orders),
        CUSTOMER_KEY,
        ["date", "stage"],
        before={
            "previous": MergeableAggregate.max(struct("date", "stage")),
            "furthest": MergeableAggregate.max("stage"),
        },
    )
    previous = col("previous")
    stage = col("stage")
    return (
        timeline.where(~col("furthest").eqNullSafe(_ORDER_STAGE))
        .withColumn("previous", coalesce("previous.stage", lit(_START_STAGE)))
        .where(
            (previous != stage)
            & ~((previous == _START_STAGE) & (stage == _ORDER_STAGE))
        )
    )


def touch_paths(
    orders: DataFrame,
    touches: DataFrame,
    sources: Sequence[str] = DEFAULT_RULES.source_names,
) -> DataFrame:
    """Count customers and buyers by site and touch path (sequence of sources).

    Journeys stay split into slices, encoded as one byte per step, and customers are grouped by a
    path hash combined from their slice hashes. Each distinct path is reconstructed only once,
    after the final shuffle, from the slices of one representative customer.
    """
    stage_code_sql = f"if(stage < {_ORDER_STAGE}, chr(stage), NULL)"
    steps = transform(split("codes", ""), lambda step: F.ascii(step))
    path_slices = materialize(
        _journey_steps(orders, touches)
        .groupBy(*CUSTOMER_KEY, SLICE)
        .agg(
            expr(
                f"listagg({stage_code_sql}) WITHIN GROUP (ORDER BY date, stage)"
            ).alias("codes"),
            bool_or(col("stage") == _ORDER_STAGE).alias("bought"),
        )
        .select(struct(*CUSTOMER_KEY).alias("key"), SLICE, "codes", "bought")
    )
    slice_hash = _combine_hashes(
        transform(steps, lambda step: _polynomial_hash(1, step, _HASH_BASE))
    ).alias("digest")
    # `codes` is null for a slice that contains only the order step.
    slice_hashes = collect_list(
        when(col("codes").isNotNull(), struct(SLICE, slice_hash))
    )
    journeys = path_slices.groupBy("key").agg(
        _combine_hashes(sort_array(slice_hashes)["digest"]).alias("digest"),
        bool_or("bought").alias("bought"),
    )
    path_counts = journeys.groupBy("key.site", "digest").agg(
        F.min("key").alias("key"),
        count("*").alias("customers"),
        count_if("bought").alias("buyers"),
    )
    source_names = transform(steps, lambda step: lit(list(sources))[step - 1])
    return (
        path_slices.join(path_counts, "key")
        .groupBy("key", "customers", "buyers")
        .agg(expr(f"listagg(codes) WITHIN GROUP (ORDER BY {SLICE})").alias("codes"))
        .select(
            "key.site",
            array_join(source_names, ">").alias("path"),
            "customers",
            "buyers",
        )
        .withColumn("order_rate", col("buyers") / col("customers"))
    )


def _polynomial_hash(length: int, value: Column, shift: int) -> Column:
    """Build a polynomial hash struct with a length and one (`value`, `shift`) pair per modulus.

    `value` encodes the steps as digits. `shift` is the multiplier applied to a preceding hash
    when this one is appended to it.
    """
    residue = struct(
        value.cast("long").alias("value"), lit(shift).cast("long").alias("shift")
    )
    residues = array_repeat(residue, len(_HASH_MODULI))
    return struct(lit(length).cast("long").alias("length"), residues.alias("residues"))


def _combine_hashes(hashes: Column) -> Column:
    """Combine the hashes of consecutive path slices. The result is independent of slice boundaries."""

    def append_hash(acc: Column, next_hash: Column) -> Column:
        def combine_residues(left: Column, index: Column) -> Column:
            right = next_hash["residues"][index]
            modulus = lit(list(_HASH_MODULI))[index]
            return struct(
                ((left["value"] * right["shift"] + right["value"]) % modulus).alias(
                    "value"
                ),
                (left["shift"] * right["shift"] % modulus).alias("shift"),
            )

        length = acc["length"] + next_hash["length"]
        residues = transform(acc["residues"], combine_residues)
        return struct(length.alias("length"), residues.alias("residues"))

    return aggregate(hashes, _polynomial_hash(0, lit(0), 1), append_hash)


def markov_source_credit(
    orders: DataFrame,
    touches: DataFrame,
    sources: Sequence[str] = DEFAULT_RULES.source_names,
) -> DataFrame:
    """Compute each source's Markov `removal_effect`: the share of a site's orders lost without it.

    Spark aggregates all journeys into transition counts. This leaves one small transition matrix
    per site, whose absorption probabilities are solved exactly.
    """
    transitions = (
        _journey_steps(orders, touches).groupBy("site", "previous", "stage").count()
    )
    probabilities = transitions.groupBy("site").applyInPandas(
        _make_markov_solver(sources),
        "site string, source string, p_order double, p_without double",
    )
    return probabilities.withColumn(
        "removal_effect", 1 - try_divide("p_without", "p_order")
    )


def _make_markov_solver(
    sources: Sequence[str],
) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Return a self-contained closure for `applyInPandas`, so workers need not import this package."""
    order_index = len(sources) + 1

    def solve(transitions: pd.DataFrame) -> pd.DataFrame:
        transition_counts = np.zeros((order_index, order_index + 1))
        target_stages = transitions["stage"].clip(upper=order_index)
        transition_counts[transitions["previous"], target_stages] = transitions["count"]
        # Journeys that enter a stage and never leave it count as non-converting.
        visit_counts = transition_counts.sum(axis=0)
        visit_counts[_START_STAGE] = transition_counts[_START_STAGE].sum()
        stages = [stage for stage in range(order_index) if visit_counts[stage]]

        def compute_order_probability(active_stages: list[int]) -> float:
            transition_probs = (
                transition_counts[active_stages]
                / visit_counts[active_stages, np.newaxis]
            )
            absorption_probs = np.linalg.solve(
                np.eye(len(active_stages)) - transition_probs[:, active_stages],
                transition_probs[:, order_index],
            )
            return float(np.clip(absorption_probs[0], 0, 1))

        site = transitions["site"].iloc[0]
        baseline_prob = compute_order_probability(stages)
        return pd.DataFrame(
            (
                site,
                sources[removed_stage - 1],
                baseline_prob,
                compute_order_probability([s for s in stages if s != removed_stage]),
            )
            for removed_stage in stages[1:]
        )

    return solve
