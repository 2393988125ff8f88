"""Resolve each customer's visitor ID: current, per source and over time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from tilltrace.operators.skew import MergeableAggregate, add_running_aggregates
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY


def touch_rank() -> Column:
    """Build a sortable struct for valid touches, where the maximum is the best touch.

    Ranks by most trusted source, then latest date (nulls last), then greatest ID.
    """
    return struct((-col("priority")).alias("trust"), "date", "cid", "source")


def unpack_touch_rank(rank_column: str) -> list[Column]:
    """Unpack a `touch_rank` struct into the original touch columns."""
    rank = col(rank_column)
    fields = [rank[name].alias(name) for name in ("cid", "source", "date")]
    return [*fields, (-rank["trust"]).alias("priority")]


def best_touches(touches: DataFrame) -> DataFrame:
    """Return the highest-ranked valid touch for each customer key.

    The result is itself a touches table and yields the same attribution as the full input, so it
    can be persisted and merged incrementally with newer touches.
    """
    best = touches.groupBy(*CUSTOMER_KEY).agg(F.max(touch_rank()).alias("best"))
    return best.select("site", "phone", *unpack_touch_rank("best"))


def latest_touch(touches: DataFrame) -> DataFrame:
    """Return the latest valid touch and the `touches` count for each customer key and source."""
    return (
        touches.groupBy(*CUSTOMER_KEY, "source")
        .agg(F.max(struct("date", "cid")).alias("newest"), count("*").alias("touches"))
        .select("source", "site", "phone", "newest.cid", "newest.date", "touches")
    )


def source_ids(
    touches: DataFrame, sources: Sequence[str] = DEFAULT_RULES.source_names
) -> DataFrame:
    """Return one row per customer key, with the latest ID from each source as `cid_<source>`."""
    recency_rank = struct("date", "cid")
    return touches.groupBy(*CUSTOMER_KEY).agg(
        *(
            F.max(when(col("source") == s, recency_rank))["cid"].alias(f"cid_{s}")
            for s in sources
        )
    )


def identity_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Compare two identity snapshots, adding `previous_cid` and `change` to each current key."""
    previous_ids = previous.select(*CUSTOMER_KEY, col("cid").alias("previous_cid"))
    change_type = (
        when(col("previous_cid").isNull(), "inserted")
        .when(col("previous_cid") != col("cid"), "updated")
        .otherwise("kept")
    )
    return current.join(previous_ids, list(CUSTOMER_KEY), "left").select(
        "site",
        "phone",
        "cid",
        "source",
        "date",
        "previous_cid",
        change_type.alias("change"),
    )


def identity_history(touches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer key's best ID, based on load time.

    Validity intervals are numbered by `version` and run from `valid_from` up to `valid_to`, which
    is null for the current version.
    """
    best_per_load = touches.groupBy(*CUSTOMER_KEY, "loaded_at").agg(
        F.max(touch_rank()).alias("best")
    )
    is_new_version = col("held").isNull() | (
        (col("best") > col("held")) & (col("best.cid") != col("held.cid"))
    )
    version_starts = (
        add_running_aggregates(
            best_per_load,
            CUSTOMER_KEY,
            ["loaded_at"],
            before={"held": MergeableAggregate.max("best")},
        )
        .filter(is_new_version)
        .select(*CUSTOMER_KEY, "best.cid", col("loaded_at").alias("valid_from"))
    )
    intervals = add_running_aggregates(
        version_starts,
        CUSTOMER_KEY,
        ["valid_from"],
        before={"earlier": MergeableAggregate.sum(lit(1))},
        after={"valid_to": MergeableAggregate.min("valid_from")},
    )
    version = (col("earlier") + 1).cast("int").alias("version")
    return intervals.select("site", "phone", version, "cid", "valid_from", "valid_to")
