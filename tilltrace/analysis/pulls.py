"""Completeness checks for report API pulls, and reconciliation against raw web events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    expr,
    least,
    lit,
    sequence,
    when,
)

from tilltrace.operators.frames import union_by_name
from tilltrace.operators.reports import is_served
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY
from tilltrace.sources.report_service import WINDOW_COLUMNS


def window_coverage(
    windows: DataFrame,
    responses: DataFrame,
    max_attempts: int = DEFAULT_RULES.max_attempts,
) -> DataFrame:
    """Return each planned window with its `requests` and `served` counts and `coverage` status."""
    request_counts = (
        responses.groupBy(*WINDOW_COLUMNS, "request_id")
        .agg(bool_or(is_served(max_attempts)).alias("served"))
        .groupBy(*WINDOW_COLUMNS)
        .agg(F.count("*").alias("requests"), count_if("served").alias("served"))
    )
    coverage = (
        when(col("requests") == 0, "missing")
        .when(col("served") == 0, "failed")
        .when(col("served") == col("requests"), "complete")
        .otherwise("partial")
    )
    return (
        windows.join(request_counts, list(WINDOW_COLUMNS), "left")
        .fillna(0, ["requests", "served"])
        .withColumn("coverage", coverage)
    )


def retry_yield(
    responses: DataFrame, max_attempts: int = DEFAULT_RULES.max_attempts
) -> DataFrame:
    """Count successful requests (`served`) and API `calls` for each pull and attempt limit.

    Shows the point at which additional retries only consume API quota.
    """
    allowed_attempts = col("allowed_attempts")
    return (
        responses.filter(col("attempt").between(1, max_attempts))
        .groupBy("request_id", "as_of")
        .agg(
            F.min(when(is_served(max_attempts), col("attempt"))).alias("served_at"),
            F.max("attempt").alias("last_attempt"),
        )
        .withColumn("allowed_attempts", explode(sequence(lit(1), lit(max_attempts))))
        .groupBy("as_of", "allowed_attempts")
        .agg(
            F.count("*").alias("requests"),
            count_if(col("served_at") <= allowed_attempts).alias("served"),
            F.sum(least("served_at", "last_attempt", allowed_attempts)).alias("calls"),
        )
    )


def report_reconciliation(
    report_touches: DataFrame, event_touches: DataFrame
) -> DataFrame:
    """Count web touches per site and day found in reports only, raw events only, or both.

    `count_differs` counts touches present in both sources with different `unique_events`.
    """

    def tag_source(touches: DataFrame, source: str) -> DataFrame:
        count = col("unique_events").alias(f"{source}_count")
        return touches.select(
            *CUSTOMER_KEY, "date", "cid", count, lit(source).alias("side")
        )

    # Not applied as a filter: predicate pushdown would re-parse a row's cells for each condition.
    is_valid = expr("cid IS NOT NULL AND date IS NOT NULL AND phone != ''")
    in_reports = col("reported")
    in_events = col("hit")
    return (
        union_by_name(
            tag_source(report_touches, "reports"), tag_source(event_touches, "events")
        )
        .groupBy(*CUSTOMER_KEY, "date", "cid")
        .agg(
            bool_or(is_valid & (col("side") == "reports")).alias("reported"),
            bool_or(is_valid & (col("side") == "events")).alias("hit"),
            (F.max("reports_count") != F.max("events_count")).alias("differs"),
        )
        .filter(in_reports | in_events)
        .groupBy("site", "date")
        .agg(
            count_if(in_reports & in_events).alias("in_both"),
            count_if(~in_events).alias("only_reports"),
            count_if(~in_reports).alias("only_events"),
            count_if("differs").alias("count_differs"),
        )
    )
