"""Sessionize raw web server logs into visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, struct, when

from tilltrace.functions.days import (
    MICROS_PER_MINUTE,
    micros_between,
    period_number,
    utc_day,
)
from tilltrace.functions.text import clean_phone, has_digit
from tilltrace.operators.cleaning import filter_sites, has_real_id
from tilltrace.rules import DEFAULT_RULES, Rules

# Inactivity timeout: a longer gap between two hits ends the visit.
MAX_GAP_MINUTES = 30


def server_log_visits(
    server_hits: DataFrame,
    sites: DataFrame,
    rules: Rules = DEFAULT_RULES,
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Deduplicate and sessionize hits into one row per visit by a valid id to a registered site.

    A visit may span midnight and has no maximum length. `visit_no` numbers the visits of each
    `site` and `cid` from 1. `forms` counts the order forms whose label contains a digit. `phone`
    and `form_at` come from the latest form (greatest phone on ties), and are null without one.

    Hits are bucketed into time slots the length of the inactivity timeout. All hits in a slot
    belong to the same visit, so they are pre-aggregated and the window runs over slots. Window
    partition size is therefore bounded by the time range, however many hits a bot generates.
    """
    if max_gap_minutes < 1:
        raise ValueError("max_gap_minutes must be at least 1")
    max_gap_micros = max_gap_minutes * MICROS_PER_MINUTE
    hits = server_hits.withColumnRenamed("client_id", "cid").filter(
        "hit_at IS NOT NULL"
    )
    hits = filter_sites(
        hits.filter(has_real_id(rules.placeholder_ids)), sites
    ).distinct()

    is_form = (col("category") == rules.form_category) & has_digit("label")
    form = struct("hit_at", clean_phone("label", rules.phone_digits).alias("phone"))
    slots = hits.groupBy(
        "cid", "site", period_number("hit_at", max_gap_micros).alias("slot")
    ).agg(
        F.min("hit_at").alias("started_at"),
        F.max("hit_at").alias("ended_at"),
        count("*").alias("hits"),
        count_if(is_form).alias("forms"),
        F.max(when(is_form, form)).alias("form"),
    )

    window = Window.partitionBy("cid", "site").orderBy("slot")
    gap_micros = micros_between(lag("ended_at").over(window), "started_at")
    return (
        slots.withColumn("follows_pause", gap_micros > max_gap_micros)
        .withColumn(
            "visit_no", (count_if("follows_pause").over(window) + 1).cast("int")
        )
        .groupBy("site", "cid", "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("hits").alias("hits"),
            F.sum("forms").alias("forms"),
            F.max("form")["phone"].alias("phone"),
            F.max("form")["hit_at"].alias("form_at"),
        )
    )


def visits_to_touches(visits: DataFrame) -> DataFrame:
    """Convert visits that submitted a form to web touches, dated by the latest form's UTC day."""
    form_visits = visits.filter("phone IS NOT NULL")
    return form_visits.select("site", "phone", "cid", utc_day("form_at").alias("date"))
