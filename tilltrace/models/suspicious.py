"""Score visitor IDs as staff terminals, bots or test traffic.

One classifier per kind is trained on the IDs that analysts have reviewed. Features cover activity
volume, timing, frequency and event type, but never the ID string itself. Reviews cannot cover every
extreme, so an ID also scores high if its activity volume is an outlier.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    collect_set,
    count,
    count_if,
    exp,
    greatest,
    isnull,
    lag,
    length,
    lit,
    log,
    log1p,
    pmod,
    size,
    stddev_pop,
    struct,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from tilltrace.functions.days import MICROS_PER_HOUR, period_number, utc_day
from tilltrace.functions.text import (
    clean_phone,
    clean_site,
    count_distinct_digit_deltas,
)
from tilltrace.models.logistic import fit_logistic
from tilltrace.models.reviews import labels_from_reviews
from tilltrace.operators.cleaning import has_real_id
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.visits import MAX_GAP_MINUTES
from tilltrace.rules import DEFAULT_RULES, Rules
from tilltrace.sinks.folders import materialize

CUSTOMER, OUTLIER = "customer", "outlier"
SUSPICIOUS_KINDS = ("staff", "robot", "test")

# Working hours, in UTC, from Monday to Friday.
OFFICE_HOURS = (8, 17)

# Hit categories that get their own count column, in addition to order forms.
_ACTIONS = {
    "products": "Product",
    "searches": "Search",
    "carts": "Cart",
    "callbacks": "Callback",
}

_VOLUME_COLUMNS = ("hits", "touches", "phones", "sites", "busiest_day")
# An ID whose log volume is this many standard deviations above the mean scores 0.5.
_OUTLIER_DEVIATIONS = 5.0
# Standard deviation floor: nearly every browser visits one site, so that count barely varies.
_MIN_DEVIATION = 0.25
# Timing features based on this many hit intervals get a weight of 0.5.
_MIN_HIT_INTERVALS = 3


def visitor_profiles(
    raw_touches: DataFrame,
    web_events: DataFrame,
    server_hits: DataFrame,
    sites: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a behaviour profile for each non-placeholder ID in touches or hits, across all sites.

    `records` counts all of an ID's rows, while `sites` counts only registered sites. `pace` and
    `jitter` are the mean and standard deviation of the log seconds between hits within a visit.
    """
    logged_hits = server_hits.withColumns(
        {"cid": F.col("client_id"), "day": utc_day("hit_at")}
    )
    web_hits = web_events.withColumns(
        {"cid": F.col("client_id"), "day": F.col("event_date")}
    )
    hits = union_by_name(
        web_hits.join(sites.select("view_id", "site"), "view_id", "left"), logged_hits
    )
    form_phone = when(F.col("category") == rules.form_category, F.col("label")).alias(
        "phone"
    )
    hour = pmod(period_number("hit_at", MICROS_PER_HOUR), 24)
    in_office_hours = when(
        hour.isNotNull(), hour.between(*OFFICE_HOURS) & (weekday("day") < 5)
    )
    touches = raw_touches.select(
        "cid", clean_site("site").alias("site"), utc_day("date").alias("day"), "phone"
    )
    has_valid_id = has_real_id(rules.placeholder_ids)
    activity = union_by_name(
        touches.withColumn("is_touch", lit(True)),
        hits.select(
            "cid",
            "site",
            "day",
            form_phone,
            "category",
            in_office_hours.alias("at_work"),
        ),
    ).filter(has_valid_id)

    actions = {**_ACTIONS, "forms": rules.form_category}
    count_exprs = {
        "records": count("*"),
        "touches": count("is_touch"),
        "hits": count_if(isnull("is_touch")),
        **{
            name: count_if(F.col("category") == category)
            for name, category in actions.items()
        },
        "office_hits": count_if("at_work"),
        "other_timed_hits": count_if(~F.col("at_work")),
    }
    daily_counts = (
        activity.join(sites.select("site", "view_id"), "site", "left")
        .groupBy("cid", "view_id", "day")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    phones = activity.filter("phone IS NOT NULL").select(
        "cid", clean_phone("phone", rules.phone_digits).alias("phone")
    )
    phones = phones.distinct().filter(length("phone") == rules.phone_digits)
    return (
        union_by_name(
            daily_counts,
            phones,
            _compute_hit_intervals(logged_hits.filter(has_valid_id)),
        )
        .groupBy("cid")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            F.max("hits").alias("busiest_day"),
            count("phone").alias("phones"),
            count_if(count_distinct_digit_deltas(F.col("phone")) == 1).alias("fillers"),
            # These sets are bounded by the number of registered sites and calendar days.
            size(collect_set("view_id")).alias("sites"),
            size(collect_set("day")).alias("days"),
            count("pause").alias("pauses"),
            avg(log("pause")).alias("pace"),
            F.stddev(log("pause")).alias("jitter"),
        )
    )


def _compute_hit_intervals(hits: DataFrame) -> DataFrame:
    """Return seconds between an ID's hits within visits. Each window has at most 86,400 rows."""
    hit_times = hits.select(
        "cid", "day", unix_seconds("hit_at").alias("second")
    ).distinct()
    window = Window.partitionBy("cid", "day").orderBy("second")
    interval = F.col("second") - lag("second").over(window)
    return hit_times.select("cid", interval.alias("pause")).filter(
        F.col("pause") <= 60 * MAX_GAP_MINUTES
    )


def suspicious_visitors(
    profiles: DataFrame,
    reviews: DataFrame,
    hold_out_from: date | None = None,
    min_score: float = 0.9,
) -> DataFrame:
    """Add a `score` from 0 (customer) to 1 (non-customer) and the most likely `kind` to profiles.

    `verdict` comes from the ID's latest decided review. Reviews on or after `hold_out_from` do not
    affect any score, and IDs with only such reviews are `held_out`. `suspicious` flags IDs scoring
    at least `min_score`, which are candidates for the placeholder list.
    """
    labels = labels_from_reviews(reviews, ["cid"], "verdict", hold_out_from)
    features = _build_features(profiles)
    profiles = materialize(
        profiles.join(labels, "cid", "left").fillna(False, ["held_out"])
    )
    examples = profiles.filter(F.col("label").isin(CUSTOMER, *SUSPICIOUS_KINDS))
    reviewed_kinds = {kind for (kind,) in examples.select("label").distinct().collect()}

    log_odds = {CUSTOMER: lit(0.0), OUTLIER: _outlier_log_odds(profiles)}
    for kind in SUSPICIOUS_KINDS:
        if {kind, CUSTOMER} <= reviewed_kinds:
            training_set = examples.filter(F.col("label").isin(kind, CUSTOMER))
            log_odds[kind] = fit_logistic(
                training_set, features, F.col("label") == kind
            ).log_odds()

    # Every model uses customers as the reference class, so the odds can be summed across kinds.
    score = 1 - 1 / sum(exp(kind) for kind in log_odds)
    kind_ranks = (
        struct(F.col(kind).alias("odds"), lit(kind).alias("kind")) for kind in log_odds
    )
    return (
        profiles.withColumns(log_odds)
        .withColumns({"kind": greatest(*kind_ranks)["kind"], "score": score})
        .withColumn("suspicious", F.col("score") >= min_score)
        .drop("label", *log_odds)
    )


def _build_features(profiles: DataFrame) -> dict[str, Column]:
    """Build log volume and sample-size-weighted timing features. Squared pace captures both extremes."""
    weight = F.col("pauses") / (F.col("pauses") + _MIN_HIT_INTERVALS)
    timing_features = {
        "has_rhythm": lit(1),
        "pace": F.col("pace"),
        "pace_squared": F.col("pace") ** 2,
        "steadiness": exp(-4 * F.col("jitter")),
    }
    volume_columns = profiles.drop("cid", "sites", "records", "pace", "jitter").columns
    weighted = {
        name: zeroifnull(weight * value) for name, value in timing_features.items()
    }
    return {name: log1p(name) for name in volume_columns} | weighted


def _outlier_log_odds(profiles: DataFrame) -> Column:
    log_volumes = [log1p(name) for name in _VOLUME_COLUMNS]
    stats = profiles.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_volumes)
    ).first()
    z_scores = (
        (col - (mean or 0.0)) / max(stddev or 0.0, _MIN_DEVIATION)
        for col, (mean, stddev) in zip(log_volumes, stats, strict=True)
    )
    return 3 * (greatest(*z_scores) - _OUTLIER_DEVIATIONS)
