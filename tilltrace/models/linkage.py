"""Estimate the probability that an order key and a different touch key are the same customer.

The baseline score uses Fellegi-Sunter (1969) record linkage on timing alone:

- Exact key matches provide the time gap distribution for true matches.
- The same orders, paired with hash-sampled touch keys, provide the distribution for non-matches.
- Each kind of inexact pair is a mixture of the two. Expectation-maximisation estimates the match
  rate for each kind, and Bayes' rule gives the match probability for each pair.

Timing is unreliable when a customer's visits to two sites are unrelated, or when many people enter
the same placeholder phone every day. Once manual reviews provide both positive and negative labels,
a logistic regression combines the timing score with features for how the phones differ, how the
sites are spelled, and how synthetic and how widely used the phones are.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_set,
    datediff,
    expr,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    pmod,
    regexp_extract,
    transform,
    when,
    xxhash64,
)

from tilltrace.functions.days import utc_day
from tilltrace.functions.text import (
    canonical_host,
    clean_phone,
    clean_site,
    count_distinct_digit_deltas,
)
from tilltrace.models.logistic import fit_logistic
from tilltrace.models.reviews import labels_from_reviews
from tilltrace.operators import cleaning
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.identity import touch_rank
from tilltrace.operators.near_phones import RELATIONS, find_related_phones
from tilltrace.operators.skew import lookup_join, salted_lookup_join
from tilltrace.rules import DEFAULT_RULES, Rules
from tilltrace.sinks.folders import materialize, materialize_counted

PAIR_KEY = ("order_site", "order_phone", "touch_site", "touch_phone")
SITE_MATCH_TYPES = ("same", "respelled", "other", "unknown")

# Time gaps are binned by powers of two, with this many bins on each side of the order date.
_BINS_PER_SIDE = 7
_UNDATED_BIN = 2 * _BINS_PER_SIDE

_EXACT, _DECOY = "exact", "decoy"


def learned_phone_linkage(
    raw_orders: DataFrame,
    raw_touches: DataFrame,
    reviews: DataFrame,
    sites: DataFrame,
    rules: Rules = DEFAULT_RULES,
    hold_out_from: date | None = None,
    min_digits: int = 6,
) -> DataFrame:
    """Score each order key against every non-identical valid touch key with a related phone.

    Keys from any site, registered or not, are included if the phone has at least `min_digits` digits.
    `relation` is one of `RELATIONS`. `site_match` is 'same', 'respelled', 'other', or 'unknown' if a
    site matches no registered site. `gap_days` is the time from the touches to the key's first order,
    and `cid` is the ID that the link would assign to it.

    `same_person` is the pair's latest review verdict. Reviews on or after `hold_out_from` never
    affect `probability`, and pairs with only such reviews are marked `held_out`.
    """
    # Extract the host first, because cleaning reduces a site with a leading space to an empty string.
    host = canonical_host(regexp_extract("site", "[A-Za-z0-9.-]+", 0))
    orders = cleaning.filter_and_normalize_keys(
        raw_orders.withColumn("host", host), rules
    )
    touches = cleaning.valid_touches(raw_touches.withColumn("host", host), rules)
    has_min_digits = length("phone") >= min_digits
    orders = materialize(_aggregate_order_keys(orders.filter(has_min_digits)))
    touches, num_touch_keys = materialize_counted(
        _aggregate_touch_keys(touches.filter(has_min_digits))
    )
    normalized_reviews = reviews.withColumns(
        {name: clean_site(name) for name in PAIR_KEY[::2]}
        | {name: clean_phone(name, rules.phone_digits) for name in PAIR_KEY[1::2]}
    )
    labels = labels_from_reviews(
        normalized_reviews, PAIR_KEY, "same_person", hold_out_from
    )
    pairs = _classify_pairs(
        _candidates(orders, touches, rules.phone_digits, min_digits), sites
    )
    pairs = materialize(_add_time_gap_bins(pairs).join(labels, list(PAIR_KEY), "left"))

    grouped = union_by_name(
        pairs,
        _add_time_gap_bins(_sample_negative_pairs(orders, touches, num_touch_keys)),
    ).groupBy("kind", "bin")
    histograms: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(_UNDATED_BIN + 1))
    seen_labels = set()
    for kind, gap_bin, count, bin_labels in grouped.agg(
        F.count("*"), collect_set("label")
    ).collect():
        histograms[kind][gap_bin] = count
        seen_labels.update(bin_labels if kind != _EXACT else ())
    probability = lit(None).cast("double")
    for kind, posteriors in _estimate_posteriors(histograms).items():
        bin_probability = get(lit(posteriors.tolist()), "bin")
        probability = when(col("kind") == kind, bin_probability).otherwise(probability)

    pairs = pairs.filter(col("kind") != _EXACT).withColumn("probability", probability)
    if seen_labels == {True, False}:
        model = fit_logistic(
            pairs.filter("label IS NOT NULL"), _build_features(), col("label")
        )
        pairs = pairs.withColumn("probability", model.probability())
    detail_cols = "site_match", "gap_days", "cid"
    pairs = pairs.fillna(False, ["held_out"])
    return pairs.select(
        *PAIR_KEY, "relation", "same_person", "held_out", "probability", *detail_cols
    )


def _aggregate_order_keys(orders: DataFrame) -> DataFrame:
    grouped = orders.groupBy(
        col("phone").alias("order_phone"), col("site").alias("order_site")
    )
    return grouped.agg(
        F.count("*").alias("orders"),
        F.max("host").alias("order_host"),
        F.min(utc_day("date")).alias("order_day"),
    )


def _aggregate_touch_keys(touches: DataFrame) -> DataFrame:
    """Aggregate each key's top-ranked ID and distinct days. The date range bounds the set's size."""
    grouped = touches.groupBy(
        col("phone").alias("touch_phone"), col("site").alias("touch_site")
    )
    return grouped.agg(
        F.count("*").alias("touches"),
        F.max("host").alias("touch_host"),
        F.max(touch_rank())["cid"].alias("cid"),
        collect_set(utc_day("date")).alias("touch_days"),
    )


def _candidates(
    orders: DataFrame, touches: DataFrame, phone_digits: int, min_digits: int
) -> DataFrame:
    """Generate candidate pairs by matching distinct phones, then joining sites with hot keys salted."""

    def count_sites_per_phone(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(f"{side}_phone").agg(F.count("*").alias(f"{side}_sites"))

    order_phones = count_sites_per_phone(orders, "order").withColumnRenamed(
        "order_phone", "phone"
    )
    touch_phones = count_sites_per_phone(touches, "touch").withColumnRenamed(
        "touch_phone", "near_phone"
    )
    # Phone length limits the number of related phones, so window partitions are bounded.
    phone_window = Window.partitionBy("order_phone")
    related_phones = (
        find_related_phones(order_phones, touch_phones, phone_digits, min_digits)
        .withColumnsRenamed({"phone": "order_phone", "near_phone": "touch_phone"})
        .withColumn("relatives", F.count("*").over(phone_window))
        .withColumn("is_known", bool_or(col("relation") == "equal").over(phone_window))
    )
    order_candidates = materialize(
        lookup_join(orders, related_phones, ["order_phone"], "inner")
    )
    return salted_lookup_join(order_candidates, touches, ["touch_phone"], "inner")


def _classify_pairs(pairs: DataFrame, sites: DataFrame) -> DataFrame:
    """Add `site_match` and `kind`, the category used to estimate match rates."""
    for side in ("order", "touch"):
        registered_hosts = sites.selectExpr(
            f"site AS {side}_host", f"true AS {side}_at_home"
        )
        pairs = pairs.join(registered_hosts, f"{side}_host", "left")
    site_match = expr("""CASE WHEN order_site = touch_site THEN 'same'
                WHEN order_host = touch_host THEN 'respelled'
                WHEN order_at_home AND touch_at_home THEN 'other' ELSE 'unknown' END""")
    # A phone that already has an exact match is rarely a typo of another.
    kind = expr(
        f"""CASE WHEN relation != 'equal' THEN concat_ws('/', order_host = touch_host, is_known)
                 WHEN site_match = 'same' THEN '{_EXACT}' ELSE site_match END"""
    )
    return pairs.withColumn("site_match", site_match).withColumn("kind", kind)


def _sample_negative_pairs(
    orders: DataFrame, touches: DataFrame, num_touch_keys: int
) -> DataFrame:
    """Sample about one touch key per order via `num_touch_keys` hash buckets. Any key can be drawn."""
    num_buckets = max(1, num_touch_keys)
    bucketed_touches = touches.select(
        pmod(xxhash64(*PAIR_KEY[2:]), num_buckets).alias("slot"), "touch_days"
    )
    bucket = pmod(xxhash64(lit(_DECOY), *PAIR_KEY[:2]), num_buckets).alias("slot")
    return orders.select(bucket, "order_day", lit(_DECOY).alias("kind")).join(
        bucketed_touches, "slot"
    )


def _add_time_gap_bins(pairs: DataFrame) -> DataFrame:
    """Add and bin `gap_days`: days from the last prior or same-day touch, else negative days to the next."""
    gaps = transform("touch_days", lambda day: datediff("order_day", day))
    gap_days = coalesce(array_min(F.filter(gaps, lambda x: x >= 0)), array_max(gaps))
    gap = col("gap_days")
    magnitude = least(floor(log2(F.abs(gap) + 1)), lit(_BINS_PER_SIDE - 1)).cast("int")
    gap_bin = (
        when(gap >= 0, magnitude)
        .when(gap < 0, magnitude + _BINS_PER_SIDE)
        .otherwise(_UNDATED_BIN)
    )
    return (
        pairs.withColumn("gap_days", gap_days)
        .withColumn("bin", gap_bin)
        .drop("touch_days")
    )


def _estimate_posteriors(
    histograms: dict[str, np.ndarray], iterations: int = 200
) -> dict[str, np.ndarray]:
    """Estimate the match probability per gap bin for each kind of inexact pair, using EM."""

    def estimate_density(kind: str) -> np.ndarray:
        smoothed = histograms.get(kind, np.zeros(_UNDATED_BIN + 1)) + 0.5
        return smoothed / smoothed.sum()

    match_pmf = estimate_density(_EXACT)
    non_match_pmf = estimate_density(_DECOY)
    posteriors = {}
    for kind in sorted(histograms.keys() - {_EXACT, _DECOY}):
        counts, prior = histograms[kind], 0.5
        for _ in range(iterations):
            posteriors[kind] = (
                prior * match_pmf / (prior * match_pmf + (1 - prior) * non_match_pmf)
            )
            prior = (counts @ posteriors[kind] + 0.5) / (counts.sum() + 1)
    return posteriors


def _build_features() -> dict[str, Column]:
    min_distinct_deltas = least(
        *(count_distinct_digit_deltas(col(name)) for name in PAIR_KEY[1::2])
    )
    return {
        "timing": col("probability"),
        **{name: col("relation") == name for name in RELATIONS[1:]},
        **{name: col("site_match") == name for name in SITE_MATCH_TYPES[1:]},
        "needless_slip": (col("relation") != "equal") & col("is_known"),
        "monotony": 1 / min_distinct_deltas**2,
        **{name: log(name) for name in ("orders", "touches", "relatives")},
        "sites": log(greatest("order_sites", "touch_sites")),
    }
