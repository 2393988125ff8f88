"""Estimate distinct customers and visitors per site, and the overlap between sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    hll_union_agg,
    posexplode,
    sort_array,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from tilltrace.operators.frames import with_totals
from tilltrace.operators.web import join_site
from tilltrace.rules import DEFAULT_RULES
from tilltrace.session import defaults
from tilltrace.sinks.folders import materialize
from tilltrace.sinks.tables import VersionedTable
from tilltrace.sketches.merging import (
    MergeableAggregate,
    estimate_distinct_count,
    distinct_sketch,
    row_count,
    aggregate_in_two_stages,
)

# 2^18 hashes, 2 MiB per site: an overlap of 0.25% of the union has a standard error of 4%.
_THETA_LG_NOM_ENTRIES = 18

# By default, a task falls back to sort-based aggregation beyond 128 sketches; 4096 fit in 64 MiB.
_SKETCH_AGGREGATION_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def estimate_identity_reach(touches: DataFrame) -> DataFrame:
    """Estimate distinct phones and visitor ids per site and source, with totals."""
    sketches = aggregate_in_two_stages(
        touches,
        ["site", "source"],
        touches=row_count(),
        phones=distinct_sketch("phone"),
        visitors=distinct_sketch("cid"),
    )
    return with_totals(
        sketches,
        ["site", "source"],
        touches=F.sum("touches"),
        phones=estimate_distinct_count(hll_union_agg("phones")),
        visitors=estimate_distinct_count(hll_union_agg("visitors")),
    )


def build_daily_visitor_sketches(web_events: DataFrame, sites: DataFrame) -> DataFrame:
    """Build a `hits` count and a persistable `visitors` sketch for each site and day."""
    hits = join_site(web_events.dropna(subset=["event_date", "client_id"]), sites)
    return aggregate_in_two_stages(
        hits,
        ["event_date", "site"],
        hits=row_count(),
        visitors=distinct_sketch("client_id"),
    )


def store_visitor_sketches(
    web_events: DataFrame, sites: DataFrame, table: VersionedTable
) -> None:
    """Overwrite `table` with the output of `build_daily_visitor_sketches`."""
    with defaults(web_events.sparkSession, _SKETCH_AGGREGATION_SETTINGS):
        table.replace(build_daily_visitor_sketches(web_events, sites))


def lookback_visitors(
    daily_sketches: DataFrame, lookback_days: int = DEFAULT_RULES.lookback_days
) -> DataFrame:
    """Estimate distinct visitors for each day and its lookback window, using only the sketches."""
    date_window = Window.partitionBy("site").orderBy(unix_date("event_date"))
    lookback_sketch = hll_union_agg("visitors").over(
        date_window.rangeBetween(1 - lookback_days, 0)
    )
    return daily_sketches.select(
        "site",
        "event_date",
        "hits",
        estimate_distinct_count("visitors").alias("day_visitors"),
        estimate_distinct_count(lookback_sketch).alias("lookback_visitors"),
    )


def estimate_site_overlap(registered_touches: DataFrame) -> DataFrame:
    """For each pair of sites, estimate their distinct phones and how many are `shared`.

    Theta sketches support intersection, so a small overlap is not dominated by the estimation
    error of two large sets. Pairs are generated from registered site names only, never from phones.
    """
    phone_sketch = MergeableAggregate(
        theta_sketch_agg("phone", _THETA_LG_NOM_ENTRIES),
        lambda name: theta_union_agg(name, _THETA_LG_NOM_ENTRIES),
    )
    sketches = materialize(
        aggregate_in_two_stages(registered_touches, ["site"], phones=phone_sketch)
    )
    site_pairs = (
        sketches.agg(sort_array(collect_list("site")).alias("sites"))
        .select("sites", posexplode("sites").alias("place", "site_a"))
        .selectExpr("site_a", "explode(slice(sites, place + 2, size(sites))) AS site_b")
    )
    return (
        site_pairs.join(sketches.toDF("site_a", "a"), "site_a")
        .join(sketches.toDF("site_b", "b"), "site_b")
        .select(
            "site_a",
            "site_b",
            theta_sketch_estimate("a").alias("phones_a"),
            theta_sketch_estimate("b").alias("phones_b"),
            theta_sketch_estimate(theta_intersection("a", "b")).alias("shared"),
        )
    )
