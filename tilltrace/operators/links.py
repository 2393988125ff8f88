"""Connected components and shortest paths in the graph of phones that share visitor ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, explode, lit, when

from tilltrace.operators.frames import union_by_name
from tilltrace.operators.graphs import connected_components, find_nearest_origins
from tilltrace.operators.near_phones import full_length_keys
from tilltrace.operators.skew import lookup_join, salted_lookup_join
from tilltrace.rules import DEFAULT_RULES, CUSTOMER_KEY
from tilltrace.sinks.folders import materialize

# An id seen with more phones than this is a shared device or bad data, and creates no links.
MAX_PHONES_PER_ID = 20


def phone_id_pairs(
    touches: DataFrame, length: int = DEFAULT_RULES.phone_digits
) -> DataFrame:
    """Return the distinct (`phone`, `cid`) pairs of full-length phones, materialized for reuse."""
    return materialize(touches.select("phone", "cid").distinct()).filter(
        F.length("phone") == length
    )


def phone_links(pairs: DataFrame, max_phones: int = MAX_PHONES_PER_ID) -> DataFrame:
    """Keep pairs whose id has 2 to `max_phones` phones, and add its smallest phone as `hub`."""
    linking_ids = (
        pairs.groupBy("cid")
        .agg(count("*").alias("phones"), F.min("phone").alias("hub"))
        .filter(col("phones").between(2, max_phones))
    )
    return salted_lookup_join(pairs, linking_ids.select("cid", "hub"), ["cid"], "inner")


def identity_clusters(
    touches: DataFrame,
    max_phones: int = MAX_PHONES_PER_ID,
    length: int = DEFAULT_RULES.phone_digits,
) -> DataFrame:
    """Return each phone with its `cluster_id` (the cluster's smallest phone) and `cluster_size`."""
    pairs = phone_id_pairs(touches, length)
    edges = phone_links(pairs, max_phones).filter("phone != hub").select("phone", "hub")
    members = connected_components(materialize(edges.toDF("a", "b"))).toDF(
        "phone", "component"
    )
    clusters = members.groupBy("component").agg(
        F.min("phone").alias("cluster_id"), count("*").alias("cluster_size")
    )
    linked_phones = salted_lookup_join(members, clusters, ["component"], "inner")
    return (
        pairs.select("phone")
        .distinct()
        .join(linked_phones, "phone", "left")
        .select(
            "phone",
            coalesce("cluster_id", "phone").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def attribute_through_links(
    orders: DataFrame,
    touches: DataFrame,
    max_phones: int = MAX_PHONES_PER_ID,
    length: int = DEFAULT_RULES.phone_digits,
) -> DataFrame:
    """For each key with orders but no touch, find the nearest linked phone known on its site.

    `via_phone` is that phone (the smallest on ties), `hops` its distance and `cid` its top-ranked
    id on the site. All three are null if no such phone is reachable. Search depth is unlimited.
    """
    keys = full_length_keys(orders, touches, length).drop("orders")
    unmatched_keys = keys.filter("cid IS NULL").drop("cid")
    searched_sites = unmatched_keys.select("site").distinct()
    known_keys = lookup_join(
        keys.filter("cid IS NOT NULL"), searched_sites, ["site"], "left_semi"
    )
    links = materialize(phone_links(phone_id_pairs(touches, length), max_phones))
    endpoints = (
        df.selectExpr("phone AS node", "site AS search")
        for df in (known_keys, unmatched_keys)
    )
    nearest = find_nearest_origins(
        materialize(_build_phone_edges(links, unmatched_keys)), *endpoints
    )
    nearest = nearest.toDF("phone", "site", "hops", "via_phone")
    cid_lookup = known_keys.withColumnRenamed("phone", "via_phone")
    matches = lookup_join(
        unmatched_keys.join(nearest, list(CUSTOMER_KEY)),
        cid_lookup,
        ["via_phone", "site"],
        "inner",
    )
    return unmatched_keys.join(matches, list(CUSTOMER_KEY), "left").select(
        "site", "phone", "via_phone", "hops", "cid"
    )


def _build_phone_edges(links: DataFrame, target_keys: DataFrame) -> DataFrame:
    """Build directed phone-to-phone edges. The cap on phones per id bounds the edges per link.

    A phone with a single link is a leaf, so it gets incoming edges only if it is in `target_keys`.
    Most neighbours of a hot phone are leaves, and would otherwise be visited once per site.
    """
    should_visit = (count("cid") > 1) | (count("site") > 0)
    phones = (
        union_by_name(links, target_keys)
        .groupBy("phone")
        .agg(should_visit.alias("open"))
    )
    return (
        salted_lookup_join(links, phones, ["phone"], "inner")
        .groupBy("cid")
        .agg(
            collect_list("phone").alias("phones"),
            collect_list(when(col("open"), col("phone"))).alias("entrances"),
        )
        .select(explode("phones").alias("node"), "entrances")
        .select("node", explode("entrances").alias("next"))
        .filter("node != next")
        .distinct()
    )
