"""Candidate pair generation for sets that share most of their shingles with many others.

Comparing all pairs in such a dense group would take quadratic work. Instead, each set is first
compared with one central hub, which connects a group of near-duplicates with one pair per member.
Only sets that remain in different components are then paired, and only if they pass exact prefix
and positional filters (Xiao, Wang, Lin and Yu, 2008). Where that still leaves long posting lists of
unrelated sets, as with templated pages, the far more selective keys from `covering` are used
instead. No edge that could merge two components is missed.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    xxhash64,
)

from tilltrace.llm import covering
from tilltrace.operators.graphs import relabel_components
from tilltrace.operators.skew import lookup_join
from tilltrace.session import get_shuffle_partitions
from tilltrace.sinks.folders import materialize

# Tests whether a shingle overlap meets the similarity threshold for two sets of the given sizes.
ThresholdPredicate = Callable[[Column, Column, Column], Column]

# Number of posting list members that one task compares with the list's outsiders.
_MEMBERS_PER_BLOCK = 256


def prefixes(sets: DataFrame, meets_threshold: ThresholdPredicate) -> DataFrame:
    """Return each `node`'s prefix: shingles (`value`) that can be the rarest shared with a match.

    `left` counts the node's shingles from that one onward, rarest first, and is an upper bound on
    the overlap. `centrality` is the mean frequency of the node's shingles.
    """
    tokens = sets.select(
        "node", size("shingles").alias("size"), explode("shingles").alias("value")
    )
    frequencies = tokens.groupBy("value").count().filter("count > 1")
    node_window = Window.partitionBy("node")
    ranked = lookup_join(tokens, frequencies, ["value"], "inner").select(
        *tokens.columns,
        row_number().over(node_window.orderBy(desc("count"), "value")).alias("left"),
        (F.sum("count").over(node_window) / col("size")).alias("centrality"),
    )
    return ranked.filter(meets_threshold(col("left"), col("size"), col("left")))


def pairs_with_hubs(
    postings: DataFrame, meets_threshold: ThresholdPredicate
) -> DataFrame:
    """Pair each node (`a`) with the most central hub (`b`) of its prefix posting lists."""
    hubs = postings.groupBy("value").agg(
        F.max(struct("centrality", "node", "size", "left")).alias("hub")
    )
    return (
        lookup_join(postings, hubs, ["value"], "inner")
        .filter("node != hub.node")
        .filter(
            meets_threshold(least("left", "hub.left"), col("size"), col("hub.size"))
        )
        .groupBy(col("node").alias("a"))
        .agg(F.max("hub")["node"].alias("b"))
    )


def pairs_across_components(
    postings: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    meets_threshold: ThresholdPredicate,
    threshold: Fraction,
    max_outsiders: int,
) -> DataFrame:
    """Return every candidate pair (`a`, `b`) where `component_a` differs from `component_b`.

    In a posting list, at least one node of such a pair is outside the hub's component, so only
    these outsiders are compared with the list. A key with more than `max_outsiders` of them is hot.
    Members of hot keys are reindexed by covering keys, of which every matching pair shares one.
    """
    postings = relabel_components(
        postings.withColumn("component", col("node")), components
    )
    members = materialize(_cross_component_lists(postings, meets_threshold))
    cost_metrics = Observation()
    hot_keys = materialize(
        members.filter("is_outsider")
        .groupBy("value", "length")
        .count()
        .filter(col("count") > max_outsiders)
        .observe(
            cost_metrics,
            F.sum(col("count").cast("double") * col("length")).alias("meetings"),
        )
        .select("value")
    )
    if collisions := cost_metrics.get["meetings"]:
        hot_sets = materialize(
            lookup_join(members, hot_keys, ["value"], "left_semi")
            .groupBy("node", "component", "size", "centrality")
            .agg(F.max("left").alias("left"))
            .join(sets.select("node", "shingles"), "node")
        )
        if depth := covering.choose_depth(hot_sets, threshold, collisions):
            hot_sets = hot_sets.repartition(
                get_shuffle_partitions(sets.sparkSession), "node"
            )
            reindexed = _cross_component_lists(
                covering.explode_covering_keys(hot_sets, threshold, depth),
                meets_threshold,
            )
            cold_members = lookup_join(members, hot_keys, ["value"], "left_anti")
            members = cold_members.unionByName(materialize(reindexed))
    return _pair_outsiders_with_members(members, meets_threshold)


def _cross_component_lists(
    postings: DataFrame, meets_threshold: ThresholdPredicate
) -> DataFrame:
    """Keep posting lists that span components, adding each list's `length` and `main` component.

    `is_outsider` flags postings from other components that meet the threshold in the best case.
    """
    list_stats = (
        postings.groupBy("value")
        .agg(
            F.max(struct("centrality", "node", "component"))["component"].alias("main"),
            F.max("left").alias("most_left"),
            F.min("size").alias("least_size"),
            count("*").alias("length"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
    )
    can_match = meets_threshold(
        least("left", "most_left"), col("size"), col("least_size")
    )
    is_outsider = ((col("component") != col("main")) & can_match).alias("is_outsider")
    members = lookup_join(postings, list_stats, ["value"], "inner")
    return members.select(*postings.columns, "length", "main", is_outsider)


def _pair_outsiders_with_members(
    members: DataFrame, meets_threshold: ThresholdPredicate
) -> DataFrame:
    """Join each posting list's outsiders to its members, salting the members into blocks."""
    n_blocks = ceil(col("length") / _MEMBERS_PER_BLOCK)
    outsiders = members.filter("is_outsider").select(
        "value",
        struct("node", "component", "size", "left").alias("other"),
        explode(sequence(lit(0), n_blocks - 1)).alias("block"),
    )
    salted_members = members.withColumn("block", pmod(xxhash64("node"), n_blocks))
    endpoints = struct("node", "component"), struct("other.node", "other.component")
    return (
        lookup_join(salted_members, outsiders, ["value", "block"], "inner")
        .filter("component = main OR component < other.component")
        .filter(
            meets_threshold(least("left", "other.left"), col("size"), col("other.size"))
        )
        .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .selectExpr(
            "a.node AS a",
            "b.node AS b",
            "a.component AS component_a",
            "b.component AS component_b",
        )
        .distinct()
    )
