"""Graph algorithms built on joins and aggregations that traverse long chains in few iterations."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from tilltrace.operators.frames import union_by_name
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import lookup_join
from tilltrace.sinks.folders import materialize, materialize_counted

_VISIT = ["node", "search"]
_SCOPE = ["component", "search"]

# Below this row count, shuffling known distances is cheaper than prefiltering by candidate keys.
PREFILTER_FROM_ROWS = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to every `node` that is an endpoint (`a`, `b`) of an edge.

    Uses local contraction (Lacki, Mirrokni and Wlodarczyk, 2018): each iteration merges every node
    into the node with the minimum hash within two hops. Stars and cliques converge in one
    iteration and chains in O(log n), with less data each time. The edges are read several times,
    so they should be materialized.
    """
    mappings: list[DataFrame] = []
    remaining = True
    while remaining:
        arcs = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, component)")
        one_hop = _find_min_neighbour(arcs, seed=len(mappings)).toDF(
            "component", "further"
        )
        two_hop = lookup_join(arcs, one_hop, ["component"], "inner").select(
            "node", "further"
        )
        mapping = materialize(
            _find_min_neighbour(two_hop.toDF(*arcs.columns), seed=len(mappings))
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges, mapping.toDF(endpoint, "merged"), [endpoint], "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("merged", endpoint)
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        edges, remaining = materialize_counted(edges.distinct())

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = relabel_components(mapping, labels)
    return materialize(labels) if mappings else labels


def relabel_components(members: DataFrame, label_mapping: DataFrame) -> DataFrame:
    """Relabel `component`, given the components of a graph whose nodes are the old labels."""
    relabelled = lookup_join(
        members, label_mapping.toDF("component", "later"), ["component"]
    )
    return relabelled.withColumn("component", coalesce("later", "component")).select(
        *members.columns
    )


def _find_min_neighbour(arcs: DataFrame, seed: int) -> DataFrame:
    min_by_hash = F.min(struct(xxhash64(lit(seed), "component"), "component"))
    return arcs.groupBy("node").agg(min_by_hash["component"].alias("component"))


def find_nearest_origins(
    arcs: DataFrame, origins: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each reachable target's nearest `origin` (smallest on ties) and distance in `hops`.

    `origins` and `targets` have a `node` and the `search` that starts or ends there. `arcs` are
    directed edges from `node` to `next`, and must be distinct and materialized. A search runs only
    in components that contain one of its targets.

    Each iteration relaxes the edges leaving the frontier and writes only the improved distances.
    Along unbranched chains, pointer jumping doubles the step length each iteration, so n nodes take
    about log2(n) iterations. Elsewhere an iteration advances one hop. After 8, 16, 32, ...
    iterations, components whose targets are settled are pruned and not read again.
    """
    components = connected_components(arcs.toDF("a", "b"))
    unsettled = materialize(targets.join(components, "node"))
    start_nodes = origins.selectExpr(*_VISIT, "(0 AS hops, node AS origin) AS best")
    start_nodes = _semi_join(start_nodes.join(components, "node"), unsettled, _SCOPE)
    frontier, rows_written = materialize_counted(start_nodes)

    edges = arcs.selectExpr("node", "next", "1 AS length")
    jumps = arcs.selectExpr(
        "node", "next", "1 AS length", "next AS first", "node AS last"
    )
    chain_nodes = (
        arcs.groupBy("node").count().filter("count = 2").join(components, "node")
    )
    chain_nodes = materialize(
        _semi_join(chain_nodes, frontier, ["component"]).select("node")
    )
    visited = [frontier]
    results = []
    candidates = _expand_frontier(frontier, edges)
    for iteration in count(1):
        known_paths = union_by_name(*visited)
        if rows_written >= PREFILTER_FROM_ROWS:
            known_paths = prefilter_by_keys(known_paths, candidates, key=_VISIT)
        frontier, improved_count = materialize_counted(
            _improvements(candidates, known_paths)
        )
        if not improved_count:
            break
        visited.append(frontier)
        rows_written += improved_count
        if iteration >= 8 and iteration.bit_count() == 1:
            # All paths of at most `iteration` hops have been found.
            reached = _keep_shortest_paths(
                union_by_name(*visited).join(unsettled, _VISIT, "left_semi")
            )
            results.append(materialize(reached.filter(col("best.hops") <= iteration)))
            unsettled = materialize(unsettled.join(results[-1], _VISIT, "left_anti"))
            visited = [
                materialize(
                    _keep_shortest_paths(
                        _semi_join(union_by_name(*visited), unsettled, _SCOPE)
                    )
                )
            ]
            frontier = materialize(_semi_join(frontier, unsettled, _SCOPE))
            active_nodes = _semi_join(components, frontier, ["component"])
            edges = materialize(lookup_join(edges, active_nodes, ["node"], "left_semi"))
        candidates = _expand_frontier(frontier, edges)
        if (
            jumps is not None
            and (jumps := _double_jumps(jumps, chain_nodes)) is not None
        ):
            candidates = union_by_name(
                candidates, _expand_frontier(union_by_name(*visited), jumps)
            )
            edges = union_by_name(edges, jumps.select(*edges.columns))
    results.append(
        _keep_shortest_paths(
            union_by_name(*visited).join(unsettled, _VISIT, "left_semi")
        )
    )
    return union_by_name(*results).select(*_VISIT, "best.*")


def _semi_join(rows: DataFrame, other: DataFrame, key: list[str]) -> DataFrame:
    return lookup_join(rows, other.select(*key).distinct(), key, "left_semi")


def _expand_frontier(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    return lookup_join(edges, frontier, ["node"], "inner").selectExpr(
        "next AS node",
        *_SCOPE,
        "(best.hops + length AS hops, best.origin AS origin) AS best",
    )


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("node", *_SCOPE).agg(F.min("best").alias("best"))


def _improvements(candidates: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Return the best candidate per node and search if it is new or improves on the known path."""
    return (
        union_by_name(candidates, known_paths.withColumnRenamed("best", "rival"))
        .groupBy("node", *_SCOPE)
        .agg(F.min("best").alias("best"), F.min("rival").alias("rival"))
        .filter("rival IS NULL OR best < rival")
        .drop("rival")
    )


def _double_jumps(jumps: DataFrame, chain_nodes: DataFrame) -> DataFrame | None:
    """Double jump lengths by joining consecutive jumps along chains. Return None if none remain.

    `first` is the node after a jump's start, and `last` is the node before its end.
    """
    next_jumps = lookup_join(jumps, chain_nodes, ["node"], "left_semi")
    next_jumps = next_jumps.select(
        col("node").alias("next"), struct("*").alias("onward")
    )
    doubled, jump_count = materialize_counted(
        lookup_join(jumps, next_jumps, ["next"], "inner")
        .filter("onward.first != last AND onward.next != node")
        .selectExpr(
            "node", "onward.next", "2 * length AS length", "first", "onward.last"
        )
    )
    return doubled if jump_count else None
