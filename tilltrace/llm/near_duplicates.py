"""Near-duplicate detection using bottom-k sketches of word shingles.

1. Reduce each shingle set to its k smallest hashes. Documents with identical sets become one node.
2. Build an inverted index from hashes to nodes. Short posting lists give the sketch overlaps, and
   the sketch of a pair's union estimates its Jaccard similarity.
3. Verify candidate pairs against their full shingle sets, and compute connected components from
   the resulting edges.

Long posting lists are never expanded into pairs. This can only miss an edge between two *crowded*
nodes, whose sketch hashes are mostly in long lists: members of a large near-duplicate cluster, or
texts that are mostly boilerplate. The `crowds` module generates all relevant candidate pairs for
those nodes, which are also filtered by estimated similarity before verification.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from tilltrace.llm import crowds
from tilltrace.llm.corpus import (
    ROW_KEY_SCHEMA,
    row_key_to_doc_id,
    map_texts,
    pack_columns,
    row_key,
    select_texts,
    unpack_columns,
    join_texts,
)
from tilltrace.llm.words import WHITESPACE, TokenizedBatch, to_list_array
from tilltrace.operators.graphs import connected_components, relabel_components
from tilltrace.operators.skew import lookup_join
from tilltrace.sinks.folders import (
    materialize,
    materialize_counted,
    materialize_with_cleanup,
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. Words are split on ASCII whitespace, with A-Z lowercased.

    Attributes:
        shingle_words: the number of words per shingle. A shorter text forms a single shingle.
        threshold: the minimum Jaccard similarity of a near-duplicate pair.
        sketch_size: the number of hashes kept per shingle set.
        miss_rate: the allowed false negative probability for a pair exactly at the threshold. It
            determines how far below the threshold an estimate may fall and still be verified.
        short_list: the maximum length of a posting list that is expanded into pairs. It only
            affects performance.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-9
    short_list: int = 16

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle needs a word"
            )
        if not self.least_matches:
            raise ValueError("the sketch is too small for this threshold and miss rate")

    @property
    def least_matches(self) -> int:
        """The minimum number of shared hashes in a pair's union sketch, given `miss_rate`."""
        k, p = self.sketch_size, self.threshold
        probabilities = (math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(tail <= self.miss_rate for tail in accumulate(probabilities))

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check the Jaccard threshold exactly, given the set sizes and their intersection size."""
        ratio, overlap = self.ratio, overlap.cast("long")
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Returns `doc_id`, `n_shingles`, `component_id`, `kept` and `component_size` (in rows) for each
    input row. The document with the smallest id (nulls last) is marked `kept` and provides the
    `component_id`; ties between texts with the same id are broken by hash.

    Null texts and texts without words have no shingles and match nothing. Long texts are not
    truncated, and duplicate rows are preserved. Other columns are ignored. Empty input produces
    empty output.
    """
    return row_key_to_doc_id(
        materialize_with_cleanup(
            docs.sparkSession, lambda: _build_duplicate_groups(docs, config)
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per `group_near_duplicates` component, preserving all columns."""
    kept_keys = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _build_duplicate_groups(docs, config).filter("kept").select("row"),
    )
    # Rows with the same key are deduplicated map-side, before the shuffle the join needs anyway.
    row_number = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    deduplicated = (
        pack_columns(docs, row_key()).withColumn("copy", row_number).filter("copy = 1")
    )
    return unpack_columns(deduplicated.join(kept_keys, "row", "left_semi"))


def _build_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    # The generated ids only identify nodes, and are stable once materialized.
    sketches_with_ids = _compute_sketches(select_texts(docs), config).withColumn(
        "node", monotonically_increasing_id()
    )
    sketches = materialize(sketches_with_ids)
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(struct("node", "row", "size", "sketch")).alias("first"))
        .select("digest", "first.*")
    )
    digest_components = relabel_components(
        nodes.select("digest", col("node").alias("component")),
        _find_components(nodes, docs, config),
    )
    # A text without words has no component, so group it by its own row key.
    group_key = struct("component", when(col("size") == 0, col("row")).alias("alone"))
    members = lookup_join(
        sketches.select("row", "size", "digest"), digest_components, ["digest"]
    )
    members = materialize(members.select("row", "size", group_key.alias("group")))
    canonical_row = F.min(struct(col("row.doc_id").isNull(), "row"))["row"]
    groups = members.groupBy("group").agg(
        canonical_row.alias("first"), count("*").alias("rows")
    )
    return lookup_join(members, groups, ["group"], "inner").selectExpr(
        "row",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "row = first AS kept",
        "rows AS component_size",
    )


def _find_components(
    nodes: DataFrame, docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the connected component of every node with at least one edge."""
    postings = materialize(_shared_postings(nodes, config))
    pairs = materialize(
        _estimated(_find_candidate_pairs(postings, config), nodes, config)
    )
    candidate_nodes = (
        pairs.selectExpr("explode(array(a, b)) AS node", "false AS crowded")
        .union(postings.filter("in_long_lists >= needed").selectExpr("node", "true"))
        .groupBy("node")
        .agg(F.max("crowded").alias("crowded"))
        .join(nodes.select("node", "row"), "node")
    )
    shingle_sets = materialize(
        _compute_shingle_sets(join_texts(materialize(candidate_nodes), docs), config)
    )

    crowded_sets = shingle_sets.filter("crowded")
    sketches = crowded_sets.withColumn(
        "sketch", F.slice("shingles", 1, config.sketch_size)
    )
    prefixes = materialize(crowds.prefixes(crowded_sets, config.reached))
    hub_pairs = crowds.pairs_with_hubs(prefixes, config.reached)
    pairs = pairs.union(_estimated(hub_pairs, sketches, config))
    components = connected_components(
        materialize(_verified(pairs, shingle_sets, config))
    )

    cross_pairs = crowds.pairs_across_components(
        prefixes,
        shingle_sets,
        components,
        config.reached,
        config.ratio,
        config.short_list,
    )
    cross_pairs, n_pairs = materialize_counted(
        _estimated(cross_pairs, sketches, config)
    )
    if n_pairs:
        cross_edges = _verified(cross_pairs, shingle_sets, config).select(
            "component_a", "component_b"
        )
        cross_edges, n_pairs = materialize_counted(
            cross_edges.distinct().toDF("a", "b")
        )
    if not n_pairs:
        return components
    merged = connected_components(cross_edges)
    return relabel_components(components, merged).union(merged).distinct()


def _shingle_sets(batch: pa.RecordBatch, config: SimilarityConfig) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    digests, offsets = TokenizedBatch(batch["text"], WHITESPACE).shingles(
        config.shingle_words
    )
    sorted_hashes = (np.sort(digests[start:stop]) for start, stop in pairwise(offsets))
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_hashes
    ]


def _to_list_array(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(np.concatenate(arrays), np.cumsum([0, *map(len, arrays)]))


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = _shingle_sets(batch, config)
        return {
            "row": batch["row"],
            "size": [len(hashes) for hashes in shingle_sets],
            "digest": [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ],
            "sketch": _to_list_array(
                [hashes[: config.sketch_size] for hashes in shingle_sets]
            ),
        }

    return map_texts(
        texts,
        sketch_batch,
        f"{ROW_KEY_SCHEMA}, size bigint, digest binary, sketch array<bigint>",
    )


def _compute_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> dict:
        shingles = _to_list_array(_shingle_sets(batch, config))
        return {
            "node": batch["node"],
            "crowded": batch["crowded"],
            "shingles": shingles,
        }

    return map_texts(
        texts, shingle_batch, "node bigint, crowded boolean, shingles array<bigint>"
    )


def _shared_postings(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the postings of shared hashes, for nodes with enough of them to have a match."""
    postings = nodes.select("node", "size", explode("sketch").alias("value"))
    list_lengths = postings.groupBy("value").count().filter("count > 1")
    is_long = (col("count") > config.short_list).alias("is_long")
    shared = lookup_join(
        postings, list_lengths.select("value", is_long), ["value"], "inner"
    )
    k = config.sketch_size
    node_window = Window.partitionBy("node")
    return shared.select(
        "*",
        ceil(least("size", lit(k)) * config.least_matches / k).alias("needed"),
        count("*").over(node_window).alias("in_any_list"),
        count_if("is_long").over(node_window).alias("in_long_lists"),
    ).filter("in_any_list >= needed")


def _find_candidate_pairs(postings: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Generate pairs from short posting lists, pruned by set size and possible sketch overlap."""
    members = sort_array(
        collect_list(struct("node", "size", "needed", "in_long_lists"))
    )
    sizes = col("a.size"), col("b.size")
    required_overlap = "greatest(a.needed, b.needed) - least(a.in_long_lists, b.in_long_lists) AS missing"
    return (
        postings.filter("NOT is_long")
        .groupBy("value")
        .agg(members.alias("members"))
        .select("members", posexplode("members").alias("place", "b"))
        .select("b", explode(F.slice("members", 1, "place")).alias("a"))
        .filter(config.reached(least(*sizes), *sizes))
        .selectExpr("a.node AS a", "b.node AS b", required_overlap)
        .groupBy("a", "b", "missing")
        .count()
        .filter("count >= missing")
        .select("a", "b")
    )


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a (node, value) table to both sides of each pair, adding `of_a` and `of_b`."""
    for side in ("a", "b"):
        pairs = lookup_join(pairs, values.toDF(side, f"of_{side}"), [side], "inner")
    return pairs


def _estimated(
    pairs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Filter pairs by Jaccard similarity estimated from the bottom-k sketch of their union."""
    k = config.sketch_size
    union_sketch = F.slice(sort_array(array_union("of_a", "of_b")), 1, k)
    n_matches = F.size(array_intersect(union_sketch, array_intersect("of_a", "of_b")))
    is_candidate = n_matches * k >= F.size(union_sketch) * config.least_matches
    return (
        _join_pair_values(pairs, nodes.select("node", "sketch"))
        .filter(is_candidate)
        .select(*pairs.columns)
    )


def _verified(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    overlap = F.size(array_intersect("of_a", "of_b"))
    is_match = config.reached(overlap, F.size("of_a"), F.size("of_b"))
    return (
        _join_pair_values(pairs, shingle_sets.select("node", "shingles"))
        .filter(is_match)
        .select(*pairs.columns)
    )
