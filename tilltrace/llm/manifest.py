"""Merkle manifests: a root digest for a dataset and a short inclusion proof for each document.

Each source has a Merkle tree over its documents, and their roots (subroots) are the leaves of a
top-level tree. Given a trusted root, any document can be verified without reading the others, and a
source differs between two releases exactly when its subroot does. All digests are SHA-256 in
lowercase hex.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    lit,
    octet_length,
    sha2,
)

from tilltrace.llm.corpus import pack_columns, spread, unpack_columns
from tilltrace.llm.sweeps import PROOF_SCHEMA, sweep_down, sweep_up
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import lookup_join, number_rows
from tilltrace.sinks.folders import materialize_with_cleanup


@dataclass(frozen=True)
class MerkleTreeConfig:
    """The columns a manifest covers and the settings for building its trees.

    Attributes:
        fields: the columns hashed into each leaf, in order.
        arity: number of children per node. The last node of a level may have as few as one.
        block_nodes: approximate maximum nodes a task processes at once. Affects performance only.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    arity: int = 3
    block_nodes: int = 4096

    def __post_init__(self) -> None:
        if not self.fields or not 2 <= self.arity <= self.block_nodes:
            raise ValueError(
                "a leaf needs a field, and arity must be from 2 to block_nodes"
            )

    @property
    def band_levels(self) -> int:
        """The number of tree levels computed in one pass over a block."""
        return int(math.log(self.block_nodes + 0.5, self.arity))

    def leaf(self, overrides: Mapping[str, Column] | None = None) -> Column:
        """Hash a row, encoding each field as '<UTF-8 length>:<text>', or '-' if null."""
        values = (
            (overrides or {}).get(name, col(name)).cast("string")
            for name in self.fields
        )
        encoded = (
            concat(octet_length(value).cast("string"), lit(":"), value)
            for value in values
        )
        return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def build_manifest(
    docs: DataFrame, config: MerkleTreeConfig = MerkleTreeConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `position`, `leaf`, `subroot`, `root` and `proof`.

    `position` is the leaf's index within its source, sorted by ID (nulls first) and then by digest.
    Sources are sorted by their UTF-8 bytes, nulls first. The root of a single-leaf tree is that
    leaf. A proof lists the siblings `before` and `after` the path at each level, from leaf to root.

    Null hashes differently from any string, including the empty one, and long texts are not
    truncated. Each duplicate row gets its own leaf. Columns outside the config are not read, and
    empty input produces empty output. Only digests are shuffled, and a source need not fit in a
    single task.
    """
    return _manifest(docs, config)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""

    def hash_parent(digest: Column, siblings: Column) -> Column:
        return sha2(concat_ws("", siblings["before"], digest, siblings["after"]), 256)

    return aggregate(proof, leaf, hash_parent)


def verify_copy(
    docs: DataFrame,
    manifest_df: DataFrame,
    root: str,
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Add `verified`, which is true if the manifest proves the row's inclusion under `root`.

    `docs` may be any subset of the dataset, and the manifest itself need not be trusted. Other
    columns pass through.
    """
    verified_df = manifest_df.filter(fold_proof(col("leaf"), col("proof")) == root)
    verified_df = verified_df.select("leaf", lit(True).alias("verified")).distinct()
    joined_df = lookup_join(
        pack_columns(docs, config.leaf().alias("leaf")), verified_df, ["leaf"]
    )
    return unpack_columns(joined_df.fillna(False, ["verified"]), "verified")


def compare_releases(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two stored manifests that cover the same fields, by `source` and `doc_id`.

    `change` is 'added', 'removed' or 'changed'; `old_rows` and `new_rows` count the document's
    leaves. A document that moves between sources is removed from one and added to the other, and an
    extra duplicate row counts as a change. Null IDs and sources are treated as ordinary values, and
    either manifest may be empty. No text is read, and most leaves of sources with unchanged
    subroots are filtered out before the shuffle.
    """
    key_cols = ["source", "doc_id"]
    is_new = col("is_new")
    combined_df = union_by_name(
        old_df.withColumn("is_new", lit(False)), new_df.withColumn("is_new", lit(True))
    )
    leaves_df = combined_df.select(*key_cols, "subroot", "leaf", "is_new")
    counts = count_if(~is_new).alias("old_rows"), count_if(is_new).alias("new_rows")
    counts_differ = col("old_rows") != col("new_rows")
    changed_trees_df = (
        leaves_df.groupBy("source", "subroot").agg(*counts).filter(counts_differ)
    )
    change_expr = "if(old_rows = 0, 'added', if(new_rows = 0, 'removed', 'changed'))"
    return (
        prefilter_by_keys(leaves_df, changed_trees_df, key=["subroot"])
        .groupBy(*key_cols, "leaf")
        .agg(*counts)
        .groupBy(*key_cols)
        .agg(
            F.sum("old_rows").alias("old_rows"),
            F.sum("new_rows").alias("new_rows"),
            bool_or(counts_differ).alias("differs"),
        )
        .filter("differs")
        .select(*key_cols, expr(change_expr).alias("change"), "old_rows", "new_rows")
    )


def audit_edits(
    docs: DataFrame,
    edits: Mapping[str, Column],
    config: MerkleTreeConfig = MerkleTreeConfig(),
) -> DataFrame:
    """Build the manifest of the original rows and verify each row with `edits` applied.

    `folded_root` is the root computed from the edited row and the original proof. `verified` is
    true if it equals `root`, meaning the edits left the row unchanged.
    """
    if unknown_fields := edits.keys() - set(config.fields):
        raise ValueError(f"the manifest does not cover {sorted(unknown_fields)}")
    manifest_df = _manifest(docs, config, config.leaf(edits).alias("edited_leaf"))
    audit_df = manifest_df.withColumn(
        "folded_root", fold_proof(col("edited_leaf"), col("proof"))
    )
    return audit_df.withColumn("verified", col("folded_root") == col("root"))


def _manifest(
    docs: DataFrame, config: MerkleTreeConfig, *extra_cols: Column
) -> DataFrame:
    tree_params = config.arity, config.band_levels
    leaves_df = spread(docs).select(
        col("source").cast("string").alias("tree"),
        col("doc_id").cast("long").alias("doc_id"),
        config.leaf().alias("digest"),
        *extra_cols,
    )
    source_levels = sweep_up(_index_nodes(leaves_df), *tree_params)
    subroots_df = source_levels[-1].selectExpr("'' AS tree", "tree AS source", "digest")
    dataset_levels = sweep_up(_index_nodes(subroots_df, stored=True), *tree_params)

    root_df = dataset_levels[-1].selectExpr(
        "tree", "digest AS root", f"CAST(array() AS {PROOF_SCHEMA}) AS proof"
    )
    subroots_df = sweep_down(dataset_levels, root_df, *tree_params)
    subroots_df = subroots_df.selectExpr(
        "source AS tree", "digest AS subroot", "root", "proof"
    )
    return sweep_down(source_levels, subroots_df, *tree_params).selectExpr(
        "doc_id",
        "tree AS source",
        "index AS position",
        "digest AS leaf",
        "subroot",
        "root",
        "proof",
        *leaves_df.columns[3:],
    )


def _index_nodes(nodes_df: DataFrame, stored: bool = False) -> DataFrame:
    """Materialize nodes with a zero-based `index` per `tree`, ordered by all other columns."""

    def add_index() -> DataFrame:
        numbered_df = number_rows(
            nodes_df, ["tree"], nodes_df.columns[1:], "index", stored=stored
        )
        return numbered_df.withColumn("index", col("index") - 1)

    return materialize_with_cleanup(nodes_df.sparkSession, add_index)
