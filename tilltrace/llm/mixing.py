"""Weighted sampling of a training mix, with token budgets per domain, language and source."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    least,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tilltrace.llm.corpus import (
    join_by_size,
    pack_columns,
    row_key,
    spread,
    unpack_columns,
    text_or_empty,
)
from tilltrace.llm.words import WHITESPACE_WORD_PATTERN
from tilltrace.sinks.folders import materialize, materialize_counted

# Node name used when a level column is null.
UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixConfig:
    """Hierarchical sampling weights and the total token budget for a training mix.

    Attributes:
        weights: each node's weight relative to its siblings, keyed by path, such as ("web", "en").
            A wildcard path like ("*", "en") matches that name under any parent. A weight of 0
            excludes the node.
        default_weight: the weight of nodes not listed in `weights`.
        levels: the columns that define the hierarchy, from root to leaf.
        tokens: the total token budget. Defaults to the token count of the corpus.
        max_epochs: the maximum number of passes over a leaf. May be fractional.
        seed: the random seed for the document order in each epoch.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0
    levels: Sequence[str] = ("domain", "lang", "source")
    tokens: int | None = None
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = [
            *self.weights.values(),
            self.default_weight,
            self.max_epochs,
            self.tokens or 0,
        ]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "weights, tokens and epochs must be finite and not negative"
            )
        if not all(
            0 < len(path) <= len(self.levels) for path in [self.levels, *self.weights]
        ):
            raise ValueError("a path needs one name for each level down to its node")


def mix_sources(
    docs: DataFrame, config: MixConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Sample a training mix, returning one row per sampled document and zero-based `epoch`.

    Each leaf's documents are ordered by epoch and then by a seeded per-epoch hash, and the shortest
    prefix that meets the leaf's budget is selected. Documents are never truncated, so the last one
    may exceed the budget. Sort by `epoch` and `draw` to recover the sampling order. The result is
    deterministic for a given seed, regardless of partitioning.

    `n_tokens` is each document's token count (its word count by default) and is added as a column.
    Documents without tokens are never sampled. Duplicate rows all count toward the budget and are
    sampled together. A null domain, language or source maps to the node 'unknown'. Other columns
    pass through unless an added column has the same name. Empty input produces empty output.
    """
    packed = _pack_with_token_counts(docs, config, n_tokens)
    token_counts = materialize(packed.drop("doc")).filter("n_tokens > 0")
    budgets, n_leaves = materialize_counted(_compute_budgets(token_counts, config))
    plan = budgets.selectExpr(
        "leaf", "documents", "budget div tokens AS epochs", "budget % tokens AS rest"
    )
    cutoffs = _find_sampling_cutoffs(
        token_counts, plan.filter("rest > 0"), n_leaves, config
    )
    plan = materialize(plan.select("leaf", "epochs").join(cutoffs, "leaf", "left"))

    in_partial_epoch = _sampling_hash(config, col("epochs")) <= col("last_draw")
    n_epochs = col("epochs") + when(in_partial_epoch, 1).otherwise(0)
    epochs = when(
        (col("n_tokens") > 0) & (n_epochs > 0), sequence(lit(0), n_epochs - 1)
    )
    sampled = join_by_size(packed, plan, n_leaves, "leaf", "inner").withColumn(
        "epoch", explode(epochs)
    )
    sampled = sampled.withColumn("draw", _sampling_hash(config, col("epoch")))
    return unpack_columns(sampled, "n_tokens", "epoch", "draw")


def leaf_budgets(
    docs: DataFrame, config: MixConfig, n_tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's `documents`, `tokens` and the `budget` that `mix_sources` would use."""
    token_counts = materialize(
        _pack_with_token_counts(docs, config, n_tokens).drop("doc")
    ).filter("n_tokens > 0")
    level_cols = (
        col("leaf")[depth].alias(level) for depth, level in enumerate(config.levels)
    )
    return _compute_budgets(token_counts, config).select(
        *level_cols, "documents", "tokens", "budget"
    )


def _pack_with_token_counts(
    docs: DataFrame, config: MixConfig, n_tokens: Column | None
) -> DataFrame:
    if n_tokens is None:
        n_tokens = regexp_count(text_or_empty(), lit(WHITESPACE_WORD_PATTERN))
    level_cols = (
        coalesce(col(level).cast("string"), lit(UNKNOWN)) for level in config.levels
    )
    leaf = array(*level_cols).alias("leaf")
    return pack_columns(
        spread(docs), row_key(), leaf, n_tokens.cast("long").alias("n_tokens")
    )


def _sampling_hash(config: MixConfig, epoch: Column) -> Column:
    return xxhash64(lit(config.seed), epoch.cast("long"), "row")


def _node_weight(config: MixConfig, path: Column, depth: int) -> Column:
    """Return the weight of the node at `depth` along `path`."""
    configured = {
        key: float(weight)
        for key, weight in config.weights.items()
        if len(key) == depth
    }
    if not configured:
        return lit(float(config.default_weight))
    weights = map_from_arrays(
        lit([list(key) for key in configured]), lit(list(configured.values()))
    )
    wildcard_path = array(*[lit("*")] * (depth - 1), path[depth - 1])
    exact_weight = weights[F.slice(path, 1, depth)]
    return coalesce(
        exact_weight, weights[wildcard_path], lit(float(config.default_weight))
    )


def _compute_budgets(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Aggregate each subtree's token supply bottom-up, then allocate the budget top-down.

    A node gets less than its share only if its entire subtree is exhausted. A shortfall is
    therefore redistributed to its siblings first, and to an ancestor's siblings only once those
    are exhausted too.
    """
    leaves = materialize(
        token_counts.groupBy("leaf").agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    depths = range(1, len(config.levels) + 1)
    is_included = (
        array_min(
            array(*(_node_weight(config, col("leaf"), depth) for depth in depths))
        )
        > 0
    )
    supply = floor(col("tokens") * config.max_epochs)
    leaves = leaves.withColumn("supply", when(is_included, supply).otherwise(0))

    corpus_tokens, supply = (
        leaves.agg(F.sum("tokens"), F.sum("supply")).fillna(0).first()
    )
    total_budget = min(
        supply, corpus_tokens if config.tokens is None else config.tokens
    )
    budgets = None
    for depth in depths:
        children = (
            leaves.groupBy(F.slice("leaf", 1, depth).alias("path"))
            .agg(F.sum("supply").alias("supply"))
            .filter("supply > 0")
            .withColumn("weight", _node_weight(config, col("path"), depth))
            .withColumn("parent", F.slice("path", 1, depth - 1))
        )
        if budgets is None:
            budgets = _allocate_sibling_budgets(
                children.withColumn("to_share", lit(total_budget))
            )
        else:
            budgets = _allocate_sibling_budgets(
                children.join(budgets.toDF("parent", "to_share"), "parent")
            )
    return leaves.join(budgets.toDF("leaf", "budget"), "leaf", "left").fillna(
        0, ["budget"]
    )


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Allocate tokens to siblings in proportion to weight, capped by supply (water-filling).

    The window functions run over tree nodes, never over documents.
    """
    parent_window = Window.partitionBy("parent")
    supply_window = parent_window.orderBy(col("supply") / col("weight"), "path")
    preceding_supply = F.sum("supply").over(supply_window) - col("supply")
    remaining_weight = F.sum("weight").over(
        parent_window.orderBy(desc(col("supply") / col("weight")), desc("path"))
    )
    # Remaining budget per unit of weight, assuming all preceding siblings are exhausted.
    levels = children.withColumn(
        "level", (col("to_share") - preceding_supply) / remaining_weight
    )
    share = least(col("supply"), F.max("level").over(parent_window) * col("weight"))
    shares = levels.withColumn("share", share).withColumn("whole", floor("share"))
    # Distribute the tokens left after rounding down by the largest remainder method.
    rank = row_number().over(parent_window.orderBy(col("whole") - col("share"), "path"))
    rounds_up = rank <= col("to_share") - F.sum("whole").over(parent_window)
    return shares.select(
        "path", (col("whole") + rounds_up.cast("long")).alias("budget")
    )


def _find_sampling_cutoffs(
    token_counts: DataFrame, plan: DataFrame, n_leaves: int, config: MixConfig
) -> DataFrame:
    """Find the sampling hash at which each leaf meets its partial-epoch budget (`rest`).

    To avoid sorting all n documents in a leaf, token counts are summed over about sqrt(n) hash
    ranges. Only the range containing the cutoff, with about sqrt(n) documents, is then searched.
    """
    hashed = join_by_size(token_counts, plan, n_leaves, "leaf", "inner").withColumn(
        "draw", _sampling_hash(config, col("epochs"))
    )
    shift = expr("63 - int(log2(documents) / 2)")
    hashed = hashed.withColumn("range", call_function("shiftright", col("draw"), shift))
    cutoff_ranges = _find_cutoff_step(hashed, "range").withColumnRenamed(
        "range", "last_range"
    )
    candidates = join_by_size(
        hashed.drop("rest"), materialize(cutoff_ranges), n_leaves, "leaf", "inner"
    )
    cutoffs = _find_cutoff_step(candidates.filter("range = last_range"), "draw")
    return cutoffs.select("leaf", col("draw").alias("last_draw"))


def _find_cutoff_step(hashed: DataFrame, step_col: str) -> DataFrame:
    """Return the step where each leaf's cumulative tokens reach `rest`, and that step's budget."""
    steps = hashed.groupBy("leaf", "rest", step_col).agg(
        F.sum("n_tokens").alias("tokens")
    )
    preceding_tokens = F.sum("tokens").over(
        Window.partitionBy("leaf").orderBy(step_col)
    ) - col("tokens")
    steps = steps.withColumn("rest", col("rest") - preceding_tokens)
    return steps.filter("rest BETWEEN 1 AND tokens").select("leaf", step_col, "rest")
