"""Joins, running aggregates and row numbering that stay parallel under data skew.

A placeholder phone or a missing document number can account for a third of a table. Grouped
aggregates tolerate this because Spark partially aggregates before the shuffle. Joins and windows
do not, so any join or window with unbounded group sizes goes through this module.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_arrays,
    pmod,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tilltrace.operators.frames import union_by_name
from tilltrace.session import get_shuffle_partitions
from tilltrace.sinks.folders import materialize

# Session config key and default for the row count at which a group is considered hot.
HOT_GROUP_ROWS_CONF = "spark.tilltrace.hotGroupRows"
HOT_GROUP_ROWS = 20_000

SLICE = "slice"
IS_FACT = "is_fact"

_SAMPLES_PER_HOT_GROUP = 50
_ROUTE = "_route"
_SALT = "_salt"
_GROUP = "_group"


def _get_hot_group_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(HOT_GROUP_ROWS)))


def _detect_hot_groups(df: DataFrame, group_cols: Sequence[str]) -> dict[int, int]:
    """Map each hot group's hash to the number of tasks to spread it over, largest group first.

    Sizes are estimated from a sample, which affects only the execution plan, never the result.
    At most as many groups as shuffle partitions are returned, since any other group is smaller
    than an average partition.
    """
    threshold = _get_hot_group_threshold(df)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, _SAMPLES_PER_HOT_GROUP / threshold)
    sample_threshold = fraction * threshold
    largest_groups = (
        df.select(*group_cols)
        .sample(fraction, seed=0)
        .groupBy(xxhash64(*group_cols))
        .count()
        .filter(col("count") >= sample_threshold)
        .orderBy(desc("count"))
        .take(num_partitions)
    )
    return {
        group_hash: min(num_partitions, math.ceil(count / sample_threshold))
        for group_hash, count in largest_groups
    }


def _salt_hot_keys(
    facts: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Salt the keys that are hot in `facts`, and return both sides with the new join keys.

    Only lookup rows with hot keys are replicated. The salt is the sum of a row hash, which spreads
    a key concentrated in one input partition, and the partition id, which spreads exact
    duplicates. Both are stable across task retries.
    """
    hot_groups = _detect_hot_groups(facts, on)
    if not hot_groups:
        return facts, lookup_df, on
    key_hash = xxhash64(*on)
    hot_hashes = list(hot_groups)
    tasks_by_hash = map_from_arrays(lit(hot_hashes), lit(list(hot_groups.values())))
    num_salts = when(key_hash.isin(hot_hashes), tasks_by_hash[key_hash]).otherwise(1)
    scalar_cols = [name for name, dtype in facts.dtypes if "<" not in dtype]
    salt_hash = F.hash(*on, *scalar_cols).cast("long") + spark_partition_id()
    return (
        facts.withColumn(_SALT, pmod(salt_hash, num_salts).cast("int")),
        lookup_df.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1))),
        [*on, _SALT],
    )


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join possibly skewed facts to a lookup table with a small, bounded number of rows per key.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    the skewed fact partitions. However, it splits only when both sides come directly from a
    shuffle, not when the join reuses the partitioning of the aggregate that built the lookup
    table. Adding a key hash to the join keys prevents that reuse. It also lets the sort compare
    one integer instead of several strings.
    """
    fact_types = dict(facts.dtypes)
    lookup_types = dict(lookup_df.dtypes)
    if mismatched_keys := [
        name for name in on if fact_types[name] != lookup_types[name]
    ]:
        raise TypeError(
            f"the keys {mismatched_keys} have different types, and so different hashes"
        )
    # Seed the hash per table so that consecutive lookup joins do not share a partitioning either.
    routing_hash = xxhash64(lit(",".join(lookup_types)), *on)
    facts = facts.withColumn(_ROUTE, routing_hash)
    lookup_df = lookup_df.withColumn(_ROUTE, routing_hash)
    if nulls_match:
        key = struct(*on)
        facts = facts.withColumn(_GROUP, key)
        lookup_df = lookup_df.withColumn(_GROUP, key).drop(*on)
        on = [_GROUP]
    return facts.join(lookup_df, [_ROUTE, *on], how).drop(_ROUTE, _GROUP)


def salted_lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Detect and salt hot keys, then run `lookup_join`. Scans `facts` twice.

    AQE alone measures skew in compressed bytes, so it underestimates skew from duplicate rows.
    """
    return lookup_join(*_salt_hot_keys(facts, lookup_df, on), how, nulls_match).drop(
        _SALT
    )


def interleave(
    facts: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, Sequence[str]]:
    """Union facts, flagged by `IS_FACT`, with a lookup table that has a bounded row count per key.

    Returns the union and the columns to partition a window by. Each fact's window partition has
    all lookup rows for its key, but not necessarily all other facts, because hot keys are salted.
    Ordering that window by time gives an as-of join in one shuffle with no join fan-out. Scans
    `facts` twice.
    """
    facts, lookup_df, on = _salt_hot_keys(facts, lookup_df, on)
    return union_by_name(facts.withColumn(IS_FACT, lit(True)), lookup_df), on


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of `value` whose partial results can be merged."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]

    @classmethod
    def max(cls, value: Column | str) -> MergeableAggregate:
        """Aggregate to the maximum non-null value, or null if there is none."""
        return cls(value, F.max, greatest)

    @classmethod
    def min(cls, value: Column | str) -> MergeableAggregate:
        """Aggregate to the minimum non-null value, or null if there is none."""
        return cls(value, F.min, least)

    @classmethod
    def sum(cls, value: Column | str) -> MergeableAggregate:
        """Aggregate to the sum of the non-null values, or 0 if there are none."""
        return cls(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


def split_hot_groups(
    df: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split a materialized DataFrame into regular groups and hot groups (None if none are hot)."""
    hot_groups = _detect_hot_groups(df, group_cols)
    is_hot = xxhash64(*group_cols).isin(list(hot_groups))
    return (df.filter(~is_hot), df.filter(is_hot)) if hot_groups else (df, None)


def add_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    before: Mapping[str, MergeableAggregate] | None = None,
    after: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add aggregates over the rows strictly `before` and strictly `after` each row of a group.

    `group_cols` and `order_cols` together must uniquely identify a row. Regular groups use a plain
    window. Hot groups are range-partitioned into evenly sized, contiguous slices. Their window
    runs within each slice, and the result is merged with the other slices' partial aggregates.
    The table of partial aggregates has at most two rows per shuffle partition, so it can be
    broadcast.

    The result has a `SLICE` column, which is non-decreasing in each group's sort order.
    """
    before, after = before or {}, after or {}
    aggregates = {**before, **after}

    def aggregate_over_window(
        name: str,
        value: Column | str,
        partition_cols: list[str],
        sort_cols: Sequence[str],
    ) -> Column:
        direction = asc if name in before else desc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, sort_cols))
        return (
            aggregates[name]
            .aggregate(value)
            .over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    def merge_partials(name: str, other_slices_agg: Column) -> Column:
        agg = aggregates[name]
        return agg.merge(
            aggregate_over_window(name, agg.value, [*group_cols, SLICE], order_cols),
            other_slices_agg,
        ).alias(name)

    regular_df, hot_df = split_hot_groups(materialize(df), group_cols)
    regular_df = regular_df.withColumn(SLICE, lit(0))
    result = regular_df.select(
        "*", *(merge_partials(name, lit(None)) for name in aggregates)
    )
    if hot_df is None:
        return result

    # Range boundaries are sampled, so materialize the slices to keep them stable.
    sliced_df = materialize(
        hot_df.repartitionByRange(
            get_shuffle_partitions(df.sparkSession), *group_cols, *order_cols
        ).withColumn(SLICE, spark_partition_id())
    ).withColumn(_GROUP, struct(*group_cols))
    cross_slice_aggs = (
        sliced_df.groupBy(_GROUP, SLICE)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        .select(
            _GROUP,
            SLICE,
            *(
                aggregate_over_window(n, n, [_GROUP], [SLICE]).alias(f"_{n}")
                for n in aggregates
            ),
        )
    )
    return result.union(
        sliced_df.join(broadcast(cross_slice_aggs), [_GROUP, SLICE]).select(
            *regular_df.columns,
            *(merge_partials(name, col(f"_{name}")) for name in aggregates),
        )
    )


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Counts above the hot-group threshold are split into chunks and repartitioned, so that no single
    task explodes the whole count.
    """
    chunk_size = _get_hot_group_threshold(df)
    first_index = lit(1).cast("long")
    is_hot = col(count_col) > chunk_size
    hot_chunks = (
        df.filter(is_hot)
        .withColumn(
            "_start", explode(sequence(first_index, count_col, lit(chunk_size)))
        )
        .repartition(get_shuffle_partitions(df.sparkSession), *df.columns, "_start")
    )
    indices = sequence(
        "_start", least(col("_start") + (chunk_size - 1), col(count_col))
    )
    chunks = df.filter(~is_hot).withColumn("_start", first_index).union(hot_chunks)
    return chunks.withColumn(index_col, explode(indices)).drop("_start", count_col)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    output_col: str,
    ranged: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Number the rows of each group from 1, like `row_number`, for groups of any size.

    Rows that tie on `group_cols` and `order_cols` must be exact duplicates. In hot groups they are
    collapsed to a count and expanded again at the end, which avoids a random tie-breaker that
    could change on retry.

    If `ranged`, groups are range-partitioned evenly across tasks, so the result can be written
    partitioned by the first group column without another shuffle. The input is scanned several
    times, so it is materialized first unless `stored` indicates that it already is.
    """
    regular_df, hot_df = split_hot_groups(df if stored else materialize(df), group_cols)
    if ranged:
        regular_df = regular_df.repartitionByRange(*group_cols)
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    result = regular_df.withColumn(output_col, row_number().over(window).cast("long"))
    if hot_df is None:
        return result
    duplicate_counts = hot_df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    with_offsets = add_running_aggregates(
        duplicate_counts,
        group_cols,
        order_cols,
        before={"_earlier": MergeableAggregate.sum("_copies")},
    )
    expanded_df = repeat_rows(with_offsets, "_copies", "_copy")
    return result.union(expanded_df.select(*df.columns, col("_earlier") + col("_copy")))
