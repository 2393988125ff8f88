"""Build sketches for a few large groups without overloading the final merge task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    spark_partition_id,
    xxhash64,
)

_NUM_MERGE_BUCKETS = 256

# 2^14 registers: 16 KiB per sketch and a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


@dataclass(frozen=True)
class MergeableAggregate:
    """A partial aggregate over rows, paired with the aggregate that merges its results."""

    build: Column
    merge: Callable[[str], Column]


def row_count() -> MergeableAggregate:
    """Return an aggregate for the exact row count."""
    return MergeableAggregate(count("*"), F.sum)


def distinct_sketch(column: str) -> MergeableAggregate:
    """Return a HyperLogLog aggregate of a non-null column, hashed first so '' is not skipped."""
    return MergeableAggregate(
        hll_sketch_agg(xxhash64(column), _HLL_LG_CONFIG_K), hll_union_agg
    )


def estimate_distinct_count(sketch: Column | str) -> Column:
    """Estimate the distinct count from a `distinct_sketch`, independent of input order.

    The estimate of an unmerged sketch depends on insertion order. A union with itself removes
    that dependency without changing the registers.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def aggregate_in_two_stages(
    df: DataFrame, group_columns: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Compute the named aggregates in two stages, returning one row per group.

    A plain aggregation shuffles one sketch from every input task to a single task per group,
    which can be gigabytes for a large table. Here input partitions are assigned to a fixed number
    of buckets that merge in parallel, so the final task receives one sketch per bucket.
    """
    bucket = (spark_partition_id() % _NUM_MERGE_BUCKETS).alias("lane")
    return (
        df.select("*", bucket)
        .groupBy(*group_columns, "lane")
        .agg(*(aggregate.build.alias(name) for name, aggregate in aggregates.items()))
        .groupBy(*group_columns)
        .agg(
            *(
                aggregate.merge(name).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
    )
