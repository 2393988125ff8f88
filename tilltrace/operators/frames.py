"""DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, grouping, when

from tilltrace.rules import TOTAL_LABEL


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    Combining several record types in one DataFrame lets one aggregation replace a chain of joins.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_totals(
    df: DataFrame, dimensions: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate `measures` over a cube of `dimensions`, with 'ALL' in the rolled-up columns."""
    labels = {
        f"_{name}": when(grouping(name) == 1, TOTAL_LABEL).otherwise(col(name))
        for name in dimensions
    }
    columns = {**labels, **measures}
    cube = df.cube(*dimensions).agg(
        *(expr.alias(name) for name, expr in columns.items())
    )
    return cube.select(*columns).toDF(*dimensions, *measures)
