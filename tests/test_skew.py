"""Tests that skew handling distributes hot keys across tasks without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from tests.building import (
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    new_session_with_conf,
)
from tests.comparing import assert_same_rows
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import (
    HOT_GROUP_ROWS_CONF,
    IS_FACT,
    SLICE,
    MergeableAggregate,
    interleave,
    lookup_join,
    number_rows,
    repeat_rows,
    add_running_aggregates,
    salted_lookup_join,
)

ROWS = 9000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with skew thresholds lowered to a few hundred rows or a few kilobytes."""
    return new_session_with_conf(
        spark,
        {
            HOT_GROUP_ROWS_CONF: "300",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        },
    )


@pytest.fixture(scope="module")
def lopsided(session) -> DataFrame:
    """Return skewed rows: 1/3 share a hot key, 1/6 have a null key, the rest form small groups."""
    return session.range(0, ROWS, 1, 8).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 997) END AS key",
        "xxhash64(id) AS at",
        "nullif(pmod(hash(id), 1000), 7) AS x",
    )


def largest_partition_share(df: DataFrame, partition_expr) -> float:
    counts = Counter(collect_sorted_rows(df.select(partition_expr))).values()
    return max(counts) / sum(counts)


def test_lookup_join_on_aggregate_splits_hot_key_unlike_plain_join(lopsided):
    totals_df = lopsided.groupBy("key").agg(F.sum("x").alias("total"))
    plain_join_df = lopsided.join(totals_df, "key", "left")
    lookup_join_df = lookup_join(lopsided, totals_df, ["key"])
    assert "skew=true" not in get_executed_plan(plain_join_df)
    assert "skew=true" in get_executed_plan(lookup_join_df)
    assert_same_rows(lookup_join_df, plain_join_df)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(lopsided, how):
    totals_df = (
        lopsided.filter("key > '5'").groupBy("key").agg(F.sum("x").alias("total"))
    )
    salted_df = salted_lookup_join(lopsided, totals_df, ["key"], how)
    assert_same_rows(salted_df, lopsided.join(totals_df, "key", how))


def test_salted_lookup_join_distributes_duplicates_without_aqe(spark):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    facts_df = (
        new_session_with_conf(spark, conf)
        .range(0, 200_000, 1, 16)
        .selectExpr("id % 2 * id AS key")
    )
    lookup_df = facts_df.groupBy("key").count()
    partition_id = spark_partition_id() + 0 * col("count")
    assert (
        largest_partition_share(lookup_join(facts_df, lookup_df, ["key"]), partition_id)
        > 0.5
    )
    assert (
        largest_partition_share(
            salted_lookup_join(facts_df, lookup_df, ["key"]), partition_id
        )
        < 0.3
    )


def test_salted_lookup_join_distributes_hot_key_from_single_input_partition(spark):
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    df = new_session_with_conf(spark, conf).range(0, 400_000, 1, 2)
    facts_df = df.selectExpr("id", "if(id < 200000, 0, id) AS key")
    lookup_df = facts_df.groupBy("key").count()
    partition_id = spark_partition_id() + 0 * col("count")
    assert (
        largest_partition_share(
            salted_lookup_join(facts_df, lookup_df, ["key"]), partition_id
        )
        < 0.3
    )


def test_interleave_supports_as_of_join_and_distributes_hot_key(lopsided):
    facts_df = lopsided.filter("key IS NOT NULL").selectExpr(
        "key", "at", "pmod(at, 9) AS day"
    )
    lookup_df = lopsided.groupBy("key", expr("pmod(at, 4) * 2 + 1 AS day")).agg(
        F.sum("x").alias("x")
    )
    timeline_df, salted_key = interleave(facts_df, lookup_df, ["key"])
    key_window = Window.partitionBy(*salted_key)
    joined_df = timeline_df.withColumns(
        {
            "x": F.max("x").over(key_window.orderBy("day")),
            "company": count(IS_FACT).over(key_window),
        }
    ).filter(IS_FACT)
    expected_df = facts_df.sparkSession.sql(
        """SELECT at, max(x) AS x FROM {facts} f LEFT JOIN {table} t
           ON t.key = f.key AND t.day <= f.day GROUP BY at""",
        facts=facts_df,
        table=lookup_df,
    )
    assert_same_rows(joined_df.select("at", "x"), expected_df)
    assert max(collect_sorted_rows(joined_df, "company")) < (ROWS / 3 / 4,)


def test_lookup_join_supports_null_safe_keys(lopsided):
    joined_df = lookup_join(
        lopsided, lopsided.groupBy("key").count(), ["key"], nulls_match=True
    )
    assert set(collect_sorted_rows(joined_df.filter("key IS NULL"), "count")) == {
        (ROWS // 6,)
    }


def test_lookup_join_rejects_mismatched_key_types(session):
    with pytest.raises(TypeError):
        lookup_join(
            make_df(session, "k int", [(1,)]),
            make_df(session, "k bigint", [(1,)]),
            ["k"],
        )


def test_running_aggregates_match_plain_windows(lopsided):
    aggregates = {
        "sum": MergeableAggregate.sum("x"),
        "max": MergeableAggregate.max(F.hex("x")),
        "min": MergeableAggregate.min("x"),
    }
    result_df = add_running_aggregates(
        lopsided,
        ["key"],
        ["at"],
        before={f"{name}_before": agg for name, agg in aggregates.items()},
        after={f"{name}_after": agg for name, agg in aggregates.items()},
    )
    key_window = Window.partitionBy("key").orderBy("at")
    expected_df = lopsided
    for direction, window in {
        "before": key_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": key_window.rowsBetween(1, Window.unboundedFollowing),
    }.items():
        for name, agg in aggregates.items():
            window_expr = agg.aggregate(agg.value).over(window)
            expected_df = expected_df.withColumn(f"{name}_{direction}", window_expr)
    assert_same_rows(
        result_df.drop(SLICE), expected_df.fillna(0, ["sum_before", "sum_after"])
    )
    assert largest_partition_share(result_df.filter("key = 'hot'"), col(SLICE)) < 0.3


@pytest.mark.parametrize("ranged", [False, True])
def test_row_numbers_match_plain_window_with_many_duplicates(lopsided, ranged):
    df = lopsided.selectExpr("key", "if(at > 0, 500, x) AS x")
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy("x")).cast("long")
    )
    assert_same_rows(
        number_rows(df, ["key"], ["x"], "n", ranged), df.withColumn("n", row_number)
    )


def test_ranged_row_numbers_use_single_shuffle(lopsided):
    plan = get_executed_plan(
        number_rows(lopsided, ["x", "key"], ["at"], "n", ranged=True)
    )
    assert plan.count("Exchange") == plan.count("Exchange rangepartitioning") == 1


def test_repeat_rows_distributes_large_count_across_tasks(session):
    counts_df = make_df(
        session, "name string, copies bigint", [("a", 1), ("b", 300), ("c", ROWS)]
    )
    repeated_df = repeat_rows(counts_df, "copies", "copy")
    expected = [
        (name, n + 1)
        for name, copies in collect_sorted_rows(counts_df)
        for n in range(copies)
    ]
    assert collect_sorted_rows(repeated_df) == expected
    assert largest_partition_share(repeated_df, spark_partition_id()) < 0.3


@pytest.mark.parametrize(("words", "most_kept"), [(1, 20_000), (1 << 21, 1_010)])
def test_key_prefilter_has_no_false_negatives(spark, words, most_kept):
    history_df = spark.range(20_000).selectExpr(
        "id", "string(id) AS phone", "'a' AS site"
    )
    filtered_df = prefilter_by_keys(history_df, history_df.filter("id < 1000"), words)
    assert filtered_df.filter("id < 1000").count() == 1000
    assert filtered_df.count() <= most_kept
