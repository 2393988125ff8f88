"""Tests that table writes are atomic and never lose or duplicate rows."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.building import get_executed_plan, make_df, collect_sorted_rows
from tilltrace.sinks.folders import (
    HadoopFolder,
    materialize,
    materialize_counted,
    get_shared_folder,
    short_lived_scratch,
)
from tilltrace.sinks.tables import SHARD_COLUMN, KeyedTable, ShardedTable

MON = date(2024, 1, 29)
TUE = date(2024, 1, 30)
WED = date(2024, 1, 31)


@pytest.fixture
def days(spark):
    return lambda *rows: make_df(spark, "day date, n bigint", rows)


def sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


def test_append_replace_and_time_travel(store, days):
    table = store.table("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(days((MON, 1)))
    table.append(days((MON, 1), (None, None)))
    assert collect_sorted_rows(table.read()) == [(None, None), (MON, 1), (MON, 1)]
    table.replace(days())
    assert table.read().dtypes == days().dtypes and table.read().isEmpty()
    assert collect_sorted_rows(table.read(version=1)) == [(MON, 1)]


def test_replace_days_clears_target_partitions_without_rows_and_preserves_others(
    store, days
):
    table = store.table("t", "day")
    table.replace(days((MON, 1), (TUE, 2), (WED, 3)))
    table.replace_days(days((MON, 4)), MON, TUE)
    assert collect_sorted_rows(table.read()) == [(MON, 4), (WED, 3)]
    table.replace_partitions(days((TUE, 5), (WED, 6)))
    table.append(days((MON, 7)))
    assert collect_sorted_rows(table.read()) == [(MON, 4), (MON, 7), (TUE, 5), (WED, 6)]


def test_replace_days_rejects_rows_outside_target_partitions(store, days):
    table = store.table("t", "day")
    for invalid_day in (WED, None):
        with pytest.raises(ValueError, match="outside"):
            table.replace_days(days((MON, 1), (invalid_day, 2)), MON, TUE)
    assert table.version == 0


def test_failed_write_or_commit_leaves_table_unchanged(store, days, monkeypatch):
    table = store.table("t", "day")
    table.replace(days((MON, 1)))
    failing_df = store.spark.range(0, 8, 1, 8).select(
        lit(MON).alias("day"), expr("if(id < 7, id, raise_error('stopped'))").alias("n")
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(HadoopFolder, "publish_text", lambda *args: 1 / 0)
        table.replace(days((MON, 2)))
    assert collect_sorted_rows(table.read()) == [(MON, 1)]
    table.append(days((MON, 3)))
    assert collect_sorted_rows(table.read()) == [(MON, 1), (MON, 3)]


def test_replayed_batch_is_skipped_even_after_other_writes(store, days):
    table = store.table("t")
    for n, batch_id in ((1, 0), (2, 0), (3, None), (4, 0), (5, 1)):
        table.append(days((MON, n)), batch_id)
    assert collect_sorted_rows(table.read(), "n") == [(1,), (3,), (5,)]


def test_keyed_table_is_correct_before_and_after_compaction(store, days):
    table = KeyedTable(store.table("t"), sums, fold_every=2)
    for batch_id in (0, 1, 1, 2, 2, 3):
        table.upsert(days((MON, 1), (TUE, 10)), batch_id)
        assert collect_sorted_rows(table.read()) == [
            (MON, batch_id + 1),
            (TUE, 10 * (batch_id + 1)),
        ]
        assert table.writes.depth() <= 2
    assert collect_sorted_rows(
        table.read(narrow=lambda rows: rows.filter(col("day") == MON))
    ) == [(MON, 4)]


def test_compacts_only_partitions_above_write_threshold(store, days):
    table = KeyedTable(store.table("t", "day"), sums, fold_every=2)
    table.upsert(days((MON, 1), (TUE, 1)), 0)
    monday_files = {
        file for file in table.writes.read().inputFiles() if str(MON) in file
    }
    for batch_id in (1, 2, 2):
        table.upsert(days((TUE, 1), (WED, 1)), batch_id)
    assert collect_sorted_rows(table.read()) == [(MON, 1), (TUE, 3), (WED, 2)]
    assert collect_sorted_rows(table.writes.read()) == [
        (MON, 1),
        (TUE, 3),
        (WED, 1),
        (WED, 1),
    ]
    assert monday_files < set(table.writes.read().inputFiles())


def test_compact_preserves_rows_and_last_batch_id(store, days):
    table = store.table("t", "day")
    for batch_id in range(3):
        table.append(days((MON, 1), (None, batch_id)), batch_id)
    rows_before = collect_sorted_rows(table.read())
    table.compact(2, lambda rows: rows)
    assert (collect_sorted_rows(table.read()), table.depth(), table.last_batch) == (
        rows_before,
        1,
        2,
    )


def test_pack_rewrites_each_row_once_and_preserves_last_batch_id(store, days):
    table, depths = store.table("t", "day"), []
    for batch_id in range(7):
        table.append(days((MON, batch_id)), batch_id)
        table.pack(3)
        depths.append(table.depth())
        assert table.has_batch(batch_id)
    assert depths == [1, 2, 1, 2, 3, 2, 3]
    assert collect_sorted_rows(table.read()) == [(MON, n) for n in range(7)]


def test_read_opens_one_manifest_regardless_of_commit_count(store, days, monkeypatch):
    table = store.table("t")
    read_calls = []
    original_read_text = HadoopFolder.read_text
    for n in range(3):
        table.append(days((MON, n)))
    monkeypatch.setattr(
        HadoopFolder,
        "read_text",
        lambda *args: read_calls.append(args) or original_read_text(*args),
    )
    assert (table.read().count(), len(read_calls)) == (3, 1)


def test_superseded_files_are_listed_but_never_removed(store, days):
    table = store.table("t", "day")
    table.replace(days((MON, 1)))
    paths_before = set(Path(store.root).rglob("*"))
    table.replace_days(days(), MON)
    table.replace(days((TUE, 2)))
    assert paths_before <= set(Path(store.root).rglob("*"))
    (superseded_folder,) = table.unused_folders()
    assert superseded_folder.startswith(f"{table.path}/day={MON}/revision=")


def test_each_category_gets_separate_outbox_folder(spark, store):
    categories = ["Verified Order", "a/b", "a%2Fb", "заказ [1]*: x=y"]
    for category in categories:
        store.outbox(category).replace(
            make_df(spark, "c string, run_date date", [(category, MON)])
        )
    assert [collect_sorted_rows(store.outbox(c).read()) for c in categories] == [
        [(c, MON)] for c in categories
    ]


def test_commit_is_never_overwritten(spark, tmp_path):
    folder = HadoopFolder(spark, str(tmp_path))
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_intermediate_results_are_materialized_in_shared_folder(spark):
    materialized_df, count = materialize_counted(spark.range(5))
    assert count == 5
    shared_path = HadoopFolder(spark, get_shared_folder(spark)).path.removeprefix(
        "file:"
    )
    assert all(shared_path in file for file in materialized_df.inputFiles())


def test_short_lived_scratch_deletes_only_its_own_folders(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        file_uri, *_ = materialize(spark.range(3)).inputFiles()
        scratch_path = Path(urlparse(file_uri).path)
        assert scratch_path.exists()
    assert not scratch_path.exists()
    assert retained_df.count() == 3


def test_finds_latest_version_for_any_commit_count(spark, store):
    table = store.table("t")
    for version in range(1, 35):
        HadoopFolder(spark, table.path).publish_text(
            f"_commits/{version:010d}.json", "{}"
        )
        assert table.version == version


def test_sharded_table_compacts_and_reads_only_affected_shards(spark, store):
    def sum_by_id(rows):
        return rows.groupBy("id").agg(F.sum("n").alias("n"))

    table = ShardedTable(
        store.table("t", SHARD_COLUMN), sum_by_id, ["id"], shards=4, fold_every=2
    )
    all_keys_df, single_key_df = (
        spark.range(key_count).selectExpr("id", "1L AS n") for key_count in (40, 1)
    )
    table.upsert(all_keys_df)
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        table.upsert(single_key_df)
    assert len(initial_files & set(table.read().inputFiles())) == 3
    assert collect_sorted_rows(table.read()) == [
        (0, 3),
        *((key, 1) for key in range(1, 40)),
    ]
    assert collect_sorted_rows(table.read_for(single_key_df)) == [(0, 3)]
    assert "PartitionFilters: [isnotnull(shard" in get_executed_plan(
        table.read_for(single_key_df)
    )
