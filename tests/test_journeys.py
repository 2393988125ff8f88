"""Tests that path counts are independent of chunking and full paths are built only for output."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from tests.building import get_executed_plan, make_df, collect_sorted_rows
from tilltrace.analysis.journeys import touch_paths


def test_chunked_paths_are_grouped_without_shuffling_full_paths(cluster_like):
    def make_timestamp(step: int) -> datetime:
        return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(minutes=step)

    paths = [
        "ab" * 40,
        "ab" * 40,
        "ba" * 40,
        "ab" * 39 + "ac",
        "ab" * 40,
        "abc",
        "abc",
        "a",
    ]
    touch_rows = [
        ("s", str(phone), make_timestamp(step), "abc".index(source) + 1)
        for phone, path in enumerate(paths)
        for step, source in enumerate(path)
    ]
    schema = "site string, phone string, date timestamp"
    orders = make_df(
        cluster_like,
        schema,
        [("s", "1", make_timestamp(100)), ("s", "5", make_timestamp(100))],
    )
    path_counts = touch_paths(
        orders, make_df(cluster_like, f"{schema}, priority int", touch_rows), "abc"
    )
    assert collect_sorted_rows(path_counts, "path", "customers", "buyers") == sorted(
        (">".join(path), paths.count(path), int(path in (paths[1], paths[5])))
        for path in set(paths)
    )
    plan_after_last_shuffle = get_executed_plan(path_counts).partition("Exchange")[0]
    assert "partial_listagg" in plan_after_last_shuffle
