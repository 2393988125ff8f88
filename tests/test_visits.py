"""Tests for sessionization and for visits as an alternative web source. All hits are synthetic."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql.functions import lit, timestamp_seconds

from tests.building import at, get_executed_plan, collect_sorted_rows, write_tables
from tilltrace import Inputs, cli, run_daily
from tilltrace.operators.visits import server_log_visits
from tilltrace.plans.visits import touches_from_visits, write_visits
from tilltrace.queries import RUN_DATE


def hit(
    time: str, cid: str, category: str | None = None, label: str | None = None
) -> tuple:
    return at(time), "a.example", cid, category, label


def test_splits_visits_only_on_gaps_over_30_minutes(spark, store, tmp_path):
    hits = [
        hit("2024-01-29 23:40:00", "v", "Order", "+7 900 000-00-09"),
        *[hit("2024-01-30 00:10:00", "v", "Order", "8-900-000-00-01")] * 2,
        hit("2024-01-30 00:10:00", "v", "Order", "+7 900 000-00-02"),
        hit("2024-01-30 00:40:00", "v", "Order", "no digits"),
        hit("2024-01-30 01:10:01", "v", "order", "9000000003"),
        hit("2024-01-30 00:50:00", "cidTest"),
    ]
    inputs = Inputs.from_folder(
        spark, write_tables(tmp_path / "tables", server_hits=hits)
    )
    assert collect_sorted_rows(
        write_visits(inputs, store).drop("site", "cid", "form_at", "end_day")
    ) == [
        (1, hits[0][0], hits[4][0], 4, 3, "9000000002"),
        (2, hits[5][0], hits[5][0], 1, 0, None),
    ]
    assert write_visits(inputs, store, max_gap_minutes=29).count() == 4


def test_preaggregates_bot_hits_before_window(cluster_like, tmp_path):
    sites = Inputs.from_folder(cluster_like, write_tables(tmp_path)).sites
    hits = cluster_like.range(360_000).select(
        timestamp_seconds("id").alias("hit_at"),
        lit("a.example").alias("site"),
        *(lit("robot").alias(name) for name in ("client_id", "category", "label")),
    )
    visits = server_log_visits(hits, sites)
    assert collect_sorted_rows(visits, "visit_no", "hits") == [(1, 360_000)]
    assert "partial_count" in get_executed_plan(visits).rpartition("Window")[2]


def test_daily_job_reads_web_touches_from_stored_visits(spark, store, tmp_path):
    noon = at("2024-01-30 12:00")
    age_days_by_phone = {
        "9000000001": 0,
        "9000000002": 44,
        "9000000003": 45,
        "9000000004": -1,
    }
    tables_dir = write_tables(
        tmp_path / "tables",
        offline_orders=[
            (noon, "d", phone, "a.example", 1.0, noon) for phone in age_days_by_phone
        ],
        server_hits=[
            (noon - timedelta(age), "a.example", f"v{age}", "Order", phone)
            for phone, age in age_days_by_phone.items()
        ],
    )
    cli.main(["visits", "--tables", tables_dir, "--store", store.root])
    inputs = Inputs.from_folder(spark, tables_dir)
    run = run_daily(inputs, store, RUN_DATE, web_source=touches_from_visits)
    assert [cid for _, cid in collect_sorted_rows(run.attributed, "phone", "cid")] == [
        "v0",
        "v44",
        None,
        None,
    ]
