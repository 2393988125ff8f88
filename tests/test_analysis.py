"""Test analysis reports against hand-computed results. All phone numbers and ids are synthetic."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.building import at, make_df, collect_sorted_rows, write_tables
from tilltrace.analysis.matching import match_rate_trend
from tilltrace.queries import analysis, identity

NOON = at("2024-01-30 12:00")
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def order(
    customer: int, amount: float | None = 1.0, doc: str = "d", loaded=NOON
) -> tuple:
    return NOON, doc, f"900000000{customer}", "a.example", amount, loaded


def touch(customer: int, touched_at, cid: str = "v", loaded=NOON) -> tuple:
    return touched_at, f"900000000{customer}", "a.example", cid, loaded


def test_multi_touch_credit_includes_both_lookback_boundaries(spark, tmp_path):
    lookback_start = NOON - 1080 * HOUR
    folder = write_tables(
        tmp_path,
        offline_orders=[order(1, 90.0), order(2, 7.0), order(2, float("nan"))],
        request_touches=[touch(1, lookback_start - TICK), touch(1, NOON + TICK)],
        contact_touches=[touch(1, lookback_start), touch(1, lookback_start)],
        chat_touches=[touch(1, NOON, "v"), touch(1, NOON, "w"), touch(2, None)],
    )
    assert collect_sorted_rows(
        analysis.multi_touch_credit(spark, folder).drop("site")
    ) == [
        ("chat", 1, 0, 90, 60),
        ("contact", 1, 90, 0, 30),
        ("none", 2, 7, 7, 7),
    ]


def test_touch_paths_and_markov_credit(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        offline_orders=[order(1), order(3), order(4)],
        request_touches=[
            touch(1, NOON - 2 * HOUR),
            touch(1, NOON - HOUR),
            touch(2, NOON),
        ],
        chat_touches=[touch(1, NOON), touch(3, NOON - HOUR), touch(4, NOON + HOUR)],
    )
    paths = collect_sorted_rows(
        analysis.touch_paths(spark, folder), "path", "customers", "buyers"
    )
    assert paths == [("chat", 1, 1), ("request", 1, 0), ("request>chat", 1, 1)]
    # Two of the three paths start with a request, and half of those move to chat, which always converts.
    chat, request = collect_sorted_rows(
        analysis.markov_source_credit(spark, folder).drop("site")
    )
    assert chat == pytest.approx(("chat", 2 / 3, 0, 1))
    assert request == pytest.approx(("request", 2 / 3, 1 / 3, 1 / 2))


def test_returning_id_starts_new_history_interval_but_reload_does_not(spark, tmp_path):
    first, second, third, fourth, fifth = (NOON + n * HOUR for n in range(5))
    folder = write_tables(
        tmp_path,
        chat_touches=[touch(1, NOON, "v", first), touch(1, NOON, "v", third)],
        contact_touches=[touch(1, None, "w", second)],
        request_touches=[touch(1, None, "v", fourth), touch(1, NOON, "v", fifth)],
    )
    assert collect_sorted_rows(
        identity.identity_history(spark, folder).drop("site", "phone")
    ) == [
        (1, "v", first, second),
        (2, "w", second, fourth),
        (3, "v", fourth, None),
    ]


def test_match_rate_at_threshold_does_not_alert(spark):
    counts_by_site = {"on the line": (9, 11), "below": (8, 12), "too few": (0, 9)}
    rows = [
        (site, day, cid, orders)
        for site, current_counts in counts_by_site.items()
        for day, counts in (
            (date(2024, 1, 16), (3, 2)),
            (date(2024, 1, 30), current_counts),
        )
        for cid, orders in zip(("v", None), counts, strict=True)
    ]
    daily_df = make_df(
        spark, "site string, order_day date, cid string, orders bigint", rows
    )
    assert collect_sorted_rows(
        match_rate_trend(daily_df).filter("alert"), "site", "baseline"
    ) == [("below", 0.6)]


def test_duplicate_order_surplus_is_null_on_overflow(spark, tmp_path):
    corrected_orders = [
        order(1, 10.5),
        order(1, 10.5),
        order(1, -3.0, loaded=NOON + HOUR),
    ]
    folder = write_tables(
        tmp_path, offline_orders=corrected_orders + [order(2, 9e18, "huge")] * 3
    )
    assert collect_sorted_rows(
        analysis.duplicate_orders(spark, folder).drop("site")
    ) == [
        ("d", 3, 2, -3, 20),
        ("huge", 3, 1, 9 * 10**18, None),
    ]


def test_outage_ends_at_empty_or_half_successful_time_slot(spark, tmp_path):
    statuses_by_slot = [
        [500, 500],
        [None],
        [],
        [503, 503],
        [500, 200],
        [204, 429, 429, 200],
    ]
    log_rows = [
        (
            NOON + timedelta(minutes=5 * slot),
            NOON.date(),
            "TRK-A",
            "c",
            "d",
            n,
            status,
            None,
        )
        for slot, statuses in enumerate(statuses_by_slot)
        for n, status in enumerate(statuses)
    ]
    outages_df = analysis.delivery_outages(
        spark, write_tables(tmp_path, delivery_log=log_rows * 2)
    )
    assert collect_sorted_rows(outages_df) == [
        (NOON, at("2024-01-30 12:10"), 3, 3, 1),
        (at("2024-01-30 12:25"), at("2024-01-30 12:30"), 4, 3, 1),
    ]
