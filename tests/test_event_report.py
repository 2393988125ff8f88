"""The event report uses one shuffle and repartitions skewed groups. All visitors are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from tests.building import (
    at,
    get_executed_plan,
    collect_sorted_rows,
    new_session_with_conf,
    write_tables,
)
from tilltrace.operators.skew import HOT_GROUP_ROWS_CONF
from tilltrace.queries import web

DAY = date(2024, 1, 30)
NOON = at("2024-01-30 12:00")

SESSIONS = {
    "twice": [7, 3, 7, 3],
    "Twice": [7],
    "some unknown": [None, 2**63 - 1, None, -(2**63)],
    "all unknown": [None, None],
    "robot": [*range(40), *range(40), None],
}

EXPECTED_REPORT = [
    (None, None, None, None, None, 1, 3),
    ("1", "Cart", "Twice", "", DAY, 1, 1),
    ("1", "Cart", "all unknown", "", DAY, 0, 2),
    ("1", "Cart", "robot", "", DAY, 40, 81),
    ("1", "Cart", "some unknown", "", DAY, 2, 4),
    ("1", "Cart", "twice", None, DAY, 1, 1),
    ("1", "Cart", "twice", "", DAY, 2, 4),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    hits = [
        ("1", DAY, session_id, cid, "Cart", "", NOON)
        for cid in SESSIONS
        for session_id in SESSIONS[cid]
    ]
    unlabelled_hit = ("1", DAY, 7, "twice", "Cart", None, NOON)
    null_key_hits = [
        (None, None, session, None, None, None, NOON) for session in (1, 1, None)
    ]
    return write_tables(
        tmp_path_factory.mktemp("hits"),
        web_events=[*hits, unlabelled_hit, *null_key_hits],
    )


def test_hits_are_shuffled_once(spark, folder):
    report_df = web.event_report(spark, folder)
    assert get_executed_plan(report_df).count("Exchange") == 1
    assert collect_sorted_rows(report_df) == EXPECTED_REPORT


@pytest.mark.parametrize("hot_rows", ["50", "1"], ids=["the robot", "every group"])
def test_repartitions_skewed_groups_by_session_without_changing_counts(
    spark, folder, hot_rows
):
    report_df = web.event_report(
        new_session_with_conf(spark, {HOT_GROUP_ROWS_CONF: hot_rows}), folder
    )
    shuffles = [
        line for line in get_executed_plan(report_df).splitlines() if "Exchange" in line
    ]
    assert any("session_id" in shuffle for shuffle in shuffles)
    assert collect_sorted_rows(report_df) == EXPECTED_REPORT
