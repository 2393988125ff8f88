"""Tests for fetching and parsing reports. All response bodies, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, explode, sequence

from tests import worked_example
from tests.building import (
    at,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tilltrace import Inputs, ReportService, Tables
from tilltrace.operators import reports
from tilltrace.operators.web import web_touches_from_events
from tilltrace.plans import reports as jobs
from tilltrace.queries import RUN_DATE
from tilltrace.queries.catalog import sql_definitions, prepend_required_ctes
from tilltrace.queries.reports import strip_column_prefix
from tilltrace.sources.report_service import build_report_windows

HEADER = {
    "dimensions": ["ga:a"],
    "metricHeader": {"metricHeaderEntries": [{"name": "ga:m"}]},
}


def report(*rows: dict, header: dict = HEADER) -> dict:
    return {"columnHeader": header, "data": {"rows": list(rows)}}


def row(dimensions: list, *metrics: list) -> dict:
    return {
        "dimensions": dimensions,
        "metrics": [{"values": values} for values in metrics],
    }


def body(*report_dicts: dict) -> str:
    return json.dumps({"reports": list(report_dicts)})


VALID_REPORT = report(row(["x"], ["1"]))
CELLS = {"a": "x", "m": "1"}
BAD_BODY = [(None, None, "bad_body")]
NOT_STRINGS = [1234567890.1234567, True, None, {}, ["x"]]

# Case name -> (body, expected rows). Each row is (report_no, row_no, cells or reject reason).
CASES = {
    "no reports": ("{}", []),
    "empty report": (
        body(VALID_REPORT, report(), VALID_REPORT),
        [(0, 0, CELLS), (2, 0, CELLS)],
    ),
    "surplus cells": (body(report(row(["x"], ["1", "2"], ["3"]))), [(0, 0, CELLS)]),
    "no metrics": (
        body(report({"dimensions": [" é\n"]}, header={"dimensions": ["plain"]})),
        [(0, 0, {"plain": " é\n"})],
    ),
    "repeated name": (
        body(
            report(
                row(["1", "2", "3"]), header={"dimensions": ["a", "ga:ga:a", "ga:a"]}
            )
        ),
        [(0, 0, {"a": "3", "ga:a": "2"})],
    ),
    "bad rows": (
        body(
            report(
                row([], ["1"]), {**row(["x", "1"]), "metrics": [{}]}, row(["x"], ["1"])
            )
        ),
        [(0, 0, "short_row"), (0, 1, "no_values"), (0, 2, CELLS)],
    ),
    "no dimensions": (
        body(report(row(["x"]), header={}), VALID_REPORT),
        [(0, None, "bad_header"), (1, 0, CELLS)],
    ),
    "null": (None, BAD_BODY),
    "cut off": (body(VALID_REPORT)[:-1], BAD_BODY),
    "trailing text": (body(VALID_REPORT) + "<html>", BAD_BODY),
    "two objects": ("{},{}", BAD_BODY),
    "in a list": (f"[{body(VALID_REPORT)}]", BAD_BODY),
    "wrong shape": (
        body(VALID_REPORT, {"columnHeader": {"dimensions": "ga:a"}}),
        BAD_BODY,
    ),
    "closed envelope": ('{}],"x":[{}', BAD_BODY),
    "reopened envelope": ('{}],"bodies":[{}', BAD_BODY),
    "ended envelope": ('{}],"seal":""}', BAD_BODY),
    "forged mark": ('{},{"seal":true}]}', BAD_BODY),
    "open list": ('{"x":[{}', BAD_BODY),
    "open string": ('{"x":"', BAD_BODY),
    **{
        f"only {text!r}": (text, BAD_BODY)
        for text in ("", " ", "null", "1", '""', "[]")
    },
    "numeric name": (body(report(header={"dimensions": [1]})), BAD_BODY),
    "null row": (body(report(None)), BAD_BODY),
    **{
        f"cell {cell}": (body(report(row([cell], ["1"]))), BAD_BODY)
        for cell in NOT_STRINGS
    },
    **{
        f"value {cell}": (body(report(row(["x"], [cell]))), BAD_BODY)
        for cell in NOT_STRINGS
    },
    "other members": (
        body({**VALID_REPORT, "totals": [{"values": [1]}]}),
        [(0, 0, CELLS)],
    ),
    "single quotes": ("{'reports': []}", BAD_BODY),
}


@pytest.fixture(scope="module")
def parsed(spark) -> list:
    bodies = [(name, text) for name, (text, _) in CASES.items()]
    payloads_df = make_df(spark, "name string, body string", bodies)
    return reports.parse_reports(payloads_df).orderBy("report_no", "row_no").collect()


@pytest.fixture
def inputs(spark, tmp_path) -> Inputs:
    return Inputs.from_folder(
        spark, write_tables(tmp_path / "tables", **worked_example.TABLES)
    )


@pytest.mark.parametrize("name", CASES)
def test_parse_reports(parsed, name):
    actual = [
        (r.report_no, r.row_no, r.reason or r.cells) for r in parsed if r.name == name
    ]
    assert actual == CASES[name][1]


def test_body_is_parsed_once_and_never_hashed(spark, awkward):
    bodies_df = Tables.from_folder(spark, awkward).report_responses.select(
        "request_id", "body"
    )
    cells_df = reports.flatten_reports(
        reports.good_rows(reports.parse_reports(bodies_df))
    )
    parse_or_hash_pattern = (
        "from_json|parse_?json|json_?object_?keys|get_json_object|md5"
    )
    assert re.findall(parse_or_hash_pattern, get_executed_plan(cells_df).lower()) == [
        "from_json"
    ]


def test_rejects_retain_text_and_fail_strict_validation(spark, store):
    malformed_df = make_df(
        spark, "id int, body string", [(1, "<html>"), (2, body(report(row(["only"]))))]
    )
    assert collect_sorted_rows(
        jobs.check_reports(malformed_df, store), "reason", "text"
    ) == [
        ("bad_body", "<html>"),
        ("short_row", '{"dimensions":["only"],"metrics":[]}'),
    ]
    with pytest.raises(jobs.ReportError):
        jobs.check_reports(malformed_df, store, strict=True)
    valid_df = make_df(spark, "id int, body string", [(1, body(VALID_REPORT))])
    assert jobs.check_reports(valid_df, store, strict=True).isEmpty()


def test_wide_reports_union_by_name_and_strip_only_exact_prefix(spark):
    first_df = make_df(spark, "ga:a string, game string", [("1", "2")])
    second_df = make_df(spark, "ga:b string, ga:a string", [("3", "4")] * 2)
    combined_df = reports.strip_column_prefix(
        reports.union_reports(first_df, second_df)
    )
    assert combined_df.columns == ["a", "game", "b"]
    assert collect_sorted_rows(combined_df) == [
        ("1", "2", None),
        ("4", None, "3"),
        ("4", None, "3"),
    ]
    with pytest.raises(ValueError, match="collide"):
        reports.strip_column_prefix(first_df.withColumnRenamed("game", "a"))


def test_unprefixed_headers_retain_cell_values(spark, tmp_path):
    headers = [
        ["ga:clientId", "ga:date"],
        ["clientId", "date"],
        ["gaclientId", "ga:date"],
    ]
    text = body(
        *(report(row(["v", "20240130"]), header={"dimensions": h}) for h in headers)
    )
    response = (7, 1, "1", RUN_DATE, 4, 0, at("2024-01-30"), 200, text)
    wide_df = strip_column_prefix(
        spark, write_tables(tmp_path, report_responses=[response])
    )
    assert collect_sorted_rows(wide_df, "report_no", "clientId", "date") == [
        (0, "v", "20240130"),
        (1, "v", "20240130"),
        (2, None, "20240130"),
    ]


@pytest.mark.parametrize(("step", "samples"), [(5, 9), (1, 3), (7, 1)])
def test_windows_cover_lookback_without_gaps_or_overlaps(inputs, step, samples):
    windows_df = build_report_windows(inputs.sites, RUN_DATE, step, samples).filter(
        "view_id = '1'"
    )
    days = collect_sorted_rows(
        windows_df.select(explode(sequence("start_date", "end_date")))
    )
    assert days == [
        (RUN_DATE - timedelta(days=offset),)
        for offset in reversed(range(step * samples))
    ]


def test_rejects_step_below_one(inputs):
    with pytest.raises(ValueError):
        build_report_windows(inputs.sites, RUN_DATE, step=0)


def test_page_fetch_raises_after_ten_attempts_unless_skip_exhausted(inputs, store):
    def fetch(request: dict) -> dict:
        failure_count = {0: 0, 5: 9, 10: 10}[request["ago_end"]]
        if request["attempt"] > failure_count:
            return {"http_status": 200, "body": "{}"}
        if request["attempt"] % 2:
            raise TimeoutError("no route")
        return {"http_status": 503, "body": "busy"}

    windows_df = build_report_windows(
        inputs.sites.filter("view_id = '1'"), RUN_DATE, samples=3
    )
    with pytest.raises(jobs.ReportError):
        jobs.pull_reports(windows_df, ReportService(fetch), store)
    pages_df = jobs.pull_reports(
        windows_df, ReportService(fetch), store, skip_exhausted=True
    )
    assert collect_sorted_rows(
        pages_df, "ago_end", "attempts", "http_status", "outcome", "body"
    ) == [
        (0, 1, 200, "served", "{}"),
        (5, 10, 200, "served", "{}"),
        (10, 10, 503, "exhausted", None),
    ]
    assert Path(store.root, "report_pages", "as_of=2024-01-30").is_dir()
    assert store.table("report_pages", "as_of").read().count() == 3
    errors_df = jobs.fetch_errors(store, inputs.sites).filter("site = 'a.example'")
    assert collect_sorted_rows(
        errors_df.groupBy("ago_end", "http_status", "error", "recovered").count()
    ) == [
        (5, None, "TimeoutError: no route", True, 10),
        (5, 503, "busy", True, 8),
        (10, None, "TimeoutError: no route", False, 10),
        (10, 503, "busy", False, 10),
    ]


def test_pull_uses_multiple_tasks_by_default(inputs, store):
    def fetch(request: dict) -> dict:
        return {"http_status": 200, "body": str(TaskContext.get().partitionId())}

    pages_df = jobs.pull_reports(
        build_report_windows(inputs.sites, RUN_DATE), ReportService(fetch), store
    )
    assert len(set(collect_sorted_rows(pages_df, "body"))) > 1


def test_failed_rerun_preserves_whole_windows_from_previous_pull(inputs, store):
    def run_pull(label: str, *window_statuses: list[int]) -> list[tuple]:
        def fetch(request: dict) -> dict:
            status, *remaining = window_statuses[request["ago_end"] // 5][
                request["page"] :
            ]
            return {
                "http_status": status,
                "body": label,
                "next_page_token": remaining and "next",
            }

        windows_df = build_report_windows(
            inputs.sites.filter("view_id = '1'"), RUN_DATE, samples=len(window_statuses)
        )
        pages_df = jobs.pull_reports(
            windows_df, ReportService(fetch), store, skip_exhausted=True
        )
        return collect_sorted_rows(pages_df, "ago_end", "body")

    run_pull("old", [200, 200], [200, 200], [200, 503], [503], [200])
    assert run_pull("new", [200, 503], [200], [503], [200, 503]) == [
        (0, "old"),
        (0, "old"),
        (5, "new"),
        (10, None),
        (10, "old"),
        (15, None),
        (15, "new"),
    ]
    assert store.table("report_pages", "as_of").read().count() == 8


def test_paginated_service_and_raw_hits_produce_same_web_touches(
    spark, store, tmp_path
):
    # Report cells are never null, so the service uses a placeholder for a missing visitor ID.
    hits = [
        (*h[:3], h[3] or "(not set)", *h[4:])
        for h in worked_example.TABLES["web_events"]
    ]
    inputs = Inputs.from_folder(
        spark, write_tables(tmp_path / "tables", web_events=hits)
    )
    dimension_names = ["ga:clientId", "ga:eventLabel", "ga:date", "ga:uniqueEvents"]

    def fetch(request: dict) -> dict:
        """Return one row per page."""
        rows = [
            {"dimensions": [visitor_id, label, f"{day:%Y%m%d}", "1"]}
            for view_id, day, _, visitor_id, category, label, _ in hits
            if (view_id, category) == (request["view_id"], "Order")
            and request["start_date"] <= day <= request["end_date"]
        ]
        page = int(request["page_token"] or 0)
        page_report = {
            "columnHeader": {"dimensions": dimension_names},
            "data": {"rows": rows[page : page + 1]},
        }
        return {
            "http_status": 200,
            "body": json.dumps({"reports": [page_report]}),
            "next_page_token": str(page + 1) if page + 1 < len(rows) else None,
        }

    service_touches_df = jobs.touches_from_service(ReportService(fetch, tasks=4))(
        inputs, store, RUN_DATE
    )
    assert_same_rows(
        service_touches_df,
        web_touches_from_events(inputs.raw.web_events, inputs.sites, RUN_DATE),
    )
    event_touches_df = jobs.touches_from_events(inputs, store, RUN_DATE)
    assert_same_rows(service_touches_df.drop("unique_events"), event_touches_df)
    assert service_touches_df.count() == 5


def test_logged_pull_quarantines_rejects_and_unserved_requests(spark, store, awkward):
    jobs.touches_from_logged_reports(
        Inputs.from_folder(spark, awkward), store, RUN_DATE
    )
    pull_filter = (
        "as_of = DATE '2024-01-30' AND ago_start < 45 AND view_id IN ('1', '2', '3')"
    )
    unserved_sql = f"""
        SELECT request_id FROM report_responses WHERE {pull_filter}
        EXCEPT SELECT request_id FROM report_responses WHERE http_status = 200 AND attempt <= 10"""
    unserved_df = store.table("unserved_requests").read()
    assert_matches_sql(unserved_df.select("request_id"), unserved_sql, awkward)
    null_body_sql = f"SELECT request_id FROM ok_answers WHERE chosen AND body IS NULL AND {pull_filter}"
    bad_bodies_df = store.table("report_rejects").read().filter("reason = 'bad_body'")
    assert_matches_sql(
        bad_bodies_df.select("request_id"),
        prepend_required_ctes(null_body_sql),
        awkward,
    )


def test_merge_pulls_is_order_independent_and_idempotent(spark, store, awkward):
    responses_df = Tables.from_folder(spark, awkward).report_responses
    table = jobs.report_row_table(store)
    for day in (30, 29, 29, 30):
        pull_df = reports.served_responses(
            responses_df, col("as_of") == date(2024, 1, day)
        )
        jobs.merge_pulls(pull_df, table)
    assert_matches_sql(table.read(), sql_definitions()["web_touch_upsert"], awkward)
