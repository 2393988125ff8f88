"""Test the HTTP connectors without network access. The URL, token and responses are all fake."""

from __future__ import annotations

import json
import os
import threading
from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial
from http.client import IncompleteRead, RemoteDisconnected
from types import SimpleNamespace
from unittest import mock
from urllib.parse import parse_qsl

import pytest

from tests import worked_example
from tests.building import collect_sorted_rows, write_tables
from tilltrace import Inputs, cli, connectors, run_daily
from tilltrace.plans.outbox import resume_delivery
from tilltrace.plans.reports import touches_from_service
from tilltrace.queries import RUN_DATE

URL = "https://analytics.example/endpoint"
EVENT = {
    "tracker": "TRK-A",
    "cid": "1.2",
    "category": "Verified Order",
    "action": "1.2",
}
FIELDS = {
    "v": "1",
    "t": "event",
    "tid": "TRK-A",
    "cid": "1.2",
    "ec": "Verified Order",
    "ea": "1.2",
}


@pytest.fixture
def wire(monkeypatch) -> Iterator[SimpleNamespace]:
    """Mock the network: serve the responses queued in `answers` and record `connections` and `forms`.

    Writes raise any queued `write_errors`. Closing one of the `far_ends` simulates a peer disconnect.
    """
    wire = SimpleNamespace(
        answers=[], write_errors=[], connections=[], far_ends=[], forms=[]
    )
    pipes = ExitStack()

    class Connection:
        def __init__(self, host: str, timeout: float) -> None:
            self.sock, peer = map(
                pipes.enter_context, map(open, os.pipe(), ("rb", "wb"))
            )
            wire.connections.append(host)
            wire.far_ends.append(peer)

        def request(self, method: str, target: str, body: bytes, headers: dict) -> None:
            assert (method, target) == ("POST", "/endpoint")
            if wire.write_errors:
                raise wire.write_errors.pop(0)
            wire.forms.append(dict(parse_qsl(body.decode())))

        def getresponse(self) -> SimpleNamespace:
            response = wire.answers.pop(0) if wire.answers else (200, b"\xff")
            if isinstance(response, Exception):
                raise response
            return SimpleNamespace(status=response[0], read=lambda: response[1])

        def close(self) -> None:
            pass

    monkeypatch.setattr(connectors, "HTTPSConnection", Connection)
    monkeypatch.setattr(connectors, "getproxies", dict)
    monkeypatch.setattr(connectors, "_of_thread", threading.local())
    with pipes:
        yield wire


@pytest.mark.parametrize(
    ("label", "value", "fields"),
    [("№ 1&ev=9", -3, {"el": "№ 1&ev=9", "ev": "-3"}), (None, 0, {"ev": "0"})],
)
def test_posts_event_as_form_data(wire, label, value, fields):
    event = EVENT | {"label": label, "value": value, "event_id": "e1"}
    assert connectors.http_sender(URL).send(event) == 200
    assert wire.forms == [FIELDS | fields | {"event_id": "e1", "correction": "0"}]


def test_correction_uses_custom_identity_field_names(wire):
    sender = connectors.http_sender(
        URL, identity_fields={"cd1": "event_id", "cd2": "correction"}
    )
    sender.send(
        EVENT | {"label": None, "value": None, "event_id": "e2", "correction": 3}
    )
    assert wire.forms == [FIELDS | {"cd1": "e2", "cd2": "3"}]


def test_reuses_connection_until_closed_by_peer(wire):
    wire.answers += [(200, b"a"), (200, b"b"), (200, b"c")]
    assert [connectors.post_text(URL, "", {})[1] for _ in range(2)] == ["a", "b"]
    wire.far_ends[0].close()
    assert connectors.post_text(URL, "", {})[1] == "c"
    assert wire.connections == ["analytics.example"] * 2 and len(wire.forms) == 3


def test_retries_failed_write_once_on_new_connection(wire):
    connectors.post_text(URL, "n=1", {})
    wire.write_errors.append(BrokenPipeError())
    assert connectors.post_text(URL, "n=2", {})[0] == 200
    wire.write_errors += [BrokenPipeError(), ConnectionRefusedError()]
    with pytest.raises(ConnectionRefusedError):
        connectors.post_text(URL, "n=3", {})
    assert wire.forms == [{"n": "1"}, {"n": "2"}]


@pytest.mark.parametrize(
    "failure", [ConnectionResetError, RemoteDisconnected, TimeoutError]
)
def test_does_not_retry_request_after_successful_write(wire, failure):
    wire.answers += [(200, b""), failure()]
    connectors.post_text(URL, "n=1", {})
    with pytest.raises(failure):
        connectors.post_text(URL, "n=2", {})
    assert connectors.post_text(URL, "n=3", {})[0] == 200
    assert wire.forms == [{"n": "1"}, {"n": "2"}, {"n": "3"}]


def test_records_receipt_for_every_post_despite_connection_reset(
    spark, store, tmp_path
):
    post_log = tmp_path / "posted"

    class Connection:
        """A fake connection that logs each posted label and resets after its fourth request."""

        taken = 0

        def request(self, method: str, target: str, body: bytes, headers: dict) -> None:
            self.taken += 1
            with post_log.open("a") as log_file:
                print(dict(parse_qsl(body.decode()))["el"], file=log_file)

        def getresponse(self) -> SimpleNamespace:
            if self.taken == 4:
                raise ConnectionResetError("by peer")
            return SimpleNamespace(status=200, read=bytes)

        def close(self) -> None:
            pass

    def post(*args) -> tuple[int, str]:
        with mock.patch.object(connectors, "_connect", lambda *address: Connection()):
            return connectors.post_text(*args)

    inputs = Inputs.from_folder(
        spark, write_tables(tmp_path / "tables", **worked_example.TABLES)
    )
    run = run_daily(
        inputs, store, RUN_DATE, sender=connectors.http_sender(URL, post, tasks=1)
    )
    assert collect_sorted_rows(run.receipts, "label") == sorted(
        zip(post_log.read_text().split())
    )
    no_response_df = run.receipts.filter("status_code IS NULL")
    assert (
        collect_sorted_rows(no_response_df, "error")
        == [("ConnectionResetError: by peer",)] * 2
    )
    assert run.totals.failed_statuses == {None}

    resumed_df = resume_delivery(
        store, connectors.http_sender(URL, lambda *args: (200, ""))
    )
    assert collect_sorted_rows(resumed_df, "event_id") == collect_sorted_rows(
        no_response_df, "event_id"
    )


def test_returns_http_error_body_and_raises_on_incomplete_response(wire):
    wire.answers += [(429, b"slow down"), IncompleteRead(b"{")]
    assert connectors.post_text(URL, "", {}) == (429, "slow down")
    with pytest.raises(OSError):
        connectors.post_text(URL, "", {})


def test_cli_pulls_from_url_with_token_file(spark, store, tmp_path, monkeypatch):
    def echo_request(url: str, text: str, headers: dict) -> tuple[int, str]:
        return 200, json.dumps([url, headers["Authorization"]])

    fake_service = partial(connectors.http_report_service, post=echo_request)
    monkeypatch.setattr(cli, "http_report_service", fake_service)
    (tmp_path / "token").write_text("made-up\n")
    path_args = ["--tables", write_tables(tmp_path / "tables"), "--store", store.root]
    cli.main(["pull", *path_args, "--web", URL, "--token", f"file:{tmp_path}/token"])
    bodies = collect_sorted_rows(store.table("report_pages", "as_of").read(), "body")
    assert bodies == [(json.dumps([URL, "Bearer made-up"]),)] * 18
    with pytest.raises(SystemExit, match="--token"):
        cli.main(["daily", *path_args, "--web", URL])


@pytest.mark.parametrize(
    "body", ["", "<html>", "null", "{}", '{"reports": []}', '{"reports": 1}']
)
def test_malformed_page_is_preserved_and_stops_pagination(body):
    service = connectors.http_report_service(URL, str, post=lambda *args: (200, body))
    window = {
        "view_id": "1",
        "start_date": RUN_DATE,
        "end_date": RUN_DATE,
        "page_token": None,
    }
    assert service.fetch(window) == {
        "http_status": 200,
        "body": body,
        "next_page_token": None,
    }


def test_daily_job_pulls_reports_and_sends_events_over_http(spark, store, tmp_path):
    hits = worked_example.TABLES["web_events"]

    def serve_report(url: str, text: str, headers: dict) -> tuple[int, str]:
        if headers["Authorization"] != "Bearer made-up":
            return 403, ""
        (request,) = json.loads(text)["reportRequests"]
        (date_range,), (category_filter,) = (
            request["dateRanges"],
            request["dimensionFilterClauses"][0]["filters"],
        )
        rows = [
            {"dimensions": [visitor, label, f"{day:%Y%m%d}"]}
            for view, day, _, visitor, category, label, _ in hits
            if view == request["viewId"]
            and category in category_filter["expressions"]
            and date_range["startDate"] <= str(day) <= date_range["endDate"]
        ]
        start = int(request.get("pageToken", 0))
        end = start + request["pageSize"]
        header = {
            "dimensions": [dimension["name"] for dimension in request["dimensions"]]
        }
        report = {"columnHeader": header, "data": {"rows": rows[start:end]}}
        pagination = {"nextPageToken": str(end)} if end < len(rows) else {}
        return 200, json.dumps({"reports": [report | pagination]})

    def receive_event(url: str, form: str, headers: dict) -> tuple[int, str]:
        return 503 if dict(parse_qsl(form))["el"] == "o03" else 200, ""

    service = connectors.http_report_service(
        URL, lambda: "made-up", page_rows=1, post=serve_report
    )
    run = run_daily(
        Inputs.from_folder(
            spark, write_tables(tmp_path / "tables", **worked_example.TABLES)
        ),
        store,
        RUN_DATE,
        sender=connectors.http_sender(URL, receive_event, tasks=2),
        web_source=touches_from_service(service),
    )
    assert collect_sorted_rows(run.receipts, "label", "cid", "status_code") == [
        (doc, cid, 503 if doc == "o03" else 200)
        for doc, cid, _, _ in worked_example.EXPECTED
        if cid
    ]
