"""HTTP connectors for event delivery and the report API. Callers supply URLs and credentials.

Both run on the executors, which must be able to import this package.
"""

from __future__ import annotations

import json
import os
import pkgutil
import selectors
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager, suppress
from http.client import HTTPConnection, HTTPException, HTTPSConnection
from pathlib import Path
from urllib.parse import urlencode, urlsplit, urlunsplit
from urllib.request import getproxies, proxy_bypass

from tilltrace.rules import DEFAULT_RULES
from tilltrace.sinks.delivery import Sender
from tilltrace.sources.report_service import ReportService

# HTTP POST function: (url, request body, headers) -> (status code, response body).
Post = Callable[[str, str, dict[str, str]], tuple[int, str]]

# Form fields of an event hit: constant values, and a mapping of field names to event columns.
_FIXED_FIELDS = {"v": "1", "t": "event"}
_EVENT_FIELDS = {
    "tid": "tracker",
    "cid": "cid",
    "ec": "category",
    "ea": "action",
    "el": "label",
    "ev": "value",
}

# Fields that let the receiver deduplicate events and distinguish corrections from new conversions.
IDENTITY_FIELDS = {"event_id": "event_id", "correction": "correction"}

# API names of the dimensions, metric and filter dimension of the order form report.
_DIMENSIONS = ("ga:clientId", "ga:eventLabel", "ga:date")
_METRIC = "ga:uniqueEvents"
_CATEGORY = "ga:eventCategory"

_TIMEOUT_SECONDS = 60

_of_thread = threading.local()


def post_text(url: str, text: str, headers: dict[str, str]) -> tuple[int, str]:
    """Send a POST request, reusing one keep-alive connection per thread and host.

    This is the default `Post`. HTTP error responses return their status and body; a missing or
    malformed response raises OSError. A fully sent request may already have taken effect, so it is
    never retried here: the caller records the failure and decides whether to retry.
    """
    scheme, host, path, query, _ = urlsplit(url)
    request = (
        "POST",
        urlunsplit(("", "", path or "/", query, "")),
        text.encode(),
        headers,
    )
    idle_connections = vars(_of_thread).setdefault("connections", {})
    connection = idle_connections.pop((scheme, host), None)
    if not (connection and _try_send_request(connection, request)):
        connection = _connect(scheme, host)
        with _close_on_failure(connection):
            connection.request(*request)
    with _close_on_failure(connection):
        response = connection.getresponse()
        body = response.read().decode(errors="replace")
    idle_connections[scheme, host] = connection
    return response.status, body


def _try_send_request(connection: HTTPConnection, request: tuple) -> bool:
    """Send a request on a pooled connection. Return False if the peer closed it while idle."""
    if _is_readable(connection):
        connection.close()
        return False
    with suppress(ConnectionError), _close_on_failure(connection):
        connection.request(*request)
        return True
    return False


def _is_readable(connection: HTTPConnection) -> bool:
    """Return whether the socket is readable, which between requests means the peer closed it."""
    if getattr(connection, "sock", None) is None:
        return False
    with selectors.DefaultSelector() as selector:
        selector.register(connection.sock, selectors.EVENT_READ)
        return bool(selector.select(timeout=0))


@contextmanager
def _close_on_failure(connection: HTTPConnection) -> Iterator[None]:
    try:
        yield
    except OSError:
        connection.close()
        raise
    except HTTPException as exc:
        connection.close()
        raise OSError(f"broken exchange: {exc!r}") from exc


def _connect(scheme: str, host: str) -> HTTPConnection:
    """Create a connection to `host`, tunnelling through a proxy if the environment sets one."""
    connection_cls = HTTPSConnection if scheme == "https" else HTTPConnection
    proxy = getproxies().get(scheme)
    if not proxy or proxy_bypass(host):
        return connection_cls(host, timeout=_TIMEOUT_SECONDS)
    connection = connection_cls(
        urlsplit(proxy).netloc or proxy, timeout=_TIMEOUT_SECONDS
    )
    connection.set_tunnel(host)
    return connection


def token_source(source: str) -> Callable[[], str]:
    """Return a token provider for executors from 'env:NAME', 'file:PATH' or 'module:function'."""
    source_type, _, name = source.partition(":")
    if source_type == "env":
        return lambda: os.environ[name]
    if source_type == "file":
        return lambda: Path(name).read_text().strip()
    return pkgutil.resolve_name(source)


def http_sender(
    url: str,
    post: Post = post_text,
    identity_fields: Mapping[str, str] = IDENTITY_FIELDS,
    **options: int,
) -> Sender:
    """Build a `Sender` that posts each event as a URL-encoded form, omitting null fields.

    `identity_fields` maps additional receiver field names to event columns. Batch events are never
    corrections and are sent with `correction` set to 0. `options` are passed to `Sender`.
    """
    field_mapping = {**_EVENT_FIELDS, **identity_fields}

    def send(event: dict) -> int:
        event = {"correction": 0, **event}
        fields = _FIXED_FIELDS | {
            name: event[column] for name, column in field_mapping.items()
        }
        form = urlencode(
            {name: value for name, value in fields.items() if value is not None}
        )
        status, _ = post(
            url, form, {"Content-Type": "application/x-www-form-urlencoded"}
        )
        return status

    return Sender(send, **options)


def http_report_service(
    url: str,
    token: Callable[[], str],
    category: str = DEFAULT_RULES.form_category,
    page_rows: int = 10_000,
    post: Post = post_text,
    **options: float,
) -> ReportService:
    """Build a `ReportService` that fetches paginated reports of the events in `category`.

    `token` is called before every attempt and must return a valid bearer token. `options` are
    passed to `ReportService`.
    """

    def fetch(request: dict) -> dict:
        headers = {
            "Content-Type": "application/json",
            "Authorization": f"Bearer {token()}",
        }
        status, body = post(
            url, _build_page_request(request, category, page_rows), headers
        )
        return {
            "http_status": status,
            "body": body,
            "next_page_token": _next_page_token(body),
        }

    return ReportService(fetch, **options)


def _build_page_request(request: dict, category: str, page_rows: int) -> str:
    """Build the JSON request body for one page of a report window."""
    date_range = {
        "startDate": str(request["start_date"]),
        "endDate": str(request["end_date"]),
    }
    category_filter = {
        "dimensionName": _CATEGORY,
        "operator": "EXACT",
        "expressions": [category],
    }
    page_request = {
        "viewId": request["view_id"],
        "dateRanges": [date_range],
        "dimensions": [{"name": name} for name in _DIMENSIONS],
        "metrics": [{"expression": _METRIC}],
        "dimensionFilterClauses": [{"filters": [category_filter]}],
        "pageSize": page_rows,
    }
    if request["page_token"]:
        page_request["pageToken"] = request["page_token"]
    return json.dumps({"reportRequests": [page_request]})


def _next_page_token(body: str) -> str | None:
    """Return the next page token, or None if the page is the last one or is malformed.

    Malformed pages are quarantined later, during parsing.
    """
    try:
        return json.loads(body)["reports"][0]["nextPageToken"]
    except (ValueError, LookupError, TypeError):
        return None
