"""Plan and fetch report pages from the analytics service, in parallel and with retries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    date_sub,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tilltrace.rules import DEFAULT_RULES, HTTP_OK

# Each pull splits the lookback period into WINDOWS_PER_PULL windows of WINDOW_DAYS days.
WINDOW_DAYS = 5
WINDOWS_PER_PULL = 9

WINDOW_COLUMNS = ("view_id", "as_of", "ago_start", "ago_end")

_BODY_CHARACTERS_PER_BATCH = 16 << 20

_PAGES_SCHEMA = """window_id bigint, page int, view_id string, as_of date, ago_start int, ago_end int,
    attempts int, http_status int, body string,
    failures array<struct<attempt: int, view_id: string, as_of: date, ago_start: int, ago_end: int,
        http_status: int, error: string, failed_at: timestamp>>"""


@dataclass(frozen=True)
class ReportService:
    """Configuration for fetching report pages.

    Attributes:
        fetch: Takes a dict of one request's columns plus `attempt` and `page_token` (None for
            the first page). Returns a dict with `http_status` and optionally `body`,
            `next_page_token`, `final` (true if a failure is non-retryable) and overrides for
            `attempt` or any of `WINDOW_COLUMNS`. Runs on the executors. An exception counts as a
            failed attempt with a null status.
        max_attempts: Maximum number of attempts per page.
        backoff_seconds: Delay before the first retry, doubled for each subsequent retry.
        tasks: Number of concurrent Spark tasks, to stay within a quota. Defaults to one per core.
    """

    fetch: Callable[[dict], dict]
    max_attempts: int = DEFAULT_RULES.max_attempts
    backoff_seconds: float = 0.0
    tasks: int | None = None

    def __post_init__(self) -> None:
        if self.max_attempts < 1:
            raise ValueError("max_attempts must be at least 1")


def resolve_day_offsets(windows: DataFrame, as_of: Column | date) -> DataFrame:
    """Add `start_date` and `end_date`, computed as `as_of` minus `ago_start` and `ago_end` days."""
    as_of_date = lit(as_of)
    return windows.withColumns(
        {
            "start_date": date_sub(as_of_date, "ago_start"),
            "end_date": date_sub(as_of_date, "ago_end"),
        }
    )


def build_report_windows(
    sites: DataFrame,
    as_of: date,
    step: int = WINDOW_DAYS,
    samples: int = WINDOWS_PER_PULL,
) -> DataFrame:
    """Build one request per site and window, using contiguous, disjoint windows up to `as_of`."""
    if step < 1 or samples < 1:
        raise ValueError("step and samples must be at least 1")
    offsets = sequence(lit(0), lit(step * (samples - 1)), lit(step))
    windows = (
        sites.select("site", "view_id", explode(offsets).alias("ago_end"))
        .withColumns({"ago_start": col("ago_end") + (step - 1), "as_of": lit(as_of)})
        .withColumn("request_id", xxhash64(*WINDOW_COLUMNS))
    )
    return resolve_day_offsets(windows, as_of)


def read_reports(requests: DataFrame, service: ReportService) -> DataFrame:
    """Fetch all pages of every request, retrying each page independently.

    Returns one row per page: the window, `attempts`, the last `http_status`, `outcome` ('served'
    or 'exhausted'), the `body` on success, and any `failures`, each with its `error` message.
    Pages after the first get their own `request_id`; `window_id` is the original request's id.
    Every action on the result refetches, so write it to storage once and read it back from there.
    """
    num_tasks = service.tasks or requests.sparkSession.sparkContext.defaultParallelism
    schema = StructType.fromDDL(_PAGES_SCHEMA)
    pages = requests.repartition(num_tasks, "request_id").mapInArrow(
        _make_fetch_task(service, to_arrow_schema(schema)), schema
    )
    is_success = col("http_status") == HTTP_OK
    return pages.select(
        when(col("page") == 0, col("window_id"))
        .otherwise(xxhash64("window_id", "page"))
        .alias("request_id"),
        *WINDOW_COLUMNS,
        "attempts",
        "http_status",
        when(is_success, "served").otherwise("exhausted").alias("outcome"),
        when(is_success, col("body")).alias("body"),
        "window_id",
        "failures",
    )


def _make_fetch_task(service: ReportService, schema: pa.Schema) -> Callable:
    """Build a self-contained `mapInArrow` closure, so workers need not import this package."""
    fetch = service.fetch
    max_attempts = service.max_attempts
    backoff = service.backoff_seconds

    def fetch_page(request: dict) -> dict:
        failures = []
        for attempt in range(1, max_attempts + 1):
            if attempt > 1 and backoff:
                time.sleep(backoff * 2 ** (attempt - 2))
            response = {**request, "attempt": attempt}
            try:
                response = response | fetch(response)
            except Exception as exc:
                response |= {
                    "http_status": None,
                    "body": f"{type(exc).__name__}: {exc}",
                }
            if response["http_status"] == HTTP_OK:
                break
            failures.append(
                {
                    **response,
                    "error": response.get("body"),
                    "failed_at": datetime.now(UTC),
                }
            )
            if response.get("final"):
                break
        window_id = request["request_id"]
        return {
            **response,
            "window_id": window_id,
            "attempts": attempt,
            "failures": failures,
        }

    def fetch_pages(request: dict) -> Iterator[dict]:
        page_number, page_token = 0, None
        while page_number == 0 or page_token:
            page = fetch_page(
                {**request, "page": page_number, "page_token": page_token}
            )
            yield page
            page_number += 1
            page_token = (
                page.get("next_page_token") if page["http_status"] == HTTP_OK else None
            )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, buffered_size = [], 0
        for request in (row for batch in batches for row in batch.to_pylist()):
            for page in fetch_pages(request):
                pages.append(page)
                buffered_size += sum(
                    len(response.get("body") or "") + 1024
                    for response in (page, *page["failures"])
                )
                if buffered_size >= _BODY_CHARACTERS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pages, schema)
                    pages, buffered_size = [], 0
        if pages:
            yield pa.RecordBatch.from_pylist(pages, schema)

    return fetch_partition


def replay_responses(
    responses: DataFrame, max_attempts: int = DEFAULT_RULES.max_attempts
) -> tuple[DataFrame, ReportService]:
    """Return the requests in a response log and a service that replays the recorded responses.

    This reruns a past pull offline. Each request carries its own recorded responses, at most
    `max_attempts` of them, since its rows with the same attempt number are duplicates.
    """
    response = struct("attempt", *WINDOW_COLUMNS, "http_status", "body")
    requests = (
        responses.where(col("attempt").between(1, max_attempts))
        .groupBy("request_id")
        .agg(sort_array(collect_set(response)).alias("answers"))
    )

    def fetch(request: dict) -> dict:
        recorded_responses = request["answers"]
        attempt = request["attempt"]
        return {
            **recorded_responses[attempt - 1],
            "final": attempt == len(recorded_responses),
        }

    return requests, ReportService(fetch, max_attempts)
