"""Jobs that pull, validate, parse and merge reports from the analytics service."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count_if, inline, lit, struct

from tilltrace.operators import reports, web
from tilltrace.operators.skew import lookup_join
from tilltrace.plans.inputs import Inputs
from tilltrace.rules import HTTP_OK
from tilltrace.sinks.folders import materialize, short_lived_scratch
from tilltrace.sinks.store import Store
from tilltrace.sinks.tables import COMPACTION_INTERVAL, KeyedTable
from tilltrace.sources import report_service
from tilltrace.sources.report_service import ReportService

# Returns the web touches (site, phone, cid and date) in the lookback window ending on a given day.
WebSource = Callable[[Inputs, Store, date], DataFrame]

_REPORT_ROW_KEY = ("client_id", "event_label", "date", "view_id")


class ReportError(RuntimeError):
    """A pull is incomplete or malformed, and the caller chose not to skip the affected data."""


def pull_reports(
    requests: DataFrame,
    service: ReportService,
    store: Store,
    skip_exhausted: bool = False,
) -> DataFrame:
    """Fetch all pages and write them to `report_pages`, partitioned by pull date (`as_of`).

    Every failed attempt is appended to `fetch_errors`. A page that exhausts its retries is stored
    without a body and, unless `skip_exhausted` is set, raises `ReportError` after the successful
    pages are written. A repeated pull replaces a window's pages only if it is complete, or if both
    are incomplete and it fetched at least as many. Returns the current pages for the requests.
    """
    table = store.table("report_pages", "as_of")
    with short_lived_scratch(store.spark):
        fetched = materialize(report_service.read_reports(requests, service))
        recovered = (col("outcome") == "served").alias("recovered")
        errors = fetched.select("request_id", inline("failures"), recovered)
        store.table("fetch_errors", "as_of").append(errors)
        pages = fetched.drop("failures").withColumn("asked", lit(True))
        table.replace_partitions(
            _merge_pages(table.read(), pages) if table.version else pages
        )
    pages = table.read_last_write().filter("asked").drop("asked", "window_id")
    if not skip_exhausted and (
        failed_page := pages.filter("outcome = 'exhausted'").first()
    ):
        raise ReportError(
            f"a report page was never served, see fetch_errors for why: {failed_page}"
        )
    return pages


def _merge_pages(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Merge stored and fetched pages for the fetched `as_of` dates.

    Page boundaries can shift between pulls, so each window is taken entirely from one side.
    """
    days = [day for (day,) in fetched.select("as_of").distinct().collect()]
    stored = stored.filter(col("as_of").isin(days)).withColumn("asked", lit(False))
    pages = stored.unionByName(fetched).withColumnRenamed("asked", "is_new")
    is_new = col("is_new")
    is_served = col("outcome") == "served"
    page_delta = count_if(is_served & is_new) - count_if(is_served & ~is_new)
    was_complete, is_complete = (
        count_if(~is_served & side) == 0 for side in (~is_new, is_new)
    )
    should_replace = (
        bool_and(is_new) | is_complete | (~was_complete & (page_delta >= 0))
    )
    windows = pages.groupBy("window_id").agg(
        bool_or(is_new).alias("asked"),
        (bool_or(is_new) & should_replace).alias("is_new"),
    )
    return lookup_join(pages, windows, ["window_id", "is_new"], "inner").select(
        *fetched.columns
    )


def fetch_errors(store: Store, sites: DataFrame) -> DataFrame:
    """Return all failed fetch attempts with their site, window, status and `error` text.

    `recovered` indicates whether a retry in the same pull succeeded.
    """
    errors = store.table("fetch_errors", "as_of").read()
    request_columns = errors.columns[:3]
    detail_columns = errors.columns[3:]
    with_site = errors.join(sites.select("view_id", "site"), "view_id", "left")
    return with_site.select(*request_columns, "site", *detail_columns)


def check_reports(payloads: DataFrame, store: Store, strict: bool = False) -> DataFrame:
    """Overwrite `report_faults` with the payloads' validation errors and the offending text.

    In `strict` mode, any validation error raises `ReportError` after the table is written.
    """
    table = store.table("report_faults")
    table.replace(reports.rejects(reports.parse_reports(payloads)))
    errors = table.read()
    if strict and (first_error := errors.drop("text").first()):
        raise ReportError(
            f"malformed report content, listed in {table.path}: {first_error}"
        )
    return errors


def touches_from_events(inputs: Inputs, store: Store, as_of: date) -> DataFrame:
    """A `WebSource` that computes the report directly from raw hits."""
    raw = inputs.raw
    touches = web.web_touches_from_events(
        raw.web_events, raw.sites, as_of, inputs.rules
    )
    # Drop the session counts: no job reads them, and they would require a second shuffle.
    return touches.drop("unique_events")


def touches_from_logged_reports(inputs: Inputs, store: Store, as_of: date) -> DataFrame:
    """A `WebSource` that reads the logged responses of the pull made on `as_of`.

    Requests that never succeeded are skipped and recorded in `unserved_requests`.
    """
    rules = inputs.rules
    responses = inputs.raw.report_responses
    in_pull = reports.in_pull(as_of, rules.lookback_days)
    with_site = responses.join(
        inputs.sites.select("view_id", "site"), "view_id", "left"
    )
    in_scope = in_pull & col("site").isNotNull()
    unserved = reports.unserved_requests(with_site, in_scope, rules.max_attempts)
    store.table("unserved_requests", "as_of").replace_days(unserved, as_of)
    served = reports.served_responses(responses, in_pull, rules.max_attempts)
    return _parse_pull(served, inputs, store, as_of)


def touches_from_service(
    service: ReportService,
    step: int = report_service.WINDOW_DAYS,
    skip_exhausted: bool = False,
) -> WebSource:
    """Build a `WebSource` that pulls the lookback period from the service in `step`-day windows."""

    def fetch_touches(inputs: Inputs, store: Store, as_of: date) -> DataFrame:
        lookback = inputs.rules.lookback_days
        if step < 1 or lookback % step:
            raise ValueError(
                f"windows of {step} days cannot tile a lookback of {lookback}"
            )
        windows = report_service.build_report_windows(
            inputs.sites, as_of, step, lookback // step
        )
        pages = pull_reports(windows, service, store, skip_exhausted)
        return _parse_pull(pages, inputs, store, as_of)

    return fetch_touches


def _parse_pull(
    pages: DataFrame, inputs: Inputs, store: Store, as_of: date
) -> DataFrame:
    """Parse a pull's successful pages once and quarantine invalid content in `report_rejects`."""
    served = web.filter_views(pages.filter(col("http_status") == HTTP_OK), inputs.sites)
    payloads = served.select("request_id", "view_id", "as_of", "body")
    parsed = materialize(reports.parse_reports(payloads))
    store.table("report_rejects", "as_of").replace_days(reports.rejects(parsed), as_of)
    return reports.web_touches_from_reports(
        reports.good_rows(parsed), inputs.sites, inputs.rules
    )


def report_row_table(store: Store, fold_every: int = COMPACTION_INTERVAL) -> KeyedTable:
    """Return the persistent table of report rows, where a newer pull overwrites a row's count."""
    return KeyedTable(store.table("report_rows"), _merge_report_rows, fold_every)


def _merge_report_rows(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("last_as_of", "unique_events")).alias("newest")
    return (
        rows.groupBy(*_REPORT_ROW_KEY)
        .agg(F.min("first_as_of").alias("first_as_of"), latest)
        .select(
            "view_id",
            "client_id",
            "event_label",
            "date",
            "newest.unique_events",
            "first_as_of",
            "newest.last_as_of",
        )
    )


def merge_pulls(payloads: DataFrame, table: KeyedTable) -> None:
    """Upsert the successful payloads of one or more pulls into the `report_row_table`.

    The merge is idempotent and order-independent: the result is the same as applying each pull
    once, in `as_of` order.
    """
    parsed = reports.parse_reports(payloads.select("view_id", "as_of", "body"))
    rows = reports.widen_reports(reports.good_rows(parsed)).select(
        *_REPORT_ROW_KEY,
        col("unique_events").try_cast("bigint").alias("unique_events"),
        col("as_of").alias("first_as_of"),
        col("as_of").alias("last_as_of"),
    )
    table.upsert(_merge_report_rows(rows))
