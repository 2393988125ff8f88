"""The daily job: attribute each of a day's orders to a visitor and report it as a conversion."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from tilltrace.operators.attribution import attribute_orders, match_stats
from tilltrace.operators.conversions import conversion_events
from tilltrace.plans.identity import StoredIdentity
from tilltrace.plans.inputs import Inputs
from tilltrace.plans.outbox import resume_delivery, write_conversions
from tilltrace.plans.reports import WebSource, touches_from_events
from tilltrace.rules import LIVE_CATEGORY, TEST_CATEGORY
from tilltrace.sinks.delivery import DeliveryMetrics, Sender
from tilltrace.sinks.folders import materialize_counted
from tilltrace.sinks.store import Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunTotals:
    """Summary metrics for a run. In `failed_statuses`, None means an attempt got no response."""

    orders: int
    web_touches: int
    attempts: int
    failed_statuses: frozenset[int | None]


@dataclass(frozen=True)
class DailyRun:
    """The stored results of a run. `receipts` holds this run's attempts, or None for a dry run."""

    attributed: DataFrame
    match_stats: DataFrame
    receipts: DataFrame | None
    totals: RunTotals


def run_daily(
    inputs: Inputs,
    store: Store,
    run_date: date,
    category: str = LIVE_CATEGORY,
    sender: Sender | None = None,
    *,
    as_of: date | None = None,
    web_source: WebSource = touches_from_events,
    identity: StoredIdentity | None = None,
) -> DailyRun:
    """Attribute the orders of `run_date`, store the match rates and optionally send events.

    The day's outbox is written before anything is sent, and a rerun sends only the events that
    have no successful receipt. Without a sender this is a dry run, which does not modify the outbox
    or the receipts. Totals are observed during the run's writes, so they need no extra table scan.

    Args:
        as_of: the last day of the web lookback window; defaults to `run_date`.
        web_source: the provider of web touches; see `tilltrace.plans.reports`.
        identity: an identity table to use instead of the full touch history.
    """

    def write_run_table(name: str, df: DataFrame) -> DataFrame:
        table = store.run_table(name, category)
        table.replace_days(df.withColumn("run_date", lit(run_date)), run_date)
        return table.read_last_write().drop("run_date")

    orders = inputs.orders_of(run_date)
    touches = identity.candidates(orders) if identity else inputs.touches
    web_touches, web_touch_count = materialize_counted(
        web_source(inputs, store, as_of or run_date)
    )
    observation = Observation()
    attributed = attribute_orders(orders, touches, web_touches)
    attributed = write_run_table(
        "attributed_orders", attributed.observe(observation, count("*").alias("rows"))
    )
    stats = write_run_table("match_stats", match_stats(attributed))

    receipts, metrics = None, DeliveryMetrics()
    if sender:
        date_range = (run_date, run_date)
        with_order_day = attributed.withColumn("order_day", lit(run_date))
        events = conversion_events(with_order_day, inputs.sites, category)
        write_conversions(events, store, category, date_range, stored=True)
        receipts = resume_delivery(store, sender, category, date_range, tally=metrics)

    totals = RunTotals(
        observation.get["rows"],
        web_touch_count,
        metrics.attempts,
        frozenset(metrics.failed_statuses),
    )
    level = logging.ERROR if totals.failed_statuses else logging.INFO
    log.log(level, "%s of %s: %s", category, run_date, totals)
    return DailyRun(attributed, stats, receipts, totals)


def rehearse_yesterday(
    inputs: Inputs,
    store: Store,
    today: date,
    sender: Sender,
    web_source: WebSource = touches_from_events,
) -> DailyRun:
    """Send yesterday's orders under the test category, with the lookback window ending today."""
    yesterday = today - timedelta(days=1)
    return run_daily(
        inputs,
        store,
        yesterday,
        TEST_CATEGORY,
        sender,
        as_of=today,
        web_source=web_source,
    )
