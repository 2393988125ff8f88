"""Write and backfill the conversion outbox, and deliver its pending events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from tilltrace.operators import conversions
from tilltrace.operators.attribution import attribute_each_day
from tilltrace.operators.cleaning import eligible_orders
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.web import filter_lookback
from tilltrace.plans.inputs import Inputs
from tilltrace.rules import EVENT_KEY, LIVE_CATEGORY
from tilltrace.sinks.delivery import (
    DeliveryMetrics,
    Sender,
    DeliveryWriteAheadLog,
    deliver_conversions,
)
from tilltrace.sinks.folders import materialize, short_lived_scratch
from tilltrace.sinks.store import Store

DateRange = tuple[date, date]


def write_conversions(
    events: DataFrame,
    store: Store,
    category: str = LIVE_CATEGORY,
    days: DateRange | None = None,
    stored: bool = False,
) -> DataFrame:
    """Number events and overwrite the outbox for the inclusive range `days`, or for all dates.

    Other days are unchanged, and a day in the range without events is cleared. Previously written
    events keep their occurrence numbers, and therefore their receipts. Set `stored` to skip
    materializing events that are read directly from a table. Returns the written rows.
    """
    outbox = store.outbox(category)
    in_date_range = col("run_date").between(*days) if days else lit(True)
    existing_dfs = [
        table.read().filter(in_date_range).select(*EVENT_KEY, "value")
        for table in (outbox, store.receipts(category))
        if table.version
    ]
    with short_lived_scratch(store.spark):
        if all(df.isEmpty() for df in existing_dfs):
            is_single_day = days is not None and days[0] == days[1]
            numbered = conversions.number_occurrences(events, not is_single_day, stored)
        else:
            numbered = conversions.continue_occurrences(
                events, union_by_name(*existing_dfs)
            )
            numbered = numbered.hint("rebalance", "run_date")
        if days:
            outbox.replace_days(numbered, *days)
        else:
            outbox.replace(numbered, rebalance=False)
    return outbox.read_last_write()


def backfill_conversions(
    inputs: Inputs,
    store: Store,
    category: str = LIVE_CATEGORY,
    days: DateRange | None = None,
) -> DataFrame:
    """Rebuild the outbox for a date range or all dates, using each day's own web lookback."""
    if days:
        first_day, last_day = days
        span_days = inputs.rules.lookback_days + (last_day - first_day).days
        forms = filter_lookback(inputs.forms, last_day, span_days, "date")
        attributed = _attribute_order_subset(
            inputs.orders_of(first_day, last_day), forms, inputs
        )
    else:
        attributed = inputs.attributed
    events = conversions.conversion_events(attributed, inputs.sites, category)
    return write_conversions(events, store, category, days)


def _attribute_order_subset(
    orders: DataFrame, forms: DataFrame, inputs: Inputs
) -> DataFrame:
    """Attribute a small subset of orders, prefiltering the history by their customer keys."""
    touches = prefilter_by_keys(inputs.touches, orders)
    forms = prefilter_by_keys(forms, orders)
    return attribute_each_day(orders, touches, forms, inputs.rules.lookback_days)


def late_order_catch_up(
    inputs: Inputs, store: Store, category: str = LIVE_CATEGORY
) -> DataFrame:
    """Overwrite `catch_up_outbox` with events for orders that were loaded after their daily run.

    The result identifies the days to backfill and redeliver. The backfill numbers late events
    after the day's existing ones, and `resume_delivery` sends only undelivered events.
    """
    late_orders = conversions.late_orders(inputs.raw.orders)
    orders = materialize(eligible_orders(late_orders, inputs.sites, inputs.rules))
    attributed = _attribute_order_subset(orders, inputs.forms, inputs)
    table = store.run_table("catch_up_outbox", category)
    table.replace(
        conversions.conversion_events(attributed, inputs.sites, category, ["days_late"])
    )
    return table.read()


def resume_delivery(
    store: Store,
    sender: Sender,
    category: str = LIVE_CATEGORY,
    days: DateRange | None = None,
    earlier_log: DataFrame | None = None,
    tally: DeliveryMetrics | None = None,
) -> DataFrame:
    """Send undelivered outbox events and return the new receipts.

    Previous attempts come from the stored receipts and the optional `earlier_log` of a legacy
    system. New receipts are appended to the stored ones, so a rerun retries only events that are
    still undelivered. If given, `tally` collects delivery metrics without an extra pass.

    If a previous run was interrupted, its in-flight events first get receipts with a null status.
    """
    outbox = store.outbox(category)
    receipts = store.receipts(category)
    wal = DeliveryWriteAheadLog(store.spark, receipts)

    def read_pending_events(version: int, days: DateRange | None) -> DataFrame:
        in_date_range = col("run_date").between(*days) if days else lit(True)
        events = outbox.read(version).filter(in_date_range)
        logs = [receipts.read()] if receipts.version else []
        if earlier_log is not None:
            logs.append(earlier_log.filter(col("category") == category))
        if not logs:
            return events.withColumn("earlier_attempts", lit(0).cast("long"))
        attempts = conversions.deduplicate_attempts(
            union_by_name(*logs).filter(in_date_range)
        )
        return conversions.undelivered_events(events, attempts)

    def rebuild_batch(
        outbox_version: int, days: list[str] | None, number: int, out_of: int
    ) -> DataFrame:
        date_range = days and tuple(map(date.fromisoformat, days))
        return _select_delivery_batch(
            read_pending_events(outbox_version, date_range), number, out_of
        )

    def send_batch(number: int) -> DataFrame:
        wal.add(outbox_version=version, days=days, number=number, out_of=sender.waves)
        return deliver_conversions(
            _select_delivery_batch(pending, number, sender.waves),
            sender,
            receipts,
            tally=tally,
        )

    wal.settle(rebuild_batch)
    version = outbox.version
    pending = read_pending_events(version, days)
    if sender.waves > 1:
        pending = materialize(pending)
    return union_by_name(*map(send_batch, range(sender.waves)))


def _select_delivery_batch(pending: DataFrame, number: int, out_of: int) -> DataFrame:
    """Select batch `number` of `out_of` by event key hash. Its receipts are committed together."""
    return (
        pending
        if out_of == 1
        else pending.filter(pmod(F.hash(*EVENT_KEY), out_of) == number)
    )
