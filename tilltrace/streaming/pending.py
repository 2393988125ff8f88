"""Buffering of unmatched orders until a touch arrives or they time out."""

from __future__ import annotations

from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tilltrace.functions.days import utc_day
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import repeat_rows, salted_lookup_join
from tilltrace.plans.inputs import Inputs
from tilltrace.rules import CUSTOMER_KEY
from tilltrace.sinks.folders import materialize
from tilltrace.sinks.store import Store
from tilltrace.sinks.tables import KeyedTable
from tilltrace.streaming.job import StreamJob

_ORDER_COLUMNS = ("site", "phone", "doc", "loaded_at")
_OUTCOME_COLUMNS = ("outcome", "first_cid", "released_at")
# Identical orders within a batch are stored as one row with a `copies` count.
_ARRIVAL_COLUMNS = (*_ORDER_COLUMNS, "load_day", "batch", "copies")
_WAITING = "waiting"
_MICROSECOND = timedelta(microseconds=1)
_MAX_TIMESTAMP = 2**62


def _first_touches(touches: DataFrame) -> DataFrame:
    """Return the earliest loaded touch per customer key, breaking ties by the greatest `cid`."""
    earliest = F.max(struct(-unix_micros("loaded_at"), "cid", "loaded_at")).alias(
        "first"
    )
    return (
        touches.groupBy(*CUSTOMER_KEY)
        .agg(earliest)
        .select(*CUSTOMER_KEY, "first.cid", "first.loaded_at")
    )


def _get_latest_outcomes(outcomes: DataFrame) -> DataFrame:
    latest = F.max(struct("turn", *_OUTCOME_COLUMNS)).alias("latest")
    return (
        outcomes.groupBy(*_ARRIVAL_COLUMNS)
        .agg(latest)
        .select(*_ARRIVAL_COLUMNS, "latest.*")
    )


class PendingOrderStream(StreamJob):
    """Assigns one `outcome` to each order, using `loaded_at` as the event time.

    The outcome is 'at_once' if the customer's first touch was loaded no later than the order,
    'waited' if it was loaded within `timeout` after the order, and 'expired' otherwise.

    An order is released in the batch that contains its touch, and expires once any stream advances
    past its deadline. An out-of-order touch updates the order's existing row, so the final result
    is independent of batch boundaries and file order. Pending orders are stored in a table rather
    than in per-key streaming state, so there is no limit on pending orders per key.
    """

    name = "pending_order_stream"

    def __init__(
        self, streams: Inputs, store: Store, timeout: timedelta = timedelta(hours=72)
    ) -> None:
        super().__init__(streams, store)
        self._patience = timeout // _MICROSECOND
        self._first_touches = self.keyed_table(
            "first_touches", _first_touches, CUSTOMER_KEY
        )
        self._clock = self.store.table("clock")
        outcomes_table = self.store.table("outcomes", "load_day")
        self._outcomes = KeyedTable(
            outcomes_table, _get_latest_outcomes, self.fold_every
        )
        self.appended = [self._clock]

    def rows(self) -> DataFrame:
        return union_by_name(
            self.streams.orders.select(*_ORDER_COLUMNS),
            self.streams.touches.select(*CUSTOMER_KEY, "cid", "loaded_at"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._outcomes.has_batch(batch_id):
            return
        incoming_df = materialize(
            batch_df.withColumn("batch", lit(batch_id).cast("long"))
        )
        touches = incoming_df.filter("cid IS NOT NULL")
        self._first_touches.upsert(_first_touches(touches), batch_id)
        previous_watermark, watermark = self._advance_clock(incoming_df, batch_id)
        orders = (
            incoming_df.filter("cid IS NULL")
            .groupBy(*_ORDER_COLUMNS, utc_day("loaded_at").alias("load_day"), "batch")
            .agg(count("*").alias("copies"))
            .withColumn("stored", lit(None))
        )
        if self._outcomes.writes.version:
            orders = orders.unionByName(
                self._to_revisit(touches, previous_watermark, watermark)
            )
        self._settle(orders, watermark, batch_id)

    def close(self) -> Self:
        """Signal the end of the input streams, expiring all pending orders."""
        pending_orders = self._outcomes.read().filter(col("outcome") == _WAITING)
        self._settle(
            pending_orders.select(
                *_ARRIVAL_COLUMNS, struct(*_OUTCOME_COLUMNS).alias("stored")
            ),
            _MAX_TIMESTAMP,
        )
        return self

    def waiting(self) -> DataFrame:
        """Return the orders that are still pending."""
        return self._orders().filter(col("outcome") == _WAITING).select(*_ORDER_COLUMNS)

    def result(self) -> DataFrame:
        return self._orders().filter(col("outcome") != _WAITING)

    def _orders(self) -> DataFrame:
        orders = repeat_rows(self._outcomes.read(), "copies", "copy")
        return orders.select(*_ORDER_COLUMNS, *_OUTCOME_COLUMNS)

    def _advance_clock(self, incoming_df: DataFrame, batch_id: int) -> tuple[int, int]:
        """Advance the watermark and return its values before and after this batch.

        The watermark is the maximum `loaded_at` across all streams, in epoch microseconds.
        """
        batch_max = F.max(unix_micros("loaded_at")).alias("latest")
        self._clock.append(incoming_df.groupBy("batch").agg(batch_max), batch_id)
        previous_watermark = F.max(when(col("batch") < batch_id, col("latest")))
        return (
            self._clock.read()
            .agg(previous_watermark, F.max("latest"))
            .fillna(-_MAX_TIMESTAMP)
            .first()
        )

    def _to_revisit(
        self, touches: DataFrame, previous_watermark: int, watermark: int
    ) -> DataFrame:
        """Return stored orders whose key has a new touch or whose deadline has just passed."""
        start, end = (
            timestamp_micros(lit(ts - self._patience))
            for ts in (previous_watermark, watermark)
        )
        is_due = col("load_day").between(utc_day(start), utc_day(end))
        is_due &= col("loaded_at").between(start, end)
        orders = self._outcomes.read(
            narrow=lambda df: df.filter(is_due).union(
                prefilter_by_keys(df.filter(~is_due), touches)
            )
        )
        return orders.select(
            *_ARRIVAL_COLUMNS, struct(*_OUTCOME_COLUMNS).alias("stored")
        )

    def _settle(
        self, orders: DataFrame, watermark: int, batch_id: int | None = None
    ) -> None:
        """Compute outcomes and upsert those that differ from `stored`, never reverting to waiting."""
        outcome_type = (
            "struct<outcome: string, first_cid: string, released_at: timestamp>"
        )
        orders = materialize(
            orders.withColumn("stored", col("stored").cast(outcome_type))
        )
        first_touches = self._first_touches.read_for(orders).withColumnRenamed(
            "loaded_at", "touched_at"
        )
        order_micros = unix_micros("loaded_at")
        touch_micros = unix_micros("touched_at")
        is_released = touch_micros <= order_micros + self._patience
        outcome = (
            when(touch_micros <= order_micros, "at_once")
            .when(is_released, "waited")
            .when(order_micros + self._patience < watermark, "expired")
            .otherwise(coalesce("stored.outcome", lit(_WAITING)))
        )
        outcomes = salted_lookup_join(orders, first_touches, CUSTOMER_KEY).withColumns(
            {
                "turn": lit(self._outcomes.writes.version),
                "outcome": outcome,
                "first_cid": when(is_released, col("cid")),
                "released_at": when(is_released, greatest("loaded_at", "touched_at")),
            }
        )
        changed_outcomes = outcomes.filter(
            ~col("stored").eqNullSafe(struct(*_OUTCOME_COLUMNS))
        )
        self._outcomes.upsert(
            changed_outcomes.select(*_ARRIVAL_COLUMNS, "turn", *_OUTCOME_COLUMNS),
            batch_id,
        )
