"""Streaming order attribution and delivery, with corrections when better visitor ids arrive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, zeroifnull

from tilltrace.operators import conversions
from tilltrace.operators.attribution import attribute_each_day
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.identity import best_touches
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import lookup_join, number_rows
from tilltrace.operators.web import daily_web_ids
from tilltrace.plans.inputs import Inputs
from tilltrace.rules import EVENT_KEY, CUSTOMER_KEY, LIVE_CATEGORY
from tilltrace.sinks.delivery import Sender, DeliveryWriteAheadLog, deliver_conversions
from tilltrace.sinks.folders import materialize
from tilltrace.sinks.store import Store
from tilltrace.sinks.tables import KeyedTable
from tilltrace.streaming.job import StreamJob

_DOCUMENT_KEY = ["doc", "order_day", "tracker"]
_ORDER_DETAIL_COLUMNS = [*CUSTOMER_KEY, "date", "amount"]
_ORDER_COLUMNS = [*_DOCUMENT_KEY, "occurrence", *_ORDER_DETAIL_COLUMNS]
_DECISION_COLUMNS = ["batch", "correction", "cid", "source", "previous_cid"]
_LIVE_EVENT_KEY = [*EVENT_KEY, "correction"]


def _get_latest_decisions(decisions: DataFrame) -> DataFrame:
    latest = F.max(struct(*_DECISION_COLUMNS, *_ORDER_DETAIL_COLUMNS)).alias("latest")
    latest_df = decisions.groupBy(*_DOCUMENT_KEY, "occurrence").agg(latest)
    return latest_df.select(*_DOCUMENT_KEY, "occurrence", "latest.*").select(
        *_ORDER_COLUMNS, *_DECISION_COLUMNS
    )


class LiveAttributionStream(StreamJob):
    """Streams orders, touches and hits, and sends an event as soon as an order is attributed.

    An order's first event has `correction` 0. Whenever a later batch provides a better visitor id,
    the event is resent with an incremented `correction` and the `previous_cid`. Orders are never
    finalized, so the latest event has the id the batch jobs would assign from the same data,
    regardless of late arrivals or batch boundaries.

    A batch reprocesses only the orders whose customer key has a new touch or hit, so it sends at
    most one event per order, even for a hot key. If delivery is interrupted, the attempt is
    recorded as receipts with a null status before the events are resent.
    """

    name = "live_attribution_stream"

    def __init__(
        self,
        streams: Inputs,
        store: Store,
        sender: Sender,
        category: str = LIVE_CATEGORY,
    ) -> None:
        super().__init__(streams, store)
        self._sender = sender
        self._category = category
        self._identity = self.keyed_table("identity", best_touches, CUSTOMER_KEY)
        self._web_ids = self.keyed_table("web_ids", daily_web_ids, CUSTOMER_KEY)
        decisions_table = self.store.table("decisions", "order_day")
        self.decisions = KeyedTable(
            decisions_table, _get_latest_decisions, self.fold_every
        )
        self.receipts = self.store.table("receipts")
        self._notes = DeliveryWriteAheadLog(store.spark, self.receipts)
        self.appended = [self.receipts]

    def rows(self) -> DataFrame:
        streams = self.streams
        streams_by_kind = {
            "order": conversions.lookup_tracker(streams.orders, streams.sites),
            "touch": streams.touches,
            "form": streams.forms.drop("session_id").withColumnRenamed(
                "date", "form_day"
            ),
        }
        return union_by_name(
            *(df.withColumn("kind", lit(kind)) for kind, df in streams_by_kind.items())
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._notes.settle(self._events, _LIVE_EVENT_KEY)
        if not self.decisions.has_batch(batch_id):
            incoming_df = materialize(batch_df)
            self._identity.upsert(
                best_touches(incoming_df.filter("kind = 'touch'")), batch_id
            )
            forms = incoming_df.filter("kind = 'form'").withColumn(
                "date", col("form_day")
            )
            self._web_ids.upsert(daily_web_ids(forms), batch_id)
            orders = materialize(self._orders_to_decide(incoming_df))
            self.decisions.upsert(self._decide(orders, batch_id), batch_id)
        if not self.receipts.has_batch(batch_id):
            self._deliver(batch_id)

    def resend(self) -> DataFrame:
        """Retry events that the receiver has not accepted, and return the new receipts.

        Only an order's latest event is retried, so a stale id is never sent after its correction.
        Call this only while the stream is stopped, because the receipts table is single-writer.
        """
        self._notes.settle(self._events, _LIVE_EVENT_KEY)
        return self._deliver(batch_id=None)

    def result(self) -> DataFrame:
        """Return the receipts for all conversions and corrections sent so far."""
        return self.receipts.read()

    def _orders_to_decide(self, incoming_df: DataFrame) -> DataFrame:
        """Return new orders, plus stored ones with a new touch or hit and their previous id."""
        orders = incoming_df.filter("kind = 'order'").select(
            *_DOCUMENT_KEY, *_ORDER_DETAIL_COLUMNS
        )
        new_orders = number_rows(
            orders, _DOCUMENT_KEY, _ORDER_DETAIL_COLUMNS, "occurrence"
        ).withColumns(
            {
                "is_new": lit(True),
                "previous_cid": lit(None).cast("string"),
                "correction": lit(0),
            }
        )
        if not self.decisions.writes.version:
            return new_orders

        (min_order_day,) = incoming_df.agg(F.min("order_day")).first()
        partition_filter = col("order_day") >= (min_order_day or date.max)
        previous_decisions = self.decisions.writes.read().filter(partition_filter)
        max_occurrences = (
            prefilter_by_keys(previous_decisions, orders, key=_DOCUMENT_KEY)
            .groupBy(*_DOCUMENT_KEY)
            .agg(F.max("occurrence").alias("used"))
        )
        new_orders = lookup_join(
            new_orders, max_occurrences, _DOCUMENT_KEY, nulls_match=True
        )
        new_orders = new_orders.withColumn(
            "occurrence", col("occurrence") + zeroifnull("used")
        ).drop("used")

        interactions = incoming_df.filter("kind != 'order'")
        affected_orders = self.decisions.read(
            narrow=lambda df: prefilter_by_keys(df, interactions)
        )
        return union_by_name(
            new_orders,
            affected_orders.selectExpr(
                *_ORDER_COLUMNS, "correction", "cid AS previous_cid"
            ),
        )

    def _decide(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """Attribute orders using all data received so far, and return new or changed decisions."""
        touches = self._identity.read_for(orders)
        web_ids = self._web_ids.read_for(orders)
        attributed_orders = attribute_each_day(
            orders, touches, web_ids, self.streams.rules.lookback_days
        )
        is_correction = col("previous_cid").isNotNull()
        return (
            attributed_orders.filter("is_new OR cid IS DISTINCT FROM previous_cid")
            .withColumn("correction", col("correction") + is_correction.cast("int"))
            .withColumn("occurrence", col("occurrence").cast("int"))
            .withColumn("batch", lit(batch_id).cast("long"))
            .select(*_ORDER_COLUMNS, *_DECISION_COLUMNS)
        )

    def _deliver(self, batch_id: int | None) -> DataFrame:
        events = self._events(batch_id)
        self._notes.add(batch_id=batch_id)
        return deliver_conversions(
            events, self._sender, self.receipts, _LIVE_EVENT_KEY, batch_id
        )

    def _events(self, batch_id: int | None) -> DataFrame:
        """Return the last attributed batch's events, or all events to retry if `batch_id` is None."""
        if batch_id is None:
            return conversions.undelivered_corrections(self.receipts.read())
        batch_decisions = self.decisions.writes.read_last_write().filter(
            col("batch") == batch_id
        )
        passthrough_columns = ("occurrence", "correction", "previous_cid", "source")
        return conversions.conversion_events(
            batch_decisions.drop("tracker"),
            self.streams.sites,
            self._category,
            passthrough_columns,
        )
