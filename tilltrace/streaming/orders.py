"""Streaming jobs on orders, with touches and hits read as static tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, struct, when

from tilltrace.functions.days import utc_hour
from tilltrace.operators.attribution import attribute_each_day, with_matched_pct
from tilltrace.operators.cleaning import STATUS_OK, classify_orders
from tilltrace.operators.conversions import conversion_events
from tilltrace.operators.identity import best_touches
from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.operators.skew import lookup_join
from tilltrace.operators.web import daily_web_ids
from tilltrace.plans.inputs import Inputs
from tilltrace.rules import CUSTOMER_KEY, LIVE_CATEGORY
from tilltrace.sinks.folders import materialize
from tilltrace.sinks.store import Store
from tilltrace.streaming.job import StreamJob, UpsertJob


class OrderUpsertStream(UpsertJob):
    """Maintains the latest posting and the `postings` count for each order document.

    Ineligible orders and orders without a document number are written to `quarantine`.
    """

    name = "order_upsert_stream"
    key = ("doc", "site")

    def __init__(self, streams: Inputs, store: Store) -> None:
        super().__init__(streams, store)
        self.quarantine = self.store.table("quarantine")
        self.appended = [self.quarantine]

    def rows(self) -> DataFrame:
        orders = classify_orders(
            self.streams.raw.orders, self.streams.sites, self.streams.rules
        )
        status = col("status")
        return orders.withColumn(
            "status",
            when((status == STATUS_OK) & isnull("doc"), "no_doc").otherwise(status),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(batch_df.filter(col("status") != STATUS_OK), batch_id)
        super().write_batch(batch_df, batch_id)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return self.reduce(
            batch_df.filter(col("status") == STATUS_OK).withColumn("postings", lit(1))
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("doc", "site")
            .agg(
                F.max(struct("loaded_at", "date", "phone", "amount")).alias("last"),
                F.sum("postings").alias("postings"),
            )
            .select("*", "last.*")
            .select("site", "doc", "date", "phone", "amount", "loaded_at", "postings")
        )


class OrderConversionStream(StreamJob):
    """Appends a conversion event to an outbox for each incoming order matched to a visitor.

    `history` is pre-aggregated into a small set of attribution candidates when the job is created.
    The join runs inside each micro-batch, where adaptive query execution can split a hot key.
    """

    name = "order_conversion_stream"

    def __init__(
        self,
        streams: Inputs,
        store: Store,
        history: Inputs,
        category: str = LIVE_CATEGORY,
    ) -> None:
        super().__init__(streams, store)
        self.outbox = self.store.outbox(category)
        self.appended = [self.outbox]
        self._category = category
        self._candidates = (
            materialize(best_touches(history.touches)),
            materialize(daily_web_ids(history.forms)),
        )

    def rows(self) -> DataFrame:
        return self.streams.orders.drop("loaded_at")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        touches, web_ids = (prefilter_by_keys(df, batch_df) for df in self._candidates)
        attributed_orders = attribute_each_day(
            batch_df, touches, web_ids, self.streams.rules.lookback_days
        )
        events = conversion_events(
            attributed_orders, self.streams.sites, self._category
        )
        self.outbox.append(events, batch_id)

    def result(self) -> DataFrame:
        return self.outbox.read()


class MatchStatsStream(UpsertJob):
    """Counts total orders and those matching a touch in `history`, per site and order hour."""

    name = "match_stats_stream"
    key = ("hour_start",)

    def __init__(self, streams: Inputs, store: Store, history: Inputs) -> None:
        super().__init__(streams, store)
        customer_keys = history.touches.select(*CUSTOMER_KEY).distinct()
        self._known_keys = materialize(customer_keys.withColumn("known", lit(True)))

    def rows(self) -> DataFrame:
        return self.streams.orders.select(
            *CUSTOMER_KEY, utc_hour("date").alias("hour_start")
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        order_counts = batch_df.groupBy(*CUSTOMER_KEY, "hour_start").agg(
            count("*").alias("orders")
        )
        joined_df = lookup_join(
            order_counts, prefilter_by_keys(self._known_keys, batch_df), CUSTOMER_KEY
        )
        return self.reduce(
            joined_df.withColumn("matched", expr("if(known, orders, 0)"))
        )

    def reduce(self, df: DataFrame) -> DataFrame:
        return with_matched_pct(
            df.groupBy("site", "hour_start").agg(
                F.sum("orders").alias("orders"), F.sum("matched").alias("matched")
            )
        )
