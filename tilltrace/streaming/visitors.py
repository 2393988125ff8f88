"""Streaming jobs that update each customer's visitor id as touches and hits arrive.

No watermark is set: late touches must always be processed, so keys can never be evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tilltrace.operators.identity import unpack_touch_rank, touch_rank
from tilltrace.operators.web import web_rank
from tilltrace.rules import CUSTOMER_KEY
from tilltrace.streaming.job import UpsertJob, deduplicate_with_aggregates


class IdentityStream(UpsertJob):
    """Maintains the top-ranked valid touch and the count of valid `touches` per customer key.

    Both aggregates can be merged incrementally, so the job needs no state beyond its table.
    """

    name = "identity_stream"
    key = CUSTOMER_KEY

    def rows(self) -> DataFrame:
        return self.streams.touches.drop("loaded_at")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        return self.reduce(batch_df.withColumn("touches", lit(1)))

    def reduce(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*CUSTOMER_KEY)
            .agg(F.max(touch_rank()).alias("best"), F.sum("touches").alias("touches"))
            .select("site", "phone", *unpack_touch_rank("best"), "touches")
        )


class WebTouchStream(UpsertJob):
    """Maintains the latest web id, last order form date and distinct `sessions` count per key."""

    name = "web_touch_stream"
    key = CUSTOMER_KEY
    output_mode = "update"

    def rows(self) -> DataFrame:
        # Keep state per session rather than as a set per key, to spread hot keys across partitions.
        return deduplicate_with_aggregates(
            self.streams.forms.filter("date IS NOT NULL"),
            [*CUSTOMER_KEY, "session_id"],
            F.max(web_rank()).alias("newest"),
            F.max("date").alias("last_date"),
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        is_new_session = col("is_new") & col("session_id").isNotNull()
        sessions = batch_df.withColumns(
            {
                "cid": col("newest.cid"),
                "cid_date": col("newest.date"),
                "sessions": is_new_session.cast("long"),
            }
        )
        return self.reduce(sessions)

    def reduce(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*CUSTOMER_KEY)
            .agg(
                F.max(struct("cid_date", "cid")).alias("newest"),
                F.max("last_date").alias("last_date"),
                F.sum("sessions").alias("sessions"),
            )
            .select(
                "site",
                "phone",
                "newest.cid",
                "newest.cid_date",
                "last_date",
                "sessions",
            )
        )
