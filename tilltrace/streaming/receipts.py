"""Streaming jobs that track conversion event delivery from the log of delivery attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, window

from tilltrace.operators.conversions import is_accepted
from tilltrace.rules import EVENT_KEY
from tilltrace.streaming.job import UpsertJob, deduplicate_with_aggregates


class DeliveryAttemptJob(UpsertJob):
    """Base class for jobs that read the delivery log and deduplicate identical attempts.

    There is no watermark: state is retained for every attempt, so duplicates are detected no
    matter how late they arrive.
    """

    output_mode = "update"

    def rows(self) -> DataFrame:
        delivery_log = self.streams.raw.delivery_log
        return deduplicate_with_aggregates(delivery_log, delivery_log.columns)


class DeliveryStateStream(DeliveryAttemptJob):
    """Tracks each event's delivery attempts and `state`: 'pending', 'delivered' or 'doubled'.

    Pending events form the retry queue.
    """

    name = "delivery_state_stream"
    key = EVENT_KEY

    def changes(self, batch_df: DataFrame) -> DataFrame:
        attempts = batch_df.filter("is_new").withColumns(
            {
                "attempts": lit(1),
                "accepted": is_accepted().cast("int"),
                "delivered_at": when(is_accepted(), col("sent_at")),
                "last_attempt_at": col("sent_at"),
            }
        )
        return self.reduce(attempts)

    def reduce(self, df: DataFrame) -> DataFrame:
        state = (
            when(col("accepted") == 0, "pending")
            .when(col("accepted") == 1, "delivered")
            .otherwise("doubled")
        )
        return (
            df.groupBy(*EVENT_KEY)
            .agg(
                F.sum("attempts").alias("attempts"),
                F.sum("accepted").alias("accepted"),
                F.min("delivered_at").alias("delivered_at"),
                F.max("last_attempt_at").alias("last_attempt_at"),
            )
            .withColumn("state", state)
        )


class DeliveryHealthStream(DeliveryAttemptJob):
    """Counts attempts and failures per tracker in five-minute tumbling windows.

    A window is flagged as `failing` if more than half of its attempts failed.
    """

    name = "delivery_health_stream"
    key = ("slot_start",)

    def changes(self, batch_df: DataFrame) -> DataFrame:
        attempts = batch_df.filter("is_new").select(
            "tracker",
            window("sent_at", "5 minutes")["start"].alias("slot_start"),
            lit(1).alias("attempts"),
            (~is_accepted()).cast("int").alias("failures"),
        )
        return self.reduce(attempts)

    def reduce(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("tracker", "slot_start")
            .agg(
                F.sum("attempts").alias("attempts"), F.sum("failures").alias("failures")
            )
            .withColumn("failing", 2 * col("failures") > col("attempts"))
        )
