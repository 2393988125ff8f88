"""Queries that run each streaming job over all files currently available in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tilltrace.plans.inputs import Inputs
from tilltrace.queries.conversions.receivers import reliable_receiver
from tilltrace.sinks.store import Store
from tilltrace.streaming.live import LiveAttributionStream
from tilltrace.streaming.orders import (
    MatchStatsStream,
    OrderConversionStream,
    OrderUpsertStream,
)
from tilltrace.streaming.pending import PendingOrderStream
from tilltrace.streaming.receipts import DeliveryHealthStream, DeliveryStateStream
from tilltrace.streaming.reports import ReportIngestStream
from tilltrace.streaming.visitors import IdentityStream, WebTouchStream

# Cap the micro-batch size to limit reprocessing if a job stops partway through a large backlog.
_MAX_BATCH_BYTES = 64 << 30


def _create_streams_and_store(spark: SparkSession, folder: str) -> tuple[Inputs, Store]:
    streams = Inputs.streamed_from_folder(
        spark, folder, maxBytesPerTrigger=_MAX_BATCH_BYTES
    )
    return streams, Store.scratch(spark)


def _create_streams_store_and_history(
    spark: SparkSession, folder: str
) -> tuple[Inputs, Store, Inputs]:
    """Create streaming inputs, a scratch store and static historical inputs.

    Each micro-batch scans the history, so the backlog is processed as a single batch.
    """
    streams = Inputs.streamed_from_folder(spark, folder)
    return streams, Store.scratch(spark), Inputs.from_folder(spark, folder)


def stream_identity_table(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each customer's highest-ranked visitor ID from the touch streams."""
    return (
        IdentityStream(*_create_streams_and_store(spark, folder))
        .drain()
        .result()
        .drop("priority")
    )


def stream_web_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each customer's latest web visitor ID from the hit stream."""
    return WebTouchStream(*_create_streams_and_store(spark, folder)).drain().result()


def stream_order_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert streamed orders, keeping the latest version of each order document."""
    return OrderUpsertStream(*_create_streams_and_store(spark, folder)).drain().result()


def stream_order_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Build conversion events from the order stream and return the resulting outbox."""
    return (
        OrderConversionStream(*_create_streams_store_and_history(spark, folder))
        .drain()
        .result()
    )


def stream_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain hourly match rates per site from the order stream."""
    return (
        MatchStatsStream(*_create_streams_store_and_history(spark, folder))
        .drain()
        .result()
    )


def stream_pending_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each order as matched immediately, matched within three days or expired."""
    return (
        PendingOrderStream(*_create_streams_and_store(spark, folder))
        .drain()
        .close()
        .result()
    )


def stream_live_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Send conversions and corrections to a stub receiver as orders, touches and hits arrive."""
    job = LiveAttributionStream(
        *_create_streams_and_store(spark, folder), reliable_receiver()
    )
    return job.drain().result().drop("sent_at")


def stream_report_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse report responses as they arrive and return ingestion counts per view and pull."""
    return (
        ReportIngestStream(*_create_streams_and_store(spark, folder)).drain().result()
    )


def stream_delivery_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each conversion event's delivery state from the stream of delivery attempts."""
    return (
        DeliveryStateStream(*_create_streams_and_store(spark, folder)).drain().result()
    )


def stream_delivery_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count failures per tracker in five-minute windows to detect ongoing outages."""
    return (
        DeliveryHealthStream(*_create_streams_and_store(spark, folder)).drain().result()
    )
