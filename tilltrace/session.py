"""SparkSession helpers and default job configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Streaming state grows with the number of customers, so it is kept on disk and not on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Report bodies and duplicated data compress so well that 1 MB of shuffle is costly to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single job or micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let identical stages, such as the touch table scans, share one compiled class.
    "spark.sql.codegen.useIdInClassName": "false",
    # Per-session class loaders force every stream and cloned session to recompile generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Parquet has no min/max statistics for the default INT96 timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    **STATE_STORE_SETTINGS,
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `SESSION_SETTINGS`, overridden by `settings`.

    Leave `master` unset when running under spark-submit.
    """
    builder = SparkSession.builder.appName("tilltrace").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default settings for streaming queries.

    Spark never coalesces state partitions, so local mode uses only one per core.
    """
    cores = str(spark.sparkContext.defaultParallelism)
    return STATE_STORE_SETTINGS | (
        {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}
    )


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
