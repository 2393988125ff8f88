"""Base classes for streaming jobs: query lifecycle and exactly-once micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from tilltrace.plans.inputs import Inputs
from tilltrace.session import defaults, get_shuffle_partitions, get_stream_defaults
from tilltrace.sinks.folders import HadoopFolder, short_lived_scratch
from tilltrace.sinks.store import Store
from tilltrace.sinks.tables import (
    COMPACTION_INTERVAL,
    SHARD_COLUMN,
    ShardedTable,
    VersionedTable,
)

_SHARDS_FILE = "_shards"


class StreamJob(ABC):
    """Base class for jobs that write the `rows` stream to tables in micro-batches.

    The job's tables and checkpoint are stored under the store's `name` directory. A new instance
    on the same store resumes from that checkpoint. Append-only tables listed in `appended` have
    their small writes compacted every `pack_every` batches.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    fold_every: ClassVar[int] = COMPACTION_INTERVAL
    pack_every: ClassVar[int] = 256

    def __init__(self, streams: Inputs, store: Store) -> None:
        self.streams = streams
        self.store = Store(store.spark, f"{store.root}/{self.name}")
        self.appended: list[VersionedTable] = []

    def keyed_table(
        self,
        name: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        key_columns: Sequence[str],
    ) -> ShardedTable:
        """Return a sharded table for this job that upserts batches by key.

        The shard count is fixed at the session's shuffle partition count when the job is first
        created.
        """
        spark = self.store.spark
        folder = HadoopFolder(spark, self.store.root)
        if not folder.exists(_SHARDS_FILE):
            with defaults(spark, get_stream_defaults(spark)):
                folder.publish_text(_SHARDS_FILE, str(get_shuffle_partitions(spark)))
        num_shards = int(folder.read_text(_SHARDS_FILE))
        return ShardedTable(
            self.store.table(name, SHARD_COLUMN),
            merge_fn,
            key_columns,
            num_shards,
            self.fold_every,
        )

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. The last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with an optional trigger, such as `processingTime="5 minutes"`."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_scratch(self.store.spark):
                self.write_batch(batch_df, batch_id)
            for table in self.appended:
                table.pack(self.pack_every)

        writer = (
            self.rows()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.root}/checkpoint")
            .foreachBatch(process_batch)
        )
        with defaults(self.store.spark, get_stream_defaults(self.store.spark)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def drain(self) -> Self:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()
        return self


class UpsertJob(StreamJob):
    """A job that keeps one row per key in `table`, upserting only the keys in each batch."""

    key: ClassVar[Sequence[str]]

    def __init__(self, streams: Inputs, store: Store) -> None:
        super().__init__(streams, store)
        self.table = self.keyed_table("table", self.reduce, self.key)

    @abstractmethod
    def reduce(self, df: DataFrame) -> DataFrame:
        """Merge rows that have the table's schema into one row per key."""

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch, one per key."""
        return batch_df

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_batch(batch_id):
            # Already committed, but Spark only updates its state store if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.table.upsert(self.changes(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def deduplicate_with_aggregates(
    df: DataFrame, key_columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return running aggregates and an `is_new` flag for each key in a batch, in update mode.

    Uses an aggregation instead of `dropDuplicates` so that duplicates are combined before the
    shuffle and cannot overload a single state partition. In a stream, `current_timestamp` is the
    batch timestamp, which stays the same when the batch is replayed.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = df.withColumn("_batch_time", current_timestamp())
    return timestamped_df.groupBy(*key_columns).agg(is_new.alias("is_new"), *aggregates)
