"""Send conversion events from the executors and persist a receipt for every attempt."""

from __future__ import annotations

import inspect
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegerType, StringType, StructType, TimestampType

from tilltrace.operators.frames import union_by_name
from tilltrace.rules import EVENT_KEY, HTTP_OK
from tilltrace.session import defaults
from tilltrace.sinks.folders import HadoopFolder, materialize, short_lived_scratch
from tilltrace.sinks.tables import VersionedTable

_DELIVERY_STOPPED_ERROR = "DeliveryStopped: may have been sent by a run that ended before storing its receipts"
# A file open cost above the maximum partition size forces each file into its own task.
_ONE_FILE_PER_TASK_SETTINGS = {"spark.sql.files.openCostInBytes": str(1 << 32)}


@dataclass(frozen=True)
class Sender:
    """Configuration for sending events to a receiver.

    Attributes:
        send: Takes one event as a dict, with at least `event_id`, `tracker`, `cid`, `category`,
            `action`, `label` and `value`, and returns the HTTP response status. Runs on the
            executors. Exceptions are recorded in the receipt.
        tasks: Number of concurrent Spark tasks. Defaults to one per core.
        threads: Number of concurrent requests per task.
        waves: Number of batches the outbox is split into, each committing its own receipts. If
            the application crashes, only the wave in progress is resent.
    """

    send: Callable[[dict], int]
    tasks: int | None = None
    threads: int = 1
    waves: int = 1

    def __post_init__(self) -> None:
        if min(self.threads, self.waves) < 1:
            raise ValueError("threads and waves must be at least 1")
        # Fail fast on a bad signature, which would otherwise produce an error receipt per event.
        inspect.signature(self.send).bind({})


@dataclass
class DeliveryMetrics:
    """Metrics accumulated across deliveries, observed while their receipts are written.

    Attributes:
        attempts: Number of receipts written.
        failed_statuses: Distinct non-200 statuses. None represents attempts with no response.
    """

    attempts: int = 0
    failed_statuses: set[int | None] = field(default_factory=set)

    @contextmanager
    def counting(self, receipts: DataFrame) -> Iterator[DataFrame]:
        """Yield the observed receipts and update the metrics on exit. The block must write them."""
        observation = Observation()
        status = col("status_code")
        yield receipts.observe(
            observation,
            count("*").alias("attempts"),
            count_if(status.isNull()).alias("unanswered"),
            collect_set(when(status != HTTP_OK, status)).alias("refusals"),
        )
        metrics = observation.get
        self.attempts += metrics["attempts"]
        self.failed_statuses.update(
            metrics["refusals"], [None] if metrics["unanswered"] else []
        )


class DeliveryWriteAheadLog:
    """Write-ahead log of pending deliveries, keyed by the receipts table version they start from.

    Committing receipts increments the version, so an entry under the current version indicates an
    interrupted run. This ensures every event that may have reached the receiver is recorded.
    """

    def __init__(self, spark: SparkSession, receipts: VersionedTable) -> None:
        self._receipts = receipts
        self._folder = HadoopFolder(spark, f"{receipts.path}/_waves")

    def add(self, **scope: object) -> None:
        """Log a pending delivery with the parameters needed to reload its events."""
        text = json.dumps(scope | {"begun_at": datetime.now(UTC)}, default=str)
        self._folder.publish_text(
            f"{self._receipts.version}/{uuid.uuid4().hex}.json", text
        )

    def settle(
        self, load_events: Callable[..., DataFrame], key: Sequence[str] = EVENT_KEY
    ) -> None:
        """Append null-status receipts for `load_events(**scope)` of each interrupted delivery."""

        def build_in_doubt_receipts(entry_path: str) -> DataFrame:
            scope = json.loads(self._folder.read_text(entry_path))
            begun_at = datetime.fromisoformat(scope.pop("begun_at"))
            return load_events(**scope).withColumns(
                {
                    "event_id": _event_id(key),
                    "sent_at": lit(begun_at),
                    "status_code": lit(None).cast("int"),
                    "error": lit(_DELIVERY_STOPPED_ERROR),
                }
            )

        if pending_entries := self._folder.find(f"{self._receipts.version}/*.json"):
            self._receipts.append(
                union_by_name(*map(build_in_doubt_receipts, pending_entries))
            )


def deliver_conversions(
    events: DataFrame,
    sender: Sender,
    receipts: VersionedTable,
    key: Sequence[str] = EVENT_KEY,
    batch_id: int | None = None,
    tally: DeliveryMetrics | None = None,
) -> DataFrame:
    """Send each event, append the receipts to a table, and return the persisted receipts.

    A receipt is the event plus `sent_at`, `status_code` and `error`. Events are sent within the
    single action that writes the receipts, so reading the result does not resend them.

    Delivery is at-least-once: a retried task resends its whole partition. Any of those events may
    already have been sent, so each also gets a null-status receipt per failed task attempt. The
    partitions are materialized first, so the send stage has no shuffle read or write. Executor
    loss therefore never resubmits the stage, which would reset the task attempt numbers, and
    completed tasks are never rerun. For exactly-once semantics, the receiver can deduplicate on
    `event_id`, a hash of the event's `key`.
    """
    spark = events.sparkSession
    if spark.conf.get("spark.speculation", "false").lower() == "true":
        raise RuntimeError(
            "turn spark.speculation off: a speculative task would send twice"
        )
    if receipts.has_batch(batch_id):
        return receipts.read_last_write()
    num_tasks = sender.tasks or spark.sparkContext.defaultParallelism
    with short_lived_scratch(spark):
        # Range partitioning on date and hash avoids skew and keeps each day in few files.
        partitioned_events = materialize(
            events.repartitionByRange(num_tasks, "run_date", xxhash64(*key))
        )
        partitioned_events = partitioned_events.coalesce(num_tasks).withColumn(
            "event_id", _event_id(key)
        )
        schema = (
            StructType(list(partitioned_events.schema.fields))
            .add("sent_at", TimestampType())
            .add("status_code", IntegerType())
            .add("error", StringType())
        )
        new_receipts = partitioned_events.mapInArrow(
            _make_send_task(sender.send, sender.threads), schema
        )
        metrics_context = (
            tally.counting(new_receipts) if tally else nullcontext(new_receipts)
        )
        with defaults(
            spark, _ONE_FILE_PER_TASK_SETTINGS
        ), metrics_context as observed_receipts:
            receipts.append(observed_receipts, batch_id, rebalance=False)
    return receipts.read_last_write()


def _event_id(key: Sequence[str]) -> Column:
    return md5(to_json(struct(*key)))


def _make_send_task(send: Callable[[dict], int], num_threads: int) -> Callable:
    """Build a self-contained `mapInArrow` closure, so workers need not import this package."""
    result_schema = pa.schema(
        {
            "sent_at": pa.timestamp("us", "UTC"),
            "status_code": pa.int32(),
            "error": pa.string(),
        }
    )

    def send_event(event: dict) -> dict:
        sent_at = datetime.now(UTC)
        try:
            return {"sent_at": sent_at, "status_code": int(send(event))}
        except Exception as exc:
            return {"sent_at": sent_at, "error": f"{type(exc).__name__}: {exc}"}

    def build_receipts(events: pa.RecordBatch, results: list[dict]) -> pa.RecordBatch:
        columns = pa.RecordBatch.from_pylist(results, result_schema).columns
        return pa.record_batch(
            events.columns + columns, events.schema.names + result_schema.names
        )

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lost_attempts = [
            {
                "sent_at": datetime.now(UTC),
                "error": f"TaskLost: may have been sent in try {n + 1}",
            }
            for n in range(TaskContext.get().attemptNumber())
        ]
        with ThreadPoolExecutor(num_threads) as pool:
            map_fn = pool.map if num_threads > 1 else map
            for batch in batches:
                for lost_attempt in lost_attempts:
                    yield build_receipts(batch, [lost_attempt] * len(batch))
                yield build_receipts(batch, list(map_fn(send_event, batch.to_pylist())))

    return send_partition
