"""Versioned Parquet tables that tolerate crashes, reruns and replayed micro-batches.

Spark's overwrite mode deletes the old files before the new ones are committed. Here each write goes
to its own folders and becomes visible only once a small manifest lists them. A failure at any point
leaves the last committed version readable::

    <table>/[<column>=<value>/]revision=<id>/part-*.parquet
    <table>/_commits/<version>.json

Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from tilltrace.operators.key_filter import prefilter_by_keys
from tilltrace.sinks.folders import HadoopFolder

_REVISION_COLUMN = "revision"
_COMPACTED_SUFFIX = "-packed"

COMPACTION_INTERVAL = 16
SHARD_COLUMN = "shard"


@dataclass(frozen=True)
class _Manifest:
    """A table version: the folders `kept` from the previous version and those newly `added`."""

    schema: dict | None = None
    kept: list[str] = field(default_factory=list)
    added: list[str] = field(default_factory=list)
    last_batch: int | None = None

    @property
    def folders(self) -> list[str]:
        return self.kept + self.added


def _get_partition_value(folder: str) -> str:
    """Return a folder's partition value, or '' if the table is unpartitioned."""
    return folder.rpartition("/")[0].partition("=")[2]


def _make_partition_filter(partitions: Collection[str]) -> Callable[[str], bool]:
    return lambda folder: _get_partition_value(folder) in partitions


def _manifest_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


class VersionedTable:
    """A Parquet table that changes only through atomic, numbered commits.

    Writes accept an optional `batch_id`. An append whose id is at or below the last committed one
    is skipped, which makes the table an exactly-once sink for `foreachBatch`.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: str | None = None
    ) -> None:
        self._spark = spark
        self._folder = HadoopFolder(spark, path)
        self._partition_by = partition_by

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that was never written."""

        def is_missing(version: int) -> bool:
            return not self._folder.exists(_manifest_path(version))

        # Versions are contiguous, so exponential search finds the latest without listing them all.
        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    @property
    def last_batch(self) -> int | None:
        """The id of the last committed batch, if any."""
        return self._manifest().last_batch

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a batch has already been committed."""
        return (
            batch_id is not None
            and (last := self.last_batch) is not None
            and batch_id <= last
        )

    def append(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        rebalance: bool = True,
        overwrite_partitions: Collection[str] = (),
    ) -> None:
        """Append rows, dropping the existing rows of `overwrite_partitions` in the same commit.

        If `rebalance` is False, each task writes its own rows without a shuffle.
        """
        if not self.has_batch(batch_id):
            self._commit(
                rows,
                self._write(rows, rebalance),
                _make_partition_filter(overwrite_partitions),
                batch_id,
            )

    def replace(
        self, rows: DataFrame, batch_id: int | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite the table with `rows` and reset the last committed batch to `batch_id`."""
        manifest = _Manifest(
            rows.schema.jsonValue(), [], self._write(rows, rebalance), batch_id
        )
        self._publish(self.version + 1, manifest)

    def replace_days(
        self, rows: DataFrame, start_date: date, end_date: date | None = None
    ) -> None:
        """Overwrite the partitions in an inclusive date range; days without rows end up empty.

        Rows are written without a shuffle, so each task should hold only a few days.
        """
        self._need_partitions()
        start = start_date.isoformat()
        end = (end_date or start_date).isoformat()
        added = self._write(rows, rebalance=False)
        if out_of_range := [
            folder
            for folder in added
            if not start <= _get_partition_value(folder) <= end
        ]:
            raise ValueError(
                f"rows lie outside the replaced days {start} to {end}: {out_of_range[0]}"
            )
        self._commit(
            rows, added, lambda folder: start <= _get_partition_value(folder) <= end
        )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite)."""
        self._need_partitions()
        added = self._write(rows)
        self._commit(
            rows, added, _make_partition_filter(set(map(_get_partition_value, added)))
        )

    def compact(
        self,
        min_writes: int,
        merge: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Compact partitions with at least `min_writes` revisions by applying `merge` to them."""
        needs_compaction = _make_partition_filter(
            {value for value, depth in self._depths().items() if depth >= min_writes}
        )
        rows = merge(self._read_folders(needs_compaction))
        self._commit(rows, self._write(rows), needs_compaction, batch_id)

    def pack(self, min_writes: int) -> None:
        """Compact appends into one once `min_writes` accumulate. No row is compacted twice."""

        def is_uncompacted(folder: str) -> bool:
            return not folder.endswith(_COMPACTED_SUFFIX)

        uncompacted = filter(is_uncompacted, self._manifest().folders)
        if len({folder.rpartition("/")[2] for folder in uncompacted}) >= min_writes:
            rows = self._read_folders(is_uncompacted)
            self._commit(
                rows, self._write(rows, mark=_COMPACTED_SUFFIX), is_uncompacted
            )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table at the given version, defaulting to the latest."""
        manifest = self._manifest(version)
        return self._scan(manifest, manifest.folders)

    def read_last_write(self) -> DataFrame:
        """Read only the rows added by the latest commit."""
        manifest = self._manifest()
        return self._scan(manifest, manifest.added)

    def depth(self) -> int:
        """Return the maximum number of revisions a read must combine in any one partition."""
        return max(self._depths().values(), default=0)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, safe to delete while no job uses the table."""
        live_folders = set(self._manifest().folders)
        return [
            f"{self.path}/{folder}"
            for folder in self._find("*")
            if folder not in live_folders
        ]

    def _need_partitions(self) -> None:
        if not self._partition_by:
            raise ValueError(f"{self.path} has no partitions to replace")

    def _depths(self) -> Counter[str]:
        return Counter(map(_get_partition_value, self._manifest().folders))

    def _find(self, revision: str) -> list[str]:
        return self._folder.find(
            f"{'*=*/' if self._partition_by else ''}{_REVISION_COLUMN}={revision}"
        )

    def _write(
        self, rows: DataFrame, rebalance: bool = True, mark: str = ""
    ) -> list[str]:
        revision = f"r{uuid.uuid4().hex[:16]}{mark}"
        if self._partition_by:
            # Rebalancing coalesces a small partition into one file and splits a large one.
            output_df = (
                rows.hint("rebalance", self._partition_by) if rebalance else rows
            )
            writer = output_df.withColumn(_REVISION_COLUMN, lit(revision)).write.mode(
                "append"
            )
            writer.partitionBy(self._partition_by, _REVISION_COLUMN).parquet(self.path)
        else:
            rows.write.parquet(f"{self.path}/{_REVISION_COLUMN}={revision}")
        return self._find(revision)

    def _commit(
        self,
        rows: DataFrame,
        added: list[str],
        is_replaced: Callable[[str], bool],
        batch_id: int | None = None,
    ) -> None:
        version = self.version
        previous_manifest = self._manifest(version)
        retained = [
            folder for folder in previous_manifest.folders if not is_replaced(folder)
        ]
        last_batch = previous_manifest.last_batch if batch_id is None else batch_id
        self._publish(
            version + 1, _Manifest(rows.schema.jsonValue(), retained, added, last_batch)
        )

    def _publish(self, version: int, manifest: _Manifest) -> None:
        self._folder.publish_text(_manifest_path(version), json.dumps(asdict(manifest)))

    def _manifest(self, version: int | None = None) -> _Manifest:
        version = self.version if version is None else version
        if version < 1:
            return _Manifest()
        return _Manifest(**json.loads(self._folder.read_text(_manifest_path(version))))

    def _read_folders(self, predicate: Callable[[str], bool]) -> DataFrame:
        manifest = self._manifest()
        return self._scan(manifest, list(filter(predicate, manifest.folders)))

    def _scan(self, manifest: _Manifest, folders: list[str]) -> DataFrame:
        if manifest.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if not folders:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self._spark.range(0).select(*null_columns)
        reader = self._spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{f}" for f in folders)).select(
            *schema.names
        )


class KeyedTable:
    """A merge-on-read table with one row per key.

    `reduce` merges any mix of existing and new rows into one row per key, preserving the schema. An
    upsert writes only the incoming rows and defers merging to readers, so its cost scales with the
    change rather than the table. Once a partition has `fold_every` revisions, the next upsert also
    compacts it. A key must always map to the same partition.
    """

    def __init__(
        self,
        writes: VersionedTable,
        reduce: Callable[[DataFrame], DataFrame],
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.writes = writes
        self._reduce = reduce
        self._fold_every = fold_every

    def has_batch(self, batch_id: int | None) -> bool:
        """Return whether a micro-batch has already been upserted."""
        return self.writes.has_batch(batch_id)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or update rows by key. `rows` must contain at most one row per key."""

        def merge(existing_rows: DataFrame) -> DataFrame:
            return self._reduce(existing_rows.unionByName(rows))

        if self.writes.depth() < self._fold_every:
            self.writes.append(rows, batch_id)
        elif not self.has_batch(batch_id):
            self.writes.compact(self._fold_every, merge, batch_id)

    def read(self, narrow: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Read one row per key. `narrow` may prefilter whole keys to reduce the merge's shuffle."""
        rows = narrow(self.writes.read()) if narrow else self.writes.read()
        return rows if self.writes.depth() == 1 else self._reduce(rows)


class ShardedTable(KeyedTable):
    """A keyed table partitioned by `SHARD_COLUMN`, a hash of `key`.

    Upserts write and compact only the affected shards, and lookups read only the shards that
    contain the requested keys.
    """

    def __init__(
        self,
        writes: VersionedTable,
        reduce: Callable[[DataFrame], DataFrame],
        key: Sequence[str],
        shards: int,
        fold_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self._key = key
        self._shard = pmod(F.hash(*key), shards)
        super().__init__(writes, lambda rows: self._placed(reduce(rows)), fold_every)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(SHARD_COLUMN, self._shard)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        super().upsert(self._placed(rows), batch_id)

    def read(self, narrow: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        return super().read(narrow).drop(SHARD_COLUMN)

    def read_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the rows for all keys in `lookup_keys`, possibly with a few false positives."""
        shards = [
            shard for (shard,) in lookup_keys.select(self._shard).distinct().collect()
        ]
        shard_filter = col(SHARD_COLUMN).isin(shards)
        return self.read(
            lambda rows: prefilter_by_keys(
                rows.filter(shard_filter), lookup_keys, key=self._key
            )
        )
