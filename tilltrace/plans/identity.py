"""Identity tables that let the daily job avoid scanning the full touch history."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tilltrace.operators.identity import best_touches
from tilltrace.rules import CUSTOMER_KEY
from tilltrace.sinks.folders import HadoopFolder
from tilltrace.sinks.store import Store
from tilltrace.sinks.tables import COMPACTION_INTERVAL, KeyedTable
from tilltrace.sources import schemas

# Each marker points to the folder of one file generation; the latest marker is the active one.
_READY_MARKER = "_ready"

_BEST_TOUCH_SCHEMA: schemas.Schema = {
    "site": "string",
    "phone": "string",
    "cid": "string",
    "source": "string",
    "date": "timestamp",
    "priority": "int",
}


class IdentityTable(KeyedTable):
    """The best touch per customer key. It can replace the touch history in any attribution."""

    def __init__(self, store: Store, fold_every: int = COMPACTION_INTERVAL) -> None:
        super().__init__(store.table("identity"), best_touches, fold_every)

    def candidates(self, orders: DataFrame) -> DataFrame:
        """Return all stored touches unmerged, since attribution filters and ranks them anyway."""
        return self.writes.read()


class BucketedIdentityTable:
    """Best touches bucketed by customer key, so that lookups never shuffle them.

    Use this layout when a day has too many customers for a broadcast key filter. Only the day's
    keys are shuffled, to match the table's buckets. Choose `buckets` so that each holds a few
    hundred megabytes. The bucket count is part of the folder name, so layouts never mix.

    Upserts append files and duplicate touches are harmless, so interrupted upserts can be retried.
    Once the buckets hold `fold_every` files each, the next upsert compacts them into a new folder.
    """

    def __init__(
        self, store: Store, buckets: int, fold_every: int = COMPACTION_INTERVAL
    ) -> None:
        if buckets < 1:
            raise ValueError("buckets must be at least 1")
        self._spark = store.spark
        self._folder = HadoopFolder(
            store.spark, f"{store.root}/identity_in_{buckets}_buckets"
        )
        self._buckets = buckets
        self._fold_every = fold_every

    def upsert(self, rows: DataFrame) -> None:
        """Append best touches as one sorted file per bucket, compacting when needed."""
        markers = self._markers()
        generation = current_generation = (
            self._folder.read_text(markers[-1]) if markers else ""
        )
        rows = rows.select(*_BEST_TOUCH_SCHEMA)
        if (
            markers
            and len(self._stored().inputFiles()) >= self._fold_every * self._buckets
        ):
            rows = best_touches(self._stored().union(rows)).select(*_BEST_TOUCH_SCHEMA)
            generation = f"-{uuid.uuid4().hex}"
        with self._in_catalog(generation) as table:
            rows.repartition(self._buckets, *CUSTOMER_KEY).write.insertInto(table)
        if not markers or generation != current_generation:
            self._folder.publish_text(f"{_READY_MARKER}{len(markers):06d}", generation)

    def read(self) -> DataFrame:
        """Return the best touch for each customer key."""
        return best_touches(self._stored())

    def candidates(self, orders: DataFrame) -> DataFrame:
        """Return stored touches for the orders' keys. Join keys are deduplicated to avoid skew."""
        keys = (
            orders.select(*CUSTOMER_KEY)
            .distinct()
            .repartition(self._buckets, *CUSTOMER_KEY)
        )
        return self._stored().join(keys, list(CUSTOMER_KEY), "left_semi")

    def _markers(self) -> list[str]:
        return [
            name
            for name in self._folder.find(f"{_READY_MARKER}*")
            if not name.endswith(".draft")
        ]

    def _stored(self) -> DataFrame:
        if not (markers := self._markers()):
            raise FileNotFoundError(f"nothing has been written to {self._folder.path}")
        with self._in_catalog(self._folder.read_text(markers[-1])) as table:
            return self._spark.table(table)

    @contextmanager
    def _in_catalog(self, generation: str) -> Iterator[str]:
        """Temporarily register a generation as an external table and yield its name.

        Spark reads bucketing metadata only from a catalog. Dropping the table keeps the files.
        """
        table = f"tilltrace_{uuid.uuid4().hex}"
        key = ", ".join(CUSTOMER_KEY)
        self._spark.sql(
            f"""CREATE EXTERNAL TABLE {table} ({schemas.to_ddl(_BEST_TOUCH_SCHEMA)}) USING parquet
                CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self._buckets} BUCKETS
                LOCATION :path""",
            {"path": self._folder.path + generation},
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


StoredIdentity = IdentityTable | BucketedIdentityTable


def merge_touches(new_touches: DataFrame, table: StoredIdentity) -> None:
    """Upsert newly loaded valid touches into the identity table.

    Only a higher-ranked touch replaces a stored one, so the table matches a full rebuild even if
    loads overlap, repeat or arrive out of order.
    """
    table.upsert(best_touches(new_touches))
