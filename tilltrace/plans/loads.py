"""Load raw orders and touches into clean tables and quarantine invalid rows.

By default, a load is a full refresh from all raw rows. With `loaded_before`, it is incremental: it
appends rows whose `loaded_at` lies between the previous load's cutoff and the start of that day.
Both modes are idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tilltrace.functions.days import day_start
from tilltrace.operators.cleaning import STATUS_OK, classify_orders, classify_touches
from tilltrace.plans.inputs import Inputs
from tilltrace.sinks.store import Store
from tilltrace.sinks.tables import VersionedTable


@dataclass(frozen=True)
class LoadResult:
    """A load's output tables. Quarantined rows keep `raw_phone`, `raw_site` and `status`."""

    clean: DataFrame
    quarantined: DataFrame

    def all_rows(self) -> DataFrame:
        """Return all loaded rows with their `status`, which is 'ok' for clean rows."""
        clean = self.clean.withColumn("status", lit(STATUS_OK))
        return clean.unionByName(self.quarantined.select(*clean.columns))


def load_orders(
    inputs: Inputs, store: Store, loaded_before: date | None = None
) -> LoadResult:
    """Load the tables `orders`, partitioned by order day, and `orders_quarantine`."""
    rows = classify_orders(inputs.raw.orders, inputs.sites, inputs.rules)
    tables = store.table("orders", "order_day"), store.table("orders_quarantine")
    return _load_with_quarantine(rows, *tables, loaded_before)


def load_touches(
    inputs: Inputs, store: Store, loaded_before: date | None = None
) -> LoadResult:
    """Load the tables `touches`, which holds all ranked sources, and `touches_quarantine`."""
    rows = classify_touches(inputs.raw_touches, inputs.rules)
    return _load_with_quarantine(
        rows, store.table("touches"), store.table("touches_quarantine"), loaded_before
    )


class LoadedInputs(Inputs):
    """Inputs whose orders and touches come from the loaded tables.

    Cleaning is not repeated, and reading a day's orders scans only that day's partition.
    """

    def __init__(self, inputs: Inputs, store: Store) -> None:
        super().__init__(inputs.raw, inputs.rules)
        self._store = store

    @cached_property
    def orders(self) -> DataFrame:
        return self._store.table("orders").read()

    @cached_property
    def touches(self) -> DataFrame:
        return self._store.table("touches").read()

    def orders_of(self, day: date, last_day: date | None = None) -> DataFrame:
        return self.orders.filter(col("order_day").between(day, last_day or day))


def _load_with_quarantine(
    rows: DataFrame,
    clean: VersionedTable,
    quarantine: VersionedTable,
    loaded_before: date | None,
) -> LoadResult:
    is_valid = col("status") == STATUS_OK
    _write_incremental(quarantine, rows.filter(~is_valid), loaded_before)
    _write_incremental(
        clean,
        rows.filter(is_valid).drop("status", "raw_phone", "raw_site"),
        loaded_before,
    )
    return LoadResult(clean.read(), quarantine.read())


def _write_incremental(
    table: VersionedTable, rows: DataFrame, loaded_before: date | None
) -> None:
    """Write new rows up to `loaded_before`, or overwrite the table if it is None.

    The cutoff date is committed as the batch id and serves as the table's high-water mark.
    """
    if loaded_before is None:
        table.replace(rows)
        return
    loaded_at = col("loaded_at")
    batch_id = loaded_before.toordinal()
    rows = rows.filter(loaded_at < day_start(loaded_before))
    if last_batch_id := table.last_batch:
        table.append(
            rows.filter(loaded_at >= day_start(date.fromordinal(last_batch_id))),
            batch_id,
        )
    else:
        table.replace(rows, batch_id)
