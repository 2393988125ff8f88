"""Storage layout for all job outputs."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import SparkSession

from tilltrace.sinks.folders import new_scratch_folder
from tilltrace.sinks.tables import VersionedTable


class Store:
    """A root folder with one subfolder per table."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the shared folder, kept until the application exits."""
        return cls(spark, new_scratch_folder(spark))

    def table(self, name: str, partition_by: str | None = None) -> VersionedTable:
        """Return a handle to the named table, which may not exist yet."""
        return VersionedTable(self.spark, f"{self.root}/{name}", partition_by)

    def run_table(self, name: str, category: str) -> VersionedTable:
        """Return the table for one event category, partitioned by run date.

        Categories share no files, so a test run cannot affect production conversions.
        """
        return self.table(f"{name}/category={quote(category, safe=' ')}", "run_date")

    def outbox(self, category: str) -> VersionedTable:
        """Return the table of conversion events to send."""
        return self.run_table("outbox", category)

    def receipts(self, category: str) -> VersionedTable:
        """Return the receipts table, which has one row per delivery attempt."""
        return self.run_table("receipts", category)
