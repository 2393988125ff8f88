"""Readers for raw tables backed by files, a catalog, file streams or existing DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cached_property, reduce
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tilltrace.rules import DEFAULT_RULES, TouchSource
from tilltrace.sources import schemas
from tilltrace.sources.registry import prepare_site_registry
from tilltrace.sources.schemas import Schema

# Text formats have no embedded schema, so they are parsed strictly against the declared one.
_TEXT_FORMAT_OPTIONS = {
    "csv": {
        "mode": "FAILFAST",
        "timeZone": "UTC",
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
    },
    "json": {"mode": "FAILFAST", "timeZone": "UTC"},
}


class Tables:
    """Raw input tables, loaded lazily and validated against their declared schemas."""

    def __init__(self, open_table: Callable[[str, Schema], DataFrame]) -> None:
        self._open_table = open_table

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        base_path: str,
        file_format: str = "parquet",
        **options: str,
    ) -> Tables:
        """Read tables from `<base_path>/<table>.<format>`, each a file or a directory of files.

        `options` are passed to the Spark reader. CSV needs a `nullValue` to distinguish nulls
        from empty strings.
        """

        def open_table(name: str, schema: Schema) -> DataFrame:
            reader = spark.read.format(file_format)
            if file_format in _TEXT_FORMAT_OPTIONS:
                reader = reader.schema(schemas.to_ddl(schema)).options(
                    **_TEXT_FORMAT_OPTIONS[file_format]
                )
            return reader.options(**options).load(f"{base_path}/{name}.{file_format}")

        return cls(open_table)

    @classmethod
    def streamed_from_folder(
        cls,
        spark: SparkSession,
        base_path: str,
        file_format: str = "parquet",
        **options: str,
    ) -> Tables:
        """Read the `from_folder` layout as file streams, keeping the site registry static.

        `options` are passed to the file source, for example `maxBytesPerTrigger`.
        """
        static_tables = cls.from_folder(spark, base_path, file_format, **options)

        def open_table(name: str, schema: Schema) -> DataFrame:
            if name == "sites":
                return static_tables.read(name, schema)
            # Streaming reads fill missing columns with nulls, so validate existing files first.
            with suppress(AnalysisException):
                static_tables.read(name, schema)
            reader = spark.readStream.format(file_format).schema(schemas.to_ddl(schema))
            reader = reader.options(
                **{**_TEXT_FORMAT_OPTIONS.get(file_format, {}), **options}
            )
            # The file source rejects a single-file path, but accepts a glob that matches it.
            return reader.load(f"{base_path}/{{{name}.{file_format}}}")

        return cls(open_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Tables:
        """Read tables registered as `<namespace>.<table>` in any of the session's catalogs."""
        return cls(lambda name, schema: spark.table(f"{namespace}.{name}"))

    @classmethod
    def from_frames(cls, dataframes: Mapping[str, DataFrame]) -> Tables:
        """Wrap existing DataFrames from any connector, keyed by table name."""
        return cls(lambda name, schema: dataframes[name])

    def read(self, name: str, schema: Schema) -> DataFrame:
        """Read a table and conform it to the declared schema."""
        return schemas.conform_to_schema(self._open_table(name, schema), schema, name)

    def read_as_stored(self, name: str, schema: Schema) -> DataFrame:
        """Read a table with its original columns and types, for jobs that copy it."""
        return self._open_table(name, schema)

    @cached_property
    def sites(self) -> DataFrame:
        """The validated site registry."""
        return prepare_site_registry(self.read("sites", schemas.SITES))

    @cached_property
    def orders(self) -> DataFrame:
        """Order postings from the back office."""
        return self.read("offline_orders", schemas.ORDERS)

    @cached_property
    def web_events(self) -> DataFrame:
        """Hits recorded by the analytics service."""
        return self.read("web_events", schemas.WEB_EVENTS)

    @cached_property
    def report_responses(self) -> DataFrame:
        """Analytics service responses for every attempt to fetch a report page."""
        return self.read("report_responses", schemas.REPORT_RESPONSES)

    @cached_property
    def delivery_log(self) -> DataFrame:
        """Conversion event delivery attempts from previous runs."""
        return self.read("delivery_log", schemas.DELIVERY_LOG)

    @cached_property
    def server_hits(self) -> DataFrame:
        """Unfiltered logs from the sites' web servers."""
        return self.read("server_hits", schemas.SERVER_HITS)

    @cached_property
    def visitor_reviews(self) -> DataFrame:
        """Analysts' verdicts on visitor ids."""
        return self.read("visitor_reviews", schemas.VISITOR_REVIEWS)

    @cached_property
    def match_reviews(self) -> DataFrame:
        """Manual reviews of whether an order and a touch came from the same person."""
        return self.read("match_reviews", schemas.MATCH_REVIEWS)

    def touches(
        self, sources: Sequence[TouchSource] = DEFAULT_RULES.sources
    ) -> DataFrame:
        """Union the touch tables, aliasing the id as `cid` and adding `source` and `priority`.

        Priorities start at 1 and follow the order of `sources`.
        """

        def read_touch_source(priority: int, source: TouchSource) -> DataFrame:
            return self.read(source.table, schemas.touches(source.id_column)).select(
                lit(source.name).alias("source"),
                lit(priority).alias("priority"),
                "date",
                "phone",
                "site",
                col(source.id_column).alias("cid"),
                "loaded_at",
            )

        # Open tables concurrently, since listing files and reading footers is I/O-bound.
        with ThreadPoolExecutor() as pool:
            return reduce(
                lambda a, b: a.union(b), pool.map(read_touch_source, count(1), sources)
            )
