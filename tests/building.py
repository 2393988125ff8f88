"""Helpers for building small test tables and collecting results as plain Python values."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tilltrace.rules import DEFAULT_RULES
from tilltrace.sources import schemas

SCHEMAS = {
    "sites": schemas.SITES,
    "offline_orders": schemas.ORDERS,
    "web_events": schemas.WEB_EVENTS,
    "report_responses": schemas.REPORT_RESPONSES,
    "delivery_log": schemas.DELIVERY_LOG,
    "server_hits": schemas.SERVER_HITS,
    "visitor_reviews": schemas.VISITOR_REVIEWS,
    "match_reviews": schemas.MATCH_REVIEWS,
    **{
        source.table: schemas.touches(source.id_column)
        for source in DEFAULT_RULES.sources
    },
}

SITES = [("1", "a.example", "TRK-A"), ("2", "b.example", "TRK-B")]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples and a schema string of the form 'name type, name type'."""
    schema = dict(column.split() for column in schema_ddl.split(","))
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Append one Parquet file to each given raw table in `folder`.

    Other raw tables are created empty if they don't exist, except `sites`, which defaults to `SITES`.
    """
    for name, schema in SCHEMAS.items():
        path = folder / f"{name}.parquet"
        if name in tables or not path.exists():
            path.mkdir(parents=True, exist_ok=True)
            rows = tables.get(name, SITES if name == "sites" else [])
            # Write, then rename atomically, so a running stream never reads a partial file.
            pq.write_table(make_arrow_table(schema, rows), path / "_incoming")
            (path / "_incoming").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def new_session_with_conf(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create a new session on the same SparkContext with the given configuration."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def get_executed_plan(df: DataFrame) -> str:
    """Execute a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
