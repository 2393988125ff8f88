"""Helpers for running reference SQL in DuckDB and comparing the results with Spark's."""

from __future__ import annotations

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tilltrace.queries.catalog import prepend_required_ctes


def connect(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `folder`."""
    conn = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        conn.sql(f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{files}')")
    return conn


def run_reference_sql(folder: str | Path, sql: str) -> pd.DataFrame:
    """Run a SQL query in DuckDB, prepending any shared CTEs it requires."""
    with connect(folder) as conn:
        return conn.sql(prepend_required_ctes(sql)).to_arrow_table().to_pandas()


def as_pandas(df: DataFrame) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas with naive UTC timestamps, matching `run_reference_sql`."""
    pdf = df.toArrow().to_pandas()
    timestamp_columns = pdf.select_dtypes("datetimetz")
    return pdf.assign(
        **{name: pdf[name].dt.tz_localize(None) for name in timestamp_columns}
    )


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(
        *([_strip_timezone(v) for v in column.to_pylist()] for column in table.columns),
        strict=True,
    )
    return sorted(rows, key=_sort_key)


def _field_signature(field: pa.Field) -> tuple[str, str]:
    return field.name, (
        "timestamp" if pa.types.is_timestamp(field.type) else str(field.type)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert list(map(_field_signature, actual.schema)) == list(
        map(_field_signature, expected.schema)
    )
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(
    actual: DataFrame | pa.Table, sql: str, folder: str | Path
) -> None:
    """Assert that `actual` matches the result of running `sql` on the tables in `folder`."""
    with connect(folder) as conn:
        assert_same_rows(actual, conn.sql(sql).to_arrow_table())
