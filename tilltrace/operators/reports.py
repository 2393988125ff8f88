"""Parse the analytics service's JSON reports, with arbitrary headers, into DataFrames."""

from __future__ import annotations

import secrets
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode_outer,
    expr,
    from_json,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from tilltrace.functions.text import parse_compact_date, remove_prefix
from tilltrace.operators.frames import union_by_name
from tilltrace.operators.web import report_to_touches
from tilltrace.rules import DEFAULT_RULES, HTTP_OK, Rules

# The service's header name prefix, and the mapping from our column names to its header names.
NAME_PREFIX = "ga:"
REPORT_COLUMNS = {
    "client_id": "clientId",
    "event_label": "eventLabel",
    "date": "date",
    "device_category": "deviceCategory",
    "unique_events": "uniqueEvents",
    "total_events": "totalEvents",
}

REPORTS_SCHEMA = """ARRAY<STRUCT<
    columnHeader: STRUCT<
        dimensions: ARRAY<STRING>,
        metricHeader: STRUCT<metricHeaderEntries: ARRAY<STRUCT<name: STRING>>>>,
    data: STRUCT<rows: ARRAY<STRUCT<
        dimensions: ARRAY<STRING>,
        metrics: ARRAY<STRUCT<values: ARRAY<STRING>>>>>>>>"""

_STRICT_JSON_OPTIONS = {
    "columnNameOfCorruptRecord": "corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The JSON parser stops after the first value. To reject trailing text, each body is wrapped in a
# two-element array whose second element is a sentinel. The array and the sentinel use a random
# key, so a body cannot close the array early or spoof the sentinel.
_SENTINEL_KEY = f"seal_{secrets.token_hex(16)}"
_ENVELOPE_EXPR = (
    f"""concat('{{"{_SENTINEL_KEY}":[', body, ',{{"{_SENTINEL_KEY}":true}}]}}')"""
)
# Parse as VARIANT, because STRING would silently coerce numbers and objects to text.
_ENVELOPE_SCHEMA = (
    f"{_SENTINEL_KEY} ARRAY<STRUCT<reports: {REPORTS_SCHEMA.replace('STRING', 'VARIANT')}, "
    f"{_SENTINEL_KEY}: BOOLEAN>>, corrupt STRING"
)

# True if the envelope is intact, no array contains a null, and all names and cells are strings.
_IS_PARSEABLE_EXPR = f"""
    json.corrupt IS NULL AND size(json.{_SENTINEL_KEY}) = 2 AND get(json.{_SENTINEL_KEY}, 1).{_SENTINEL_KEY}
    AND get(json.{_SENTINEL_KEY}, 0) IS NOT NULL
    AND forall(get(json.{_SENTINEL_KEY}, 0).reports, report -> report IS NOT NULL
        AND forall(report.columnHeader.dimensions, name ->
            schema_of_variant(name) <=> 'STRING') IS NOT FALSE
        AND forall(report.columnHeader.metricHeader.metricHeaderEntries, entry -> entry IS NOT NULL
            AND (schema_of_variant(entry.name) IN ('STRING', 'VOID')) IS NOT FALSE) IS NOT FALSE
        AND forall(report.data.rows, row -> row IS NOT NULL
            AND forall(row.dimensions, cell -> schema_of_variant(cell) <=> 'STRING') IS NOT FALSE
            AND forall(row.metrics, metric -> metric IS NOT NULL
                AND forall(metric.values, cell -> schema_of_variant(cell) <=> 'STRING') IS NOT FALSE
            ) IS NOT FALSE
        ) IS NOT FALSE
    ) IS NOT FALSE"""


def is_served(max_attempts: int = DEFAULT_RULES.max_attempts) -> Column:
    """Check whether a logged response succeeded within `max_attempts`."""
    return (col("http_status") == HTTP_OK) & col("attempt").between(1, max_attempts)


def in_pull(as_of: date, lookback_days: int = DEFAULT_RULES.lookback_days) -> Column:
    """Check whether a response belongs to the `as_of` pull and falls within the lookback window."""
    return (col("as_of") == as_of) & (col("ago_start") < lookback_days)


def served_responses(
    responses: DataFrame,
    predicate: Column | None = None,
    max_attempts: int = DEFAULT_RULES.max_attempts,
) -> DataFrame:
    """Return the first successful response to each request, if it satisfies `predicate`.

    A response that fails the predicate can still be a request's first, so it is included in the
    ranking, but its body is never read.
    """
    successful = responses.filter(is_served(max_attempts))
    if predicate is not None:
        out_of_scope = successful.filter(~predicate).drop("body")
        successful = successful.filter(predicate).unionByName(
            out_of_scope, allowMissingColumns=True
        )
    # Spark also applies the rank filter before the shuffle, so duplicates cannot skew a task.
    rank = row_number().over(Window.partitionBy("request_id").orderBy("attempt"))
    first_responses = (
        successful.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
    )
    return first_responses if predicate is None else first_responses.filter(predicate)


def unserved_requests(
    responses: DataFrame,
    predicate: Column,
    max_attempts: int = DEFAULT_RULES.max_attempts,
) -> DataFrame:
    """Return the last attempt and status of requests that match `predicate` and never succeeded."""
    response = struct(
        "attempt", "http_status", "view_id", "as_of", "ago_start", "ago_end"
    )
    return (
        responses.groupBy("request_id")
        .agg(
            bool_or(is_served(max_attempts)).alias("served"),
            F.max(when(predicate, response)).alias("last"),
        )
        .filter("NOT served AND last IS NOT NULL")
        .select("request_id", "last.*")
    )


def _explode_reports(payloads: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Explode each body into one row per report, or one row with a `reason` if it is malformed."""
    reports_expr = f"if(reason IS NULL, CAST(get(json.{_SENTINEL_KEY}, 0).reports AS {REPORTS_SCHEMA}), NULL)"
    return (
        payloads.withColumn(
            "json",
            from_json(expr(_ENVELOPE_EXPR), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("reason", expr(f"if({_IS_PARSEABLE_EXPR}, NULL, 'bad_body')"))
        .select(
            *passthrough_cols,
            "reason",
            expr("if(reason IS NULL, NULL, body) AS text"),
            expr(f"posexplode_outer({reports_expr}) AS (report_no, report)"),
        )
    )


def _parse_headers(
    reports: DataFrame, passthrough_cols: list[str], prefix: str
) -> DataFrame:
    """Parse each header once into its `width`, distinct `names` and the last index of each name."""
    metric_names_expr = (
        "coalesce(report.columnHeader.metricHeader.metricHeaderEntries.name, array())"
    )
    header_names = transform(
        expr(f"concat(report.columnHeader.dimensions, {metric_names_expr})"),
        lambda name: remove_prefix(coalesce(name, lit("")), prefix),
    )
    is_bad_header = "report_no IS NOT NULL AND report.columnHeader.dimensions IS NULL"
    last_index_expr = "int(size(listed) - array_position(reverse(listed), name))"
    header_exprs = (
        "report_no",
        f"if({is_bad_header}, 'bad_header', reason) AS reason",
        f"if({is_bad_header}, to_json(report), text) AS text",
        "size(listed) AS width",
        "array_distinct(listed) AS names",
        f"transform(array_distinct(listed), name -> {last_index_expr}) AS places",
        f"if({is_bad_header}, NULL, report.data.rows) AS rows",
    )
    return reports.withColumn("listed", header_names).select(
        *passthrough_cols, *map(expr, header_exprs)
    )


def parse_reports(payloads: DataFrame, prefix: str = NAME_PREFIX) -> DataFrame:
    """Parse the `body` column once into valid and rejected rows, passing other columns through.

    A valid row has `report_no`, `row_no` and `cells`, a map from header name (without `prefix`) to
    string value. Extra cells are ignored, and a duplicate name takes its last cell. A rejected row
    has a `reason` and the offending `text`:

    - 'bad_body': the body is null or not JSON of the expected schema, with string cells;
    - 'bad_header': a report's header has no dimensions;
    - 'no_values': a row has a metric without values;
    - 'short_row': a row has fewer cells than its header has names.
    """
    passthrough_cols = [column for column in payloads.columns if column != "body"]
    # `flatten` returns null if any metric is missing its values.
    values_expr = "flatten(coalesce(row.metrics.values, array()))"
    reason_expr = """CASE WHEN row_no IS NULL THEN reason
        WHEN texts IS NULL THEN 'no_values'
        WHEN size(texts) < width THEN 'short_row' END"""
    cells_expr = "map_from_arrays(names, transform(places, place -> get(texts, place)))"
    return (
        _parse_headers(
            _explode_reports(payloads, passthrough_cols), passthrough_cols, prefix
        )
        .selectExpr("*", "posexplode_outer(rows) AS (row_no, row)")
        .filter("row_no IS NOT NULL OR reason IS NOT NULL")
        .withColumn(
            "texts", expr(f"concat(coalesce(row.dimensions, array()), {values_expr})")
        )
        .withColumn("reason", expr(reason_expr))
        .select(
            *passthrough_cols,
            "report_no",
            "row_no",
            expr(f"if(reason IS NULL, {cells_expr}, NULL) AS cells"),
            "reason",
            expr("if(reason IS NULL, NULL, coalesce(text, to_json(row))) AS text"),
        )
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid rows from the output of `parse_reports`."""
    return parsed.filter(col("reason").isNull()).drop("reason", "text")


def rejects(parsed: DataFrame) -> DataFrame:
    """Return the rejected rows from the output of `parse_reports`."""
    return parsed.filter(col("reason").isNotNull()).drop("cells")


def flatten_reports(report_rows: DataFrame) -> DataFrame:
    """Explode report rows into one row per cell, with its header `name` and its value as `cell`."""
    # With an inner explode, Spark infers filters on `cells` that would each rebuild the map.
    cells = report_rows.select("*", explode_outer("cells").alias("name", "cell"))
    return cells.filter("name IS NOT NULL").drop("cells")


def widen_reports(
    report_rows: DataFrame, columns: Mapping[str, str] = REPORT_COLUMNS
) -> DataFrame:
    """Expand `cells` into one column per entry of `columns`, null where a header lacks the name."""
    cells = (col("cells")[name].alias(column) for column, name in columns.items())
    return report_rows.select("*", *cells).drop("cells")


def union_reports(*reports: DataFrame) -> DataFrame:
    """Union wide reports by name, keeping duplicates and filling missing columns with null."""
    return union_by_name(*reports)


def strip_column_prefix(report: DataFrame, prefix: str = NAME_PREFIX) -> DataFrame:
    """Remove the service's namespace prefix from the column names of a wide report."""
    names = [column.removeprefix(prefix) for column in report.columns]
    if len(set(names)) < len(names):
        raise ValueError(
            f"columns would collide without their prefix: {report.columns}"
        )
    return report.toDF(*names)


def web_touches_from_reports(
    report_rows: DataFrame, sites: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Convert the report rows of registered views to web touches. Unparseable cells become null."""
    report = widen_reports(report_rows).select(
        "view_id",
        "client_id",
        col("event_label").alias("label"),
        parse_compact_date(col("date")).alias("event_date"),
        col("unique_events").try_cast("bigint").alias("unique_events"),
    )
    return report_to_touches(report, sites, rules)
