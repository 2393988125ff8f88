"""Declared schemas of the raw tables, as mappings of column name to Spark type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

SITES: Schema = {"view_id": "string", "site": "string", "tracker": "string"}

ORDERS: Schema = {
    "date": "timestamp",
    "doc": "string",
    "phone": "string",
    "site": "string",
    "amount": "double",
    "loaded_at": "timestamp",
}

WEB_EVENTS: Schema = {
    "view_id": "string",
    "event_date": "date",
    "session_id": "bigint",
    "client_id": "string",
    "category": "string",
    "label": "string",
    "loaded_at": "timestamp",
}

REPORT_RESPONSES: Schema = {
    "request_id": "bigint",
    "attempt": "int",
    "view_id": "string",
    "as_of": "date",
    "ago_start": "int",
    "ago_end": "int",
    "fetched_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

DELIVERY_LOG: Schema = {
    "sent_at": "timestamp",
    "run_date": "date",
    "tracker": "string",
    "category": "string",
    "label": "string",
    "occurrence": "int",
    "status_code": "int",
    "error": "string",
}

SERVER_HITS: Schema = {
    "hit_at": "timestamp",
    "site": "string",
    "client_id": "string",
    "category": "string",
    "label": "string",
}

VISITOR_REVIEWS: Schema = {
    "review_id": "bigint",
    "reviewed_at": "timestamp",
    "cid": "string",
    "verdict": "string",
}

MATCH_REVIEWS: Schema = {
    "review_id": "bigint",
    "reviewed_at": "timestamp",
    "order_site": "string",
    "order_phone": "string",
    "touch_site": "string",
    "touch_phone": "string",
    "same_person": "boolean",
}


def touches(id_column: str) -> Schema:
    """Return the schema of a touch table that stores its visitor id in `id_column`."""
    return {
        "date": "timestamp",
        "phone": "string",
        "site": "string",
        id_column: "string",
        "loaded_at": "timestamp",
    }


class SchemaError(ValueError):
    """Raised when a table does not match its declared schema."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, table_name: str) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    Timestamps without a time zone are interpreted as UTC. Raises `SchemaError` if a column is
    missing or `phone` is not a string, since a numeric phone has already lost its leading zeros.
    """
    actual_types = dict(df.dtypes)
    if missing := [name for name in schema if name not in actual_types]:
        raise SchemaError(f"{table_name} lacks the columns {missing}")
    if "phone" in schema and actual_types["phone"] != "string":
        raise SchemaError(
            f"{table_name}.phone must be text, not {actual_types['phone']}"
        )

    def build_cast_expr(name: str, data_type: str) -> str:
        if actual_types[name] == data_type:
            return f"`{name}`"
        if (actual_types[name], data_type) == ("timestamp_ntz", "timestamp"):
            return f"CAST(CAST(`{name}` AS string) || 'Z' AS timestamp) AS `{name}`"
        return f"CAST(`{name}` AS {data_type}) AS `{name}`"

    return df.selectExpr(
        *(build_cast_expr(name, data_type) for name, data_type in schema.items())
    )
