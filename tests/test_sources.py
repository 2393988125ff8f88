"""Tests for raw table schema enforcement across file formats and for site registry validation."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from tests import worked_example
from tests.building import (
    SCHEMAS,
    SITES,
    at,
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    write_tables,
)
from tests.comparing import assert_same_rows
from tilltrace import Inputs, Rules, Tables, TouchSource
from tilltrace.queries import RUN_DATE
from tilltrace.sources.registry import RegistryError, prepare_site_registry
from tilltrace.sources.schemas import SchemaError

SITE_COLUMNS = "view_id string, site string, tracker string"


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_tables_round_trip_through_other_formats(
    cluster_like, awkward, tmp_path, file_format
):
    source_tables = Tables.from_folder(cluster_like, awkward)
    copied_tables = Tables.from_folder(
        cluster_like, str(tmp_path), file_format, nullValue=r"\N"
    )
    lossless_options = {
        "header": True,
        "nullValue": r"\N",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    for name in ("offline_orders", "chat_touches", "delivery_log"):
        df = source_tables.read(name, SCHEMAS[name])
        df.write.options(**lossless_options).save(
            f"{tmp_path}/{name}.{file_format}", file_format
        )
        assert_same_rows(copied_tables.read(name, SCHEMAS[name]), df)


def test_reads_tables_from_catalog(spark, awkward):
    orders_df = Tables.from_folder(spark, awkward).orders
    orders_df.createOrReplaceGlobalTempView("offline_orders")
    assert_same_rows(Tables.from_catalog(spark, "global_temp").orders, orders_df)


@pytest.mark.parametrize(
    "open_folder", [Tables.from_folder, Tables.streamed_from_folder]
)
def test_missing_column_raises_instead_of_reading_nulls(
    spark, awkward, tmp_path, open_folder
):
    orders_df = Tables.from_folder(spark, awkward).orders
    orders_df.drop("phone").write.parquet(f"{tmp_path}/offline_orders.parquet")
    with pytest.raises(SchemaError, match="offline_orders lacks .*phone"):
        open_folder(spark, str(tmp_path)).read(
            "offline_orders", SCHEMAS["offline_orders"]
        )


def test_casts_decimal_and_timestamp_ntz_but_rejects_numeric_phones(cluster_like):
    naive_ts = datetime(2024, 1, 30, 23, 30)
    row = {
        "date": naive_ts,
        "doc": 7,
        "phone": "012",
        "site": "a",
        "amount": Decimal("2.5"),
    }
    orders_df = cluster_like.createDataFrame(
        pa.Table.from_pylist([{**row, "loaded_at": naive_ts}]),
        "date timestamp_ntz, doc long, phone string, site string, amount decimal(9, 2),"
        " loaded_at timestamp_ntz",
    )
    expected_ts = at("2024-01-30 23:30")
    converted_df = Tables.from_frames({"offline_orders": orders_df}).orders
    assert collect_sorted_rows(converted_df) == [
        (expected_ts, "7", "012", "a", 2.5, expected_ts)
    ]
    numeric_phone_tables = Tables.from_frames(
        {"offline_orders": orders_df.withColumn("phone", orders_df.doc)}
    )
    with pytest.raises(SchemaError, match="must be text"):
        numeric_phone_tables.read("offline_orders", SCHEMAS["offline_orders"])


@pytest.mark.parametrize(
    ("extra", "complaint"),
    [
        (("3", "a.example", "TRK-C"), "repeats a site"),
        (("1", "c.example", "TRK-C"), "repeats a view_id"),
        (("3", "c.example", None), "null"),
        (("3", None, "TRK-C"), "null"),
    ],
)
def test_rejects_invalid_registry(spark, extra, complaint):
    with pytest.raises(RegistryError, match=complaint):
        prepare_site_registry(make_df(spark, SITE_COLUMNS, [*SITES, extra]))


def test_registry_is_broadcast_only_when_small(cluster_like):
    sites_df = make_df(cluster_like, SITE_COLUMNS, SITES)
    orders_df = make_df(cluster_like, "site string", [("a.example",)])
    assert "Broadcast" in get_executed_plan(
        orders_df.join(prepare_site_registry(sites_df, 2), "site")
    )
    assert "Broadcast" not in get_executed_plan(
        orders_df.join(prepare_site_registry(sites_df, 1), "site")
    )


def test_source_priority_is_configurable(spark, tmp_path):
    folder = write_tables(tmp_path, **worked_example.TABLES)
    sources = TouchSource("chat", "chat_touches", "ga_cid"), TouchSource(
        "notes", "contact_touches"
    )
    attributed_df = Inputs.from_folder(
        spark, folder, Rules(sources=sources)
    ).attributed_on(RUN_DATE)
    matched = collect_sorted_rows(
        attributed_df.filter("cid_warehouse IS NOT NULL"), "doc", "cid"
    )
    assert matched == [("o01", "c1"), ("o02", "j2"), ("o03", "j3")]


@pytest.mark.parametrize(
    "changes",
    [{"lookback_days": 0}, {"sources": ()}, {"sources": (TouchSource("web", "t"),)}],
)
def test_rejects_invalid_rules(changes):
    with pytest.raises(ValueError):
        Rules(**changes)
