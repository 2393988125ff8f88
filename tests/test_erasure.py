"""Erasure affects only the requested phone numbers and their linked client ids. All customers are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import day, lit, udf

from tests.building import SCHEMAS, at, make_df, collect_sorted_rows, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows
from tilltrace import Inputs, Tables, cli
from tilltrace.plans import erasure
from tilltrace.queries import cleaning
from tilltrace.queries.catalog import sql_definitions

NOON = at("2024-01-30 12:00")
ASKING = "9000000001"
OTHER = "9000000002"


def touch(phone: str | None, cid: str | None) -> tuple:
    return None, phone, "unregistered.example", cid, NOON


def hit(label: str | None, cid: str) -> tuple:
    return None, None, 1, cid, "Search", label, NOON


def make_shared_browser_rows(num_phones: int) -> list[tuple]:
    """Build touches for a browser shared by `num_phones` valid phone numbers, including the requester's."""
    phones = [ASKING, "12345", *(f"80000000{n:02d}" for n in range(num_phones - 1))]
    return [touch(phone, f"shared by {num_phones}") for phone in phones]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("before"),
        offline_orders=[
            (NOON, "d", phone, None, 1.0, NOON) for phone in (f"8-{ASKING}", OTHER)
        ],
        request_touches=[
            touch(ASKING, "own"),
            touch(OTHER, "own"),
            touch(OTHER, "two links away"),
        ],
        contact_touches=[
            touch(phone, cid) for phone in (ASKING, OTHER) for cid in ("0", None)
        ],
        chat_touches=[touch(None, "from a hit")] * 2,
        communication_touches=make_shared_browser_rows(20)
        + make_shared_browser_rows(21),
        web_events=[
            hit(f"tel. {ASKING}", "from a hit"),
            hit(None, "own"),
            hit("sofa", "Own"),
        ],
    )


def erase(spark, inputs: Inputs, output_dir: Path):
    requests_df = make_df(
        spark, "phone string", zip(["+7 (900) 000-00-01", ASKING, "12345", None])
    )
    return erasure.erase_customers(inputs, requests_df, str(output_dir))


def test_erases_phones_and_linked_client_ids_idempotently(spark, folder, tmp_path):
    def read_source_files() -> dict[Path, bytes]:
        return {path: path.read_bytes() for path in Path(folder).glob("*/*")}

    original_files = read_source_files()
    summary_df = erase(spark, Inputs.from_folder(spark, folder), tmp_path / "once")
    assert collect_sorted_rows(summary_df.drop("load_day")) == [
        ("chat_touches", 2, 0, 2, 0),
        ("communication_touches", 43, 2, 20, 21),
        ("contact_touches", 4, 2, 0, 2),
        ("offline_orders", 2, 1, 0, 2),
        ("request_touches", 3, 1, 1, 1),
        ("web_events", 3, 1, 1, 1),
    ]
    erased_tables = Tables.from_folder(spark, str(tmp_path / "once"))
    assert collect_sorted_rows(erased_tables.orders, "phone", "amount") == [
        (None, 1.0),
        (OTHER, 1.0),
    ]
    assert collect_sorted_rows(erased_tables.web_events) == [hit("sofa", "Own")]
    assert (
        read_source_files() == original_files
        and (tmp_path / "once" / "_SUCCESS").exists()
    )

    rerun_summary_df = erase(spark, Inputs(erased_tables), tmp_path / "twice")
    assert rerun_summary_df.filter("by_phone + by_id > 0").isEmpty()
    rerun_tables = Tables.from_folder(spark, str(tmp_path / "twice"))
    for (name,) in collect_sorted_rows(summary_df, "table_name"):
        assert_same_rows(
            rerun_tables.read(name, SCHEMAS[name]),
            erased_tables.read(name, SCHEMAS[name]),
        )


def test_scans_table_twice_to_find_ids_and_once_to_copy(spark, folder, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row() -> bool:
        rows_read.add(1)
        return True

    frames = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in SCHEMAS}
    hits_df = frames["web_events"]
    frames["web_events"] = hits_df.filter(
        udf(count_row, "boolean").asNondeterministic()()
    )
    erase(spark, Inputs(Tables.from_frames(frames)), tmp_path)
    assert rows_read.value == 3 * hits_df.count()


def test_counts_duplicates_and_nulls_per_load_day_when_all_ids_pass_prefilter(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(erasure, "prefilter_by_keys", lambda df, keys_df, key: df)
    other_rows = [
        touch(None, "own"),
        touch(OTHER, "stranger"),
        touch(ASKING, None),
        touch(None, None),
    ]
    next_day_rows = [
        (*row[:-1], at("2024-01-31 00:00"))
        for row in make_shared_browser_rows(20) + other_rows
    ]
    folder = write_tables(
        tmp_path / "before",
        request_touches=2
        * [touch(ASKING, "own"), *make_shared_browser_rows(20), *next_day_rows],
        web_events=[hit(None, "shared by 20"), hit(None, None)],
    )
    summary_df = erase(spark, Inputs.from_folder(spark, folder), tmp_path / "after")
    assert collect_sorted_rows(summary_df.withColumn("load_day", day("load_day"))) == [
        ("request_touches", 30, 44, 4, 40, 0),
        ("request_touches", 31, 50, 4, 42, 4),
        ("web_events", 30, 2, 0, 1, 1),
    ]


def test_undeclared_columns_are_copied(spark, folder, tmp_path):
    frames = {
        name: spark.read.parquet(f"{folder}/{name}.parquet").withColumn("a.b", lit(7))
        for name in SCHEMAS
    }
    erase(spark, Inputs(Tables.from_frames(frames)), tmp_path)
    for name in ("offline_orders", "chat_touches"):
        assert (
            spark.read.parquet(f"{tmp_path}/{name}.parquet").dtypes
            == frames[name].dtypes
        )


@pytest.mark.parametrize("kept", [100, 0], ids=["a customer left", "other rows lost"])
def test_invalid_output_raises_and_writes_no_success_marker(
    spark, folder, tmp_path, monkeypatch, kept
):
    monkeypatch.setattr(erasure, "_erased", lambda df, *args: df.limit(kept))
    with pytest.raises(erasure.ErasureError):
        erase(spark, Inputs.from_folder(spark, folder), tmp_path)
    assert not (tmp_path / "_SUCCESS").exists()


def test_summary_matches_sql_when_keys_exceed_broadcast_limit(
    cluster_like, awkward, monkeypatch
):
    monkeypatch.setattr(erasure, "MAX_BROADCAST_BYTES", 0)
    summary_df = cleaning.erase_customers(cluster_like, awkward)
    assert_matches_sql(summary_df, sql_definitions()["erase_customers"], awkward)


def test_cli_erase_requires_new_output_folder(spark, folder, tmp_path, capsys):
    (tmp_path / "phones.txt").write_text(f"{ASKING}\n")
    command = [
        "erase",
        "--tables",
        folder,
        "--phones",
        f"{tmp_path}/phones.txt",
        "--output",
    ]
    with pytest.raises(FileExistsError):
        cli.main([*command, folder])
    cli.main([*command, f"{tmp_path}/erased"])
    assert "communication_touches" in capsys.readouterr().out
