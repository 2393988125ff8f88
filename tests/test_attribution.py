"""Test the attribution matching rules and the physical plan of the main attribution query."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest

from tests import worked_example
from tests.building import get_executed_plan, collect_sorted_rows, write_tables
from tests.comparing import as_pandas, assert_same_rows, run_reference_sql
from tilltrace import Inputs, Rules
from tilltrace.analysis.matching import attribution_audit_sample
from tilltrace.operators import attribution, cleaning
from tilltrace.queries import RUN_DATE, conversions
from tilltrace.queries import attribution as queries
from tilltrace.queries.analysis import unmatched_reasons


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("example"), **worked_example.TABLES)


@pytest.mark.parametrize(
    "query", [queries.attribute_orders, queries.fallback_to_web_id]
)
def test_attributes_each_order_to_expected_visitor(spark, example, query):
    attributed = collect_sorted_rows(query(spark, example), "doc", "cid", "exist")
    assert attributed == [row[:3] for row in worked_example.EXPECTED]


def test_match_rate_excludes_orders_without_phone_digits(spark, example):
    stats = collect_sorted_rows(queries.match_stats(spark, example))
    assert stats == [("a.example", 8, 7, 87.5), ("b.example", 3, 2, 66.67)]


def test_events_contain_client_id_document_and_integer_value(spark, example):
    events = collect_sorted_rows(
        conversions.conversion_events(spark, example), "label", "action", "value"
    )
    assert events == [
        (doc, cid, value) for doc, cid, _, value in worked_example.EXPECTED if cid
    ]


@pytest.mark.parametrize(
    ("days", "later", "found"),
    [(44, 0, []), (46, 0, ["w5", "w6-old"]), (46, 1, ["w5"])],
)
def test_lookback_length_and_end_date_are_configurable(
    spark, example, days, later, found
):
    inputs = Inputs.from_folder(spark, example, Rules(lookback_days=days))
    attributed_df = inputs.attributed_on(
        RUN_DATE, as_of=RUN_DATE + timedelta(days=later)
    )
    ids = collect_sorted_rows(
        attributed_df.where("doc IN ('o05', 'o06') AND cid IS NOT NULL"), "cid"
    )
    assert [cid for (cid,) in ids] == found


def test_preserves_warehouse_ids_without_web_touches(spark, example):
    inputs = Inputs.from_folder(spark, example)
    orders_df = inputs.orders_of(RUN_DATE)
    empty_forms_df = inputs.forms.limit(0)
    attributed_df = attribution.attribute_orders(
        orders_df, inputs.touches, empty_forms_df
    )
    assert set(collect_sorted_rows(attributed_df, "cid_web", "exist")) == {
        (None, "left_only")
    }
    warehouse_df = attribution.orders_with_cid(orders_df, inputs.touches)
    assert collect_sorted_rows(attributed_df, "doc", "cid") == collect_sorted_rows(
        warehouse_df, "doc", "cid"
    )


@pytest.mark.parametrize(
    ("allowed", "kept"),
    [
        (None, {"A.example", "a.example", "b.example"}),
        ([], {"A.example", "a.example", "b.example"}),
        (["b.example"], {"b.example"}),
    ],
)
def test_site_allowlist_is_optional(spark, example, allowed, kept):
    sites = collect_sorted_rows(
        Inputs.from_folder(spark, example).orders_with_cid(RUN_DATE, allowed), "site"
    )
    assert {site for (site,) in sites} == kept


def test_empty_site_registry_excludes_all_orders(spark, example):
    inputs = Inputs.from_folder(spark, example)
    assert cleaning.eligible_orders(inputs.raw.orders, inputs.sites.limit(0)).isEmpty()


def test_attribution_plan_prunes_scans_and_avoids_python_udfs(
    spark, example, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = get_executed_plan(queries.attribute_orders(session, example))
    assert "offline_orders" not in plan, "the day's orders would be picked out again"
    monkeypatch.setattr("tilltrace.operators.attribution.materialize", lambda df: df)
    plan = get_executed_plan(queries.attribute_orders(session, example))
    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*?), ReadSchema", plan))
    assert (
        "GreaterThanOrEqual(date,2024-01-30" in pushed_filters
        and "LessThan(date,2024-01-31" in pushed_filters
    )
    assert "EqualTo(category,Order)" in pushed_filters
    assert "GreaterThanOrEqual(event_date,2023-12-17)" in pushed_filters
    assert not re.search("loaded_at|session_id", plan)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan)
    assert not re.search(
        r"Filter .*regexp_replace", plan
    ), "phones would be cleaned twice"


def test_full_history_jobs_use_two_shuffles_and_one_web_events_scan(spark, example):
    for df in (
        Inputs.from_folder(spark, example).attributed,
        unmatched_reasons(spark, example),
    ):
        plan = get_executed_plan(df)
        assert plan.count("Exchange hashpartitioning") == 2
        assert len(re.findall(r"FileScan parquet \[[^]]*client_id", plan)) == 1


def test_audit_sample_draws_existing_orders_from_every_stratum(
    spark, cluster_like, awkward
):
    def draw_sample(session):
        return attribution_audit_sample(
            Inputs.from_folder(session, awkward).attributed
        ).toArrow()

    sample = draw_sample(spark)
    assert_same_rows(draw_sample(cluster_like), sample)

    columns = ["site", "source", "date", "doc", "phone", "cid"]
    sample_pdf = as_pandas(spark.createDataFrame(sample))
    orders_pdf = run_reference_sql(
        awkward, f"SELECT {', '.join(columns)} FROM full_attribution"
    )
    order_counts, sample_counts = (
        pdf[columns].astype(str).value_counts() for pdf in (orders_pdf, sample_pdf)
    )
    assert all(count <= order_counts[order] for order, count in sample_counts.items())
    stratum_sizes = orders_pdf.value_counts(["site", "source"])
    assert stratum_sizes.min() < 20 < stratum_sizes.max()
    for stratum, size in stratum_sizes.items():
        pdf = sample_pdf[
            (sample_pdf["site"] == stratum[0]) & (sample_pdf["source"] == stratum[1])
        ]
        assert len(pdf) == min(size, 20)
        assert set(pdf["stratum_orders"]) == {size}
        assert pdf["weight"].sum() == pytest.approx(size)


def test_audit_samples_duplicate_orders_independently(spark):
    orders_df = spark.range(200 * 100).selectExpr(
        "string(id % 200) AS site",
        "'request' AS source",
        "timestamp_seconds(0) AS date",
        "if(id < 200 * 50, 'repeated', string(id)) AS doc",
        "'1' AS phone",
        "'v' AS cid",
    )
    sample_df = attribution_audit_sample(orders_df)
    assert "Partial" in get_executed_plan(sample_df)
    sample_pdf = as_pandas(sample_df)
    duplicates_per_site = (
        (sample_pdf["doc"] == "repeated").groupby(sample_pdf["site"]).sum()
    )
    assert duplicates_per_site.mean() == pytest.approx(10, abs=0.5)
    assert duplicates_per_site.std() == pytest.approx(2, abs=0.4)
