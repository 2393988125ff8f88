"""Test the predefined queries and the corpus pipeline on sample and empty tables."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.building import collect_sorted_rows
from tests.comparing import assert_matches_sql
from tests.llm.texts import (
    TextGenerator,
    assert_same_multiset,
    documents,
    edge_case_rows,
    spaced_words,
)
from tilltrace.llm import queries
from tilltrace.sinks.folders import materialize

QUERIES = [
    corpus_pipeline.run,
    queries.deduplicated_passages,
    queries.training_mix,
    queries.document_languages,
    queries.benchmark_overlap,
    queries.token_counts,
    queries.license_labels,
    queries.near_duplicate_groups,
    queries.url_verdicts,
    queries.language_model_scores,
    queries.quality_verdicts,
]


@pytest.fixture(scope="module")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


def table(directory: str, name: str):
    return pq.read_table(f"{directory}/{name}.parquet").to_pandas()


@pytest.fixture(scope="module")
def on_empty_tables(spark, sample, tmp_path_factory) -> Iterator[dict[object, Future]]:
    """Run all queries in a thread pool, since a query on empty tables leaves most cores idle."""
    directory = tmp_path_factory.mktemp("no_documents")
    for name in ("documents", "labels", "benchmark", "pages"):
        empty_table = pq.read_schema(f"{sample}/{name}.parquet").empty_table()
        pq.write_table(empty_table, directory / f"{name}.parquet")

    def run_query(query) -> list:
        return query(spark, str(directory)).collect()

    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_query, query) for query in QUERIES}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(on_empty_tables, query):
    assert on_empty_tables[query].result() == []


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_groups]
)
def test_query_matches_sql_definition(spark, sample, query):
    assert_matches_sql(
        query(spark, sample), queries.sql_definition(query.__name__), sample
    )


def test_language_detection_is_accurate_on_held_out_documents(spark, sample):
    predictions = (
        queries.document_languages(spark, sample)
        .toPandas()
        .merge(table(sample, "documents"))
    )
    folds = predictions["doc_id"].map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5
    )
    assert predictions["held_out"].equals(folds == 0)
    assert (predictions["lang_pred"] == predictions["lang"])[
        predictions["held_out"]
    ].mean() > 0.98


def test_quality_filter_is_accurate_on_held_out_labels(spark, data_dir, tmp_path):
    labels = table(data_dir / "sf0.1", "labels")
    is_held_out = labels["doc_id"] % 2 == 0
    labels[~is_held_out].to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_dir / "sf0.1" / "documents.parquet"
    )
    predictions = (
        queries.quality_verdicts(spark, str(tmp_path))
        .toPandas()
        .merge(labels[is_held_out])
    )
    pass_rates = (
        predictions[~predictions["base_failed"]]
        .groupby(["quality", "toxic"])["kept"]
        .mean()
    )
    assert (
        pass_rates[1, 0] > 0.99 and pass_rates[0, 0] < 0.1 and pass_rates[1, 1] < 0.15
    )


def test_each_pipeline_stage_removes_its_injected_defects(spark, tmp_path):
    generator = TextGenerator(12)
    prose = [generator.text(200) for _ in range(60)]
    passage = generator.text(90)
    benchmark_text = generator.text(30)
    injected = {
        100: " | ".join(generator.words(200)),
        101: prose[0],
        102: generator.edited(prose[1], 2),
        103: f"{generator.text(150)} {passage} {generator.text(50)}",
        104: f"{generator.text(70)} {passage} {generator.text(130)}",
        105: f"{generator.text(100)} {benchmark_text} {generator.text(100)}",
        106: f"{prose[2]}\n{prose[3]}",
    }
    texts = [*enumerate(prose), *injected.items(), *edge_case_rows()]
    rows = [(n, text, "en", None, text and len(text) or None) for n, text in texts]
    labels = {"doc_id": range(30), "quality": [1] * 30, "toxic": [0] * 30}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [benchmark_text]}),
        tmp_path / "benchmark.parquet",
    )

    docs, dropped_ids = (
        documents(spark, rows, ", lang string, source string, n_chars bigint"),
        [],
    )
    *filters, (_, mix) = corpus_pipeline.STAGES
    for _, stage in filters:
        input_df, docs = docs, materialize(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        input_ids, output_ids = (
            Counter(df.toArrow()["doc_id"].to_pylist()) for df in (input_df, docs)
        )
        dropped_ids.append(sorted(input_ids - output_ids))
    assert dropped_ids == [[-6, -5, -3, -2, -1, 100], [-7, 101, 102], [106], [105]]

    mixed_rows = mix(spark, docs, str(tmp_path)).collect()
    assert len(mixed_rows) == docs.count() and all(
        row.n_chars == len(row.text) for row in mixed_rows
    )
    assert [row.doc_id for row in mixed_rows if passage[200:400] in row.text] == [103]
    assert set(prose) <= {row.text for row in mixed_rows}


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("near_dedup", set(edge_case_rows())),
        ("substring_dedup", edge_case_rows()),
        ("decontamination", edge_case_rows()),
        ("mixing", [row for row in edge_case_rows() if spaced_words(row[1])]),
    ],
)
def test_downstream_stage_handles_edge_cases_without_length_column(
    spark, sample, name, expected
):
    rows = [(*row, None, None) for row in edge_case_rows()]
    docs = documents(spark, rows, ", lang string, source string")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, sample)
    assert result_df.columns[: len(docs.columns)] == docs.columns
    assert_same_multiset(collect_sorted_rows(result_df, "doc_id", "text"), expected)
