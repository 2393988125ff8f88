"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the `labels` and
`benchmark` tables, and processes the full output of the previous stage. All stages except the last
preserve the input columns, regardless of their names. Empty input produces empty output.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, when

from tilltrace.llm.corpus import pack_columns, unpack_columns
from tilltrace.llm.decontamination import drop_contaminated
from tilltrace.llm.mixing import mix_sources
from tilltrace.llm.near_duplicates import drop_near_duplicates
from tilltrace.llm.quality import drop_low_quality, fit_quality_model
from tilltrace.llm.queries import RECIPE, quality_labels, read_table, with_domain
from tilltrace.llm.repeats import remove_duplicate_spans
from tilltrace.llm.words import WHITESPACE_WORD_PATTERN
from tilltrace.session import build_session
from tilltrace.sinks.folders import materialize_with_cleanup


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality, toxic and too-short documents, including null and empty ones.

    Long texts are scored without truncation, documents exactly at a threshold are kept, and
    duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, fit_quality_model(docs, quality_labels(spark, sf_dir))
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each cluster of exact and near duplicates.

    Ties on id are broken by text hash, and identical rows are reduced to one. Null texts and texts
    with no words are never treated as duplicates. Long texts are compared without truncation.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, and drop documents that lose all their words.

    Documents are ordered by id (nulls first), then by text hash. Null and empty texts pass through
    unchanged, identical rows are not deduplicated against each other, and long texts are searched
    without truncation. If an `n_chars` column exists, it is recomputed for modified texts.
    """
    doc_metadata = col("doc").withField("text", lit("")).alias("doc")
    deduped_df = remove_duplicate_spans(
        pack_columns(docs).select("doc.doc_id", "doc.text", doc_metadata)
    )
    is_unchanged = col("n_removed_words") == 0
    retained_df = deduped_df.filter(
        is_unchanged | col("text").rlike(WHITESPACE_WORD_PATTERN)
    )
    if "n_chars" not in docs.columns:
        return unpack_columns(retained_df, "text")
    n_chars = when(is_unchanged, col("doc.n_chars")).otherwise(length("text"))
    return unpack_columns(retained_df.withColumn("n_chars", n_chars), "text", "n_chars")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark items.

    Null and empty texts are kept, long texts are searched without truncation, and duplicate rows
    are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample the training mix defined by `RECIPE`, adding `domain`, `n_tokens`, `epoch` and `draw`.

    A null source is treated as web text, and a null language as a separate language. Null and empty
    texts are never sampled, long texts are never truncated, and duplicate rows are sampled together.
    """
    return mix_sources(with_domain(docs), RECIPE)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents` in order, materializing each stage's output to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("tables", help="folder with documents, labels and benchmark")
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
