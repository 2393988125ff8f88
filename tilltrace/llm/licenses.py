"""Fuzzy matching of licence notices using k-gram diagonal voting.

Each k-gram shared by a text and a template votes for a diagonal: the offset between its positions
in the two. An exact copy puts all its votes on one diagonal, and an inserted or deleted word shifts
the remaining votes to an adjacent one (as in FASTA; Pearson and Lipman, 1988).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    expr,
    flatten,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from tilltrace.llm import bloom
from tilltrace.llm.corpus import (
    ROW_KEY_SCHEMA,
    ascii_lower,
    row_key_to_doc_id,
    let,
    map_texts,
    assign_run_ids,
    select_texts,
    join_texts,
)
from tilltrace.llm.license_templates import NAMES, NOTICES, Template
from tilltrace.llm.words import (
    BARE_WORD_PATTERN,
    PUNCTUATION,
    TokenizedBatch,
    to_list_array,
    concat_ranges,
)
from tilltrace.operators.skew import lookup_join
from tilltrace.sinks.folders import materialize, materialize_counted


@dataclass(frozen=True)
class MatchConfig:
    """Template matching thresholds. Matching always ignores punctuation and ASCII case.

    Attributes:
        gram_words: number of words per k-gram. A shorter template forms a single k-gram.
        max_shift: maximum gap between merged diagonals. It is capped at a fifth of the template
            length, so that two consecutive short notices are not merged.
        min_votes: minimum fraction of a template's k-grams a span must match to be a candidate.
        min_similarity: minimum similarity between a span and its template, defined as one minus
            the normalised character edit distance.
    """

    gram_words: int = 3
    max_shift: int = 10
    min_votes: float = 0.4
    min_similarity: float = 0.8


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*NAMES, *NOTICES),
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, and the sorted `spans` that match a template.

    A span has zero-based `first_word` and `stop_word`, `label`, `exact` (the template's flag) and
    `similarity`. Every occurrence of an exact template is reported. Other overlapping spans are
    resolved by highest similarity, then longest span, then label order. A text with no words
    (including a null text) has no spans, and a template with no words matches nothing. Long texts
    are not truncated and duplicate rows are preserved. No other columns are read, and empty input
    produces empty output.
    """
    templates_df = _make_templates_df(docs.sparkSession, templates)
    grams_df, n_grams = materialize_counted(_template_grams(templates_df, config))
    gram_sizes = sorted(
        size for (size,) in grams_df.select("size").distinct().collect()
    )
    with bloom.broadcast_sieve(grams_df.select("gram"), n_grams) as bloom_filter:
        scanned_df = materialize(
            _scan(select_texts(docs), gram_sizes or [config.gram_words], bloom_filter)
        )

    votes_df = lookup_join(
        scanned_df.select("row", inline("grams")), grams_df, ["gram"], "inner"
    )
    candidates_df = materialize(_candidates(votes_df, config))
    spans_df = _select_best_spans(
        _verified(join_texts(candidates_df, docs), templates_df, config)
    )
    result_df = lookup_join(scanned_df.drop("grams"), spans_df, ["row"])
    return row_key_to_doc_id(
        result_df.select("row", "n_words", coalesce("spans", array()).alias("spans"))
    )


def _tokenize(col_name: str) -> Column:
    return regexp_extract_all(ascii_lower(col(col_name)), lit(BARE_WORD_PATTERN), 0)


def _make_templates_df(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    rows = [{"template": i, **vars(template)} for i, template in enumerate(templates)]
    fields = {"template": "int32", "label": "string", "text": "string"}
    fields |= {"exact": "bool", "verbatim": "bool"}
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(fields)))


def _template_grams(templates_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per template k-gram, with its offset (`place`) and the template's `n_grams`."""

    def extract_grams(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"], PUNCTUATION)
        grams, offsets = words.shingles(config.gram_words)
        counts = np.diff(offsets)
        template_idx = np.repeat(np.arange(len(batch)), counts)
        allows_shift = ~batch["exact"].to_numpy(zero_copy_only=False)
        return {
            "template": batch["template"].take(template_idx),
            "gram": grams,
            "place": concat_ranges(np.zeros_like(counts), counts)[0],
            "size": np.minimum(words.counts, config.gram_words)[template_idx],
            "n_grams": counts[template_idx],
            "shift": (allows_shift * np.minimum(words.counts // 5, config.max_shift))[
                template_idx
            ],
        }

    schema = "template int, gram bigint, place int, size int, n_grams int, shift int"
    return map_texts(templates_df.coalesce(1), extract_grams, schema)


def _scan(
    texts: DataFrame, gram_sizes: list[int], bloom_filter: Broadcast
) -> DataFrame:
    """Hash each text's k-grams and keep those that pass the template Bloom filter."""

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"], PUNCTUATION)
        starts, hashes = np.concatenate(
            [words.grams(size) for size in gram_sizes], axis=1
        )
        hits = np.flatnonzero(bloom.contains(bloom_filter.value, hashes))
        hits = hits[np.argsort(starts[hits], kind="stable")]
        fields = [hashes[hits], words.positions(starts[hits])]
        grams = pa.StructArray.from_arrays(fields, ["gram", "position"])
        offsets = np.searchsorted(starts[hits], words.bounds)
        return {
            "row": batch["row"],
            "n_words": words.counts,
            "grams": to_list_array(grams, offsets),
        }

    schema = f"{ROW_KEY_SCHEMA}, n_words bigint, grams array<struct<gram: bigint, position: int>>"
    return map_texts(texts, scan_batch, schema)


def _candidates(votes_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Group votes by diagonal, merge nearby diagonals, and collect spans that reach `min_votes`."""
    diagonals_df = (
        votes_df.withColumn("diagonal", col("position") - col("place"))
        .groupBy("row", "template", "n_grams", "shift", "diagonal")
        .agg(
            collect_set("place").alias("places"),
            F.min("position").alias("first_word"),
            F.max(col("position") + col("size")).alias("stop_word"),
        )
    )
    bands_df = (
        assign_run_ids(
            diagonals_df, ["row", "template"], "diagonal", expr("diagonal + shift")
        )
        .groupBy("row", "template", "n_grams", "run")
        .agg(
            F.size(array_distinct(flatten(collect_list("places")))).alias("votes"),
            F.min("first_word").alias("first_word"),
            F.max("stop_word").alias("stop_word"),
        )
    )
    return (
        bands_df.filter(col("votes") / col("n_grams") >= config.min_votes)
        .groupBy("row")
        .agg(collect_list(struct("template", "first_word", "stop_word")).alias("spans"))
    )


def _verified(
    candidates_df: DataFrame, templates_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Filter candidate spans by Levenshtein similarity to their template."""

    def add_span_text(words: Column, span: Column) -> Column:
        positions = sequence(span["first_word"], span["stop_word"] - 1)
        return span.withField(
            "found", array_join(transform(positions, lambda i: words[i]), " ")
        )

    spans_with_text = let(
        _tokenize("text"),
        lambda words: transform("spans", lambda s: add_span_text(words, s)),
    )
    normalized_df = templates_df.withColumn("text", array_join(_tokenize("text"), " "))
    spans_df = lookup_join(
        candidates_df.select("row", inline(spans_with_text)),
        normalized_df,
        ["template"],
        "inner",
    )
    edit_distance = levenshtein("found", "text")
    similarity = 1 - edit_distance / greatest(length("found"), length("text"))
    threshold = when(col("exact") | col("verbatim"), 1).otherwise(config.min_similarity)
    return (
        spans_df.withColumn("similarity", similarity)
        .filter(col("similarity") >= threshold)
        .select("row", "first_word", "stop_word", "label", "exact", "similarity")
    )


def _select_best_spans(spans_df: DataFrame) -> DataFrame:
    """Keep all `exact` spans and the best of each group of other overlapping spans.

    Related licences share most of their text, so one notice can match several templates.
    """
    runs_df = assign_run_ids(
        spans_df, ["row", "exact"], "first_word", col("stop_word") - 1
    )
    rank_window = Window.partitionBy("row", "exact", "run").orderBy(
        desc("similarity"), col("first_word") - col("stop_word"), "label", "first_word"
    )
    return (
        runs_df.withColumn("rank", row_number().over(rank_window))
        .filter("exact OR rank = 1")
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct(*spans_df.drop("row").columns))).alias(
                "spans"
            )
        )
    )
