"""Text quality filtering using heuristic rules and hashed n-gram likelihood ratios.

Words, bigrams, word prefixes and word suffixes are hashed into a fixed number of buckets. One
multinomial is fitted on the trusted documents and another on the raw corpus. A text's score is the
mean log-likelihood ratio over its n-grams (as in Xie, Santurkar, Ma and Liang, 2023). Toxicity is
scored the same way, comparing toxic to trusted text. Only built-in Spark expressions are used, and
n-grams are aggregated map-side, so individual n-grams are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    posexplode_outer,
    regexp_count,
    replace,
    rint,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tilltrace.llm.corpus import (
    join_by_size,
    let,
    pack_columns,
    row_key,
    spread,
    select_texts,
    unpack_columns,
    text_or_empty,
)
from tilltrace.llm.words import WHITESPACE_WORD_PATTERN
from tilltrace.operators.skew import lookup_join, repeat_rows
from tilltrace.session import defaults
from tilltrace.sinks.folders import materialize, materialize_counted

SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW_WORDS = 8

_LABELS = ("trusted", "toxic")
_NGRAM_TYPES = ("word", "stem", "ending", "pair")
_TOXIC_NGRAM_TYPES = _NGRAM_TYPES[:2]
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_QUALITY_COLUMNS = (*_COUNT_COLUMNS, "base_failed", "kept", "score", "toxicity")
# Log ratios are stored as integer hundredths of a nat so that sums are order-independent.
_UNITS_PER_NAT = 100
_FAST_HASH_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"


@dataclass(frozen=True)
class QualityModel:
    """Log ratios, in hundredths of a nat, for 2 ** `bucket_bits` buckets per n-gram type.

    Attributes:
        table: a single materialized row with two arrays, each concatenated by n-gram type.
            `quality` holds the trusted-to-raw ratios, and `toxicity` the toxic-to-trusted ratios.
    """

    bucket_bits: int
    table: DataFrame


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds that a text must meet to pass the quality filter.

    Attributes:
        min_words: the minimum word count.
        max_repeat_share: the maximum fraction of words covered by repeated 8-word windows.
        min_score: the minimum trusted-to-raw log ratio per n-gram. Typical text scores about 0.
        max_toxicity: the maximum toxic-to-trusted log ratio per word.
        neutral_words: a smoothing term added to the word count when averaging toxicity, so that
            a single spurious match does not reject a short text.
    """

    min_words: int = 20
    max_repeat_share: float = 0.3
    min_score: float = -0.5
    max_toxicity: float = 0.016
    neutral_words: int = 100


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    bucket_bits: int = 17,
    pseudocount: float = 5.0,
    min_toxic_ratio: float = 10.0,
) -> QualityModel:
    """Fit a model from the n-gram counts of all documents and those labeled `trusted` or `toxic`.

    Raw counts are scaled to the size of the trusted text, and `pseudocount` is added to both to
    smooth rare buckets. Toxic text differs from typical text in only a few words, whose signal
    would be lost in the noise from all the others. The toxic ratio, computed with a tenth of the
    pseudocount, is therefore set to 1 in every bucket where it is below `min_toxic_ratio`.

    `labels` is joined on `doc_id`. Null flags are treated as false, and duplicate labels are
    combined with a logical OR. Duplicate documents are each counted. Without trusted text, every
    log ratio is 0.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    flags = (F.max(col(name).cast("boolean")).alias(name) for name in _LABELS)
    labels, n_labels = materialize_counted(labels.groupBy(doc_id).agg(*flags))
    spark = docs.sparkSession
    n_buckets = 1 << bucket_bits
    texts = spread(docs).select(doc_id, text_or_empty())
    labeled = join_by_size(texts, labels, n_labels, "doc_id", "left")
    labeled = labeled.select(
        *_LABELS, array_remove(_split_on_whitespace(), "").alias("words")
    )
    bigram_hash = xxhash64("spelling", get("words", col("at") + 1))
    ngram_counts = (
        _explode_ngrams(labeled.fillna(False), bigram_hash, bucket_bits)
        .filter("at IS NOT NULL")
        .unpivot(_LABELS, _NGRAM_TYPES, "kind", "bucket")
        .groupBy("bucket")
        .agg(count("*").alias("raw"), *(count_if(name).alias(name) for name in _LABELS))
    )
    totals = [F.sum(name).alias(name) for name in ("raw", *_LABELS)]
    all_buckets = spark.range(len(_NGRAM_TYPES) * n_buckets).toDF("bucket")
    counts = all_buckets.join(ngram_counts, "bucket", "left").fillna(0)
    table = counts.agg(sort_array(collect_list(struct("*"))).alias("buckets"), *totals)

    def compute_log_ratios(
        ngram_types: tuple,
        target: str,
        baseline: str,
        smoothing: float,
        min_ratio: float,
    ) -> Column:
        def compute_log_ratio(bucket: Column) -> Column:
            ratio = (bucket[target] + smoothing) / (
                bucket[baseline] * try_divide(target, baseline) + smoothing
            )
            quantized = rint(log(ratio) * _UNITS_PER_NAT)
            return when(ratio >= min_ratio, quantized).otherwise(0).cast("int")

        return transform(
            F.slice("buckets", 1, len(ngram_types) * n_buckets), compute_log_ratio
        )

    quality = compute_log_ratios(
        _NGRAM_TYPES, "trusted", "raw", pseudocount, min_ratio=0
    )
    toxicity = compute_log_ratios(
        _TOXIC_NGRAM_TYPES, "toxic", "trusted", pseudocount / 10, min_toxic_ratio
    )
    table = table.select(quality.alias("quality"), toxicity.alias("toxicity"))
    # Size the aggregate's fast hash map to fit every bucket, so the fallback map is never probed.
    with defaults(spark, {_FAST_HASH_MAP_BITS_CONF: str(max(16, bucket_bits + 2))}):
        return QualityModel(bucket_bits, materialize(table))


def evaluate_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to every row. Words are split on ASCII whitespace.

    - `n_words`, `word_chars`, `n_symbols`: counts of words, their characters and `SYMBOLS` matches.
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: the number of words in repeated 8-word windows, including first occurrences.
    - `base_failed`: whether the text is too short or too repetitive.
    - `score` and `toxicity`: the model's two mean log ratios, or 0 for a text without words.
    - `kept`: whether all thresholds are met. It depends only on the text and the model.

    Null or empty text has no words and therefore fails. Long texts are not truncated, and duplicate
    rows get the same result. Other columns pass through with one shuffle, unless an added column
    has the same name.
    """
    evaluated = lookup_join(
        pack_columns(docs, row_key()),
        _evaluate_distinct_docs(docs, model, thresholds),
        ["row"],
        "inner",
    )
    return unpack_columns(evaluated, *_QUALITY_COLUMNS)


def quality_report(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return each row's `doc_id` and the columns `evaluate_quality` adds. No text is shuffled."""
    evaluated = materialize(_evaluate_distinct_docs(docs, model, thresholds))
    return repeat_rows(evaluated, "copies", "copy").select(
        "row.doc_id", *_QUALITY_COLUMNS
    )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with only their original columns."""
    rejected = materialize(
        _evaluate_distinct_docs(docs, model, thresholds)
        .filter("NOT kept")
        .select("row")
    )
    return unpack_columns(
        lookup_join(pack_columns(docs, row_key()), rejected, ["row"], "left_anti")
    )


def _evaluate_distinct_docs(
    docs: DataFrame, model: QualityModel, thresholds: QualityThresholds
) -> DataFrame:
    """Compute the quality columns and the number of `copies` for each distinct `row` key."""
    n_words = col("n_words")
    too_repetitive = col("n_repeat_words") > n_words * Decimal(
        str(thresholds.max_repeat_share)
    )
    n_ngrams = greatest(n_words, lit(1)) * len(_NGRAM_TYPES)
    smoothed_count = greatest(n_words + thresholds.neutral_words, lit(1)) * len(
        _TOXIC_NGRAM_TYPES
    )
    metrics = _compute_text_metrics(docs, model).withColumns(
        {
            "base_failed": (n_words < thresholds.min_words) | too_repetitive,
            "score": col("quality") / (n_ngrams * _UNITS_PER_NAT),
            "toxicity": col("toxicity") / (smoothed_count * _UNITS_PER_NAT),
        }
    )
    meets_min_score = col("score") >= thresholds.min_score
    is_kept = (
        ~col("base_failed")
        & meets_min_score
        & (col("toxicity") <= thresholds.max_toxicity)
    )
    return metrics.withColumn("kept", is_kept).select(
        "row", "copies", *_QUALITY_COLUMNS
    )


def _compute_text_metrics(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Tokenize each text once to compute all its metrics and both log ratio sums.

    Summing over one exploded row per word uses codegen, which is several times faster than a
    higher-order function over the array. The sums are completed map-side, before the shuffle.
    """
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WHITESPACE_WORD_PATTERN)
    )
    word_chars = length("text") - (size("pieces") - 1)
    metric_cols = {
        "n_words": size("words"),
        "n_symbols": regexp_count("text", lit(SYMBOLS)),
        "n_dup_lines": let(lines, _count_duplicates),
        "n_repeat_words": _count_repeated_words(col("pairs")),
    }
    texts = (
        select_texts(docs, _split_on_whitespace().alias("pieces"))
        .withColumns({"words": array_remove("pieces", ""), "word_chars": word_chars})
        .withColumn("pairs", _zip_with_offset(col("words"), 1, xxhash64))
        .withColumns(metric_cols)
        .select("row.*", "words", "pairs", *_COUNT_COLUMNS)
    )

    def sum_log_ratios(name: str, ngram_types: tuple) -> Column:
        # Making the array elements non-nullable lets Spark skip the null check on each lookup.
        ratios = model.table.select(transform(name, zeroifnull)).scalar()
        return reduce(
            add, (ratios[col(ngram_type)] for ngram_type in ngram_types)
        ).alias(name)

    copies_sql = "count_if(at IS NULL OR at = 0)"
    per_copy_template = f"if(max(n_words) = 0, 0, sum({{0}}) div {copies_sql}) AS {{0}}"
    return (
        _explode_ngrams(texts, get("pairs", "at"), model.bucket_bits)
        .select(
            "*",
            sum_log_ratios("quality", _NGRAM_TYPES),
            sum_log_ratios("toxicity", _TOXIC_NGRAM_TYPES),
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            expr(f"{copies_sql} AS copies"),
            *(expr(per_copy_template.format(name)) for name in model.table.columns),
            *(F.max(name).cast("long").alias(name) for name in _COUNT_COLUMNS),
        )
        .withColumn("row", struct("doc_id", "text_hash"))
    )


def _explode_ngrams(
    texts: DataFrame, bigram_hash: Column, bucket_bits: int
) -> DataFrame:
    """Explode `words` to one row per word, with its position `at` and a bucket per n-gram type.

    `stem` is a word's first four characters, and `ending` its last two. A text without words
    produces a single row with a null `at`.
    """
    words = texts.select("*", posexplode_outer("words").alias("at", "spelling"))
    features = (
        col("spelling"),
        substring("spelling", 1, 4),
        substring("spelling", -2, 2),
    )
    hashes = enumerate([*map(F.hash, features), bigram_hash])
    buckets = (
        value.bitwiseAND((1 << bucket_bits) - 1).bitwiseOR(type_index << bucket_bits)
        for type_index, value in hashes
    )
    return words.withColumns(dict(zip(_NGRAM_TYPES, buckets, strict=True)))


def _split_on_whitespace() -> Column:
    """Split the text on every whitespace character, with half the GC allocation of a regex."""
    text = text_or_empty()
    for char in "\t\n\v\f\r":
        text = replace(text, lit(char), lit(" "))
    return split(text, " ")


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _array_sum(values: Column, value_fn: Callable[[Column], Column]) -> Column:
    return aggregate(
        values, lit(0).cast("long"), lambda acc, value: acc + value_fn(value)
    )


def _zip_with_offset(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one `offset` positions later, or with null past the end."""
    return zip_with(
        values, F.slice(values, offset + 1, size(values)), lambda a, b: combine(a, b)
    )


def _count_repeated_words(bigrams: Column) -> Column:
    """Count words in repeated windows by hashing each window's bigrams and sorting the hashes."""

    def hash_window(bigram: Column, pos: Column) -> Column:
        return xxhash64(
            bigram,
            *(
                get(bigrams, pos + offset)
                for offset in range(2, REPEAT_WINDOW_WORDS, 2)
            ),
        )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, pos: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_windows, pos + offset)["hash"] for offset in (-1, 1)
            )
            return (window["hash"] == prev_hash) | (window["hash"] == next_hash)

        return sort_array(F.filter(sorted_windows, is_duplicate)["at"])

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, pos: get(starts, pos + 1) - start)
        return _array_sum(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW_WORDS)))

    def count_from_hashes(window_hashes: Column) -> Column:
        indexed = transform(
            window_hashes, lambda h, pos: struct(h.alias("hash"), pos.alias("at"))
        )
        return let(let(sort_array(indexed), find_duplicate_starts), count_covered_words)

    # The trailing partial windows all have different lengths, so they match no other window.
    n_repeated = let(transform(bigrams, hash_window), count_from_hashes)
    n_full_windows = greatest(size(bigrams) - REPEAT_WINDOW_WORDS + 1, lit(0))
    # Cheap pre-check: in most texts, no two windows share both their first and last bigram.
    fingerprints = _zip_with_offset(
        bigrams, REPEAT_WINDOW_WORDS - 2, lambda first, last: first.bitwiseXOR(last)
    )
    return when(
        _count_duplicates(F.slice(fingerprints, 1, n_full_windows)) > 0, n_repeated
    ).otherwise(0)
