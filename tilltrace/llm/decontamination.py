"""Detect benchmark contamination in training documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles at fixed offsets. A document span that contains
enough of them must contain at least one from any sufficiently large subset, so only the few that
are rarest in the corpus, the window's prefix, are joined with the documents (Xiao, Wang, Lin and
Yu, 2008).
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
    zip_with,
)

from tilltrace.llm import bloom
from tilltrace.llm.corpus import (
    ROW_KEY_SCHEMA,
    row_key_to_doc_id,
    map_texts,
    assign_run_ids,
    pack_columns,
    row_key,
    select_texts,
    unpack_columns,
    text_or_empty,
)
from tilltrace.llm.words import (
    PUNCTUATION,
    TokenizedBatch,
    to_list_array,
    concat_ranges,
)
from tilltrace.operators.skew import lookup_join
from tilltrace.sinks.folders import (
    materialize,
    materialize_counted,
    materialize_with_cleanup,
)

_HIT_SCHEMA = (
    "struct<shingle: bigint, position: int, lead: int, context: array<bigint>>"
)


@dataclass(frozen=True)
class OverlapConfig:
    """Contamination thresholds. Words are runs of letters and digits, with A-Z lowercased.

    Attributes:
        window_words: sliding window size in words. A shorter item forms a single window.
        containment: fraction of a window's shingles that an equally long span must match at the
            same offsets. 1 requires an exact match; lower values allow a few words to differ.
        shingle_words: number of words per shingle.
        min_share: minimum fraction of words in matching spans to flag a document as contaminated.
    """

    window_words: int = 13
    containment: float = 1.0
    shingle_words: int = 3
    min_share: float = 0.05

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.containment <= 1
        ):
            raise ValueError(
                "a shingle must fit in a window, and containment lie in (0, 1]"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Compute each document's overlap with the `text` of the benchmark items.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by any window match), `spans` (their ranges,
    as 0-based `first_word` and `stop_word`), `item_ids` (as sorted strings) and `contaminated`.
    Documents and items without words match nothing. Duplicate items are listed once; an item with
    a null `item_id` is matched but not listed. Null texts have no words, long texts are not
    truncated, and duplicate rows each produce an output row. Other columns are ignored. Empty input
    gives empty output, and an empty benchmark flags no documents.
    """
    return row_key_to_doc_id(_compute_contamination(docs, benchmark, config))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving all columns."""
    flagged = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _compute_contamination(docs, benchmark, config)
        .filter("contaminated")
        .select("row"),
    )
    return unpack_columns(
        lookup_join(pack_columns(docs, row_key()), flagged, ["row"], "left_anti")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    texts = select_texts(docs)
    windows = materialize(_build_benchmark_windows(benchmark, config))
    sizes, max_shingles, n_shingles = windows.agg(
        collect_set(col("length") - F.size("shingles") + 1),
        F.max(F.size("shingles")),
        F.sum(F.size("shingles")),
    ).first()
    sizes = sorted(sizes) or [config.shingle_words]

    with bloom.broadcast_sieve(
        windows.select(explode("shingles")), n_shingles or 0
    ) as bloom_filter:
        prefixes, n_prefixes = materialize_counted(
            _build_prefix_index(
                windows, _count_shingle_frequencies(texts, sizes, bloom_filter)
            )
        )
    with bloom.broadcast_sieve(prefixes.select("shingle"), n_prefixes) as bloom_filter:
        scanned = materialize(
            _scan(texts, sizes, (max_shingles or 1) - 1, bloom_filter)
        )

    doc_matches = lookup_join(
        scanned.drop("hits"),
        _summarize_occurrences(_find_occurrences(scanned, prefixes)),
        ["row"],
    )
    n_hit = coalesce("n_hit", lit(0))
    meets_min_share = n_hit >= col("n_words") * Decimal(str(config.min_share))
    return doc_matches.select(
        "row",
        "n_words",
        n_hit.alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        ((n_hit > 0) & meets_min_share).alias("contaminated"),
    )


def _build_benchmark_windows(benchmark: DataFrame, config: OverlapConfig) -> DataFrame:
    """Build distinct windows with `shingles`, `length` in words, `item_ids` and `needed` matches."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"], PUNCTUATION)
        lengths = np.clip(words.counts, 1, config.window_words)
        window_starts, _ = concat_ranges(
            words.bounds[:-1], words.bounds[1:] - lengths + 1
        )
        lengths = lengths[words.owners[window_starts]]
        sizes = np.minimum(lengths, config.shingle_words)
        shingle_starts, offsets = concat_ranges(
            window_starts, window_starts + lengths - sizes + 1
        )
        shingles = words.digests(
            shingle_starts, shingle_starts + np.repeat(sizes, np.diff(offsets))
        )
        item_ids = batch["item_id"].take(words.owners[window_starts])
        return {
            "item_id": item_ids,
            "length": lengths,
            "shingles": to_list_array(shingles, offsets),
        }

    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), text_or_empty()
    )
    return (
        map_texts(
            items, extract_windows, "item_id string, length int, shingles array<bigint>"
        )
        .groupBy("shingles", "length")
        .agg(sort_array(collect_set("item_id")).alias("item_ids"))
        .withColumn(
            "needed", ceil(F.size("shingles") * Decimal(str(config.containment)))
        )
    )


def _count_shingle_frequencies(
    texts: DataFrame, sizes: list[int], bloom_filter: Broadcast
) -> DataFrame:
    """Count the occurrences of each benchmark shingle in the corpus."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"], PUNCTUATION)
        digests = np.concatenate([words.grams(size)[1] for size in sizes])
        shingles, counts = np.unique(
            digests[bloom.contains(bloom_filter.value, digests)], return_counts=True
        )
        return {"shingle": shingles, "frequency": counts}

    partial_counts = map_texts(texts, count_batch, "shingle bigint, frequency bigint")
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _build_prefix_index(windows: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Index each window by its rarest shingles, one row each. Any match must contain one of them."""
    tokens = windows.select(
        "shingles", posexplode("shingles").alias("offset", "shingle")
    )
    tokens = lookup_join(tokens, frequencies, ["shingle"])
    by_frequency = Window.partitionBy("shingles").orderBy(
        "frequency", "shingle", "offset"
    )
    return (
        tokens.withColumn("rarer", row_number().over(by_frequency) - 1)
        .join(windows, "shingles")
        .filter("rarer <= size(shingles) - needed AND frequency IS NOT NULL")
        .drop("rarer", "frequency")
    )


def _scan(
    texts: DataFrame, sizes: list[int], context_radius: int, bloom_filter: Broadcast
) -> DataFrame:
    """Return each document's `n_words` and its prefix `hits` with their surrounding shingles."""

    def scan_batch(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"], PUNCTUATION)
        hits, doc_indices = zip(
            *(
                _find_shingle_hits(words, size, context_radius, bloom_filter.value)
                for size in sizes
            ),
            strict=True,
        )
        doc_indices = np.concatenate(doc_indices)
        order = np.argsort(doc_indices, kind="stable")
        offsets = np.searchsorted(doc_indices[order], np.arange(len(batch) + 1))
        hits = to_list_array(pa.concat_arrays(hits).take(order), offsets)
        return {"row": batch["row"], "n_words": words.counts, "hits": hits}

    return map_texts(
        texts,
        scan_batch,
        f"{ROW_KEY_SCHEMA}, n_words bigint, hits array<{_HIT_SCHEMA}>",
    )


def _find_shingle_hits(
    words: TokenizedBatch, size: int, context_radius: int, bloom_filter: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    starts, digests = words.grams(size)
    hits = np.flatnonzero(bloom.contains(bloom_filter, digests))
    positions = words.positions(starts[hits])
    doc_indices = words.owners[starts[hits]]
    n_before = np.minimum(positions, context_radius)
    n_after = np.minimum(words.counts[doc_indices] - size - positions, context_radius)
    context_indices, offsets = concat_ranges(hits - n_before, hits + n_after + 1)
    fields = [
        digests[hits],
        positions,
        n_before,
        to_list_array(digests[context_indices], offsets),
    ]
    return (
        pa.StructArray.from_arrays(fields, ["shingle", "position", "lead", "context"]),
        doc_indices,
    )


def _find_occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join hits to prefixes, drop windows that exceed the document bounds, and verify the rest."""
    hits = scanned.select("row", "n_words", inline("hits"))
    span_shingles = F.slice(
        "context", greatest(expr("lead - offset + 1"), lit(1)), "length"
    )
    matched = array_compact(
        zip_with("shingles", span_shingles, lambda a, b: when(a == b, a))
    )
    return (
        lookup_join(hits, prefixes, ["shingle"], "inner")
        .withColumn("first_word", col("position") - col("offset"))
        .withColumn("stop_word", col("first_word") + col("length"))
        .filter("length <= n_words AND first_word >= 0 AND stop_word <= n_words")
        .filter(F.size(matched) >= col("needed"))
        .select("row", "first_word", "stop_word", "item_ids")
    )


def _summarize_occurrences(occurrences: DataFrame) -> DataFrame:
    """Merge each document's overlapping occurrences into spans."""
    item_ids = expr(
        "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
    )
    span_bounds = F.min("first_word").alias("first_word"), F.max("stop_word").alias(
        "stop_word"
    )
    return (
        assign_run_ids(occurrences, ["row"], "first_word", "stop_word")
        .groupBy("row", "run")
        .agg(*span_bounds, item_ids)
        .groupBy("row")
        .agg(
            F.sum(col("stop_word") - col("first_word")).alias("n_hit"),
            sort_array(collect_list(struct("first_word", "stop_word"))).alias("spans"),
            item_ids,
        )
    )
