"""Deduplicate lines, paragraphs and passages, keeping the first occurrence of each.

Each text is split into units, each unit is normalised and hashed, and the digests are grouped over
the whole corpus. The units are its lines (or paragraphs). A passage pasted into the middle of a
line changes that line's digest, so every sliding window of `passage_words` words is a unit too.

One row per window would be several times the size of the corpus. Instead, each window gets an
*anchor*, its shorter n-gram with the minimum digest (winnowing; Schleimer, Wilkerson and Aiken,
2003), so equal windows have equal anchors. Adjacent windows that share an anchor are shuffled as
one *bundle*. Bundles are exploded and their windows grouped individually only where an anchor
occurs in differing bundles, which happens at the boundaries of duplicate passages.
"""

from __future__ import annotations

import codecs
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    decode,
    encode,
    least,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from tilltrace.llm import bloom
from tilltrace.llm.corpus import (
    ROW_KEY_SCHEMA,
    let,
    map_texts,
    assign_run_ids,
    pack_columns,
    row_key,
    select_texts,
    unpack_columns,
    join_texts,
)
from tilltrace.llm.words import WHITESPACE, TokenizedBatch, concat_ranges
from tilltrace.operators.skew import lookup_join
from tilltrace.sinks.folders import (
    materialize,
    materialize_counted,
    materialize_with_cleanup,
)

_UNIT_SCHEMA = f"{ROW_KEY_SCHEMA}, rank double, digest bigint, first_word int, stop_word int, start int, end int"


@dataclass(frozen=True)
class DedupConfig:
    """Deduplication settings. Units are compared by their words, ignoring spacing and ASCII case.

    Attributes:
        line_breaks: number of consecutive line breaks that end a unit: 1 for lines, 2 for
            paragraphs.
        passage_words: minimum length in words of a duplicate that is detected at any position.
            Duplicate lines are removed regardless of length.
        anchor_gap: maximum number of windows per bundle. It affects only performance.
    """

    line_breaks: int = 1
    passage_words: int = 50
    anchor_gap: int = 24

    def __post_init__(self) -> None:
        if min(self.line_breaks, self.passage_words, self.anchor_gap) < 1:
            raise ValueError(
                "line_breaks, passage_words and anchor_gap must be positive"
            )

    @property
    def anchor_words(self) -> int:
        """Anchor length in words: at least half a window, so that chance matches are rare."""
        return max(self.passage_words - self.anchor_gap, self.passage_words // 2) + 1


def remove_duplicate_spans(
    docs: DataFrame, units: DedupConfig = DedupConfig(), rank: Column | None = None
) -> DataFrame:
    """Remove all but the first occurrence of each duplicate line and window from `text`.

    Occurrences are ordered by `rank` (numeric, ascending, nulls last), then by id (nulls first)
    and by offset, so there are no ties. Duplicates within one text count too, unless they overlap
    their first occurrence, as in "a a a a". Every row is returned, even if its text ends up empty;
    a null text stays null. Runtime is linear in the length of a text, however many spans are
    removed. Identical rows count as one document and are not deduplicated against each other.

    Adds these columns:

    - `removed`: the removed spans, in order, including any blank lines within them. Each has its
      `start` and `end` as character offsets into the original text, its `n_words`, and
      `first_doc_id` and `first_start`, which locate the first occurrence of its first unit.
    - `n_removed_words`: their total word count.

    Other columns pass through, unless they have one of these names. Empty input gives empty output.
    """
    spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_duplicate_spans(docs, units, rank)
    )
    df = lookup_join(pack_columns(docs, row_key()), spans, ["row"])
    df = df.withColumn("removed", coalesce("removed", array()))
    total = aggregate("removed.n_words", lit(0).cast("long"), lambda acc, x: acc + x)
    df = df.withColumns(
        {
            "text": _remove_spans(col("doc.text"), col("removed")),
            "n_removed_words": total,
        }
    )
    return unpack_columns(df, "text", "n_removed_words", "removed")


def _find_duplicate_spans(
    docs: DataFrame, units: DedupConfig, rank: Column | None
) -> DataFrame:
    """Return the array of spans to remove, for each document that has any."""
    rank = coalesce(lit(rank).cast("double"), lit(float("inf")))
    texts = select_texts(docs, rank.alias("rank"))
    duplicate_anchors, count = materialize_counted(
        _find_duplicate_anchors(texts, units)
    )
    # Rehashing the texts is cheaper than materializing their units, most of which are unique.
    with bloom.broadcast_sieve(
        duplicate_anchors.select("anchor"), count
    ) as bloom_filter:
        candidates = materialize(
            lookup_join(
                _units(texts, units, bloom_filter),
                duplicate_anchors,
                ["anchor"],
                "inner",
            )
        )
    candidates = materialize(_join_first_occurrence(candidates, units, "left"))
    windows = materialize(_explode_bundles(candidates.filter("varies"), docs, units))
    occurrences = candidates.drop("anchor", "varies").unionByName(
        _join_first_occurrence(windows, units, "inner")
    )

    earliest = F.min(struct("start", "earliest"))["earliest"]
    span = struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max("stop_word") - F.min("first_word")).alias("n_words"),
        earliest["row"]["doc_id"].alias("first_doc_id"),
        earliest["start"].alias("first_start"),
    )
    return (
        assign_run_ids(
            occurrences.filter("is_later"), ["row"], "first_word", "stop_word"
        )
        .groupBy("row", "run")
        .agg(span.alias("stretch"))
        .groupBy("row")
        .agg(sort_array(collect_list("stretch")).alias("removed"))
    )


def _find_duplicate_anchors(texts: DataFrame, units: DedupConfig) -> DataFrame:
    """Return each anchor that occurs more than once, with `varies` set if its bundles differ."""

    def extract_anchors(batch: pa.RecordBatch) -> dict:
        anchors, digests, _ = _extract_lines_and_bundles(
            TokenizedBatch(batch["text"], WHITESPACE), units
        )
        return {"anchor": anchors, "digest": digests}

    return (
        map_texts(texts, extract_anchors, "anchor bigint, digest bigint")
        .groupBy("anchor")
        .agg(
            (F.min("digest") < F.max("digest")).alias("varies"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )


def _units(texts: DataFrame, units: DedupConfig, sieve: Broadcast) -> DataFrame:
    """Return one row per line and bundle whose anchor passes the Bloom filter `sieve`."""

    def extract_units(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"], WHITESPACE)
        anchors, digests, spans = _extract_lines_and_bundles(words, units)
        mask = bloom.contains(sieve.value, anchors)
        columns = _build_unit_columns(batch, words, spans[:, mask], digests[mask])
        return columns | {"anchor": anchors[mask]}

    return map_texts(texts, extract_units, f"{_UNIT_SCHEMA}, anchor bigint")


def _join_first_occurrence(df: DataFrame, units: DedupConfig, how: str) -> DataFrame:
    """Join units to the `earliest` occurrence of each duplicate digest, and add `is_later`."""
    earliest = F.min(struct("rank", "row", "first_word", "start")).alias("earliest")
    digest_stats = df.groupBy("digest").agg(earliest, F.count("*").alias("copies"))
    length = least(col("stop_word") - col("first_word"), lit(units.passage_words))
    distance = col("first_word") - col("earliest.first_word")
    is_later = (col("row") != col("earliest.row")) | (distance >= length)
    joined = lookup_join(
        df, digest_stats.filter("copies > 1").drop("copies"), ["digest"], how
    )
    return joined.withColumn("is_later", is_later).drop("digest")


def _explode_bundles(
    bundles: DataFrame, docs: DataFrame, units: DedupConfig
) -> DataFrame:
    """Explode bundles into one row per window.

    A later duplicate of a whole bundle is removed anyway, so only its first window is emitted,
    which is enough to locate the first occurrence.
    """
    window_size = units.passage_words

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = TokenizedBatch(batch["text"], WHITESPACE)
        text_offsets = np.repeat(
            words.bounds[:-1], batch["bundles"].value_lengths().to_numpy()
        )
        word_starts, last_starts = (
            text_offsets + field.to_numpy()
            for field in batch["bundles"].flatten().flatten()
        )
        word_starts = concat_ranges(word_starts, last_starts + 1)[0]
        spans = _build_spans(words, word_starts, word_starts + window_size)
        return _build_unit_columns(
            batch, words, spans, words.digests(word_starts, word_starts + window_size)
        )

    last_start = when(col("is_later"), col("first_word")).otherwise(
        col("stop_word") - window_size
    )
    bundle_list = collect_list(struct("first_word", last_start.alias("last"))).alias(
        "bundles"
    )
    doc_bundles = materialize(
        bundles.groupBy("row").agg(F.min("rank").alias("rank"), bundle_list)
    )
    return map_texts(join_texts(doc_bundles, docs), extract_windows, _UNIT_SCHEMA)


def _extract_lines_and_bundles(
    words: TokenizedBatch, units: DedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, digest and span of each line and bundle. A line is its own anchor."""
    lines, (anchors, bundles) = _find_line_spans(words, units), _build_bundles(
        words, units
    )
    # Invert the bits so that a line's digest does not collide with an n-gram of the same words.
    line_digests = ~words.digests(*lines[:2])
    return (
        np.concatenate([line_digests, anchors]),
        np.concatenate([line_digests, words.digests(*bundles[:2])]),
        np.concatenate([lines, bundles], axis=1),
    )


def _build_unit_columns(
    batch: pa.RecordBatch,
    words: TokenizedBatch,
    places: np.ndarray,
    digests: np.ndarray,
) -> dict:
    word_starts, word_stops = places[:2]
    text_indices = words.owners[word_starts]
    positions = words.positions(word_starts)
    starts, ends = _byte_to_char_offsets(words, places[2:], text_indices)
    return {
        "row": batch["row"].take(text_indices),
        "rank": batch["rank"].take(text_indices),
        "digest": digests,
        "first_word": positions,
        "stop_word": positions + (word_stops - word_starts),
        "start": starts,
        "end": ends,
    }


def _find_line_spans(words: TokenizedBatch, units: DedupConfig) -> np.ndarray:
    """Return the word range and byte range of each non-blank line, including its line break."""
    newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
    line_indices = np.searchsorted(newlines, words.starts)
    is_text_start = np.diff(words.owners, prepend=-1) > 0
    word_starts = np.flatnonzero(
        is_text_start | (np.diff(line_indices, prepend=0) >= units.line_breaks)
    )
    word_stops = np.append(word_starts, len(line_indices))[1:]
    line_starts = np.concatenate([[0], newlines + 1, [len(words.data)]])
    text_indices = words.owners[word_starts]
    starts = np.maximum(
        line_starts[line_indices[word_starts]], words.text_bounds[text_indices]
    )
    ends = np.minimum(
        line_starts[line_indices[word_stops - 1] + 1],
        words.text_bounds[text_indices + 1],
    )
    return np.stack([word_starts, word_stops, starts, ends])


def _build_bundles(
    words: TokenizedBatch, units: DedupConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each anchor's digest, and the word and byte ranges of the windows that share it."""
    ngram_starts, digests = words.grams(units.anchor_words)
    ngrams_per_window = units.passage_words - units.anchor_words + 1
    if len(ngram_starts) < ngrams_per_window:
        return digests[:0], np.empty((4, 0), np.int64)
    candidates = np.lib.stride_tricks.sliding_window_view(digests, ngrams_per_window)
    text_indices = words.owners[ngram_starts]
    windows = np.flatnonzero(
        text_indices[: len(candidates)] == text_indices[ngrams_per_window - 1 :]
    )
    anchors = candidates.argmin(axis=1)[windows] + windows
    is_first = np.diff(anchors, prepend=-1) != 0
    is_last = np.diff(anchors, append=-1) != 0
    word_stops = ngram_starts[windows[is_last]] + units.passage_words
    return digests[anchors[is_first]], _build_spans(
        words, ngram_starts[windows[is_first]], word_stops
    )


def _build_spans(
    words: TokenizedBatch, word_starts: np.ndarray, word_stops: np.ndarray
) -> np.ndarray:
    return np.stack(
        [word_starts, word_stops, words.starts[word_starts], words.ends[word_stops - 1]]
    )


def _byte_to_char_offsets(
    words: TokenizedBatch, places: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within a batch to character offsets within the corresponding texts."""
    continuations = np.flatnonzero(np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80)
    text_offsets = words.text_bounds - np.searchsorted(continuations, words.text_bounds)
    return places - np.searchsorted(continuations, places) - text_offsets[text_indices]


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove `spans` from `text`, slicing in UTF-32 so that offset lookups take constant time."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(text))
    # Decoding strips one leading byte order mark, so prepend one to preserve any in the text.
    bom = lit(codecs.BOM_UTF32_BE)

    def concat_retained_slices(utf32: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            slice_bytes = substring(utf32, 4 * start + 1, 4 * (end - start))
            return decode(concat(bom, slice_bytes), "UTF-32")

        return array_join(zip_with(starts, ends, decode_slice), "")

    deduplicated = let(encode(text, "UTF-32"), concat_retained_slices)
    return when(size(spans) > 0, deduplicated).otherwise(text)
