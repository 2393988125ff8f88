"""Detect periodic runs of words (maximal repetitions) and collapse each to its first period.

Every run has a Lyndon root that is the longest Lyndon word starting at its position, under one of
two opposite word orderings (Bannai et al., 2017). Each position therefore yields only two
candidates. Longest common extension (LCE) queries on suffix trees of the text and its reverse
extend each candidate in both directions in constant time, so the cost depends on the text length
rather than on the length or number of its periods.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tilltrace.llm.corpus import (
    ROW_KEY_SCHEMA,
    row_key_to_doc_id,
    map_texts,
    select_texts,
)
from tilltrace.llm.suffix_trees import SENTINEL, LCEIndex
from tilltrace.llm.words import to_list_array

_OUTPUT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
    "n_dropped_words bigint, text string"
)
# Matches each word with its leading whitespace, then any trailing whitespace in the text.
_WORD_PATTERN = re.compile(r"\s*+(?:\S+|\Z)", re.ASCII)


@dataclass(frozen=True)
class PeriodicityConfig:
    """Run detection thresholds. Words are split on ASCII whitespace and compared exactly.

    Attributes:
        min_words: the minimum run length in words.
        min_repeats: the minimum run length in periods. May be fractional.
    """

    min_words: int = 12
    min_repeats: float = 2

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError("a run holds its period at least twice")


def collapse_periodic_runs(
    docs: DataFrame, config: PeriodicityConfig = PeriodicityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `runs`, `n_dropped_words` and the collapsed `text` for each row.

    A run is a span of words that repeats with a minimal `period` and cannot be extended in either
    direction. It has a `start` (a zero-based word index) and a `length`. Runs may overlap or nest,
    and are uniquely ordered by start and then period. A word is dropped, along with its leading
    whitespace, if it falls within any run after that run's first period.

    Null text is treated as empty and has no runs. Long texts are not truncated and use up to 1 KB
    of memory per word. Duplicate rows are preserved, and other columns are ignored. Empty input
    produces empty output. No shuffle is required.
    """

    def collapse_batch(batch: pa.RecordBatch) -> dict:
        word_ids, text_offsets = _encode_words(batch["text"])
        starts, periods, stops = _find_periodic_runs(word_ids, config)
        run_offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(run_offsets))
        runs = pa.StructArray.from_arrays(
            [starts - text_starts, stops - starts, periods],
            ["start", "length", "period"],
        )
        n_starts, n_stops = (
            np.bincount(positions, minlength=len(word_ids))
            for positions in (starts + periods, stops)
        )
        is_kept = np.cumsum(n_starts - n_stops) == 0
        texts = batch["text"].to_pylist()
        for row in np.flatnonzero(np.diff(run_offsets)):
            keep_mask = is_kept[text_offsets[row] : text_offsets[row + 1]].tolist()
            texts[row] = "".join(compress(_WORD_PATTERN.findall(texts[row]), keep_mask))
        return {
            "row": batch["row"],
            "n_words": np.diff(text_offsets) - 1,
            "runs": to_list_array(runs, run_offsets),
            "n_dropped_words": np.add.reduceat(
                ~is_kept, text_offsets[:-1], dtype=np.int64
            ),
            "text": texts,
        }

    return row_key_to_doc_id(
        map_texts(select_texts(docs), collapse_batch, _OUTPUT_SCHEMA)
    )


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return positive word ids, with `SENTINEL` around each text, and the text start offsets."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = tokens.value_parent_indices().filter(is_word).to_numpy()
    word_ids = tokens.flatten().filter(is_word).dictionary_encode().indices.to_numpy()
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return np.insert(word_ids + 1, offsets, SENTINEL), offsets + np.arange(
        1, len(offsets) + 1
    )


def _find_periodic_runs(word_ids: np.ndarray, config: PeriodicityConfig) -> np.ndarray:
    """Return the start, period and stop of each run, in sorted order."""
    forward_lce = LCEIndex(word_ids)
    backward_lce = LCEIndex(word_ids[::-1])
    is_word, runs = word_ids != SENTINEL, []
    for ranks in (word_ids, is_word * (word_ids.max() + 1 - word_ids)):
        root_starts = np.flatnonzero(is_word)
        root_ends = np.array(_find_lyndon_ends(ranks.tolist(), forward_lce))[
            root_starts
        ]
        periods = root_ends - root_starts
        starts = root_starts - backward_lce.lengths(
            len(word_ids) - root_starts, len(word_ids) - root_ends
        )
        stops = root_ends + forward_lce.lengths(root_starts, root_ends)
        min_lengths = np.maximum(config.min_words, config.min_repeats * periods)
        is_first_root = (stops - starts >= min_lengths) & (
            root_starts - starts < periods
        )
        runs.append(
            np.stack([values[is_first_root] for values in (starts, periods, stops)])
        )
    # Deduplicate, since a run at the end of a text is found under both orderings.
    return np.unique(np.hstack(runs), axis=1)


def _find_lyndon_ends(ranks: list[int], lce_index: LCEIndex) -> list[int]:
    """Return the end of the longest Lyndon word at each position (the next smaller suffix)."""

    def is_smaller_suffix(later: int, earlier: int) -> bool:
        prefix_length = lce_index.length(later, earlier)
        return ranks[later + prefix_length] < ranks[earlier + prefix_length]

    ends = [0] * len(ranks)
    stack = []
    top_rank = SENTINEL
    for pos, rank in enumerate(ranks):
        while rank < top_rank or (
            rank == top_rank != SENTINEL and is_smaller_suffix(pos, stack[-1])
        ):
            ends[stack.pop()] = pos
            top_rank = ranks[stack[-1]]
        stack.append(pos)
        top_rank = rank
    return ends
