"""Incremental byte-pair encoding (BPE) token counts for the prefixes of pre-tokenized pieces.

Dropping the last token of an encoding leaves the encoding of the bytes before that token, so
count[i] = count[i - len(last[i])] + 1, where last[i] is derived from the last tokens of shorter
prefixes. Results are expressed as deltas ("steps"): the change in token count at each byte.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

from tilltrace.llm.words import concat_ranges

# Longer pieces are too rare to justify a vectorized pass per byte position.
MAX_SHORT_BYTES = 32

_PAIR_CACHE_SIZE = 1 << 17


class BpeMerges:
    """A BPE merge table. Tokens 0 to 255 are raw bytes; `256 + i` is the result of merge `i`."""

    def __init__(self, merges: list[tuple[int, int]]) -> None:
        self._merged = {pair: 256 + rank for rank, pair in enumerate(merges)}
        self._right_part = [-1] * 256 + [right for _, right in merges]
        self._lengths = [1] * 256
        for left, right in merges:
            self._lengths.append(self._lengths[left] + self._lengths[right])
        self._joined = lru_cache(_PAIR_CACHE_SIZE)(self._join)
        self._ranks = pd.Index([left << 32 | right for left, right in merges], np.int64)
        self._right_part_array, self._length_array = np.array(
            [self._right_part, self._lengths]
        )

    def prefix_counts(self, piece: bytes) -> list[int]:
        """Return the token count of each prefix, including the empty one, for any piece length."""
        cached_join, lengths = self._joined, self._lengths
        last_tokens, counts = [None], [0]
        for end, token in enumerate(piece, 1):
            start = end - 1
            while start and (merged := cached_join(last_tokens[start], token)):
                token, start = merged, end - lengths[merged]
            last_tokens.append(token)
            counts.append(counts[start] + 1)
        return counts

    def short_steps(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """Return the token count delta at each byte of the pieces delimited by `offsets`.

        Pieces longer than `MAX_SHORT_BYTES` get zeros. The pieces are deduplicated and then
        processed together, with one vectorized pass per byte position.
        """
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        pieces = pieces.dictionary_encode()
        _, dict_offsets, dict_data = pieces.dictionary.buffers()
        dict_offsets = np.frombuffer(dict_offsets, np.int64, len(pieces.dictionary) + 1)
        last_tokens = np.frombuffer(dict_data, np.uint8, dict_offsets[-1]).astype(
            np.int64
        )
        counts, deltas = np.zeros((2, len(last_tokens)), np.int8)

        sizes = np.diff(dict_offsets)
        piece_starts = dict_offsets[:-1][sizes <= MAX_SHORT_BYTES]
        sizes = sizes[sizes <= MAX_SHORT_BYTES]
        counts[piece_starts] = deltas[piece_starts] = 1
        for byte_index in range(1, sizes.max(initial=0)):
            piece_starts = piece_starts[sizes > byte_index]
            sizes = sizes[sizes > byte_index]
            positions = piece_starts + byte_index
            starts = self._grow_last_tokens(last_tokens, piece_starts, positions)
            counts[positions] = (
                np.where(starts > piece_starts, counts[starts - 1], 0) + 1
            )
            deltas[positions] = counts[positions] - counts[positions - 1]
        codes = pieces.indices.to_numpy()
        return deltas[concat_ranges(dict_offsets[codes], dict_offsets[codes + 1])[0]]

    def _grow_last_tokens(
        self, last_tokens: np.ndarray, piece_starts: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Merge `last_tokens` leftward from `positions` in place, and return the token starts."""
        starts = positions.copy()
        active = np.arange(len(positions))
        while len(active):
            merged = self._join_all(
                last_tokens[starts[active] - 1], last_tokens[positions[active]]
            )
            active = active[merged > 0]
            merged = merged[merged > 0]
            last_tokens[positions[active]] = merged
            starts[active] = positions[active] + 1 - self._length_array[merged]
            active = active[starts[active] > piece_starts[active]]
        return starts

    def _join(self, left: int, right: int) -> int:
        """Return the token `right` merges into after a prefix ending in `left`, or 0 if none.

        While `left` is being built, each token along its right spine is in turn adjacent to
        `right`. The earliest one whose merge with `right` precedes its own next merge is used.
        """
        best_merge, next_merge = 0, len(self._lengths)
        while left >= 0:
            if (merged := self._merged.get((left, right), next_merge)) < next_merge:
                best_merge = merged
            left, next_merge = self._right_part[left], left
        return best_merge

    def _join_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Apply a vectorized `_join` to arrays of token pairs."""
        best_merges = np.zeros_like(left)
        active = np.arange(len(left))
        next_merge = len(self._lengths)
        while len(active):
            merged = 256 + self._ranks.get_indexer(left << 32 | right[active])
            applicable = np.flatnonzero((merged >= 256) & (merged < next_merge))
            best_merges[active[applicable]] = merged[applicable]
            composite = np.flatnonzero(left >= 256)
            active = active[composite]
            next_merge = left[composite]
            left = self._right_part_array[next_merge]
        return best_merges
