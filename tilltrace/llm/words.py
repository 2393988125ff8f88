"""Vectorized word tokenization and n-gram hashing for batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Two tokenization schemes for lowercased text, each defined as a regex and as separator bytes.
# Neither splits on non-ASCII characters, so both work directly on UTF-8 bytes.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BARE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WHITESPACE = b" \t\n\v\f\r"
PUNCTUATION = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Limit slice size to keep working arrays in the CPU cache and bound per-task memory.
_SLICE_BYTES = 1 << 19
_SLICE_ROWS = 256

_LONG_WORD_BYTES = 64
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batch slices limited by row count and `text` size. A long text is never split."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(end_offsets, end_offsets[start] + _SLICE_BYTES)),
                start + _SLICE_ROWS,
            )
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and each text's start offset, followed by the final end offset."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return b"".join(encoded), np.cumsum([0, *map(len, encoded)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def concat_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate integer ranges and return the values with the offsets that delimit each range."""
    offsets = np.concatenate([[0], np.cumsum(stops - starts)])
    return (
        np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts),
        offsets,
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of consecutive offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class TokenizedBatch:
    """A batch of texts tokenized into ASCII-lowercased words, indexed across the whole batch.

    Attributes:
        data: concatenated bytes of all texts, delimited by the offsets in `text_bounds`.
        starts, ends: byte offsets of each word in `data`.
        bounds: word offsets; text `i` contains words `bounds[i]` to `bounds[i + 1]` (exclusive).
        counts: word count of each text.
        owners: index of the text that contains each word.
    """

    def __init__(self, texts: pa.Array, separators: bytes) -> None:
        data, self.text_bounds = text_bytes(texts)
        self.data = data.lower()
        word_byte_table = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(
            b"\0" + self.data.translate(word_byte_table) + b"\0", bool
        )
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[self.text_bounds] = True
        self.starts = np.flatnonzero(is_boundary & in_word[1:])
        self.ends = np.flatnonzero(is_boundary & in_word[:-1])
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        self.hashes = self._word_hashes()
        self._sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(_HASH_BASE), out=self._sums[1:])
        self._shifts = self._powers(pow(_HASH_BASE, -1, 1 << 64))

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.starts), base, np.uint64))

    def _word_hashes(self) -> np.ndarray:
        """Hash all words in vectorized 8-byte chunks, falling back to xxHash for rare long words."""
        chunks = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=1)
        masks = np.array([(1 << 8 * length) - 1 for length in range(9)], np.uint64)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * np.uint64(_HASH_BASE)
        hashes = mix64(hashes ^ (chunks[self.starts] & masks[np.minimum(lengths, 8)]))
        pending = np.arange(len(lengths))
        for offset in range(8, _LONG_WORD_BYTES, 8):
            pending = pending[lengths[pending] > offset]
            mask = masks[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ (chunks[self.starts[pending] + offset] & mask)
            )
        for index in pending[lengths[pending] > _LONG_WORD_BYTES]:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def digests(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a signed 64-bit rolling hash of each word span, in constant time per span."""
        span_hashes = (self._sums[stops] - self._sums[starts]) * self._shifts[starts]
        return mix64(span_hashes).view(np.int64)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every `size`-word n-gram within each text."""
        end_text_indices = self.owners[size - 1 :]
        starts = np.flatnonzero(
            self.owners[: len(end_text_indices)] == end_text_indices
        )
        return starts, self.digests(starts, starts + size)

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and per-text offsets. A text of 1 to `size` words is one shingle."""
        sizes = np.clip(self.counts, 1, size)
        starts, offsets = concat_ranges(self.bounds[:-1], self.bounds[1:] - sizes + 1)
        return (
            self.digests(starts, starts + np.repeat(sizes, np.diff(offsets))),
            offsets,
        )

    def positions(self, word_indices: np.ndarray) -> np.ndarray:
        """Convert batch-wide word indices to zero-based positions within their texts."""
        return (word_indices - self.bounds[self.owners[word_indices]]).astype(np.int32)
