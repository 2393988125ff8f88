"""Compute the exact token count of every prefix of every text, for a byte-level BPE tokenizer.

Counting the tokens before a truncation point is not enough, because truncation changes how the last
word is encoded. `prefix_token_counts` stores the count from encoding each prefix on its own. Token
budget and truncation queries are then column expressions over that table, and need no tokenizer.
"""

from __future__ import annotations

import json
import re
import sys
from array import array
from operator import sub
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, greatest, least, lit, size, transform, when
from tokenizers.pre_tokenizers import ByteLevel

from tilltrace.llm.corpus import (
    ROW_KEY_SCHEMA,
    row_key_to_doc_id,
    map_texts,
    select_texts,
)
from tilltrace.llm.merges import MAX_SHORT_BYTES, BpeMerges
from tilltrace.llm.words import to_list_array, concat_ranges

# Unicode whitespace. The tokenizer always splits at the start of a whitespace run, whatever
# follows, so the segments between these boundaries can be counted independently.
_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SEGMENT_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_INDENT_PATTERN = re.compile(f"[{_WHITESPACE_CHARS}]{{2,}}")
# The only pre-tokens that the tokenizer splits in two when their last character is truncated.
_CONTRACTIONS = ("'re", "'ve", "'ll")
# One sample of each non-whitespace character class whose runs form pre-tokens: letter, digit and
# punctuation.
_CHAR_CLASSES = "a1!"
_BLANK, _UNSEEN = len(_CHAR_CLASSES), -1

# Size limits for the broadcast merge list and the per-task segment cache.
MAX_MERGES = 1 << 20
_MAX_CACHED_SEGMENTS = 400_000
_MAX_CACHED_SEGMENT_LENGTH = 40


def prefix_token_counts(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes` (UTF-8), `n_tokens` and `prefix_tokens`.

    `prefix_tokens[i]` is the number of tokens in the first `i` characters, from `i` = 0 to the
    length of the text; a null or empty text gives [0]. No special tokens are added, and one that
    appears in a text counts as a single token. `tokenizer_file` is a JSON file in the `tokenizers`
    library's format, and is needed only on the driver. Long texts are not truncated, and duplicate
    rows are preserved. No other column is read, and empty input gives empty output.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    counters: list[PrefixTokenCounter] = []

    def count_tokens(batch: pa.RecordBatch) -> dict:
        if not counters:
            counters.append(PrefixTokenCounter(*tokenizer.value))
        counts, bounds = counters[0].tables(batch["text"].to_pylist())
        return {
            "row": batch["row"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": counts[bounds[1:] - 1],
            "prefix_tokens": to_list_array(counts, bounds),
        }

    schema = (
        f"{ROW_KEY_SCHEMA}, n_bytes bigint, n_tokens bigint, prefix_tokens array<int>"
    )
    return row_key_to_doc_id(map_texts(select_texts(docs), count_tokens, schema))


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first `n_chars` characters, or of the whole text if shorter."""
    length = size(prefix_tokens) - 1
    return prefix_tokens[least(greatest(lit(n_chars), lit(0)), length)]


def longest_prefix(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the character length of the longest prefix that fits in `budget` tokens.

    The result is null if the budget is negative. Counts can decrease as a word is completed, so
    this is the last prefix that fits, even if a shorter one exceeds the budget.
    """
    length = size(prefix_tokens) - 1
    valid_lengths = transform(
        prefix_tokens, lambda n_tokens, i: when(n_tokens <= budget, i)
    )
    return when(prefix_tokens[length] <= budget, length).otherwise(
        array_max(valid_lengths)
    )


def read_tokenizer(path: str) -> tuple[list[tuple[int, int]], list[str]]:
    """Load the ordered BPE merges and the special tokens. Merge `i` produces token `256 + i`."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = [token["content"] for token in config["added_tokens"]]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or (pre_tokenizer.get("add_prefix_space"), pre_tokenizer.get("use_regex", True))
        != (False, True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        or re.search(f"[{_WHITESPACE_CHARS}]", "".join(special_tokens))
        or len(model["merges"]) > MAX_MERGES
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")

    # These files encode printable Latin-1 bytes as themselves, and remap the rest from U+0100 on.
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    vocab = {
        chr(256 + remapped_bytes.index(b) if b in remapped_bytes else b): b
        for b in range(256)
    }
    merges = []
    for merge in model["merges"]:
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        if left not in vocab or right not in vocab or left + right in vocab:
            raise ValueError(f"{path} must build each token once, from earlier tokens")
        vocab[left + right] = 256 + len(merges)
        merges.append((vocab[left], vocab[right]))
    return merges, special_tokens


class PrefixTokenCounter(dict):
    """Computes prefix token counts as the cumulative sum of per-character token count deltas.

    In most segments the pre-tokens are just short runs of one character class, and these are
    counted in bulk. The dict caches the deltas of the other segments, as packed ints.
    """

    def __init__(
        self, merges: list[tuple[int, int]], special_tokens: list[str]
    ) -> None:
        super().__init__()
        self._merges = BpeMerges(merges)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._openers = [ord(token[0]) for token in (*special_tokens, *_CONTRACTIONS)]
        self._splitter = ByteLevel(add_prefix_space=False)
        self._kinds = np.full(sys.maxunicode + 1, _UNSEEN, np.int8)

    def tables(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened counts of all prefixes, empty ones included, and per-text bounds."""
        bounds = np.cumsum([0, *map(len, texts)])
        deltas = (
            self._steps("".join(texts), bounds) if bounds[-1] else np.empty(0, np.int32)
        )
        counts = np.insert(deltas, bounds[:-1], 0).cumsum(dtype=np.int32)
        bounds += np.arange(len(bounds))
        return counts - np.repeat(counts[bounds[:-1]], np.diff(bounds)), bounds

    def _steps(self, joined: str, text_bounds: np.ndarray) -> np.ndarray:
        data = joined.encode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = self._kinds_of(code_points)
        is_whitespace = char_classes == _BLANK
        segment_bounds = _find_split_offsets(
            is_whitespace[1:] & ~is_whitespace[:-1], text_bounds
        )
        pretoken_bounds = _find_split_offsets(
            (char_classes[1:] != char_classes[:-1]) & (code_points[:-1] != ord(" ")),
            text_bounds,
        )
        byte_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        totals = self._merges.short_steps(data, byte_offsets[pretoken_bounds]).cumsum(
            dtype=np.int32
        )
        deltas = np.diff(totals[byte_offsets[1:] - 1], prepend=np.int32(0))

        long_pretokens = pretoken_bounds[:-1][
            np.diff(byte_offsets[pretoken_bounds]) > MAX_SHORT_BYTES
        ]
        indents = np.flatnonzero(is_whitespace[:-1] & is_whitespace[1:])
        special_candidates = np.flatnonzero(np.isin(code_points, self._openers))
        slow_path_indices = np.unique(
            segment_bounds.searchsorted(
                np.r_[long_pretokens, indents, special_candidates], "right"
            )
        )
        starts = segment_bounds[slow_path_indices - 1]
        stops = segment_bounds[slow_path_indices]
        packed = b"".join(
            self[joined[start:stop]] for start, stop in np.c_[starts, stops].tolist()
        )
        deltas[concat_ranges(starts, stops)[0]] = np.frombuffer(packed, np.int32)
        return deltas

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point, caching the results.

        The pre-tokenizer classifies them, since its Unicode version may differ from Python's.
        """
        char_classes = self._kinds.take(code_points)
        unseen = np.unique(code_points[char_classes == _UNSEEN])
        for code_point in unseen:
            pretoken_counts = [
                len(self._splitter.pre_tokenize_str(sample + chr(code_point)))
                for sample in _CHAR_CLASSES
            ]
            self._kinds[code_point] = (
                pretoken_counts.index(1) if 1 in pretoken_counts else _BLANK
            )
        return self._kinds.take(code_points) if len(unseen) else char_classes

    def __missing__(self, segment: str) -> bytes:
        deltas = self._segment_steps(segment)
        if len(self) >= _MAX_CACHED_SEGMENTS:
            self.clear()
        if len(segment) <= _MAX_CACHED_SEGMENT_LENGTH:
            self[segment] = deltas
        return deltas

    def _segment_steps(self, segment: str) -> bytes:
        if segment.removeprefix(" ").isalpha():
            return self._piece_steps(segment)
        *parts, tail = self._special.split(segment)
        if parts:
            return (
                b"".join(map(self._special_steps, parts[::2], parts[1::2])) + self[tail]
            )
        pretokens = [
            segment[slice(*span)]
            for _, span in self._splitter.pre_tokenize_str(segment)
        ]
        if len(pretokens) == 1:
            deltas = self._piece_steps(segment)
            return (
                _splice_deltas(self[segment[:2]], deltas)
                if segment in _CONTRACTIONS
                else deltas
            )
        deltas = b"".join(map(self.__getitem__, pretokens))
        # A whitespace run is one pre-token until a word follows and splits off its last character.
        indent = _INDENT_PATTERN.match(segment)
        return _splice_deltas(self[indent[0]], deltas) if indent else deltas

    def _special_steps(self, prefix: str, special_token: str) -> bytes:
        """Return the deltas for `prefix` followed by `special_token`.

        A special token is encoded as ordinary text until it is complete, and then as one token.
        """
        complete = (
            self[prefix] + array("i", [0] * (len(special_token) - 1) + [1]).tobytes()
        )
        return _splice_deltas(self[prefix + special_token[:-1]], complete)

    def _piece_steps(self, pretoken: str) -> bytes:
        data = pretoken.encode()
        counts = self._merges.prefix_counts(data)
        if len(data) > len(pretoken):
            counts = [
                n
                for n, byte in zip(counts, data + b" ", strict=True)
                if byte & 0xC0 != 0x80
            ]
        return array("i", map(sub, counts[1:], counts)).tobytes()


def _find_split_offsets(split_mask: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the sorted offsets of text bounds and flagged splits between adjacent characters."""
    is_boundary = np.r_[True, split_mask, True]
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _splice_deltas(head: bytes, deltas: bytes) -> bytes:
    """Replace the leading deltas with `head`, adjusting the next one to preserve later counts."""
    new, old = array("i", head), array("i", deltas)
    old[len(new)] += sum(old[: len(new)]) - sum(new)
    return head + old[len(new) :].tobytes()
