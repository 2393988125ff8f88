"""Text scoring with an n-gram language model stored in a log-frequency Bloom filter.

An n-gram with count c is inserted into the filter once for each level from 1 to 1 + log2(c).
Probing successive levels until the first miss recovers an approximate count without ever
underestimating the level, using about ten bits per n-gram (Talbot and Osborne, 2007). The filter is
sharded according to corpus size, and no n-grams are pruned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, octet_length, pmod, sequence

from tilltrace.llm import bloom
from tilltrace.llm.corpus import (
    ROW_KEY_SCHEMA,
    row_key_to_doc_id,
    map_texts,
    select_texts,
)
from tilltrace.llm.words import WHITESPACE, TokenizedBatch, mix64, slice_batches
from tilltrace.sinks.folders import materialize

MAX_BROADCAST_BYTES = 1 << 28

# Additive smoothing constant, applied to every word including the unknown word.
PSEUDOCOUNT = 0.1

_END_TOKEN_HASH = np.uint64(0xD1B54A32D192ED03)
_TEXT_BYTES_PER_SHARD = 1 << 24
_TEXT_BYTES_PER_BUNDLE = 1 << 22
_BYTES_PER_ROW = 32
_BUFFERED_KEYS = 1 << 21
_SHARD_SIZE_COLUMNS = ("shard", "blocks", "n_types")
_SCORES_SCHEMA = f"{ROW_KEY_SCHEMA}, n_tokens bigint, n_known bigint, unigram_score double, score double"

# Maps sorted distinct keys to their Bloom filter levels and exact unigram counts.
_KeyLookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class NgramModel:
    """A fitted model: the `shards` DataFrame and the statistics needed for scoring.

    Each shard holds the Bloom filter and exact unigram counts for one key range.
    `false_successors` estimates how many vocabulary words are false positives after any context.
    """

    shards: DataFrame
    n_shards: int
    order: int
    n_tokens: int
    n_types: int
    n_bytes: int
    false_successors: float


def fit_ngram_model(
    docs: DataFrame, order: int = 2, bits_per_entry: int = 10
) -> NgramModel:
    """Fit a model by counting all n-grams of up to `order` tokens.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end token is appended, so a null
    or empty text has one token. Rows are not deduplicated before counting.
    """
    if min(order, bits_per_entry) < 1:
        raise ValueError("order and bits_per_entry must be positive")
    texts = select_texts(docs).select("text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = text_bytes * order // _TEXT_BYTES_PER_SHARD + 1

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (
            _ngram_keys(batch["text"], order)[0].ravel()
            for batch in slice_batches(batches)
        )
        for buffered_keys in _buffer_arrays(keys):
            unique_keys, counts = np.unique(buffered_keys, return_counts=True)
            shard_ids, starts = np.unique(
                _shard_ids(unique_keys, n_shards), return_index=True
            )
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "keys": [
                        part.tobytes() for part in np.split(unique_keys, starts[1:])
                    ],
                    "counts": [
                        p.tobytes()
                        for p in np.split(counts.astype(np.uint32), starts[1:])
                    ],
                }
            )

    def build_shard(
        group_key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = _sum_partial_counts(batches)
        is_unigram = keys & 1 == 1
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "shard": group_key[0].as_py(),
                    "bits": _build_bloom_filter(keys, counts, bits_per_entry).tobytes(),
                    "words": keys[is_unigram].tobytes(),
                    "counts": counts[is_unigram].tobytes(),
                    "n_tokens": int(counts[is_unigram].sum()),
                }
            ]
        )

    schema = "shard bigint, bits binary, words binary, counts binary, n_tokens bigint"
    shards_df = materialize(
        texts.mapInArrow(count_ngrams, "shard bigint, keys binary, counts binary")
        .groupBy("shard")
        .applyInArrow(build_shard, schema)
        .selectExpr(
            "*", "length(words) div 8 AS n_types", "length(bits) div 8 AS blocks"
        )
    )
    totals = shards_df.agg(F.sum("n_tokens"), F.sum("n_types"), F.sum("blocks")).first()
    n_tokens, n_types, n_blocks = (total or 0 for total in totals)
    n_bytes = 8 * n_blocks + 16 * n_types
    false_successors = n_types * bloom.false_positive_rate(bits_per_entry)
    return NgramModel(
        shards_df, n_shards, order, n_tokens, n_types, n_bytes, false_successors
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    context_weight: float = 0.4,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known`, `unigram_score`, `score` and `perplexity`.

    `score` is the log10 probability of the text. Each order's relative frequency, read from the
    filter, is weighted by `context_weight` and interpolated with the next lower order
    (Jelinek-Mercer smoothing). Expected false positives are added to each context's count and its
    weight is reduced in proportion, so conditional probabilities sum to about 1 even for rare
    contexts. `unigram_score` is the log10 probability from exact unigram counts alone, and
    `n_known` counts in-vocabulary tokens. A model fitted on an empty corpus contains only the
    unknown word and scores every text 0. A null or empty text is scored as a single end token.
    Long texts are not truncated and duplicate rows are preserved. No other columns are read, and
    empty input produces empty output.

    A model of up to `max_broadcast_bytes` is broadcast to avoid a shuffle. For a larger model, the
    lookup keys are shuffled to its shards instead, which gives the same result.
    """
    if not 0 <= context_weight < 1:
        raise ValueError("context_weight must lie in [0, 1)")
    order = model.order
    smoothed_total = model.n_tokens + PSEUDOCOUNT * (model.n_types + 1)
    false_successors = model.false_successors

    def score_batch(batch: pa.RecordBatch, lookup: _KeyLookup) -> dict:
        keys, starts = _ngram_keys(batch["text"], order)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        levels, unigram_counts = lookup(unique_keys)
        unigram_counts = unigram_counts[inverse[0]]
        probabilities = _smoothed_probabilities(
            levels[inverse], starts, smoothed_total, context_weight, false_successors
        )
        return {
            "row": batch["row"],
            "n_tokens": np.diff(starts, append=len(unigram_counts)),
            "n_known": np.add.reduceat(unigram_counts > 0, starts, dtype=np.int64),
            "unigram_score": np.add.reduceat(
                np.log10((unigram_counts + PSEUDOCOUNT) / smoothed_total), starts
            ),
            "score": np.add.reduceat(np.log10(probabilities), starts),
        }

    strategy = (
        _score_by_broadcast
        if model.n_bytes <= max_broadcast_bytes
        else _score_by_shuffle
    )
    scored_df = row_key_to_doc_id(strategy(select_texts(docs), model, score_batch))
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
    )


def _ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram keys, indexed by length and final token, and each text's start offset.

    Unigram keys are odd and higher-order keys are even. The end token is each text's first context.
    """
    words = TokenizedBatch(texts, WHITESPACE)
    tokens = np.insert(words.hashes | 1, words.bounds[1:], _END_TOKEN_HASH)
    starts = words.bounds[:-1] + np.arange(len(texts))
    keys = [tokens]
    for length in range(2, order + 1):
        contexts = np.roll(keys[-1], 1)
        contexts[starts] = _END_TOKEN_HASH
        keys.append(mix64(mix64(contexts + length) + tokens) >> 1 << 1)
    return np.stack(keys), starts


def _shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def _buffer_arrays(arrays: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for values in arrays:
        buffer.append(values)
        size += len(values)
        if size >= _BUFFERED_KEYS:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _joined(column: pa.Array, kind: type) -> np.ndarray:
    """Decode a binary column into arrays of dtype `kind` and concatenate them."""
    parts = [np.frombuffer(value.as_buffer(), kind) for value in column]
    return np.concatenate([np.empty(0, kind), *parts])


def _sum_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge partial counts one batch at a time, so memory scales only with the distinct keys."""
    keys = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([keys, _joined(batch["keys"], np.uint64)])
        counts = np.concatenate([counts, _joined(batch["counts"], np.uint32)])
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        counts = counts[sort_order]
        group_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys = keys[group_starts]
        counts = np.add.reduceat(counts, group_starts)
    return keys, counts


def _build_bloom_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    levels = np.frexp(counts)[1]
    bits = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(int(levels.max())):
        keys = keys[levels > level]
        levels = levels[levels > level]
        bloom.insert(bits, keys + np.uint64(level))
    return bits


def _assemble_shards(
    shard_sizes: Sequence[tuple], shards: Iterable[Mapping], n_tokens: int
) -> tuple:
    """Combine shards into arrays for `_probe`, given each shard's ID, block count and word count.

    Shards are copied one at a time to avoid holding two copies of the model in memory.
    """
    shard_ids, *lengths = np.array(sorted(shard_sizes), np.int64).reshape(-1, 3).T
    block_offsets, word_offsets = (np.cumsum([0, *length]) for length in lengths)
    bits = np.empty(block_offsets[-1], np.uint64)
    words = np.empty(word_offsets[-1], np.uint64)
    counts = np.empty(word_offsets[-1], np.min_scalar_type(n_tokens))
    for shard in shards:
        i = np.searchsorted(shard_ids, shard["shard"])
        bits[block_offsets[i] : block_offsets[i + 1]] = np.frombuffer(
            shard["bits"], np.uint64
        )
        words[word_offsets[i] : word_offsets[i + 1]] = np.frombuffer(
            shard["words"], np.uint64
        )
        counts[word_offsets[i] : word_offsets[i + 1]] = np.frombuffer(
            shard["counts"], np.int64
        )
    return shard_ids, block_offsets, bits, words, counts


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted table and return the indices of matches in `keys` and in `table`."""
    positions = np.searchsorted(table, keys)
    matches = np.flatnonzero(positions < len(table))
    matches = matches[table[positions[matches]] == keys[matches]]
    return matches, positions[matches]


def _probe(
    arrays: tuple, n_shards: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of Bloom filter levels for each key and the exact count of each unigram."""
    shard_ids, block_offsets, bits, words, counts = arrays
    levels = np.zeros(len(keys), np.int32)
    unigram_counts = np.zeros(len(keys), np.int64)
    unigram_idx = np.flatnonzero(keys & 1)
    matches, positions = _find(words, keys[unigram_idx])
    unigram_counts[unigram_idx[matches]] = counts[positions]

    active_idx, shard_idx = _find(shard_ids, _shard_ids(keys, n_shards))
    for level in range(64):
        start = block_offsets[shard_idx]
        stop = block_offsets[shard_idx + 1]
        blocks, masks = bloom.compute_blocks_and_masks(
            keys[active_idx] + np.uint64(level), stop - start
        )
        is_present = bits[start + blocks] & masks == masks
        active_idx = active_idx[is_present]
        shard_idx = shard_idx[is_present]
        if not len(active_idx):
            break
        levels[active_idx] += 1
    return levels, unigram_counts


def _smoothed_probabilities(
    levels: np.ndarray,
    starts: np.ndarray,
    smoothed_total: float,
    context_weight: float,
    false_successors: float,
) -> np.ndarray:
    """Return each token's smoothed probability from the levels of the n-grams ending at it."""
    # Decode each level as the midpoint of its count range.
    midpoints = np.append(0.0, 1.5 * 2.0 ** np.arange(64) - 0.5)
    counts = midpoints[levels[0]]
    end_token_count = counts[-1]
    probabilities = np.minimum((counts + PSEUDOCOUNT) / smoothed_total, 1.0)
    for ngram_levels in levels[1:]:
        context_counts = np.roll(counts, 1)
        context_counts[starts] = end_token_count
        # An n-gram cannot be more frequent than its parts; this cap removes many false positives.
        counts = np.minimum(midpoints[ngram_levels], np.minimum(context_counts, counts))
        context_totals = np.maximum(context_counts, 1) + false_successors
        weights = context_weight * context_counts / context_totals
        probabilities = (
            weights * counts / context_totals + (1 - weights) * probabilities
        )
    return probabilities


def _score_by_broadcast(
    texts: DataFrame, model: NgramModel, score: Callable
) -> DataFrame:
    shard_sizes = model.shards.select(*_SHARD_SIZE_COLUMNS).collect()
    n_shards = model.n_shards
    arrays = _assemble_shards(
        shard_sizes, model.shards.toLocalIterator(), model.n_tokens
    )
    broadcast_arrays = texts.sparkSession.sparkContext.broadcast(arrays)

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _probe(broadcast_arrays.value, n_shards, keys)

    return map_texts(texts, lambda batch: score(batch, lookup), _SCORES_SCHEMA)


def _assign_bundles(texts: DataFrame) -> DataFrame:
    """Add a `bundle` ID that groups consecutive texts, duplicates included, up to a fixed size."""

    def add_bundle_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        total_bytes = 0
        for batch in slice_batches(batches):
            sizes = (
                pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
                + _BYTES_PER_ROW
            )
            ends = total_bytes + np.cumsum(sizes)
            total_bytes = ends[-1]
            yield batch.append_column(
                "bundle", pa.array(base_id + ends // _TEXT_BYTES_PER_BUNDLE)
            )

    # Bundle IDs depend on row order, so materialize them before any downstream read.
    return materialize(
        texts.mapInArrow(
            add_bundle_ids, f"{ROW_KEY_SCHEMA}, text string, bundle bigint"
        )
    )


def _score_by_shuffle(
    texts: DataFrame, model: NgramModel, score: Callable
) -> DataFrame:
    """Score texts with one batched lookup of distinct keys per bundle and shard.

    Shards are range-partitioned by key, so responses sorted by shard align with the bundle's sorted
    keys and need not include them. Even a hot key is requested only once per bundle.
    """
    order = model.order
    n_shards = model.n_shards
    n_tokens = model.n_tokens
    bundles_df = _assign_bundles(texts)
    # The input may be larger than the training corpus, so salt each shard's requests to split them.
    input_bytes = (
        bundles_df.select("bundle").distinct().count() * _TEXT_BYTES_PER_BUNDLE
    )
    n_salts = max(1, round(input_bytes * order / (n_shards * _TEXT_BYTES_PER_SHARD)))

    def build_requests(bundle: pa.Table) -> pa.Table:
        keys = np.sort(_ngram_keys(bundle["text"], order)[0], axis=None)
        keys = keys[np.append(True, keys[1:] != keys[:-1])]
        shard_ids, starts = np.unique(_shard_ids(keys, n_shards), return_index=True)
        return pa.table(
            {
                "bundle": pa.repeat(bundle["bundle"][0], len(shard_ids)),
                "shard": shard_ids,
                "keys": [part.tobytes() for part in np.split(keys, starts[1:])],
            }
        )

    def probe_shard(requests: pa.Table, shard: pa.Table) -> pa.Table:
        rows = shard.to_pylist()
        arrays = _assemble_shards(
            [[row[name] for name in _SHARD_SIZE_COLUMNS] for row in rows],
            rows,
            n_tokens,
        )
        keys = _joined(requests["keys"], np.uint64)
        levels, unigram_counts = _probe(arrays, n_shards, keys)
        offsets = (
            np.cumsum([0, *pc.binary_length(requests["keys"]).to_pylist()])
            // keys.itemsize
        )
        spans = list(map(slice, offsets, offsets[1:]))
        levels = [levels[span].astype(np.uint8).tobytes() for span in spans]
        unigram_counts = [
            unigram_counts[span][keys[span] & 1 == 1].tobytes() for span in spans
        ]
        return (
            requests.select(["bundle", "shard"])
            .append_column("levels", pa.array(levels, pa.binary()))
            .append_column("exact", pa.array(unigram_counts, pa.binary()))
        )

    def score_bundle(bundle: pa.Table, responses: pa.Table) -> pa.Table:
        responses = responses.sort_by("shard")

        def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            unigram_counts = np.zeros(len(keys), np.int64)
            unigram_counts[keys & 1 == 1] = _joined(responses["exact"], np.int64)
            return _joined(responses["levels"], np.uint8), unigram_counts

        return pa.table(score(bundle, lookup))

    salted_shards_df = model.shards.withColumn(
        "part", explode(sequence(lit(0), lit(n_salts - 1)))
    )
    responses_df = (
        bundles_df.groupBy("bundle")
        .applyInArrow(build_requests, "bundle bigint, shard bigint, keys binary")
        .withColumn("part", pmod(F.hash("bundle"), n_salts))
        .groupBy("shard", "part")
        .cogroup(salted_shards_df.groupBy("shard", "part"))
        .applyInArrow(
            probe_shard, "bundle bigint, shard bigint, levels binary, exact binary"
        )
    )
    cogrouped = bundles_df.groupBy("bundle").cogroup(responses_df.groupBy("bundle"))
    return cogrouped.applyInArrow(score_bundle, _SCORES_SCHEMA)
