"""Blocked Bloom filters over 64-bit digests, for use inside Spark tasks.

A filter is an array of 64-bit blocks. All bits for a key are in the same block, so each lookup
needs a single memory access (Putze, Sanders and Singler, 2007).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or

from tilltrace.llm.words import mix64

# Maximum size of a broadcast Bloom filter: 16 MiB.
MAX_SIEVE_BLOCKS = 1 << 21

_BITS_SET_PER_KEY = 5


def compute_blocks_and_masks(
    keys: np.ndarray, num_blocks: int | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's block index and bitmask for a filter with `num_blocks` blocks."""
    hashes = mix64(keys.view(np.uint64))
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_SET_PER_KEY):
        masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return ((hashes >> 32) * np.asarray(num_blocks, np.uint64) >> 32).view(
        np.int64
    ), masks


def insert(bits: np.ndarray, keys: np.ndarray) -> None:
    """Add keys to a Bloom filter in place."""
    np.bitwise_or.at(bits, *compute_blocks_and_masks(keys, len(bits)))


def contains(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Test each key for membership. False positives are possible; false negatives are not."""
    block_indices, masks = compute_blocks_and_masks(keys, len(bits))
    return bits[block_indices] & masks == masks


def false_positive_rate(bits_per_key: float) -> float:
    """Estimate the false positive rate, assuming a Poisson distribution of keys per block."""
    keys_per_block = 64 / bits_per_key
    poisson_pmf = (
        (
            n,
            math.exp(
                n * math.log(keys_per_block) - keys_per_block - math.lgamma(n + 1)
            ),
        )
        for n in range(200)
    )
    fill_ratios = (
        (1 - (63 / 64) ** (_BITS_SET_PER_KEY * n), prob) for n, prob in poisson_pmf
    )
    return sum(fill_ratio**_BITS_SET_PER_KEY * prob for fill_ratio, prob in fill_ratios)


@contextmanager
def broadcast_sieve(digests: DataFrame, count: int) -> Iterator[Broadcast]:
    """Build a Bloom filter in Spark from a column of about `count` digests and broadcast it.

    Tasks use it to pre-filter rows that an exact join with the digests would drop anyway. Its size
    is capped, so excess digests only let more false positives reach that join. The broadcast is
    destroyed when the context exits, so results that depend on it must be materialised by then.
    """
    num_blocks = min(MAX_SIEVE_BLOCKS, 4 * count + 1)

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_indices, masks = compute_blocks_and_masks(
                batch[0].to_numpy(), num_blocks
            )
            yield pa.record_batch(
                {"block": block_indices, "mask": masks.view(np.int64)}
            )

    masks_df = digests.mapInArrow(hash_batches, "block bigint, mask bigint")
    block_masks = masks_df.groupBy("block").agg(bit_or("mask")).toArrow()
    bits = np.zeros(num_blocks, np.uint64)
    bits[block_masks[0].to_numpy()] = block_masks[1].to_numpy().view(np.uint64)
    broadcast_filter = digests.sparkSession.sparkContext.broadcast(bits)
    try:
        yield broadcast_filter
    finally:
        broadcast_filter.destroy()
