"""Covering LSH: keys that always collide for similar sets and rarely for dissimilar ones.

Templated pages contain only frequent shingles, so no single shingle identifies the similar ones.
However, similar sets differ in few shingles. If shingles are hashed into enough buckets, some
bucket holds fewer than `depth` of the differences. Each shingle also has a `depth`-bit vector, and
each non-zero `depth`-bit mask selects the shingles whose vector has odd parity under it. Fewer than
`depth` vectors cannot span the vector space, so some mask selects no differing shingle, and both
sets yield the same subset for it (Pagh, 2016). Each subset is hashed to a key.

A greater depth produces more keys with more shingles each, so fewer dissimilar sets collide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, xxhash64

from tilltrace.llm.words import mix64

DEPTHS = range(2, 9)

# Approximate number of shingles sampled to choose the depth. The choice never affects results.
_SAMPLE_SHINGLES = 1 << 18
_TARGET_COLLISIONS_PER_SET = 4
# Verifying one collision between two sets costs at least as much as this many keys.
_KEYS_PER_COLLISION = 4
_KEYS_PER_BATCH = 1 << 16


def covering_keys(shingles: np.ndarray, threshold: Fraction, depth: int) -> np.ndarray:
    """Compute a set's covering keys. Any set at least `threshold` similar to it shares one."""
    hashes = mix64(shingles.view(np.uint64))
    vectors = 1 + (hashes >> 32) % np.uint64((1 << depth) - 1)
    keys = []
    for n_buckets in _part_counts(len(shingles), threshold, depth):
        sums = np.zeros((n_buckets, 1 << depth), np.uint64)
        np.add.at(
            sums, ((hashes & 0xFFFFFFFF) % np.uint64(n_buckets), vectors), mix64(hashes)
        )
        subset_sums = _odd_parity_sums(sums)[:, 1:].ravel()
        subset_ids = np.arange(len(subset_sums), dtype=np.uint64) + np.uint64(
            n_buckets << 32
        )
        keys.append(mix64(subset_sums + mix64(subset_ids)))
    return np.concatenate(keys).view(np.int64)


def _part_counts(size: int, threshold: Fraction, depth: int) -> list[int]:
    """Return the bucket counts, from a fixed geometric sequence, that cover all possible matches.

    The smaller set of a pair bounds their differences, so it determines the count they collide at.
    """
    min_buckets, max_buckets = (
        math.floor(smaller_size * (1 - threshold) / threshold) // depth + 1
        for smaller_size in (math.ceil(size * threshold), size)
    )
    bucket_counts = [1]
    while bucket_counts[-1] < max_buckets:
        bucket_counts.append(math.ceil(bucket_counts[-1] * 1.25))
    return [n_buckets for n_buckets in bucket_counts if n_buckets >= min_buckets]


def _odd_parity_sums(sums: np.ndarray) -> np.ndarray:
    """Compute twice the sum over odd-parity vectors for each mask, using a Hadamard transform."""
    transformed = sums
    for _ in range(sums.shape[1].bit_length() - 1):
        even = transformed[:, ::2]
        odd = transformed[:, 1::2]
        transformed = np.hstack([even + odd, even - odd])
    return transformed[:, :1] - transformed


def explode_covering_keys(
    sets: DataFrame, threshold: Fraction, depth: int
) -> DataFrame:
    """Explode each set of `shingles` into one row per key (`value`), keeping the other columns."""

    def explode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payload = batch.drop_columns(["shingles"])
            keys = []
            n_keys = 0
            for row_number, shingles in enumerate(batch["shingles"], start=1):
                keys.append(covering_keys(shingles.values.to_numpy(), threshold, depth))
                n_keys += len(keys[-1])
                if n_keys >= _KEYS_PER_BATCH or row_number == len(batch):
                    indices = np.repeat(
                        np.arange(row_number - len(keys), row_number), [*map(len, keys)]
                    )
                    yield payload.take(indices).append_column(
                        "value", pa.array(np.concatenate(keys))
                    )
                    keys, n_keys = [], 0

    output_template = sets.drop("shingles").withColumn("value", lit(None).cast("long"))
    return sets.mapInArrow(explode_partition, output_template.schema)


def choose_depth(
    sets: DataFrame, threshold: Fraction, baseline_collisions: float
) -> int | None:
    """Choose the smallest depth with few cross-`component` collisions per set, else the largest.

    Returns None if covering keys would cost more than the `baseline_collisions` the materialized
    sets have without them. This happens when nearly all pairs are close to the threshold.
    """
    n_sets, n_shingles = sets.agg(count("*"), F.sum(F.size("shingles"))).first()
    stride = math.ceil(n_shingles / _SAMPLE_SHINGLES)

    def count_collisions(values: np.ndarray) -> int:
        counts = np.unique(values, return_counts=True)[1]
        return int((counts * (counts - 1)).sum()) // 2

    def evaluate_depths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sample = [
            (shingles.values.to_numpy(), component.as_py())
            for batch in batches
            for shingles, component in zip(*batch.columns, strict=True)
        ]
        for depth in DEPTHS if sample else ():
            keys = [covering_keys(shingles, threshold, depth) for shingles, _ in sample]
            components = np.repeat(
                [component for _, component in sample], [*map(len, keys)]
            )
            keys = np.concatenate(keys)
            collisions = (
                count_collisions(keys) - count_collisions(keys ^ components) + 1
            ) * stride**2
            if (
                len(keys) * stride / _KEYS_PER_COLLISION + collisions
                < baseline_collisions
            ):
                yield pa.record_batch({"depth": [depth]})
            if collisions <= _TARGET_COLLISIONS_PER_SET * n_sets:
                return

    sample = sets.filter(pmod(xxhash64("node"), stride) == 0).select(
        "shingles", "component"
    )
    return (
        sample.repartition(1)
        .mapInArrow(evaluate_depths, "depth bigint")
        .agg(F.max("depth"))
        .first()[0]
    )
