"""A Bloom filter of customer keys, stored as a table of 64-bit words.

All bits for a key fall in one word (a blocked Bloom filter; Putze, Sanders and Singler, 2007).
Building the filter is therefore a grouped `bit_or`, probing is a join on the word index, and the
filter never has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, pmod, xxhash64

from tilltrace.functions.nulls import mark_non_nullable
from tilltrace.operators.skew import lookup_join
from tilltrace.rules import CUSTOMER_KEY

# Four keys per word at five bits per key give a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

# Caps a broadcast filter at 32 MiB, counting both the words and their indices.
MAX_BROADCAST_WORDS = 1 << 21

_ALL_BITS_SET = "(bits & mask) <=> mask"


def _add_word_and_mask(df: DataFrame, num_words: int, key: Sequence[str]) -> DataFrame:
    """Add the `word` index and the bit `mask` for each row's key."""
    positions = (f"int(shiftright(_mixed, {6 * i}) & 63)" for i in range(_BITS_PER_KEY))
    mask = " | ".join(f"shiftleft(1L, {position})" for position in positions)
    word_index = mark_non_nullable(pmod("_hash", num_words), 0)
    return (
        df.withColumn("_hash", xxhash64(*key))
        .withColumn("_mixed", xxhash64("_hash"))
        .select(*df.columns, word_index.alias("word"), expr(mask).alias("mask"))
    )


def build_key_filter(
    df: DataFrame, num_words: int, key: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Build a Bloom filter of the keys in `df`, as at most `num_words` (`word`, `bits`) rows."""
    return (
        _add_word_and_mask(df, num_words, key)
        .groupBy("word")
        .agg(bit_or("mask").alias("bits"))
    )


def probe_key_filter(
    df: DataFrame, key_filter: DataFrame, num_words: int, flag_col: str
) -> DataFrame:
    """Add `flag_col`, which is true for every key in the filter and for a few false positives."""
    probed = lookup_join(
        _add_word_and_mask(df, num_words, CUSTOMER_KEY), key_filter, ["word"]
    )
    return probed.select(*df.columns, expr(_ALL_BITS_SET).alias(flag_col))


def prefilter_by_keys(
    df: DataFrame,
    target_keys: DataFrame,
    num_words: int = MAX_BROADCAST_WORDS,
    key: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Drop most rows whose key is not in `target_keys`, without shuffling `df`.

    Matching rows are never dropped. Use this before an exact join of a large history table to a
    small key set. The broadcast is capped at `num_words` rows regardless of the number of keys;
    too many keys only raise the false positive rate.
    """
    key_filter = build_key_filter(target_keys, num_words, key).withColumnRenamed(
        "word", "_word"
    )
    might_contain = expr(f"word = _word AND {_ALL_BITS_SET}")
    return (
        _add_word_and_mask(df, num_words, key)
        .join(broadcast(key_filter), might_contain)
        .select(*df.columns)
    )
