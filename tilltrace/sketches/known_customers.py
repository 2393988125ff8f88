"""A Bloom filter over all touch history (two bytes per key) to detect unmatchable customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, count, lit, xxhash64

from tilltrace.operators.key_filter import (
    KEYS_PER_WORD,
    build_key_filter,
    probe_key_filter,
)
from tilltrace.rules import CUSTOMER_KEY


def build_customer_bloom_filter(touches: DataFrame) -> DataFrame:
    """Build a Bloom filter of customer keys, sized by their cardinality; `words` holds the size."""
    num_keys = touches.agg(approx_count_distinct(xxhash64(*CUSTOMER_KEY))).first()[0]
    num_words = num_keys // KEYS_PER_WORD + 64
    return build_key_filter(touches, num_words).withColumn(
        "words", lit(num_words).cast("long")
    )


def flag_known_customers(orders: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count `orders` per customer and add `maybe_known`, false only for those with no touches."""
    size_row = bloom_filter.select("words").first()
    customers = orders.groupBy("site", "phone").agg(count("*").alias("orders"))
    return probe_key_filter(
        customers, bloom_filter, size_row["words"] if size_row else 1, "maybe_known"
    )
