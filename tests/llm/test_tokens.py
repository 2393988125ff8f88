"""Test prefix token counts against the Hugging Face tokenizers library."""

from __future__ import annotations

import os
import sys

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, size
from tokenizers import Tokenizer

from tests.building import collect_sorted_rows
from tests.llm.texts import assert_same_multiset, documents, edge_case_rows
from tilltrace.llm import tokens
from tilltrace.llm.merges import MAX_SHORT_BYTES
from tilltrace.llm.queries import TOKENIZER_FILE

SPACES = [
    chr(codepoint) for codepoint in range(sys.maxunicode) if chr(codepoint).isspace()
]
PARTS = [
    *SPACES,
    *[" ", "\n", "'"] * 8,
    *"aelrstv10!<|>.é語😀\u200b\u180e\ufeff",
    *[
        "'re",
        "'ll",
        "'ve",
        "<|endoftext|>",
        "<|end",
        "the",
        "tion",
        "aaaa",
        "====",
        "0000",
    ],
]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=16).map("".join) | st.text(
    max_size=30
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def count(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def tables(tokenizer_file):
    counter = tokens.PrefixTokenCounter(*tokens.read_tokenizer(tokenizer_file))

    def count_prefix_tokens(texts: list[str]) -> list[list[int]]:
        counts, offsets = counter.tables(texts)
        return [table.tolist() for table in np.split(counts, offsets[1:-1])]

    return count_prefix_tokens


@settings(max_examples=600, deadline=None, database=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_prefix_counts_match_encoding_each_prefix_separately(tables, count, texts):
    assert tables(texts) == [
        [count(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]


@pytest.mark.parametrize("unit", ["a", "nation", "é", "語", "=", "10", " "])
def test_short_and_long_pretoken_counts_match_reference(tables, count, unit):
    texts = [f"x {(unit * 40)[:length]}, y" for length in range(MAX_SHORT_BYTES + 3)]
    assert tables(texts) == [
        [count(text[:end]) for end in range(len(text) + 1)] for text in texts
    ]


def test_counts_all_tokens_in_edge_case_rows(spark, tokenizer_file, count):
    counts_df = tokens.prefix_token_counts(
        documents(spark, edge_case_rows()), tokenizer_file
    )
    assert_same_multiset(
        collect_sorted_rows(
            counts_df.withColumn("prefix_tokens", size("prefix_tokens") - 1)
        ),
        (
            (n, len((text or "").encode()), count(text), len(text or ""))
            for n, text in edge_case_rows()
        ),
    )


def test_token_budget_lookups_use_precomputed_counts(spark, tokenizer_file, count):
    text = "They're  unbelievably international 😀"
    counts = [count(text[:end]) for end in range(len(text) + 1)]
    assert counts != sorted(counts)
    counts_df = tokens.prefix_token_counts(
        documents(spark, [(1, text)]), tokenizer_file
    )
    prefix_counts = col("prefix_tokens")
    n = col("n")
    result_df = counts_df.withColumn("n", explode(lit(list(range(-1, 50))))).select(
        n,
        tokens.longest_prefix(prefix_counts, n),
        tokens.tokens_in_prefix(prefix_counts, n),
    )
    assert collect_sorted_rows(result_df) == [
        (
            n,
            max(
                (end for end, n_tokens in enumerate(counts) if n_tokens <= n),
                default=None,
            ),
            count(text[: max(n, 0)]),
        )
        for n in range(-1, 50)
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        tokens.read_tokenizer(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
