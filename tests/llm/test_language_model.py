"""Test filter-based n-gram scores against a reference that stores counts in dictionaries."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.building import collect_sorted_rows
from tests.llm.texts import documents, lowercase_ascii, edge_case_rows, spaced_words
from tilltrace.llm import language_model
from tilltrace.llm.corpus import select_texts
from tilltrace.llm.language_model import fit_ngram_model, score_texts

END_TOKEN = ""


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate synthetic sentences in which each word has only three possible successors."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [rng.randrange(60)]
        for _ in range(30):
            words.append((7 * words[-1] + rng.randrange(3)) % 60)
        texts.append(" ".join(f"W{word}" for word in words))
    return texts


TRAINING_ROWS = [*enumerate(generate_sentences(1, 150)), *edge_case_rows()]
SCORING_ROWS = [
    *enumerate(generate_sentences(2, 10)),
    (50, "never seen w1 w7"),
    *edge_case_rows(),
]


def ngrams(text: str | None, order: int) -> list[tuple]:
    tokens = [END_TOKEN, *spaced_words(lowercase_ascii(text)), END_TOKEN]
    return [
        (order, *tokens[max(0, i - order + 1) : i + 1]) for i in range(1, len(tokens))
    ]


def reference_scores(
    text: str | None, counts: Counter, order: int, noise: float
) -> tuple:
    def get_quantised_count(ngram: tuple) -> float:
        return counts[ngram] and 1.5 * 2 ** (counts[ngram].bit_length() - 1) - 0.5

    unigram_counts = {ngram: count for ngram, count in counts.items() if ngram[0] == 1}
    smoothed_total = sum(unigram_counts.values()) + 0.1 * (len(unigram_counts) + 1)
    ngrams_by_position = list(
        zip(*(ngrams(text, n) for n in range(1, order + 1)), strict=True)
    )
    log_prob = 0.0
    for previous, current in zip(
        [[(1, END_TOKEN)] * order, *ngrams_by_position],
        ngrams_by_position,
        strict=False,
    ):
        probability = (get_quantised_count(current[0]) + 0.1) / smoothed_total
        for context, ngram in zip(previous, current[1:], strict=False):
            if context_count := get_quantised_count(context):
                weight = 0.4 * context_count / (context_count + noise)
                probability = (
                    weight * get_quantised_count(ngram) / (context_count + noise)
                    + (1 - weight) * probability
                )
        log_prob += math.log10(probability)
    exact_counts = [counts[current[0]] for current in ngrams_by_position]
    unigram_log_prob = sum(
        math.log10((count + 0.1) / smoothed_total) for count in exact_counts
    )
    return (
        len(exact_counts),
        sum(count > 0 for count in exact_counts),
        unigram_log_prob,
        log_prob,
    )


@pytest.fixture(scope="module")
def roomy_model(cluster_like):
    """A model with many shards and enough bits per entry to avoid false positives."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 100_000)
        return fit_ngram_model(
            documents(cluster_like, TRAINING_ROWS), order=3, bits_per_entry=2000
        )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 28, 0], ids=["broadcast", "shuffled"]
)
def test_broadcast_and_shuffle_scores_match_quantised_reference(
    cluster_like, roomy_model, max_broadcast_bytes
):
    assert roomy_model.n_shards > 5
    counts = Counter(
        g
        for _, text in TRAINING_ROWS
        for order in (1, 2, 3)
        for g in ngrams(text, order)
    )
    docs = documents(cluster_like, SCORING_ROWS)
    actual = collect_sorted_rows(
        score_texts(docs, roomy_model, max_broadcast_bytes=max_broadcast_bytes)
    )
    noise = roomy_model.false_successors
    expected = [
        (doc_id, *reference_scores(text, counts, 3, noise))
        for doc_id, text in SCORING_ROWS
    ]
    expected.sort(key=lambda row: (row[0] is not None, row))
    for row, expected_row in zip(actual, expected, strict=True):
        assert row[0] == expected_row[0] and row[1:-1] == pytest.approx(
            expected_row[1:], rel=1e-9
        )


def test_heavily_duplicated_rows_are_scored_in_bounded_bundles(
    cluster_like, roomy_model, monkeypatch
):
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_BUNDLE", 2000)
    monkeypatch.setattr(language_model, "_TEXT_BYTES_PER_SHARD", 2000)
    docs = documents(
        cluster_like, [*SCORING_ROWS, *[(7, "w1 w7 w49")] * 500, *[(8, None)] * 500]
    )
    bundle_sizes_df = (
        language_model._assign_bundles(select_texts(docs)).groupBy("bundle").count()
    )
    assert (
        max(n_rows for (n_rows,) in collect_sorted_rows(bundle_sizes_df, "count")) < 70
    )
    shuffle_scores_df = score_texts(docs, roomy_model, max_broadcast_bytes=0)
    assert collect_sorted_rows(shuffle_scores_df) == collect_sorted_rows(
        score_texts(docs, roomy_model)
    )


def test_approximation_error_is_small_at_default_filter_size(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    train_df = docs.filter("doc_id % 50 != 0")
    held_out_df = docs.filter("doc_id % 50 = 0")
    model = fit_ngram_model(train_df)
    counts = Counter(
        g for row in train_df.collect() for n in (1, 2) for g in ngrams(row.text, n)
    )
    noise = model.false_successors
    texts = dict(collect_sorted_rows(held_out_df, "doc_id", "text"))
    for row in score_texts(held_out_df, model).collect():
        expected_log_prob = reference_scores(texts[row.doc_id], counts, 2, noise)[-1]
        assert row.perplexity == pytest.approx(
            10 ** (-expected_log_prob / row.n_tokens), rel=0.06
        )

    words = [ngram[1] for ngram, _ in counts.most_common() if ngram[0] == 1]
    shards = model.shards.select(
        "shard", "blocks", "n_types", "bits", "words", "counts"
    ).collect()
    arrays = language_model._assemble_shards(
        [row[:3] for row in shards], shards, model.n_tokens
    )
    smoothed_total = model.n_tokens + 0.1 * (model.n_types + 1)
    for context in (words[0], words[100], words[5000], words[-1]):
        keys, starts = language_model._ngram_keys(
            pa.array(f"{context} {w}" for w in words), 2
        )
        levels = np.stack(
            [language_model._probe(arrays, model.n_shards, row)[0] for row in keys]
        )
        next_word_probs = language_model._smoothed_probabilities(
            levels, starts, smoothed_total, 0.4, noise
        )[starts + 1]
        assert 0.8 < next_word_probs.sum() < 1.25


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    fluent_texts = generate_sentences(3, 20)
    shuffled_texts = [
        " ".join(random.Random(4).sample(text.split(), 31)) for text in fluent_texts
    ]
    model = fit_ngram_model(documents(spark, enumerate(generate_sentences(1, 150))))
    scores_df = score_texts(
        documents(spark, enumerate(fluent_texts + shuffled_texts)), model
    )
    perplexities = [
        value for _, value in collect_sorted_rows(scores_df, "doc_id", "perplexity")
    ]
    assert max(perplexities[:20]) < 15 < min(perplexities[20:])


@pytest.mark.parametrize("max_broadcast_bytes", [0, -1], ids=["broadcast", "shuffled"])
def test_model_fit_on_empty_corpus_has_empty_vocabulary(spark, max_broadcast_bytes):
    model = fit_ngram_model(documents(spark, []))
    docs = documents(spark, [(1, "a b")])
    scores_df = score_texts(docs, model, max_broadcast_bytes=max_broadcast_bytes)
    assert collect_sorted_rows(scores_df) == [(1, 3, 0, 0, 0, 1)]
