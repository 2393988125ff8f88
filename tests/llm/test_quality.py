"""Test that quality metrics are exact and the model classifies unlabelled documents correctly.

All texts are synthetic, with nonsense words as placeholders for toxic terms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import chain, zip_longest

import pytest

from tests.building import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.texts import (
    TextGenerator,
    assert_same_multiset,
    documents,
    edge_case_rows,
    runs,
    spaced_words,
)
from tilltrace.llm import corpus
from tilltrace.llm.quality import fit_quality_model, evaluate_quality, quality_report

LABEL_COLUMNS = "doc_id bigint, trusted boolean, toxic boolean"
METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    ngrams = runs(words, 8)
    counts = Counter(ngrams)
    repeated = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_filters_on_heuristic_metrics_without_labels(spark):
    generator = TextGenerator(8)
    phrase = generator.text(9)
    texts = [
        *(" ".join(generator.choices("ab", k=count)) for count in range(0, 90, 3)),
        *("a " * count for count in (7, 8, 9)),
        *(f"{phrase} {generator.text(filler)} {phrase}" for filler in (41, 42)),
        *(generator.text(count) for count in (19, 20)),
        "x\n \nx\r\n \nx\nX\n\n\nx <#1> | 5$ & 7% *",
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    docs = documents(spark, rows)
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, make_df(spark, LABEL_COLUMNS, []), 6)
    )
    assert_same_multiset(
        collect_sorted_rows(
            scored_df, "doc_id", *METRIC_COLUMNS, "kept", "score", "words"
        ),
        (
            (
                n,
                *reference_metrics(text),
                not reference_metrics(text)[-1],
                0.0,
                "theirs",
            )
            for n, text in rows
        ),
    )
    assert not re.search("Python|Arrow", get_executed_plan(scored_df))


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0], ids=["broadcast", "shuffled"])
def test_drops_unlabelled_low_quality_and_toxic_text_but_keeps_prose(
    cluster_like, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    generator = TextGenerator(9)
    vocabulary = generator.words(400)
    zipf_weights = [1 / rank for rank in range(1, 401)]
    kinds = generator.choices(
        ["prose", "shouting", "table", "abuse"], [7, 1, 1, 1], k=400
    )

    def make_text(kind: str) -> str:
        words = generator.choices(vocabulary, zipf_weights, k=120)
        if kind == "abuse":
            words[10:80:30] = "zork", "blarg", "grue"
        return {"shouting": "!! ", "table": " | "}.get(kind, " ").join(words)

    docs = documents(cluster_like, enumerate(map(make_text, kinds)))
    labels = [
        (n, kind == "prose", kind == "abuse") for n, kind in enumerate(kinds[:150])
    ]
    labels += [labels[0], (1, None, None), (None, True, True), (10**9, True, False)]
    model = fit_quality_model(
        docs, make_df(cluster_like, LABEL_COLUMNS, labels), bucket_bits=13
    )
    predictions = collect_sorted_rows(
        evaluate_quality(docs, model).filter("doc_id >= 150"), "doc_id", "kept"
    )
    assert predictions == [(n, kind == "prose") for n, kind in enumerate(kinds)][150:]

    prose = make_text("prose").split()
    toxicity_cases = [(n, " ".join(["zork"] * n + prose[n:])) for n in (0, 2, 3)]
    toxicity_cases.append(
        (1, f"zork {make_text('prose')} {make_text('prose')} {make_text('prose')}")
    )
    scored_df = evaluate_quality(documents(cluster_like, toxicity_cases), model)
    assert collect_sorted_rows(scored_df, "doc_id", "kept") == [
        (0, True),
        (1, True),
        (2, False),
        (3, False),
    ]


def test_scores_and_filter_decisions_match_multinomial_reference(spark):
    generator, bits = TextGenerator(10), 9
    vocabulary = generator.words(60)
    kinds = generator.choices(["prose", "junk", "abuse"], [6, 2, 2], k=120)
    extra_words = {"prose": [], "junk": ["||", "##"] * 60, "abuse": ["zork"] * 3}
    texts = [
        " ".join(generator.choices(vocabulary + extra_words[kind], k=80))
        for kind in kinds
    ]
    texts += [None, "", "alone", texts[0]]
    labels = [
        (n, kind == "prose", kind == "abuse") for n, kind in enumerate(kinds[:80])
    ]

    bigrams = [
        list(zip_longest(words, words[1:])) for words in map(spaced_words, texts)
    ]
    hashed_df = make_df(spark, "a string, b string", set(chain(*bigrams))).selectExpr(
        "a", "b", "hash(a)", "hash(left(a, 4))", "hash(right(a, 2))", "xxhash64(a, b)"
    )
    buckets_by_bigram = {
        (a, b): [*enumerate(h % 2**bits for h in hs)]
        for a, b, *hs in hashed_df.collect()
    }
    doc_features = [
        Counter(chain(*map(buckets_by_bigram.get, doc_bigrams)))
        for doc_bigrams in bigrams
    ]
    corpus_counts = sum(doc_features, Counter())
    trusted, toxic = (
        sum((doc_features[row[0]] for row in labels if row[n]), Counter())
        for n in (1, 2)
    )

    def compute_ratio(
        bucket: tuple, target: Counter, baseline: Counter, smoothing: float
    ) -> float:
        return (target[bucket] + smoothing) / (
            baseline[bucket] * target.total() / baseline.total() + smoothing
        )

    quality_weights = {
        bucket: round(math.log(compute_ratio(bucket, trusted, corpus_counts, 5)), 2)
        for bucket in corpus_counts
    }
    toxicity_weights = {
        bucket: compute_ratio(bucket, toxic, trusted, 0.5)
        for bucket in corpus_counts
        if bucket[0] < 2
    }
    toxicity_weights = {
        bucket: round(math.log(value), 2)
        for bucket, value in toxicity_weights.items()
        if value >= 10
    }

    docs = documents(spark, enumerate(texts))
    scored_df = evaluate_quality(
        docs, fit_quality_model(docs, make_df(spark, LABEL_COLUMNS, labels), bits)
    )
    outcomes = Counter()
    for n, score, toxicity, kept in collect_sorted_rows(
        scored_df, "doc_id", "score", "toxicity", "kept"
    ):
        ngrams = list(doc_features[n].elements())
        assert score == pytest.approx(
            sum(map(quality_weights.get, ngrams)) / max(1, len(ngrams))
        )
        toxicity_sum = sum(toxicity_weights.get(bucket, 0) for bucket in ngrams)
        assert toxicity == pytest.approx(toxicity_sum / 2 / (len(bigrams[n]) + 100))
        reasons = reference_metrics(texts[n])[-1], score < -0.5, toxicity > 0.016
        assert kept == (not any(reasons))
        outcomes[reasons] += 1
    assert all(outcomes[False, *reasons] > 5 for reasons in ((0, 0), (1, 0), (0, 1)))


def test_report_does_not_shuffle_text_or_embed_model_in_plan(cluster_like, capsys):
    docs = documents(cluster_like, [(n, TextGenerator(n).text(50)) for n in range(4)])
    report_df = quality_report(
        docs, fit_quality_model(docs, make_df(cluster_like, LABEL_COLUMNS, []))
    )
    assert len(get_executed_plan(report_df)) < 30_000
    report_df.explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(
        r"\b(doc|text|words?|pairs?)#", "".join(shuffle_inputs)
    )
