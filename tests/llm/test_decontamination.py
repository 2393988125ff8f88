"""Test the prefix-filtered join against a brute-force sliding-window reference."""

from __future__ import annotations

import pytest

from tests.building import make_df, collect_sorted_rows
from tests.llm.texts import (
    TextGenerator,
    assert_same_multiset,
    tokenize_words,
    documents,
    edge_case_rows,
    runs,
)
from tilltrace.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)

ITEM_COLUMNS = "item_id bigint, text string"


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    words = tokenize_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        window_size = min(13, len(tokenize_words(item_text)))
        windows = (
            set(runs(tokenize_words(item_text), window_size)) if window_size else set()
        )
        for start, window in enumerate(runs(words, window_size)):
            if window in windows:
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item_id)
    sorted_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted_ids,
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_contamination_matches_sliding_window_reference(cluster_like):
    generator = TextGenerator(5)
    long_item = generator.words(40)
    prompt = generator.text(13)
    items = [
        (9, " ".join(long_item)),
        (9, " ".join(long_item)),
        (10, f"{prompt} {generator.text(5)}"),
        (100, f"{prompt}? {generator.text(5)}"),
        (2, "Solo"),
        (3, "two, WORDS"),
        (4, "a b a b a"),
        (5, " ".join(generator.choices("ab", k=30))),
        (None, "no id at all"),
        (6, None),
        (7, "?!"),
    ]
    texts = [
        " ".join(long_item[:12]),
        " ".join(long_item[27:]),
        " -- ".join(long_item[3:20]).encode().upper().decode(),
        f"{generator.text(247)} {prompt}",
        f"{prompt} {generator.text(248)}",
        f"{' '.join(long_item[:15])} x {' '.join(long_item[15:])} {prompt}",
        "solo two words two",
        "words solos",
        "No id, at all",
        *(
            " ".join(generator.choices("ab", k=generator.randint(1, 400)))
            for _ in range(30)
        ),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, prompt), *edge_case_rows()]
    contamination_df = find_contamination(
        documents(cluster_like, rows), make_df(cluster_like, ITEM_COLUMNS, items)
    )
    assert_same_multiset(
        (
            (
                doc_id,
                n_words,
                [pos for span in spans for pos in range(*span)],
                n_hit,
                *rest,
            )
            for doc_id, n_words, n_hit, spans, *rest in contamination_df.collect()
        ),
        ((doc_id, *reference_contamination(text, items)) for doc_id, text in rows),
    )


def test_lower_containment_threshold_detects_any_single_word_substitution(spark):
    generator = TextGenerator(6)
    item = generator.words(22)
    single_edit_texts = [
        " ".join([*item[:i], "other", *item[i + 1 :]]) for i in range(len(item))
    ]
    double_edit_text = " ".join([*item[:5], "x", *item[6:15], "y", *item[16:]])
    docs = documents(
        spark, [*enumerate(single_edit_texts), (99, double_edit_text), (100, None)]
    )
    benchmark_df = make_df(spark, ITEM_COLUMNS, [(1, " ".join(item))])
    clean_df = drop_contaminated(
        docs, benchmark_df, OverlapConfig(window_words=100, containment=0.85)
    )
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id") == [(99,), (100,)]


def test_rejects_shingle_longer_than_window():
    with pytest.raises(ValueError):
        OverlapConfig(window_words=2)
