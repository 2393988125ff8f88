"""Test exact matching of license names and fuzzy matching of notices. Filler text is synthetic."""

from __future__ import annotations

from itertools import product

import pytest

from tests.llm.texts import (
    TextGenerator,
    assert_same_multiset,
    tokenize_words,
    documents,
    edge_case_rows,
    runs,
)
from tilltrace.llm.license_templates import NAMES, NOTICES, Template
from tilltrace.llm.licenses import scan_licenses

TEXT_GENERATOR = TextGenerator(7)
MIT_NOTICE_WORDS = NOTICES[0].text.split()
LICENSE_FRAGMENTS = [
    "MIT",
    "license",
    "Apache-",
    "general",
    "PUBLIC\n",
    "License,",
    "licensé",
    "admit",
]
TEXTS = {
    **{
        n: f"{TEXT_GENERATOR.text(9)} {notice.text} {TEXT_GENERATOR.text(9)}"
        for n, notice in enumerate(NOTICES)
    },
    100: " ".join(
        [
            *MIT_NOTICE_WORDS[:15],
            "very",
            "gladly",
            *MIT_NOTICE_WORDS[15:32],
            *MIT_NOTICE_WORDS[35:50],
            "x",
            *MIT_NOTICE_WORDS[50:],
        ]
    ),
    101: " ".join(TEXT_GENERATOR.sample(MIT_NOTICE_WORDS, len(MIT_NOTICE_WORDS))),
    102: " ".join([*MIT_NOTICE_WORDS[35:], *MIT_NOTICE_WORDS[:35]]),
    103: "All rights reserved. All rights reserved. Licensed under CC BY-NC 3.0",
    104: "mit license " * 2000,
    105: "Creative Commons Attribution-NonCommercial 3.0 Unported License",
    106: "// SPDX-License-Identifier: GPL-3.0-only",
    107: "SPDX-License-Identifier: CC-BY-NC-SA-4.0 # SPDX-License-Identifier: LGPL-2.1-or-later",
    108: "SPDX-License-Identifier: EPL-2.0",
    **{
        200 + n: " ".join(TEXT_GENERATOR.choices(LICENSE_FRAGMENTS, k=n * 10))
        for n in range(30)
    },
}
ROWS = [*TEXTS.items(), (104, TEXTS[104]), (None, "MIT license"), *edge_case_rows()]


@pytest.fixture(scope="module")
def result(cluster_like) -> list:
    return scan_licenses(documents(cluster_like, ROWS)).collect()


@pytest.fixture(scope="module")
def notices(result) -> dict:
    return {
        row.doc_id: [span for span in row.spans if not span.exact] for row in result
    }


def test_finds_all_occurrences_of_license_names(result):
    def find_occurrences(words: list[str]) -> list[tuple]:
        return sorted(
            (start, name.label)
            for name in NAMES
            for start, ngram in enumerate(runs(words, len(name.text.split())))
            if " ".join(ngram) == name.text.lower()
        )

    assert_same_multiset(
        (
            (*row[:2], [(s.first_word, s.label) for s in row.spans if s.exact])
            for row in result
        ),
        (
            (doc_id, len(tokenize_words(text)), find_occurrences(tokenize_words(text)))
            for doc_id, text in ROWS
        ),
    )


def test_each_notice_matches_only_its_own_license(notices):
    for doc_id, notice in enumerate(NOTICES):
        expected = (9, 9 + len(tokenize_words(notice.text)), notice.label, False, 1.0)
        assert list(map(tuple, notices[doc_id])) == [expected]


def test_notice_with_insertions_and_deletions_matches_as_single_span(notices):
    (span,) = notices[100]
    assert (span.label, span.first_word, span.stop_word) == (
        "mit",
        0,
        len(tokenize_words(TEXTS[100])),
    )
    assert 0.85 < span.similarity < 1


def test_reordered_notice_does_not_match(notices):
    assert notices[101] == notices[102] == []


def test_consecutive_notices_are_not_merged(notices):
    assert [span.label for span in notices[103]] == ["all-rights-reserved"] * 2 + [
        "cc-by-nc"
    ]


def test_detects_older_versions_and_spdx_tags_and_ignores_unknown_tags(notices):
    labels = [[span.label for span in notices[doc_id]] for doc_id in range(105, 109)]
    assert labels == [["cc-by-nc"], ["gpl"], ["cc-by-nc-sa", "lgpl"], []]


def test_similarity_ties_are_broken_by_longest_span_then_label(spark):
    template_texts = {
        "z": "one two three four",
        "a": "one two three",
        "c": "x y z",
        "b": "x y z",
    }
    docs = documents(spark, [(1, "one two three four and x y z")])
    spans = (
        scan_licenses(docs, [Template(*pair) for pair in template_texts.items()])
        .first()
        .spans
    )
    assert [span.label for span in spans] == ["z", "b"]


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def reference_spans(words: list[str], template: list[str]) -> list[tuple]:
    """Find matching spans by comparing all 3-gram pairs and grouping matches into diagonal bands."""
    template_trigrams = runs(template, 3)
    bands = []
    spans = []
    pairs = product(enumerate(runs(words, 3)), enumerate(template_trigrams))
    for vote in sorted(
        (doc_pos - template_pos, doc_pos, template_pos)
        for (doc_pos, a), (template_pos, b) in pairs
        if a == b
    ):
        if not bands or vote[0] - bands[-1][-1][0] > min(10, len(template) // 5):
            bands.append([])
        bands[-1].append(vote)
    for _, doc_positions, template_positions in (
        zip(*band, strict=True) for band in bands
    ):
        texts = " ".join(words[min(doc_positions) : max(doc_positions) + 3]), " ".join(
            template
        )
        similarity = 1 - edit_distance(*texts) / max(map(len, texts))
        if (
            len(set(template_positions)) / len(template_trigrams) >= 0.4
            and similarity >= 0.8
        ):
            spans.append(
                (
                    min(doc_positions),
                    max(doc_positions) + 3,
                    "x",
                    False,
                    pytest.approx(similarity),
                )
            )
    return spans


def test_edited_notices_match_diagonal_voting_reference(spark):
    generator = TextGenerator(20)
    template, texts = generator.words(30), []
    for _ in range(120):
        words = template + generator.words(10) + template
        for _ in range(generator.randrange(10)):
            pos = generator.randrange(len(words))
            words[pos : pos + generator.randrange(3)] = generator.words(
                generator.choice([0, 1, 1, 2, 7])
            )
        texts.append(words)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    actual = (
        scan_licenses(docs, [Template("x", " ".join(template))])
        .orderBy("doc_id")
        .collect()
    )
    expected = [reference_spans(words, template) for words in texts]
    assert [[*map(tuple, row.spans)] for row in actual] == expected
    assert set(map(len, expected)) == {0, 1, 2}
