"""Test that duplicate spans are removed while first occurrences and all other text are preserved."""

from __future__ import annotations

import re
import time

import pytest
from pyspark.sql.functions import col, size

from tests.building import collect_sorted_rows
from tests.llm.texts import (
    TextGenerator,
    assert_same_multiset,
    documents,
    lowercase_ascii,
    edge_case_rows,
    spaced_words,
)
from tilltrace.llm import bloom, repeats
from tilltrace.llm.repeats import DedupConfig, remove_duplicate_spans

TEXT_GENERATOR = TextGenerator(1)
LINE = TEXT_GENERATOR.text(20)
SIGN_OFF = TEXT_GENERATOR.text(19)
PASSAGE = TEXT_GENERATOR.text(120)
MIN_LENGTH_PASSAGES = [TEXT_GENERATOR.text(50) for _ in range(30)]


def pad_with_random_text(text: str, separator: str) -> str:
    return separator.join(
        [
            TEXT_GENERATOR.text(TEXT_GENERATOR.randint(1, 70)),
            text,
            TEXT_GENERATOR.text(30),
        ]
    )


TEXTS = {
    0: pad_with_random_text(LINE, "\n") + f"\n{SIGN_OFF}",
    1: f"héad\n  {LINE.encode().upper().decode().replace(' ', '  ')} \r\ntail\n{SIGN_OFF}",
    **{doc_id: pad_with_random_text(PASSAGE, " ") for doc_id in range(10, 40)},
    **{
        100 + n: pad_with_random_text(passage, " ")
        for n, passage in enumerate(MIN_LENGTH_PASSAGES * 2)
    },
    200: "la " * 300,
}
TEXTS[2] = TEXTS[0]
ROWS = [*TEXTS.items(), *edge_case_rows()]


@pytest.fixture(scope="module")
def result(cluster_like) -> list:
    return remove_duplicate_spans(documents(cluster_like, ROWS)).collect()


@pytest.fixture(scope="module")
def by_id(result) -> dict:
    return {row.doc_id: row for row in result}


def test_removes_duplicate_lines_regardless_of_case_spacing_and_length(by_id):
    assert by_id[0].text == TEXTS[0]
    assert by_id[1].text == "héad\ntail\n"
    line_span, sign_off_span = by_id[1].removed
    assert tuple(line_span) == (5, TEXTS[1].index("tail"), 20, 0, TEXTS[0].index(LINE))
    assert tuple(sign_off_span)[2:] == (19, 0, TEXTS[0].index(SIGN_OFF))
    assert (by_id[2].text, by_id[2].n_removed_words) == (
        "",
        len(spaced_words(TEXTS[0])),
    )


def test_removes_inline_duplicate_passage_at_exact_boundaries(by_id):
    cases = [(PASSAGE, 10, duplicate_id) for duplicate_id in range(11, 40)]
    cases += [
        (passage, 100 + n, 130 + n) for n, passage in enumerate(MIN_LENGTH_PASSAGES)
    ]
    for passage, first_id, duplicate_id in cases:
        assert by_id[first_id].text == TEXTS[first_id]
        (span,) = by_id[duplicate_id].removed
        original = TEXTS[duplicate_id]
        assert by_id[duplicate_id].text == original[: span.start] + original[span.end :]
        assert (original[span.start : span.end], span.n_words) == (
            passage,
            len(passage.split()),
        )
        assert span.first_doc_id == first_id
        assert TEXTS[first_id][span.first_start :].startswith(
            original[span.start : span.end]
        )


@pytest.mark.parametrize(
    "units", [DedupConfig(), DedupConfig(anchor_gap=1)], ids=["winnowed", "every run"]
)
def test_removes_longest_span_shared_with_any_earlier_document(spark, units):
    generator = TextGenerator(3)
    rows = []
    expected = []
    for _ in range(10):
        words = generator.words(80)
        # Each copy extends the previous one by one word at each end.
        for margin in range(10, -1, -1):
            shared = " ".join(words[margin + 1 : 79 - margin])
            text = " ".join(
                [
                    generator.text(margin),
                    *words[margin : 80 - margin],
                    generator.text(9),
                ]
            )
            expected.append(
                (len(rows), text if margin == 10 else text.replace(shared, ""))
            )
            rows.append((len(rows), text))
    assert (
        collect_sorted_rows(
            remove_duplicate_spans(documents(spark, rows), units), "doc_id", "text"
        )
        == expected
    )


def test_self_repeating_text_retains_its_prefix(by_id):
    assert len(by_id[200].text.split()) == 50


def test_preserves_edge_case_rows_and_extra_columns(result):
    edge_cases = [row for row in result if row.doc_id not in TEXTS]
    assert_same_multiset(
        ((row.doc_id, row.text) for row in edge_cases), edge_case_rows()
    )
    assert all(row.removed == [] and row.n_removed_words == 0 for row in edge_cases)
    assert {(row["row"], row["rank"], row["a.b"]) for row in result} == {
        ("theirs",) * 3
    }


def test_default_line_deduplication_matches_reference(spark):
    generator = TextGenerator(2)
    pool = [generator.text(generator.randint(1, 4)) for _ in range(40)] + [
        "",
        "Ab",
        "aB ",
    ]
    rows = [
        (
            doc_id,
            "".join(f"{line}\n" for line in generator.choices(pool, k=6)),
            generator.randrange(3),
        )
        for doc_id in range(30)
    ]
    seen, expected = set(), []
    for doc_id, text, _ in sorted(rows, key=lambda row: (row[2], row[0])):
        retained, blanks, prev_duplicate = "", "", False
        for line in text.splitlines(keepends=True):
            if not (line_key := tuple(spaced_words(lowercase_ascii(line)))):
                blanks += line
                continue
            is_duplicate = line_key in seen
            retained += ("" if prev_duplicate and is_duplicate else blanks) + (
                "" if is_duplicate else line
            )
            blanks, prev_duplicate = "", is_duplicate
            seen.add(line_key)
        expected.append((doc_id, retained + blanks))
    deduped_df = remove_duplicate_spans(
        documents(spark, rows, ", tier int"), rank=col("tier")
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == sorted(expected)


def test_paragraph_deduplication_ignores_line_wrapping(spark):
    docs = documents(spark, [(1, "a b\nc\n\nd"), (2, "x\n\na\nb c\n\nc")])
    deduped_df = remove_duplicate_spans(docs, DedupConfig(line_breaks=2))
    assert collect_sorted_rows(deduped_df, "text") == [("a b\nc\n\nd",), ("x\n\n\nc",)]


def test_removes_duplicate_with_extra_whitespace_within_document(spark):
    texts = {
        "Accept all cookies\n    Accept all cookies\nbody one\n": "Accept all cookies\nbody one\n",
        "Read more here\nRead more here \r\nend": "Read more here\nend",
        "\ufeff😀\nhm\n\t\thm\n\ufeff語": "\ufeff😀\nhm\n\ufeff語",
    }
    deduped_df = remove_duplicate_spans(documents(spark, enumerate(texts)))
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == list(
        enumerate(texts.values())
    )


def make_overlapping_corpus() -> list[tuple]:
    """Build texts from slices of a few sources, with edits, periodic runs and random line breaks."""
    generator = TextGenerator(5)
    sources = [generator.words(220) for _ in range(3)] + [
        generator.words(n) * 60 for n in (1, 3, 20)
    ]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(generator.randint(1, 4)):
            start = generator.randrange(100)
            words += generator.choice(sources)[
                start : start + generator.randint(40, 130)
            ]
            words += generator.words(generator.randrange(3))
        separators = generator.choices([" ", "  ", "\n"], [50, 2, 1], k=len(words))
        rows.append(
            (
                doc_id,
                "".join(
                    word + sep for word, sep in zip(words, separators, strict=True)
                ),
            )
        )
    return [*rows, (60, rows[7][1]), (61, "la " * 130)]


def reference_deduplicated_words(
    rows: list[tuple], window_size: int
) -> list[list[str]]:
    first_occurrences, retained = {}, []
    for doc_id, text in rows:
        words, removed, offset = spaced_words(lowercase_ascii(text)), set(), 0
        spans = [
            ("window", pos, pos + window_size)
            for pos in range(len(words) - window_size + 1)
        ]
        for line in filter(None, map(spaced_words, text.split("\n"))):
            spans.append(("line", offset, offset := offset + len(line)))
        for kind, start, stop in spans:
            first_id, pos = first_occurrences.setdefault(
                (kind, *words[start:stop]), (doc_id, start)
            )
            if first_id != doc_id or start - pos >= stop - start:
                removed.update(range(start, stop))
        retained.append(
            [word for pos, word in enumerate(spaced_words(text)) if pos not in removed]
        )
    return retained


@pytest.mark.parametrize(
    "units", [DedupConfig(), DedupConfig(passage_words=7, anchor_gap=3)]
)
def test_passage_deduplication_matches_sliding_window_reference(spark, units):
    rows = make_overlapping_corpus()
    actual = collect_sorted_rows(
        remove_duplicate_spans(documents(spark, rows), units), "doc_id", "text"
    )
    expected = reference_deduplicated_words(rows, units.passage_words)
    assert [spaced_words(text) for _, text in actual] == expected


def test_saturated_bloom_filter_preserves_results_and_emits_under_one_row_per_ten_words(
    spark, monkeypatch
):
    row_counts, original = [], repeats._units

    def spy(*args):
        row_counts.append(original(*args).count())
        return original(*args)

    monkeypatch.setattr(bloom, "MAX_SIEVE_BLOCKS", 1)
    monkeypatch.setattr(repeats, "_units", spy)
    rows = make_overlapping_corpus() + [
        (100 + n, TextGenerator(n).text(1000)) for n in range(50, 100)
    ]
    actual = collect_sorted_rows(
        remove_duplicate_spans(documents(spark, rows)), "doc_id", "text"
    )
    assert [spaced_words(text) for _, text in actual] == reference_deduplicated_words(
        rows, 50
    )
    assert 0.06 < row_counts[0] / sum(len(spaced_words(text)) for _, text in rows) < 0.1


def test_large_document_with_many_duplicate_lines_finishes_within_a_minute(spark):
    template = "línea número {} de un texto\nla misma línea de siempre\n"
    text = "".join(map(template.format, range(100_001)))
    start_time = time.monotonic()
    actual = (
        remove_duplicate_spans(documents(spark, [(1, text)]))
        .select("text", size("removed"))
        .first()
    )
    assert time.monotonic() - start_time < 60
    prefix_end = text.index("línea número 1 ")
    assert tuple(actual) == (
        text[:prefix_end] + re.sub("la misma.*\n", "", text[prefix_end:]),
        100_000,
    )
