"""Test periodic run detection against a brute-force search over all periods and positions."""

from __future__ import annotations

from hashlib import sha256
from itertools import combinations, product
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import get_executed_plan, collect_sorted_rows
from tests.llm.texts import (
    TextGenerator,
    assert_same_multiset,
    documents,
    edge_case_rows,
    spaced_words,
)
from tilltrace.llm.periodic import PeriodicityConfig, collapse_periodic_runs
from tilltrace.llm.queries import periodic_run_digests
from tilltrace.llm.suffix_trees import SENTINEL, LCEIndex


def reference_runs(
    words: list[str], min_length: int = 12, min_repeats: float = 2
) -> list[tuple[int, int, int]]:
    """Return (start, length, period) per run. The first period found for a span is its smallest."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        starts, stops = np.flatnonzero(matches[1:] != matches[:-1]).reshape(-1, 2).T
        lengths = stops - starts + period
        for i in np.flatnonzero(lengths >= max(min_length, min_repeats * period)):
            period_by_span.setdefault((int(starts[i]), int(lengths[i])), period)
    runs = [
        (start, length, period) for (start, length), period in period_by_span.items()
    ]
    return sorted(runs, key=lambda run: run[::2])


def remove_repeated_words(words: list[str], runs: list[tuple]) -> list[str]:
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped]


def reference_digests(words: list[str]) -> tuple:
    runs = reference_runs(words)
    longest = max(runs, key=lambda run: run[1], default=None)
    stats = (*longest, 1000 * longest[1] // longest[2]) if runs else (None,) * 4
    texts = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
        remove_repeated_words(words, runs)
    )
    return len(runs), *stats, *(sha256(text.encode()).hexdigest() for text in texts)


def make_corpus() -> list[tuple]:
    """Build texts with nested, overlapping, equal-length, leading and trailing runs."""
    generator = TextGenerator(13)
    fibonacci = ["a", "a b"]
    for _ in range(11):
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    texts = [*fibonacci, "x " * 11, "x " * 12, "x X " * 6, "a " * 12 + "b c " * 6]
    texts += [
        " ".join(generator.choices("abc"[: 2 + n % 2], k=7 * n)) for n in range(40)
    ]
    for _ in range(60):
        words = []
        for _ in range(3):
            words += generator.words(generator.randrange(3))
            words += (words[-generator.randint(1, 30) :] * 9)[: generator.randrange(70)]
        texts.append(
            "".join(
                generator.choice([" ", "\n", "\t \v", "\f\r"]) + word for word in words
            )
        )
    return [*enumerate(texts), *edge_case_rows()]


@given(st.lists(st.lists(st.integers(1, 3), max_size=25), min_size=1, max_size=3))
@settings(deadline=None)
def test_lce_index_matches_direct_suffix_comparison(sequences):
    symbols = [symbol for sequence in sequences for symbol in (*sequence, SENTINEL)]
    lce_index, start = LCEIndex(np.array(symbols)), 0
    for sequence in sequences:
        stop = start + len(sequence)
        for i, j in combinations(range(start, stop + 1), 2):
            prefix_length = len(commonprefix([symbols[i:stop], symbols[j:stop]]))
            assert (
                lce_index.length(j, i)
                == lce_index.lengths([i], [j])[0]
                == prefix_length
            )
        start = stop + 1


@pytest.mark.parametrize(("least", "repeats"), [(12, 2), (1, 2), (5, 2.5)])
def test_runs_and_retained_words_match_brute_force_reference(spark, least, repeats):
    rows = make_corpus() + [
        (1000, " ".join(letters)) for letters in product("ab", repeat=9)
    ]
    collapsed_df = collapse_periodic_runs(
        documents(spark, rows), PeriodicityConfig(least, repeats)
    )
    assert "Exchange" not in get_executed_plan(collapsed_df)

    def compute_expected(words: list[str]) -> tuple:
        retained = remove_repeated_words(
            words, runs := reference_runs(words, least, repeats)
        )
        return len(words), runs, len(words) - len(retained), retained

    assert_same_multiset(
        (
            (*r[:2], [*map(tuple, r.runs)], r[3], spaced_words(r.text))
            for r in collapsed_df.collect()
        ),
        ((doc_id, *compute_expected(spaced_words(text))) for doc_id, text in rows),
    )


def test_digests_report_first_longest_run(spark):
    digests_df = periodic_run_digests(documents(spark, make_corpus()))
    expected = (
        (doc_id, *reference_digests(spaced_words(text)))
        for doc_id, text in make_corpus()
    )
    assert_same_multiset(digests_df.collect(), expected)


def test_preserves_whitespace_in_retained_text(spark):
    texts = ["  Title\n\n" + "ha  ho\n" * 9 + "\tThe end. \n", " no\n\nrun ", None]
    collapsed_df = collapse_periodic_runs(documents(spark, enumerate(texts)))
    actual = [text for _, text in collect_sorted_rows(collapsed_df, "doc_id", "text")]
    assert actual == ["  Title\n\nha  ho\n\tThe end. \n", texts[1], ""]


def test_long_runs_take_linear_time(spark):
    passage = TextGenerator(14).text(40_000)
    texts = ["la " * 200_000, f"b {'a ' * 200_000}c", f"{passage} {passage} {passage}"]
    actual = (
        collapse_periodic_runs(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    expected = [[(0, 200_000, 1)], [(1, 200_000, 1)], [(0, 120_000, 40_000)]]
    assert [[*map(tuple, row.runs)] for row in actual] == expected


def test_handles_empty_input_and_rejects_min_repeats_below_two(spark):
    assert periodic_run_digests(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="twice"):
        PeriodicityConfig(min_repeats=1.5)
