"""Test near-duplicate connected components against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.building import collect_sorted_rows
from tests.llm.texts import (
    CONFLICTING_COLUMNS,
    TextGenerator,
    assert_same_multiset,
    documents,
    lowercase_ascii,
    edge_case_rows,
    runs,
    spaced_words,
)
from tilltrace.llm import covering, near_duplicates
from tilltrace.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def reference_components(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Return the document ID, distinct shingle count and component ID for each row."""
    distinct = list(dict.fromkeys(rows))
    tokenized = [spaced_words(lowercase_ascii(text)) for _, text in distinct]
    shingles = [
        set(runs(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized
    ]
    groups = [{i} for i in range(len(shingles))]
    for a, b in combinations(range(len(shingles)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    component_ids = [min(distinct[member][0] for member in group) for group in groups]
    return [
        (row[0], len(shingles[distinct.index(row)]), component_ids[distinct.index(row)])
        for row in rows
    ]


def make_corpus() -> list[tuple]:
    """Build duplicates, edit chains, clusters and boilerplate, with many pairs near the threshold."""
    generator = TextGenerator(3)
    texts = ["One Two", "one\ttwo ", "one two three", "la " * 9, "LA " * 90]
    words = generator.words(104)
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    for length in (12, 40, 150, 900):
        original = generator.text(length)
        texts += [generator.edited(original, length * n // 150) for n in range(6)]
    texts.append(generator.text(100))
    for _ in range(25):
        texts.append(generator.edited(texts[-1], 2))
    for length, edit_counts in ((100, (1, 2, 3)), (70, (1,))):
        original = generator.text(length)
        cluster = [
            generator.edited(original, generator.choice(edit_counts)) for _ in range(50)
        ]
        texts += cluster + [generator.edited(text, 1) for text in cluster[:15]]
    boilerplate = generator.text(120)
    texts += [
        f"{boilerplate} {generator.text(generator.randint(8, 60))}" for _ in range(50)
    ]
    return [*enumerate(generator.sample(texts, len(texts))), *edge_case_rows()]


@pytest.mark.parametrize("short_list", [16, 1])
def test_components_match_all_pairs_reference(cluster_like, short_list):
    rows = make_corpus()
    components_df = group_near_duplicates(
        documents(cluster_like, rows), SimilarityConfig(short_list=short_list)
    )
    expected = reference_components(rows, 5)
    assert_same_multiset(
        collect_sorted_rows(components_df, "doc_id", "n_shingles", "component_id"),
        expected,
    )
    assert components_df.filter("kept != (doc_id <=> component_id)").isEmpty()
    sizes = Counter(component for _, _, component in expected)
    assert max(collect_sorted_rows(components_df, "component_size")) == (
        max(sizes.values()),
    )


def spy_on_pair_counts(monkeypatch, step: str) -> list[int]:
    counts = []
    original = getattr(near_duplicates, step)

    def spy(pairs_df, *args):
        counts.append(pairs_df.count())
        return original(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, step, spy)
    return counts


def make_templated_pages(count: int) -> list[tuple]:
    """Build pages of 12 slots, each holding one of four fixed blocks. Some differ in only one slot."""
    generator = TextGenerator(6)
    slots = [[generator.text(20) for _ in range(4)] for _ in range(12)]
    pages = [[generator.choice(blocks) for blocks in slots] for _ in range(count - 40)]
    for page in pages[:40]:
        slot = generator.randrange(12)
        pages.append([*page[:slot], generator.choice(slots[slot]), *page[slot + 1 :]])
    return list(enumerate(map(" ".join, pages)))


def test_candidate_pairs_scale_roughly_linearly_for_templated_pages(spark, monkeypatch):
    candidates, verified = (
        spy_on_pair_counts(monkeypatch, step) for step in ("_estimated", "_verified")
    )
    rows = make_templated_pages(500)
    base_df = group_near_duplicates(documents(spark, rows))
    assert_same_multiset(
        collect_sorted_rows(base_df, "doc_id", "n_shingles", "component_id"),
        reference_components(rows, 5),
    )
    base_candidates = sum(candidates)
    base_verified = sum(verified)
    assert base_candidates < 16 * len(rows) and base_verified < len(rows)

    scaled_df = group_near_duplicates(documents(spark, make_templated_pages(2000)))
    assert scaled_df.filter("doc_id >= 1960 AND NOT kept").count() == 40
    assert (
        sum(candidates) - base_candidates < 4 * base_candidates
        and sum(verified) - base_verified < 6 * base_verified
    )


@pytest.mark.parametrize("depth", [1, *covering.DEPTHS])
@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_sets_at_jaccard_threshold_always_share_a_covering_key(threshold, depth):
    rng = np.random.default_rng(depth)
    for overlap in [*range(1, 80), 400, 1601]:
        differences = int(overlap * (1 - threshold) / threshold)
        values = rng.integers(-(2**63), 2**63, overlap + differences)
        for n_left_only in {0, differences // 2}:
            sets = values[: n_left_only + overlap], values[n_left_only:]
            left_keys, right_keys = (
                covering.covering_keys(hashes, threshold, depth) for hashes in sets
            )
            assert np.isin(left_keys, right_keys).any()


def test_deduplicates_large_cluster_with_about_one_pair_per_member(spark, monkeypatch):
    verified = spy_on_pair_counts(monkeypatch, "_verified")
    generator = TextGenerator(4)
    original = generator.text(150)
    rows = [(n, generator.edited(original, n % 2)) for n in range(1000)]
    deduped_df = drop_near_duplicates(documents(spark, rows + edge_case_rows()))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_multiset(
        collect_sorted_rows(deduped_df, "doc_id", "text"), {rows[0], *edge_case_rows()}
    )
    assert sum(verified) <= 1500


def test_estimation_margin_shrinks_as_sketch_size_grows():
    min_match_ratios = [
        SimilarityConfig(sketch_size=k).least_matches / k for k in (64, 256, 1024)
    ]
    assert 0.4 < min_match_ratios[0] < min_match_ratios[1] < min_match_ratios[2] < 0.8
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=4)
