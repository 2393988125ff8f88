"""Test hierarchical token budget allocation and per-leaf sampling from seeded epochs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from tests.building import collect_sorted_rows
from tests.llm.texts import (
    assert_same_multiset,
    documents,
    edge_case_rows,
    spaced_words,
)
from tilltrace.llm import corpus
from tilltrace.llm.mixing import UNKNOWN, MixConfig, leaf_budgets, mix_sources

HIERARCHY_COLUMNS = ", domain string, lang string, source string"


def test_redistributes_shortfall_to_siblings_before_other_branches(spark):
    token_counts = {
        ("web", "en", "a"): 10_000,
        ("web", "en", "b"): 50,
        ("web", "de", "a"): 10_000,
        ("books", "en", "c"): 30,
        ("books", "de", "c"): 10_000,
        ("news", "en", "d"): 45,
        ("news", "de", "d"): 5,
        ("spam", "en", "e"): 10_000,
    }
    rows = [(n, "", *leaf, size) for n, (leaf, size) in enumerate(token_counts.items())]
    weights = {("web",): 2, ("spam",): 0, ("*", "en"): 3, ("books", "en"): 1}
    config = MixConfig(weights, tokens=1300, max_epochs=2)
    budgets_df = leaf_budgets(
        documents(spark, rows, f"{HIERARCHY_COLUMNS}, size int"), config, col("size")
    )
    # News can supply only 100 of its 325 allocated tokens, so web gets 800 and books gets 400.
    assert collect_sorted_rows(budgets_df.drop("documents", "tokens")) == [
        ("books", "de", "c", 340),
        ("books", "en", "c", 60),
        ("news", "de", "d", 10),
        ("news", "en", "d", 90),
        ("spam", "en", "e", 0),
        ("web", "de", "a", 200),
        ("web", "en", "a", 500),
        ("web", "en", "b", 100),
    ]


def reference_budgets(
    token_counts: dict, weights: dict, tokens: float, path: tuple = ()
) -> dict:
    """Allocate tokens recursively by weight, redistributing any excess over a child's capacity."""
    if path in token_counts:
        return {path: tokens}
    capacity, shares = Counter(), {}
    for leaf, size in token_counts.items():
        if leaf[: len(path)] == path:
            capacity[leaf[: len(path) + 1]] += size
    while pending := capacity.keys() - shares.keys():
        rate = (tokens - sum(shares.values())) / sum(
            weights[child] for child in pending
        )
        capped = {
            child: capacity[child]
            for child in pending
            if capacity[child] <= rate * weights[child]
        }
        shares |= capped or {child: rate * weights[child] for child in pending}
    child_budgets = (
        reference_budgets(token_counts, weights, share, child)
        for child, share in shares.items()
    )
    return {
        leaf: budget for budgets in child_budgets for leaf, budget in budgets.items()
    }


@pytest.mark.parametrize("share", [0.1, 0.8])
def test_random_tree_budgets_match_recursive_reference(spark, share):
    rng = random.Random(21)
    leaves = rng.sample(list(product("abcd", "efg", "hijk")), 30)
    token_counts = {leaf: int(10 ** rng.uniform(1, 5)) for leaf in leaves}
    weights = {
        leaf[:depth]: rng.randint(1, 9) for leaf in leaves for depth in (1, 2, 3)
    }
    config = MixConfig(
        weights, tokens=int(share * sum(token_counts.values())), max_epochs=1
    )
    docs = documents(
        spark,
        [(1, "", *leaf, n) for leaf, n in token_counts.items()],
        f"{HIERARCHY_COLUMNS}, n int",
    )
    actual = {
        row[:3]: row[-1]
        for row in collect_sorted_rows(leaf_budgets(docs, config, col("n")))
    }
    # Each of the three levels rounds to whole tokens.
    assert actual == pytest.approx(
        reference_budgets(token_counts, weights, config.tokens), abs=3
    )


def test_selects_shortest_prefix_that_fills_each_leaf_budget(cluster_like, monkeypatch):
    monkeypatch.setattr(corpus, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(10)
    sources = ["hot"] * 8 + ["a", "b", None]
    texts = [(n, "w " * rng.randrange(40)) for n in range(900)]
    rows = [
        (*row, "web", rng.choice(["en", None]), rng.choice(sources)) for row in texts
    ]
    rows += [(*row, None, "en", "odd") for row in edge_case_rows() if row[0] != -4]
    rows += [(*row, None, "en", "long") for row in edge_case_rows() if row[0] == -4]
    docs = documents(cluster_like, rows, HIERARCHY_COLUMNS)
    config = MixConfig({("web",): 30}, tokens=19_001, max_epochs=2.5, seed=7)
    budgets = {
        row[:3]: row[-1] for row in collect_sorted_rows(leaf_budgets(docs, config))
    }
    assert sum(budgets.values()) == 19_001

    epochs_df = docs.withColumn("epoch", explode(lit([0, 1, 2]).cast("array<bigint>")))
    sort_key = xxhash64(lit(7), "epoch", corpus.row_key()).alias("draw")
    candidates_df = epochs_df.select(
        "epoch", sort_key, "doc_id", "text", *config.levels
    )
    used_tokens = defaultdict(int)
    last_sort_keys = {}
    expected = []
    for epoch, sort_key, doc_id, text, *names in collect_sorted_rows(candidates_df):
        leaf = tuple(name or UNKNOWN for name in names)
        size = len(spaced_words(text))
        if size and (
            used_tokens[leaf] < budgets[leaf] or last_sort_keys[leaf] == sort_key
        ):
            used_tokens[leaf] += size
            last_sort_keys[leaf] = sort_key
            expected.append((doc_id, size, epoch, sort_key, "theirs"))
    mixed_df = mix_sources(docs.repartition(3), config)
    assert_same_multiset(
        collect_sorted_rows(mixed_df, "doc_id", "n_tokens", "epoch", "draw", "leaf"),
        expected,
    )
    assert {row[2] for row in expected} == {0, 1, 2}


def test_oversized_budget_is_capped_by_max_epochs(spark):
    docs = documents(spark, [(n, "a b", "s") for n in range(4)], ", source string")
    mixed_df = mix_sources(
        docs, MixConfig(levels=["source"], tokens=10**15, max_epochs=1.5)
    )
    assert collect_sorted_rows(mixed_df, "epoch") == [(0,)] * 4 + [(1,)] * 2


@pytest.mark.parametrize(
    "change",
    [{"weights": {("a",): -1}}, {"weights": {tuple("abcd"): 1}}, {"levels": []}],
)
def test_rejects_invalid_config(change):
    with pytest.raises(ValueError):
        replace(MixConfig(), **change)
