"""The longest matching rule wins, and templates propagate labels to unlabelled URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.building import get_executed_plan, make_df, collect_sorted_rows
from tests.llm.texts import TextGenerator, with_conflicting_columns
from tilltrace.llm.queries import URL_RULES
from tilltrace.llm.urls import filter_urls

URL_RULE_CASES = {
    "http://WWW.Example.com/en/A?b#c": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/1": (
        "awww.example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com?x=/en/": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://net/es/\n://b/c": ("net", "/es/\n://b/c", "net/es/", "block"),
    "http://É.net/fr": ("É.net", "/fr", None, "allow"),
    "http://a.org" + "/b" * 3000: ("a.org", "/b" * 3000, None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}

TEXT_GENERATOR = TextGenerator(11)
SECTIONS = {
    "shop.example/news/{number}.html": False,
    "shop.example/blog/{number}.html": False,
    "shop.example/user/{name}/posts": False,
    "shop.example/user/{name}/cart": True,
    "shop.example/tag/{name}": True,
    "fair.example/tag/{name}": False,
    "fair.example/news/{name}": False,
    "spam.example/{name}/{number}": True,
    "spam.com/{name}": True,
}


def make_section_rows() -> list[tuple]:
    """Generate 60 pages per section. Half are labelled, one of them incorrectly."""
    return [
        (
            "https://"
            + section.format(
                number=TEXT_GENERATOR.randrange(10**6), name=TEXT_GENERATOR.text(1)
            ),
            section,
            None if page % 2 else is_bad != (page == 0),
        )
        for section, is_bad in SECTIONS.items()
        for page in range(60)
    ]


@pytest.fixture(scope="module")
def result(cluster_like) -> list:
    rows = make_section_rows() + [(url, "ruled", None) for url in [*URL_RULE_CASES] * 2]
    rows += [
        ("https://lone.example/a", "lone", True),
        ("https://spam.example/", "new", None),
    ]
    pages_df = with_conflicting_columns(
        make_df(cluster_like, "url string, section string, label boolean", rows)
    )
    rule_rows = [*URL_RULES, URL_RULES[0], (None, "/", "block"), ("org", None, "block")]
    rules_df = make_df(
        cluster_like, "host string, path string, verdict string", rule_rows
    )
    result_df = filter_urls(pages_df, rules_df, col("label"))
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and {row["shape"] for row in result_rows} == {
        "theirs"
    }
    return result_rows


def values(result: list, section: str, column: str) -> set:
    return {row[column] for row in result if row.section == section}


def test_longest_matching_rule_wins(result):
    case_rows = [row for row in result if row.section == "ruled"]
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in case_rows
    } == URL_RULE_CASES


def test_blocks_bad_sections_per_host_unless_allowed_by_rule(result):
    for section, is_bad in SECTIONS.items():
        is_blocked = is_bad and not section.startswith("spam.com")
        assert values(result, section, "verdict") == {
            "block" if is_blocked else "allow"
        }, section


def test_variable_segments_and_similar_branches_become_wildcards(result):
    (cart_template,) = values(result, "shop.example/user/{name}/cart", "template")
    assert cart_template.endswith("/*/cart")
    assert values(result, "shop.example/tag/{name}", "template") == {"/tag/*"}
    for section in ("fair.example/tag/{name}", "fair.example/news/{name}"):
        assert values(result, section, "template") == {"/*/*"}


def test_allows_single_bad_page_but_blocks_new_paths_on_bad_host(result):
    assert values(result, "lone", "verdict") == {"allow"}
    assert values(result, "new", "verdict") == {"block"}


def run_url_filter(spark, pages: list[tuple], rules: list[tuple] = ()):
    rules = make_df(spark, "host string, path string, verdict string", rules)
    return filter_urls(
        make_df(spark, "url string, label boolean", pages), rules, col("label")
    )


def test_splits_children_of_merged_parent_and_merges_equivalent_siblings(spark):
    sections_by_host = {
        "a.example": ("news", "spam"),
        "b.example": ("news", "casino", "pills"),
    }
    pages = [
        (f"http://{host}/{name}/{section}/{n}", section != "news" if n < 3 else None)
        for host, sections in sections_by_host.items()
        for name in TextGenerator(17).words(40)
        for section in sections
        for n in range(10)
    ]
    assert Counter(
        collect_sorted_rows(run_url_filter(spark, pages), "host", "template", "verdict")
    ) == {
        ("a.example", "/*/news/*", "allow"): 400,
        ("a.example", "/*/spam/*", "block"): 400,
        ("b.example", "/*/news/*", "allow"): 400,
        ("b.example", "/*/{casino|pills}/*", "block"): 800,
    }


def test_label_noise_across_many_small_branches_blocks_nothing(spark):
    generator = TextGenerator(18)
    pages = [
        (f"http://a.example/{name}", generator.random() < 0.2)
        for name in generator.words(1500) * 5
    ]
    assert set(
        collect_sorted_rows(run_url_filter(spark, pages), "template", "verdict")
    ) == {("/*", "allow")}


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [("b.c", "/xy", "block"), ("a.b.c", "/", "allow")]
    rules += [("d", "/", "allow"), ("d", "/", "block")]
    result_df = run_url_filter(
        spark, [("x://a.b.c/xyz", None), ("x://d/", None)], rules
    )
    assert collect_sorted_rows(result_df, "rule", "verdict") == [
        ("a.b.c/", "allow"),
        ("d/", "block"),
    ]


def count_labels(pages: list[dict]) -> tuple[int, int]:
    labels = [page["label"] for page in pages if page["label"] is not None]
    return sum(labels), len(labels)


def build_reference_tree(pages: list[dict], depth: int) -> None:
    """Recursively build the URL tree in plain Python, setting each page's template segments in place."""

    def log_likelihood(bad: int, labelled: int) -> float:
        return sum(n * math.log(n / labelled) for n in (bad, labelled - bad) if n)

    pages = [page for page in pages if len(page["path"]) > depth]
    url_counts = Counter(page["path"][depth] for page in pages)
    branches = {}
    splits = defaultdict(dict)
    for page in pages:
        segment = page["path"][depth]
        branches.setdefault(segment if url_counts[segment] >= 5 else "*", []).append(
            page
        )
    (total_bad, total), num_tests = count_labels(pages), sum(
        count_labels(group)[1] > 0 for group in branches.values()
    )
    for segment, group in sorted(branches.items()):
        bad, labelled = count_labels(group)
        gain = log_likelihood(bad, labelled) + log_likelihood(
            total_bad - bad, total - labelled
        )
        gain -= log_likelihood(total_bad, total)
        is_significant = num_tests > 1 and 2 * gain >= 2.5**2 + 2 * math.log(
            num_tests - 1
        )
        splits[bad * total > total_bad * labelled if is_significant else None][
            segment
        ] = group
    if len(splits) == 1:
        return build_reference_tree(pages, depth + 1)
    for merged in splits.values():
        names = [*merged] if len(merged) < 3 else [min(merged), "...", max(merged)]
        name = (
            "*"
            if "*" in merged
            else names[0] if len(names) == 1 else f"{{{'|'.join(names)}}}"
        )
        members = [page for group in merged.values() for page in group]
        for page in members:
            page["names"][depth] = name
        build_reference_tree(members, depth)


def test_random_trees_match_reference_implementation(spark):
    generator = TextGenerator(19)
    pages_by_host = defaultdict(list)
    expected = []
    for host in range(6):
        log_odds = defaultdict(lambda: generator.choice([0, 0, 0, -3, 1.5, 4]))
        for _ in range(900):
            path = generator.choices(
                [*"uvwxyz", generator.text(1)], k=generator.randrange(4)
            )
            odds = math.exp(sum(log_odds[step] for step in enumerate(path)) - 1)
            label = generator.choice(
                [None, *[generator.random() < odds / (1 + odds)] * 3]
            )
            pages_by_host[f"h{host}"].append(
                {"path": path, "label": label, "names": ["*"] * len(path)}
            )
    total_bad, total = count_labels(
        [page for pages in pages_by_host.values() for page in pages]
    )
    for host, pages in pages_by_host.items():
        build_reference_tree(pages, 0)
        host_bad, host_total = count_labels(pages)
        for names in {tuple(page["names"]) for page in pages}:
            bad, labelled = count_labels(
                group := [page for page in pages if page["names"] == [*names]]
            )
            prior = (host_bad - bad + 5 * total_bad / total) / (
                host_total - labelled + 5
            )
            purity = pytest.approx((bad + 5 * prior) / (labelled + 5))
            for page in group:
                url = f"x://{host}/{'/'.join(page['path'])}?{len(expected):05}"
                expected.append((url, page["label"], "/" + "/".join(names), purity))
    result_df = run_url_filter(spark, [row[:2] for row in expected])
    assert collect_sorted_rows(
        result_df, "url", "label", "template", "purity"
    ) == sorted(expected)
    assert len({template for _, _, template, _ in expected}) > 40
