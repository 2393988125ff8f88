"""Tests for connected components and paths in the shared-ID graph, and fuzzy phone matching."""

from __future__ import annotations

import random
from itertools import product

import pytest

from tests.building import make_df, collect_sorted_rows
from tests.comparing import assert_matches_sql
from tilltrace import Inputs
from tilltrace.operators import graphs, links
from tilltrace.operators.near_phones import join_near_phones, near_phone_matches
from tilltrace.queries.catalog import sql_definitions

TOUCH_COLUMNS = (
    "phone string, site string, cid string, source string, priority int, date timestamp"
)


def make_touches_df(spark, rows):
    return make_df(spark, TOUCH_COLUMNS, [(*row, "request", 1, None) for row in rows])


@pytest.fixture(scope="module")
def chain() -> list[str]:
    """Return synthetic phones in random order, for a chain where each shares an ID with the next."""
    return [f"{number:010d}" for number in random.Random(5).sample(range(10**9), 600)]


def make_chain_rows(phones: list[str]) -> list[tuple]:
    return [
        (phone, "other", f"id{n + offset}")
        for n, phone in enumerate(phones)
        for offset in (0, 1)
    ]


def spy_on_calls(monkeypatch, name: str) -> list:
    calls, original = [], getattr(graphs, name)
    monkeypatch.setattr(
        graphs, name, lambda *args: calls.append(args) or original(*args)
    )
    return calls


def test_long_chain_converges_to_one_cluster_in_few_iterations(
    spark, chain, monkeypatch
):
    iterations = spy_on_calls(monkeypatch, "materialize_counted")
    over_limit_rows = [(f"99999999{n:02d}", "a", "shared by 21") for n in range(21)]
    at_limit_rows = [(f"88888888{n:02d}", "a", "shared by 20") for n in range(20)]
    short_phone_rows = [("123456", "a", "shared by 20")]
    touches = make_touches_df(
        spark,
        make_chain_rows(chain) + over_limit_rows + at_limit_rows + short_phone_rows,
    )
    assert collect_sorted_rows(links.identity_clusters(touches)) == (
        [(phone, min(chain), 600) for phone in sorted(chain)]
        + [(phone, "8888888800", 20) for phone, _, _ in at_limit_rows]
        + [(phone, phone, 1) for phone, _, _ in over_limit_rows]
    )
    assert len(iterations) <= 10


def test_link_attribution_has_no_hop_limit_and_breaks_ties_by_min_phone(
    spark, chain, monkeypatch
):
    iterations = spy_on_calls(monkeypatch, "_improvements")
    origin_rows = [
        (chain[0], "a", "id0"),
        (chain[598], "a", "id598"),
        (chain[0], "b", "id0"),
    ]
    order_rows = [
        (chain[299], "a"),
        (chain[300], "a"),
        (chain[599], "b"),
        (chain[1], "c"),
    ]
    orders = make_df(spark, "phone string, site string", order_rows)
    result = links.attribute_through_links(
        orders, make_touches_df(spark, make_chain_rows(chain) + origin_rows)
    )
    assert set(collect_sorted_rows(result, "phone", "via_phone", "hops")) == {
        (chain[299], min(chain[0], chain[598]), 299),
        (chain[300], chain[598], 298),
        (chain[599], chain[0], 599),
        (chain[1], None, None),
    }
    assert len(iterations) <= 13


@pytest.mark.parametrize(
    ("prefilter_from_rows", "lean_from_pass"), [(0, 2), (10**6, 8)]
)
def test_ladder_graph_search_processes_only_the_frontier(
    spark, monkeypatch, prefilter_from_rows, lean_from_pass
):
    def add_reverse_edges(edges: list[tuple]) -> list[tuple]:
        return [*edges, *(edge[::-1] for edge in edges)]

    rung_edges = [(2 * n, 2 * n + 1) for n in range(12)]
    rail_edges = [(n, n + 2) for n in range(22)]
    unrelated_star, one_hop_star = (
        [(hub, hub + n) for n in range(1, 500)] for hub in (1000, 2000)
    )
    edges_df = make_df(
        spark,
        "node int, next int",
        add_reverse_edges(rung_edges + rail_edges + unrelated_star + one_hop_star),
    )
    origins = make_df(
        spark, "node int, search string", [(0, "a"), (1000, "a"), (2000, "a")]
    )
    targets = make_df(
        spark, "node int, search string", [(23, "a"), (1001, "b"), (2001, "a")]
    )

    monkeypatch.setattr(graphs, "PREFILTER_FROM_ROWS", prefilter_from_rows)
    iterations = spy_on_calls(monkeypatch, "_improvements")
    result = graphs.find_nearest_origins(edges_df, origins, targets)
    assert collect_sorted_rows(result) == [(23, "a", 12, 0), (2001, "a", 1, 2000)]
    candidates, visited = (
        [collect_sorted_rows(args[i], "node") for args in iterations] for i in (0, 1)
    )
    assert not any((1000,) in nodes for nodes in visited)
    assert all(len(nodes) < 20 for nodes in candidates[2:])
    assert (
        all(len(nodes) < 40 for nodes in visited[lean_from_pass:]) and len(visited) > 8
    )


def test_link_attribution_matches_reference_sql_on_edge_cases(spark, awkward):
    inputs = Inputs.from_folder(spark, awkward)
    result = links.attribute_through_links(inputs.orders, inputs.touches)
    assert_matches_sql(result, sql_definitions()["attribute_through_links"], awkward)
    assert max(hops or 0 for (hops,) in collect_sorted_rows(result, "hops")) > 1


def test_finds_path_between_leaves_of_large_cluster(spark):
    hub, *leaves = (f"{number:010d}" for number in range(30))
    star_rows = [
        (phone, "other", f"id{leaf}") for leaf in leaves for phone in (hub, leaf)
    ]
    touches = make_touches_df(spark, [*star_rows, (leaves[5], "a", f"id{leaves[5]}")])
    orders = make_df(spark, "phone string, site string", [(leaves[9], "a")])
    result = links.attribute_through_links(orders, touches)
    assert collect_sorted_rows(result, "phone", "via_phone", "hops") == [
        (leaves[9], leaves[5], 2)
    ]


def test_near_phone_join_returns_each_match_once_over_full_key_space(spark):
    phones = ["".join(digits) for digits in product("0123456789", repeat=3)]
    input_phones = ["000", "001", "121", "987"]
    pairs = join_near_phones(
        make_df(
            spark, "site string, phone string", [("a", phone) for phone in input_phones]
        ),
        make_df(spark, "site string, near_phone string", product("ab", phones)),
        length=3,
    )
    expected = []
    for phone, candidate in product(input_phones, phones):
        diff_positions = [i for i in range(3) if phone[i] != candidate[i]]
        if len(diff_positions) == 1:
            expected.append((phone, candidate, "digit"))
        elif diff_positions in ([0, 1], [1, 2]) and sorted(phone) == sorted(candidate):
            expected.append((phone, candidate, "swap"))
    assert collect_sorted_rows(pairs, "phone", "near_phone", "slip") == expected


@pytest.mark.parametrize(
    "phone", ["0", "10", "0010", "0000000000", "0123456789", "9008007000"]
)
def test_single_edits_match_once_at_every_position_and_double_edits_do_not(
    spark, phone
):
    def generate_edits(number: str) -> dict[str, str]:
        positions = range(len(number))
        substitutions = {
            number[:i] + digit + number[i + 1 :]: "digit"
            for i in positions
            for digit in "0189"
        }
        swaps = {
            number[:i] + number[i : i + 2][::-1] + number[i + 2 :]: "swap"
            for i in positions
        }
        return {
            variant: edit_type
            for variant, edit_type in (substitutions | swaps).items()
            if variant != number
        }

    single_edits = generate_edits(phone)
    candidates = {
        phone,
        None,
        *single_edits,
        *(
            double_edit
            for variant in single_edits
            for double_edit in generate_edits(variant)
        ),
    }
    pairs = join_near_phones(
        make_df(
            spark, "site string, phone string", product(["a", None], [phone, None])
        ),
        make_df(
            spark, "site string, near_phone string", product(["a", None], candidates)
        ),
        length=len(phone),
    )
    expected = sorted(
        ("a", phone, variant, edit_type) for variant, edit_type in single_edits.items()
    )
    assert collect_sorted_rows(pairs, "site", "phone", "near_phone", "slip") == expected


def test_near_phone_matches_count_duplicate_orders_and_skip_short_or_null_keys(spark):
    order_phone = "0123456780"
    swapped = "0123456708"
    mistyped = "0023456780"
    invalid_keys = [("012345678", "a"), ("", "a"), (None, "a"), (order_phone, None)]
    orders = make_df(
        spark, "phone string, site string", 2 * [(order_phone, "a"), *invalid_keys]
    )
    touch_keys = [(swapped, "a"), (mistyped, "a"), ("012345679", "a"), (swapped, None)]
    touches = make_touches_df(
        spark, [(*key, cid) for key in touch_keys for cid in ("id1", "id2", "id2")]
    )
    assert collect_sorted_rows(near_phone_matches(orders, touches)) == [
        ("a", order_phone, mistyped, "digit", "id2", 2, 2),
        ("a", order_phone, swapped, "swap", "id2", 2, 2),
    ]


def test_near_phone_join_shuffles_five_rows_per_ten_digit_phone(spark):
    pairs = join_near_phones(
        make_df(spark, "site string, phone string", [("a", "0123456789")]),
        make_df(spark, "site string, near_phone string", [("a", "0123456798")]),
    )
    assert len(pairs.collect()) == 1
    assert (
        count_shuffled_rows(pairs._jdf.queryExecution().executedPlan().executedPlan())
        == 2 * 5
    )


def count_shuffled_rows(node) -> int:
    """Count the shuffle records written by an executed plan node and its descendants."""
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    descendant_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return descendant_total + (
        records_written.get().value() if records_written.isDefined() else 0
    )
