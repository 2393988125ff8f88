"""Constant-time longest common extension (LCE) queries, using a suffix tree.

The LCE of two suffixes is the string depth of the lowest common ancestor (LCA) of their leaves.
The LCA is the shallowest node between the two on an Euler tour, which a range minimum query on a
sparse table finds with two lookups (Bender and Farach-Colton, 2000).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# Terminates every sequence, and must not occur anywhere else.
SENTINEL = 0


class LCEIndex:
    """Index for longest common extension queries within each of several concatenated sequences."""

    def __init__(self, symbols: np.ndarray) -> None:
        tour, tour_positions, max_tour_length = [], [], 1
        for start, stop in pairwise([0, *np.flatnonzero(symbols == SENTINEL) + 1]):
            depths, parents, leaf_parents = _build_suffix_tree(
                symbols[start:stop].tolist()
            )
            # Two leaves have the same LCA as their parents, so the tour needs only internal nodes.
            tour_positions.append(
                np.array(_append_euler_tour(depths, parents, tour))[leaf_parents]
            )
            max_tour_length = max(max_tour_length, 2 * len(parents) - 1)
        self._places = np.concatenate(tour_positions)
        self._minima = np.tile(
            np.array(tour, np.int32), (max_tour_length.bit_length(), 1)
        )
        for level, (prev_row, row) in enumerate(pairwise(self._minima)):
            np.minimum(
                prev_row[: -(1 << level)],
                prev_row[1 << level :],
                out=row[: -(1 << level)],
            )

    def length(self, position_a: int, position_b: int) -> int:
        """Return the LCE length for two distinct positions in the same sequence."""
        left = self._places.item(position_a)
        right = self._places.item(position_b)
        if left > right:
            left, right = right, left
        level = (right - left + 1).bit_length() - 1
        return min(
            self._minima.item(level, left),
            self._minima.item(level, right + 1 - (1 << level)),
        )

    def lengths(self, positions_a: np.ndarray, positions_b: np.ndarray) -> np.ndarray:
        """Return the LCE length for each pair of positions (a vectorised `length`)."""
        endpoints = self._places[positions_a], self._places[positions_b]
        left = np.minimum(*endpoints)
        right = np.maximum(*endpoints)
        levels = np.frexp(right - left + 1)[1] - 1
        return np.minimum(
            self._minima[levels, left], self._minima[levels, right + 1 - (1 << levels)]
        )


def _build_suffix_tree(text: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Build a suffix tree with Ukkonen's algorithm (1995).

    Returns each internal node's string depth and parent, and each leaf's parent. Internal nodes
    are numbered from 0, the root. The leaf of the suffix at `i` is `~i`. An edge label is read
    using the child's label start, a position in `text` at which the child's path label occurs.
    """
    edges = [{}]
    depths = [0]
    label_starts = [0]
    suffix_links = [0]
    parents = [0]
    leaf_parents = []
    # The longest suffix without a leaf begins at `suffix_start`, and ends at or below `node`.
    node = suffix_start = 0
    for end, symbol in enumerate(text):
        unlinked_node = 0
        while suffix_start <= end:
            children = edges[node]
            edge_symbol = text[suffix_start + depths[node]]
            if edge_symbol not in children:
                children[edge_symbol] = ~suffix_start
                leaf_parents.append(node)
                if unlinked_node:
                    suffix_links[unlinked_node], unlinked_node = node, 0
            else:
                child = children[edge_symbol]
                match_length = end - suffix_start
                if child > 0 and depths[child] <= match_length:
                    node = child
                    continue
                label_start = label_starts[child] if child > 0 else ~child
                expected = text[label_start + match_length]
                if expected == symbol:
                    if unlinked_node:
                        suffix_links[unlinked_node] = node
                    break
                split_node = children[edge_symbol] = len(edges)
                edges.append({expected: child, symbol: ~suffix_start})
                depths.append(match_length)
                label_starts.append(label_start)
                suffix_links.append(0)
                parents.append(node)
                leaf_parents.append(split_node)
                if child > 0:
                    parents[child] = split_node
                else:
                    leaf_parents[label_start] = split_node
                if unlinked_node:
                    suffix_links[unlinked_node] = split_node
                unlinked_node = split_node
            suffix_start += 1
            node = suffix_links[node]
    return depths, parents, leaf_parents


def _append_euler_tour(
    depths: list[int], parents: list[int], tour: list[int]
) -> list[int]:
    """Append the depths along a tree's Euler tour, and return each node's first index in `tour`."""
    unvisited = [[] for _ in parents]
    for node in range(1, len(parents)):
        unvisited[parents[node]].append(node)
    node, first_visits = 0, [len(tour)] * len(parents)
    tour.append(0)
    for _ in range(2 * len(parents) - 2):
        if unvisited[node]:
            node = unvisited[node].pop()
            first_visits[node] = len(tour)
        else:
            node = parents[node]
        tour.append(depths[node])
    return first_visits
