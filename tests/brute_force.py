"""Brute-force reference implementations of algorithms that the library runs on Spark."""

from __future__ import annotations


def edit_distance(left: str, right: str, limit: int) -> int:
    """Return the Levenshtein distance by exhaustive search, capped at ``limit + 1``."""
    while left and right and left[0] == right[0]:
        left, right = left[1:], right[1:]
    if left == right:
        return 0
    if limit == 0:
        return 1
    suffix_pairs = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    return 1 + min(edit_distance(a, b, limit - 1) for a, b in suffix_pairs)


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components of a graph by merging node sets edge by edge."""
    component_by_node: dict = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_node.get(node, {node}) for node in edge)
        )
        component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())
