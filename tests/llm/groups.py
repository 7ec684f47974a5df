"""Brute-force clustering for the text and embedding near-duplicate tests."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import combinations


def find_connected_components(
    n_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[frozenset[int]]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(n_nodes)]
    for src, dst in edges:
        if dst not in components[src]:
            for member in (merged := components[src] | components[dst]):
                components[member] = merged
    return components


def get_min_id(rows: Sequence[tuple], component: Iterable[int]) -> int | None:
    return min({rows[member][0] for member in component} - {None}, default=None)


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def cluster_near_duplicates(documents: Sequence[tuple]) -> list[frozenset[int]]:
    """Cluster documents by linking all pairs with a shingle Jaccard similarity of at least 0.75."""
    shingle_sets = [get_shingles(text) for _, text in documents]

    def is_similar(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return n_shared > 0 and 4 * n_shared >= 3 * (len(left) + len(right) - n_shared)

    pairs = combinations(range(len(shingle_sets)), 2)
    return find_connected_components(
        len(shingle_sets),
        ((a, b) for a, b in pairs if is_similar(shingle_sets[a], shingle_sets[b])),
    )
