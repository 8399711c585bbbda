"""Brute-force reference implementations for verifying the algorithms."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations

import numpy as np


def group_by_key(pairs: Iterable[tuple]) -> dict[Hashable, set]:
    """Group (key, value) pairs into a set of values per key."""
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return dict(groups)


def lowest_reachable(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component."""
    neighbours = group_by_key(pair for a, b in edges for pair in ((a, b), (b, a)))
    component_ids = {}
    for start in sorted(neighbours):
        frontier = [start]
        while frontier:
            node = frontier.pop()
            if node not in component_ids:
                component_ids[node] = start
                frontier.extend(neighbours[node])
    return component_ids


def edit_distance(a: str, b: str) -> int:
    """Compute the Levenshtein distance in code points."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def exact_pagerank(weights: Mapping[tuple, float], damping: float = 0.85) -> dict:
    """Compute PageRank for an undirected graph by solving its linear system."""
    index = {
        node: n for n, node in enumerate({node for edge in weights for node in edge})
    }
    matrix = np.zeros((len(index), len(index)))
    for (a, b), weight in weights.items():
        matrix[index[a], index[b]] = matrix[index[b], index[a]] = weight
    system = np.eye(len(index)) - damping * matrix / matrix.sum(axis=0)
    teleport = np.full(len(index), (1 - damping) / len(index))
    return dict(zip(index, np.linalg.solve(system, teleport)))


def modularity(baskets: Iterable[set], community: Mapping) -> float:
    """Compute the modularity of a community assignment on the baskets' co-occurrence graph."""
    edges = [
        (community[a], community[b])
        for items in baskets
        for a, b in combinations(items, 2)
    ]
    degrees = Counter(endpoint for edge in edges for endpoint in edge)
    internal_fraction = sum(a == b for a, b in edges) / len(edges)
    return internal_fraction - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degrees.values()
    )


def area_under_roc(scores_and_labels: Iterable[tuple[float, int]]) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative. Ties count as half."""
    scores, labels = np.array(list(scores_and_labels)).T
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]) + 1).mean() / 2
    )
