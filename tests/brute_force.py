"""Brute-force reference implementations of the algorithms, for small inputs."""

from collections import Counter
from collections.abc import Hashable, Iterable


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[j - 1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def groups(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def page_rank(
    nodes: Iterable[int], weights: Counter, iterations: int
) -> dict[int, float]:
    nodes = list(nodes)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        next_scores = {node: 0.15 / len(nodes) for node in nodes}
        for source, score in scores.items():
            out_weights = {
                dst: weight for (src, dst), weight in weights.items() if src == source
            }
            out_weights = out_weights or dict.fromkeys(nodes, 1)
            for target, weight in out_weights.items():
                next_scores[target] += 0.85 * score * weight / sum(out_weights.values())
        scores = next_scores
    return scores
