"""Brute-force reference implementations used to validate the distributed graph algorithms."""

from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np

from tests.made_up import tags_in

Graph = dict[str, Counter]


def build_tag_graph(texts: list[str | None]) -> Graph:
    graph = {tag: Counter() for text in texts for tag in tags_in(text)}
    for text in texts:
        for tag, neighbor in permutations(sorted(set(tags_in(text))), 2):
            graph[tag][neighbor] += 1
    return graph


def drop_isolated_nodes(graph: Graph) -> Graph:
    return {tag: neighbors for tag, neighbors in graph.items() if neighbors}


def shortest_path_lengths(graph: Graph, source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for tag in queue:
        for neighbor in graph[tag].keys() - distances.keys():
            distances[neighbor] = distances[tag] + 1
            queue.append(neighbor)
    return distances


def connected_components(graph: Graph) -> dict[str, tuple[str, int]]:
    components = {}
    for tag in sorted(graph):
        if tag not in components:
            members = shortest_path_lengths(graph, tag)
            components.update(dict.fromkeys(members, (tag, len(members))))
    return components


def core_numbers(graph: Graph) -> dict[str, int]:
    degrees = {tag: len(neighbors) for tag, neighbors in graph.items()}
    cores = {}
    k = 0
    while degrees:
        tag = min(degrees, key=degrees.get)
        cores[tag] = k = max(k, degrees.pop(tag))
        for neighbor in graph[tag].keys() & degrees.keys():
            degrees[neighbor] -= 1
    return cores


def pagerank(graph: Graph, damping: float = 0.85) -> dict[str, float]:
    weights = np.array(
        [[graph[source][target] for source in graph] for target in graph], dtype=float
    )
    coefficients = np.eye(len(graph)) - damping * weights / weights.sum(axis=0)
    return dict(
        zip(
            graph,
            np.linalg.solve(
                coefficients, np.full(len(graph), (1 - damping) / len(graph))
            ),
        )
    )


def modularity(graph: Graph, community: dict) -> float:
    total_weight = sum(neighbors.total() for neighbors in graph.values())
    community_strength = Counter()
    for tag, neighbors in graph.items():
        community_strength[community[tag]] += neighbors.total()
    internal_weight = sum(
        graph[tag][neighbor]
        for tag in graph
        for neighbor in graph[tag]
        if community[tag] == community[neighbor]
    )
    return internal_weight / total_weight - sum(
        (strength / total_weight) ** 2 for strength in community_strength.values()
    )


def louvain_modularity(graph: Graph) -> float:
    """Return the modularity achieved by the sequential Louvain method."""
    strength = {node: neighbors.total() for node, neighbors in graph.items()}
    total_weight = sum(strength.values())
    community = {node: node for node in graph}
    community_strength = dict(strength)
    changed = True
    while changed:
        changed = False
        for node, neighbors in graph.items():
            current = community[node]
            community_strength[current] -= strength[node]
            weight_to = Counter({current: 0})
            for neighbor in neighbors.keys() - {node}:
                weight_to[community[neighbor]] += neighbors[neighbor]
            gain = {
                target: weight_to[target] * total_weight
                - strength[node] * community_strength[target]
                for target in weight_to
            }
            community[node] = max(
                gain, key=lambda target: (gain[target], target == current, target)
            )
            community_strength[community[node]] += strength[node]
            changed |= community[node] != current
    if len(set(community.values())) == len(graph):
        return modularity(graph, community)
    coarse_graph = defaultdict(Counter)
    for node, neighbors in graph.items():
        for neighbor, weight in neighbors.items():
            coarse_graph[community[node]][community[neighbor]] += weight
    return louvain_modularity(coarse_graph)


def frequent_itemsets(texts: list[str | None], min_count: int) -> dict[str, int]:
    tag_counts = Counter(tag for text in texts for tag in set(tags_in(text)))
    itemset_counts = Counter(
        " ".join(subset)
        for text in texts
        for size in (2, 3, 4)
        for subset in combinations(
            sorted(tag for tag in set(tags_in(text)) if tag_counts[tag] >= min_count),
            size,
        )
    )
    return {
        itemset: count
        for itemset, count in itemset_counts.items()
        if count >= min_count
    }
