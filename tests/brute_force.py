"""Brute-force reference implementations of the library's distributed algorithms."""

from collections import Counter, defaultdict


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def group_into_sets(pairs) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def pagerank(nodes, weights: dict, iterations: int = 20, damping: float = 0.85) -> dict:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return scores


def connected_components(edges) -> dict:
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def modularity(weights: dict, community: dict) -> float:
    """Compute the modularity of a community assignment. ``weights`` must contain each edge in both directions."""
    total_weight = sum(weights.values())
    volumes = Counter()
    for (source, _), weight in weights.items():
        volumes[community[source]] += weight
    internal_weight = sum(
        weight
        for (source, target), weight in weights.items()
        if community[source] == community[target]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def area_under_roc(labels_and_scores) -> float:
    scores = {True: [], False: []}
    for label, score in labels_and_scores:
        scores[label].append(score)
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in scores[True] for neg in scores[False]
    )
    return u_statistic / (len(scores[True]) * len(scores[False]))
