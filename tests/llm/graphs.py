"""Naive reference implementation of connected components."""


def min_reachable_labels(labels, edges):
    """Return the minimum non-null label in each node's connected component."""
    components = [{node} for node in range(len(labels))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return [
        min({labels[node] for node in component} - {None}, default=None)
        for component in components
    ]
