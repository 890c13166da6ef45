"""Brute-force (all-pairs) reference implementation of similarity joins."""

from itertools import combinations


def make_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def find_similar_pairs_brute_force(texts, threshold_percent, width):
    """Map pairs of text indices to their Jaccard similarity, keeping those at or above ``threshold_percent``."""
    sets = {
        index: shingles
        for index, text in enumerate(texts)
        if (shingles := make_shingles(text, width))
    }
    sizes = {
        (a, b): (len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    }
    return {
        pair: shared / union
        for pair, (shared, union) in sizes.items()
        if 100 * shared >= threshold_percent * union
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
