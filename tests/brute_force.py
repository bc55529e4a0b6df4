"""Brute-force reference implementations of the operators."""


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def pairs_within_edit_distance(queries, candidates, max_edits):
    """Return (query, candidate, edit distance) for every pair of unequal strings within `max_edits`."""
    pairs = (
        (query, text)
        for query in queries
        for text in candidates
        if abs(len(query) - len(text)) <= max_edits
    )
    return [
        (query, text, edits)
        for query, text in pairs
        if 0 < (edits := edit_distance(query, text)) <= max_edits
    ]


def components(edges):
    """Map each node to the smallest node in its connected component, excluding singletons."""
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in component_by_node.items()
        if len(component) > 1
    }


def walk(pointers, start):
    """Follow pointers from `start` and return (terminal node, hop count), or (None, None) on a cycle."""
    visited = [start]
    while (next_node := pointers.get(visited[-1], visited[-1])) != visited[-1]:
        if next_node in visited:
            return None, None
        visited.append(next_node)
    return visited[-1], len(visited) - 1
