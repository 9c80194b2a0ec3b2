"""Cut vertices of one connected component, used inside Spark tasks."""

from __future__ import annotations


def cut_vertex_splits(n: int, adj: list) -> dict:
    """Map each cut vertex (local index) to the parts its removal leaves.

    Iterative depth-first search with discovery times and low points
    (Hopcroft and Tarjan, 1973).  ``adj`` lists distinct neighbours, no loops.
    """
    disc = [-1] * n
    low = [0] * n
    children = [0] * n
    roots = set()
    clock = 0
    for root in range(n):
        if disc[root] != -1:
            continue
        roots.add(root)
        disc[root] = low[root] = clock
        clock += 1
        stack = [(root, -1, iter(adj[root]))]
        while stack:
            u, parent, it = stack[-1]
            advanced = False
            for v in it:
                if disc[v] == -1:
                    disc[v] = low[v] = clock
                    clock += 1
                    stack.append((v, u, iter(adj[v])))
                    advanced = True
                    break
                if v != parent and disc[v] < low[u]:
                    low[u] = disc[v]
            if not advanced:
                stack.pop()
                if stack:
                    p = stack[-1][0]
                    if low[u] < low[p]:
                        low[p] = low[u]
                    if low[u] >= disc[p]:
                        children[p] += 1
    result = {}
    for u in range(n):
        if u in roots:
            if children[u] >= 2:
                result[u] = children[u]
        elif children[u] >= 1:
            result[u] = children[u] + 1
    return result
