"""Links that all shortest ways to an exit share, for one component, used inside Spark tasks."""

from __future__ import annotations

import heapq


def people_by_link(n: int, links: list[tuple[int, int, int]], exits: list[int], people: dict[int, int]) -> tuple[list[int], int]:
    """For each link ``(a, b, length)`` the people who must pass it, and all people who can reach an exit.

    People at a node walk a shortest way to any exit.  They must pass a link
    that lies on all such ways: one that dominates their node in the graph of
    shortest ways, seen from the exits (Cooper, Harvey and Kennedy, 2001).  A
    link counts as a node of its own, so links of length zero, which may be
    walked either way, need no special care.
    """
    beside: list[list[tuple[int, int, int]]] = [[] for _ in range(n)]
    for i, (a, b, length) in enumerate(links):
        if a != b:
            beside[a].append((b, length, i))
            beside[b].append((a, length, i))
    away = dict.fromkeys(exits, 0)
    queue = [(0, v) for v in away]
    heapq.heapify(queue)
    while queue:
        d, v = heapq.heappop(queue)
        if d == away[v]:
            for u, length, _ in beside[v]:
                if d + length < away.get(u, d + length + 1):
                    away[u] = d + length
                    heapq.heappush(queue, (d + length, u))
    # Nodes keep their numbers, links follow, and the last one stands for all exits.
    root = n + len(links)
    onward: dict[int, list[int]] = {root: list(dict.fromkeys(exits))}
    for v in away:
        onward[v] = []
        for u, length, i in beside[v]:
            if away[u] == away[v] + length:
                onward[v].append(n + i)
                onward.setdefault(n + i, []).append(u)
    order, seen, stack = [], {root}, [(root, iter(onward[root]))]
    while stack:
        v, rest = stack[-1]
        step = next((u for u in rest if u not in seen), None)
        if step is None:
            order.append(v)
            stack.pop()
        else:
            seen.add(step)
            stack.append((step, iter(onward[step])))
    rank = {v: i for i, v in enumerate(order)}  # the root has the highest
    before: dict[int, list[int]] = {v: [] for v in order}
    for v in order:
        for u in onward[v]:
            before[u].append(v)
    over, changed = {root: root}, True
    while changed:
        changed = False
        for v in reversed(order[:-1]):
            own = None
            for u in before[v]:
                if u in over:
                    own = u if own is None else own
                    while own != u:
                        if rank[own] < rank[u]:
                            own = over[own]
                        else:
                            u = over[u]
            if over.get(v) != own:
                over[v], changed = own, True
    passing = {v: people.get(v, 0) for v in order}
    for v in order[:-1]:
        passing[over[v]] += passing[v]
    return [passing.get(n + i, 0) for i in range(len(links))], passing[root]
