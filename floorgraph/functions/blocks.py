"""Sums over all shortest paths of one component, taken block by block, used inside Spark tasks.

A block is a part of the graph that no single node splits; blocks hang together at
single nodes.  A shortest path runs through the same blocks whatever its ends are
beyond them, so each block is searched from its own nodes only, and all that lies
behind a node counts as a weight there (Puzis et al., 2015).  Most rooms of a floor
plan have one door and hang on a corridor by links that need no search at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from floorgraph.functions.shortest import Distances, RouteShares, dijkstra


def split(adj: list) -> list[list[int]]:
    """Nodes of every block, in front the one by which it hangs on the block before it.

    Blocks come after all that hang on them (Hopcroft and Tarjan, 1973).
    """
    found, low, clock = [], [0] * len(adj), 0
    seen = [-1] * len(adj)
    for root in range(len(adj)):
        if seen[root] >= 0:
            continue
        seen[root] = low[root] = clock
        clock += 1
        waiting, stack = [], [(root, iter(adj[root]))]
        while stack:
            u, links = stack[-1]
            for v, _ in links:
                if seen[v] < 0:
                    seen[v] = low[v] = clock
                    clock += 1
                    waiting.append(v)
                    stack.append((v, iter(adj[v])))
                    break
                if seen[v] < low[u]:
                    low[u] = seen[v]
            else:
                stack.pop()
                if stack:
                    top = stack[-1][0]
                    low[top] = min(low[top], low[u])
                    if low[u] >= seen[top]:
                        block = [top]
                        while block[-1] != u:
                            block.append(waiting.pop())
                        found.append(block)
    return found


class Blocks:
    """The blocks of undirected adjacency lists; ``chosen`` marks the nodes that this task searches from.

    Results of tasks with the same lists add up to those of all nodes.  What needs
    no search is left to the one task that is the ``first``.
    """

    def __init__(self, adj: list, chosen: np.ndarray, first: bool, cells: int):
        self.adj, self.chosen, self.first, self.cells = adj, chosen, first, cells
        self.blocks = split(adj)

    def gathered(self, values: np.ndarray) -> tuple[list[int], list[int]]:
        """For each node, the sum of ``values`` of what hangs on it, itself included, and of all connected nodes."""
        below = values.tolist()
        for top, *rest in self.blocks:
            below[top] += sum(below[v] for v in rest)
        whole = list(below)
        for top, *rest in reversed(self.blocks):
            for v in rest:
                whole[v] = whole[top]
        return below, whole

    @staticmethod
    def _behind(block: list[int], below: list[int], whole: list[int]) -> np.ndarray:
        """For each node of a block, the sum of what is connected to the block by it."""
        rest = [below[v] for v in block[1:]]
        return np.array([whole[block[0]] - sum(rest), *rest], np.int64)

    def _links(self, block: list[int]) -> list:
        place = {v: i for i, v in enumerate(block)}
        links: list = [[] for _ in block]
        for i, v in enumerate(block[1:], 1):
            for u, length in self.adj[v]:
                if (j := place.get(u)) is not None:
                    links[i].append((j, length))
                    if j == 0:
                        links[0].append((i, length))
        return links

    def _searches(self, links: list, sources: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        distances = Distances(links, len(sources))
        step = max(1, self.cells // (len(links) + sum(map(len, links))))
        for at in range(0, len(sources), step):
            yield sources[at:at + step], distances(sources[at:at + step])

    def total_lengths(self, weights: np.ndarray) -> np.ndarray:
        """For each node, the sum of ``weights`` times lengths over all nodes that reach it."""
        below, whole = self.gathered(weights)
        total = [0] * len(self.adj)
        if self.first:
            for root in set(range(len(self.adj))) - {v for block in self.blocks for v in block[1:]}:
                total[root] = sum(int(weights[v]) * length for v, length in dijkstra(self.adj, root).items())
        for block in reversed(self.blocks):
            top, v = block[:2]
            if len(block) == 2:
                length = min(length for u, length in self.adj[v] if u == top)
                total[v] = total[top] + (length * (whole[v] - 2 * below[v]) if self.first else 0)
                continue
            behind = self._behind(block, below, whole)
            more = np.zeros(len(block), np.int64)
            for some, away in self._searches(self._links(block), np.flatnonzero(self.chosen[block] & (behind != 0))):
                more += away @ behind[some]
            for v, length in zip(block[1:], (more[1:] - more[0]).tolist()):
                total[v] = total[top] + length
        return np.array(total, np.int64)

    def route_shares(self, is_source: np.ndarray) -> np.ndarray:
        """For each node, the summed share of shortest routes through it, from all sources to all nodes."""
        sources, targets = self.gathered(is_source.astype(np.int64)), self.gathered(np.ones(len(self.adj), np.int64))
        share = np.zeros(len(self.adj))
        if self.first:
            # Routes between what different blocks connect to a node all lead through it.
            share += (np.array(sources[1]) - is_source) * (np.array(targets[1], np.float64) - 1)
        for block in self.blocks:
            starts, ends = self._behind(block, *sources), self._behind(block, *targets)
            if self.first:
                share[block] -= (sources[1][block[0]] - starts) * (targets[1][block[0]] - ends).astype(np.float64)
            if len(block) > 2:
                links = self._links(block)
                shares = RouteShares(links)
                for some, away in self._searches(links, np.flatnonzero(self.chosen[block] & (starts != 0))):
                    share[block] += starts[some] @ shares(some, away, ends)
        return share
