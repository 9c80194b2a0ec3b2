"""Shortest paths on one component, used inside Spark tasks.

These helpers run in a Python worker on one batch of sources of one
connected component; Spark decides which batch runs where.  Lengths are
integers, so sums and tie tests are exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np

UNREACHED = 1 << 62  # longer than any way
FEW_SOURCES = 8
MOST_NEIGHBOURS = 32


def adjacency(n: int, src: np.ndarray, dst: np.ndarray, length: np.ndarray,
              directed: bool = False, drop_loops: bool = True) -> list:
    """Adjacency lists ``adj[u] = [(v, w), ...]`` over local indices ``0..n-1``."""
    adj = [[] for _ in range(n)]
    for u, v, w in zip(src.tolist(), dst.tolist(), length.tolist()):
        if u == v and drop_loops:
            continue
        adj[u].append((v, w))
        if not directed and u != v:
            adj[v].append((u, w))
    return adj


def dijkstra(adj: list, source: int, limit: float = math.inf) -> dict:
    """Least summed length from ``source`` to every node it reaches within ``limit``.

    Lazy deletion: a popped entry longer than the node's best is stale.
    """
    dist = {source: 0}
    heap = [(0, source)]
    pop, push = heapq.heappop, heapq.heappush
    get = dist.get
    while heap:
        d, u = pop(heap)
        if d > dist[u]:
            continue
        for v, w in adj[u]:
            nd = d + w
            old = get(v)
            if nd <= limit and (old is None or nd < old):
                dist[v] = nd
                push(heap, (nd, v))
    return dist


def level_routes(adj: list) -> dict[int, list[tuple[int, ...]]]:
    """Routes over zero-length links only, by the node where they begin.

    Such a route visits no node twice.  Nodes without zero-length links have
    none here.
    """
    routes: dict[int, list[tuple[int, ...]]] = {}
    for start, links in enumerate(adj):
        if any(length == 0 for _, length in links):
            routes[start] = found = [(start,)]
            for route in found:  # grows while it is read
                found += [(*route, v) for v in {v for v, length in adj[route[-1]] if length == 0} if v not in route]
    return routes


def route_shares(adj: list, source: int, level: dict[int, list[tuple[int, ...]]]) -> dict[int, float]:
    """For each node, the summed share of shortest routes from ``source`` that pass through it.

    The sum runs over all ends other than the source and the node itself.  A
    shortest route is a series of steps that bring it farther from the source,
    each followed by a stretch of zero-length links, which may be none.
    ``level`` has these stretches (see ``level_routes``).
    """
    distance = dijkstra(adj, source)
    order = sorted(distance, key=distance.get)
    arriving = dict.fromkeys(order, 0)  # routes whose last step ends here
    ending = dict.fromkeys(order, 0)  # routes that end here, after level links
    arriving[source] = 1
    steps = {u: [v for v, length in adj[u] if length > 0 and distance[u] + length == distance[v]] for u in order}

    # nodes at equal distance are complete before any of them is left
    at = 0
    ranks = []
    while at < len(order):
        end = at
        while end < len(order) and distance[order[end]] == distance[order[at]]:
            end += 1
        ranks.append(order[at:end])
        at = end
    for rank in ranks:
        for u in rank:
            for route in level.get(u, ((u,),)) if arriving[u] else ():
                ending[route[-1]] += arriving[u]
        for u in rank:
            for v in steps[u]:
                arriving[v] += ending[u]

    share = dict.fromkeys(order, 0.0)
    beyond = dict.fromkeys(order, 0.0)  # of one route that leaves here: summed shares of the ends it leads to
    entering = dict.fromkeys(order, 0.0)  # the same for one route that arrives here
    for rank in reversed(ranks):
        for u in rank:
            beyond[u] = sum(entering[v] for v in steps[u])
        for u in rank:
            for route in level.get(u, ((u,),)) if arriving[u] else ():
                last = route[-1]
                here = 1.0 / ending[last] if last != source else 0.0
                entering[u] += here + beyond[last]
                for v in route[:-1]:
                    share[v] += arriving[u] * (here + beyond[last])
                share[last] += arriving[u] * beyond[last]
    del share[source]
    return share


class Distances:
    """Lengths of the shortest ways from many sources of one component at once.

    Nodes are taken out one by one, those with the fewest neighbours first, and
    their neighbours get links that replace the ways through them (Geisberger et
    al., 2008).  All sources then share two sweeps over the nodes, out and back
    (Delling et al., 2011).  Floor plans have long corridors and few loops, so
    few links are added.  Nodes that would still have more than
    ``MOST_NEIGHBOURS`` stay, and each source is searched from among them; for
    ``FEW_SOURCES`` or less, no node is taken out.
    """

    def __init__(self, adj: list, sources: int):
        self.leaving: list[dict[int, int]] = [{} for _ in adj]
        self.arriving: list[dict[int, int]] = [{} for _ in adj]
        for u, links in enumerate(adj):
            for v, length in links:
                self._link(u, v, length)
        self.order: list[int] = []
        if sources > FEW_SOURCES:
            self._take_out()
        self.rest = np.setdiff1d(np.arange(len(adj)), self.order)

    def _link(self, u: int, v: int, length: int) -> None:
        if u != v and length < self.leaving[u].get(v, UNREACHED):
            self.leaving[u][v] = self.arriving[v][u] = length

    def _take_out(self) -> None:
        leaving, arriving = self.leaving, self.arriving
        heap = [(max(len(leaving[v]), len(arriving[v])), v) for v in range(len(leaving))]
        heapq.heapify(heap)
        gone = [False] * len(leaving)
        while heap and heap[0][0] <= MOST_NEIGHBOURS:
            neighbours, v = heapq.heappop(heap)
            if gone[v] or neighbours != max(len(leaving[v]), len(arriving[v])):
                continue
            gone[v] = True
            self.order.append(v)
            for u in arriving[v]:
                del leaving[u][v]
            for u in leaving[v]:
                del arriving[u][v]
            for u, first in arriving[v].items():
                for w, second in leaving[v].items():
                    self._link(u, w, first + second)
            for u in arriving[v].keys() | leaving[v].keys():
                heapq.heappush(heap, (max(len(leaving[u]), len(arriving[u])), u))

    def __call__(self, sources: np.ndarray) -> np.ndarray:
        """Length by node and source, ``UNREACHED`` where there is no way."""
        away = np.full((len(self.leaving), len(sources)), UNREACHED, np.int64)
        away[sources, np.arange(len(sources))] = 0
        for v in self.order:
            for u, length in self.leaving[v].items():
                np.minimum(away[u], away[v] + length, out=away[u])
        if len(self.rest):
            self._search_rest(away)
        for v in reversed(self.order):
            for u, length in self.arriving[v].items():
                np.minimum(away[v], away[u] + length, out=away[v])
        return away

    def _search_rest(self, away: np.ndarray) -> None:
        links: list = [()] * (len(away) + 1)
        for v in self.rest.tolist():
            links[v] = tuple(self.leaving[v].items())
        for i in range(away.shape[1]):
            known = self.rest[away[self.rest, i] < UNREACHED]
            links[-1] = tuple(zip(known.tolist(), away[known, i].tolist()))
            found = dijkstra(links, len(away))
            del found[len(away)]
            away[list(found), i] = list(found.values())


class RouteShares:
    """``route_shares`` from many sources of one component at once.

    A step leads over one link that has a length and then a stretch of zero-length
    links, which may be none.  For all sources together, routes are counted
    outward in rounds, each with the nodes whose earlier steps are all counted,
    and shares are summed on the way back (Brandes, 2001).
    """

    def __init__(self, adj: list):
        self.level = level_routes(adj)
        steps = [(u, v, route[-1], length, route[:-1]) for u, links in enumerate(adj) for v, length in links if length > 0
                 for route in self.level.get(v, ((v,),))]
        self.start, self.next, self.last, self.length = np.array([s[:4] for s in steps], np.int64).reshape(-1, 4).T
        self.through = [(i, s[4]) for i, s in enumerate(steps) if s[4]]

    def __call__(self, sources: np.ndarray, away: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Summed share by source and node; ``away`` comes from ``Distances``.

        Routes count as often as the node where they end has ``weights``, or once.
        """
        n, size = len(away), away.size
        taken = ((away[self.start] + self.length[:, None] == away[self.next]) & (away[self.start] < UNREACHED)).T
        source, step = np.nonzero(taken)
        begin, end = source * n + self.start[step], source * n + self.last[step]
        first = np.r_[0, np.cumsum(np.bincount(begin, minlength=size))]
        open_ = np.bincount(end, minlength=size)
        routes, beyond, worth = np.zeros(size), np.zeros(size), np.zeros(size)
        own = [(i * n, route) for i, s in enumerate(sources.tolist()) for route in self.level.get(s, ((s,),))]
        np.add.at(routes, [at + route[-1] for at, route in own], 1)

        rounds = []
        nodes = np.flatnonzero((open_ == 0) & (away.T.ravel() < UNREACHED))
        while len(nodes):
            count = first[nodes + 1] - first[nodes]
            ends = end[np.repeat(first[nodes] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            np.add.at(routes, ends, np.repeat(routes[nodes], count))
            np.subtract.at(open_, ends, 1)
            rounds.append((nodes, count, ends))
            nodes = np.unique(ends[open_[ends] == 0])
        if not np.isfinite(routes).all():
            raise OverflowError("there are too many shortest routes to count")
        weights = np.ones(n) if weights is None else weights
        # worth: of one route that ends at a node, its share there and of the ends it leads to
        for nodes, count, ends in reversed(rounds):
            beyond[nodes] = np.bincount(np.repeat(np.arange(len(nodes)), count), worth[ends], len(nodes))
            worth[nodes] = weights[nodes % n] / routes[nodes] + beyond[nodes]

        share = routes * beyond
        for i, passed in self.through:
            at = np.flatnonzero(taken[:, i]) * n
            for v in passed:
                share[at + v] += routes[at + self.start[i]] * worth[at + self.last[i]]
        for at, route in own:
            for v in route[:-1]:
                share[at + v] += worth[at + route[-1]]
        share = share.reshape(-1, n)
        share[np.arange(len(sources)), sources] = 0
        return share
