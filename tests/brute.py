"""Small invented walking graphs and brute-force answers for them.

The graphs are made up for the tests: integer grid coordinates, a few
repeated, reversed and self links, rooms without links and repeated room
rows, the same oddities the stored files carry.  The answers are computed
by plain Python over the whole graph (Floyd-Warshall, removal of each node,
enumeration of triangles), independent of the Spark jobs.
"""

from __future__ import annotations

import itertools
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
INF = float("inf")


def make_graphs(seed: int, graphs: int = 4, max_nodes: int = 14) -> tuple[list[dict], list[dict]]:
    """Random room rows and link rows for ``graphs`` stored graphs."""
    rng = random.Random(seed)
    rooms, links = [], []
    for g in range(1, graphs + 1):
        n = rng.randint(1, max_nodes)
        pts = rng.sample([(float(x), float(y)) for x in range(6) for y in range(6)], n)
        room_pts = [p for p in pts if rng.random() < 0.5] or [pts[0]]
        for i, p in enumerate(room_pts, start=1):
            rooms.append({"graph_id": g, "source_file": f"g{g}/nodes1.shp", "stanza_id": 100 + i, "id": i,
                          "geom": {"x": p[0], "y": p[1]}})
        if rng.random() < 0.5:
            p = room_pts[0]
            rooms.append({"graph_id": g, "source_file": f"g{g}/nodes1.shp", "stanza_id": 999,
                          "id": len(room_pts) + 1, "geom": {"x": p[0], "y": p[1]}})
        k = 0
        for a, b in itertools.combinations(pts, 2):
            if rng.random() < 0.3:
                k += 1
                w = rng.randint(1, 9)
                line = [a, b] if rng.random() < 0.7 else [b, a]
                if rng.random() < 0.2:
                    line = [line[0], ((a[0] + b[0]) / 2, (a[1] + b[1]) / 2 + 0.5), line[1]]
                links.append({"graph_id": g, "source_file": f"g{g}/edges1.shp", "id": k, "st_length": w,
                              "geom": [{"x": p[0], "y": p[1]} for p in line]})
                if rng.random() < 0.15:
                    links.append({"graph_id": g, "source_file": f"g{g}/edges1.shp", "id": k,
                                  "st_length": w + rng.randint(0, 3),
                                  "geom": [{"x": p[0], "y": p[1]} for p in reversed(line)]})
        if pts and rng.random() < 0.5:
            p = pts[-1]
            links.append({"graph_id": g, "source_file": f"g{g}/edges1.shp", "id": 1, "st_length": 0,
                          "geom": [{"x": p[0], "y": p[1]}, {"x": p[0], "y": p[1]}]})
    return rooms, links


def write_tables(folder: Path, rooms: list[dict], links: list[dict]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    room_schema = pa.schema([("graph_id", pa.int64()), ("source_file", pa.string()), ("stanza_id", pa.int64()),
                             ("id", pa.int64()), ("geom", POINT)])
    link_schema = pa.schema([("graph_id", pa.int64()), ("source_file", pa.string()), ("id", pa.int64()),
                             ("st_length", pa.int64()), ("geom", pa.list_(POINT))])
    pq.write_table(pa.Table.from_pylist(rooms, room_schema), folder / "graph_rooms.parquet")
    pq.write_table(pa.Table.from_pylist(links, link_schema), folder / "graph_links.parquet")
    return str(folder)


class Graph:
    """One stored graph as the jobs define it: coordinate nodes, collapsed undirected edges."""

    def __init__(self, rooms: list[dict], links: list[dict]):
        self.room_set = {(r["geom"]["x"], r["geom"]["y"]) for r in rooms}
        pts = set(self.room_set)
        self.edges: dict[tuple, int] = {}
        for ln in links:
            a = (ln["geom"][0]["x"], ln["geom"][0]["y"])
            b = (ln["geom"][-1]["x"], ln["geom"][-1]["y"])
            pts.update([a, b])
            key = (min(a, b), max(a, b))
            self.edges[key] = min(self.edges.get(key, ln["st_length"]), ln["st_length"])
        self.nodes = sorted(pts)
        self.index = {p: i for i, p in enumerate(self.nodes)}
        n = len(self.nodes)
        self.adj = [dict() for _ in range(n)]
        for (a, b), w in self.edges.items():
            if a != b:
                i, j = self.index[a], self.index[b]
                self.adj[i][j] = w
                self.adj[j][i] = w
        self.dist = self._floyd()

    def _floyd(self) -> list[list[float]]:
        n = len(self.nodes)
        d = [[0 if i == j else self.adj[i].get(j, INF) for j in range(n)] for i in range(n)]
        for k in range(n):
            dk = d[k]
            for i in range(n):
                dik = d[i][k]
                if dik == INF:
                    continue
                di = d[i]
                for j in range(n):
                    if dik + dk[j] < di[j]:
                        di[j] = dik + dk[j]
        return d

    def is_room(self, i: int) -> bool:
        return self.nodes[i] in self.room_set

    def components(self, removed: int | None = None) -> list[set]:
        seen, comps = set(), []
        for s in range(len(self.nodes)):
            if s == removed or s in seen:
                continue
            comp, stack = {s}, [s]
            seen.add(s)
            while stack:
                u = stack.pop()
                for v in self.adj[u]:
                    if v != removed and v not in seen:
                        seen.add(v)
                        comp.add(v)
                        stack.append(v)
            comps.append(comp)
        return comps

    def totals(self, sources) -> dict[int, tuple[int, int]]:
        out = {}
        for v in range(len(self.nodes)):
            ds = [self.dist[s][v] for s in sources if self.dist[s][v] < INF]
            out[v] = (sum(ds), len(ds))
        return out

    def sigma(self) -> list[list[int]]:
        """Number of shortest paths between every ordered pair (weights are positive)."""
        n = len(self.nodes)
        sig = [[0] * n for _ in range(n)]
        for s in range(n):
            order = sorted((v for v in range(n) if self.dist[s][v] < INF), key=lambda v: self.dist[s][v])
            sig[s][s] = 1
            for v in order:
                if v == s:
                    continue
                sig[s][v] = sum(sig[s][u] for u, w in self.adj[v].items()
                                if self.dist[s][u] + w == self.dist[s][v])
        return sig

    def betweenness(self) -> list[float]:
        n = len(self.nodes)
        if n <= 2:
            return [0.0] * n
        sig = self.sigma()
        out = [0.0] * n
        for s in range(n):
            for t in range(n):
                if s == t or self.dist[s][t] == INF:
                    continue
                for v in range(n):
                    if v in (s, t):
                        continue
                    if self.dist[s][v] + self.dist[v][t] == self.dist[s][t]:
                        out[v] += sig[s][v] * sig[v][t] / sig[s][t]
        return [b / ((n - 1) * (n - 2)) for b in out]


def by_graph(rooms: list[dict], links: list[dict]) -> dict[int, Graph]:
    ids = sorted({r["graph_id"] for r in rooms} | {ln["graph_id"] for ln in links})
    return {g: Graph([r for r in rooms if r["graph_id"] == g], [ln for ln in links if ln["graph_id"] == g])
            for g in ids}
