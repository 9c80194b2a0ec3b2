"""Near-duplicate groups against all pairs of small texts."""

from __future__ import annotations

import random
import re

import pytest

from floorgraph.llm.near_duplicates import Banding, near_duplicates
from floorgraph.llm.shingles import shingle_sets
from floorgraph.llm.star_components import components

SCHEMA = "id long, text string, component string, bands int"


def shingles(text, size):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def groups(sets, percent):
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i in sets}


def corpus():
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mé", "nu") for b in "abcdefghij"]
    texts = []
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randrange(3, 120))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(base))
            # a chain: each copy changes the one before
            base = [rng.choice(words) if rng.random() < 0.015 else w for w in base]
    shared = " ".join(rng.choice(words) for _ in range(40))
    texts += [shared + " " + " ".join(rng.choice(words) for _ in range(25)) for _ in range(20)]
    texts += [texts[3].upper(), "  " + texts[3].replace(" ", "\t\n"), None, "", " \n", "one", "ONE", "one two",
              "x " * 30_000, "x " * 20]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("size", [4, 5])
def test_against_all_pairs(spark, size):
    rows = [(i * 3, t, None, 1) for i, t in enumerate(corpus())]
    sets = {i: shingles(t, size) for i, t, *_ in rows}
    want = groups(sets, 80)
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA), Banding(words=size)).collect()
    assert {r.id: (r.n_shingles, r.component) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(got) == len(rows)


def test_odd_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "a b c d e f g"
    rows = [(1, text, "", 0), (1, text, "", 0), (None, text, "", 0), (2, text, "", 0), (2, "other words here", "", 0)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.id or 0, r.component or 0) for r in got)[1:3] == [(1, 1), (1, 1)]
    assert sum(r.id is None for r in got) == 1 and len(got) == 5


def test_shingles_do_not_join_texts():
    import pyarrow as pa

    a, b, c = shingle_sets(pa.array(["ab cd", "ef", "ab cdef"]), 2)
    assert len({*a.tolist(), *b.tolist(), *c.tolist()}) == 3


def test_components_of_a_path_a_star_and_a_ring(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 140)]
    ring = [(200 + i, 200 + (i + 1) % 9) for i in range(9)]
    links = spark.createDataFrame(path + star + ring + [(300, 300), (None, 4)], "u long, v long")
    got = {r.node: r.component for r in components(links).collect()}
    want = dict.fromkeys(range(1, 41), 0) | dict.fromkeys(range(101, 140), 100) | dict.fromkeys(range(201, 209), 200)
    assert got == want
    assert components(links.limit(0)).collect() == []
