"""Apportionment against giving seats one by one, and mixes against their targets."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from floorgraph.llm.source_mix import BLOCK_WORDS, apportion, mix_sources, mixed_documents, targets

SCHEMA = "doc_id long, text string, source string, size string, taken int"


@pytest.mark.parametrize("seed", range(5))
def test_apportion_one_by_one(seed):
    rng = np.random.default_rng(seed)
    votes = rng.integers(0, 50, 9).astype(float)
    for seats in (0, 1, 7, 100):
        want = [0] * 9
        for _ in range(seats):
            i = max(range(9), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))
            want[i] += 1
        assert apportion(votes, seats).tolist() == want


def test_targets_share_what_is_left_over():
    sizes = {"a": 10, "b": 1000, "c": 1000}  # 3015 words are wanted
    got = targets(sizes, {"a": 3, "b": 1, "c": 2}, 1.5, 2.0)
    assert got == {"a": 20, "b": pytest.approx(2995 / 3), "c": pytest.approx(2 * 2995 / 3)}
    assert targets(sizes, {"a": 1, "b": 1, "c": 9}, 1.5, 2.0) == {"a": 20, "b": 995, "c": 2000}


def rows():
    rng = random.Random(2)
    out = [(i, " ".join("w" for _ in range(rng.randrange(0, 400))), rng.choice(["b", "a", "a", "a", None, "é"]), "", 0)
           for i in range(300)]
    return out + [(900, None, "a", "", 0), (901, "", "z", "", 0), (902, "one\ttwo \n three", "a", "", 0),
                  (902, "one\ttwo \n three", "a", "", 0), (None, "a b c", None, None, None), (903, "x " * 20000, "b", "", 0)]


def test_mix_meets_targets_and_is_repeatable(spark):
    data = rows()
    docs = spark.createDataFrame(data, SCHEMA)
    decided = mix_sources(docs, (3, 1, 2), 1.5)
    got = decided.collect()
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(3), (3, 1, 2), 1.5).collect()))
    assert len(got) == len(data)
    sizes = defaultdict(int)
    for _, text, source, *_ in data:
        sizes[source] += len((text or "").split())
    want = targets(dict(sizes), {"a": 3, "b": 1, "z": 2, "é": 3, None: 1}, 1.5, 2.0)
    by_target = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 2 * r.size
        by_target[r.source_size, round(r.target, 6)] += r.taken
    assert set(by_target) == {(n, round(want[s], 6)) for s, n in sizes.items()}
    assert all(abs(taken - target) <= BLOCK_WORDS for (_, target), taken in by_target.items())
    mixed = mixed_documents(docs, decided)
    assert mixed.columns == docs.columns
    words = sum(len(r.text.split()) for r in mixed.collect())
    assert words == sum(r.taken for r in got)


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    decided = mix_sources(docs, (1,))
    assert decided.collect() == [] and mixed_documents(docs, decided).collect() == []
