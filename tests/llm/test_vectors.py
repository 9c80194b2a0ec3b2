"""Both vector searches against comparing all vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from floorgraph.llm.box_trees import largest_products
from floorgraph.llm.posting_lists import nearest_by_cosine

SCHEMA = "vec_id long, embedding array<float>, list int, score string"


def rows(n=3000, d=16, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(20, d))
    x = (centres[rng.integers(0, 20, n)] + 0.7 * rng.normal(size=(n, d))).astype(np.float32)
    x[n // 2:n // 2 + 300] = x[7]  # a large group of copies
    out = [(i, v, 0, None) for i, v in enumerate(x.tolist())]
    odd = [None, [0.0] * d, [math.nan] * d, [None] * d, [math.inf] * d, [], [1.0, 2.0]]
    return out + [(n + 50 * i, v, None, "") for i, v in enumerate(odd)] + [out[3], out[3], (None, x[0].tolist(), 0, "")]


def all_pairs(data, score, k, keep):
    x = {i: v for i, v, *_ in data if i is not None and v and len(v) == 16 and all(c is not None and math.isfinite(c) for c in v)
         and keep(v)}
    ids, m = np.array(sorted(x)), np.array([x[i] for i in sorted(x)], np.float64)
    out = {}
    for i in ids[ids % 50 == 0]:
        s = score(m, np.array(x[i], np.float64))
        order = [j for j in np.lexsort((ids, -s)) if ids[j] != i][:k]
        out[int(i)] = [(int(ids[j]), s[j]) for j in order]
    return out


def collected(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


def test_products_are_exact(spark):
    data = rows()
    want = all_pairs(data, lambda m, q: (np.floor(256 * m) @ np.floor(256 * q)).astype(np.int64), 5, lambda v: True)
    df = spark.createDataFrame(data, SCHEMA)
    assert collected(largest_products(df, df.where("vec_id % 50 = 0"), shard_rows=700)) == want


def test_recall_of_posting_lists(spark):
    data = rows()

    def cosine(m, q):
        return np.round((m * q).sum(axis=1) / np.sqrt((m * m).sum(axis=1) * (q * q).sum()), 12)

    want = all_pairs(data, cosine, 5, any)
    df = spark.createDataFrame(data, SCHEMA)
    got = collected(nearest_by_cosine(df, df.where("vec_id % 50 = 0"), list_rows=64))
    assert set(got) == set(want) and all(len(v) == 5 for v in got.values())
    scores = {(q, i): s for q, own in want.items() for i, s in own}
    assert all(s == pytest.approx(scores[q, i], abs=1e-12) for q, own in got.items() for i, s in own if (q, i) in scores)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in own}) for q, own in want.items())
    assert hits >= 0.9 * 5 * len(want)


def test_recall_with_many_lists_and_no_clusters(spark):
    x = np.random.default_rng(1).normal(size=(2000, 24))
    df = spark.createDataFrame([(i, v, 0, "") for i, v in enumerate(x.tolist())], SCHEMA)
    got = collected(nearest_by_cosine(df, df.where("vec_id % 50 = 0"), list_rows=32, probes=4))
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = u[::50] @ u.T
    near[np.arange(len(near)), np.arange(0, len(x), 50)] = -2
    want = np.argsort(-near, axis=1)[:, :5]
    hits = sum(len({i for i, _ in got[50 * q]} & set(own)) for q, own in enumerate(want.tolist()))
    assert hits >= 0.9 * want.size


def test_few_and_huge_vectors(spark):
    few = spark.createDataFrame([(0, [1e30, 1.0], 0, ""), (1, [-1e30, 2.0], 0, ""), (2, [0.5, 0.5], 0, "")], SCHEMA)
    # scores that are cut to the range of a long are equal, and equal ones go by id
    assert {q: [i for i, _ in own] for q, own in collected(largest_products(few, few)).items()} == {0: [2, 1], 1: [0, 2], 2: [0, 1]}
    assert {q: len(own) for q, own in collected(nearest_by_cosine(few, few)).items()} == {0: 2, 1: 2, 2: 2}
    for search in (largest_products, nearest_by_cosine):
        assert search(few.limit(0), few.limit(0)).collect() == []
