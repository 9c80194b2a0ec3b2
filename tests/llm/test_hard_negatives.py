"""Hard negatives against comparing every anchor with all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorgraph.llm import hard_negatives as module
from floorgraph.llm.hard_negatives import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score string"


def expected(data, every=10):
    rows = {i: (label, [math.floor(256 * c) for c in v]) for i, v, label, *_ in data
            if i is not None and label is not None and v and all(c is not None and math.isfinite(c) for c in v)}
    out = []
    for anchor in (i for i in rows if i % every == 0):
        label, own = rows[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v, strict=True)), i) for i, (_, v) in rows.items() if i != anchor)
        for p, positive in [(-s, i) for s, i in scored if rows[i][0] == label][:5]:
            window = [(-s, i) for s, i in scored if rows[i][0] != label and 30 * p <= -100 * s <= 90 * p]
            out += [(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(window[:10], 1)]
    return sorted(out)


def vectors(n=900, d=8):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(6, d))[rng.integers(0, 6, n)] + 0.8 * rng.normal(size=(n, d))).astype(np.float32)
    x[300:600] = x[5]  # a third of all rows are copies
    return [(i, v, i % 4, "", "") for i, v in enumerate(x.tolist())]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_equals_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(module, "ROW_BLOCK", 100)
        monkeypatch.setattr(module, "ANCHOR_BLOCK", 20)
    data = vectors()
    odd = [(1000, None, 1, "", ""), (1010, data[0][1], None, "", ""), (1020, [math.nan] * 8, 1, "", ""), (None, data[0][1], 1, "", ""),
           (1030, [None] + [1.0] * 7, 1, "", ""), (1040, [math.inf] * 8, 1, "", ""), (1050, [], 1, "", ""), (1060, [0.0] * 8, 1, "", "")]
    df = spark.createDataFrame(data + odd + data[:30], SCHEMA)
    got = hard_negatives(df, F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == expected(data + odd)


def test_huge_scores_and_no_rows(spark):
    data = [(0, [3e6, 1.0], 0, "", ""), (1, [2e6, 5.0], 0, "", ""), (2, [1.5e6, 7.0], 1, "", ""), (3, [1.9e6, 7.0], 1, "", "")]
    df = spark.createDataFrame(data, SCHEMA)
    assert sorted(map(tuple, hard_negatives(df, F.col("vec_id") == 0).collect())) == expected(data)
    assert hard_negatives(df.limit(0), F.col("vec_id") == 0).collect() == []
