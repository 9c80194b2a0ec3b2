"""The quality classifier: its parts against plain versions, and its accuracy on texts that it hasn't seen."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from floorgraph.llm.quality_scores import STATISTICS, Scorer, document_statistics, isotonic, quality, statistics, train_scorer


def texts(n=600):
    """Sentences and junk made up for this test, with ids and labels."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnoprstuvwz", k=rng.randint(1, 9))) for _ in range(400)]
    out = []
    for i in range(n):
        own = rng.choices(words, k=rng.randint(5, 300))
        good = i % 4 != 0
        if good:
            out.append((i, ". ".join(" ".join(own[j:j + 9]).capitalize() for j in range(0, len(own), 9)), 1))
        else:
            out.append((i, [" ".join(own).upper() + "!!!", " ### ".join(own), " ".join(own[:1] * 200)][i % 3], 0))
    return out


def scored(spark, data, known):
    docs = spark.createDataFrame([(i, t, "label", 0.5) for i, t, _ in data], "doc_id long, text string, label string, statistics double")
    measured = document_statistics(docs)
    labels = spark.createDataFrame(known, "doc_id long, label int")
    return quality(measured, train_scorer(measured, labels))


def test_unseen_texts(spark):
    data = texts()
    got = {r.doc_id: r.quality for r in scored(spark, data, [(i, y) for i, _, y in data if i % 5] + [(1, None)]).collect()}
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == len(data)
    unseen = [(got[i] >= 0.3) == bool(y) for i, _, y in data if i % 5 == 0]
    assert np.mean(unseen) > 0.97


def test_odd_texts(spark):
    data = [(1, None, 0), (2, "", 0), (3, "word " * 300_000, 0), (3, "a", 0), (3, "a", 0), (None, "\n\n", 0)]
    labels = [(2, 1), (3, 0)]
    rows = scored(spark, data, labels).collect()
    assert len(rows) == len(data) and all(0 <= r.quality <= 1 for r in rows)
    assert {r.quality for r in scored(spark, data, []).collect()} == {0.5}
    assert scored(spark, data, labels).where(F.lit(False)).collect() == []
    assert statistics(None) == statistics("") and len(statistics("ab \ud800")) == STATISTICS


def test_waves_approximate_a_gaussian_kernel():
    scorer = Scorer(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(0), np.zeros(0), np.zeros(0))
    x = np.random.default_rng(1).normal(size=(50, STATISTICS))
    waves = scorer.waves(x)[:, :-1]
    squares = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    assert np.abs(2 * waves @ waves.T / waves.shape[1] - np.exp(-squares / (4 * STATISTICS))).mean() < 0.06


def test_isotonic_regression():
    rng = np.random.default_rng(2)
    for _ in range(50):
        v, w = rng.integers(0, 5, 9) / 4, rng.integers(1, 4, 9)
        got = isotonic(v, w)
        # the known closed form: the greatest of the least means of all stretches around a place
        mean = lambda a, b: np.average(v[a:b + 1], weights=w[a:b + 1])
        want = [max(min(mean(a, b) for b in range(i, 9)) for a in range(i + 1)) for i in range(9)]
        assert got == pytest.approx(want)
