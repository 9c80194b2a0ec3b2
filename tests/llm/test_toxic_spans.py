"""The field's sums against listing all taggings, and its scores on held-out texts made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np

from floorgraph.llm.toxic_spans import Chains, Tagger, examples, toxicity, train_tagger


def test_marginals_against_all_taggings():
    rng = np.random.default_rng(0)
    lengths = [3, 1, 5, 2]
    worth, change = rng.normal(size=sum(lengths)), rng.normal(size=(2, 2))
    want, pairs, at = [], np.zeros((2, 2)), 0
    for n in lengths:
        total, one, two = 0.0, np.zeros(n), np.zeros((2, 2))
        for tags in itertools.product((0, 1), repeat=n):
            w = np.exp(worth[at:at + n] @ np.array(tags) + sum(change[a, b] for a, b in itertools.pairwise(tags)))
            total += w
            one += w * np.array(tags)
            for a, b in itertools.pairwise(tags):
                two[a, b] += w
        want += (one / total).tolist()
        pairs += two / total
        at += n
    got, got_pairs = Chains(np.array(lengths)).marginals(worth, change, with_pairs=True)
    np.testing.assert_allclose(got, want, rtol=1e-9)
    np.testing.assert_allclose(got_pairs, pairs, rtol=1e-9)


def texts(seed, n):
    """Invented texts; toxic ones hold a few invented insults."""
    rng = random.Random(seed)
    plain = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("", "n", "r", "st")]
    out = []
    for _ in range(n):
        words = [rng.choice(plain) for _ in range(rng.randrange(20, 120))]
        toxic = rng.random() < 0.3
        for _ in range(rng.randrange(1, 5) if toxic else 0):
            words[rng.randrange(len(words))] = rng.choice(["zorgwit", "Quarkface", "vexling"])
        out.append((" ".join(words).replace(" b", "\nb"), int(toxic)))
    return out


def test_held_out_accuracy_and_spans(spark):
    tagger = train_tagger(*zip(*texts(1, 400), strict=True))
    test = texts(2, 200)
    df = spark.createDataFrame([(i, t, "clash") for i, (t, _) in enumerate(test)], "doc_id long, text string, toxicity string")
    got = toxicity(df, tagger).orderBy("doc_id").collect()
    assert sum((r.toxicity >= 0.5) == bool(label) for r, (_, label) in zip(got, test, strict=True)) >= 190
    words = {r.text[s.start:s.stop].lower() for r in got for s in r.toxic_spans}
    assert words == {"zorgwit", "quarkface", "vexling"}


def test_odd_rows_and_missing_labels(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (None, "12 !!"), (3, "İstanbul zorgwit"), (4, "a " * 50_000)], "doc_id long, text string")
    for tagger in (Tagger(), train_tagger([], []), train_tagger(["a b", "c"], [0, 0]), train_tagger(*zip(*texts(1, 100), strict=True))):
        got = toxicity(df, tagger).collect()
        assert len(got) == 5 and all(0 <= r.toxicity <= 1 for r in got)
        assert all(r.toxicity < 0.5 for r in got if r.doc_id != 3)
    assert toxicity(df.limit(0), Tagger()).collect() == []
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 1), (4, None), (9, 1)], "doc_id long, toxic int")
    assert examples(df, labels) == (["", "İstanbul zorgwit"], [0, 1], 0.75)
