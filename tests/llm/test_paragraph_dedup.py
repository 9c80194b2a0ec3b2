"""Repeated paragraphs against comparing all pairs of paragraphs."""

from __future__ import annotations

import random

from floorgraph.llm.paragraph_dedup import repeated_paragraphs, without_paragraphs
from tests.llm.test_near_duplicates import groups, shingles

SCHEMA = "doc_id long, text string, paragraph int, component string"


def documents():
    rng = random.Random(3)
    words = [a + b for a in ("ka", "lo", "mé", "nu", "ri") for b in "abcdefgh"]

    def paragraph(n):
        return [rng.choice(words) for _ in range(n)]

    shared = [paragraph(rng.randrange(15, 90)) for _ in range(8)]
    out = []
    for i in range(60):
        parts = [paragraph(rng.randrange(1, 60)) for _ in range(rng.randrange(1, 5))]
        if i % 2:
            copy = [rng.choice(words) if rng.random() < 0.01 else w for w in rng.choice(shared)]
            parts.insert(rng.randrange(len(parts) + 1), copy)
        out.append((i * 13 % 60, "\n".join(" ".join(p) for p in parts), None, ""))
    twice = " ".join(paragraph(30))
    return out + [(100, f"{twice}\n{twice}", 0, ""), (101, None, 0, ""), (102, "", 0, ""), (103, "\n\n", 0, ""), (None, twice, 0, ""),
                  (104, out[1][1], 0, ""), (104, out[1][1], 0, "")]


def test_against_all_pairs_of_paragraphs(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA)
    lines = {(d, i): line for d, t, *_ in rows if d is not None and t for i, line in enumerate(t.split("\n")) if len(line.split()) >= 20}
    keys = sorted(lines)
    part = groups({i: shingles(lines[k], 5) for i, k in enumerate(keys)}, 80)
    first = {}
    for i, (d, _) in enumerate(keys):
        first[part[i]] = min(first.get(part[i], d), d)
    want = {(*k, first[part[i]]) for i, k in enumerate(keys) if k[0] > first[part[i]]}
    repeated = repeated_paragraphs(docs)
    assert {(r.doc_id, r.paragraph, r.first_doc_id) for r in repeated.collect()} == want
    assert len(want) > 15

    cleaned = without_paragraphs(docs, repeated)
    assert cleaned.columns == docs.columns
    gone = {(d, p) for d, p, _ in want}
    expected = [(d, t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone)) for d, t, *_ in rows]
    assert sorted(map(str, ((r.doc_id, r.text) for r in cleaned.collect()))) == sorted(map(str, expected))


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert without_paragraphs(docs, repeated_paragraphs(docs)).collect() == []
