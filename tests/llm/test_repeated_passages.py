"""Passages inside longer lines and across line ends, against comparing all runs of words."""

from __future__ import annotations

import random

from floorgraph.llm.paragraph_dedup import repeated_text, without_paragraphs
from floorgraph.llm.repeated_passages import LEAST_WORDS, RUN, repeated_passages

SCHEMA = "doc_id long, text string"


def documents():
    """Random words made up for the test, with passages planted at any place and broken into lines at random."""
    rng = random.Random(5)

    def words(n):
        return [rng.choice("abcdefghij") + rng.choice("klmnopqé") + rng.choice("rstuvw") for _ in range(n)]

    shared = [words(n) for n in (20, LEAST_WORDS, 51, 60, 120)]
    out = []
    for i in range(40):
        text = words(rng.randrange(0, 90)) + rng.choice(shared) + words(rng.randrange(0, 90))
        out.append((i * 7 % 40, "".join(w + rng.choice("     \n") for w in text)))
    return out + [(50, None), (51, ""), (None, out[0][1]), (52, out[3][1]), (52, out[3][1]), (53, "same " * 100), (54, "Same\n" * 100), (55, "same " * 300)]


def test_against_all_runs_of_words(spark):
    rows = documents()
    first, covered = {}, {}
    texts = {d: t.lower().split() for d, t in rows if d is not None and t}
    for d, w in sorted(texts.items()):
        hit = [i for i in range(len(w) - LEAST_WORDS + 1) if first.setdefault(tuple(w[i:i + LEAST_WORDS]), d) < d]
        covered[d] = {j for i in hit for j in range(i, i + LEAST_WORDS)}
    found = {d: set() for d in texts}
    repeated = repeated_passages(spark.createDataFrame(rows, SCHEMA))
    for r in repeated.collect():
        assert r.first_doc_id < r.doc_id and r.stop - r.start >= RUN
        there = f" {' '.join(texts[r.first_doc_id])} "
        assert all(f" {' '.join(texts[r.doc_id][i:i + RUN])} " in there for i in range(r.start, r.stop - RUN + 1))
        found[r.doc_id] |= set(range(r.start, r.stop))
    assert found == covered and repeated.where("doc_id = 55").count() == 1
    assert sum(map(bool, covered.values())) > 20


def test_passages_are_taken_out_wherever_they_stand(spark):
    passage = [f"word{i}" for i in range(60)]
    one, more = " ".join(passage), " ".join(f"more{i}" for i in range(30))
    rows = [(1, f"It begins {one} and ends"), (2, f"Another start {one} with {more}"), (3, "Top\n" + "\n".join([*passage[:30], " ".join(passage[30:])]) + "\nbottom"),
            (4, f"left\nalone, {' '.join(passage[:20])}")]
    docs = spark.createDataFrame(rows, SCHEMA)
    cleaned = dict(without_paragraphs(docs, repeated_text(docs)).collect())
    assert cleaned == {1: rows[0][1], 2: f"Another start  with {more}", 3: "Top\nbottom", 4: rows[3][1]}
