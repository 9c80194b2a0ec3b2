"""Token pieces against the tokenizer itself, and packings against their rules and a lower bound."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from floorgraph.llm.sequence_packing import SPARED, best_fit, fillings, most_valuable, packed, program_fillings, token_pieces

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_pieces_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer

    texts = ["It's the WALK-way, naïve café's 12 doors!", None, "", "a\tb\x0bc\x85d e\x1cf  g\r\nh", "é ́x",
             "<|endoftext|> x<|startoftext|>", "Σς ΣΑΣ İI ǅ", "word " * 3000, "x" * 5000, "1234 it'll we've", "Word. word, WORD É. x\u0301. 1. .. <|ENDOFTEXT|>. end.", "É Word."]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    got = defaultdict(list)
    for r in token_pieces(df, TOKENIZER, 64).orderBy("doc_id", "piece").collect():
        assert r.start == len(got[r.doc_id]) and r.piece == r.start // 64 and len(r.ids) == 4 * r.length
        got[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    plain = Tokenizer.from_file(TOKENIZER)
    assert dict(got) == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}


def fewest(lengths, counts, capacity):
    """A lower bound: pieces over half a sequence need one each, and small ones fit beside some of them only."""
    bound = 0
    for small in range(capacity // 2 + 1):
        alone = counts[lengths > capacity - small].sum()
        half = (lengths > capacity / 2) & (lengths <= capacity - small)
        rest = (lengths >= small) & (lengths <= capacity / 2)
        room = capacity * counts[half].sum() - (lengths * counts)[half].sum()
        bound = max(bound, alone + counts[half].sum() + max(0, -(-((lengths * counts)[rest].sum() - room) // capacity)))
    return bound


@pytest.mark.parametrize("seed", range(4))
def test_fillings_place_every_piece(seed):
    rng = np.random.default_rng(seed)
    capacity = 200
    lengths = np.unique(rng.integers(1, capacity + 1, 60))
    counts = rng.integers(1, 3000, len(lengths))
    placed = dict.fromkeys(lengths.tolist(), 0)
    total = 0
    for filling, number in fillings(lengths, counts, capacity):
        assert sum(length * n for length, n in filling) <= capacity
        total += number
        for length, n in filling:
            placed[length] += n * number
    assert placed == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    assert total <= 1.03 * fewest(lengths, counts, capacity) + 2


@pytest.mark.parametrize("pieces", [30_000, 300_000])
def test_program_places_a_large_share(pieces):
    drawn = np.random.default_rng(1).lognormal(6, 0.9, pieces).astype(int) + 1
    lengths, counts = np.unique(np.minimum(drawn, 4096), return_counts=True)
    placed = sum(number * sum(n for _, n in filling) for filling, number in program_fillings(lengths, counts, 4096, SPARED[0]))
    assert placed > pieces / 2
    total = sum(number for _, number in fillings(lengths, counts, 4096))
    assert total <= sum(number for _, number in best_fit(lengths, counts, 4096))
    assert total <= 1.001 * (lengths * counts).sum() / 4096 + 1


def test_knapsack_against_trying_all():
    lengths, values = np.array([3, 5, 7]), np.array([2.0, 4.1, 5.9])
    best = max(a * 2 + b * 4.1 + c * 5.9 for a in range(7) for b in range(5) for c in range(4) if 3 * a + 5 * b + 7 * c <= 20)
    found = most_valuable(lengths, values, 20)
    assert sum(values[i] * n for i, n in found.items()) == pytest.approx(best)


def test_sequences_have_no_gaps(spark):
    rng = random.Random(1)
    rows = [(i % 900, rng.choice([7, rng.randrange(1, 101)]), "x") for i in range(1000)] + [(5, 7, "x")] * 50
    got = packed(spark.createDataFrame(rows, "doc_id long, length long, offset_note string"), 100).collect()
    assert sorted((r.doc_id, r.length, r.offset_note) for r in got) == sorted(rows)
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 100
    assert packed(spark.createDataFrame([], "doc_id long, length long"), 100).collect() == []
