"""Tag toxic words with a linear-chain conditional random field.

Examples are labelled as whole documents.  Words (and word beginnings) that
occur in toxic examples far more often than in others become the toxic tokens
of a labelled token set; a field with two tags is trained on it.  To score a
text, forward-backward over each of its lines gives every word's probability
to be toxic.  Those of likely words add up, a curve fitted on the examples turns
the sum into the document's score, and words over one half are reported as
spans.
"""

from __future__ import annotations

import math
import re
import sys
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 6, 8)  # bytes
FEATURES = 1 << 18
CACHED_WORDS = 100_000


def features(word: str) -> list[int]:
    """Hashed features of a lower-case word: the word and its beginnings."""
    data = word.encode()
    return [zlib.crc32(data[:n], n) % FEATURES for n in BEGINNINGS if len(data) > n] + [zlib.crc32(data) % FEATURES]


class Chains:
    """Forward-backward over many sequences at once, position by position."""

    def __init__(self, lengths: np.ndarray):
        lengths = np.asarray(lengths, np.int64)
        order = np.argsort(-lengths, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        #: how many sequences have a word at each position, and where these words are kept
        self.active = len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1] if len(lengths) else lengths
        self.at = np.r_[0, np.cumsum(self.active)]
        position = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        self.place = self.at[position] + np.repeat(rank, lengths)

    def marginals(self, worth: np.ndarray, change: np.ndarray, with_pairs: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Each word's probability of tag 1, and if wanted the expected number of each pair of neighbouring tags.

        ``worth`` is a word's log-weight of tag 1 against tag 0, ``change`` the
        2 x 2 log-weights of neighbouring tags.
        """
        odds = np.empty(len(worth))
        odds[self.place] = np.exp(np.clip(worth, -30, 30))
        m = np.exp(change)
        forward, backward = np.empty_like(odds), np.full(len(odds), 0.5)
        for t, n in enumerate(self.active):
            a = self.at[t]
            if t:
                before = forward[self.at[t - 1]:self.at[t - 1] + n]
                one = odds[a:a + n] * (m[0, 1] + before * (m[1, 1] - m[0, 1]))
                zero = m[0, 0] + before * (m[1, 0] - m[0, 0])
            else:
                one, zero = odds[a:a + n], 1.0
            forward[a:a + n] = one / (one + zero)
        for t in range(len(self.active) - 2, -1, -1):
            a, b, n = self.at[t], self.at[t + 1], self.active[t + 1]
            one, zero = odds[b:b + n] * backward[b:b + n], 1 - backward[b:b + n]
            to_one, to_zero = m[1, 0] * zero + m[1, 1] * one, m[0, 0] * zero + m[0, 1] * one
            backward[a:a + n] = to_one / (to_one + to_zero)
        one, zero = forward * backward, (1 - forward) * (1 - backward)
        pairs = np.zeros((2, 2))
        for t in range(1, len(self.active) if with_pairs else 0):
            a, b, n = self.at[t - 1], self.at[t], self.active[t]
            left, right, here = forward[a:a + n], backward[b:b + n], odds[b:b + n]
            each = np.stack([(1 - left) * m[0, 0] * (1 - right), (1 - left) * m[0, 1] * here * right,
                             left * m[1, 0] * (1 - right), left * m[1, 1] * here * right])
            pairs += (each / each.sum(axis=0)).sum(axis=1).reshape(2, 2)
        return (one / (one + zero))[self.place], pairs


@dataclass
class Tagger:
    """Trained weights; ``curve`` turns the evidence of a text into a score."""

    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    bias: float = -9.0
    change: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    curve: tuple[float, float] = (-3.0, 4.0)

    def worths(self, words: list[str]) -> list[float]:
        own = [features(w) for w in words]
        each = self.weights[[f for some in own for f in some]]
        return (self.bias + np.add.reduceat(each, np.cumsum([0, *map(len, own)])[:-1])).tolist() if words else []


def _evidence(text: np.ndarray, p: np.ndarray, n: int) -> np.ndarray:
    """What each text's toxic words are worth; the many small chances of a long text don't add up."""
    return np.log1p(4 * np.bincount(text, np.where(p >= 0.1, p, 0), n))


def _toxic_words(words: list[list[str]], toxic: np.ndarray, odds: float = 8.0, least: float = 0.01,
                 evidence: float = 25.0) -> set[str]:
    """Words with a feature that is ``odds`` times as frequent in toxic examples as in others.

    The feature must occur in a share ``least`` of the toxic examples, and its
    log-likelihood ratio must reach ``evidence``: among many thousand words,
    some occur in a few toxic texts by chance.
    """
    counts = (Counter(), Counter())
    vocabulary: dict[str, list[int]] = {}
    for own, label in zip(words, toxic, strict=True):
        counts[int(label)].update({f for w in set(own) for f in vocabulary.setdefault(w, features(w))})
    n = toxic.sum(), len(toxic) - toxic.sum()
    marked = set()
    for f, k in counts[1].items():
        other = counts[0][f]
        expected = (k + other) * n[0] / len(toxic)
        ratio = 2 * (k * math.log(k / expected) + (other and other * math.log(other / (k + other - expected))))
        if k >= least * n[0] and k / n[0] > odds * other / n[1] and ratio >= evidence:
            marked.add(f)
    return {w for w, own in vocabulary.items() if marked.intersection(own)}


def train_tagger(texts: list[str], toxic: list[int], rate: float | None = None, steps: int = 40, window: int = 200) -> Tagger:
    """Fit the field on labelled texts; lines are read in windows of ``window`` words.

    ``rate`` is the share of toxic texts among those to be scored, by default
    that of the examples.

    Without examples of both kinds nothing is learned, and all texts score low.
    """
    distinct = dict(zip(texts, toxic, strict=True))
    texts, toxic = list(distinct), np.array(list(distinct.values()), bool)
    tagger = Tagger()
    if not len(toxic) or toxic.all() or not toxic.any():
        return tagger
    words = [list(map(sys.intern, WORD.findall(t.lower()))) for t in texts]  # each word is held once
    marked = _toxic_words(words, toxic)
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for own in words for w in own))}
    of_word = [features(w) for w in vocabulary]
    word = np.repeat(np.arange(len(of_word)), [len(f) for f in of_word])
    feature = np.array([f for own in of_word for f in own])
    token = np.array([vocabulary[w] for own in words for w in own])
    lengths = np.array([min(window, len(own) - a) for own in words for a in range(0, len(own), window)])
    is_marked = np.array([w in marked for w in vocabulary])
    tag = is_marked[token] & np.repeat(toxic, [len(own) for own in words])
    chains = Chains(lengths)
    first = np.zeros(len(token), bool)
    first[np.cumsum(lengths) - lengths] = True
    seen = np.bincount(2 * tag[:-1][~first[1:]] + tag[1:][~first[1:]], minlength=4).reshape(2, 2)

    weights, bias, change = np.zeros(FEATURES), tagger.bias, np.zeros((2, 2))
    speed = [np.full(FEATURES, 1e-3), 1e-3, np.full((2, 2), 1e-3)]
    for _ in range(steps):  # full gradient, with a step size for each weight
        worth = bias + np.bincount(word, weights[feature], len(of_word))
        p, pairs = chains.marginals(worth[token], change, with_pairs=True)
        miss = np.bincount(token, tag - p, len(of_word))
        slope = [np.bincount(feature, miss[word], FEATURES) - 0.05 * weights, miss.sum(), seen - pairs - 0.05 * change]
        speed = [s + g * g for s, g in zip(speed, slope, strict=True)]
        weights, bias, change = (x + g / np.sqrt(s) for x, g, s in zip((weights, bias, change), slope, speed, strict=True))
    tagger = Tagger(weights.astype(np.float32), float(bias), change)

    worth = tagger.bias + np.bincount(word, weights[feature], len(of_word))
    p, _ = chains.marginals(worth[token], change)
    text = np.repeat(np.arange(len(words)), [len(own) for own in words])
    x = _evidence(text, p, len(words))
    a, b = tagger.curve
    share = toxic.mean()
    weight = np.ones(len(toxic)) if rate is None else np.where(toxic, rate / share, (1 - rate) / (1 - share))
    for _ in range(2000):  # logistic curve over the examples, weighted to the wanted rate
        error = weight * (toxic - 1 / (1 + np.exp(-(a + b * x))))
        a, b = a + error.mean(), b + (error * x).mean()
    tagger.curve = float(a), float(max(b, 0.1))
    return tagger


def examples(docs: DataFrame, labels: DataFrame, most: int = 2000) -> tuple[list[str], list[int], float]:
    """At most ``most`` labelled texts, half of them toxic if there are enough, chosen by a hash of the id.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``
    (0 or 1; others are ignored).  Also returns the share of toxic ones among
    all labels.
    """
    chosen = None
    for value in (0, 1):
        part = labels.where(F.col("toxic") == value).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        chosen = part if chosen is None else chosen.union(part)
    rows = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "toxic").collect())
    rows.sort(key=lambda r: (r.doc_id, r.text))
    rate = labels.where("toxic in (0, 1)").agg(F.avg("toxic")).first()[0] or 0.0
    return [r.text for r in rows], [r.toxic for r in rows], rate


def toxicity(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` (``start``, ``stop`` character offsets) to every row.

    A null or empty text scores as one without toxic words.  Columns of these
    names are replaced; others stay.
    """
    docs = docs.drop("toxicity", "toxic_spans")
    span = T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType())])
    schema = T.StructType([*docs.schema, T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_spans", T.ArrayType(span))])
    return docs.mapInArrow(lambda batches: _score(batches, tagger), schema)


def _score(batches, tagger: Tagger):
    known: dict[str, float] = {}
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
    for whole in batches:
        for at in range(0, max(1, len(whole)), 1000):
            batch = whole.slice(at, 1000)
            texts = [t or "" for t in batch["text"].to_pylist()]
            lengths, worth, line_text = [], [], []
            if len(known) > CACHED_WORDS:
                known = {}
            for i, text in enumerate(texts):
                lines = [words for line in text.lower().split("\n") if (words := WORD.findall(line))]
                words = [w for line in lines for w in line]
                new = list({w for w in words if w not in known})
                known.update(zip(new, tagger.worths(new), strict=True))
                worth.append(np.fromiter(map(known.__getitem__, words), np.float64, len(words)))
                lengths += map(len, lines)
                line_text += [i] * len(lines)
            p = Chains(np.array(lengths, np.int64)).marginals(np.concatenate(worth), tagger.change)[0] if worth else np.zeros(0)
            text_of = np.repeat(np.array(line_text, np.int64), lengths)
            a, b = tagger.curve
            score = 1 / (1 + np.exp(-(a + b * _evidence(text_of, p, len(texts)))))
            spans: list[list[dict[str, int]]] = [[] for _ in texts]
            begin = np.searchsorted(text_of, np.arange(len(texts)))
            toxic = np.flatnonzero(p > 0.5)
            for i in np.unique(text_of[toxic]).tolist():
                wanted = set((toxic[text_of[toxic] == i] - begin[i]).tolist())
                number = 0
                place = 0
                for line in texts[i].split("\n"):
                    for m in WORD.finditer(line if len(line.lower()) == len(line) else line.lower()):
                        if number in wanted:
                            spans[i].append({"start": place + m.start(), "stop": place + m.end()})
                        number += 1
                    place += len(line) + 1
            yield batch.append_column("toxicity", pa.array(score, pa.float64())).append_column(
                "toxic_spans", pa.array(spans, spans_type))
