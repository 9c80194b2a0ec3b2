"""Score texts for quality from their statistics with a kernel classifier.

Every text becomes a few numbers: how long it is, what its characters are, how
often its words and lines repeat.  Random Fourier features stand in for a
Gaussian kernel over these numbers, so the classifier is a ridge regression.
Its normal equations are sums over rows: each task adds up its own, and only the
sums are solved on the driver.  They are kept apart by fold, which gives
every labelled text a score by a model that hasn't seen it; from these scores
isotonic regression learns how a score becomes a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorgraph.llm.near_duplicates import saved

WAVES, FOLDS = 256, 5
#: Scores are calibrated in steps of a thousandth between these bounds.
LOWEST, HIGHEST, STEPS = -0.5, 1.5, 2000

# Character classes by UTF-8 byte; bytes from 128 on belong to letters outside ASCII.
_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    "digits": b"0123456789",
    "marks": b".,;:'\"-?",
    "lines": b"\n",
}
_CLASS_OF = np.zeros((256, len(_CLASSES) + 1))
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS_OF[list(_members), _i] = 1
_CLASS_OF[[b for b in range(33, 127) if not _CLASS_OF[b].any()], -1] = 1  # all other signs
STATISTICS = len(_CLASSES) + 7


def statistics(text: str | None) -> list[float]:
    """Numbers that describe a text of any length; a null text counts as an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = (text or "").split(), (text or "").split("\n")
    size, n = max(len(data), 1), max(len(words), 1)
    classes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ _CLASS_OF / size
    again = sum(map(str.__eq__, words, words[1:]))
    # Long texts repeat words anyway, so distinct words are held against the square root of their number.
    return [*np.sqrt(classes), np.log1p(len(data)), np.log1p(n), np.log(size / n), len(set(words)) / n ** 0.5 / 10,
            again / n, 1 - len(set(lines)) / len(lines)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the ``statistics`` of every whole text."""
    schema = pa.schema([("doc_id", pa.int64()), ("statistics", pa.list_(pa.float64()))])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], [statistics(t.as_py()) for t in batch["text"]]], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(measure, "doc_id long, statistics array<double>")


@dataclass
class Scorer:
    """A trained classifier: how statistics are scaled, the random waves, a weight for each, and the calibration."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def waves(self, x: np.ndarray) -> np.ndarray:
        """Random Fourier features of rows of statistics, and a constant."""
        rng = np.random.default_rng(0)
        # Frequencies of a Gaussian kernel whose width is the usual distance of two texts.
        frequency = rng.normal(size=(x.shape[1], WAVES)) / np.sqrt(2 * x.shape[1])
        near = np.clip((x - self.centre) / self.spread, -10, 10)
        return np.c_[np.cos(near @ frequency + rng.uniform(0, 2 * np.pi, WAVES)), np.ones(len(x))]

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probabilities that rows of statistics belong to good texts."""
        return np.clip(np.interp(self.waves(x) @ self.weights, self.steps, self.chances), 0, 1)


def _matrix(batch: pa.RecordBatch | pa.Table, name: str) -> np.ndarray:
    return np.array(batch[name].to_pylist(), np.float64).reshape(len(batch), -1)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising values nearest to ``values`` by weighted squares: neighbours that fall are pooled."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights, strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            u = pools[-1]
            pools[-1] = [(u[0] * u[1] + v * w) / (u[1] + w), u[1] + w, u[2] + n]
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _normal_equations(examples: DataFrame, scorer: Scorer) -> np.ndarray:
    """Per fold, the summed products of all features with each other and with the label.

    Every task sends one row per fold and feature, which Spark adds up by
    feature, so the driver gets a table of fixed size.
    """
    schema = "fold int, feature int, sums array<double>"
    arrow = pa.schema([("fold", pa.int32()), ("feature", pa.int32()), ("sums", pa.list_(pa.float64()))])

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, WAVES + 1, WAVES + 2))
        for batch in batches:
            x, label, fold = scorer.waves(_matrix(batch, "statistics")), _matrix(batch, "label"), batch["fold"].to_numpy()
            for k in range(FOLDS):
                total[k] += x[fold == k].T @ np.c_[x, label][fold == k]
        if total.any():
            fold, feature = np.divmod(np.arange(FOLDS * (WAVES + 1)), WAVES + 1)
            yield pa.record_batch([fold, feature, total.reshape(len(fold), -1).tolist()], schema=arrow)

    def add(rows: pa.Table) -> pa.Table:
        return pa.table([rows["fold"][:1], rows["feature"][:1], [_matrix(rows, "sums").sum(axis=0).tolist()]], schema=arrow)

    total = np.zeros((FOLDS, WAVES + 1, WAVES + 2))
    for r in examples.mapInArrow(partial, schema).groupBy("fold", "feature").applyInArrow(add, schema).toLocalIterator():
        total[r.fold, r.feature] = r.sums
    return total


def _solve(sums: np.ndarray, ridge: float) -> np.ndarray:
    rows = max(sums[-1, -2], 1.0)
    return np.linalg.solve(sums[:, :-1] + ridge * rows * np.eye(len(sums)), sums[:, -1])


def train_scorer(measured: DataFrame, labels: DataFrame, ridge: float = 1e-5) -> Scorer:
    """Learn from all texts of ``measured`` (see ``document_statistics``) that ``labels`` names by ``doc_id, label``.

    A label is 1 for good texts and 0 for others; null labels are ignored.
    Without any label every text scores one half.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("double").alias("label")).where("label is not null")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).cast("int")
    examples = saved(measured.join(known, "doc_id").select("statistics", "label", fold.alias("fold")), "labelled-statistics")
    columns = [F.col("statistics")[i] for i in range(STATISTICS)]
    moments = examples.agg(F.count("*"), *[F.avg(c) for c in columns], *[F.stddev_pop(c) for c in columns]).first()
    if not moments[0]:
        return Scorer(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(WAVES + 1), np.zeros(1), np.full(1, 0.5))
    spread = np.array(moments[1 + STATISTICS:])
    scorer = Scorer(np.array(moments[1:1 + STATISTICS]), np.where(spread > 1e-9, spread, 1.0), np.zeros(0), np.zeros(0), np.zeros(0))
    sums = _normal_equations(examples, scorer)
    scorer.weights = _solve(sums.sum(axis=0), ridge)
    unseen = np.array([_solve(sums.sum(axis=0) - own, ridge) for own in sums])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = (scorer.waves(_matrix(batch, "statistics")) * unseen[batch["fold"].to_numpy()]).sum(axis=1)
            step = np.round((np.clip(score, LOWEST, HIGHEST) - LOWEST) / (HIGHEST - LOWEST) * STEPS).astype(np.int32)
            yield pa.record_batch([pa.array(step), batch["label"]], names=["step", "label"])

    placed = examples.mapInArrow(place, "step int, label double").groupBy("step").agg(F.avg("label"), F.count("*")).orderBy("step")
    step, share, n = np.array([tuple(r) for r in placed.collect()], np.float64).T  # at most STEPS + 1 rows
    scorer.steps = LOWEST + step * (HIGHEST - LOWEST) / STEPS
    scorer.chances = isotonic(share, n)
    return scorer


def quality(measured: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id`` and ``quality`` from 0 to 1 of every row of ``measured``.

    Empty and null texts are scored like all others, and repeated rows keep
    their number.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], scorer.scores(_matrix(batch, "statistics"))], names=["doc_id", "quality"])

    return measured.mapInArrow(score, "doc_id long, quality double")
