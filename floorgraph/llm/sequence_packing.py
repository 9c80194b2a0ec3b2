"""Turn documents into token pieces and pack these into few fixed-length sequences.

Packing looks at the number of pieces of each length only, which is a table of
at most ``capacity`` rows however large the corpus is.  A configuration linear
program over that histogram is solved by multiplicative weights: lengths that
are not yet placed weigh more, and a knapsack dynamic program finds the filling
of one sequence that is worth most.  The solution is rounded to whole sequences
with some room left, which best fit closes with the other pieces.
"""

from __future__ import annotations

import bisect
import functools
import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floorgraph.llm.near_duplicates import saved
from floorgraph.llm.parts import shuffle_partitions

REMEMBERED_WORDS = 400_000
STEPS = 256  # lengths that the linear program tells apart
FILLED, SMALL = 0.85, 3  # how full it makes sequences, and the steps of pieces that it leaves for the last gaps
SPARED = (0.35, 0.5, 0.65, 0.8)  # shares of all other pieces that it leaves too, the first that costs no sequence
COVERED = 3
Filling = tuple[tuple[int, int], ...]  # (length, copies) of the pieces in one sequence


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of recent words.

    For tokenizers that ignore case and never join the parts of a text that a
    blank or a line feed separates.  Ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        from tokenizers import Tokenizer

        self.encode = Tokenizer.from_file(path).encode
        self.remembered = remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self.recent) > self.remembered:
            self.recent, self.older = {}, self.recent
        parts = list(map(self.recent.get, words))
        for i, part in enumerate(parts):
            if part is None:
                parts[i] = self.ids(words[i])
        return b"".join(parts)

    def ids(self, word: str) -> bytes:
        """Ids of a word that isn't among the recent ones.

        A full stop or comma after a letter is a token of its own, and plain
        capitals count as small letters, so the rest may be known.
        """
        found = self.recent.get(word)
        if found is None:
            found = self.older.get(word)
        if found is None and word[-1:] in (".", ",") and word[-2:-1].isalpha():
            found = self.ids(word[:-1]) + self.ids(word[-1])
        if found is None and word.isascii() and word.isalpha() and not word.islower():
            found = self.ids(word.lower())
        if found is None:
            found = np.array(self.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self.recent[word] = found
        return found


@functools.cache
def word_tokenizer(path: str, remembered: int) -> WordTokenizer:
    """One tokenizer per worker process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path, remembered)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, remembered: int = REMEMBERED_WORDS) -> DataFrame:
    """Tokenize each text, add ``end_id`` and cut only what is longer than ``capacity``.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``piece`` (from
    0), ``start`` (the document's ids before the piece), ``length`` and
    ``ids``, the little-endian unsigned 32-bit token ids.  A null text counts
    as empty and gives ``end_id`` alone.  ``tokenizer`` is the path of a
    tokenizer file that every worker can read.  Every worker remembers the ids of
    ``remembered`` to twice as many words, at about 200 bytes each; with fewer
    it takes longer.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches):
        encode = word_tokenizer(tokenizer, remembered)
        for batch in batches:
            for at in range(0, len(batch), 500):
                out: dict[str, list] = {name: [] for name in ("doc_id", "piece", "start", "length", "ids")}
                for doc_id, text in zip(batch["doc_id"][at:at + 500].to_pylist(), batch["text"][at:at + 500], strict=True):
                    ids = encode(text.as_py() or "") + end
                    for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[start:start + 4 * capacity]
                        for name, value in zip(out, (doc_id, piece, start // 4, len(part) // 4, part), strict=True):
                            out[name].append(value)
                yield pa.record_batch([pa.array(out["doc_id"], pa.int64()), pa.array(out["piece"], pa.int32()),
                                       pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()),
                                       pa.array(out["ids"], pa.binary())], names=list(out))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def most_valuable(lengths: np.ndarray, values: np.ndarray, capacity: int) -> dict[int, int]:
    """Knapsack with repetition: copies by position in ``lengths`` of the filling worth most.

    ``lengths`` is ascending.
    """
    best = np.zeros(capacity + 1)
    last = np.full(capacity + 1, -1)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), "right")
    for room in range(int(lengths[0]), capacity + 1):
        worth = best[room - lengths[:fits[room]]] + values[:fits[room]]
        i = int(worth.argmax())
        best[room], last[room] = worth[i], i
    copies: dict[int, int] = {}
    room = capacity
    while last[room] >= 0:
        i = int(last[room])
        copies[i] = copies.get(i, 0) + 1
        room -= int(lengths[i])
    return copies


def linear_program(lengths: np.ndarray, counts: np.ndarray, capacity: int, rate: float = 4.0) -> list[tuple[dict[int, int], float]]:
    """Fractional uses of fillings that place each length about as often as it occurs.

    Rounds go on until pieces are placed ``COVERED`` times over on
    average, and all uses are scaled down by that.
    """
    covered = np.zeros(len(lengths))
    uses: dict[tuple, float] = {}
    while counts @ covered < COVERED * counts.sum():
        # a placed share makes a length cheaper; the value per token is what the program's dual says
        values = lengths * np.exp(-rate * (covered - covered.min()))
        copies = most_valuable(lengths, values, capacity)
        which, number = np.array(list(copies)), np.array(list(copies.values()))
        times = float((counts[which] / number).min())
        covered[which] += times * number / counts[which]
        filling = tuple(sorted(copies.items()))
        uses[filling] = uses.get(filling, 0.0) + times
    return [(dict(filling), times * counts.sum() / (counts @ covered)) for filling, times in uses.items()]


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int, begun: Iterable[tuple[Filling, int]] = ()) -> list[tuple[Filling, int]]:
    """Best-fit decreasing over a histogram, into sequences already begun and new ones; equal sequences are handled together."""
    by_room: dict[int, list[list]] = {}
    rooms: list[int] = []

    def put(filling: Filling, number: int, room: int) -> None:
        if room not in by_room:
            by_room[room] = []
            bisect.insort(rooms, room)
        by_room[room].append([filling, number])

    for filling, number in begun:
        put(filling, number, capacity - sum(length * copies for length, copies in filling))
    for length, left in zip(lengths[::-1].tolist(), counts[::-1].tolist(), strict=True):
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if left >= each:
                    put(((length, each),), left // each, capacity - each * length)
                if left % each:
                    put(((length, left % each),), 1, capacity - left % each * length)
                break
            room = rooms[at]
            filling, number = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
            each = min(room // length, left)
            used = min(number, left // each)
            put((*filling, (length, each)), used, room - each * length)
            if number > used:
                put(filling, number - used, room)
            left -= each * used
    return [(filling, number) for groups in by_room.values() for filling, number in groups]


def _with_lengths(slots: list[list[list[int]]]) -> Iterator[tuple[Filling, int]]:
    """Fillings from one list of ``[length, pieces]`` for each place in them; all lists have equally many pieces."""
    while slots[0]:
        number = min(runs[-1][1] for runs in slots)
        yield tuple(Counter(runs[-1][0] for runs in slots).items()), number
        for runs in slots:
            runs[-1][1] -= number
            if not runs[-1][1]:
                runs.pop()


def program_fillings(lengths: np.ndarray, counts: np.ndarray, capacity: int, spared: float) -> list[tuple[Filling, int]]:
    """Sequences that the linear program fills up to ``FILLED``, without the share ``spared`` of each length.

    The program sees lengths rounded up to steps of the capacity.
    """
    step = -(-capacity // STEPS)
    room = int(capacity * FILLED) // step
    kinds = -(-lengths // step)
    stock: dict[int, list[list[int]]] = {}
    for kind, length, count in zip(kinds.tolist(), lengths.tolist(), (counts - np.ceil(counts * spared).astype(np.int64)).tolist(), strict=True):
        if SMALL < kind <= room and count:
            stock.setdefault(kind, []).append([length, count])
    sizes = np.array(sorted(stock), np.int64)
    amount = np.array([sum(n for _, n in stock[k]) for k in sizes.tolist()], np.int64)
    left, begun = amount.copy(), []

    def taken(kind: int, number: int) -> list[list[int]]:
        runs = []
        while number:
            length, there = stock[kind][-1]
            runs.append([length, min(there, number)])
            number -= runs[-1][1]
            stock[kind][-1][1] -= runs[-1][1]
            if not stock[kind][-1][1]:
                stock[kind].pop()
        return runs

    for copies, times in linear_program(sizes, amount, room) if len(sizes) else []:
        if whole := min(math.ceil(times), *(int(left[i]) // n for i, n in copies.items())):
            for i, n in copies.items():
                left[i] -= n * whole
            begun += _with_lengths([taken(int(sizes[i]), whole) for i, n in copies.items() for _ in range(n)])
    return begun


def fillings(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[Filling, int]]:
    """How many sequences to fill in which way so that every piece has its place.

    Best fit closes the sequences of the linear program with the pieces left
    over.  Where these don't suffice to fill all gaps, the program leaves more.
    """
    alone = best_fit(lengths, counts, capacity)
    for spared in SPARED:
        begun = program_fillings(lengths, counts, capacity, spared)
        left = dict(zip(lengths.tolist(), counts.tolist(), strict=True))
        for filling, number in begun:
            for length, copies in filling:
                left[length] -= copies * number
        rest = np.array(list(left.values()), np.int64)
        found = best_fit(lengths[rest > 0], rest[rest > 0], capacity, begun)
        if sum(number for _, number in found) <= sum(number for _, number in alone):
            return found
    return alone


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Give every piece a place in a sequence of at most ``capacity`` tokens.

    ``pieces`` has a ``length`` from 1 to ``capacity``; its other columns are
    kept.  Adds ``sequence_id`` and ``offset``; the pieces of a sequence follow
    each other without gaps from offset 0.  Pieces of the same length are
    interchangeable, so their places go by a hash of the row.
    """
    salts = shuffle_partitions(pieces.sparkSession)
    pieces = saved(pieces, "pieces")
    mixed = F.xxhash64(*[F.col(f"`{c}`") for c in pieces.columns])
    pieces = pieces.withColumn("_order", mixed).withColumn("_salt", F.pmod("_order", F.lit(salts)))
    by_salt = pieces.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    before = by_salt.select("length", "_salt", (F.sum("_n").over(W.partitionBy("length").orderBy("_salt")) - F.col("_n"))
                            .alias("_before"))
    histogram = np.array(sorted(map(tuple, by_salt.groupBy("length").agg(F.sum("_n")).collect())), np.int64).reshape(-1, 2)
    if len(histogram) and not 1 <= histogram[0, 0] <= histogram[-1, 0] <= capacity:
        raise ValueError(f"lengths must be from 1 to {capacity}")

    # for each length, which of its pieces begin a new stretch of equal places
    taken: dict[int, int] = {}
    plan, sequence = [], 0
    for filling, number in fillings(histogram[:, 0], histogram[:, 1], capacity):
        offset = 0
        for length, copies in filling:
            first = taken.get(length, 0)
            plan.append((length, first, copies, sequence, offset))
            taken[length] = first + copies * number
            offset += length * copies
        sequence += number
    plan = np.array(sorted(plan), np.int64).reshape(-1, 5)
    key = plan[:, 0] << 48 | plan[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["_rank"].to_numpy()
            at = np.searchsorted(key, length << 48 | rank, "right") - 1
            _, first, copies, sequence, offset = plan[at].T
            rest = rank - first
            yield batch.drop_columns(["_rank"]).append_column("sequence_id", pa.array(sequence + rest // copies)).append_column(
                "offset", pa.array(offset + rest % copies * length))

    rank = F.row_number().over(W.partitionBy("length", "_salt").orderBy("_order")) - 1 + F.col("_before")
    ranked = pieces.join(before, ["length", "_salt"]).withColumn("_rank", rank.cast("long"))
    kept = [c for c in pieces.columns if c not in ("_order", "_salt")]
    schema = T.StructType([f for f in pieces.schema if f.name in kept] + [
        T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.select(*[F.col(f"`{c}`") for c in kept], "_rank").mapInArrow(place, schema)
