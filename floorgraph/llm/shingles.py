"""Word and shingle hashes of whole Arrow text columns.

Words are runs of bytes other than ASCII white space (space and 0x09 to
0x0D), with A-Z in lower case; other letters keep their case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text = text.fill_null("").cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    data = np.frombuffer(text.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and the place where each text's words begin."""
    data, offsets = _bytes(text)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = (data != 32) & ((data < 9) | (data > 13))
    edge = inside.copy()
    edge[1:] &= ~inside[:-1]
    starts_text = offsets[:-1][offsets[:-1] < len(data)]
    edge[starts_text] = inside[starts_text]
    start = np.flatnonzero(edge)
    # a word ends at white space or where the next text begins
    outside = ~inside
    outside[starts_text] = True
    stop = np.append(np.flatnonzero(outside), len(data))
    stop = stop[np.searchsorted(stop, start, "right")]
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * _powers(FACTOR, len(data)), out=total[1:])
    words = (total[stop] - total[start]) * _powers(INVERSE, len(data))[start]
    return mix(words + (stop - start).astype(np.uint64)), np.searchsorted(start, offsets)


def slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of texts that are short enough together to be hashed at once."""
    lengths = texts.cast(pa.large_string()).fill_null("")
    sizes = np.diff(np.frombuffer(lengths.buffers()[1], np.int64)[lengths.offset:lengths.offset + len(lengths) + 1])
    part = np.cumsum(sizes) // SLICE_BYTES if len(sizes) else sizes
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(sizes)]
    yield from zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)


def shingle_sets(texts: pa.Array, size: int, least_words: int = 1) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` words.

    A text of fewer words has its whole word sequence as its only shingle; a
    null text or one of fewer than ``least_words`` words has none.
    """
    for a, b in slices(texts):
        words, begin = word_hashes(texts.slice(a, b - a))
        runs = np.zeros(len(words), np.uint64)
        for i in range(min(size, len(words))):
            runs[:len(words) - i] += words[i:] * np.uint64(pow(INVERSE, 2 * i + 1, 2**64))
        runs = mix(runs)
        for x, y in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True):
            if y - x < max(1, least_words):
                yield runs[:0]
            elif y - x >= size:
                yield np.unique(runs[x:y - size + 1])
            else:
                own = sum(int(w) * pow(INVERSE, 2 * i + 1, 2**64) for i, w in enumerate(words[x:y])) + y - x
                yield mix(np.array([own % 2**64], np.uint64))
