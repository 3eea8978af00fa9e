"""Words and word windows of whole texts as 64-bit hashes, computed in NumPy over Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Hashes are polynomials modulo 2**64, mixed at the
end; equal words have equal hashes, and different ones differ but for about one
pair in 2**64.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
CHUNK = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_STEP = 0xD6E8FEB86659FD93
_SPACES = np.zeros(256, bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_PLAIN = np.arange(1, 257, dtype=np.uint64)
_LOWER = _PLAIN.copy()
_LOWER[65:91] = _PLAIN[97:123]


@lru_cache(maxsize=8)
def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of ``base`` and of its inverse modulo 2**64."""
    up, down = np.full(n + 1, base, np.uint64), np.full(n + 1, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _range_sums(values: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of values[first:last] for each range, whatever its position."""
    size = 1 << max(13, int(len(values)).bit_length())
    up, down = _powers(base, size)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return (sums[last] - sums[first]) * down[first]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the offsets of each text (null is empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def small_batches(batches: Iterable[pa.RecordBatch], column: int = 1, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose texts hold some ``size`` bytes, or one text if it is longer."""
    for batch in batches:
        ends = text_bytes(batch.column(column))[1]
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
            yield batch.slice(first, last - first)
            first = last


def word_hashes(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each text's words.

    ``lower`` makes A-Z equal to a-z.
    """
    data, offsets = text_bytes(texts)
    inside = ~_SPACES[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    first, last = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    out = np.empty(len(first), np.uint64)
    letters = _LOWER if lower else _PLAIN
    at = 0
    while at < len(first):
        begin = first[at]
        stop = max(at + 1, int(np.searchsorted(last, begin + CHUNK, "right")))
        span = letters[data[begin:last[stop - 1]]]
        out[at:stop] = _range_sums(span, first[at:stop] - begin, last[at:stop] - begin, _BASE)
        at = stop
    return mix(out), np.searchsorted(first, offsets)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every window of ``size`` words in a row; the i-th starts at word i."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(n, np.uint64)
    for at in range(0, n, CHUNK):
        part = words[at:at + CHUNK + size - 1]
        first = np.arange(len(part) - size + 1)
        out[at:at + CHUNK] = _range_sums(part, first, first + size, _STEP)
    return mix(out)


def shingle_sets(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``size``-word shingles in ascending order, and their offsets.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    counts = np.diff(offsets)
    full = window_hashes(words, size)
    sets = []
    for first, n in zip(offsets[:-1].tolist(), counts.tolist()):
        if n >= size:
            values = np.sort(full[first:first + n - size + 1])
            new = np.empty(len(values), bool)
            new[0] = True
            np.not_equal(values[1:], values[:-1], out=new[1:])
            sets.append(values[new])
        elif n:
            sets.append(mix(_range_sums(words[first:first + n], np.array([0]), np.array([n]), _STEP) ^ np.uint64(n)))
        else:
            sets.append(full[:0])
    return np.concatenate([full[:0], *sets]), np.cumsum([0, *map(len, sets)])
