"""Static range asymmetric numeral system (rANS) coding of token ids in NumPy.

One frequency table serves many blocks. A block interleaves up to 4096 coder
states ("lanes"): symbol i belongs to lane i mod lanes, so NumPy advances all
lanes at once. Each block keeps its own final states and checksum, so any block
can be decoded alone.
"""

from __future__ import annotations

import zlib

import numpy as np

PRECISION = 20  # frequencies of a table add up to 2**20; it bounds the number of distinct ids
MAX_LANES = 4096
STEPS = 64  # symbols a lane has at least, where there are enough
DAMAGED = "a block of token ids doesn't match its checksum"
_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)
_BITS = np.uint64(PRECISION)
_MASK = np.uint64((1 << PRECISION) - 1)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids of ``ids`` and their frequencies, scaled to add up to 2**20."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    total = 1 << PRECISION
    if len(symbols) > total:
        raise ValueError(f"more than {total} distinct ids in one table")
    if not len(symbols):
        return symbols.astype(np.uint32), np.zeros(0, np.uint32)
    share = counts[symbols] * (total - len(symbols)) // counts.sum()
    freqs = share + 1
    freqs[np.argmax(freqs)] += total - freqs.sum()
    return symbols.astype(np.uint32), freqs.astype(np.uint32)


def encode(ids: np.ndarray, symbols: np.ndarray, freqs: np.ndarray) -> dict:
    """One block: the ids' count, lanes, final states, 32-bit words and checksum."""
    n = len(ids)
    lanes = int(min(MAX_LANES, max(1, n // STEPS)))
    rank = np.searchsorted(symbols, ids)
    freq = freqs.astype(np.uint64)
    below = np.cumsum(freq) - freq
    state = np.full(lanes, _LOW, np.uint64)
    limit = freq << np.uint64(63 - PRECISION)
    chunks = []
    for at in range((n - 1) // lanes * lanes, -1, -lanes) if n else ():
        r = rank[at:at + lanes]
        x, f = state[:len(r)], freq[r]
        full = x >= limit[r]
        chunks.append(x[full].astype("<u4"))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        state[:len(r)] = (whole << _BITS) + (x - whole * f) + below[r]
    words = np.concatenate([np.zeros(0, "<u4"), *chunks[::-1]])
    return {"n": n, "lanes": lanes, "states": state.astype("<u8").tobytes(), "words": words.tobytes(),
            "crc32": zlib.crc32(ids.astype("<u4").tobytes())}


class Decoder:
    """Decodes the blocks that share one frequency table."""

    def __init__(self, symbols: np.ndarray, freqs: np.ndarray):
        freq = freqs.astype(np.uint64)
        self.symbols, self.freq, self.below = symbols, freq, np.cumsum(freq) - freq
        self.rank = np.repeat(np.arange(len(freqs), dtype=np.uint32), freqs)

    def decode(self, block: dict) -> np.ndarray:
        """The ids of a block; fails when they don't match its checksum."""
        n, lanes = block["n"], block["lanes"]
        state = np.frombuffer(block["states"], "<u8").copy()
        words = np.frombuffer(block["words"], "<u4")
        out, read = np.empty(n, np.uint32), 0
        for at in range(0, n, lanes):
            x = state[:min(lanes, n - at)]
            slot = x & _MASK
            r = self.rank[slot]
            out[at:at + lanes] = self.symbols[r]
            x = self.freq[r] * (x >> _BITS) + slot - self.below[r]
            low = np.flatnonzero(x < _LOW)
            if read + len(low) > len(words):
                raise ValueError(DAMAGED)
            x[low] = (x[low] << _WORD) | words[read:read + len(low)]
            read += len(low)
            state[:len(x)] = x
        if zlib.crc32(out.astype("<u4").tobytes()) != block["crc32"]:
            raise ValueError(DAMAGED)
        return out
