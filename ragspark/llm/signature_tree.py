"""Similar pairs of token sets by a dual walk over a tree of signatures, in NumPy.

A set's signature is a bitmap of its hashed tokens. Sets stand in order of size;
a node holds the OR of its children's bitmaps, their range of sizes, and how many
tokens at most share bits. Two nodes can only hold a similar pair when their
bitmaps have enough bits in common and their sizes are close enough; else the
walk leaves out everything below them.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
PAIRS = 1 << 16  # node pairs compared at a time


class _Groups:
    """Union-find over positions."""

    def __init__(self, n: int):
        self.parent = list(range(n))

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.parent[max(a, b)] = min(a, b)
        return a != b

    def all(self) -> np.ndarray:
        return np.fromiter(map(self.find, range(len(self.parent))), np.int64, len(self.parent))


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 64-bit words per set; about four bits per token of the largest set, 16,384 at most."""
    bits = 1 << min(14, max(7, int(4 * max(map(len, sets))).bit_length()))
    out = np.empty((len(sets), bits // 8), np.uint8)
    for i, s in enumerate(sets):
        row = np.zeros(bits, bool)
        row[(s >> np.uint64(17)) & np.uint64(bits - 1)] = True
        out[i] = np.packbits(row)
    return out.view(np.uint64)


def _levels(bitmaps: np.ndarray, sizes: np.ndarray) -> list[tuple]:
    """From leaves to root: bitmaps, smallest size, largest size, most tokens that share bits."""
    shared = sizes - np.bitwise_count(bitmaps).sum(1)
    levels = [(bitmaps, sizes, sizes, shared)]
    while len(levels[-1][0]) > 1:
        b, low, high, more = levels[-1]
        at = np.arange(0, len(b), FANOUT)
        levels.append((np.bitwise_or.reduceat(b, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at),
                       np.maximum.reduceat(more, at)))
    return levels


def similar_links(sets: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between similar sets that connect all that similar pairs connect.

    Sets are sorted arrays of distinct 64-bit tokens; a pair is similar when
    100 * intersection >= percent * union. A pair that earlier links already
    connect is left out, so n sets give fewer than n links. With ``sides`` (0 or
    1 per set) only pairs between the two sides are looked at.
    """
    order = sorted((i for i, s in enumerate(sets) if len(s)), key=lambda i: (len(sets[i]), int(sets[i][0])))
    if len(order) < 2:
        return []
    kept = [sets[i] for i in order]
    side = None if sides is None else np.asarray(sides)[order]
    levels = _levels(_bitmaps(kept), np.array([len(s) for s in kept]))
    groups, links = _Groups(len(kept)), []
    top = len(levels) - 1
    stack = [(top, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > PAIRS:
            stack += [(level, a[PAIRS:], b[PAIRS:])]
            a, b = a[:PAIRS], b[:PAIRS]
        bits, low, high, more = levels[level]
        if level == 0:
            keep = a < b
            if side is not None:
                keep &= side[a] != side[b]
            root = groups.all()
            keep &= root[a] != root[b]
            a, b = a[keep], b[keep]
        # A similar pair shares at least percent / (100 + percent) of both sizes added up.
        most = np.minimum(np.minimum(high[a], high[b]),
                          np.concatenate([np.bitwise_count(bits[a[i:i + 4096]] & bits[b[i:i + 4096]]).sum(1, dtype=np.int64)
                                          for i in range(0, len(a), 4096)] or [np.zeros(0, np.int64)])
                          + np.minimum(more[a], more[b]))
        keep = ((100 + percent) * most >= percent * (low[a] + low[b])) & (100 * high[a] >= percent * low[b]) & (
            100 * high[b] >= percent * low[a])
        a, b = a[keep], b[keep]
        if level:
            n = len(levels[level - 1][0])
            step = np.arange(FANOUT)
            a = (a[:, None] * FANOUT + np.repeat(step, FANOUT)).ravel()
            b = (b[:, None] * FANOUT + np.tile(step, FANOUT)).ravel()
            keep = (a <= b) & (b < n)
            if keep.any():
                stack.append((level - 1, a[keep], b[keep]))
            continue
        for i, j in zip(a.tolist(), b.tolist()):
            if groups.find(i) != groups.find(j):
                both = len(kept[i]) + len(kept[j])
                common = len(np.intersect1d(kept[i], kept[j], assume_unique=True))
                if 100 * common >= percent * (both - common):
                    groups.join(i, j)
                    links.append((order[i], order[j]))
    return links
