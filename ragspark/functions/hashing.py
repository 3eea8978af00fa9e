"""Offline signed feature-hashing embedder (Weinberger et al., 2009).

For each token ``t`` (a maximal run of non-white-space characters, case and
accents kept) let ``h`` be the integer value of the first eight hex digits of
``md5(utf8(t))``. Component ``h mod dim`` gains +1 when ``floor(h / dim)`` is
even and -1 otherwise. The vector is the unnormalised sum; a text without
tokens maps to the zero vector. It is lexical, deterministic and needs no
model, which makes whole pipelines reproducible and checkable in SQL.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np

from ragspark.functions.text import TOKEN_RE


@lru_cache(maxsize=1 << 17)
def _token_hash(token: str) -> int:
    return int(hashlib.md5(token.encode("utf-8")).hexdigest()[:8], 16)


def hash_embed(texts: list[str | None], dim: int = 64) -> np.ndarray:
    """Embed a batch of texts; returns a ``(len(texts), dim)`` float32 matrix.

    The hashes of recent tokens are remembered from batch to batch, so repeated
    words cost a dictionary probe rather than an MD5.
    """
    token_lists = [TOKEN_RE.findall(t) if t else [] for t in texts]
    lengths = np.fromiter((len(t) for t in token_lists), dtype=np.int64, count=len(token_lists))
    if lengths.sum() == 0:
        return np.zeros((len(texts), dim), dtype=np.float32)
    hashes = np.fromiter((_token_hash(tok) for toks in token_lists for tok in toks), dtype=np.int64, count=lengths.sum())
    rows = np.repeat(np.arange(len(token_lists), dtype=np.int64), lengths)
    signs = np.where((hashes // dim) % 2 == 0, 1.0, -1.0)
    flat_index = rows * dim + hashes % dim
    summed = np.bincount(flat_index, weights=signs, minlength=len(token_lists) * dim)
    return summed.reshape(len(token_lists), dim).astype(np.float32)


class HashEmbedder:
    """Callable embedder ``list[str] -> list[list[float]]`` with a fixed dimension."""

    def __init__(self, dim: int = 64):
        self.dim = dim
        self.name = f"hash-md5-{dim}"

    def __call__(self, texts: list[str]) -> np.ndarray:
        return hash_embed(texts, self.dim)

    def __repr__(self) -> str:
        return f"HashEmbedder(dim={self.dim})"
