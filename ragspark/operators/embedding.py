"""Embedding operators: a pluggable embedder applied to a text column.

An embedder is any callable ``list[str] -> sequence of vectors`` with a
``dim`` attribute. It runs inside Arrow-batched pandas UDFs; each Arrow batch
is cut again into requests of ``batch_size`` texts, the unit a remote model
accepts. A request that raises is retried up to ``retries`` times; a request
that still fails, returns the wrong number of vectors or vectors of the wrong
length marks its rows with an error instead of failing the job.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragspark.functions.hashing import HashEmbedder
from ragspark.operators.partitioning import balanced

EMBED_RESULT = "struct<embedding:array<float>,error:string>"

DEFAULT_EMBEDDER = HashEmbedder(64)


def embedder_named(name: str) -> HashEmbedder:
    """The embedder that a collection's settings name; only the offline ones are known by name."""
    known = re.fullmatch(r"hash-md5-(\d+)", name)
    if not known:
        raise ValueError(f"pass the embedder {name!r} of the collection")
    return HashEmbedder(int(known[1]))


def _call_with_retries(fn: Callable, payload, retries: int, backoff: float):
    attempt = 0
    while True:
        try:
            return fn(payload), None
        except Exception as exc:
            attempt += 1
            if attempt > retries:
                return None, f"{type(exc).__name__}: {exc}"
            time.sleep(backoff * attempt)


def embed_batch(texts: Sequence[str | None], embedder, batch_size: int, retries: int = 2,
                backoff: float = 0.0) -> tuple[list, list]:
    """Embed ``texts`` in requests of ``batch_size``; returns (vectors, errors)."""
    dim = getattr(embedder, "dim", None)
    vectors: list = [None] * len(texts)
    errors: list = [None] * len(texts)
    for start in range(0, len(texts), batch_size):
        chunk = ["" if t is None else t for t in texts[start:start + batch_size]]
        result, error = _call_with_retries(embedder, chunk, retries, backoff)
        if error is None:
            result = list(result)
            if len(result) != len(chunk):
                error = f"expected {len(chunk)} vectors, got {len(result)}"
        for i in range(len(chunk)):
            if error is not None:
                errors[start + i] = error
                continue
            vec = np.asarray(result[i], dtype=np.float32)
            if vec.ndim != 1 or vec.size == 0 or (dim is not None and vec.size != dim):
                errors[start + i] = f"vector of length {vec.size}"
            elif not np.all(np.isfinite(vec)):
                errors[start + i] = "non-finite vector"
            else:
                vectors[start + i] = vec
    return vectors, errors


def embed_result_udf(embedder=DEFAULT_EMBEDDER, batch_size: int = 16, retries: int = 2):
    """Pandas UDF text -> struct(embedding, error)."""

    @F.pandas_udf(EMBED_RESULT)
    def _embed(texts: pd.Series) -> pd.DataFrame:
        vectors, errors = embed_batch(texts.tolist(), embedder, batch_size, retries)
        return pd.DataFrame({"embedding": vectors, "error": errors})

    return _embed


def embed(df: DataFrame, text_col: str = "text", out_col: str = "embedding", embedder=DEFAULT_EMBEDDER,
          batch_size: int = 16, key: str | None = None, keep_errors: bool = False) -> DataFrame:
    """Add ``out_col`` holding the vector of ``text_col``.

    With ``keep_errors`` an ``embed_error`` column carries the failure of rows
    whose vector is null; otherwise failed rows keep a null vector.
    """
    src = balanced(df, key)
    result = embed_result_udf(embedder, batch_size)(F.col(text_col))
    out = src.withColumn("_embedded", result)
    out = out.withColumn(out_col, F.col("_embedded.embedding"))
    if keep_errors:
        out = out.withColumn("embed_error", F.col("_embedded.error"))
    return out.drop("_embedded")
