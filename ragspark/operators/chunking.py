"""Chunkers: cut texts into overlapping pieces of bounded token count.

``chunk_tokens`` cuts windows of ``size`` tokens with stride ``size - overlap``;
each window's text is the original substring from its first token to its
last, inner white space kept. Finding token spans is a regex scan of each
text, which Python's engine does about ten times faster than the JVM's
``regexp_extract_all`` on long texts, so both chunkers run as small helpers
over Arrow batches while Spark spreads the texts over tasks.

``chunk_sentences`` packs whole sentences greedily up to ``size`` tokens and
repeats whole trailing sentences (at most ``overlap`` tokens) at the start of
the next chunk. Packing is a sequential fold within one text, so it runs as a
small Python helper inside ``mapInPandas``; Spark spreads the texts.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragspark.functions.text import TOKEN_RE
from ragspark.operators.partitioning import balanced


def _check(size: int, overlap: int) -> None:
    if size <= 0 or overlap < 0 or overlap >= size:
        raise ValueError(f"chunk overlap ({overlap}) must be below chunk size ({size})")


def chunk_tokens(df: DataFrame, text_col: str = "text", size: int = 512, overlap: int = 20,
                 keep: list[str] | None = None) -> DataFrame:
    """Explode each row into token windows.

    Output: the ``keep`` columns (default: all but ``text_col``), ``chunk_no``
    (int, from 0), ``n_tokens`` (int) and ``text``. Texts without tokens give
    no chunks. Window j covers tokens ``j * (size - overlap)`` up to
    ``min(j * (size - overlap) + size, n) - 1``; its text runs from the first
    character of its first token to the last character of its last token.
    """
    _check(size, overlap)
    return _explode_chunks(df, text_col, keep, lambda text: window_spans(text, size, overlap))


def window_spans(text: str | None, size: int, overlap: int) -> list[tuple[int, int, int]]:
    """(first_char, end_char, n_tokens) of each token window of ``text``."""
    if not text:
        return []
    toks = [(m.start(), m.end()) for m in TOKEN_RE.finditer(text)]
    stride = size - overlap
    out = []
    for j in range(window_count(len(toks), size, overlap)):
        first = j * stride
        last = min(first + size, len(toks)) - 1
        out.append((toks[first][0], toks[last][1], last - first + 1))
    return out


def _explode_chunks(df: DataFrame, text_col: str, keep: list[str] | None, spans) -> DataFrame:
    """One row per span of each text: ``keep`` columns, ``chunk_no``, ``n_tokens`` and the span's text.

    Cutting is a per-text scan, run in Arrow batches; Spark spreads the texts.
    """
    keep = [c for c in (keep if keep is not None else df.columns) if c != text_col]
    src = balanced(df.select(*keep, F.col(text_col).alias("_text")))
    key_fields = [f for f in src.schema.fields if f.name in keep]
    out_schema = T.StructType(key_fields + [
        T.StructField("chunk_no", T.IntegerType()),
        T.StructField("n_tokens", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ])

    def split_batches(batches):
        for pdf in batches:
            rows = {c: [] for c in keep}
            nos, counts, texts = [], [], []
            columns = {c: pdf[c].tolist() for c in pdf.columns}
            for i, text in enumerate(columns["_text"]):
                for no, (start, end, n) in enumerate(spans(text)):
                    for c in keep:
                        rows[c].append(columns[c][i])
                    nos.append(no)
                    counts.append(n)
                    texts.append(text[start:end])
            if not nos:
                continue
            out = pd.DataFrame({**rows, "chunk_no": pd.Series(nos, dtype="int32"),
                                "n_tokens": pd.Series(counts, dtype="int32"), "text": pd.Series(texts, dtype=object)})
            yield out[[f.name for f in out_schema.fields]]

    return src.mapInPandas(split_batches, out_schema)


def window_count(n: int, size: int, overlap: int) -> int:
    """Number of token windows for a text of ``n`` tokens."""
    if n == 0:
        return 0
    return 1 + math.ceil(max(0, n - size) / (size - overlap))


def sentence_spans(text: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Token character spans and sentences as inclusive token-index ranges.

    A sentence ends after a token ending in ``.``, ``!`` or ``?`` (a token is
    always followed by white space or the end), before a blank line, and at
    the end of the text.
    """
    toks = [(m.start(), m.end()) for m in TOKEN_RE.finditer(text)]
    sentences = []
    first = 0
    for i, (_, end) in enumerate(toks):
        boundary = text[end - 1] in ".!?" or i == len(toks) - 1
        if not boundary and text.count("\n", end, toks[i + 1][0]) >= 2:
            boundary = True
        if boundary:
            sentences.append((first, i))
            first = i + 1
    return toks, sentences


def pack_sentences(text: str | None, size: int = 512, overlap: int = 50) -> list[tuple[int, int, int]]:
    """Greedy sentence packing; returns (first_char, end_char, n_tokens) per chunk."""
    if not text:
        return []
    toks, sentences = sentence_spans(text)
    stride = size - overlap
    ranges: list[tuple[int, int]] = []
    current: list[int] = []
    current_len = 0

    def length(s: int) -> int:
        return sentences[s][1] - sentences[s][0] + 1

    for s, (a, b) in enumerate(sentences):
        n = b - a + 1
        if n > size:
            if current:
                ranges.append((sentences[current[0]][0], sentences[current[-1]][1]))
            current, current_len = [], 0
            start = a
            while True:
                stop = min(start + size, b + 1) - 1
                ranges.append((start, stop))
                if stop == b:
                    break
                start += stride
            continue
        if current_len + n <= size:
            current.append(s)
            current_len += n
            continue
        ranges.append((sentences[current[0]][0], sentences[current[-1]][1]))
        carried: list[int] = []
        carried_len = 0
        for prev in reversed(current):
            m = length(prev)
            if carried_len + m > overlap or carried_len + m + n > size:
                break
            carried.insert(0, prev)
            carried_len += m
        current = carried + [s]
        current_len = carried_len + n
    if current:
        ranges.append((sentences[current[0]][0], sentences[current[-1]][1]))
    return [(toks[a][0], toks[b][1], b - a + 1) for a, b in ranges]


def chunk_sentences(df: DataFrame, text_col: str = "text", size: int = 512, overlap: int = 50,
                    keep: list[str] | None = None) -> DataFrame:
    """Explode each row into sentence-packed chunks (``chunk_no``, ``n_tokens``, ``text``)."""
    _check(size, overlap)
    return _explode_chunks(df, text_col, keep, lambda text: pack_sentences(text, size, overlap))
