"""Hand-written edge cases: search bounds and ties, bad vectors, snippet cuts, repeated batches."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ragspark.functions.text import snippet
from ragspark.operators import collection as coll
from ragspark.operators.embedding import embed_batch
from ragspark.operators.retrieval import nearest

QUERY = "query_id string, collection string, metric string, dimension int, embedding array<float>"
ENTRY = "collection string, chunk_id string, doc_id string, embedding array<float>"


def _search(spark, queries, entries, k=3):
    q = spark.createDataFrame(queries, QUERY)
    e = spark.createDataFrame(entries, ENTRY)
    rows = nearest(q, e, k=k, entry_cols=["doc_id"], order_cols=["chunk_id"]).collect()
    return sorted((r.query_id, r.rank, r.chunk_id) for r in rows)


def test_empty_collection_and_k_above_size(spark):
    queries = [("q1", "a", "cosine", 2, [1.0, 0.0]), ("q2", "b", "cosine", 2, [1.0, 0.0])]
    entries = [("a", "x", "d", [1.0, 0.0]), ("a", "y", "d", [0.0, 1.0])]
    assert _search(spark, queries, entries, k=5) == [("q1", 1, "x"), ("q1", 2, "y")]


def test_ties_break_by_chunk_id(spark):
    queries = [("q", "a", "ip", 2, [1.0, 1.0])]
    entries = [("a", c, "d", [1.0, 0.0]) for c in ["c", "a", "b", "d"]]
    assert _search(spark, queries, entries, k=3) == [("q", 1, "a"), ("q", 2, "b"), ("q", 3, "c")]


def test_unscorable_queries_give_no_rows(spark):
    queries = [("zero", "a", "cosine", 2, [0.0, 0.0]), ("short", "a", "cosine", 2, [1.0]),
               ("nan", "a", "l2", 2, [float("nan"), 1.0]), ("ok", "a", "l2", 2, [0.0, 0.0])]
    entries = [("a", "x", "d", [1.0, 0.0])]
    assert _search(spark, queries, entries) == [("ok", 1, "x")]


def test_l2_prefers_smaller_distance(spark):
    queries = [("q", "a", "l2", 2, [0.0, 0.0])]
    entries = [("a", "far", "d", [3.0, 0.0]), ("a", "near", "d", [1.0, 0.0])]
    assert _search(spark, queries, entries, k=1) == [("q", 1, "near")]


@pytest.mark.parametrize("n", [0, 199, 200, 201, 300, 301, 500, 501])
def test_snippet_lengths(spark, n):
    text = "é" * n  # a character outside ASCII, counted as one
    df = spark.createDataFrame([(text,)], "t string")
    row = df.select(snippet(F.col("t"), 200, "always").alias("a"), snippet(F.col("t"), 300, "cut").alias("c"),
                    snippet(F.col("t"), 500, "always").alias("b")).first()
    assert row.a == text[:200] + "..."
    assert row.b == text[:500] + "..."
    assert row.c == (text if n <= 300 else text[:300] + "...")


class ShortEmbedder:
    """A made-up embedder that returns fewer vectors than texts."""

    dim = 2

    def __call__(self, texts):
        return [[1.0, 0.0]] * (len(texts) - 1)


class BadVectorEmbedder:
    """A made-up embedder returning a NaN vector and a vector of the wrong length."""

    dim = 2

    def __call__(self, texts):
        return [[float("nan"), 1.0], [1.0, 2.0, 3.0], [1.0, 1.0]][: len(texts)]


def test_embedding_failures_are_row_errors():
    vectors, errors = embed_batch(["a", "b"], ShortEmbedder(), batch_size=2, retries=0)
    assert vectors == [None, None] and all("expected 2 vectors" in e for e in errors)
    vectors, errors = embed_batch(["a", "b", "c"], BadVectorEmbedder(), batch_size=3, retries=0)
    assert errors[0] == "non-finite vector" and errors[1] == "vector of length 3" and errors[2] is None
    assert np.allclose(vectors[2], [1.0, 1.0])


ROWS = ("chunk_id string, collection string, doc_id string, chunk_no int, text string, embedding array<float>, "
        "metadata map<string,string>, batch_id bigint, added_at timestamp_ntz")


def test_same_batch_twice_and_new_text(spark):
    from datetime import datetime

    t0, t1 = datetime(2024, 1, 1), datetime(2024, 2, 1)
    first = [("c1", "a", "d", 0, "old", [1.0, 0.0], {}, 1, t0), ("c2", "a", "d", 1, "x", [0.0, 0.0], {}, 1, t0)]
    later = [("c1", "a", "d", 0, "new", [0.0, 1.0], {}, 2, t1), ("c2", "a", "d", 1, "y", [0.0, 1.0], {}, 2, t1)]
    settings = spark.createDataFrame([("a", 2, "cosine")], "collection string, dimension int, metric string")
    rows = spark.createDataFrame(first + first + later, ROWS)
    state = {r.chunk_id: (r.text, r.batch_id) for r in coll.collection_state(rows, settings).collect()}
    # c1 keeps its first text; c2's zero vector never counts, so the later batch adds it.
    assert state == {"c1": ("old", 1), "c2": ("y", 2)}
    latest = {r.chunk_id: r.text for r in coll.latest_state(rows, settings).collect()}
    assert latest == {"c1": "new", "c2": "y"}
