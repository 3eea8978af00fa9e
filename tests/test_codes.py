"""Coded vectors and probe counts: size, recall and the laws of the recall curve."""

from __future__ import annotations

import math

from ragspark.operators.codes import decode_vectors, encode_vectors, fit_codebooks
from ragspark.plans.codes import compress_collections, retrieve_compressed
from ragspark.plans.collections import collection_entries
from ragspark.plans.retrieval import retrieve_top_k


def _recall(spark, data_dir, found):
    exact = {(r.query_id, r.chunk_id) for r in retrieve_top_k(spark, data_dir).collect()}
    rows = found.collect()
    assert all(r.rank <= 3 for r in rows)
    return len(exact & {(r.query_id, r.chunk_id) for r in rows}) / len(exact)


def test_codes_are_short_and_find_the_nearest(spark, sf001, tmp_path):
    root = str(tmp_path / "codes")
    rows = compress_collections(spark, sf001, store_root=root).collect()
    assert {(r.collection, r.chunk_id) for r in rows} == {(r.collection, r.chunk_id) for r in collection_entries(spark, sf001).collect()}
    by_code = {}
    for r in rows:
        assert len(r.code) <= len(r.decoded) / 2 and all(map(math.isfinite, r.decoded))
        assert by_code.setdefault((r.collection, bytes(r.code)), r.decoded) == r.decoded
    assert _recall(spark, sf001, retrieve_compressed(spark, sf001, store_root=root)) >= 0.9


def test_few_vectors_come_back_exactly(spark):
    rows = [("a", "1", [1.0, 2.0, 3.0]), ("a", "2", [0.5, 2.0, -3.0]), ("b", "1", [0.0] * 4 + [7.0])]
    vectors = spark.createDataFrame(rows, "collection string, chunk_id string, embedding array<float>")
    books = fit_codebooks(vectors)
    decoded = decode_vectors(encode_vectors(vectors, books), books)
    assert sorted((r.collection, r.chunk_id, r.decoded) for r in decoded.collect()) == rows
    none = vectors.limit(0)
    assert decode_vectors(encode_vectors(none, fit_codebooks(none)), books).collect() == []
