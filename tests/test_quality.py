"""Offline measures of answers and chunk settings, against plain Python over the same tables."""

from __future__ import annotations

import duckdb
import pytest

from ragspark.functions.hashing import hash_embed
from ragspark.functions.text import TOKEN_RE
from ragspark.operators.chunking import window_spans
from ragspark.operators.passages import passage_sources
from ragspark.plans.collections import VALID_SQL, collection_entries, upsert_collection
from ragspark.plans.quality import answer_quality, compare_chunk_settings, refresh_answers
from ragspark.plans.sources import to_questions


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_answer_quality(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    entries = {(r.collection, r.chunk_id): (" ".join(TOKEN_RE.findall(r.text or "")), r.doc_id) for r in collection_entries(spark, data_dir).collect()}
    questions = {}
    for row in duckdb.sql(f"SELECT job, generator, query_id, answered_at, collection, about_doc, hits, response FROM '{data_dir}/saved_answers.parquet'").fetchall():
        questions.setdefault(row[:3], []).append(row[3:])
    expected = {}
    for (job, generator, _), rows in questions.items():
        best = (0, 0, 0)
        for at, collection, about, hits, response in rows:
            text = " ".join(TOKEN_RE.findall(response or ""))
            if at == max(r[0] for r in rows) and text:
                quoted = [entries[collection, h][1] for h in hits or [] if (collection, h) in entries and text in entries[collection, h][0]]
                best = max(best[0], 1), max(best[1], len(quoted) > 0), max(best[2], about in quoted)
        total = expected.setdefault((job, generator), [0, 0, 0, 0])
        for i, n in enumerate((1, *best)):
            total[i] += n
    got = {(r.job, r.generator): [r.questions, r.answered, r.quoted, r.same_document] for r in answer_quality(spark, data_dir).collect()}
    assert got == expected


def test_compare_chunk_settings(spark, sf0001):
    docs = duckdb.sql(f"SELECT doc_id, text FROM '{sf0001}/documents.parquet' WHERE text IS NOT NULL").fetchall()
    items = duckdb.sql(f"SELECT item_id, text FROM '{sf0001}/benchmark.parquet'").fetchall()
    sources = {i: {d for d, t in docs if text in t} for i, text in items}
    rows = {r.setting: r for r in compare_chunk_settings(spark, sf0001).collect()}
    assert set(rows) == {"whole", "512/20", "512/50"}
    for name, size in ("whole", None), ("512/20", (512, 20)), ("512/50", (512, 50)):
        chunks = [(d, n, t[a:b]) for d, t in docs for n, (a, b, _) in enumerate(window_spans(t, *size))] if size else [(d, 0, t) for d, t in docs if TOKEN_RE.search(t)]
        vectors = hash_embed([c[2] for c in chunks]).astype(float)
        norms, found, total = (vectors ** 2).sum(1) ** 0.5, 0, 0.0
        for item, text in items:
            if sources[item]:
                q = hash_embed([text])[0].astype(float)
                best = sorted((-round(float(v @ q / n / (q @ q) ** 0.5), 6), d, no) for v, n, (d, no, _) in zip(vectors, norms, chunks) if n)[:3]
                ranks = [i for i, (_, d, _) in enumerate(best, 1) if d in sources[item]]
                found, total = found + bool(ranks), total + (1 / ranks[0] if ranks else 0)
        asked = sum(map(bool, sources.values()))
        assert (rows[name].chunks, rows[name].questions, rows[name].found) == (len(chunks), asked, found)
        assert rows[name].mrr == pytest.approx(total / asked)


def test_passages_in_blocks(spark):
    docs = spark.createDataFrame([(1, "a cat sat"), (2, "A cat"), (3, None), (4, "cat  sat"), (5, "")], "doc_id int, text string")
    items = spark.createDataFrame([("x", "cat"), ("y", "cat sat"), ("z", "cat"), ("n", None), ("q", "dog")], "item_id string, text string")
    for block in 1, 1000:
        found = sorted(map(tuple, passage_sources(items, docs, block).collect()))
        assert found == [("x", 1), ("x", 2), ("x", 4), ("y", 1), ("z", 1), ("z", 2), ("z", 4)]
    assert passage_sources(items.limit(0), docs).collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refresh_answers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    current = {(r.collection, r.chunk_id): r.text for r in upsert_collection(spark, data_dir).collect()}
    stored = {}
    for collection, chunk, text, at in duckdb.sql(f"SELECT s.collection, s.chunk_id, s.text, s.added_at FROM '{data_dir}/chunk_store.parquet' s "
                                                  f"JOIN '{data_dir}/collections.parquet' c USING (collection) WHERE {VALID_SQL}").fetchall():
        stored.setdefault((collection, chunk), []).append((text, at))
    answers, expected = {}, {}
    for *key, at, hits in duckdb.sql(f"SELECT query_id, job, generator, collection, answered_at, hits FROM '{data_dir}/saved_answers.parquet'").fetchall():
        answers.setdefault(tuple(key), []).append((at, hits or []))
    for key, rows in answers.items():
        last = max(at for at, _ in rows)
        hits = {(key[3], h) for at, some in rows if at == last for h in some if h is not None}
        removed = hits - set(current)
        changed = {h for h in hits - removed if not any(t == current[h] and at <= last for t, at in stored[h])}
        if removed or changed:
            expected[key] = len(removed), len(changed)
    known = {r.query_id for r in to_questions(spark, data_dir).collect()}
    rows = refresh_answers(spark, data_dir).collect()
    assert {(r.query_id, r.job, r.generator, r.collection): (r.removed, r.changed) for r in rows} == expected and len(rows) == len(expected) > 0
    assert all((r.response is not None) == (r.error is None) == (r.query_id in known) for r in rows)
