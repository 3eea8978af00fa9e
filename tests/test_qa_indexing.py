"""Question answering and indexing jobs: known answers, templates, source reports and chunk laws."""

from __future__ import annotations

import duckdb
import pytest

from ragspark.functions.hashing import hash_embed
from ragspark.functions.text import TOKEN_RE
from ragspark.operators.chunking import window_spans
from ragspark.plans import indexing, qa
from ragspark.plans.retrieval import attach_sources
from ragspark.plans.sources import to_questions

TEMPLATE = "Context information:\n{context}\n\nQuery: {question}\n\nResponse:"


def test_answer_benchmark_known_answer(spark, sf001):
    rows = {r.item_id: r for r in qa.answer_benchmark(spark, sf001).collect()}
    assert len(rows) == 40
    first = rows[0]
    assert list(zip(first.doc_ids, first.chunk_nos, first.scores)) == [
        (495, 0, 0.594671), (251, 0, 0.576844), (197, 1, 0.574044)]
    assert first.prompt.startswith("Context information:\n") and first.prompt.endswith("\n\nResponse:")


def test_ask_texts_prompt_and_hits(spark, sf001):
    docs = dict(duckdb.sql(f"SELECT doc_id, text FROM '{sf001}/documents.parquet'").fetchall())
    bench = dict(duckdb.sql(f"SELECT item_id, text FROM '{sf001}/benchmark.parquet'").fetchall())
    rows = qa.ask_texts(spark, sf001).collect()
    assert {r.query_id for r in rows} == set(bench)
    for r in rows[:10]:
        context = "\n\n".join(docs[d] for d in r.hit_doc_ids)
        assert r.prompt == TEMPLATE.format(context=context, question=bench[r.query_id])
        assert (r.response is None) != (r.error is None)
        q = hash_embed([bench[r.query_id]])[0].astype(float)
        scores = []
        for d, text in docs.items():
            v = hash_embed([text])[0].astype(float)
            n = (q @ q) ** 0.5 * (v @ v) ** 0.5
            if n > 0:
                scores.append((-round(float(q @ v / n), 6), d))
        assert [d for _, d in sorted(scores)[:3]] == list(r.hit_doc_ids)


def test_ask_commit_log_c_sources(spark, odd):
    rows = qa.ask_commit_log_c(spark, odd).collect()
    assert rows
    for r in rows:
        assert [s.rank for s in r.sources] == list(range(1, len(r.sources) + 1)) and len(r.sources) <= 3
        for s in r.sources:
            assert s.snippet.endswith("...") and len(s.snippet) <= 503
            assert s.score == round(s.score, 4)
        assert (r.response is None) != (r.error is None)


def test_ask_commit_log_a_snippets_are_prefixes(spark, odd, tmp_path):
    rows = qa.ask_commit_log_a(spark, odd, store_root=str(tmp_path / "s")).collect()
    stored = [r.text for r in indexing.stored_chunks(spark, str(tmp_path / "s"), "commit_fields").collect()]
    for r in rows:
        scores = [s.score for s in r.sources]
        assert scores == sorted(scores, reverse=True)
        for s in r.sources:
            assert any(t.startswith(s.snippet[:-3]) for t in stored)


def test_index_commit_log_c_chunks(spark, odd, tmp_path):
    chunks = indexing.index_commit_log_c(spark, odd, store_root=str(tmp_path / "c")).collect()
    docs = {}
    for c in chunks:
        docs.setdefault(c.doc_id, []).append(c)
    for doc_id, parts in list(docs.items())[:40]:
        parts.sort(key=lambda c: c.chunk_no)
        assert [c.chunk_id for c in parts] == [f"{doc_id}#{c.chunk_no}" for c in parts]
        assert all(list(c.embedding) == hash_embed([c.text])[0].tolist() for c in parts)
        assert set(parts[0].metadata) == {"commit_hash", "author", "date", "files_changed"}
    log = spark.read.parquet(str(tmp_path / "c" / "index_log")).first()
    assert log.entries_after >= log.entries_before


def test_index_directory_documents(spark, odd, tmp_path):
    docs = indexing.index_directory(spark, odd, store_root=str(tmp_path / "d")).collect()
    files = duckdb.sql(f"SELECT path, content, size_bytes FROM '{odd}/text_files.parquet'").fetchall()
    visible = {p: (c, s) for p, c, s in files if not p.rsplit("/", 1)[-1].startswith(".")}
    assert {d.doc_id for d in docs} == set(visible)
    for d in docs:
        content, size = visible[d.doc_id]
        assert d.text == content and d.n_tokens == len(TOKEN_RE.findall(content))
        assert d.metadata == {"file_path": d.doc_id, "file_name": d.doc_id.rsplit("/", 1)[-1], "file_size": str(size)}
    chunks = indexing.stored_chunks(spark, str(tmp_path / "d"), "kb_docs").collect()
    per_doc = {}
    for c in chunks:
        per_doc.setdefault(c.doc_id, []).append(c)
    for doc_id, parts in per_doc.items():
        covered = " ".join(c.text for c in sorted(parts, key=lambda c: c.chunk_no))
        assert set(TOKEN_RE.findall(visible[doc_id][0])) == set(TOKEN_RE.findall(covered))


def test_window_spans_cover_text():
    # Made-up text with mixed white space and a long run of tokens.
    text = " a\tb\r\n" + " ".join(str(i) for i in range(1500)) + "　end "
    spans = window_spans(text, 512, 20)
    tokens = TOKEN_RE.findall(text)
    assert sum(n for _, _, n in spans) - 20 * (len(spans) - 1) == len(tokens)
    assert all(n <= 512 for _, _, n in spans)


@pytest.mark.parametrize("job", [qa.synthesize, qa.refine_synthesis, qa.tree_summarize])
def test_synthesis_modes_answer_every_question_with_hits(spark, sf001, job):
    rows = job(spark, sf001).collect()
    assert rows and all((r.response is None) != (r.error is None) for r in rows)


@pytest.mark.parametrize("job", [qa.synthesize, qa.refine_synthesis, qa.tree_summarize])
def test_every_runnable_question_gets_one_answer(spark, sf0001, job):
    def generator(prompt: str) -> str:
        return "with context" if prompt.startswith("Context information:") else f"bare: {prompt}"

    questions = {r.query_id: r.question for r in to_questions(spark, sf0001).collect()}
    found = {r.query_id for r in attach_sources(spark, sf0001).select("query_id").distinct().collect()}
    got = job(spark, sf0001, generator=generator).collect()
    assert sorted(r.query_id for r in got) == sorted(questions)
    assert all(r.error is None and r.response == ("with context" if r.query_id in found else f"bare: {questions[r.query_id]}") for r in got)


def test_ask_with_sources(spark, sf001):
    hits = {}
    for r in attach_sources(spark, sf001, 5).collect():
        hits.setdefault(r.query_id, []).append((r.rank, r.chunk_id, r.doc_id, r.score, r.text, r.metadata))
    vectors = duckdb.sql(f"SELECT query_id, collection FROM '{sf001}/query_vectors.parquet' WHERE embedding IS NOT NULL").fetchall()
    questions = dict(duckdb.sql(f"SELECT query_id, question FROM '{sf001}/questions.parquet'").fetchall())
    rows = qa.ask_with_sources(spark, sf001).collect()
    assert sorted((r.query_id, r.collection) for r in rows) == sorted(vectors)
    for r in rows:
        assert r.question == questions[r.query_id] and r.response is not None
        assert [tuple(s) for s in r.sources] == sorted(hits.get(r.query_id, []), key=lambda h: h[0])


def test_ask_directory(spark, sf0001):
    paths = {p for (p,) in duckdb.sql(f"SELECT path FROM '{sf0001}/text_files.parquet'").fetchall()}
    rows = qa.ask_directory(spark, sf0001).collect()
    assert sorted(r.query_id for r in rows) == sorted(r.query_id for r in to_questions(spark, sf0001).collect())
    assert all(0 < len(r.hit_paths) <= 3 and set(r.hit_paths) <= paths and r.response for r in rows if hash_embed([r.query_id]).any() and r.hit_paths)


def test_kept_vectors_are_not_made_again(spark, sf0001, tmp_path):
    class Refusing:  # made here, so that it travels to the workers as a whole
        name, dim = "hash-md5-64", 64

        def __call__(self, texts):
            assert len(texts) == 0
            return []

    answers = [sorted(map(tuple, qa.ask_texts(spark, sf0001, kept=str(tmp_path / "kept")).select("query_id", "hit_doc_ids", "prompt").collect())) for _ in range(2)]
    plain = sorted(map(tuple, qa.ask_texts(spark, sf0001).select("query_id", "hit_doc_ids", "prompt").collect()))
    assert answers == [plain, plain]
    kept = qa.embedded_documents(spark, sf0001, "", Refusing(), str(tmp_path / "kept"))
    assert kept.filter("embedding is null").isEmpty() and kept.count() > 0


def test_a_written_collection_is_loaded(spark, sf0001, tmp_path):
    from ragspark.plans.collections import load_collection

    root = str(tmp_path / "s")
    chunks = indexing.index_commit_log_c(spark, sf0001, store_root=root)
    loaded = load_collection(spark, sf0001, "commits_main", store_root=root)
    assert {r.chunk_id: r.text for r in loaded.collect()} == {r.chunk_id: r.text for r in chunks.collect() if any(r.embedding)}
