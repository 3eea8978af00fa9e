"""Question, document and text jobs against DuckDB statements and brute-force rules."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from ragspark.functions import hashing
from ragspark.functions.text import TOKEN_RE
from ragspark.operators.chunking import pack_sentences, window_count
from ragspark.plans import sources, texts

CASES = [
    (sources.to_questions, sources.TO_QUESTIONS_SQL),
    (sources.to_documents, sources.TO_DOCUMENTS_SQL),
    (sources.assign_ids, sources.ASSIGN_IDS_SQL),
    (texts.embed_texts, texts.EMBED_TEXTS_SQL),
    (texts.embed_questions, texts.EMBED_QUESTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def _windows(content: str, size: int, overlap: int):
    toks = list(TOKEN_RE.finditer(content))
    out = []
    for j in range(window_count(len(toks), size, overlap)):
        first, last = j * (size - overlap), min(j * (size - overlap) + size, len(toks)) - 1
        out.append((j, last - first + 1, content[toks[first].start():toks[last].end()]))
    return out


def test_chunk_tokens_brute_force(spark, odd):
    import duckdb

    rows = duckdb.sql(f"SELECT file_id, content FROM '{odd}/text_files.parquet'").fetchall()
    expected = {(f"{fid}#{j}", fid, j, n, t) for fid, content in rows for j, n, t in _windows(content, 512, 20)}
    got = {tuple(r) for r in texts.chunk_tokens(spark, odd).collect()}
    assert got == expected


@pytest.mark.parametrize("n", [0, 1, 512, 513, 1100])
def test_window_edges(spark, n):
    # Made-up text of n tokens separated by mixed white space.
    content = "　".join(f"w{i}" for i in range(n))
    df = spark.createDataFrame([(1, content)], "file_id long, content string")
    from ragspark.operators.chunking import chunk_tokens

    got = [(r.chunk_no, r.n_tokens, r.text) for r in chunk_tokens(df, "content", 512, 20, keep=["file_id"]).collect()]
    assert sorted(got) == _windows(content, 512, 20)


def test_overlap_must_be_below_size(spark):
    df = spark.createDataFrame([(1, "a b")], "file_id long, content string")
    from ragspark.operators.chunking import chunk_tokens

    with pytest.raises(ValueError):
        chunk_tokens(df, "content", 10, 10)


def _check_sentence_laws(content: str, size: int, overlap: int):
    toks = [(m.start(), m.end()) for m in TOKEN_RE.finditer(content)]
    chunks = pack_sentences(content, size, overlap)
    if not toks:
        assert chunks == []
        return
    starts = {s: i for i, (s, _) in enumerate(toks)}
    ends = {e: i for i, (_, e) in enumerate(toks)}
    spans = [(starts[a], ends[b], n) for a, b, n in chunks]
    assert spans[0][0] == 0 and spans[-1][1] == len(toks) - 1
    for (a, b, n) in spans:
        assert 1 <= n <= size and n == b - a + 1
    for (a0, b0, _), (a1, b1, _) in zip(spans, spans[1:]):
        assert a1 <= b0 + 1 and b1 > b0
        assert b0 - a1 + 1 <= overlap or a1 == a0 + (size - overlap)


def test_sentence_laws_on_odd(odd):
    import duckdb

    for (content,) in duckdb.sql(f"SELECT content FROM '{odd}/text_files.parquet'").fetchall():
        _check_sentence_laws(content, 512, 50)


def test_sentence_laws_long_sentence():
    # Made-up text: one sentence longer than a chunk between short ones.
    content = "Short one. " + " ".join(f"x{i}" for i in range(1200)) + ". Tail here!\n\nNext part"
    _check_sentence_laws(content, 512, 50)
    _check_sentence_laws(content, 20, 5)


def test_a_token_is_hashed_once_for_all_batches(monkeypatch):
    hashed, md5 = [], hashing.hashlib.md5
    monkeypatch.setattr(hashing.hashlib, "md5", lambda data: hashed.append(data) or md5(data))
    first, second = (hashing.hash_embed(["onlyhere twice onlyhere", None]) for _ in range(2))
    assert (first == second).all()
    assert hashed.count(b"onlyhere") == 1
