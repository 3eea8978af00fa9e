"""Endpoint payload jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import json
import math
from collections import Counter

import duckdb
import pytest

from compare import same_rows
from ragspark.plans import endpoints


def _strict_text(body: dict, lax: bool):
    for key in ("predictions", "choices", "outputs"):
        value = body.get(key)
        if isinstance(value, list) and value:
            first = value[0]
            if key == "predictions":
                if isinstance(first, str):
                    return first
                if isinstance(first, dict) and first.get("text") is not None:
                    return first["text"]
                if isinstance(first, dict) and first.get("generated_text") is not None:
                    return first["generated_text"]
                return None
            if key == "choices":
                first = first if isinstance(first, dict) else {}
                text = first.get("text")
                message = first.get("message") if isinstance(first.get("message"), dict) else {}
                content = message.get("content")
                if isinstance(text, str) and text:
                    return text
                if lax:
                    if isinstance(content, str):
                        return content
                    return text if isinstance(text, str) else ""
                return content if isinstance(content, str) and content else None
            first = first if isinstance(first, dict) else {}
            text = first.get("generated_text")
            if lax:
                return text if isinstance(text, str) else ""
            return text if isinstance(text, str) and text else None
    return None


def expected_completion(body: str, status: int, lax: bool):
    if not 200 <= status <= 299:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    if not isinstance(doc, dict):
        return None
    return _strict_text(doc, lax)


@pytest.mark.parametrize("lax", [False, True])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_completions(spark, request, folder, lax):
    data_dir = request.getfixturevalue(folder)
    calls = duckdb.sql(f"SELECT request_id, sent_at, body, status FROM '{data_dir}/completion_calls.parquet'").fetchall()
    expected = [(rid, sent, expected_completion(body, status, lax)) for rid, sent, body, status in calls]
    job = endpoints.parse_completions_lax if lax else endpoints.parse_completions
    rows = job(spark, data_dir).collect()
    assert all((r.text is None) != (r.error is None) for r in rows)
    ok, why = same_rows([(r.request_id, r.sent_at, r.text) for r in rows], expected)
    assert ok, why


GOLDEN = [
    ('{"predictions": ["a"]}', "a"),
    ('{"predictions": [""]}', ""),
    ('{"predictions": [{"text": "a", "generated_text": "b"}]}', "a"),
    ('{"predictions": [{"generated_text": "b"}]}', "b"),
    ('{"predictions": [7], "choices": [{"text": "c"}]}', None),
    ('{"predictions": [], "choices": [{"text": "c"}]}', "c"),
    ('{"choices": [{"text": "", "message": {"content": "d"}}]}', "d"),
    ('{"choices": [{"text": ""}]}', None),
    ('{"outputs": [{"generated_text": "e"}]}', "e"),
    ('{"outputs": [{}]}', None),
    ("{}", None),
    ('{"predictions": ["a"', None),
]


def test_completion_golden_cases(spark):
    from ragspark.operators.responses import completion_outcome
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(b, 200) for b, _ in GOLDEN], "body string, status int")
    got = [r.o.text for r in df.select(completion_outcome(F.col("body"), F.col("status")).alias("o")).collect()]
    assert got == [t for _, t in GOLDEN]


def expected_vectors(inputs, body):
    try:
        doc = json.loads(body)
    except ValueError:
        return [(i, t, None, "bad body") for i, t in enumerate(inputs)]
    vectors = None
    if isinstance(doc, dict) and isinstance(doc.get("predictions"), list):
        vectors = doc["predictions"]
    elif isinstance(doc, dict) and isinstance(doc.get("embeddings"), list):
        vectors = doc["embeddings"]
    out = []
    for i, t in enumerate(inputs):
        if vectors is None:
            out.append((i, t, None, "no vectors"))
        elif i >= len(vectors):
            out.append((i, t, None, "missing vector"))
        else:
            v = vectors[i]
            good = (isinstance(v, list) and v and all(isinstance(x, (int, float)) and not isinstance(x, bool)
                                                       and math.isfinite(x) for x in v))
            out.append((i, t, [float(x) for x in v] if good else None, None if good else "bad vector"))
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_parse_embeddings(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    calls = duckdb.sql(f"SELECT DISTINCT ON (request_id) request_id, inputs, body FROM '{data_dir}/embed_calls.parquet'").fetchall()
    expected = [(rid, *row) for rid, inputs, body in calls for row in expected_vectors(inputs, body)]
    rows = endpoints.parse_embeddings(spark, data_dir).collect()
    got = [(r.request_id, r.position, r.input, r.embedding, r.error) for r in rows]
    ok, why = same_rows(got, expected, places=4)
    assert ok, why
    split = endpoints.split_failed_embeddings(spark, data_dir).collect()
    assert len(split) == len(rows)
    vectors = {(r.request_id, r.position): r for r in rows}
    for r in split:
        found = vectors[r.request_id, r.position]
        reason = found.error or (not (found.input or "").strip() and "empty input") or (len(found.embedding) != 32 and "wrong dimension") or None
        assert (r.accepted, r.reason) == (reason is None, reason)


@pytest.mark.parametrize("size,job", [(16, endpoints.embedding_requests), (10, endpoints.embedding_requests_records)])
def test_embedding_requests_cover_items(spark, odd, size, job):
    items = Counter(duckdb.sql(f"SELECT DISTINCT chunk_id, text FROM '{odd}/chunk_store.parquet'").fetchall())
    seen = Counter()
    for r in job(spark, odd).collect():
        body = json.loads(r.body)
        texts = body["inputs"] if "inputs" in body else [x["text"] for x in body["dataframe_records"]]
        assert 1 <= len(texts) <= size and len(texts) == len(r.chunk_ids)
        seen.update(zip(r.chunk_ids, texts))
    assert seen == items


def test_final_completions(spark, odd):
    rows = endpoints.final_completions(spark, odd).collect()
    assert len({r.request_id for r in rows}) == len(rows)
    assert all((r.text is None) != (r.error is None) for r in rows)


def test_embed_with_endpoint_matches_embedder(spark, odd):
    from ragspark.functions.hashing import hash_embed

    rows = endpoints.embed_with_endpoint(spark, odd).collect()
    items = set(duckdb.sql(f"SELECT DISTINCT chunk_id, text FROM '{odd}/chunk_store.parquet'").fetchall())
    assert {(r.chunk_id, r.text) for r in rows} == items
    for r in rows[:50]:
        assert r.error is None
        assert list(r.embedding) == hash_embed([r.text])[0].tolist()


class FlakyService:
    """A made-up transport that fails every other call once, then answers."""

    def __init__(self):
        self.calls = 0

    def __call__(self, bodies):
        self.calls += 1
        if self.calls % 2:
            raise ConnectionError("made-up outage")
        return endpoints.LocalEmbeddingService()(bodies)


def test_retries_recover_from_failures():
    from ragspark.operators.generation import call_service

    replies = call_service(['{"inputs": ["a b"]}'] * 3, FlakyService(), 1, retries=2, backoff=0.0)
    assert all(status == 200 and error is None for status, _, error in replies)


def flaky(status: int):
    """A stand-in service that turns each request away once and must never see an empty one."""
    class Flaky:  # made here, so that it travels to the workers as a whole
        def __init__(self):
            self.seen, self.calls = set(), []

        def __call__(self, bodies):
            self.calls.append(list(bodies))
            assert all(bodies)
            new = [body not in self.seen for body in bodies]
            self.seen.update(bodies)
            return [(status, "busy") if n else (200, json.dumps({"predictions": ["done " + b]})) for n, b in zip(new, bodies)]

    return Flaky()


def test_busy_servers_are_asked_again_and_null_requests_never_sent():
    from ragspark.operators.generation import call_service

    for status, final in (429, 200), (503, 200), (400, 400):
        service = flaky(status)
        got = call_service(["a", None, "b"], service, batch_size=2, backoff=0)
        assert [r[0] for r in got] == [final, None, final]
        assert service.calls == [["a", "b"]] * (2 if final == 200 else 1)
    service = flaky(503)
    assert call_service(["a"], service, retries=0) == [(503, "busy", None)]


def test_generate_answers_after_a_busy_reply_and_skips_null_prompts(spark):
    from ragspark.operators.generation import generate

    prompts = spark.createDataFrame([(1, "one"), (2, None), (3, "")], "id int, prompt string").coalesce(1)
    got = {r.id: r for r in generate(prompts, service=flaky(503)).collect()}
    assert got[1].response.startswith("done") and got[1].error is None
    assert got[2].response is None and got[2].error == "no prompt"
    assert got[3].response.startswith("done")
