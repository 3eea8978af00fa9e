"""Search and hit-shaping jobs against brute-force DuckDB statements."""

from __future__ import annotations

import json
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from compare import assert_matches_sql, duck
from ragspark.operators import retrieval as search
from ragspark.operators.retrieval import _block_scorer
from ragspark.plans import collections as colls
from ragspark.plans import retrieval as ret

CASES = [
    (ret.score_pairs, ret.SCORE_PAIRS_SQL),
    (ret.retrieve_top_k, ret.RETRIEVE_TOP_K_SQL),
    (ret.attach_sources, ret.ATTACH_SOURCES_SQL),
    (ret.source_report, ret.SOURCE_REPORT_SQL),
    (ret.source_report_compact, ret.SOURCE_REPORT_COMPACT_SQL),
    (ret.source_report_cut, ret.SOURCE_REPORT_CUT_SQL),
    (ret.hit_counts, ret.HIT_COUNTS_SQL),
    (ret.assemble_context, ret.ASSEMBLE_CONTEXT_SQL),
    (ret.build_prompt, ret.BUILD_PROMPT_SQL),
    (ret.retrieve_in_date_range, ret.RETRIEVE_IN_DATE_RANGE_SQL),
    (colls.add_to_collection, colls.ADD_TO_COLLECTION_SQL),
    (colls.upsert_collection, colls.UPSERT_COLLECTION_SQL),
    (colls.collection_count, colls.COLLECTION_COUNT_SQL),
    (colls.clear_collection, colls.CLEAR_COLLECTION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_nearest_embeddings_known_answer(spark, sf001):
    rows = ret.nearest_embeddings(spark, sf001).filter("vec_id = 0").orderBy("rank").collect()
    got = [(r.neighbour_id, round(r.distance, 6)) for r in rows]
    assert got == [(0, 0.0), (365, 1.260013), (334, 1.274556)]


def test_nearest_embeddings_sql(spark, odd):
    assert_matches_sql(ret.nearest_embeddings(spark, odd), odd, ret.NEAREST_EMBEDDINGS_SQL)


def test_completion_bodies(spark, sf001):
    prompts = {r.query_id: r.prompt for r in ret.build_prompt(spark, sf001).collect()}
    for r in ret.completion_requests(spark, sf001).collect():
        body = json.loads(r.body)
        assert body == {"prompt": prompts[r.query_id], "max_tokens": 1000, "temperature": 0.7}
    for r in ret.completion_requests_records(spark, sf001).collect():
        assert json.loads(r.body) == {"dataframe_records": [
            {"prompt": prompts[r.query_id], "temperature": 0.7, "max_tokens": 512}]}
    for r in ret.completion_requests_chat(spark, sf001).collect():
        assert json.loads(r.body) == {"messages": [{"role": "user", "content": prompts[r.query_id]}], "max_tokens": 256}


def _greedy(hits, budget):
    packs = []
    for rank, n in hits:
        if packs and packs[-1][1] + n <= budget:
            packs[-1] = (packs[-1][0] + [rank], packs[-1][1] + n)
        else:
            packs.append(([rank], n))
    return packs


def test_pack_context_greedy(spark, sf001):
    from ragspark.plans.retrieval import pack_hits
    from pyspark.sql import functions as F

    cases = [[(1, 10), (2, 5), (3, 7)], [(1, 50), (2, 1)], [(1, 3), (2, 40), (3, 2), (4, 30)], []]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cases)],
                               "id int, hits array<struct<rank:int,n:bigint>>")
    got = {r.id: [(list(p.ranks), p.n) for p in r.packs]
           for r in df.select("id", pack_hits(F.col("hits"), F.lit(20)).alias("packs")).collect()}
    assert got == {i: _greedy(c, 20) for i, c in enumerate(cases)}
    out = ret.pack_context(spark, sf001).collect()
    assert all(r.n_tokens > 0 for r in out)


def test_chunks_to_embed_skips_stored(spark, sf001):
    got = {r.chunk_id for r in colls.chunks_to_embed(spark, sf001).collect()}
    _, stored = duck(sf001, colls.CHUNKS_TO_EMBED_SKIP_SQL)
    assert not got & {s for (s,) in stored}


def test_pack_context_against_python(spark, odd):
    from ragspark.functions.text import TOKEN_RE

    hits = {}
    for r in ret.attach_sources(spark, odd).collect():
        hits.setdefault(r.query_id, []).append((r.rank, len(TOKEN_RE.findall(r.text))))
    questions = {r.query_id: r.question for r in __import__("ragspark.plans.sources", fromlist=["x"]).to_questions(spark, odd).collect()}
    expected = []
    for q, hs in hits.items():
        if q not in questions:
            continue
        budget = 4096 - 256 - 4 - len(TOKEN_RE.findall(questions[q]))
        for no, (ranks, n) in enumerate(_greedy(sorted(hs), budget)):
            expected.append((q, no, tuple(ranks), n))
    got = [(r.query_id, r.pack_no, tuple(r.ranks), r.n_tokens) for r in ret.pack_context(spark, odd).collect()]
    assert sorted(got) == sorted(expected)


def test_chunks_to_embed_twice_returns_nothing(spark, odd, tmp_path):
    first = colls.chunks_to_embed(spark, odd, store_root=str(tmp_path / "s")).count()
    second = colls.chunks_to_embed(spark, odd, store_root=str(tmp_path / "s")).count()
    assert first > 0 and second == 0


def test_questions_in_several_blocks_get_the_same_hits(spark, sf001):
    from ragspark.operators.retrieval import nearest
    from ragspark.plans.retrieval import entries, query_vectors

    found = [sorted(map(tuple, nearest(query_vectors(spark, sf001), entries(spark, sf001, ["collection", "chunk_id", "embedding"]),
                                       entry_cols=["collection"], max_broadcast_bytes=size).collect())) for size in (1 << 28, 4000)]
    assert found[0] == found[1] != []


def test_questions_never_pass_through_the_driver(spark, sf001, monkeypatch):
    def refuse(self):
        raise AssertionError("fetched whole")

    monkeypatch.setattr(type(spark.range(1)), "toArrow", refuse)
    assert ret.score_pairs(spark, sf001).count() > ret.retrieve_top_k(spark, sf001).count() > 0


def test_a_task_returns_pairs_of_small_blocks(spark):
    from ragspark.operators.retrieval import ALL_PAIRS, score_all
    from pyspark.sql import functions as F

    rows = spark.range(1500).select(F.col("id").cast("string").alias("query_id"), F.lit("c").alias("collection"), F.lit("ip").alias("metric"),
                                    F.lit(2).alias("dimension"), F.array(F.col("id").cast("float"), F.lit(1.0).cast("float")).alias("embedding"))
    pairs = score_all(rows, rows.withColumnRenamed("query_id", "chunk_id"))
    sizes = [r.n for r in pairs.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).collect()]
    assert sum(sizes) == 1500 ** 2 and len(sizes) > 1
    assert pairs.filter("score != cast(query_id as double) * cast(chunk_id as double) + 1").count() == 0
    assert ALL_PAIRS < 1500 ** 2


@pytest.mark.parametrize("metric", ["cosine", "l2", "ip"])
def test_scoring_a_block_takes_a_few_times_its_vectors(metric):
    n, dim = 60_000, 64
    vectors = np.random.default_rng(0).normal(size=(n, dim)).astype(np.float32)
    column = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), dim).cast(pa.list_(pa.float32()))
    entries = pa.table({"chunk_id": range(n), "embedding": column})
    questions = pa.table({"_qid": range(500), "metric": [metric] * 500, "embedding": column.slice(0, 500)})
    schema = pa.schema([("_qid", pa.int64()), ("chunk_id", pa.int64()), ("score", pa.float64()), ("_primary", pa.float64())])
    score = _block_scorer(["chunk_id"], ["chunk_id"], 1, 12, schema)
    tracemalloc.start()
    try:
        found = score(questions, entries)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 6 * vectors.nbytes
    if metric != "ip":
        assert found["chunk_id"].to_pylist() == list(range(500))


def test_questions_are_split_as_well_as_entries(spark, monkeypatch):
    monkeypatch.setattr(search, "PAIRS", 1)
    rows = [(i, [float(i), 1.0]) for i in range(400)]
    entries = spark.createDataFrame(rows, "id long, embedding array<float>")
    questions = entries.selectExpr("id AS query_id", "'l2' AS metric", "2 AS dimension", "embedding")
    found = search._search(questions, entries, 1, "query_id", None, ["id"], ["id"], 12, 1 << 20).collect()
    # Each block of entries gives every question a candidate.
    assert len(found) <= 400 * ((4 * spark.sparkContext.defaultParallelism) ** 0.5 + 2)
    assert {r.query_id for r in found if r.score == 0 and r.id == r.query_id} == set(range(400))


@pytest.mark.parametrize("k", [1, 3, 40])
@pytest.mark.parametrize("n", [7, 130, 5000])
def test_only_the_highest_products_are_ranked(k, n, monkeypatch):
    rng = np.random.default_rng(n)
    E, Q = (rng.integers(-3, 4, size=(size, 6)).astype(np.float32) for size in (n, 300))  # small whole numbers: many ties
    ranked, partition = [], np.partition
    monkeypatch.setattr(search.np, "partition", lambda a, *args, **more: ranked.append(a.size) or partition(a, *args, **more))
    qi, ei, _ = search._nearest_pairs(Q, E, "ip", k, 12, None, None)
    nearest = np.argsort(-(Q.astype(float) @ E.T.astype(float)), axis=1, kind="stable")[:, :k]
    assert qi.tolist() == np.repeat(np.arange(300), nearest.shape[1]).tolist() and ei.tolist() == nearest.ravel().tolist()
    if n == 5000:
        assert sum(ranked) < Q.shape[0] * n / 8 * max(1, k / 4)
