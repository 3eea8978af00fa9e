"""Collection jobs: checks, per-batch tallies, open, load, ingest and load-or-build."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql
from ragspark.plans import collections as colls
from ragspark.plans import indexing


@pytest.mark.parametrize("job,sql", [(colls.validate_collection, colls.VALIDATE_COLLECTION_SQL),
                                     (colls.new_chunks_per_batch, colls.NEW_CHUNKS_PER_BATCH_SQL)],
                         ids=["validate_collection", "new_chunks_per_batch"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_added_sums_to_entries(spark, odd):
    added = {}
    for r in colls.new_chunks_per_batch(spark, odd).collect():
        added[r.collection] = added.get(r.collection, 0) + r.added
    state = colls.add_to_collection(spark, odd).groupBy("collection").count().collect()
    assert added == {r.collection: r["count"] for r in state} | {c: 0 for c in added if c not in {r.collection for r in state}}


def test_open_collection(spark, odd, tmp_path):
    listed = colls.open_collection(spark, odd, "kb_docs", "hash-md5-64", 64, "l2").collect()
    assert len(listed) == 1 and listed[0].created is False
    new = colls.open_collection(spark, odd, "fresh", store_root=str(tmp_path / "store")).collect()
    assert new[0].created is True and new[0].entries == 0
    with pytest.raises(ValueError):
        colls.open_collection(spark, odd, "kb_docs", "hash-md5-64", 64, "cosine")


def test_load_collection(spark, odd):
    rows = colls.load_collection(spark, odd, "commits_main").collect()
    assert rows and all(r.metric == "cosine" and r.dimension == 64 for r in rows)
    with pytest.raises(ValueError):
        colls.load_collection(spark, odd, "no such collection")


def test_ingest_twice_adds_nothing(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    first = colls.ingest_texts(spark, sf0001, store_root=root).first()
    second = colls.ingest_texts(spark, sf0001, store_root=root).first()
    assert first.entries_after >= first.entries_before
    assert second.entries_before == first.entries_after == second.entries_after


def test_load_or_build(spark, odd, tmp_path):
    built = colls.load_or_build(spark, odd, "commit_fields", store_root=str(tmp_path / "s"))
    assert built.count() > 0 and all(r.built for r in built.select("built").collect())
    loaded = colls.load_or_build(spark, odd, "commits_main")
    assert loaded.count() > 0 and not any(r.built for r in loaded.select("built").collect())


def test_clear_keeps_settings(spark, odd, tmp_path):
    rows = colls.clear_collection(spark, odd, "scratch", store_root=str(tmp_path / "c"))
    assert rows.filter("collection = 'scratch'").count() == 0
    again = colls.clear_collection(spark, odd, "scratch", store_root=str(tmp_path / "c"))
    assert again.count() == rows.count()


def test_failed_embeddings_are_set_aside_and_tried_again(spark, sf0001, tmp_path):
    class DownEmbedder:
        """An embedder whose endpoint doesn't answer."""

        name, dim = "hash-md5-64", 64

        def __call__(self, texts):
            return [None] * len(texts)

    root = str(tmp_path / "store")
    down = colls.ingest_texts(spark, sf0001, embedder=DownEmbedder(), store_root=root).first()
    assert down.entries_after == down.entries_before
    failed = spark.read.parquet(f"{root}/failed")
    assert failed.count() > 0 and {r.problem for r in failed.collect()} == {"empty vector"}
    up = colls.ingest_texts(spark, sf0001, store_root=root).first()
    assert up.entries_after == up.entries_before + failed.count()


def test_a_store_is_opened_built_and_indexed_again(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    assert colls.open_collection(spark, sf0001, store_root=root).first().created
    assert not colls.open_collection(spark, sf0001, store_root=root).first().created
    with pytest.raises(ValueError, match="exists"):
        colls.open_collection(spark, sf0001, metric="l2", store_root=root)
    other = str(tmp_path / "built")
    built = [colls.load_or_build(spark, sf0001, store_root=other).select("chunk_id", "built").collect() for _ in range(2)]
    assert {r.built for r in built[0]} == {True} and {r.built for r in built[1]} == {False}
    assert {r.chunk_id for r in built[0]} == {r.chunk_id for r in built[1]}
    for job in (indexing.index_commit_log_c, indexing.index_commit_log_b, indexing.index_directory, indexing.index_export_files):
        again = str(tmp_path / job.__name__)
        counts = []
        for _ in range(2):
            job(spark, sf0001, store_root=again)
            counts.append(spark.read.parquet(f"{again}/chunks/part-*").count())
        assert counts[0] == counts[1] > 0
