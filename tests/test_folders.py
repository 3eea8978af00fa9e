"""Folder indexing through an endpoint: what is sent, stored, set aside, sent again and removed."""

from __future__ import annotations

import json

from ragspark.functions.hashing import hash_embed
from ragspark.plans.folders import EndpointSettings, index_folder
from ragspark.plans.indexing import stored_chunks
from ragspark.sources.directory import list_tree


def endpoint(log, shape="records", broken=""):
    """A stand-in endpoint that logs its requests, turns some away and answers others badly."""
    def service(bodies):
        import uuid

        out = []
        for body in bodies:
            (log / uuid.uuid4().hex).write_text(body)
            request = json.loads(body)
            texts = request["inputs"] if shape == "inputs" else [r["text"] for r in request["dataframe_records"]]
            vectors = [None if broken and broken in t else v for t, v in zip(texts, hash_embed(texts).tolist())]
            out.append((200, json.dumps({"predictions": vectors})))
        return out

    return EndpointSettings(service, shape=shape, batch_size=3, backoff=0)


def test_a_folder_is_indexed_and_kept_up_to_date(spark, tmp_path):
    files, root = tmp_path / "files", str(tmp_path / "store")
    # Files made up for the test.
    texts = {"a.txt": "alpha", "sub/deep/_b.txt": " ".join(f"w{i}" for i in range(600)), "sub/empty.txt": "", "sub/.hidden": "no", "c.txt": "bad day",
             **{f"many/{i}.txt": f"file {i}" for i in range(5)}}
    for path, text in texts.items():
        (files / path).parent.mkdir(parents=True, exist_ok=True)
        (files / path).write_text(text)
    runs = 0

    def index(**options):
        nonlocal runs
        runs += 1
        log = tmp_path / f"log{runs}"
        log.mkdir()
        rows = index_folder(spark, str(files), endpoint(log, **options), store_root=root).collect()
        sent = [json.loads(f.read_text()) for f in log.iterdir()]
        sent = [[r if isinstance(r, str) else r["text"] for r in next(iter(s.values()))] for s in sent]
        assert all(len(s) <= 3 for s in sent)
        return {(r.file_path, r.chunk_no): r for r in rows}, sorted(t for s in sent for t in s)

    rows, sent = index(broken="bad")
    assert set(rows) == {("a.txt", 0), ("sub/deep/_b.txt", 0), ("sub/deep/_b.txt", 1), ("c.txt", 0), *((f"many/{i}.txt", 0) for i in range(5))}
    assert len(sent) == 9 and rows["c.txt", 0].error == "bad vector" and rows["c.txt", 0].embedding is None
    assert all(r.error is None and r.embedding == hash_embed([r.text])[0].tolist() for r in rows.values() if r.file_path != "c.txt")
    assert [r.problem for r in spark.read.parquet(f"{root}/failed").collect()] == ["bad vector"]
    assert stored_chunks(spark, root, "kb_docs").count() == 8
    rows, sent = index(shape="inputs")
    assert sent == ["bad day"] and len(rows) == 9 and all(r.embedding for r in rows.values())
    (files / "a.txt").write_text("alpha two")
    (files / "c.txt").unlink()
    (files / "sub/deep/_b.txt").write_text("short")
    rows, sent = index()
    assert sent == ["alpha two", "short"] and len(rows) == 7
    assert {r.chunk_id: r.text for r in stored_chunks(spark, root, "kb_docs").collect()} == {f"{p}#{n}": r.text for (p, n), r in rows.items()}


def test_listing_an_empty_folder(spark, tmp_path):
    assert list_tree(spark, str(tmp_path)).collect() == []
