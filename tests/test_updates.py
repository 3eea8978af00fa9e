"""Index updates: only changes are embedded, changed commits replace their chunks, order and repeats don't matter."""

from __future__ import annotations

from pyspark.sql import functions as F

from ragspark.functions.hashing import HashEmbedder
from ragspark.plans import indexing
from ragspark.sources.tables import read_table


def counting_embedder(folder):
    """The default embedder, which also leaves a file for each text it gets."""
    class Counting(HashEmbedder):  # made here, so that it travels to the workers as a whole
        def __call__(self, texts):
            import uuid

            for text in texts:
                (folder / uuid.uuid4().hex).write_text(text)
            if "refused" in texts:
                raise ValueError("refused")
            return HashEmbedder(self.dim)(texts)

    return Counting(64)


def _commits(spark, *rows):
    # Commits made up for the test: hash, message, day of export.
    return spark.createDataFrame([(h, "Ann <ann@example.com>", "2024-01-01T00:00:00Z", m, None, "x", None, d) for h, m, d in rows],
                                 "commit_hash string, author string, date string, message string, files_changed array<string>, "
                                 "source_file string, clash string, day int").select(
        "*", F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, day)").alias("exported_at"))


def _texts(chunks):
    return {r.chunk_id: r.text for r in chunks.collect()}


def test_changed_commits_replace_their_chunks(spark, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    root, embedder, long = str(tmp_path / "store"), counting_embedder(sent), " ".join(f"w{i}" for i in range(600))

    def index(*rows):
        for file in sent.iterdir():
            file.unlink()
        chunks = indexing.index_message_commits(spark, _commits(spark, *rows), embedder=embedder, store_root=root)
        return _texts(chunks), sorted(f.read_text() for f in sent.iterdir())

    found, texts = index(("a", long, 1), ("b", "same", 1), ("c", "old", 1), ("c", "older", 0), (None, "lost", 1))
    assert set(found) == {"a#0", "a#1", "b#0", "c#0"} and found["c#0"] == "old" and len(texts) == 4
    assert index(("b", "same", 1), ("c", "old", 1), ("c", "old", 1)) == (found, [])
    assert index(("c", "late but older", 0)) == (found, [])
    found, texts = index(("a", "short", 2), ("b", "same", 3), ("c", "new", 2), ("d", "first", 2))
    assert found == {"a#0": "short", "b#0": "same", "c#0": "new", "d#0": "first"} and texts == ["first", "new", "short"]
    # A text that can't be embedded leaves its commit as it was, and is sent again the next time.
    for _ in range(2):
        again, texts = index(("d", "refused", 4))
        assert again == found and "refused" in texts
    assert _texts(indexing.stored_chunks(spark, root, "commits_main")) == found


def test_an_updated_index_equals_a_new_one(spark, sf0001):
    columns = ["chunk_id", "doc_id", "chunk_no", "text", "embedding", F.array_sort(F.map_entries("metadata"))]
    whole = indexing.index_commit_log_c(spark, sf0001)
    middle = str(read_table(spark, sf0001, "commit_log_c").orderBy("exported_at").collect()[60].exported_at)
    changes = {}
    for since in "2000-01-01", middle, "2100-01-01":
        updated = indexing.update_commit_index(spark, sf0001, since)
        assert sorted(map(str, updated.filter("change <> 'removed'").select(*columns).collect())) == sorted(map(str, whole.select(*columns).collect()))
        changes[since] = {r.change for r in updated.select("change").distinct().collect()}
    assert changes["2000-01-01"] == {"new"} and changes["2100-01-01"] == {"kept"} and {"new", "kept"} <= changes[middle]


def test_changed_diff_commits_replace_their_chunks(spark, tmp_path):
    sent = tmp_path / "sent"
    sent.mkdir()
    root, embedder = str(tmp_path / "store"), counting_embedder(sent)

    def index(name, *rows):  # commits made up for the test: id, message, day of export
        for file in sent.iterdir():
            file.unlink()
        table = spark.createDataFrame([(c, m, d) for c, m, d in rows], "commit string, message string, day int").selectExpr(
            "commit", "'Ann' author", "'2024-01-01' date", "message", "'+x' changes", "'{}' stats", "'f' source_file",
            "timestamp_ntz'2024-01-01 00:00:00' + make_interval(0, 0, 0, day) exported_at")
        table.write.parquet(str(tmp_path / name / "commit_log_b.parquet"))
        indexing.index_commit_log_b(spark, str(tmp_path / name), embedder=embedder, store_root=root)
        chunks = _texts(indexing.stored_chunks(spark, root, "commit_blocks"))
        return {i: t.split("Message:")[1].split()[0] for i, t in chunks.items()}, len(list(sent.iterdir()))

    first = [("a", "one", 1), ("a", "two", 2), ("a", "two", 2), ("b", "same", 1), (None, "lost", 1)]
    assert index("first", *first) == ({"a#0": "one", "a#1#0": "two", "b#0": "same"}, 3)
    assert index("again", *first) == ({"a#0": "one", "a#1#0": "two", "b#0": "same"}, 0)
    assert index("later", ("a", "three", 3), ("c", "new", 3)) == ({"a#0": "three", "b#0": "same", "c#0": "new"}, 2)


def test_the_index_follows_export_files(spark, tmp_path):
    import json

    sent = tmp_path / "sent"
    sent.mkdir()
    root, embedder = str(tmp_path / "store"), counting_embedder(sent)

    def index(name, files):  # export files made up for the test: messages of each, or None for a truncated file
        for file in sent.iterdir():
            file.unlink()
        rows = [(i, f"{i}.json", "C", "[{" if m is None else json.dumps([{"commit_hash": f"h{x}", "message": x} for x in m])) for i, m in files.items()]
        spark.createDataFrame(rows, "file_id long, file_name string, shape string, content string").write.parquet(str(tmp_path / name / "export_files.parquet"))
        indexing.index_export_files(spark, str(tmp_path / name), embedder=embedder, store_root=root)
        return _texts(indexing.stored_chunks(spark, root, "commit_exports")), len(list(sent.iterdir()))

    assert index("first", {1: ["x", "y"], 2: ["z"], 3: ["w"]}) == ({"1#0#0": "x", "1#1#0": "y", "2#0#0": "z", "3#0#0": "w"}, 4)
    # A record is changed and one gone, a file can't be read for now, and another is gone.
    assert index("later", {1: ["new"], 2: None}) == ({"1#0#0": "new", "2#0#0": "z"}, 1)
