"""Index jobs: turn commit logs, export files and text-file folders into stored, embedded collections.

Every job renders documents with column expressions, chunks them (token
windows in the JVM, sentence packing in Arrow batches), embeds the chunks in
Arrow-batched requests, and commits the result to a collection store. The
embedded chunks are written before anything reads them twice, so model calls
are never repeated by a recomputed stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragspark.functions.text import last_segment, n_tokens
from ragspark.operators.collection import new_rows
from ragspark.operators import chunking
from ragspark.operators.commits import (
    block_metadata,
    block_text,
    commit_problem,
    fields_metadata,
    fields_text,
    has_hash,
    latest_per_hash,
    message_metadata,
    message_text,
)
from ragspark.operators.embedding import DEFAULT_EMBEDDER, embed
from ragspark.operators.merging import chunk_ids, current_chunks, merge_documents, with_embedder, with_vanished
from ragspark.operators.storage import first_version, materialize, write_version
from ragspark.plans.commits import MESSAGE_COLUMNS
from ragspark.session import run_dir
from ragspark.sources.commit_files import commit_records, unreadable_files
from ragspark.sources.store import CHUNK_SCHEMA, CollectionStore, Store, set_aside_failed
from ragspark.sources.tables import read_table

CHUNK_COLUMNS = ["chunk_id", "doc_id", "chunk_no", "text", "embedding", "metadata"]

Chunker = Callable[[DataFrame], DataFrame]


def token_chunker(size: int = 512, overlap: int = 20) -> Chunker:
    """Token windows of ``size`` with ``overlap``; keeps every column but ``text``."""
    def run(docs: DataFrame) -> DataFrame:
        return chunking.chunk_tokens(docs, "text", size, overlap)
    return run


def sentence_chunker(size: int = 512, overlap: int = 50) -> Chunker:
    """Whole sentences packed up to ``size`` tokens, trailing sentences up to ``overlap`` repeated."""
    def run(docs: DataFrame) -> DataFrame:
        return chunking.chunk_sentences(docs, "text", size, overlap)
    return run


def chunk_and_embed(docs: DataFrame, chunker: Chunker, embedder=DEFAULT_EMBEDDER, batch_size: int = 16,
                    id_cols: list[str] | None = None) -> DataFrame:
    """Chunks of ``docs`` (``doc_id``, ``text``, ``metadata`` and ``id_cols``) with vectors and chunk ids."""
    id_cols = id_cols or []
    chunks = chunker(docs.select("doc_id", *id_cols, "text", "metadata")).withColumn("chunk_id", chunk_ids(id_cols))
    return embed(chunks, "text", embedder=embedder, batch_size=batch_size, key="chunk_id")


def _store_rows(chunks: DataFrame, collection: str, batch_id: int = 0) -> DataFrame:
    return chunks.select("chunk_id", F.lit(collection).alias("collection"), "doc_id",
                         F.col("chunk_no").cast("int").alias("chunk_no"), "text", "embedding", "metadata",
                         F.lit(batch_id).cast("long").alias("batch_id"), F.localtimestamp().alias("added_at"))


def write_collection(spark: SparkSession, store: CollectionStore, chunks: DataFrame, collection: str, embedder,
                     metric: str, size: int | None, overlap: int | None) -> DataFrame:
    """Append embedded chunks to ``collection`` in ``store``, recording its settings once; returns the stored rows."""
    record_settings(spark, store, collection, embedder, metric, size, overlap)
    stored = store.chunks.read().filter(F.col("collection") == F.lit(collection))
    settings = store.settings.read().filter(F.col("collection") == F.lit(collection))
    # Only valid vectors are stored, one row per id, and an id already stored is never written
    # again, so a failed embedding never reaches the collection and indexing twice adds nothing.
    rows = _store_rows(chunks, collection)
    store.chunks.append(new_rows(rows, stored, settings))
    set_aside_failed(store, rows, embedder.dim)
    return store.chunks.read().filter(F.col("collection") == F.lit(collection))


def stored_chunks(spark: SparkSession, store_root: str, collection: str) -> DataFrame:
    """The rows that ``collection`` holds now under ``store_root``."""
    return current_chunks(CollectionStore(spark, store_root), collection)


def _run_folder(root: str) -> str:
    """A new folder for one run's working tables, so that a store can be indexed again and again."""
    return f"{root}/run-{uuid.uuid4().hex[:12]}"


def record_settings(spark: SparkSession, store: CollectionStore, collection: str, embedder, metric: str,
                     size: int | None, overlap: int | None) -> None:
    """Write the settings of a collection that the store doesn't list yet."""
    if store.settings.read().filter(F.col("collection") == F.lit(collection)).isEmpty():
        store.settings.append(spark.createDataFrame(
            [(collection, embedder.name, embedder.dim, metric, size, overlap)],
            "collection string, embedder string, dimension int, metric string, chunk_size int, chunk_overlap int",
        ).withColumn("created_at", F.localtimestamp()))


def newer_commits(history: Store, commits: DataFrame) -> DataFrame:
    """The commits of which ``commits`` hold a newer version than ``history``, one row per hash."""
    incoming = latest_per_hash(commits)
    known = latest_per_hash(history.read().join(incoming.select("commit_hash"), "commit_hash", "left_semi").select(*commits.columns))
    return latest_per_hash(incoming.unionByName(known)).subtract(known)


def index_message_commits(spark: SparkSession, commits: DataFrame, collection: str = "commits_main",
                          embedder=DEFAULT_EMBEDDER, store_root: str | None = None) -> DataFrame:
    """Bring an index of message-style commits up to date with ``commits``: one document per hash, token chunks (512 / 20).

    A commit with a newer export replaces its chunks, and only changed texts are
    embedded, so the same rows again change nothing and send nothing. Rows without a
    hash go to a quarantine table; entry counts before and after go to the store's
    ``index_log``. Returns all chunks of the collection.
    """
    root = store_root or run_dir(spark, "index_commits")
    run, store = _run_folder(root), CollectionStore(spark, root)
    materialize(commits.filter(~has_hash()).withColumn("problem", commit_problem()), f"{run}/quarantine")
    commits = commits.select(*MESSAGE_COLUMNS)
    history = Store(spark, f"{root}/commits/{collection}", commits.schema)
    newer = materialize(newer_commits(history, commits), f"{run}/newer")
    before = current_chunks(store, collection).count()
    if not newer.isEmpty():
        docs = newer.select(F.col("commit_hash").alias("doc_id"), message_text().alias("text"), message_metadata().alias("metadata"))
        failed = merge_documents(store, collection, docs, token_chunker(512, 20), with_embedder(embedder))
        history.append(newer.join(failed.select(F.col("doc_id").alias("commit_hash")), "commit_hash", "left_anti"))
    record_settings(spark, store, collection, embedder, "cosine", 512, 20)
    chunks = current_chunks(store, collection)
    spark.createDataFrame([(collection, before, chunks.count())], "collection string, entries_before long, entries_after long") \
        .write.mode("append").parquet(f"{root}/index_log")
    return chunks.select(*CHUNK_COLUMNS)


def update_commit_index(spark: SparkSession, data_dir: str, since: str = "2024-01-01 00:00:00", embedder=DEFAULT_EMBEDDER,
                        store_root: str | None = None) -> DataFrame:
    """What the exports from ``since`` on change in an index of the earlier ones, chunk by chunk.

    ``change`` is new, replaced (another text), kept (the same text) or removed.
    """
    commits = read_table(spark, data_dir, "commit_log_c")
    root = store_root or run_dir(spark, "update_commit_index")
    late = F.col("exported_at") >= F.lit(since).cast("timestamp_ntz")
    before = index_message_commits(spark, commits.filter(~late), embedder=embedder, store_root=root)
    after = index_message_commits(spark, commits.filter(late), embedder=embedder, store_root=root)
    before = before.select("chunk_id", F.struct("doc_id", "chunk_no", "text").alias("old"))
    change = (F.when(F.col("old").isNull(), "new").when(F.col("doc_id").isNull(), "removed")
              .when(F.col("old.text") == F.col("text"), "kept").otherwise("replaced"))
    return after.join(before, "chunk_id", "full").select(
        "chunk_id", *(F.coalesce(c, f"old.{c}").alias(c) for c in ("doc_id", "chunk_no")), "text", "embedding", "metadata", change.alias("change"))


def index_commit_log_c(spark: SparkSession, data_dir: str, embedder=DEFAULT_EMBEDDER,
                       store_root: str | None = None) -> DataFrame:
    """Message-style commit log to the chunked, embedded commit collection."""
    return index_message_commits(spark, read_table(spark, data_dir, "commit_log_c"), embedder=embedder,
                                 store_root=store_root)


def _numbered_docs(docs: DataFrame, id_col: str) -> DataFrame:
    """``doc_no`` from 0 per id in order of exported_at, text, then source_file."""
    w = Window.partitionBy(id_col).orderBy("exported_at", "text", "source_file")
    return docs.withColumn("doc_no", (F.row_number().over(w) - 1).cast("int"))


def commit_field_documents(commits: DataFrame) -> DataFrame:
    """Fields-shape commits as documents: one per distinct row, numbered per hash."""
    rendered = commits.distinct().select(F.col("commit_hash").alias("doc_id"), "exported_at", "source_file", fields_text().alias("text"),
                                         fields_metadata().alias("metadata"))
    return _numbered_docs(rendered, "doc_id")


def index_commit_log_a(spark: SparkSession, data_dir: str, collection: str = "commit_fields",
                       chunker: Chunker | None = None, embedder=DEFAULT_EMBEDDER, store_root: str | None = None) -> DataFrame:
    """Fields-shape commits rendered as six-line documents and indexed, reusing a non-empty stored collection."""
    store = CollectionStore(spark, store_root or run_dir(spark, "index_commit_log_a"))
    docs_path = f"{store.root}/documents/{collection}"
    stored = store.chunks.read().filter(F.col("collection") == F.lit(collection))
    kept = first_version(spark, docs_path)
    if not stored.isEmpty() and kept is not None:
        return kept.select("doc_id", "doc_no", "text", "metadata")
    docs = commit_field_documents(read_table(spark, data_dir, "commit_log_a"))
    docs = write_version(docs.select("doc_id", "doc_no", "text", "metadata"), docs_path)
    if docs.isEmpty():
        return docs
    chunks = materialize(chunk_and_embed(docs, chunker or token_chunker(512, 20), embedder, id_cols=["doc_no"]),
                         f"{_run_folder(store.root)}/embedded")
    write_collection(spark, store, chunks, collection, embedder, "cosine", 512, 20)
    return docs


def commit_block_documents(commits: DataFrame) -> DataFrame:
    """Diff-shape commits as documents: one per distinct row, numbered per commit."""
    rendered = commits.distinct().select(F.col("commit").alias("doc_id"), "exported_at", "source_file", block_text().alias("text"),
                                         block_metadata().alias("metadata"))
    return _numbered_docs(rendered, "doc_id")


def index_commit_log_b(spark: SparkSession, data_dir: str, collection: str = "commit_blocks",
                       embedder=DEFAULT_EMBEDDER, store_root: str | None = None) -> DataFrame:
    """Diff-shape commits as indented blocks, sentence chunks (512 / 50), embedded and stored.

    A later run over the same store replaces the chunks of commits whose rows changed and
    embeds only new texts; commits that the log no longer holds stay. Rows without a commit
    id are returned but not stored.
    """
    root = store_root or run_dir(spark, "index_commit_log_b")
    docs = materialize(commit_block_documents(read_table(spark, data_dir, "commit_log_b"))
                       .select("doc_id", "doc_no", "text", "metadata"), f"{_run_folder(root)}/documents")
    store = CollectionStore(spark, root)
    merge_documents(store, collection, docs.filter("doc_id is not null"), sentence_chunker(512, 50), with_embedder(embedder), unit="chunk_id")
    record_settings(spark, store, collection, embedder, "cosine", 512, 50)
    return docs


def directory_documents(files: DataFrame) -> DataFrame:
    """Visible files (name not starting with '.') as documents keyed by path."""
    name = last_segment(F.col("path"))
    visible = files.filter(~name.startswith("."))
    return visible.select(
        F.col("path").alias("doc_id"), F.col("content").alias("text"),
        F.create_map(F.lit("file_path"), F.col("path"), F.lit("file_name"), name,
                     F.lit("file_size"), F.col("size_bytes").cast("string")).alias("metadata"),
        n_tokens(F.col("content")).cast("long").alias("n_tokens"))


def index_directory(spark: SparkSession, data_dir: str, collection: str = "kb_docs", chunker: Chunker | None = None,
                    embedder=DEFAULT_EMBEDDER, batch_size: int = 10, store_root: str | None = None) -> DataFrame:
    """A folder of text files as documents, chunked, embedded ten texts per request and stored.

    A later run over the same store embeds only changed chunks and removes those of files that are gone.
    """
    root = store_root or run_dir(spark, "index_directory")
    files = read_table(spark, data_dir, "text_files").select("path", "content", "size_bytes")
    docs = materialize(directory_documents(files), f"{_run_folder(root)}/documents")
    store = CollectionStore(spark, root)
    merge_documents(store, collection, with_vanished(store, collection, docs.select("doc_id", "text", "metadata")),
                    chunker or sentence_chunker(512, 50), with_embedder(embedder, batch_size), unit="chunk_id")
    record_settings(spark, store, collection, embedder, "cosine", 512, 50)
    return docs


def render_records(records: DataFrame) -> DataFrame:
    """Export records rendered by their shape: A as six lines, B as a block, C as the message."""
    text = (F.when(F.col("shape") == "A", fields_text())
            .when(F.col("shape") == "B", block_text())
            .otherwise(message_text()))
    shaped = records.withColumn("source_file", F.col("file_name")).withColumn("commit", F.col("commit_hash"))
    meta = (F.when(F.col("shape") == "A", fields_metadata())
            .when(F.col("shape") == "B", block_metadata())
            .otherwise(message_metadata()))
    return shaped.select("file_id", "record_no", "shape", text.alias("text"), meta.alias("metadata"))


def index_export_files(spark: SparkSession, data_dir: str, collection: str = "commit_exports",
                       embedder=DEFAULT_EMBEDDER, store_root: str | None = None) -> DataFrame:
    """Raw JSON export files of all shapes rendered per record; unreadable files quarantined; chunks stored.

    A later run over the same store embeds only changed texts and removes the chunks of
    records and files that are gone. Those of a file that can't be read now stay. Of
    records with the same file_id and number one is stored.
    """
    root = store_root or run_dir(spark, "index_export_files")
    run, store = _run_folder(root), CollectionStore(spark, root)
    files = read_table(spark, data_dir, "export_files").select("file_id", "file_name", "shape", "content")
    unread = materialize(unreadable_files(files), f"{run}/quarantine")
    rendered = materialize(render_records(commit_records(files)), f"{run}/records")
    docs = rendered.filter("file_id is not null").groupBy(F.concat_ws("#", F.col("file_id").cast("string"), F.col("record_no").cast("string")).alias("doc_id")) \
        .agg(F.min_by(F.struct("text", "metadata"), "text").alias("doc")).select("doc_id", "doc.text", "doc.metadata")
    docs = with_vanished(store, collection, docs).withColumn("file", F.substring_index("doc_id", "#", 1))
    unread = unread.select(F.col("file_id").cast("string").alias("file")).distinct()
    docs = docs.join(unread, "file", "left_anti").select("doc_id", "text", "metadata")
    merge_documents(store, collection, docs, token_chunker(512, 20), with_embedder(embedder), unit="chunk_id")
    record_settings(spark, store, collection, embedder, "cosine", 512, 20)
    return rendered


__all__ = ["CHUNK_SCHEMA", "index_commit_log_a", "index_commit_log_b", "index_commit_log_c", "index_directory",
           "index_export_files", "index_message_commits", "update_commit_index"]
