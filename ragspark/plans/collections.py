"""Jobs over stored vector collections: state, compaction, checks, counts, open, load, clear, ingest.

A collection's stored rows (``chunk_store``) arrive batch by batch and its
settings (``collections``) name the embedder, dimension and metric. Settings
are one row per collection, so joins against them are broadcast by size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.functions.vectors import embedding_failure
from ragspark.operators import collection as coll
from ragspark.operators.embedding import DEFAULT_EMBEDDER, embed
from ragspark.operators.merging import current_chunks
from ragspark.operators.storage import materialize
from ragspark.plans.texts import chunk_tokens
from ragspark.session import run_dir
from ragspark.sources.store import CHUNK_SCHEMA, CollectionStore, set_aside_failed
from ragspark.sources.tables import read_table
from ragspark.operators.partitioning import broadcast_if_small


def stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_store")


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collections")


def collection_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries of every collection as its batches apply in order (first valid row of an id wins)."""
    return coll.collection_state(stored_rows(spark, data_dir), settings(spark, data_dir))


def add_to_collection(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collection state after applying the stored batches in order, written as the collection table."""
    state = collection_entries(spark, data_dir)
    return materialize(state, out_dir or f"{run_dir(spark, 'add_to_collection')}/entries")


def upsert_collection(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Compacted collections, each id keeping its newest valid version.

    The compacted table is committed to the store as a new version; readers
    keep the previous version until the commit lands.
    """
    rows, conf = stored_rows(spark, data_dir), settings(spark, data_dir)
    latest = coll.latest_state(rows, conf)
    store = CollectionStore.seeded(spark, store_root or run_dir(spark, "upsert_collection"), data_dir)
    store.chunks.rewrite(latest)
    out = store.chunks.read()
    return out.select(*coll.STATE_COLUMNS)


def collection_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, distinct documents and stored rows of every listed collection."""
    return coll.counts(stored_rows(spark, data_dir), settings(spark, data_dir))


def validate_collection(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Distinct stored rows that break their collection's settings, written to a quarantine table."""
    found = coll.problems(stored_rows(spark, data_dir), settings(spark, data_dir))
    return materialize(found, quarantine_dir or f"{run_dir(spark, 'validate_collection')}/problems")


def new_chunks_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored batch: rows, invalid rows, ids it added and valid ids already stored."""
    return coll.batch_report(stored_rows(spark, data_dir), settings(spark, data_dir))


def clear_collection(spark: SparkSession, data_dir: str, name: str = "scratch", store_root: str | None = None) -> DataFrame:
    """Every stored row of the other collections; the named one is emptied, its settings kept."""
    store = CollectionStore.seeded(spark, store_root or run_dir(spark, "clear_collection"), data_dir)
    kept = store.chunks.read().filter(F.col("collection") != F.lit(name))
    store.chunks.rewrite(kept)
    return store.chunks.read().select("collection", "chunk_id", "batch_id", "added_at")


def _listed(conf: DataFrame, name: str) -> DataFrame:
    return conf.filter(F.col("collection") == F.lit(name))


def load_collection(spark: SparkSession, data_dir: str, name: str = "commits_main", store_root: str | None = None) -> DataFrame:
    """The entries of one listed collection with its metric and dimension; an unlisted name fails.

    With ``store_root`` it is loaded from the store that the library keeps there.
    """
    store = CollectionStore(spark, store_root) if store_root else None
    conf = store.settings.read() if store else settings(spark, data_dir)
    listed = _listed(conf, name).select("collection", "metric", "dimension")
    if listed.isEmpty():
        raise ValueError(f"collection {name!r} is not listed")
    rows = current_chunks(store, name) if store else stored_rows(spark, data_dir)
    entries = coll.collection_state(rows, conf).filter(F.col("collection") == F.lit(name))
    return entries.join(broadcast_if_small(listed), "collection").select(
        "chunk_id", "doc_id", "chunk_no", "text", "embedding", "metadata", "metric", "dimension")


def open_collection(spark: SparkSession, data_dir: str, name: str = "notes", embedder: str = "hash-md5-64",
                    dimension: int = 64, metric: str = "cosine", store_root: str | None = None) -> DataFrame:
    """A collection's settings, creating an empty collection when the name is new.

    A name that the store lists is opened as it is; opening it with other settings fails.
    """
    store = CollectionStore.seeded(spark, store_root or run_dir(spark, "open_collection"), data_dir)
    listed = _listed(store.settings.read(), name)
    row = listed.select("embedder", "dimension", "metric").first()
    if row is not None:
        if (row.embedder, row.dimension, row.metric) != (embedder, dimension, metric):
            raise ValueError(f"collection {name!r} exists with embedder {row.embedder}, dimension {row.dimension}, "
                             f"metric {row.metric}")
        entries = store.chunks.read().filter(F.col("collection") == F.lit(name)).agg(F.count_distinct("chunk_id")).first()[0]
        return listed.select("collection", "embedder", "dimension", "metric", F.lit(False).alias("created"),
                             F.lit(entries).cast("long").alias("entries"))
    new = spark.createDataFrame([(name, embedder, dimension, metric)],
                                "collection string, embedder string, dimension int, metric string")
    store.settings.append(new.select("*", F.lit(None).cast("int").alias("chunk_size"),
                                     F.lit(None).cast("int").alias("chunk_overlap"),
                                     F.localtimestamp().alias("created_at")))
    store.chunks.append(spark.createDataFrame([], CHUNK_SCHEMA))
    return new.select("*", F.lit(True).alias("created"), F.lit(0).cast("long").alias("entries"))


def append_embedded(store: CollectionStore, rows: DataFrame, dimension: int) -> None:
    """Append embedded rows to a store; those whose embedding failed go to a table of their own."""
    rows = materialize(rows, f"{store.root}/embedded-{uuid.uuid4().hex[:12]}")
    store.chunks.append(rows.filter(embedding_failure(F.col("embedding"), dimension).isNull()))
    set_aside_failed(store, rows, dimension)


def ingest_texts(spark: SparkSession, data_dir: str, name: str = "plain_texts", embedder=DEFAULT_EMBEDDER,
                 metric: str = "cosine", store_root: str | None = None) -> DataFrame:
    """Embed whole documents into a collection, skipping ids already stored; report the counts.

    Only documents whose id the collection lacks are embedded (anti-join
    first), and the appended batch is written before the counts are read.
    """
    store = CollectionStore.seeded(spark, store_root or run_dir(spark, "ingest_texts"), data_dir)
    stored = store.chunks.read().filter(F.col("collection") == F.lit(name))
    before = stored.select(F.count_distinct("chunk_id").alias("n")).first()["n"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    new = (docs.select(F.col("doc_id").cast("string").alias("chunk_id"), "text",
                       F.map_filter(F.create_map(F.lit("source"), F.col("source"), F.lit("lang"), F.col("lang")),
                                    lambda k, v: v.isNotNull()).alias("metadata"))
           .dropDuplicates(["chunk_id"])
           .join(stored.select("chunk_id"), "chunk_id", "left_anti"))
    vectors = embed(new, "text", embedder=embedder, key="chunk_id")
    batch = vectors.select("chunk_id", F.lit(name).alias("collection"), F.col("chunk_id").alias("doc_id"),
                           F.lit(0).alias("chunk_no"), "text", "embedding", "metadata",
                           F.lit(0).cast("long").alias("batch_id"), F.localtimestamp().alias("added_at"))
    append_embedded(store, batch, embedder.dim)
    conf = store.settings.read().filter(F.col("collection") == F.lit(name))
    if conf.isEmpty():
        store.settings.append(spark.createDataFrame(
            [(name, embedder.name, embedder.dim, metric)],
            "collection string, embedder string, dimension int, metric string").select(
                "*", F.lit(None).cast("int").alias("chunk_size"), F.lit(None).cast("int").alias("chunk_overlap"),
                F.localtimestamp().alias("created_at")))
    after = store.chunks.read().filter(F.col("collection") == F.lit(name)).select(
        F.count_distinct("chunk_id").alias("n")).first()["n"]
    ingested = docs.select(F.count_distinct("doc_id").alias("n"))
    return ingested.select(F.col("n").cast("long").alias("documents_ingested"),
                           F.lit(before).cast("long").alias("entries_before"),
                           F.lit(after).cast("long").alias("entries_after"))


def chunks_to_embed(spark: SparkSession, data_dir: str, name: str = "kb_docs", embedder=DEFAULT_EMBEDDER,
                    batch_size: int = 10, store_root: str | None = None) -> DataFrame:
    """Directory chunks whose id the collection does not hold yet; only those are embedded and appended.

    Stored vectors are reused: an id already in the collection (valid or not)
    is never embedded again, even if its text changed. The store starts from
    the given stored rows, so a second run over the same store returns nothing.
    """
    store = CollectionStore.seeded(spark, store_root or run_dir(spark, "chunks_to_embed"), data_dir)
    chunks = chunk_tokens(spark, data_dir, 512, 20)
    stored = store.chunks.read().filter(F.col("collection") == F.lit(name)).select("chunk_id")
    missing = chunks.join(stored, "chunk_id", "left_anti").select("chunk_id", "file_id", "chunk_no", "text")
    missing = materialize(missing, f"{store.root}/pending-{uuid.uuid4().hex[:12]}")
    vectors = embed(missing, "text", embedder=embedder, batch_size=batch_size, key="chunk_id")
    append_embedded(store, vectors.select(
        "chunk_id", F.lit(name).alias("collection"), F.col("file_id").cast("string").alias("doc_id"),
        F.col("chunk_no").cast("int"), "text", "embedding", F.create_map().cast("map<string,string>").alias("metadata"),
        F.lit(0).cast("long").alias("batch_id"), F.localtimestamp().alias("added_at")), embedder.dim)
    return missing


VALID_SQL = """
  len(s.embedding) = c.dimension AND len(s.embedding) > 0
  AND list_bool_and(list_transform(s.embedding, lambda x: x IS NOT NULL AND isfinite(x)))
  AND list_bool_or(list_transform(s.embedding, lambda x: x <> 0))"""

ADD_TO_COLLECTION_SQL = f"""
WITH b AS (SELECT collection, batch_id, min(added_at) AS start FROM chunk_store GROUP BY ALL),
v AS (SELECT s.* FROM chunk_store s JOIN collections c USING (collection) WHERE {VALID_SQL}),
r AS (SELECT v.*, row_number() OVER (PARTITION BY v.collection, chunk_id
        ORDER BY b.start, v.batch_id, CAST(text AS BLOB), CAST(embedding AS VARCHAR), chunk_no, doc_id) AS rn
      FROM v JOIN b USING (collection, batch_id))
SELECT collection, chunk_id, doc_id, chunk_no, text, embedding, metadata, batch_id FROM r WHERE rn = 1
"""

UPSERT_COLLECTION_SQL = f"""
WITH v AS (SELECT s.* FROM chunk_store s JOIN collections c USING (collection) WHERE {VALID_SQL}),
r AS (SELECT v.*, row_number() OVER (PARTITION BY collection, chunk_id
        ORDER BY added_at DESC, batch_id DESC, CAST(text AS BLOB), CAST(embedding AS VARCHAR), chunk_no, doc_id) AS rn
      FROM v)
SELECT collection, chunk_id, doc_id, chunk_no, text, embedding, metadata, batch_id FROM r WHERE rn = 1
"""

COLLECTION_COUNT_SQL = """
SELECT c.collection, count(DISTINCT s.chunk_id) AS entries, count(DISTINCT s.doc_id) AS documents,
  count(s.chunk_id) AS rows
FROM collections c LEFT JOIN chunk_store s USING (collection) GROUP BY c.collection
"""

CLEAR_COLLECTION_SQL = """
SELECT collection, chunk_id, batch_id, added_at FROM chunk_store WHERE collection <> 'scratch'
"""

CHUNKS_TO_EMBED_SKIP_SQL = "SELECT DISTINCT chunk_id FROM chunk_store WHERE collection = 'kb_docs'"


def load_or_build(spark: SparkSession, data_dir: str, name: str = "commit_fields", store_root: str | None = None) -> DataFrame:
    """Reuse a collection that holds stored rows; otherwise build it from the fields-shape commit log.

    ``built`` tells which happened. Empty input writes nothing and returns no rows.
    """
    from ragspark.plans import indexing

    if store_root:
        kept = indexing.stored_chunks(spark, store_root, name)
        if not kept.isEmpty():
            return kept.select("chunk_id", "doc_id", "text", "metadata", F.lit(False).alias("built"))
    stored = stored_rows(spark, data_dir).filter(F.col("collection") == F.lit(name))
    if not stored.isEmpty():
        rows = load_collection(spark, data_dir, name)
        return rows.select("chunk_id", "doc_id", "text", "metadata", F.lit(False).alias("built"))
    empty = spark.createDataFrame([], "chunk_id string, doc_id string, text string, metadata map<string,string>, built boolean")
    if read_table(spark, data_dir, "commit_log_a").isEmpty():
        return empty
    root = store_root or run_dir(spark, "load_or_build")
    indexing.index_commit_log_a(spark, data_dir, name, store_root=root)
    built = indexing.stored_chunks(spark, root, name)
    return built.select("chunk_id", "doc_id", "text", "metadata", F.lit(True).alias("built"))


_VALID_ROW_SQL = """(len(s.embedding) = c.dimension
  AND list_bool_and(list_transform(s.embedding, lambda x: x IS NOT NULL AND isfinite(x)))
  AND list_bool_or(list_transform(s.embedding, lambda x: x <> 0)))"""

VALIDATE_COLLECTION_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM chunk_store),
conflicts AS (SELECT collection, chunk_id FROM d GROUP BY ALL
              HAVING count(DISTINCT {'t': text, 'e': embedding}) > 1),
checked AS (SELECT d.collection, d.chunk_id, d.batch_id, CASE
    WHEN d.embedding IS NULL OR len(d.embedding) = 0 THEN 'empty vector'
    WHEN len(d.embedding) <> c.dimension THEN 'wrong dimension'
    WHEN NOT list_bool_and(list_transform(d.embedding, lambda x: x IS NOT NULL AND isfinite(x))) THEN 'non-finite'
    WHEN NOT list_bool_or(list_transform(d.embedding, lambda x: x <> 0)) THEN 'zero vector'
    WHEN f.chunk_id IS NOT NULL THEN 'conflicting id'
    WHEN NOT coalesce(regexp_matches(d.text, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]'), false)
      THEN 'empty text' END AS problem
  FROM d JOIN collections c USING (collection) LEFT JOIN conflicts f USING (collection, chunk_id))
SELECT collection, chunk_id, batch_id, problem FROM checked WHERE problem IS NOT NULL
"""

NEW_CHUNKS_PER_BATCH_SQL = f"""
WITH s AS (SELECT s.*, {_VALID_ROW_SQL} AS valid FROM chunk_store s JOIN collections c USING (collection)),
b AS (SELECT collection, batch_id, min(added_at) AS start FROM chunk_store GROUP BY ALL),
w AS (SELECT collection, chunk_id, batch_id AS win FROM (
        SELECT s.collection, s.chunk_id, s.batch_id, row_number() OVER (PARTITION BY s.collection, s.chunk_id
          ORDER BY b.start, s.batch_id) AS rn FROM s JOIN b USING (collection, batch_id) WHERE s.valid) WHERE rn = 1),
per AS (SELECT collection, batch_id, count(*) AS rows, count(*) FILTER (WHERE NOT valid) AS invalid FROM s GROUP BY ALL),
ids AS (SELECT DISTINCT s.collection, s.batch_id, s.chunk_id, w.win FROM s JOIN w USING (collection, chunk_id) WHERE s.valid)
SELECT per.collection, per.batch_id, per.rows, per.invalid,
  coalesce(count(ids.chunk_id) FILTER (WHERE ids.win = per.batch_id), 0) AS added,
  coalesce(count(ids.chunk_id) FILTER (WHERE ids.win <> per.batch_id), 0) AS skipped
FROM per LEFT JOIN ids USING (collection, batch_id) GROUP BY per.collection, per.batch_id, per.rows, per.invalid
"""
