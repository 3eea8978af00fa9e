"""Documents whose stored chunks follow their sources.

A merge appends one table to the store: the chunks that are new or have another text
or metadata, and a removal mark for each stored version that no longer holds. A mark
is a row without a doc_id that names the chunk and the batch it came with. Readers
leave out marked versions, so a merge is seen as a whole or not at all, and costs
what it changes, whatever the size of the collection.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragspark.functions.vectors import embedding_failure
from ragspark.operators.collection import metadata_key
from ragspark.operators.embedding import embed
from ragspark.operators.storage import materialize
from ragspark.sources.store import CollectionStore, set_aside


def current_chunks(store: CollectionStore, collection: str) -> DataFrame:
    """The stored rows of ``collection`` that no removal mark names."""
    rows = store.chunks.read().filter(F.col("collection") == F.lit(collection))
    marks = rows.filter("doc_id is null").select("chunk_id", "batch_id")
    return rows.filter("doc_id is not null").join(marks, ["chunk_id", "batch_id"], "left_anti").select(*rows.columns)


def with_vanished(store: CollectionStore, collection: str, docs: DataFrame) -> DataFrame:
    """``docs`` and, with a null text, every stored document that they lack, so that a merge removes its chunks."""
    gone = current_chunks(store, collection).select("doc_id").distinct().join(docs.select("doc_id"), "doc_id", "left_anti")
    return docs.unionByName(gone, allowMissingColumns=True)


def with_embedder(embedder, batch_size: int = 16) -> Callable[[DataFrame], DataFrame]:
    """Adds embedding and error to rows of (chunk_id, text) by calling ``embedder``."""
    def run(rows: DataFrame) -> DataFrame:
        found = embed(rows, "text", embedder=embedder, batch_size=batch_size, key="chunk_id", keep_errors=True)
        problem = F.coalesce("embed_error", embedding_failure(F.col("embedding"), embedder.dim))
        return found.withColumn("error", problem).drop("embed_error")
    return run


def chunk_ids(columns: list[str]) -> Column:
    """``{doc_id}#{chunk_no}``, or ``{doc_id}#{doc_no}#{chunk_no}`` for a second or later document of the same id."""
    only = F.concat_ws("#", "doc_id", F.col("chunk_no").cast("string"))
    if "doc_no" not in columns:
        return only
    return F.when(F.coalesce("doc_no", F.lit(0)) == 0, only).otherwise(
        F.concat_ws("#", "doc_id", F.col("doc_no").cast("string"), F.col("chunk_no").cast("string")))


def merge_documents(store: CollectionStore, collection: str, docs: DataFrame, chunker: Callable[[DataFrame], DataFrame],
                    vectors: Callable[[DataFrame], DataFrame], unit: str = "doc_id") -> DataFrame:
    """Make the stored chunks of ``docs`` (doc_id, text, metadata) those that ``chunker`` cuts from them now.

    Documents that share an id are told apart by a column doc_no, and replaced together. Other documents stay as they are; one whose text is null loses its chunks. Only texts
    that the chunk of that id didn't have go to ``vectors``, which adds embedding and
    error. Chunks with an error are set aside. Their document stays as it was, or with
    ``unit`` chunk_id only they do. Returns them: chunk_id, doc_id, error.
    """
    chunks = chunker(docs).withColumn("chunk_id", chunk_ids(docs.columns))
    new = chunks.select("chunk_id", F.struct("doc_id", "chunk_no", "text", "metadata").alias("new"))
    held = current_chunks(store, collection).join(docs.select("doc_id"), "doc_id", "left_semi")
    held = held.select("chunk_id", F.struct("doc_id", "text", "metadata", "embedding", "batch_id").alias("held"))
    same_text = F.col("held.text").eqNullSafe(F.col("new.text")) & F.col("held").isNotNull()
    same = same_text & metadata_key(F.col("held.metadata")).eqNullSafe(metadata_key(F.col("new.metadata")))
    work = f"{store.root}/merge-{uuid.uuid4().hex[:12]}"
    changed = materialize(new.join(held, "chunk_id", "full").withColumn("same_text", same_text).filter(~same), f"{work}/changed")

    row = ["chunk_id", F.lit(collection).alias("collection"), "new.doc_id", F.col("new.chunk_no").cast("int").alias("chunk_no"), "new.text"]
    sent = changed.filter("new is not null and not same_text").select(*row, "new.metadata")
    sent = materialize(vectors(sent), f"{work}/embedded")
    failed = sent.filter("error is not null").select("chunk_id", "doc_id", "error")
    set_aside(store, sent.filter("error is not null").withColumnRenamed("error", "problem"))
    kept_back = failed.select(unit).distinct()

    batch = F.lit(store.chunks.version() + 1).cast("long").alias("batch_id")
    reused = changed.filter("new is not null and same_text").select(*row, "new.metadata", "held.embedding")
    added = sent.drop("error").unionByName(reused).join(kept_back, unit, "left_anti").withColumn("batch_id", batch)
    marks = changed.filter("held is not null").select("chunk_id", "held.doc_id", "held.batch_id").join(kept_back, unit, "left_anti")
    marks = marks.select("chunk_id", F.lit(collection).alias("collection"), "batch_id")
    table = added.unionByName(marks, allowMissingColumns=True).withColumn("added_at", F.localtimestamp())
    if not changed.isEmpty():
        store.chunks.append(table)
    return failed
