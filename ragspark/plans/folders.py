"""A real folder of text files as a stored collection, embedded through an endpoint."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.functions.vectors import vector_problem
from ragspark.operators.chunking import chunk_tokens
from ragspark.operators.merging import current_chunks, merge_documents, with_vanished
from ragspark.operators.storage import materialize
from ragspark.plans.endpoints import LocalEmbeddingService, embed_through_endpoint
from ragspark.plans.indexing import record_settings
from ragspark.session import run_dir
from ragspark.sources.directory import read_directory
from ragspark.sources.store import CollectionStore


class EndpointSettings:
    """An embedding endpoint: what its vectors are called and how long they are, and how it is asked."""

    def __init__(self, service=None, name: str = "hash-md5-64", dim: int = 64, shape: str = "records", batch_size: int = 10,
                 retries: int = 2, backoff: float = 0.5):
        self.service, self.name, self.dim = service or LocalEmbeddingService(), name, dim
        self.shape, self.batch_size, self.retries, self.backoff = shape, batch_size, retries, backoff

    def vectors(self) -> Callable[[DataFrame], DataFrame]:
        """Adds embedding and error to rows of (chunk_id, text); a vector that can't be searched counts as an error."""
        def run(rows: DataFrame) -> DataFrame:
            found = embed_through_endpoint(rows, "chunk_id", "text", self.service, self.batch_size, self.retries, self.backoff, shape=self.shape)
            error = F.coalesce("error", vector_problem(F.col("embedding"), self.dim))
            found = found.select("chunk_id", F.when(error.isNull(), F.col("embedding")).alias("embedding"), error.alias("error"))
            return rows.join(found, "chunk_id")
        return run


def index_folder(spark: SparkSession, folder: str, endpoint: EndpointSettings | None = None, collection: str = "kb_docs",
                 store_root: str | None = None) -> DataFrame:
    """Bring ``collection`` in line with the text files below ``folder``, cut into token windows (512 / 20).

    Only chunks whose text isn't stored yet go to the endpoint, so a run after a failure
    or a change sends what is missing; chunks of files that are gone are removed. Chunks
    that can't be embedded go to the store's ``failed`` tables with the reason. One row
    per chunk: file_path, chunk_no, text, embedding, error.
    """
    endpoint = endpoint or EndpointSettings()
    root = store_root or run_dir(spark, "index_folder")
    store = CollectionStore(spark, root)
    docs = read_directory(spark, folder).select(F.col("file_path").alias("doc_id"), "text", F.create_map(
        F.lit("file_path"), F.col("file_path"), F.lit("file_name"), F.col("file_name"), F.lit("file_size"), F.col("file_size").cast("string")).alias("metadata"))
    docs = materialize(docs, f"{run_dir(spark, 'index_folder')}/documents")

    def cut(rows: DataFrame) -> DataFrame:
        return chunk_tokens(rows, "text", 512, 20)

    failed = merge_documents(store, collection, with_vanished(store, collection, docs), cut, endpoint.vectors(), unit="chunk_id")
    record_settings(spark, store, collection, endpoint, "cosine", 512, 20)
    chunks = cut(docs).withColumn("chunk_id", F.concat_ws("#", "doc_id", F.col("chunk_no").cast("string")))
    stored = current_chunks(store, collection).select("chunk_id", "embedding")
    out = chunks.join(failed.select("chunk_id", "error"), "chunk_id", "left").join(stored, "chunk_id", "left")
    return out.select(F.col("doc_id").alias("file_path"), F.col("chunk_no").cast("int").alias("chunk_no"), "text",
                      F.when(F.col("error").isNull(), F.col("embedding")).alias("embedding"), "error")
