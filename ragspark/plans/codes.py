"""Jobs over vectors stored as short codes: write the codes of all collections, and search them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragspark.functions.vectors import norm
from ragspark.operators.codes import decode_vectors, encode_vectors, fit_codebooks
from ragspark.operators.retrieval import SCORE_DECIMALS, nearest
from ragspark.operators.storage import first_version, materialize, write_version
from ragspark.plans.retrieval import entries, query_vectors
from ragspark.session import run_dir


def _stored_codes(spark: SparkSession, data_dir: str, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Entries, codes and codebooks under ``root``, made there at the first call."""
    parts = [first_version(spark, f"{root}/{part}") for part in ("entries", "codes", "codebooks")]
    if None not in parts:
        return tuple(parts)
    stored = write_version(entries(spark, data_dir, ["collection", "chunk_id", "doc_id", "embedding"]), f"{root}/entries")
    codebooks = write_version(fit_codebooks(stored), f"{root}/codebooks")
    return stored, write_version(encode_vectors(stored, codebooks), f"{root}/codes"), codebooks


def compress_collections(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Every entry's vector as a code of half a byte a dimension, and the vector read back from it."""
    _, codes, codebooks = _stored_codes(spark, data_dir, store_root or run_dir(spark, "compress_collections"))
    return decode_vectors(codes, codebooks)


def _score(metric: Column, a: Column, b: Column) -> Column:
    """The score of two vectors as the exact search gives it."""
    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda x, y: x + y)

    dot = total(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")))
    apart = total(F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double"))))
    return F.round(F.when(metric == "l2", apart).when(metric == "ip", dot).otherwise(dot / (norm(a) * norm(b))), SCORE_DECIMALS)


def retrieve_compressed(spark: SparkSession, data_dir: str, k: int = 3, candidates: int = 30, store_root: str | None = None) -> DataFrame:
    """About the ``k`` nearest entries per question vector: the codes are scanned, and the best ``candidates`` scored exactly."""
    root = store_root or run_dir(spark, "retrieve_compressed")
    stored, codes, codebooks = _stored_codes(spark, data_dir, root)
    queries = query_vectors(spark, data_dir)
    found = nearest(queries, decode_vectors(codes, codebooks).withColumnRenamed("decoded", "embedding"), k=candidates, entry_cols=["collection"])
    found = materialize(found.select("query_id", "collection", "chunk_id"), f"{run_dir(spark, 'candidates')}/found")
    pairs = found.join(stored, ["collection", "chunk_id"]).join(queries.select("query_id", "metric", F.col("embedding").alias("asked")), "query_id")
    scored = pairs.withColumn("score", _score(F.col("metric"), F.col("asked"), F.col("embedding")))
    best = Window.partitionBy("query_id").orderBy(F.when(F.col("metric") == "l2", F.col("score")).otherwise(-F.col("score")), "chunk_id")
    return scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "chunk_id", "doc_id", "score")
