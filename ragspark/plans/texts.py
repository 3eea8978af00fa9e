"""Jobs that cut and embed texts: token windows, sentence chunks, vectors of texts and questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.operators import chunking
from ragspark.operators.embedding import DEFAULT_EMBEDDER, embed
from ragspark.plans.sources import to_questions
from ragspark.sources.tables import read_table


def chunk_id_of(doc_id: F.Column, chunk_no: F.Column) -> F.Column:
    """``{doc_id}#{chunk_no}``."""
    return F.concat(doc_id.cast("string"), F.lit("#"), chunk_no.cast("string"))


def chunk_tokens(spark: SparkSession, data_dir: str, size: int = 512, overlap: int = 20) -> DataFrame:
    """Token windows of every text file (size 512, overlap 20 by default)."""
    files = read_table(spark, data_dir, "text_files").select("file_id", "content")
    chunks = chunking.chunk_tokens(files, "content", size, overlap, keep=["file_id"])
    return chunks.select(chunk_id_of(F.col("file_id"), F.col("chunk_no")).alias("chunk_id"), "file_id", "chunk_no",
                         "n_tokens", "text")


def chunk_sentences(spark: SparkSession, data_dir: str, size: int = 512, overlap: int = 50) -> DataFrame:
    """Sentence-packed chunks of every text file (size 512, overlap 50 by default)."""
    files = read_table(spark, data_dir, "text_files").select("file_id", "content")
    chunks = chunking.chunk_sentences(files, "content", size, overlap, keep=["file_id"])
    return chunks.select("file_id", "chunk_no", "n_tokens", "text")


def embed_texts(spark: SparkSession, data_dir: str, embedder=DEFAULT_EMBEDDER, batch_size: int = 16) -> DataFrame:
    """One vector per text file, requested in batches of ``batch_size`` texts."""
    files = read_table(spark, data_dir, "text_files").select("file_id", "content")
    return embed(files, "content", embedder=embedder, batch_size=batch_size).select("file_id", "embedding")


def embed_questions(spark: SparkSession, data_dir: str, embedder=DEFAULT_EMBEDDER, batch_size: int = 16) -> DataFrame:
    """The vector of each runnable question, text exactly as stored, no prefix."""
    questions = to_questions(spark, data_dir)
    return embed(questions, "question", embedder=embedder, batch_size=batch_size).select("query_id", "embedding")


# Signed token hash in SQL: bucket h mod 64, sign + when floor(h / 64) is even.
TOKEN_SQL = r"'[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"


def hash_embedding_sql(table: str, key: str, text: str, where: str = "TRUE") -> str:
    """DuckDB statement of the default embedder: ``key, embedding`` for each row of ``table``."""
    return f"""
WITH src AS (SELECT {key} AS k, {text} AS t FROM {table} WHERE {where}),
toks AS (SELECT k, unnest(regexp_extract_all(t, {TOKEN_SQL})) AS tok FROM src),
h AS (SELECT k, CAST(('0x' || left(md5(tok), 8)) AS BIGINT) AS h FROM toks),
s AS (SELECT k, h % 64 AS b, sum(CASE WHEN (h // 64) % 2 = 0 THEN 1 ELSE -1 END) AS v FROM h GROUP BY k, h % 64)
SELECT src.k AS {key}, list(CAST(coalesce(s.v, 0) AS FLOAT) ORDER BY d.b) AS embedding
FROM src CROSS JOIN range(64) d(b) LEFT JOIN s ON s.k = src.k AND s.b = d.b
GROUP BY src.k
"""


EMBED_TEXTS_SQL = hash_embedding_sql("text_files", "file_id", "content")
EMBED_QUESTIONS_SQL = hash_embedding_sql(
    "(SELECT query_id, any_value(question) AS question FROM questions GROUP BY query_id)", "query_id", "question",
    r"regexp_matches(question, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')")
