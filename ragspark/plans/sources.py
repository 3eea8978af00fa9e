"""Jobs that bring raw inputs into the library's schemas: questions, documents, commit files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.operators.storage import materialize
from ragspark.session import run_dir
from ragspark.sources import documents as docs
from ragspark.sources.commit_files import commit_records, unreadable_files
from ragspark.sources.questions import runnable_questions
from ragspark.sources.tables import read_table


def to_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runnable questions: one per query id, blank questions and redelivered copies left out."""
    feed = read_table(spark, data_dir, "questions").select("query_id", "question", "asked_at")
    return runnable_questions(feed)


def to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with a string id and ``{source, lang}`` metadata (null values left out)."""
    table = read_table(spark, data_dir, "documents")
    return docs.to_documents(table, "doc_id", "text", {"source": F.col("source"), "lang": F.col("lang")})


def assign_ids(spark: SparkSession, data_dir: str, order_col: str = "doc_id", offset: int = 0) -> DataFrame:
    """Positional ids ``doc_0, doc_1, ...`` by ascending ``order_col``, with empty metadata."""
    table = read_table(spark, data_dir, "documents").select("doc_id", "text")
    numbered = docs.assign_ids(table, order_col, offset)
    return numbered.select("doc_id", "id", "text", docs.empty_metadata().alias("metadata"))


def read_commits(spark: SparkSession, data_dir: str, shape: str = "A", strict: bool = False,
                 quarantine_dir: str | None = None) -> DataFrame:
    """Commit records of the export files of one shape, unreadable files written to a quarantine table."""
    files = read_table(spark, data_dir, "export_files").select("file_id", "file_name", "shape", "content")
    bad = materialize(unreadable_files(files, shape), quarantine_dir or f"{run_dir(spark, 'read_commits')}/quarantine")
    if strict and not bad.isEmpty():
        raise ValueError(f"unreadable commit files, see {quarantine_dir or 'the quarantine table'}")
    records = commit_records(files, shape, key_cols=["file_name"])
    return records.select("file_name", "record_no", "commit_hash", "author_name", "author_email", "author", "date",
                          "subject", "body", "message", "changes", "stats", "files_changed")


TO_QUESTIONS_SQL = r"""
SELECT query_id, any_value(question) AS question, any_value(asked_at) AS asked_at FROM questions
WHERE regexp_matches(question, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
GROUP BY query_id
"""

TO_DOCUMENTS_SQL = """
SELECT CAST(doc_id AS VARCHAR) AS doc_id, text,
  map_from_entries(list_filter([{'k': 'source', 'v': source}, {'k': 'lang', 'v': lang}], lambda e: e.v IS NOT NULL)) AS metadata
FROM documents
"""

ASSIGN_IDS_SQL = """
SELECT doc_id, 'doc_' || CAST(row_number() OVER (ORDER BY doc_id) - 1 AS VARCHAR) AS id, text,
  MAP {}::MAP(VARCHAR, VARCHAR) AS metadata
FROM documents
"""
