"""Jobs that talk to model endpoints: request bodies, response parsing, retries, endpoint-backed runs.

Request bodies are built as JSON in the JVM. Calls run in Arrow-batched
pandas UDFs, so the number of partitions bounds the concurrent requests an
endpoint sees; each call has a timeout and bounded retries, and a call that
still fails becomes a row error instead of failing the job. Responses are
parsed in the JVM by the strict rules of ``operators.responses``.
"""

from __future__ import annotations

import json
import urllib.error
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.functions.hashing import HashEmbedder
from ragspark.operators import responses
from ragspark.operators.generation import DEFAULT_SERVICE, generate, service_udf
from ragspark.operators.requests import embedding_batches, inputs_body, records_body
from ragspark.operators.storage import materialize
from ragspark.plans.retrieval import build_prompt
from ragspark.session import run_dir, share_package
from ragspark.sources.tables import read_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "chunk_store").select("chunk_id", "text")


def embedding_requests(spark: SparkSession, data_dir: str, batch_size: int = 16) -> DataFrame:
    """Distinct (chunk_id, text) items grouped into ``{"inputs": [...]}`` requests of at most 16."""
    batches = embedding_batches(_items(spark, data_dir), "chunk_id", "text", batch_size)
    return batches.select("request_no", F.col("ids").alias("chunk_ids"), inputs_body(F.col("texts")).alias("body"))


def embedding_requests_records(spark: SparkSession, data_dir: str, batch_size: int = 10) -> DataFrame:
    """Distinct (chunk_id, text) items grouped into ``{"dataframe_records": [...]}`` requests of at most 10."""
    batches = embedding_batches(_items(spark, data_dir), "chunk_id", "text", batch_size)
    return batches.select("request_no", F.col("ids").alias("chunk_ids"), records_body(F.col("texts")).alias("body"))


def _embed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows that share a request id are copies of one call.
    return read_table(spark, data_dir, "embed_calls").select("request_id", "inputs", "body").dropDuplicates(["request_id"])


def parse_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per input of each call: its vector by position, or an error."""
    return responses.parse_embeddings(_embed_calls(spark, data_dir))


def split_failed_embeddings(spark: SparkSession, data_dir: str, dim: int = 32, strict: bool = False,
                            quarantine_dir: str | None = None) -> DataFrame:
    """Every parsed input marked accepted or rejected with a reason; rejected rows go to a quarantine table."""
    marked = responses.split_failed_embeddings(responses.parse_embeddings(_embed_calls(spark, data_dir)), dim)
    rejected = materialize(marked.filter(~F.col("accepted")),
                           quarantine_dir or f"{run_dir(spark, 'split_failed_embeddings')}/rejected")
    if strict and not rejected.isEmpty():
        raise ValueError("embedding responses were rejected; see the quarantine table")
    return marked.select("request_id", "position", "accepted", "reason")


def parse_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer text or an error for every completion call, by the strict branch rules."""
    return responses.parse_completions(read_table(spark, data_dir, "completion_calls"))


def parse_completions_lax(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``parse_completions``, accepting empty texts from choices and outputs."""
    return responses.parse_completions(read_table(spark, data_dir, "completion_calls"), lax=True)


def final_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One outcome per request id: the latest attempt with text, else the latest error."""
    return responses.final_completions(parse_completions(spark, data_dir))


class LocalEmbeddingService:
    """Offline embedding endpoint: answers requests of both shapes with ``{"predictions": [...]}``."""

    def __init__(self, embedder=None):
        self.embedder = embedder or HashEmbedder(64)

    def __call__(self, bodies: list[str]) -> list[tuple[int, str]]:
        out = []
        for raw in bodies:
            try:
                request = json.loads(raw)
                texts = request["inputs"] if "inputs" in request else [record["text"] for record in request["dataframe_records"]]
            except (ValueError, KeyError, TypeError):
                out.append((400, json.dumps({"error": "malformed request"})))
                continue
            vectors = self.embedder(texts).tolist() if texts else []
            out.append((200, json.dumps({"predictions": vectors})))
        return out


class HttpEmbeddingService:
    """Remote embedding endpoint: one POST per request body with a timeout; credentials stay in headers."""

    def __init__(self, url: str, headers: dict[str, str] | None = None, timeout: float = 30.0):
        self.url = url
        self.headers = {"Content-Type": "application/json", **(headers or {})}
        self.timeout = timeout

    def __call__(self, bodies: list[str]) -> list[tuple[int, str]]:
        out = []
        for raw in bodies:
            request = urllib.request.Request(self.url, data=raw.encode("utf-8"), headers=self.headers, method="POST")
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    out.append((response.status, response.read().decode("utf-8", "replace")))
            except urllib.error.HTTPError as exc:
                out.append((exc.code, exc.read().decode("utf-8", "replace")))
        return out


def embed_through_endpoint(items: DataFrame, id_col: str, text_col: str, service, batch_size: int = 16,
                           retries: int = 2, backoff: float = 0.5, out_dir: str | None = None, shape: str = "inputs") -> DataFrame:
    """Embed distinct (id, text) items through ``service`` in requests of ``batch_size``, of shape inputs or records.

    Returns ``id_col``, ``text_col``, ``embedding`` and ``error``. The responses are written
    once before parsing, so a recomputed stage never calls the endpoint again.
    """
    spark = items.sparkSession
    share_package(spark)
    batches = embedding_batches(items, id_col, text_col, batch_size)
    target = max(1, spark.sparkContext.defaultParallelism * 2)
    sent = batches.repartition(target).withColumn("_body", {"inputs": inputs_body, "records": records_body}[shape](F.col("texts")))
    replies = sent.select("request_no", "ids", F.col("texts").alias("inputs"),
                          service_udf(service, 1, retries, backoff)(F.col("_body")).alias("_r"))
    replies = materialize(replies.select("request_no", "ids", "inputs", F.col("_r.status").alias("status"),
                                         F.col("_r.response").alias("body"),
                                         F.col("_r.transport_error").alias("transport_error")),
                          out_dir or f"{run_dir(spark, 'embed_with_endpoint')}/responses")
    calls = replies.select(F.col("request_no").cast("string").alias("request_id"), "inputs",
                           F.coalesce(F.col("body"), F.lit("")).alias("body"), "status", "transport_error", "ids")
    parsed = responses.parse_embeddings(calls.select("request_id", "inputs", "body"))
    meta = calls.select("request_id", "ids", "status", "transport_error")
    joined = parsed.join(meta, "request_id")
    error = (F.when(F.col("transport_error").isNotNull(), F.col("transport_error"))
             .when(~F.col("status").between(200, 299), F.concat(F.lit("status "), F.col("status").cast("string")))
             .otherwise(F.col("error")))
    return joined.select(F.element_at("ids", F.col("position") + 1).alias(id_col), F.col("input").alias(text_col),
                         F.when(error.isNull(), F.col("embedding")).alias("embedding"), error.alias("error"))


def embed_with_endpoint(spark: SparkSession, data_dir: str, service=None, batch_size: int = 16) -> DataFrame:
    """Every distinct chunk text embedded through an endpoint in bounded batches with retries."""
    return embed_through_endpoint(_items(spark, data_dir), "chunk_id", "text", service or LocalEmbeddingService(),
                                  batch_size)


def generate_prompts(spark: SparkSession, data_dir: str, service=DEFAULT_SERVICE) -> DataFrame:
    """One completion per prompt of ``build_prompt`` with the pluggable generator (prompt shape)."""
    prompts = build_prompt(spark, data_dir).select("query_id", "prompt")
    answered = generate(prompts, "prompt", service, shape="prompt", max_tokens=1000, temperature=0.7)
    return answered.select("query_id", "prompt", "response", "error")


def generate_with_endpoint(spark: SparkSession, data_dir: str, service=DEFAULT_SERVICE, concurrency: int | None = None,
                           retries: int = 2) -> DataFrame:
    """Prompts sent to a completion endpoint with at most ``concurrency`` calls in flight, retried, written once."""
    prompts = build_prompt(spark, data_dir).select("query_id", "prompt")
    width = concurrency or max(1, spark.sparkContext.defaultParallelism)
    answered = generate(prompts.repartition(width, "query_id"), "prompt", service, shape="prompt", max_tokens=1000,
                        temperature=0.7, retries=retries)
    return materialize(answered.select("query_id", "response", "error"),
                       f"{run_dir(spark, 'generate_with_endpoint')}/answers")
