"""Text generation through a pluggable completion service.

The request body is built in the JVM in one of three shapes (prompt, records,
chat); a service turns a list of bodies into ``(status, response body)``
pairs; the response is parsed in the JVM by the strict rules. Services run in
Arrow-batched pandas UDFs, so the partition count bounds the number of
concurrent calls to a remote endpoint. A call that raises, or meets a busy or
failing server, is retried with backoff; one that still fails becomes a row
error, never a job failure.

``LocalCompletionService`` is the offline default: an extractive model that
answers with the context sentence sharing the most distinct tokens with the
question (earliest on ties), returned in the response shape that matches the
request shape.
"""

from __future__ import annotations

import json
import re
import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.functions.text import TOKEN_RE, WHITE_SPACE_PY
from ragspark.operators.requests import completion_body
from ragspark.operators.responses import completion_outcome
from ragspark.session import share_package

CONTEXT_HEAD = "Context information:\n"
QUERY_MARK = "\n\nQuery: "
RESPONSE_MARK = "\n\nResponse:"
_GAP, _IN_LINE = f"[{WHITE_SPACE_PY}]", "[" + WHITE_SPACE_PY.replace("\n", "") + "]"
# White space between the sentences of ``chunking.sentence_spans``: after a full stop, or with a blank line.
SENTENCE_GAP_RE = re.compile(f"{_GAP}(?:(?<=[.!?].){_GAP}*|(?<!{_GAP}.)(?:(?<=\n)|{_IN_LINE}*\n){_IN_LINE}*\n{_GAP}*)", re.DOTALL)
TRY_AGAIN = {408, 429, 500, 502, 503, 504}  # statuses of a busy or failing server


def split_prompt(prompt: str) -> tuple[str, str]:
    """(context, question) of a templated prompt; ('', prompt) for a bare question."""
    if prompt.startswith(CONTEXT_HEAD) and prompt.endswith(RESPONSE_MARK):
        body = prompt[len(CONTEXT_HEAD):-len(RESPONSE_MARK)]
        cut = body.rfind(QUERY_MARK)
        if cut >= 0:
            return body[:cut], body[cut + len(QUERY_MARK):]
    return "", prompt


def extractive_answer(prompt: str | None) -> str:
    """The context sentence sharing the most distinct lower-cased tokens with the question."""
    if not prompt:
        return ""
    context, question = split_prompt(prompt)
    if not context:
        return ""
    wanted = {t.lower() for t in TOKEN_RE.findall(question)}
    best, best_score = "", -1
    for sentence in SENTENCE_GAP_RE.split(context):
        words = TOKEN_RE.findall(sentence)
        score = len(wanted.intersection(map(str.lower, words))) if words else -1
        if score > best_score:
            best, best_score = sentence.strip(WHITE_SPACE_PY), score
    return best


def _prompt_of(body: dict) -> tuple[str, str]:
    if "messages" in body:
        return "chat", body["messages"][0]["content"]
    if "dataframe_records" in body:
        return "records", body["dataframe_records"][0]["prompt"]
    return "prompt", body["prompt"]


class LocalCompletionService:
    """Offline completion endpoint answering with ``extractive_answer``."""

    name = "local-extractive"

    def __call__(self, bodies: list[str]) -> list[tuple[int, str]]:
        out = []
        for raw in bodies:
            try:
                shape, prompt = _prompt_of(json.loads(raw))
            except (ValueError, KeyError, IndexError, TypeError):
                out.append((400, json.dumps({"error": "malformed request"})))
                continue
            answer = extractive_answer(prompt)
            if shape == "chat":
                body = {"choices": [{"message": {"role": "assistant", "content": answer}}]}
            else:
                body = {"predictions": [answer]}
            out.append((200, json.dumps(body, ensure_ascii=False)))
        return out


class HttpCompletionService:
    """Remote completion endpoint: one POST per body with a timeout.

    Credentials go in ``headers`` and never into DataFrame columns or plans.
    """

    def __init__(self, url: str, headers: dict[str, str] | None = None, timeout: float = 60.0):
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


def call_service(bodies: list[str | None], service, batch_size: int = 1, retries: int = 2,
                 backoff: float = 0.5) -> list[tuple[int | None, str | None, str | None]]:
    """(status, body, transport error) per request.

    Requests whose call fails, or that a busy or failing server turns away, are sent
    again after a growing pause; the rest of their batch isn't. Null requests are never sent.
    """
    results: list = [(None, None, None)] * len(bodies)
    sent = [i for i, body in enumerate(bodies) if body is not None]
    for start in range(0, len(sent), batch_size):
        waiting = sent[start:start + batch_size]
        for attempt in range(retries + 1):
            if attempt:
                time.sleep(backoff * 2 ** (attempt - 1))
            try:
                replies = list(service([bodies[i] for i in waiting]))
                if len(replies) != len(waiting):
                    raise RuntimeError(f"{len(replies)} replies for {len(waiting)} requests")
            except Exception as exc:
                for i in waiting:
                    results[i] = (None, None, f"{type(exc).__name__}: {exc}")
                continue
            for i, (status, body) in zip(waiting, replies):
                results[i] = (status, body, None)
            waiting = [i for i in waiting if results[i][0] in TRY_AGAIN]
            if not waiting:
                break
    return results


def service_udf(service, batch_size: int = 1, retries: int = 2, backoff: float = 0.5):
    """Pandas UDF body -> struct(status, response, transport_error)."""

    @F.pandas_udf("struct<status:int,response:string,transport_error:string>")
    def _call(bodies: pd.Series) -> pd.DataFrame:
        replies = call_service(bodies.astype(object).where(bodies.notna(), None).tolist(), service, batch_size, retries, backoff)
        return pd.DataFrame({
            "status": pd.array([r[0] for r in replies], dtype="Int32"),
            "response": [r[1] for r in replies],
            "transport_error": [r[2] for r in replies],
        })

    return _call


DEFAULT_SERVICE = LocalCompletionService()


def generate(df: DataFrame, prompt_col: str = "prompt", service=DEFAULT_SERVICE, shape: str = "prompt",
             max_tokens: int = 1000, temperature: float = 0.7, batch_size: int = 1, retries: int = 2,
             lax: bool = False) -> DataFrame:
    """Add ``response`` and ``error``: one completion per prompt.

    Rows with a null prompt are not sent and get an error.
    """
    share_package(df.sparkSession)
    body = completion_body(F.col(prompt_col), shape, max_tokens, temperature)
    sent = df.withColumn("_body", F.when(F.col(prompt_col).isNotNull(), body))
    sent = sent.withColumn("_reply", service_udf(service, batch_size, retries)(F.col("_body")))
    outcome = completion_outcome(F.col("_reply.response"), F.col("_reply.status"), lax)
    out = sent.withColumn("_outcome", outcome)
    error = (F.when(F.col("_body").isNull(), F.lit("no prompt"))
             .when(F.col("_reply.transport_error").isNotNull(), F.col("_reply.transport_error"))
             .otherwise(F.col("_outcome.error")))
    return (out.withColumn("response", F.when(error.isNull(), F.col("_outcome.text")))
            .withColumn("error", error)
            .drop("_body", "_reply", "_outcome"))
