"""Answer synthesis over several prompts per question: compact folding, refine and tree summaries.

These modes are sequential within one question (each step needs the answer
of the one before), so each question's few packs or hits are listed in its row
and folded there; Spark spreads the questions. A generator is any
callable ``prompt -> answer text``; a step that raises leaves the question
with a null response and an error, never failing the job.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.operators.generation import extractive_answer
from ragspark.session import share_package

RESULT_SCHEMA = "query_id string, response string, error string, steps int"


def template(context: str, question: str) -> str:
    """The answer template, or the bare question without context."""
    if not context:
        return question
    return f"Context information:\n{context}\n\nQuery: {question}\n\nResponse:"


class ExtractiveGenerator:
    """Offline generator: the context sentence sharing the most tokens with the question."""

    name = "local-extractive"

    def __call__(self, prompt: str) -> str:
        return extractive_answer(prompt)


DEFAULT_GENERATOR = ExtractiveGenerator()


def _answers(rows: DataFrame, order: str, text: str, answer: Callable[[str, list[str]], tuple[str, int]], failed: int | None) -> DataFrame:
    """``answer(question, texts)`` of every question, with its texts by ``order``: the answer and the number of calls.

    A question whose answer fails counts ``failed`` calls, by default one per text.
    """
    share_package(rows.sparkSession)
    parts = rows.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct(order, text, "question"))).alias("parts"))
    asked = parts.select("query_id", F.col("parts")[0]["question"].alias("question"), F.col(f"parts.{text}").alias("texts"))

    def answered(batches):
        for pdf in batches:
            out = []
            for question, texts in zip(pdf["question"], pdf["texts"]):
                try:
                    response, calls = answer(question, list(texts))
                    out.append((response, None, calls))
                except Exception as exc:
                    out.append((None, f"{type(exc).__name__}: {exc}", len(texts) if failed is None else failed))
            made = pd.DataFrame(out, columns=["response", "error", "steps"]).astype({"steps": "int32"})
            yield pd.concat([pdf[["query_id"]].reset_index(drop=True), made], axis=1)

    return asked.mapInPandas(answered, RESULT_SCHEMA)


def _one_by_one(generator) -> Callable[[str, list[str]], tuple[str, int]]:
    """The first text is answered alone, each later one with the answer so far placed before it."""
    def answer(question: str, texts: list[str]) -> tuple[str, int]:
        so_far = None
        for text in texts:
            so_far = generator(template(text if so_far is None else f"{so_far}\n\n{text}", question))
        return so_far, len(texts)

    return answer


def fold_packs(packs: DataFrame, generator=DEFAULT_GENERATOR) -> DataFrame:
    """One answer per question from ``pack_no``-ordered ``context`` packs.

    The first pack is answered alone; each later pack is answered with the
    answer so far placed before its context.
    """
    return _answers(packs, "pack_no", "context", _one_by_one(generator), None)


def refine(hits: DataFrame, generator=DEFAULT_GENERATOR) -> DataFrame:
    """A first answer from the top hit, then one refinement per further hit in rank order."""
    return _answers(hits, "rank", "text", _one_by_one(generator), None)


def tree_summarize(hits: DataFrame, generator=DEFAULT_GENERATOR, fan_in: int = 2) -> DataFrame:
    """Hits summarized in groups of ``fan_in``, then summaries of summaries until one remains."""
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")

    def answer(question: str, level: list[str]) -> tuple[str, int]:
        calls = 0
        while True:
            groups = [level[i:i + fan_in] for i in range(0, len(level), fan_in)]
            level = [generator(template("\n\n".join(g), question)) for g in groups]
            calls += len(groups)
            if len(level) == 1:
                return level[0], calls

    return _answers(hits, "rank", "text", answer, 0)
