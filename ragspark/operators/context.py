"""Context assembly and prompt building from ranked hits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The answer template: context block, the question, and the response cue.
PROMPT_TEMPLATE = "Context information:\n{context}\n\nQuery: {question}\n\nResponse:"
CONTEXT_SEPARATOR = "\n\n"


def prompt_expr(question: Column, context: Column) -> Column:
    """The template when ``context`` has a character, else the bare question."""
    templated = F.concat(F.lit("Context information:\n"), context, F.lit("\n\nQuery: "),
                         F.coalesce(question, F.lit("")), F.lit("\n\nResponse:"))
    return F.when(F.coalesce(F.length(context), F.lit(0)) > 0, templated).otherwise(question)


def ranked_lists(hits: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """One row per ``key`` with ``hits`` (array of structs of ``fields``) sorted by rank.

    A group holds at most k hits, so the list is bounded.
    """
    items = F.struct(F.col("rank"), *[F.col(f) for f in fields])
    return hits.groupBy(key).agg(F.array_sort(F.collect_list(items)).alias("hits"))


def assemble_context(hits: DataFrame, key: str = "query_id", text_col: str = "text") -> DataFrame:
    """``key``, ``n_hits`` and ``context``: hit texts in rank order joined by a blank line."""
    lists = ranked_lists(hits, key, [text_col])
    return lists.select(
        key,
        F.size("hits").cast("int").alias("n_hits"),
        F.array_join(F.transform("hits", lambda h: h[text_col]), CONTEXT_SEPARATOR).alias("context"),
    )
