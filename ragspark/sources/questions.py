"""The runnable question set from a question feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ragspark.functions.text import has_token


def runnable_questions(feed: DataFrame, key: str = "query_id", text_col: str = "question",
                       keep: list[str] | None = None) -> DataFrame:
    """One row per ``key`` whose question holds a non-white-space character.

    Redelivered rows repeat their key with equal values, so any row stands for
    all: the dedupe is a keyed aggregation with partial aggregation before the
    shuffle. The question text is kept exactly, padding and case included.
    """
    keep = keep if keep is not None else [c for c in feed.columns if c not in (key, text_col)]
    return feed.filter(has_token(F.col(text_col))).select(key, text_col, *keep).dropDuplicates([key])
