"""Places of regular-expression matches in texts, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """The leftmost non-overlapping matches, or what one of their groups holds."""
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(group))


def starts(text: Column, found: Column, pattern: str) -> Column:
    """Where each of ``found``, the matches of ``pattern``, starts, in code points from 0.

    The text between matches and the matches' own lengths add up to the places.
    """
    lengths = F.arrays_zip(F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.transform(found, F.length).alias("own"))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("out"))
    return F.slice(F.aggregate(lengths, first, lambda a, x: F.struct(
        (a["at"] + x["gap"] + F.coalesce(x["own"], F.lit(0))).alias("at"),
        F.array_append(a["out"], a["at"] + x["gap"]).alias("out")), lambda a: a["out"]), F.lit(1), F.size(found))
