"""Texts with optional metadata and ids brought into the document schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ragspark.operators.numbering import number_rows

def empty_metadata() -> Column:
    """The empty string map."""
    return F.create_map().cast("map<string,string>")


def metadata_of(**columns: Column) -> Column:
    """A string map of the given columns, leaving out keys whose value is null."""
    pairs = []
    for key, value in columns.items():
        pairs += [F.lit(key), value.cast("string")]
    if not pairs:
        return empty_metadata()
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def to_documents(df: DataFrame, id_col: str, text_col: str = "text", metadata: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id`` (string), ``text`` unchanged and ``metadata``; no row is dropped."""
    meta = metadata_of(**metadata) if metadata else empty_metadata()
    return df.select(F.col(id_col).cast("string").alias("doc_id"), F.col(text_col).alias("text"),
                     meta.alias("metadata"))


def assign_ids(df: DataFrame, order_col: str, offset: int = 0, prefix: str = "doc_") -> DataFrame:
    """Positional ids ``{prefix}{n}`` numbered by ascending ``order_col`` from ``offset``.

    The numbering is computed per range of the order column with summed
    offsets, so it is the same for any split of the input, and a later batch
    given ``offset`` = rows so far continues without collision.
    """
    numbered = number_rows(df, [order_col], "_n", offset)
    return numbered.withColumn("id", F.concat(F.lit(prefix), F.col("_n").cast("string"))).drop("_n")
