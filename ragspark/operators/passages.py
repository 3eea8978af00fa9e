"""Which texts hold given passages, found for many passages in one pass over the texts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragspark.operators.storage import materialize
from ragspark.session import run_dir

BLOCK = 4 << 20  # characters of passages searched at once


def passage_sources(passages: DataFrame, docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Pairs (item_id, doc_id) where the text of ``docs`` holds the whole text of ``passages``, case and white space included.

    Passages go to every task as one automaton, in blocks of bounded size, each a pass
    over the texts. Null passages are in no text; empty ones are in every text, of which
    only some are listed.
    """
    import ahocorasick

    spark = docs.sparkSession
    passages = passages.filter("text is not null").select("item_id", "text")
    blocks = int((passages.agg(F.sum(F.length("text"))).first()[0] or 0) // block) + 1
    schema = T.StructType([passages.schema["item_id"], docs.schema["doc_id"]])
    work = run_dir(spark, "passages")
    for b in range(blocks):
        ids: dict[str, list] = {}
        for row in passages.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect():
            ids.setdefault(row.text, []).append(row.item_id)
        shared = spark.sparkContext.broadcast(ids)

        def find(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            matcher = ahocorasick.Automaton()
            for text in filter(None, shared.value):
                matcher.add_word(text, text)
            matcher.make_automaton()
            for pdf in batches:
                found = [(item, doc) for doc, text in zip(pdf["doc_id"], pdf["text"]) if len(matcher)
                         for passage in {p for _, p in matcher.iter(text)} for item in shared.value[passage]]
                found += [(item, pdf["doc_id"].iloc[0]) for item in shared.value.get("", [])]
                if found:
                    yield pd.DataFrame(found, columns=["item_id", "doc_id"])

        materialize(docs.filter("text is not null").select("doc_id", "text").mapInPandas(find, schema), f"{work}/block={b}")
        shared.unpersist()
    return spark.read.schema(schema).parquet(*(f"{work}/block={b}" for b in range(blocks)))
