"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame; all but the last
return rows of documents. ``run`` writes what a stage returns and gives the next one
a scan of it, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.llm.decontamination import find_leaks
from ragspark.llm.mixing import mix_sources
from ragspark.llm.queries import END_ID, MOST, SHARE, TOXIC, WEIGHTS, toxicity_model
from ragspark.llm.shingle_join import group_similar
from ragspark.llm.tables import new_path, written
from ragspark.llm.token_files import read_token_files, write_token_files
from ragspark.llm.toxicity import drop_toxic
from ragspark.sources.tables import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the documents in ``ids``, which grow with them and so are never broadcast."""
    return docs.join(ids.select("doc_id").distinct().hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, trained on labelled toxic ones, doesn't take for toxic."""
    return drop_toxic(docs, toxicity_model(docs, read_table(spark, folder, "labels")), TOXIC)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that of the smallest id, of each group that shares 80 % of its five-word shingles."""
    return _without(docs, group_similar(docs, 5, 80).where(F.col("component_id") < F.col("doc_id")))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no test item of the benchmark."""
    return _without(docs, find_leaks(docs, read_table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of all sources near their target weights; some come twice."""
    return mix_sources(docs, WEIGHTS, SHARE, MOST).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of all documents, and the place of each in them."""
    path = new_path(spark, "corpus-tokens")
    write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), END_ID)
    return read_token_files(spark, path, with_ids=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("near copies", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix),
    ("token files", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
