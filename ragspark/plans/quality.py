"""Jobs that measure answers and settings offline, and renew answers whose sources changed."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.functions.text import SPACE_PATTERN, has_token
from ragspark.operators.chunking import chunk_tokens
from ragspark.operators.collection import latest_state, valid_rows
from ragspark.operators.embedding import DEFAULT_EMBEDDER, embed, embedder_named
from ragspark.operators.generation import DEFAULT_SERVICE
from ragspark.operators.passages import passage_sources
from ragspark.operators.retrieval import nearest
from ragspark.operators.storage import materialize
from ragspark.plans.retrieval import entries
from ragspark.plans.sources import to_questions
from ragspark.plans.stored import answer_from
from ragspark.session import run_dir
from ragspark.sources.tables import read_table

CHUNK_SETTINGS = {"whole": None, "512/20": (512, 20), "512/50": (512, 50)}  # name: tokens and overlap


def _plain(text: Column) -> Column:
    """``text`` without outer white space, and each inner run of it as one space."""
    return F.trim(F.regexp_replace(text, SPACE_PATTERN, " "))


def answer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per job and generator, how many saved answers are quoted from a hit, and from one of the document asked about.

    A question counts once, by its latest answers.
    """
    question = ["job", "generator", "query_id"]
    answers = read_table(spark, data_dir, "saved_answers").select(*question, "collection", "about_doc", "hits", "answered_at", _plain(F.col("response")).alias("response"))
    latest = answers.groupBy(*question).agg(F.max("answered_at").alias("answered_at"))
    answers = materialize(answers.join(latest, [*question, "answered_at"]).distinct(), f"{run_dir(spark, 'answer_quality')}/answers")
    given = answers.filter("response <> ''")
    hits = given.withColumn("chunk_id", F.explode("hits")).drop("hits")
    texts = entries(spark, data_dir, ["collection", "chunk_id", "doc_id", "text"], only=hits.select("collection", "chunk_id"))
    quotes = hits.join(texts, ["collection", "chunk_id"]).filter(F.contains(_plain(F.col("text")), F.col("response")))
    quotes = quotes.groupBy(*question).agg(F.max((F.col("doc_id") == F.col("about_doc")).cast("int")).alias("same"))
    counts = answers.groupBy(*question).agg(F.max((F.coalesce("response", F.lit("")) != "").cast("int")).alias("answered")).join(quotes, question, "left")
    totals = counts.groupBy("job", "generator").agg(F.count("*").alias("questions"), F.sum("answered").alias("answered"), F.count("same").alias("quoted"),
                                                    F.coalesce(F.sum("same"), F.lit(0)).alias("same_document"))
    return totals.withColumn("share", F.col("same_document") / F.col("questions"))


def compare_chunk_settings(spark: SparkSession, data_dir: str, k: int = 3, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """How often search finds the document that a passage was taken from, for each way to cut the documents.

    Passages of the benchmark that some document holds are the questions.
    """
    work = run_dir(spark, "compare_chunk_settings")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    items = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    sources = passage_sources(items, docs)
    asked = items.join(sources.select("item_id").distinct(), "item_id")
    asked = materialize(embed(asked, "text", embedder=embedder, key="item_id").select(
        "item_id", "embedding", F.lit("cosine").alias("metric"), F.lit(embedder.dim).alias("dimension")), f"{work}/questions")
    out = None
    for name, setting in CHUNK_SETTINGS.items():
        chunks = (chunk_tokens(docs, "text", *setting, keep=["doc_id"]) if setting else
                  docs.filter(has_token(F.col("text"))).withColumn("chunk_no", F.lit(0)))
        chunks = materialize(embed(chunks, "text", embedder=embedder, key="doc_id").select("doc_id", "chunk_no", "embedding"), f"{work}/{name.replace('/', '-')}")
        hits = nearest(asked, chunks, k=k, query_key="item_id", group_col=None, entry_cols=["doc_id", "chunk_no"],
                       order_cols=["doc_id", "chunk_no"], decimals=6)
        first = hits.join(sources.distinct(), ["item_id", "doc_id"]).groupBy("item_id").agg(F.min("rank").alias("rank"))
        row = asked.join(first, "item_id", "left").agg(
            F.count("*").alias("questions"), F.count("rank").alias("found"), F.avg(F.coalesce(1 / F.col("rank"), F.lit(0.0))).alias("mrr"))
        row = row.select(F.lit(name).alias("setting"), F.lit(chunks.count()).cast("long").alias("chunks"), "questions", "found", "mrr")
        out = row if out is None else out.unionByName(row)
    return out


def stale_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved answers whose latest hits were removed or changed since: their key, and how many hits of each kind."""
    key = ["query_id", "job", "generator", "collection"]
    saved = read_table(spark, data_dir, "saved_answers").select(*key, "answered_at", "hits")
    latest = saved.groupBy(*key).agg(F.max("answered_at").alias("answered_at"))
    hits = saved.join(latest, [*key, "answered_at"]).select(*key, "answered_at", F.explode("hits").alias("chunk_id")).filter("chunk_id is not null").distinct()
    hits = materialize(hits, f"{run_dir(spark, 'stale_answers')}/hits")
    rows = read_table(spark, data_dir, "chunk_store").join(hits.select("collection", "chunk_id").distinct(), ["collection", "chunk_id"], "left_semi")
    conf = read_table(spark, data_dir, "collections")
    now = hits.join(latest_state(rows, conf).select("collection", "chunk_id", "text"), ["collection", "chunk_id"], "left")
    # A text counts as known if it was stored by the time of the answer; its first time is enough to tell.
    known = valid_rows(rows, conf).groupBy("collection", "chunk_id", "text").agg(F.min("added_at").alias("since"))
    now = now.join(known, ["collection", "chunk_id", "text"], "left")
    removed = F.col("text").isNull()
    changed = ~removed & ~F.coalesce(F.col("since") <= F.col("answered_at"), F.lit(False))
    return now.groupBy(*key).agg(F.count_if(removed).alias("removed"), F.count_if(changed).alias("changed")).filter("removed + changed > 0")


def refresh_answers(spark: SparkSession, data_dir: str, k: int = 3, service=DEFAULT_SERVICE) -> DataFrame:
    """Saved answers that rest on removed or changed chunks, with a new answer from the current entries of their collection."""
    work = run_dir(spark, "refresh_answers")
    stale = materialize(stale_answers(spark, data_dir), f"{work}/stale")
    asked = stale.select("query_id", "collection").distinct().join(to_questions(spark, data_dir).select("query_id", "question"), "query_id")
    conf = read_table(spark, data_dir, "collections")
    current = latest_state(read_table(spark, data_dir, "chunk_store"), conf).select("collection", "chunk_id", "text", "embedding")
    answers = None
    for listed in conf.join(asked.select("collection").distinct(), "collection", "left_semi").collect():
        mine = F.col("collection") == F.lit(listed.collection)
        found = answer_from(materialize(current.filter(mine), f"{work}/{quote(listed.collection, safe='')}/entries"), asked.filter(mine).drop("collection"),
                            listed.metric, embedder_named(listed.embedder), k, service, f"{work}/{quote(listed.collection, safe='')}")
        found = found.select("query_id", F.lit(listed.collection).alias("collection"), "response", "error", F.lit(True).alias("asked"))
        answers = found if answers is None else answers.unionByName(found)
    if answers is None:
        answers = spark.createDataFrame([], "query_id string, collection string, response string, error string, asked boolean")
    error = F.when(F.col("asked").isNull(), "unknown question").otherwise(F.col("error"))
    return stale.join(answers, ["query_id", "collection"], "left").select(
        "query_id", "job", "generator", "collection", "removed", "changed", "response", error.alias("error"))
