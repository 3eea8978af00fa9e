"""Question-answering jobs: embed questions, retrieve, assemble context, prompt, generate, report sources.

Questions are a table (or a stream, see ``ragspark.streaming``), so retrieval
is a k-nearest-neighbour join between question vectors and a collection.
Embedded collections and answers are written once before reuse, so model
calls are never repeated when Spark recomputes a stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.functions.text import snippet
from ragspark.operators.chunking import chunk_tokens
from ragspark.operators.context import prompt_expr, ranked_lists
from ragspark.operators.embedding import DEFAULT_EMBEDDER, embed
from ragspark.operators.generation import DEFAULT_SERVICE, generate
from ragspark.operators.retrieval import nearest
from ragspark.operators.storage import materialize
from ragspark.operators.synthesis import DEFAULT_GENERATOR, fold_packs, refine, tree_summarize as tree_fold
from ragspark.plans import indexing
from ragspark.plans.retrieval import CONTEXT_WINDOW, OUTPUT_TOKENS, TEMPLATE_TOKENS, attach_sources, pack_hits
from ragspark.plans.sources import to_questions
from ragspark.functions.text import n_tokens
from ragspark.session import run_dir
from ragspark.sources.store import Store
from ragspark.sources.tables import read_table


def _with_settings(df: DataFrame, metric: str, dim: int) -> DataFrame:
    return df.withColumn("metric", F.lit(metric)).withColumn("dimension", F.lit(dim))


def embedded_document_chunks(spark: SparkSession, data_dir: str, work: str, size: int = 512, overlap: int = 50,
                             embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Token-window chunks of every document with their vectors, written to ``work``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    chunks = chunk_tokens(docs, "text", size, overlap, keep=["doc_id"])
    chunks = embed(chunks, "text", embedder=embedder, key="doc_id")
    return materialize(chunks, f"{work}/chunks")


def embedded_documents(spark: SparkSession, data_dir: str, work: str, embedder=DEFAULT_EMBEDDER, kept: str | None = None) -> DataFrame:
    """Every document embedded whole (no chunking), written to ``work``.

    With the folder ``kept``, vectors are kept there and only documents of another text are embedded.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    if kept:
        docs = docs.filter("text is not null")
        store = Store(spark, kept, docs.withColumn("embedding", F.lit(None).cast("array<float>")).schema)
        store.append(embed(docs.join(store.read(), ["doc_id", "text"], "left_anti"), "text", embedder=embedder, key="doc_id"))
        return store.read().join(docs, ["doc_id", "text"], "left_semi")
    return materialize(embed(docs, "text", embedder=embedder, key="doc_id"), f"{work}/documents")


def benchmark_questions(spark: SparkSession, data_dir: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Benchmark passages as questions (``item_id``, ``question``), embedded."""
    bench = read_table(spark, data_dir, "benchmark").select(F.col("item_id"), F.col("text").alias("question"))
    return embed(bench, "question", embedder=embedder)


def embedded_questions(spark: SparkSession, data_dir: str, work: str, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Runnable questions with their vectors (text as stored, no prefix), written to ``work``."""
    questions = to_questions(spark, data_dir).select("query_id", "question")
    return materialize(embed(questions, "question", embedder=embedder, key="query_id"), f"{work}/questions")


def answer_benchmark(spark: SparkSession, data_dir: str, k: int = 3, embedder=DEFAULT_EMBEDDER,
                     work: str | None = None) -> DataFrame:
    """For each benchmark passage, the ``k`` closest document chunks and the context prompt.

    Chunks are 512-token windows with overlap 50; scores are cosine similarity
    rounded to six places, ties broken by ``doc_id`` then ``chunk_no``.
    """
    work = work or run_dir(spark, "answer_benchmark")
    chunks = embedded_document_chunks(spark, data_dir, work, 512, 50, embedder)
    questions = materialize(benchmark_questions(spark, data_dir, embedder), f"{work}/questions")
    hits = nearest(_with_settings(questions, "cosine", embedder.dim), chunks, k=k, query_key="item_id",
                   group_col=None, entry_cols=["doc_id", "chunk_no"], order_cols=["doc_id", "chunk_no"],
                   decimals=6)
    hits = hits.join(chunks.select("doc_id", "chunk_no", "text"), ["doc_id", "chunk_no"])
    lists = ranked_lists(hits, "item_id", ["doc_id", "chunk_no", "score", "text"])
    out = questions.select("item_id", "question").join(lists, "item_id", "left")
    hits_col = F.coalesce(F.col("hits"), F.array().cast(lists.schema["hits"].dataType))
    context = F.array_join(F.transform(hits_col, lambda h: h["text"]), "\n\n")
    return out.select(
        "item_id",
        F.transform(hits_col, lambda h: h["doc_id"]).alias("doc_ids"),
        F.transform(hits_col, lambda h: h["chunk_no"]).alias("chunk_nos"),
        F.transform(hits_col, lambda h: h["score"]).alias("scores"),
        prompt_expr(F.col("question"), context).alias("prompt"),
    )


def whole_document_hits(spark: SparkSession, data_dir: str, questions: DataFrame, key: str, work: str, k: int = 3,
                        embedder=DEFAULT_EMBEDDER, kept: str | None = None) -> DataFrame:
    """``key``, ``hit_doc_ids`` and ``prompt`` for questions (``key``, ``question``, ``embedding``)
    answered from the ``k`` nearest whole documents, ties broken by smaller doc_id."""
    return document_prompts(embedded_documents(spark, data_dir, work, embedder, kept), questions, key, k, embedder)


def document_prompts(docs: DataFrame, questions: DataFrame, key: str, k: int = 3, embedder=DEFAULT_EMBEDDER) -> DataFrame:
    """Prompts from the ``k`` nearest of the embedded whole documents ``docs`` (``doc_id``, ``text``, ``embedding``)."""
    hits = nearest(_with_settings(questions, "cosine", embedder.dim), docs, k=k, query_key=key, group_col=None,
                   entry_cols=["doc_id"], order_cols=["doc_id"])
    hits = hits.join(docs.select("doc_id", "text"), "doc_id")
    lists = ranked_lists(hits, key, ["doc_id", "text"])
    out = questions.select(key, "question").join(lists, key, "left")
    hits_col = F.coalesce(F.col("hits"), F.array().cast(lists.schema["hits"].dataType))
    context = F.array_join(F.transform(hits_col, lambda h: h["text"]), "\n\n")
    return out.select(key, F.transform(hits_col, lambda h: h["doc_id"]).alias("hit_doc_ids"),
                      prompt_expr(F.col("question"), context).alias("prompt"))


def ask_texts(spark: SparkSession, data_dir: str, k: int = 3, embedder=DEFAULT_EMBEDDER, service=DEFAULT_SERVICE,
              work: str | None = None, kept: str | None = None) -> DataFrame:
    """Answer each benchmark question from the ``k`` nearest whole documents.

    Documents are embedded whole; the question is embedded with the same
    embedder; hits are joined into a context, wrapped in the answer template
    and sent as prompt-shape requests (1000 tokens, temperature 0.7). Later calls with
    the same folder ``kept`` embed only new and changed documents.
    """
    work = work or run_dir(spark, "ask_texts")
    questions = materialize(benchmark_questions(spark, data_dir, embedder), f"{work}/questions")
    prompts = whole_document_hits(spark, data_dir, questions.withColumnRenamed("item_id", "query_id"), "query_id",
                                  work, k, embedder, kept)
    answered = generate(prompts, "prompt", service, shape="prompt", max_tokens=1000, temperature=0.7)
    return materialize(answered.select("query_id", "hit_doc_ids", "prompt", "response", "error"), f"{work}/answers")


def ranked_sources(hits: DataFrame, key: str, fields: dict[str, Column]) -> DataFrame:
    """``key`` and ``sources``: hit structs of ``fields`` sorted by rank."""
    items = F.struct(F.col("rank").cast("int").alias("rank"), *[c.alias(n) for n, c in fields.items()])
    by_rank = F.array_sort(F.collect_list(items), lambda a, b: a["rank"] - b["rank"])
    return hits.groupBy(key).agg(by_rank.alias("sources"))


def meta_or_na(key: str) -> Column:
    return F.when(F.map_contains_key(F.col("metadata"), F.lit(key)), F.col("metadata")[key]).otherwise(F.lit("N/A"))


def context_prompts(hits: DataFrame, questions: DataFrame, key: str = "query_id") -> DataFrame:
    """``key`` and ``prompt``: the question wrapped with its hit texts in rank order."""
    lists = hits.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_h"))
    joined = questions.select(key, "question").join(lists, key, "left")
    context = F.coalesce(F.array_join(F.transform("_h", lambda h: h["text"]), "\n\n"), F.lit(""))
    return joined.select(key, prompt_expr(F.col("question"), context).alias("prompt"))


def search_chunks(questions: DataFrame, chunks: DataFrame, k: int, embedder) -> DataFrame:
    """Hits of questions in a chunk collection by cosine, ties broken by doc_id then chunk_no."""
    hits = nearest(_with_settings(questions, "cosine", embedder.dim),
                   chunks.select("chunk_id", "doc_id", "chunk_no", "embedding"), k=k, group_col=None,
                   entry_cols=["chunk_id"], order_cols=["doc_id", "chunk_no"])
    return hits.join(chunks.select("chunk_id", "text", "metadata"), "chunk_id")


def ask_commit_log_c(spark: SparkSession, data_dir: str, k: int = 3, embedder=DEFAULT_EMBEDDER,
                     service=DEFAULT_SERVICE, store_root: str | None = None) -> DataFrame:
    """Questions answered from the three nearest message-style commit chunks, with a source report.

    With ``store_root`` the index is kept there, and later calls embed only what changed.
    Answers are chat-shape requests with 256 output tokens. The collection's
    entry counts before and after indexing are written to its ``index_log``.
    """
    work = run_dir(spark, "ask_commit_log_c")
    chunks = indexing.index_commit_log_c(spark, data_dir, embedder, store_root=store_root or f"{work}/store")
    questions = embedded_questions(spark, data_dir, work, embedder)
    hits = materialize(search_chunks(questions, chunks, k, embedder), f"{work}/hits")
    sources = ranked_sources(hits, "query_id", {
        "score": F.round("score", 4), "commit_hash": meta_or_na("commit_hash"), "author": meta_or_na("author"),
        "date": meta_or_na("date"), "snippet": snippet(F.col("text"), 500, "always")})
    prompts = context_prompts(hits, questions)
    answered = generate(prompts, "prompt", service, shape="chat", max_tokens=256)
    out = answered.join(sources, "query_id", "left")
    empty = F.array().cast(sources.schema["sources"].dataType)
    return materialize(out.select("query_id", "response", "error", F.coalesce("sources", empty).alias("sources")),
                       f"{work}/answers")


def ask_commit_log_a(spark: SparkSession, data_dir: str, k: int = 3, embedder=DEFAULT_EMBEDDER,
                     generator=DEFAULT_GENERATOR, collection: str = "commit_fields", store_root: str | None = None) -> DataFrame:
    """Questions about fields-shape commits answered in compact mode with scored 200-character snippets.

    The stored collection is reused when it holds rows. Hits are packed into
    as few prompts as the 4096-token window allows and the pack answers are
    folded into one.
    """
    work = run_dir(spark, "ask_commit_log_a")
    root = store_root or f"{work}/store"
    indexing.index_commit_log_a(spark, data_dir, collection, embedder=embedder, store_root=root)
    chunks = indexing.stored_chunks(spark, root, collection)
    questions = embedded_questions(spark, data_dir, work, embedder)
    hits = materialize(search_chunks(questions, chunks, k, embedder), f"{work}/hits")
    sources = ranked_sources(hits, "query_id", {
        "score": F.round("score", 4), "commit_hash": meta_or_na("commit_hash"), "author_name": meta_or_na("author_name"),
        "snippet": snippet(F.col("text"), 200, "always")})
    answers = _compact_answers(hits, questions, generator)
    out = questions.select("query_id").join(answers, "query_id", "left").join(sources, "query_id", "left")
    empty = F.array().cast(sources.schema["sources"].dataType)
    return materialize(out.select("query_id", "response", "error", F.coalesce("sources", empty).alias("sources")),
                       f"{work}/answers")


def _packs(hits: DataFrame, questions: DataFrame, window: int = CONTEXT_WINDOW, output: int = OUTPUT_TOKENS) -> DataFrame:
    """``query_id, question, pack_no, context`` with hits packed greedily into the context window."""
    sized = hits.select("query_id", "rank", "text", n_tokens(F.col("text")).cast("long").alias("n"))
    lists = sized.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "n", "text"))).alias("_h"))
    joined = lists.join(questions.select("query_id", "question"), "query_id")
    budget = F.lit(window - output - TEMPLATE_TOKENS) - n_tokens(F.col("question"))
    packed = joined.select("query_id", "question", "_h", F.posexplode(
        pack_hits(F.transform("_h", lambda h: F.struct(h["rank"].alias("rank"), h["n"].alias("n"))), budget))
        .alias("pack_no", "_p"))
    texts = F.transform(F.col("_p.ranks"), lambda r: F.filter("_h", lambda h: h["rank"] == r)[0]["text"])
    return packed.select("query_id", "question", F.col("pack_no").cast("int"),
                         F.array_join(texts, "\n\n").alias("context"))


def _compact_answers(hits: DataFrame, questions: DataFrame, generator) -> DataFrame:
    return fold_packs(_packs(hits, questions), generator)


def _query_hits(spark: SparkSession, data_dir: str, k: int = 3) -> tuple[DataFrame, DataFrame]:
    hits = attach_sources(spark, data_dir, k)
    questions = to_questions(spark, data_dir).select("query_id", "question")
    return hits, questions


def _asked(hits: DataFrame, questions: DataFrame) -> DataFrame:
    """Every question with its hits; one without hits has a single empty text, so it is asked bare."""
    return questions.join(hits.select("query_id", "rank", "text"), "query_id", "left").select(
        "query_id", "question", F.coalesce("rank", F.lit(1)).alias("rank"), F.coalesce("text", F.lit("")).alias("text"))


def synthesize(spark: SparkSession, data_dir: str, k: int = 3, generator=DEFAULT_GENERATOR) -> DataFrame:
    """One answer per question from its packed context, folding the answers of several packs into one."""
    hits, questions = _query_hits(spark, data_dir, k)
    packs = _packs(hits, questions)
    bare = questions.join(hits.select("query_id"), "query_id", "left_anti").select(
        "query_id", "question", F.lit(0).alias("pack_no"), F.lit("").alias("context"))
    return fold_packs(packs.unionByName(bare), generator)


def refine_synthesis(spark: SparkSession, data_dir: str, k: int = 3, generator=DEFAULT_GENERATOR) -> DataFrame:
    """A first answer from the top hit, refined with each further hit in rank order."""
    hits, questions = _query_hits(spark, data_dir, k)
    return refine(_asked(hits, questions), generator)


def tree_summarize(spark: SparkSession, data_dir: str, k: int = 3, generator=DEFAULT_GENERATOR,
                   fan_in: int = 2) -> DataFrame:
    """Hits summarized in groups of ``fan_in``, then the summaries summarized until one answer remains."""
    hits, questions = _query_hits(spark, data_dir, k)
    return tree_fold(_asked(hits, questions), generator, fan_in)


def ask_directory(spark: SparkSession, data_dir: str, k: int = 3, embedder=DEFAULT_EMBEDDER,
                  service=DEFAULT_SERVICE) -> DataFrame:
    """Questions answered against the collection built from the folder of text files.

    Answers are records-shape requests with 512 output tokens and temperature 0.7.
    """
    work = run_dir(spark, "ask_directory")
    indexing.index_directory(spark, data_dir, embedder=embedder, store_root=f"{work}/store")
    chunks = indexing.stored_chunks(spark, f"{work}/store", "kb_docs")
    questions = embedded_questions(spark, data_dir, work, embedder)
    hits = materialize(search_chunks(questions, chunks, k, embedder), f"{work}/hits")
    paths = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(
        F.struct("rank", F.col("metadata")["file_path"].alias("path")))).alias("_p"))
    prompts = context_prompts(hits, questions)
    answered = generate(prompts, "prompt", service, shape="records", max_tokens=512, temperature=0.7)
    out = answered.join(paths, "query_id", "left")
    return materialize(out.select("query_id", "response", "error", F.coalesce(
        F.transform("_p", lambda p: p["path"]), F.array().cast("array<string>")).alias("hit_paths")),
        f"{work}/answers")


def ask_with_sources(spark: SparkSession, data_dir: str, k: int = 5, service=DEFAULT_SERVICE) -> DataFrame:
    """Each cached question vector answered from its five nearest stored chunks, with ranked sources."""
    work = run_dir(spark, "ask_with_sources")
    hits = materialize(attach_sources(spark, data_dir, k), f"{work}/hits")
    sources = ranked_sources(hits, "query_id", {"chunk_id": F.col("chunk_id"), "doc_id": F.col("doc_id"),
                                          "score": F.col("score"), "text": F.col("text"),
                                          "metadata": F.col("metadata")})
    vectors = read_table(spark, data_dir, "query_vectors").filter(F.col("embedding").isNotNull()).select(
        "query_id", "collection")
    asked = read_table(spark, data_dir, "questions").select("query_id", "question").dropDuplicates(["query_id"])
    base = vectors.join(asked, "query_id", "left")
    prompts = context_prompts(hits, base.withColumn("question", F.coalesce("question", F.lit(""))))
    answered = generate(prompts, "prompt", service, shape="prompt", max_tokens=1000, temperature=0.7)
    out = base.join(sources, "query_id", "left").join(answered.select("query_id", "response"), "query_id", "left")
    empty = F.array().cast(sources.schema["sources"].dataType)
    return materialize(out.select("query_id", "collection", "question", F.coalesce("sources", empty).alias("sources"),
                                  "response"), f"{work}/answers")
