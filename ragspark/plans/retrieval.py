"""Jobs that search stored collections with cached question vectors and shape the hits.

Search is exact: each question meets every valid entry of its own collection
in blocks of bounded size, of which only each question's nearest are kept (see
``operators.retrieval``), so no other question x entry pair is ever shuffled. The
hits are few (k per question); joining them back to entry text is a small
join that adaptive execution broadcasts from its measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.functions.text import iso_instant, n_tokens, snippet
from ragspark.operators import collection as coll
from ragspark.operators.context import assemble_context as context_of
from ragspark.operators.context import prompt_expr
from ragspark.operators.requests import chat_body, prompt_body, prompt_records_body
from ragspark.operators.retrieval import nearest, score_all
from ragspark.plans.sources import to_questions
from ragspark.operators.storage import materialize
from ragspark.session import run_dir
from ragspark.sources.tables import read_table
from ragspark.operators.partitioning import broadcast_if_small

CONTEXT_WINDOW = 4096
OUTPUT_TOKENS = 256
TEMPLATE_TOKENS = 4


def entries(spark: SparkSession, data_dir: str, columns: list[str] | None = None,
            only: DataFrame | None = None) -> DataFrame:
    """Valid entries of every collection as stored by its batches in order (only the keys of ``only`` if given)."""
    return coll.collection_state(read_table(spark, data_dir, "chunk_store"), read_table(spark, data_dir, "collections"),
                                 columns, only)


def query_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cached question vectors with a vector, carrying their collection's metric and dimension."""
    qv = read_table(spark, data_dir, "query_vectors").filter(F.col("embedding").isNotNull())
    conf = read_table(spark, data_dir, "collections").select("collection", "metric", "dimension")
    return qv.select("query_id", "collection", "embedding").join(broadcast_if_small(conf), "collection")


def _search_entries(spark: SparkSession, data_dir: str, where: Column | None = None) -> DataFrame:
    found = entries(spark, data_dir, ["collection", "chunk_id", "doc_id", "embedding"])
    if where is not None:
        found = found.filter(where)
    return found


def score_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cached question vector scored against every entry of its collection by the collection's metric."""
    pairs = score_all(query_vectors(spark, data_dir), _search_entries(spark, data_dir), entry_cols=["collection", "chunk_id"])
    return pairs.select("query_id", "collection", "chunk_id", "score")


def retrieve_top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` nearest entries per cached question vector, ties broken by chunk_id."""
    hits = nearest(query_vectors(spark, data_dir), _search_entries(spark, data_dir), k=k,
                   entry_cols=["collection", "doc_id"], order_cols=["chunk_id"])
    return hits.select("query_id", "rank", "chunk_id", "doc_id", "score")


def attach_sources(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each hit with its entry's stored text and metadata."""
    # The hits are few (k per question) and used twice, so they are written once.
    hits = materialize(nearest(query_vectors(spark, data_dir), _search_entries(spark, data_dir), k=k,
                               entry_cols=["collection", "doc_id"], order_cols=["chunk_id"]),
                       f"{run_dir(spark, 'attach_sources')}/hits")
    stored = entries(spark, data_dir, ["collection", "chunk_id", "text", "metadata"], only=hits)
    joined = hits.join(stored, ["collection", "chunk_id"])
    return joined.select("query_id", "rank", "chunk_id", "doc_id", "score", "text", "metadata")


def meta_value(key: str) -> Column:
    """Metadata value under ``key``, 'N/A' when the key is absent."""
    return F.when(F.map_contains_key(F.col("metadata"), F.lit(key)), F.col("metadata")[key]).otherwise(F.lit("N/A"))


def source_report(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Hits as position, score to four places, hash, author, date and a 500-character snippet."""
    hits = attach_sources(spark, data_dir, k)
    return hits.select("query_id", F.col("rank").alias("position"), F.round("score", 4).alias("score"),
                       meta_value("commit_hash").alias("commit_hash"), meta_value("author").alias("author"),
                       meta_value("date").alias("date"), snippet(F.col("text"), 500, "always").alias("snippet"))


def source_report_compact(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Hits as score, hash, author name and a 200-character snippet."""
    hits = attach_sources(spark, data_dir, k)
    return hits.select("query_id", F.col("rank").alias("position"), F.round("score", 4).alias("score"),
                       meta_value("commit_hash").alias("commit_hash"), meta_value("author_name").alias("author_name"),
                       snippet(F.col("text"), 200, "always").alias("snippet"))


def source_report_cut(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Hits with hash, author, date and a 300-character snippet marked only when cut."""
    hits = attach_sources(spark, data_dir, k)
    return hits.select("query_id", F.col("rank").alias("position"), F.round("score", 4).alias("score"),
                       meta_value("commit_hash").alias("commit_hash"), meta_value("author").alias("author"),
                       meta_value("date").alias("date"), snippet(F.col("text"), 300, "cut").alias("snippet"))


def hit_counts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Hits and distinct documents per runnable question; questions that found nothing keep 0 and 0."""
    hits = retrieve_top_k(spark, data_dir, k)
    per = hits.groupBy("query_id").agg(F.count("chunk_id").alias("n_hits"), F.count_distinct("doc_id").alias("n_docs"))
    questions = to_questions(spark, data_dir).select("query_id")
    out = questions.join(per, "query_id", "left")
    return out.select("query_id", F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits"),
                      F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"))


def assemble_context(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per cached question vector: the hit texts in rank order joined by '\\n\\n' ('' without hits)."""
    contexts = context_of(attach_sources(spark, data_dir, k))
    qv = read_table(spark, data_dir, "query_vectors").filter(F.col("embedding").isNotNull()).select("query_id")
    out = qv.join(contexts, "query_id", "left")
    return out.select("query_id", F.coalesce("n_hits", F.lit(0)).alias("n_hits"),
                      F.coalesce("context", F.lit("")).alias("context"))


def _prompts(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    questions = to_questions(spark, data_dir).select("query_id", "question")
    contexts = assemble_context(spark, data_dir, k).select("query_id", "context")
    joined = questions.join(contexts, "query_id", "left").withColumn("context", F.coalesce("context", F.lit("")))
    return joined.select("query_id", (F.length("context") > 0).alias("has_context"),
                         prompt_expr(F.col("question"), F.col("context")).alias("prompt"))


def build_prompt(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each runnable question wrapped in the answer template with its context, or bare without one."""
    return _prompts(spark, data_dir, k)


def completion_requests(spark: SparkSession, data_dir: str, max_tokens: int = 1000, temperature: float = 0.7) -> DataFrame:
    """Prompt-shape request bodies: prompt, max_tokens, temperature."""
    return _prompts(spark, data_dir).select("query_id", prompt_body(F.col("prompt"), max_tokens, temperature).alias("body"))


def completion_requests_records(spark: SparkSession, data_dir: str, max_tokens: int = 512,
                                temperature: float = 0.7) -> DataFrame:
    """Records-shape request bodies: one record of prompt, temperature, max_tokens."""
    return _prompts(spark, data_dir).select(
        "query_id", prompt_records_body(F.col("prompt"), max_tokens, temperature).alias("body"))


def completion_requests_chat(spark: SparkSession, data_dir: str, max_tokens: int = 256) -> DataFrame:
    """Chat-shape request bodies: one user message and max_tokens."""
    return _prompts(spark, data_dir).select("query_id", chat_body(F.col("prompt"), max_tokens).alias("body"))


PACKS_TYPE = "array<struct<ranks:array<int>,n:bigint>>"


def pack_hits(hits: Column, budget: Column) -> Column:
    """Greedy packing of rank-ordered ``struct(rank, n)`` hits into packs within ``budget`` tokens.

    A hit joins the current pack when the pack's tokens plus its own stay
    within the budget, else it opens the next pack; a hit larger than the
    budget alone forms its own pack and is not cut. The fold runs in the JVM
    over one question's hits.
    """
    def step(packs, h):
        last = F.try_element_at(packs, F.lit(-1))
        fits = (F.size(packs) > 0) & (last["n"] + h["n"] <= budget)
        head = F.slice(packs, 1, F.greatest(F.size(packs) - 1, F.lit(0)))
        grown = F.concat(head, F.array(F.struct(F.concat(last["ranks"], F.array(h["rank"])).alias("ranks"),
                                                (last["n"] + h["n"]).alias("n"))))
        opened = F.concat(packs, F.array(F.struct(F.array(h["rank"]).alias("ranks"), h["n"].alias("n"))))
        return F.when(fits, grown).otherwise(opened)

    return F.aggregate(hits, F.array().cast(PACKS_TYPE), step)


def pack_context(spark: SparkSession, data_dir: str, k: int = 3, window: int = CONTEXT_WINDOW,
                 output: int = OUTPUT_TOKENS) -> DataFrame:
    """Per question, its ranked hits packed into prompts that fit the context window."""
    hits = attach_sources(spark, data_dir, k).select(
        "query_id", "rank", n_tokens(F.col("text")).cast("long").alias("n"))
    lists = hits.groupBy("query_id").agg(F.array_sort(F.collect_list(F.struct("rank", "n"))).alias("_hits"))
    questions = to_questions(spark, data_dir).select("query_id", n_tokens(F.col("question")).alias("_q"))
    joined = lists.join(questions, "query_id")
    budget = F.lit(window - output - TEMPLATE_TOKENS) - F.col("_q")
    packed = joined.select("query_id", F.posexplode(pack_hits(F.col("_hits"), budget)).alias("pack_no", "_p"))
    return packed.select("query_id", F.col("pack_no").cast("int"), F.col("_p.ranks").alias("ranks"),
                         F.col("_p.n").alias("n_tokens"))


def retrieve_in_date_range(spark: SparkSession, data_dir: str, start: str = "2023-01-01T00:00:00Z",
                           end: str = "2024-01-01T00:00:00Z", k: int = 3) -> DataFrame:
    """Nearest entries per question vector among those whose metadata date lies in [start, end)."""
    date = iso_instant(F.try_element_at(F.col("metadata"), F.lit("date")))
    lo, hi = iso_instant(F.lit(start)), iso_instant(F.lit(end))
    found = entries(spark, data_dir).filter((date >= lo) & (date < hi))
    hits = nearest(query_vectors(spark, data_dir), found.select("collection", "chunk_id", "doc_id", "embedding"), k=k,
                   entry_cols=["collection"], order_cols=["chunk_id"])
    return hits.select("query_id", "rank", "chunk_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """For every ready-made vector, its ``k`` nearest vectors (itself included) by squared L2 distance."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    sized = vectors.filter(F.size("embedding") > 0)
    mode = sized.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if mode is None:
        return spark.createDataFrame([], "vec_id bigint, rank int, neighbour_id bigint, distance double")
    dim = int(mode["d"])
    usable = sized.filter(F.size("embedding") == dim)
    queries = usable.select("vec_id", F.lit("l2").alias("metric"), F.lit(dim).alias("dimension"), "embedding")
    candidates = usable.select(F.col("vec_id").alias("neighbour_id"), "embedding")
    hits = nearest(queries, candidates, k=k, query_key="vec_id", group_col=None, entry_cols=["neighbour_id"],
                   order_cols=["neighbour_id"])
    return hits.select("vec_id", "rank", "neighbour_id", F.col("score").alias("distance"))


# DuckDB statements of the same results over the tables registered as views.
_STATE_SQL = """
b AS (SELECT collection, batch_id, min(added_at) AS start FROM chunk_store GROUP BY ALL),
v AS (SELECT s.* FROM chunk_store s JOIN collections c USING (collection)
      WHERE len(s.embedding) = c.dimension
        AND list_bool_and(list_transform(s.embedding, lambda x: x IS NOT NULL AND isfinite(x)))
        AND list_bool_or(list_transform(s.embedding, lambda x: x <> 0))),
st AS (SELECT * EXCLUDE (rn) FROM (SELECT v.*, row_number() OVER (PARTITION BY v.collection, chunk_id
        ORDER BY b.start, v.batch_id, CAST(text AS BLOB), chunk_no, doc_id) AS rn
      FROM v JOIN b USING (collection, batch_id)) WHERE rn = 1),
q AS (SELECT qv.query_id, qv.collection, CAST(qv.embedding AS DOUBLE[]) AS e, c.metric FROM query_vectors qv
      JOIN collections c USING (collection)
      WHERE qv.embedding IS NOT NULL AND len(qv.embedding) = c.dimension
        AND list_bool_and(list_transform(qv.embedding, lambda x: x IS NOT NULL AND isfinite(x)))),
p AS (SELECT q.query_id, q.collection, st.chunk_id, st.doc_id, st.text, st.metadata, q.metric,
        CASE q.metric
          WHEN 'ip' THEN list_dot_product(q.e, CAST(st.embedding AS DOUBLE[]))
          WHEN 'l2' THEN list_sum(list_transform(range(1, len(q.e) + 1),
                           lambda i: (q.e[i] - CAST(st.embedding[i] AS DOUBLE)) ** 2))
          ELSE list_dot_product(q.e, CAST(st.embedding AS DOUBLE[]))
               / (sqrt(list_dot_product(q.e, q.e)) * sqrt(list_dot_product(CAST(st.embedding AS DOUBLE[]), CAST(st.embedding AS DOUBLE[]))))
        END AS score
      FROM q JOIN st USING (collection)
      WHERE q.metric <> 'cosine' OR list_dot_product(q.e, q.e) > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY
             CASE WHEN metric = 'l2' THEN round(score, 12) ELSE -round(score, 12) END, chunk_id) AS rank FROM p)
"""

SCORE_PAIRS_SQL = f"WITH {_STATE_SQL} SELECT query_id, collection, chunk_id, score FROM p"

RETRIEVE_TOP_K_SQL = f"""WITH {_STATE_SQL}
SELECT query_id, CAST(rank AS INT) AS rank, chunk_id, doc_id, score FROM ranked WHERE rank <= 3"""

ATTACH_SOURCES_SQL = f"""WITH {_STATE_SQL}
SELECT query_id, CAST(rank AS INT) AS rank, chunk_id, doc_id, score, text, metadata FROM ranked WHERE rank <= 3"""

_META = "CASE WHEN map_contains(metadata, '{k}') THEN metadata['{k}'] ELSE 'N/A' END AS {k}"

SOURCE_REPORT_SQL = f"""WITH {_STATE_SQL}
SELECT query_id, CAST(rank AS INT) AS position, round(score, 4) AS score, {_META.format(k='commit_hash')},
  {_META.format(k='author')}, {_META.format(k='date')}, left(text, 500) || '...' AS snippet
FROM ranked WHERE rank <= 3"""

SOURCE_REPORT_COMPACT_SQL = f"""WITH {_STATE_SQL}
SELECT query_id, CAST(rank AS INT) AS position, round(score, 4) AS score, {_META.format(k='commit_hash')},
  {_META.format(k='author_name')}, left(text, 200) || '...' AS snippet
FROM ranked WHERE rank <= 3"""

SOURCE_REPORT_CUT_SQL = f"""WITH {_STATE_SQL}
SELECT query_id, CAST(rank AS INT) AS position, round(score, 4) AS score, {_META.format(k='commit_hash')},
  {_META.format(k='author')}, {_META.format(k='date')},
  CASE WHEN length(text) > 300 THEN left(text, 300) || '...' ELSE text END AS snippet
FROM ranked WHERE rank <= 3"""

_QUESTIONS_SQL = r"""rq AS (SELECT query_id, any_value(question) AS question FROM questions
  WHERE regexp_matches(question, '[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
  GROUP BY query_id)"""

HIT_COUNTS_SQL = f"""WITH {_STATE_SQL}, {_QUESTIONS_SQL},
h AS (SELECT query_id, count(*) AS n_hits, count(DISTINCT doc_id) AS n_docs FROM ranked WHERE rank <= 3 GROUP BY ALL)
SELECT rq.query_id, coalesce(n_hits, 0) AS n_hits, coalesce(n_docs, 0) AS n_docs FROM rq LEFT JOIN h USING (query_id)"""

_CONTEXT_SQL = """ctx AS (SELECT qv.query_id, CAST(count(r.rank) AS INT) AS n_hits,
    coalesce(string_agg(r.text, chr(10) || chr(10) ORDER BY r.rank), '') AS context
  FROM query_vectors qv LEFT JOIN (SELECT * FROM ranked WHERE rank <= 3) r USING (query_id)
  WHERE qv.embedding IS NOT NULL GROUP BY qv.query_id)"""

ASSEMBLE_CONTEXT_SQL = f"WITH {_STATE_SQL}, {_CONTEXT_SQL} SELECT query_id, n_hits, context FROM ctx"

BUILD_PROMPT_SQL = f"""WITH {_STATE_SQL}, {_CONTEXT_SQL}, {_QUESTIONS_SQL}
SELECT rq.query_id, length(coalesce(context, '')) > 0 AS has_context,
  CASE WHEN length(coalesce(context, '')) > 0
       THEN 'Context information:' || chr(10) || context || chr(10) || chr(10) || 'Query: ' || question
            || chr(10) || chr(10) || 'Response:'
       ELSE question END AS prompt
FROM rq LEFT JOIN ctx USING (query_id)"""

NEAREST_EMBEDDINGS_SQL = """
WITH m AS (SELECT len(embedding) AS d FROM embeddings WHERE len(embedding) > 0 GROUP BY 1 ORDER BY count(*) DESC, d LIMIT 1),
u AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings WHERE len(embedding) = (SELECT d FROM m)),
p AS (SELECT a.vec_id, b.vec_id AS neighbour_id,
        list_sum(list_transform(range(1, len(a.e) + 1), lambda i: (a.e[i] - b.e[i]) ** 2)) AS distance
      FROM u a, u b),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY round(distance, 12), neighbour_id) AS rank FROM p)
SELECT vec_id, CAST(rank AS INT) AS rank, neighbour_id, distance FROM r WHERE rank <= 3
"""

_IN_RANGE_SQL = r"""(SELECT * FROM st WHERE regexp_matches(coalesce(metadata['date'], ''),
    '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(Z|\+00:00)$')
  AND try_strptime(left(metadata['date'], 19), '%Y-%m-%dT%H:%M:%S') >= TIMESTAMP '2023-01-01 00:00:00'
  AND try_strptime(left(metadata['date'], 19), '%Y-%m-%dT%H:%M:%S') < TIMESTAMP '2024-01-01 00:00:00')"""

RETRIEVE_IN_DATE_RANGE_SQL = f"""WITH {_STATE_SQL.replace("FROM q JOIN st USING (collection)",
                                                           "FROM q JOIN " + _IN_RANGE_SQL + " st USING (collection)")}
SELECT query_id, CAST(rank AS INT) AS rank, chunk_id, score FROM ranked WHERE rank <= 3"""
