"""Summaries of all that an author committed in a month, reduced level by level.

Each level packs what is left to summarize of an author and month into prompts of
bounded length, and its answers are the next level's texts. Packs are cut from running
totals of tokens, so a busy author's prompts are written by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ragspark.functions.text import WHITE_SPACE_JAVA, is_blank, iso_instant, n_tokens, tokens
from ragspark.operators.chunking import chunk_tokens
from ragspark.operators.commits import latest_per_hash, message_text
from ragspark.operators.context import prompt_expr
from ragspark.operators.generation import DEFAULT_SERVICE, generate
from ragspark.operators.storage import materialize
from ragspark.plans.commits import MESSAGE_COLUMNS
from ragspark.plans.retrieval import CONTEXT_WINDOW, OUTPUT_TOKENS, TEMPLATE_TOKENS
from ragspark.session import run_dir
from ragspark.sources.tables import read_table

REQUEST = "Summarize these changes in a few sentences."
STRETCH = 1 << 20  # tokens of one author and month that are packed in a row


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, rf"^[{WHITE_SPACE_JAVA}]+|[{WHITE_SPACE_JAVA}]+\z", "")


def pack_texts(texts: DataFrame, keys: list[str], room: int) -> DataFrame:
    """``texts`` (``keys``, id, text) cut and packed so that no pack has over ``room`` tokens: keys, pack, ids, context.

    A text's tokens all stay, in order, and one of at most half the room stays whole. A
    pack holds what begins in a span of half the room.
    """
    half = room // 2
    sized = texts.withColumn("n", n_tokens(F.col("text")))
    long = chunk_tokens(sized.filter(F.col("n") > half).drop("n"), "text", half, 0, keep=[*keys, "id"])
    pieces = sized.filter(F.col("n") <= half).withColumn("part", F.lit(0)).unionByName(
        long.select(*keys, "id", "text", F.col("n_tokens").cast("int").alias("n"), F.col("chunk_no").cast("int").alias("part")))
    totals = pieces.groupBy(*keys).agg((F.sum("n") / STRETCH).cast("int").alias("stretches"))
    pieces = pieces.join(totals, keys).withColumn("stretch", F.pmod(F.xxhash64("id", "part"), F.col("stretches") + 1))
    before = Window.partitionBy(*keys, "stretch").orderBy("id", "part").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.sum("n").over(before), F.lit(0))
    packed = pieces.withColumn("pack", F.concat_ws("-", "stretch", F.floor(begins / half)))
    held = F.array_sort(F.collect_list(F.struct("id", "part", "text")))
    return packed.groupBy(*keys, "pack").agg(held.alias("held")).select(
        *keys, "pack", F.array_distinct("held.id").alias("ids"), F.array_join("held.text", "\n\n").alias("context"))


def summarize(texts: DataFrame, keys: list[str], work: str, service=DEFAULT_SERVICE, window: int = CONTEXT_WINDOW,
              output: int = OUTPUT_TOKENS) -> DataFrame:
    """One summary of all ``texts`` (``keys``, id, text) of each key: keys, response, error.

    No prompt has over ``window`` less ``output`` tokens. Level by level, a table under
    ``work`` records every prompt with the ids of the texts it held; ids of later levels
    are those of the packs summarized. A failed call fails its key alone.
    """
    room = window - output - TEMPLATE_TOKENS - len(REQUEST.split())
    short = F.array_join(F.slice(tokens(F.col("response")), 1, output), " ")
    done, level = [], 0
    while True:
        packs = pack_texts(texts, keys, room)
        prompts = packs.select(*keys, "pack", "ids", prompt_expr(F.lit(REQUEST), F.col("context")).alias("prompt"))
        answers = materialize(generate(prompts, "prompt", service, shape="prompt", max_tokens=output), f"{work}/prompts/level={level}")
        state = answers.groupBy(*keys).agg(F.count("*").alias("packs"), F.max("error").alias("failure"), F.max("response").alias("only"))
        ended = F.col("failure").isNotNull() | (F.col("packs") == 1)
        done.append(state.filter(ended).select(*keys, F.when(F.col("failure").isNull(), F.col("only")).alias("response"),
                                               F.col("failure").alias("error")))
        open_keys = state.filter(~ended).select(*keys)
        if open_keys.isEmpty():
            break
        answers = answers.withColumn("text", F.when(n_tokens(F.col("response")) > output, short).otherwise(F.col("response")))
        texts = answers.join(open_keys, keys).select(*keys, F.concat_ws("/", F.lit(level), "pack").alias("id"), "text")
        level += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def summarize_author_commits(spark: SparkSession, data_dir: str, service=DEFAULT_SERVICE, window: int = CONTEXT_WINDOW,
                             output: int = OUTPUT_TOKENS, work: str | None = None) -> DataFrame:
    """A summary of each author's commits of each month (UTC), from the current version of every dated commit."""
    work = work or run_dir(spark, "summarize_author_commits")
    commits = latest_per_hash(read_table(spark, data_dir, "commit_log_c").select(*MESSAGE_COLUMNS))
    author = F.when(is_blank(F.col("author")), "N/A").otherwise(_trimmed(F.col("author")))
    texts = commits.withColumn("at", iso_instant(F.col("date"))).filter("at is not null").select(
        author.alias("author"), F.date_format("at", "yyyy-MM").alias("month"), F.col("commit_hash").alias("id"), message_text().alias("text"))
    texts = materialize(texts, f"{work}/texts")
    keys = ["author", "month"]
    counts = texts.groupBy(*keys).agg(F.count("*").alias("commits"))
    return counts.join(summarize(texts, keys, work, service, window, output), keys).select(*keys, "commits", "response", "error")
