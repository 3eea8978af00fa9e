"""Sources mixed to target weights and dealt to output shards, with DataFrame operations alone.

A source's documents fall into blocks by a keyed hash. A source gives all blocks
once for each full pass that its target needs, and then blocks in permuted order
up to the rest. The chosen blocks go to shards by a splitting tree: each node's
blocks are put in random order and cut in half, so every half holds a draw from
the multivariate hypergeometric distribution, until there is a node per shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragspark.llm.tables import written
from ragspark.llm.words import WORD

BLOCKS = 1024  # per source
SPLITS = 4  # levels of the tree: 16 shards


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def _block(seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Per source of ``sizes`` (source, size): source_size and target, both in words.

    Sources in order of code points, null last, have the ``weights`` in turn. They
    share ``share`` times all words; a target stops at ``most`` times its source's
    size, and what is left over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("turn", turn).withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.col("turn") % len(weights) + 1).cast("int")))
    everyone, full = Window.partitionBy(), F.col("source_size") * F.lit(float(most))
    first = Window.orderBy(full / F.col("weight"), "turn").rowsBetween(Window.unboundedPreceding, -1)
    # Sources that fill up come first; the level is what a weight of 1 gets once they are full.
    level = (F.sum("source_size").over(everyone) * share - F.coalesce(F.sum(full).over(first), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(first), F.lit(0.0)))
    sources = sources.withColumn("level", level)
    last = F.min(F.when(F.col("level") * F.col("weight") <= full, F.struct(full / F.col("weight"), "turn", "level"))).over(everyone)
    return sources.select("source", "source_size", F.least(full, F.coalesce(last["level"] * F.col("weight"), full)).alias("target"))


def choose_blocks(sizes: DataFrame, targets: DataFrame, seed: int, splits: int = SPLITS) -> DataFrame:
    """The blocks that make up the mix: source, block, pass and shard; a block may come once for each pass."""
    blocks = sizes.groupBy("source", _block(seed).alias("block")).agg(F.sum("size").alias("words"))
    targets = targets.withColumnRenamed("source", "name")
    blocks = blocks.join(targets, F.col("source").eqNullSafe(F.col("name")))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), F.lit("order"), "block"), "block")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    # A last block counts when more than half of it fits.
    more = F.sum("words").over(order) - F.col("words") / 2 < rest
    blocks = blocks.select("source", "block", (passes + more.cast("int")).cast("int").alias("passes"))
    units = blocks.where("passes > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "passes")).alias("pass"), F.lit(0).alias("shard"))
    for level in range(splits):
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "pass"), "source", "block", "pass"))
        units = units.withColumn("shard", F.col("shard") * 2 + (2 * place > F.count("*").over(node)).cast("int"))
    return units


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """The mixed documents: all columns of ``docs`` (doc_id, text, source), and after them mix_shard and mix_order.

    A document comes once for each time the mix takes it, at most ``most`` times
    rounded up. Write each shard by itself in order of mix_order: its rows are then
    shuffled. The same documents and seed give the same mix. Null texts have no words,
    null sources are one source, rows that repeat a doc_id are taken together.
    """
    sizes = written(docs.select("doc_id", "source", n_words().alias("size")), "mix-sizes")
    units = written(choose_blocks(sizes, source_targets(sizes, weights, share, most), seed), "mix-blocks")
    units = units.toDF("mix_source", "mix_block", "mix_pass", "mix_shard")
    joined = docs.withColumn("mix_of", _block(seed)).join(
        units, (F.col("mix_of") == F.col("mix_block")) & F.col("source").eqNullSafe(F.col("mix_source")))
    return joined.select(*(F.col(f"`{c}`") for c in docs.columns), "mix_shard", F.xxhash64(F.lit(seed), "mix_pass", "doc_id").alias("mix_order"))


def mixed_words(docs: DataFrame, weights: Sequence[float], share: float, most: float, seed: int = 0) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target and taken, all in words, and shards.

    ``shards`` lists the shard of each time that the mix takes the document, in ascending order.
    """
    sizes = written(docs.select("doc_id", "source", n_words().alias("size"), _block(seed).alias("block")), "mix-sizes")
    targets = written(source_targets(sizes, weights, share, most), "mix-targets")
    times = choose_blocks(sizes, targets, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    times = times.toDF("mix_source", "mix_block", "shards").withColumn("times", F.size("shards"))
    found = sizes.join(times, (F.col("block") == F.col("mix_block")) & F.col("source").eqNullSafe(F.col("mix_source")), "left")
    targets = targets.withColumnRenamed("source", "name")
    return found.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken"),
        F.coalesce("shards", F.array().cast("array<int>")).alias("shards"))
