"""Request bodies for embedding and completion endpoints, built as JSON in the JVM.

Embedding requests group texts into batches of a bounded size. Batches are
formed without a global sort: items are hashed into shards, numbered inside
their shard by a ranking window (one shuffle, deterministic on retry), and cut
into runs of ``batch_size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

JSON_OPTIONS = {"ignoreNullFields": "false"}
SHARD_BITS = 32
SHARD_ITEMS = 200_000  # items numbered by one task, about


def _to_json(value: Column) -> Column:
    return F.to_json(value, JSON_OPTIONS)


def embedding_batches(items: DataFrame, id_col: str, text_col: str, batch_size: int,
                      shards: int | None = None) -> DataFrame:
    """Group distinct (id, text) items into requests of at most ``batch_size``.

    Returns ``request_no`` (bigint), ``ids`` and ``texts`` (arrays, same order).
    """
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    spark = items.sparkSession
    shards = shards or max(int(spark.conf.get("spark.sql.shuffle.partitions")), items.count() // SHARD_ITEMS)
    shard = F.pmod(F.xxhash64(F.col("_id")), F.lit(shards))
    keyed = items.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).withColumn("_shard", shard)
    keyed = keyed.repartition(shards, "_shard")
    distinct = keyed.select("_shard", "_id", "_text").distinct()
    pos = F.row_number().over(Window.partitionBy("_shard").orderBy("_id", "_text")) - 1
    numbered = distinct.withColumn("_pos", pos)
    numbered = numbered.withColumn("_batch", F.floor(F.col("_pos") / batch_size).cast("long"))
    grouped = numbered.groupBy("_shard", "_batch").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "_id", "_text"))).alias("_items"))
    return grouped.select(
        (F.col("_shard").cast("long") * F.lit(1 << SHARD_BITS) + F.col("_batch")).alias("request_no"),
        F.transform("_items", lambda x: x["_id"]).alias("ids"),
        F.transform("_items", lambda x: x["_text"]).alias("texts"),
    )


def inputs_body(texts: Column) -> Column:
    """``{"inputs": [text, ...]}``."""
    return _to_json(F.struct(texts.alias("inputs")))


def records_body(texts: Column) -> Column:
    """``{"dataframe_records": [{"text": text}, ...]}``."""
    return _to_json(F.struct(F.transform(texts, lambda t: F.struct(t.alias("text"))).alias("dataframe_records")))


def prompt_body(prompt: Column, max_tokens: int = 1000, temperature: float = 0.7) -> Column:
    """``{"prompt", "max_tokens", "temperature"}``."""
    return _to_json(F.struct(prompt.alias("prompt"), F.lit(max_tokens).alias("max_tokens"),
                             F.lit(temperature).cast("double").alias("temperature")))


def prompt_records_body(prompt: Column, max_tokens: int = 512, temperature: float = 0.7) -> Column:
    """``{"dataframe_records": [{"prompt", "temperature", "max_tokens"}]}``."""
    record = F.struct(prompt.alias("prompt"), F.lit(temperature).cast("double").alias("temperature"),
                      F.lit(max_tokens).alias("max_tokens"))
    return _to_json(F.struct(F.array(record).alias("dataframe_records")))


def chat_body(prompt: Column, max_tokens: int = 256) -> Column:
    """``{"messages": [{"role": "user", "content": prompt}], "max_tokens"}``."""
    message = F.struct(F.lit("user").alias("role"), prompt.alias("content"))
    return _to_json(F.struct(F.array(message).alias("messages"), F.lit(max_tokens).alias("max_tokens")))


def completion_body(prompt: Column, shape: str, max_tokens: int, temperature: float = 0.7) -> Column:
    if shape == "prompt":
        return prompt_body(prompt, max_tokens, temperature)
    if shape == "records":
        return prompt_records_body(prompt, max_tokens, temperature)
    if shape == "chat":
        return chat_body(prompt, max_tokens)
    raise ValueError(f"unknown request shape {shape!r}")
