"""Written intermediate tables and connected components, shared by the operators."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ragspark.session import shared_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A path for a new table in the folder that all machines share."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return a scan of it.

    The scan starts a new lineage: a lost executor re-reads the table instead of
    computing it again.
    """
    path = new_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (a, b), each named by its smallest id.

    Gives one row (id, component) for every id but those smallest ones. Each round links every id's larger neighbours, and the id itself, to its
    smallest neighbour, then shortens the paths; rounds go on until nothing
    changes. Groups are reduced by aggregates and joins, so no component is ever
    held in one task's memory.
    """
    labels = written(edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to"))
                     .where("id <> to").distinct(), "edges")
    while True:
        # Large star: all neighbours above an id move to the smallest of its neighbourhood.
        both = labels.unionAll(labels.select(F.col("to").alias("id"), F.col("id").alias("to")))
        low = both.groupBy("id").agg(F.min("to").alias("low")).withColumn("low", F.least("id", "low"))
        large = both.join(low, "id").where("to > id").select(F.col("to").alias("id"), F.col("low").alias("to"))
        # Small star: an id and its lower neighbours move to the smallest of them.
        large = large.distinct()
        least = large.groupBy("id").agg(F.min("to").alias("low"))
        joined = large.join(least, "id")
        small = joined.where("to <> low").select(F.col("to").alias("id"), F.col("low").alias("to")).unionAll(
            least.select("id", F.col("low").alias("to"))).distinct()
        after = written(small, "edges")
        if _same(labels, after):
            return after.select("id", F.col("to").alias("component"))
        labels = after


def _same(left: DataFrame, right: DataFrame) -> bool:
    sums = [df.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("id", "to").cast("decimal(38,0)")), F.lit(0))).first()
            for df in (left, right)]
    return sums[0] == sums[1]
