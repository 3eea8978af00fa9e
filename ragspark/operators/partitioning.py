"""Spreading narrow inputs over enough tasks before per-row Python work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ragspark.session import share_package


def balanced(df: DataFrame, key: str | None = None, factor: int = 2) -> DataFrame:
    """Spread rows over at least ``factor`` x default parallelism partitions.

    Only repartitions when the input has fewer partitions than that, as with a
    few large files; a scan that is already wide is left alone, so large inputs
    pay no extra shuffle.
    """
    spark = df.sparkSession
    share_package(spark)
    target = spark.sparkContext.defaultParallelism * factor
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, key) if key else df.repartition(target)


BROADCAST_LIMIT = 64 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when the planner's size estimate is within ``max_bytes``.

    Above the limit the frame is returned as is and the join shuffles both
    sides, so a side that grows with the data never floods the executors.
    """
    from pyspark.sql import functions as F

    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return F.broadcast(df) if size <= max_bytes else df
