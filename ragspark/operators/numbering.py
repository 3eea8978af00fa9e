"""Positional numbering of a table without a global single-task window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here the table is range-partitioned on the order columns instead, its only
shuffle; each range is numbered locally, and the small table of range sizes (one row per
partition) gives every range its starting offset. Equal keys always fall in
the same range, so the numbering is deterministic for any split of the input.
The locally numbered ranges are checkpointed to the shared folder before the
offsets are taken, so both uses see the same ranges even after a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ragspark.session import shared_dir
from ragspark.operators.partitioning import broadcast_if_small


def number_rows(df: DataFrame, order_cols: list[Column | str], out_col: str = "row_no", offset: int = 0,
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` (bigint) numbering rows from ``offset`` by ascending ``order_cols``."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    shared_dir(spark)
    # Spark's row ids hold the partition above bit 33 and the row's place in it below.
    ordered = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols).withColumn("_id", F.monotonically_increasing_id())
    local = ordered.withColumn("_range", F.shiftright("_id", 33)).withColumn("_local", F.col("_id").bitwiseAND((1 << 33) - 1)).drop("_id")
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_range").agg(F.count("*").alias("_size"))
    starts = sizes.withColumn(
        "_start",
        F.coalesce(F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)),
    ).select("_range", "_start")
    # One row per partition: the size table is bounded by the partition count.
    numbered = local.join(broadcast_if_small(starts), "_range")
    return numbered.withColumn(out_col, (F.col("_start") + F.col("_local") + F.lit(offset)).cast("long")).drop(
        "_range", "_local", "_start")
