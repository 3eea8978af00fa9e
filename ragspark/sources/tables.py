"""Reading the input tables of a data folder.

Every table is one Parquet dataset named ``{folder}/{name}.parquet``. Only the
columns a job selects are read: Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
