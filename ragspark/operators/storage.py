"""Writing intermediate tables to the shared folder.

Embedding and generation are expensive and not free of side effects, so their
output is written once and read back before it is used twice. A written table
also cuts the lineage, so a lost executor re-reads it instead of recomputing
the model calls. Writes never replace an existing folder: a table goes to a
new path, and a table that may be written again (a retried stream batch, a
rebuilt input) is written as a new version beside the old ones, of which
readers take a finished one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

DONE_MARKER = "_SUCCESS"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at the new path ``path`` (failing if it exists) and return a scan of it."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _at(path: str):
    """Spark's file system of ``path``, and the path in its terms; one without a scheme lies where Spark puts such tables."""
    context = SparkSession.active().sparkContext
    place = context._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(context._jsc.hadoopConfiguration()), place


def is_file(path: str) -> bool:
    fs, place = _at(path)
    return fs.exists(place) and fs.getFileStatus(place).isFile()


def subfolders(folder: str) -> list[str]:
    """Names of the folders in ``folder``, sorted; none if it doesn't exist."""
    fs, place = _at(folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(place) if s.isDirectory()) if fs.exists(place) else []


def finished_versions(folder: str) -> list[str]:
    """Paths of the finished versions under ``folder``, oldest first."""
    return [f"{folder}/{name}" for name in subfolders(folder)
            if name.startswith("v=") and is_file(f"{folder}/{name}/{DONE_MARKER}")]


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as a new version under ``folder`` and return a scan of it."""
    return materialize(df, f"{folder}/v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")


def first_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The oldest finished version under ``folder``, or None."""
    done = finished_versions(folder)
    return spark.read.parquet(done[0]) if done else None
