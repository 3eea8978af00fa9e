"""A folder tree of text files as one document per file.

Spark's file sources skip names starting with ``_`` and zero-byte files, but a
document folder may hold both. So tasks list the folders, and others read the
files' bytes, through Arrow's file-system layer, which speaks local paths, HDFS
and object stores alike.
Hidden files (names starting with ``.``) are left out.
"""

from __future__ import annotations

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragspark.operators.storage import materialize
from ragspark.session import run_dir, share_package

FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("text", T.StringType()),
])


def _filesystem(root: str) -> tuple[pafs.FileSystem, str]:
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), root


LISTING = "path string, name string, size long, is_folder boolean"
TASK_BYTES = 64 << 20  # of files read by one task, on average


def list_tree(spark: SparkSession, root: str) -> DataFrame:
    """Every file and folder below ``root``: path (relative), name, size, is_folder.

    Tasks list the folders, one level of the tree at a time, so the listing is spread
    over the cluster and no machine holds all of it.
    """
    share_package(spark)

    def list_folders(batches):
        fs, base = _filesystem(root)
        base = base.rstrip("/")
        for pdf in batches:
            for folder in pdf["path"]:
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}".rstrip("/")))
                if not found:
                    continue
                yield pd.DataFrame({"path": [i.path[len(base) + 1:] for i in found], "name": [i.base_name for i in found],
                                    "size": [i.size or 0 for i in found], "is_folder": [i.type == pafs.FileType.Directory for i in found]})

    work = run_dir(spark, "listing")
    folders, levels = spark.createDataFrame([("",)], "path string"), []
    while not levels or not folders.isEmpty():
        found = folders.select("path").repartition(spark.sparkContext.defaultParallelism if levels else 1).mapInPandas(list_folders, LISTING)
        levels.append(materialize(found, f"{work}/level={len(levels)}"))
        folders = levels[-1].filter("is_folder")
    return spark.read.schema(LISTING).parquet(*(f"{work}/level={i}" for i in range(len(levels))))


def read_directory(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """``file_path`` (relative to ``root``), ``file_name``, ``file_size`` and the whole ``text`` of each file.

    Text is decoded as UTF-8 with line ends kept; bytes that are not UTF-8
    become the replacement character.
    """
    files = list_tree(spark, root).filter("not is_folder and name not like '.%'")
    total = files.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    listed = files.select(F.col("path").alias("file_path"), F.col("name").alias("file_name"), F.col("size").alias("file_size"))
    listed = listed.repartition(partitions or max(spark.sparkContext.defaultParallelism, total // TASK_BYTES))

    def read_batches(batches):
        fs, base = _filesystem(root)
        base = base.rstrip("/")
        for pdf in batches:
            texts = []
            for rel in pdf["file_path"]:
                with fs.open_input_stream(f"{base}/{rel}") as stream:
                    texts.append(stream.read().decode("utf-8", errors="replace"))
            yield pd.DataFrame({"file_path": pdf["file_path"], "file_name": pdf["file_name"],
                                "file_size": pdf["file_size"], "text": texts})

    return listed.mapInPandas(read_batches, FILE_SCHEMA)
