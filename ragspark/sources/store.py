"""A vector collection store: Parquet tables plus a small manifest log.

The store's content is the union of the Parquet tables listed by its latest
manifest. Appending writes a new table and commits a manifest that adds it;
a rewrite (compaction, clearing a collection) writes a whole new table and
commits a manifest that lists only it. Manifests are numbered files created
with ``overwrite=False``, so a commit either happens once or fails, and
readers keep seeing the previous version until the next one is committed.
The initial content may be tables the store does not own, such as a given
``chunk_store``; they are read, never written.

Files go through the Hadoop FileSystem API, so any cluster file system works.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ragspark.functions.vectors import embedding_failure

CHUNK_SCHEMA = T.StructType([
    T.StructField("chunk_id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("doc_id", T.StringType()),
    T.StructField("chunk_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    T.StructField("batch_id", T.LongType()),
    T.StructField("added_at", T.TimestampNTZType()),
])

SETTINGS_SCHEMA = T.StructType([
    T.StructField("collection", T.StringType()),
    T.StructField("embedder", T.StringType()),
    T.StructField("dimension", T.IntegerType()),
    T.StructField("metric", T.StringType()),
    T.StructField("chunk_size", T.IntegerType()),
    T.StructField("chunk_overlap", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
])


class _Files:
    def __init__(self, spark: SparkSession):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.conf)

    def exists(self, path: str) -> bool:
        p, fs = self._fs(path)
        return fs.exists(p)

    def list_names(self, path: str) -> list[str]:
        p, fs = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(p))

    def create(self, path: str, text: str) -> None:
        p, fs = self._fs(path)
        stream = fs.create(p, False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read(self, path: str) -> str:
        p, fs = self._fs(path)
        stream = fs.open(p)
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()


class Store:
    """One logical table (chunks or settings) kept as manifest-listed Parquet tables."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, initial: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.initial = list(initial or [])
        self.files = _Files(spark)

    @property
    def _log(self) -> str:
        return f"{self.root}/_manifest"

    def version(self) -> int:
        names = [n for n in self.files.list_names(self._log) if n.endswith(".json")]
        return int(names[-1].split(".")[0]) if names else 0

    def tables(self) -> list[str]:
        v = self.version()
        if v == 0:
            return list(self.initial)
        return json.loads(self.files.read(f"{self._log}/{v:08d}.json"))["tables"]

    def read(self) -> DataFrame:
        tables = self.tables()
        if not tables:
            return self.spark.createDataFrame([], self.schema)
        df = self.spark.read.parquet(*tables)
        return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def _commit(self, tables: list[str]) -> None:
        v = self.version() + 1
        self.files.create(f"{self._log}/{v:08d}.json", json.dumps({"version": v, "tables": tables}))

    def _write(self, df: DataFrame, kind: str) -> str:
        path = f"{self.root}/{kind}-{uuid.uuid4().hex[:12]}"
        df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields]).write.parquet(path)
        return path

    def append(self, df: DataFrame) -> None:
        """Add the rows of ``df`` as a new table."""
        path = self._write(df, "part")
        self._commit(self.tables() + [path])

    def rewrite(self, df: DataFrame) -> None:
        """Replace the whole content by ``df``; the old version stays readable until the commit."""
        path = self._write(df, "table")
        self._commit([path])


class CollectionStore:
    """Chunks and collection settings under one root folder.

    Both live in a generation's folder, at first the root itself. ``replace`` writes
    them anew and then switches to them with one file, so that readers never see chunks
    of one generation with settings of another.
    """

    def __init__(self, spark: SparkSession, root: str, chunk_tables: list[str] | None = None,
                 settings_tables: list[str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = _Files(spark)
        self.generations = self.files.list_names(f"{self.root}/_generations")
        folder = self.root
        if self.generations:
            folder, chunk_tables, settings_tables = self.files.read(f"{self.root}/_generations/{self.generations[-1]}"), None, None
        self.chunks = Store(spark, f"{folder}/chunks", CHUNK_SCHEMA, chunk_tables)
        self.settings = Store(spark, f"{folder}/settings", SETTINGS_SCHEMA, settings_tables)

    def replace(self, chunks: DataFrame, settings: DataFrame) -> "CollectionStore":
        """The store with new chunks and settings; of two replacements at a time, one fails."""
        folder = f"{self.root}/generation-{uuid.uuid4().hex[:12]}"
        Store(self.spark, f"{folder}/chunks", CHUNK_SCHEMA).append(chunks)
        Store(self.spark, f"{folder}/settings", SETTINGS_SCHEMA).append(settings)
        self.files.create(f"{self.root}/_generations/{len(self.generations) + 1:08d}", folder)
        return CollectionStore(self.spark, self.root)

    @classmethod
    def seeded(cls, spark: SparkSession, root: str, data_dir: str) -> "CollectionStore":
        """A store whose initial content is the ``chunk_store`` and ``collections`` tables of ``data_dir``."""
        from ragspark.sources.tables import table_path

        return cls(spark, root, [table_path(data_dir, "chunk_store")], [table_path(data_dir, "collections")])


def set_aside(store: CollectionStore, rows: DataFrame) -> None:
    """Write rows that can't be stored (collection, chunk_id, text, problem) to a new table under ``failed``."""
    rows.select("collection", "chunk_id", "text", "problem").write.parquet(f"{store.root}/failed/run={uuid.uuid4().hex[:12]}")


def set_aside_failed(store: CollectionStore, rows: DataFrame, dimension: int) -> None:
    """Set aside the rows whose embedding failed, with the reason; a later run embeds them again."""
    set_aside(store, rows.withColumn("problem", embedding_failure(F.col("embedding"), dimension)).filter("problem is not null"))
