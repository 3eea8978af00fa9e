"""Spark session settings and the shared work folder.

Jobs that write collection tables or cut lineage need a folder every executor
can reach. On a cluster that folder is the one named by ``spark.checkpoint.dir``;
the library only picks a folder of its own when the setting is absent and the
session runs in local mode (tests, laptops).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on: UTC wall-clock timestamps, ANSI-safe
# arithmetic left on, AQE for partition coalescing and skew splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def share_package(spark: SparkSession) -> None:
    """Let Python workers of this session import the package.

    Python functions shipped to tasks refer to this package by name. Sessions
    made by :func:`build_session` export its folder before the JVM starts; a
    session made elsewhere gets it added to the environment its Python
    workers are started with. On a cluster, ship the package with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ragspark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    That is the one named by ``spark.checkpoint.dir``, or else the context's
    checkpoint folder. When neither is set, a local session gets a fresh folder as
    its checkpoint folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    if configured := spark.conf.get("spark.checkpoint.dir", None):
        return configured.rstrip("/")
    if not sc.getCheckpointDir():
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ragspark-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    base = shared_dir(spark)
    path = f"{base}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=False)
    return path
