"""Folders on any Hadoop-compatible file system."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder under spark.checkpoint.dir, which the whole cluster shares.

    Only a local session without that setting gets a temporary folder.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="lede-"))
    return context.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder in the shared one."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds the output of a completed Spark write."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def mark(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()
