"""Writing intermediate tables to the folder that the whole cluster shares."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder of spark.checkpoint.dir.

    A local session without that setting gets a temporary folder. On a cluster
    the setting is required, as executors don't see each other's local folders.
    """
    context = spark.sparkContext
    folder = context.getConf().get("spark.checkpoint.dir") or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lede-"))
    return context.getCheckpointDir().rstrip("/")


def write_stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the shared folder and read back.

    The rows survive the loss of executors, later plans start from the files,
    and their size lets the optimizer choose broadcasts within its own bound.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
