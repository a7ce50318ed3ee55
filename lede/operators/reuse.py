"""Computing an intermediate result once when a plan uses it several times."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lede.sources.storage import new_folder, shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once for all its later uses.

    Spark does not share a subplan between two branches of one query when it
    holds a non-deterministic step (the markup cleaner is one), so each branch
    would recompute it. The rows are written to the shared folder of
    spark.checkpoint.dir, which cuts their lineage and survives lost executors.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared storage and read back.

    Unlike a checkpoint, the table has a known size and no partitioning of its
    own. Joins with it can be broadcast if it is small, and adaptive execution
    can split a key that many rows share.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
