"""Spreading small inputs over the cluster before per-row heavy work."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least as many partitions as the cluster has cores.

    Heavy per-row work (markup cleaning) runs before any shuffle, on the
    scan's own splits; a small input stored in few row groups would
    otherwise be worked on by few tasks. Large inputs already have far more
    splits than cores and pass unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
