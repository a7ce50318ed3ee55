"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lede.operators.reuse import stored


def rank_all(df: DataFrame, keys: list[str], order: list[Column], rank: str = "rank") -> DataFrame:
    """``df`` with ``rank``: 1, 2, 3, ... within each group of ``keys``, in ``order``.

    Rows are sorted by range, so a large group is spread over many tasks. Each
    task numbers its part of a group, and the sizes of the parts before it, of
    which there are at most as many as there are tasks, are added. ``order``
    must tell the rows of a group apart, and keys must not be null.
    """
    part = stored(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    within = Window.partitionBy("_part", *keys)
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = part.groupBy("_part", *keys).agg(F.count("*").alias("_size"))
    offsets = sizes.withColumn("_before", F.sum("_size").over(before)).where("_before > 0").drop("_size")
    return (
        part.withColumn("_place", F.row_number().over(within.orderBy(*order)))
        .join(F.broadcast(offsets), ["_part", *keys], "left")
        .withColumn(rank, (F.col("_place") + F.coalesce("_before", F.lit(0))).cast("int"))
        .drop("_part", "_place", "_before")
    )
