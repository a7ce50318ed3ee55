"""Gapless global row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lede.llm.staging import write_stage

PLACE_BITS = 33  # monotonically_increasing_id() is (partition << 33) + place in the partition


def number_rows(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with ``row_number``: 0, 1, 2, ... in the order of ``keys``, nulls first.

    Rows are sorted by range over all tasks, so no task sees more than its
    range; a hot key is spread too, because rows that tie in all keys are
    split by their place in the input. Rows that tie get adjacent numbers in
    any order. The only thing brought together is one count for each partition.
    ``df`` is read twice (ranges, then rows) and should be a narrow stored table.
    """
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = tied.repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie").drop("_tie")
    place = F.monotonically_increasing_id()
    placed = write_stage(
        ranged.withColumn("_part", F.shiftright(place, PLACE_BITS)).withColumn(
            "_place", place.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
        ),
        "numbered",
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("_part")
        .agg(F.count("*").alias("_rows"))
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    )
    return (
        placed.join(F.broadcast(starts), "_part")  # one row for each partition
        .withColumn("row_number", F.col("_start") + F.col("_place"))
        .drop("_part", "_place", "_start")
    )
