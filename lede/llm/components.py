"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.llm.staging import write_stage


def smallest_neighbour(links: DataFrame) -> DataFrame:
    """Per node of the directed ``links``: the least of itself and its neighbours."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def connect_larger(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (
        both.join(smallest_neighbour(both), "a")
        .where("b > a")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .distinct()
    )


def connect_smaller(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = smallest_neighbour(down)
    moved = down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node in ``links`` (``a``, ``b``), root being the
    smallest node of its component, whose own row is left out.

    Links are rewired until each component is a star around its smallest node,
    in a number of passes that grows with the logarithm of the component's
    size. Each pass aggregates before it shuffles, never gathers a node's
    neighbours in a list, and is written out, so a lost executor costs one pass.
    """
    links = write_stage(links.where("a != b").select("a", "b").distinct(), "links")
    before = None
    while (now := summary(links)) != before:
        before = now
        links = write_stage(connect_smaller(connect_larger(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
