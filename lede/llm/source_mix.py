"""Mixing document sources to target weights within a budget of words."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lede.llm.length_budget import fit_budget
from lede.llm.numbering import number_rows
from lede.llm.quality_rules import WORD
from lede.llm.staging import write_stage


def source_targets(sources: DataFrame, share: float, most_repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size, weight``, one row for each source.

    The targets are as the weights, sum to ``share`` of all sizes and stop at
    ``most_repeats`` times a source's size. With the sources in the order in which
    they reach that limit, each row's level is what a weight of 1 would get if
    exactly the earlier ones had stopped; the highest level is the one that holds.
    """
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    weighted = sources.where("weight > 0").withColumn("limit", F.col("source_size") * most_repeats)
    budget = F.sum("source_size").over(Window.partitionBy()) * share
    stopped = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (budget - stopped) / open_weight)
    level = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target"))


def same(left: DataFrame, right: DataFrame, *names: str) -> Column:
    """Equal in all columns of these names; nulls equal each other."""
    condition = F.lit(True)
    for name in names:
        condition &= left[name].eqNullSafe(right[name])
    return condition


def choose_counts(lengths: pd.DataFrame) -> pd.DataFrame:
    """For one source, how often all its documents are taken, and how many of each size once more."""
    target, words = float(lengths["target"].iloc[0]), int(lengths["source_size"].iloc[0])
    rounds = int(target // words) if words else 0
    more, worded = pd.Series(0, lengths.index), lengths["size"] > 0
    chosen = lengths[worded]
    more[worded] = fit_budget(chosen["size"].to_numpy(), chosen["docs"].to_numpy(), target - rounds * words)
    return lengths[["source", "size", "source_size", "target"]].assign(rounds=rounds, more=more)


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, most_repeats: int = 1, seed: int = 0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every document of ``doc_id, text, source``.

    ``weights`` has one row ``source, weight`` for each source to mix, null being
    a source like any other. Sizes count words. The mix has ``share`` times the
    words of all weighted sources, divided by weight, but no source more than
    ``most_repeats`` times its own (see source_targets). ``taken`` is the document's
    size times its number of copies in the mix: 0, or all its source's whole
    rounds and perhaps one more.

    Documents are counted by source and size, and ``fit_budget`` chooses how many
    of each size the last round takes. A hash of the id with ``seed`` says which
    ones, so reruns agree. Null and empty texts have size 0. Documents of sources
    without a positive weight have no target and aren't taken. Repeated rows are
    documents of their own.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long")
    sizes = write_stage(docs.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", F.lit(seed)).alias("pick")), "sizes")
    numbered = number_rows(sizes, "source", "size", "pick", "doc_id")
    lengths = write_stage(
        numbered.groupBy("source", "size").agg(F.count("*").alias("docs"), F.min("row_number").alias("first_row")), "lengths"
    )
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"))
    sources = totals.join(weights.select("source", "weight"), same(totals, weights, "source")).select(totals["*"], "weight")
    targets = source_targets(sources, share, most_repeats)
    counts = (
        lengths.join(targets, same(lengths, targets, "source"))
        .select(lengths["*"], "source_size", "target")
        .groupBy("source")
        .applyInPandas(choose_counts, "source string, size long, source_size long, target double, rounds long, more long")
    )
    chosen = lengths.join(counts, same(lengths, counts, "source", "size"), "left").select(
        lengths["source"], lengths["size"], "first_row", "source_size", "target", "rounds", "more"
    )
    # Stored before the join, so that adaptive execution can split a size that many documents share.
    chosen = write_stage(chosen, "chosen")
    copies = F.col("rounds") + (F.col("row_number") - F.col("first_row") < F.col("more")).cast("long")
    return numbered.join(chosen, same(numbered, chosen, "source", "size")).select(
        "doc_id", numbered["size"], "source_size", "target", F.coalesce(numbered["size"] * copies, F.lit(0)).alias("taken")
    )
