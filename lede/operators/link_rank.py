"""How prominent pages are, by the links that lead to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.operators.link_graph import linked_page_facts, page_links, title_pages
from lede.operators.reuse import stored
from lede.rules import DEFAULT_RULES, PageRules

FOLLOWED = 0.85  # share of a page's rank that its links pass on
ROUNDS = 4  # between two checks of the error, each of which stores the ranks


def link_ranks(pages: DataFrame, edges: DataFrame, error: float = 5e-4) -> DataFrame:
    """``lang, page_id, rank`` of every one of ``pages``; each language is a graph of its own.

    ``edges`` has distinct rows ``lang, page_id, target_page_id`` between different
    pages. A page's rank is its part of an even share, and what the pages that
    link to it pass on; pages without links pass theirs on to all. Ranks sum to 1.

    They are found by repetition. If no rank changed by more than c even shares in
    a round, what all later rounds still add is below c * FOLLOWED / (1 - FOLLOWED)
    times the rank itself, whatever the size of the graph. That is the stated ``error``.
    """
    counts = pages.groupBy("lang").agg(F.count("*").alias("n"))
    links = edges.groupBy("lang", "page_id").agg(F.count("*").alias("out"))
    nodes = stored(pages.join(F.broadcast(counts), "lang").join(links, ["lang", "page_id"], "left").select("lang", "page_id", "n", "out"), "pages")
    edges = stored(edges, "edges")
    ranks = nodes.withColumn("rank", 1 / F.col("n"))
    while True:
        for _ in range(ROUNDS):
            passed = edges.join(ranks.select("lang", "page_id", (F.col("rank") / F.col("out")).alias("part")), ["lang", "page_id"])
            sums = passed.groupBy("lang", F.col("target_page_id").alias("page_id")).agg(F.sum("part").alias("passed"))
            # One row for each language.
            spread = ranks.groupBy("lang").agg(F.sum(F.when(F.col("out").isNull(), F.col("rank")).otherwise(0)).alias("spread"))
            received = F.coalesce("passed", F.lit(0)) + F.col("spread") / F.col("n")
            ranks = (
                ranks.join(sums, ["lang", "page_id"], "left")
                .join(F.broadcast(spread), "lang")
                .select("lang", "page_id", "n", "out", F.col("rank").alias("before"), ((1 - FOLLOWED) / F.col("n") + FOLLOWED * received).alias("rank"))
            )
        ranks = stored(ranks, "ranks")
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) * F.col("n"))).first()[0]
        if not change or change * FOLLOWED / (1 - FOLLOWED) <= error:
            return ranks.select("lang", "page_id", "rank")


def page_link_rank(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """The rank of every valid page in the link graph of its wiki, redirects followed."""
    facts = linked_page_facts(revisions, rules)
    pages = facts.where("links is not null").select("lang", "page_id")
    targets = page_links(facts).select("lang", "page_id", "target").distinct()
    edges = (
        targets.join(stored(title_pages(facts), "titles"), ["lang", "target"])
        .where("page_id != target_page_id")
        .select("lang", "page_id", "target_page_id")
        .distinct()
        .join(pages.withColumnRenamed("page_id", "target_page_id"), ["lang", "target_page_id"], "left_semi")
    )
    return link_ranks(pages, edges)
