"""Redirect targets and redirect chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lede.functions.text import normalize_title
from lede.operators.pages import latest_per_page, redirect_flag
from lede.operators.reuse import materialize, stored
from lede.rules import DEFAULT_RULES, PageRules

# The first "[[" and the next "]]" after it, across lines.
_LINK_TARGET = r"(?s)\[\[(.*?)\]\]"


def _target(text: str = "text"):
    """The first link's target in link form, or null (no link, or empty)."""
    has_link = F.col(text).rlike(_LINK_TARGET)
    raw = F.regexp_extract(text, _LINK_TARGET, 1)
    target = normalize_title(F.regexp_extract(raw, r"(?s)^([^|#]*)", 1))
    return F.when(has_link & (target != ""), target)


def page_facts(revisions: DataFrame, rules: PageRules = DEFAULT_RULES, **more: Column) -> DataFrame:
    """Per page, from its latest revision: normalized title, redirect flag, target and ``more``.

    All of them are computed per revision before the ranking shuffle, so no
    text is shuffled.
    """
    return latest_per_page(
        revisions,
        norm_title=normalize_title("title"),
        is_redirect=redirect_flag("text", rules),
        target=F.when(redirect_flag("text", rules), _target()),
        **more,
    )


def redirect_targets(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Every current redirect page with its own and its target's normalized title.

    The target is the first link of the text, cut before "|" or "#", in link
    form; null when the text has no link or the target is empty.
    """
    facts = page_facts(revisions, rules)
    return facts.filter(F.col("is_redirect")).select("lang", "page_id", "norm_title", "target")


def _follow(steps: DataFrame) -> DataFrame:
    """Where each node of ``steps`` (node, to, hops) ends up, and after how many hops.

    A node is done when its step leads to none of the nodes. Each round joins
    the open nodes with all steps, which doubles the length of theirs, and sets
    the finished ones aside. On a path that ends, every round finishes some node,
    so once a round finishes none the nodes left lead into loops; they are
    returned with ``open`` true.
    """
    moving, done, left = steps.withColumn("open", F.lit(True)), None, None
    while True:
        known = moving if done is None else moving.unionByName(done)
        further = known.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("hops").alias("_hops"))
        moved = materialize(
            moving.join(further, "to", "left").select(
                "node",
                F.when(F.col("_hops").isNull(), F.col("to")).otherwise(F.col("_to")).alias("to"),
                (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
                F.col("_hops").isNotNull().alias("open"),
            )
        )
        ended, moving = moved.where("not open"), moved.where("open")
        done = ended if done is None else done.unionByName(ended)
        before, left = left, moving.count()
        if left in (0, before):
            return done.unionByName(moving)


def _loop_hops(steps: DataFrame, nodes: int) -> DataFrame:
    """Hops until a page comes up again, for nodes that all lead into loops."""
    # After as many hops as there are nodes, every node is on its loop, and loops are covered.
    far = materialize(steps.select("node", "to", F.col("node").alias("least")))
    for _ in range(max(1, nodes.bit_length())):
        further = far.select(F.col("node").alias("to"), F.col("to").alias("_to"), F.col("least").alias("_least"))
        far = materialize(
            far.join(further, "to").select("node", F.col("_to").alias("to"), F.least("least", "_least").alias("least"))
        )
    on_loop = far.join(far.select(F.col("to").alias("node")).distinct(), "node").select("node", "least")
    sizes = on_loop.groupBy("least").agg(F.count("*").alias("size"))
    loops = materialize(on_loop.join(sizes, "least").select("node", "size"))
    tails = steps.join(loops, "node", "left_anti").select("node", "to", "hops")
    tail_hops = _follow(tails).join(loops.withColumnRenamed("node", "to"), "to")
    return loops.select("node", F.col("size").alias("hops")).unionByName(
        tail_hops.select("node", (F.col("hops") + F.col("size")).alias("hops"))
    )


def resolve_chains(facts: DataFrame) -> DataFrame:
    """Where every redirect of ``facts`` (stored, see page_facts) leads.

    ``lang, page_id, final_page_id, final_title, hops, status``; the final title is
    that of the last redirect's target.

    Most redirects lead straight to an article or to nothing, which the title
    lookup tells at once. Only the few that lead to another redirect are
    followed further, and their last step then takes over that of the redirect
    where they end.
    """
    pages = facts.groupBy("lang", "norm_title").agg(F.min(F.struct("page_id", "is_redirect")).alias("next"))
    redirects = facts.where("is_redirect").select("lang", "page_id", F.col("target").alias("norm_title"))
    steps = stored(
        redirects.join(pages, ["lang", "norm_title"], "left").select(
            "lang", "page_id", F.col("next.page_id").alias("next_id"), F.col("norm_title").alias("next_title"),
            F.coalesce("next.is_redirect", F.lit(False)).alias("onward"),
        ),
        "redirects",
    )
    status = F.when(F.col("next_id").isNull(), "missing").otherwise("resolved").alias("status")
    final = [F.col("next_id").alias("final_page_id"), F.when(F.col("next_id").isNotNull(), F.col("next_title")).alias("final_title")]
    last = steps.where("not onward")
    found = last.select("lang", "page_id", *final, F.lit(1).alias("hops"), status)
    onward = steps.where("onward").select(
        F.struct("lang", "page_id").alias("node"), F.struct("lang", F.col("next_id").alias("page_id")).alias("to"), F.lit(1).alias("hops")
    )
    if onward.isEmpty():
        return found
    ends = _follow(onward)
    chained = ends.where("not open").select("node.lang", F.col("node.page_id").alias("first_id"), F.col("to.page_id").alias("page_id"), "hops")
    found = found.unionByName(
        chained.join(last, ["lang", "page_id"]).select("lang", F.col("first_id").alias("page_id"), *final, F.expr("hops + 1 as hops"), status)
    )
    looping = ends.where("open").select("node")
    count = looping.count()
    if not count:
        return found
    loops = _loop_hops(materialize(onward.join(looping, "node", "left_semi")), count).select(
        "node.lang", "node.page_id", F.col("hops").cast("int").alias("hops"), F.lit("cycle").alias("status")
    )
    return found.unionByName(loops, allowMissingColumns=True)


def resolve_redirect_chains(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Follow every redirect to its final page, detecting loops and dead ends.

    One step leads from a redirect to the smallest page_id with its target's
    title. A chain ends when the page is missing, is not a redirect ("resolved")
    or was visited before ("cycle"). Steps double in length every round, so
    chains and loops of any length take few rounds and no lists of visited pages.
    """
    return resolve_chains(stored(page_facts(revisions, rules), "pages")).drop("final_title")
