"""The link graph of a wiki: where the links of its articles lead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lede.functions.text import java_trim, normalize_title
from lede.operators.linking import link_titles, top_candidates, unique_sitelinks
from lede.operators.pages import valid_flag
from lede.operators.ranking import rank_all
from lede.operators.redirects import page_facts, resolve_chains
from lede.operators.reuse import stored
from lede.rules import DEFAULT_RULES, PageRules

# What stands between the brackets of a link; a link holds no other brackets.
LINK_PATTERN = r"\[\[([^\[\]]++)\]\]"


def link_target(link: Column | str) -> Column:
    """The page title that a link names, without its section, in link form."""
    return normalize_title(F.regexp_extract(link, r"\A([^|#]*+)", 1))


def link_text(link: Column | str) -> Column:
    """The text that a link shows, trimmed and lower-cased: what follows the first "|", or all of it."""
    return F.lower(java_trim(F.regexp_replace(link, r"\A[^|]*+\|", "")))


def linked_page_facts(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """page_facts with ``links``, the contents of all links of a valid page's raw text, stored for reuse."""
    links = F.when(valid_flag(rules), F.regexp_extract_all("text", F.lit(LINK_PATTERN), F.lit(1)))
    return stored(page_facts(revisions, rules, links=links), "linked-pages")


def page_links(facts: DataFrame) -> DataFrame:
    """``lang, page_id, link, target``, one row for each link of each valid page that names a page."""
    links = facts.select("lang", "page_id", F.explode("links").alias("link"))
    return links.withColumn("target", link_target("link")).where("target != ''")


def title_pages(facts: DataFrame) -> DataFrame:
    """``lang, target, target_page_id, final_title`` for the title of every page.

    The page is the one with the smallest id of all that have the title, or the
    end of its redirect chain, which then has a title of its own.
    """
    first = facts.groupBy("lang", "norm_title").agg(F.min(F.struct("page_id", "is_redirect")).alias("first"))
    titles = first.select("lang", F.col("norm_title").alias("target"), "first.page_id", "first.is_redirect")
    ends = resolve_chains(facts).select("lang", "page_id", "final_page_id", "final_title")
    page_id = F.when(F.col("is_redirect"), F.col("final_page_id")).otherwise(F.col("page_id"))
    return titles.join(ends, ["lang", "page_id"], "left").select("lang", "target", page_id.alias("target_page_id"), "final_title")


def title_destinations(facts: DataFrame, entities: DataFrame) -> DataFrame:
    """``lang, target, target_page_id, entity_id`` for every title that leads to a page or an item.

    For the page see title_pages. The item is that of the title or else of the
    page. Stored, as each title is looked up by the links of many pages.
    """
    items = unique_sitelinks(entities).select("lang", F.col("sitelink").alias("target"), F.col("entity_id").alias("own_id"))
    named = title_pages(facts).join(items, ["lang", "target"], "full")
    # Only redirects have a final title of their own.
    moved = link_titles(named.where("final_title is not null and own_id is null"), entities, "final_title", "final_id")
    settled = named.where("final_title is null or own_id is not null").withColumn("final_id", F.lit(""))
    return stored(
        settled.unionByName(moved).select("lang", "target", "target_page_id", F.coalesce("own_id", "final_id").alias("entity_id")),
        "destinations",
    )


def resolve_page_links(revisions: DataFrame, entities: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Every link target of every valid page with the page and the item it leads to.

    ``lang, page_id, target, n_links, target_page_id, entity_id``. Links are read
    from the raw text, category links included. Without a page the id is null,
    without an item it is "".
    """
    facts = linked_page_facts(revisions, rules)
    targets = page_links(facts).groupBy("lang", "page_id", "target").agg(F.count("*").alias("n_links"))
    return targets.join(title_destinations(facts, entities), ["lang", "target"], "left").select(
        "lang", "page_id", "target", "n_links", "target_page_id", F.coalesce("entity_id", F.lit("")).alias("entity_id")
    )


def link_text_items(links: DataFrame, destinations: DataFrame, *keys: str) -> DataFrame:
    """``lang, keys, link_text, entity_id, n_links``: how many ``links`` with a text lead to each item.

    Equal links are counted before their targets are looked up.
    """
    texts = links.withColumn("link_text", link_text("link")).where("link_text != ''")
    counted = texts.groupBy("lang", *keys, "target", "link_text").agg(F.count("*").alias("n"))
    found = counted.join(destinations.where("entity_id != ''"), ["lang", "target"])
    return found.groupBy("lang", *keys, "link_text", "entity_id").agg(F.sum("n").alias("n_links"))


def link_text_candidates(revisions: DataFrame, entities: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """For every link text of a language all items it leads to, ranked by how many links do.

    ``lang, link_text, entity_id, n_links, rank``. Ties go to the smaller id. However
    many items a text has, each of them gets its rank.
    """
    facts = linked_page_facts(revisions, rules)
    counted = link_text_items(page_links(facts), title_destinations(facts, entities))
    return rank_all(counted, ["lang", "link_text"], [F.col("n_links").desc(), F.col("entity_id")])


def redirect_resolved_links(revisions: DataFrame, entities: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Redirect pages without an item of their own, with that of the page where their chain ends.

    ``lang, page_id, norm_title, final_page_id, entity_id``; without a final page or
    an item the id is "".
    """
    facts = stored(page_facts(revisions, rules), "pages")
    own = link_titles(facts.where("is_redirect").select("lang", "page_id", "norm_title"), entities, "norm_title", "own_id")
    ends = resolve_chains(facts).select("lang", "page_id", "final_page_id", "final_title")
    ended = own.where("own_id = ''").join(ends, ["lang", "page_id"])
    return link_titles(ended, entities, "final_title").select("lang", "page_id", "norm_title", "final_page_id", "entity_id")


def link_mentions(mentions: DataFrame, revisions: DataFrame, entities: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """``mention_id, entity_id, basis``: the one item that each name most likely means.

    A name means what links with this text lead to most often, first in the
    page it comes from ("page"), then in all pages ("links"). Otherwise it is the
    best item whose label has the name ("label"), or none ("none").
    """
    facts = linked_page_facts(revisions, rules)
    in_pages = stored(link_text_items(page_links(facts), title_destinations(facts, entities), "page_id"), "page-items")
    in_all = in_pages.groupBy("lang", "link_text", "entity_id").agg(F.sum("n_links").alias("n_links"))

    def first_item(counted: DataFrame, keys: list[str], name: str) -> DataFrame:
        """The item with the most links, and of several the one with the smallest id."""
        least = F.min(F.struct((-F.col("n_links")).alias("order"), "entity_id"))
        return stored(counted.groupBy(*keys).agg(least.alias("best")).select(*keys, F.col("best.entity_id").alias(name)), "best-items")

    named = mentions.select("mention_id", "lang", "page_id", F.lower(java_trim("mention")).alias("link_text"))
    found = (
        named.join(first_item(in_pages, ["lang", "page_id", "link_text"], "page"), ["lang", "page_id", "link_text"], "left")
        .join(first_item(in_all, ["lang", "link_text"], "links"), ["lang", "link_text"], "left")
        .join(top_candidates(mentions, entities, 1).select("mention_id", F.col("entity_id").alias("label")), "mention_id", "left")
    )
    basis = F.when(F.col("page").isNotNull(), "page").when(F.col("links").isNotNull(), "links").when(F.col("label").isNotNull(), "label")
    return found.select(
        "mention_id", F.coalesce("page", "links", "label", F.lit("")).alias("entity_id"), F.coalesce(basis, F.lit("none")).alias("basis")
    )
