"""The lead-sentence job as one lazy plan.

current revisions -> valid pages -> clean text -> first sentence
  -> drop empty / disambiguation -> markup deletions again -> spaced quotes
  -> lemmas (broadcast lexicon lookups, regrouped by page)
  -> left join on (lang, title) with the deduplicated sitelinks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.operators.lemmas import Lexicons, lemmatize_column
from lede.operators.linking import link_titles
from lede.operators.pages import current_revisions
from lede.operators.sentences import lead_sentences
from lede.rules import DEFAULT_RULES, PageRules

SENTENCE_COLUMNS = ["lang", "page_id", "title", "subject_id", "sentence", "lem_sentence"]


def linked_lead_sentences(
    pages: DataFrame, entities: DataFrame, rules: PageRules = DEFAULT_RULES
) -> DataFrame:
    """lang, page_id, rev_id, title, entity_id, sentence for every emitted page.

    ``pages``: one row per page (lang, page_id, rev_id, title, text),
    normally the current revisions.
    """
    lead = lead_sentences(pages, rules)
    return link_titles(lead, entities).select(
        "lang", "page_id", "rev_id", "title", "entity_id", "sentence"
    )


def sentence_records(
    pages: DataFrame,
    entities: DataFrame,
    lexicons: Lexicons,
    rules: PageRules = DEFAULT_RULES,
) -> DataFrame:
    """The sentence records of every emitted page, with the page's rev_id.

    ``pages``: one row per page.
    """
    return records_of_sentences(lead_sentences(pages, rules), entities, lexicons)


def records_of_sentences(lead: DataFrame, entities: DataFrame, lexicons: Lexicons) -> DataFrame:
    """Lead sentences with their lemmas and linked item.

    Lemmas are regrouped by page before the entity join; that shuffle carries
    sentence tokens only.
    """
    lemmatized = lemmatize_column(
        lead, "sentence", ["lang", "page_id", "rev_id", "title", "sentence"], lexicons
    )
    linked = link_titles(lemmatized, entities)
    return linked.select(
        "lang",
        "page_id",
        "rev_id",
        "title",
        F.array("entity_id").alias("subject_id"),
        "sentence",
        "lem_sentence",
    )


def lead_sentence_index(
    revisions: DataFrame,
    entities: DataFrame,
    lexicons: Lexicons,
    rules: PageRules = DEFAULT_RULES,
) -> DataFrame:
    """The sentence table computed from raw revision rows (latest revision per page)."""
    return sentence_records(current_revisions(revisions), entities, lexicons, rules).select(*SENTENCE_COLUMNS)
