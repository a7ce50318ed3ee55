"""From current pages to first sentences, with the reason a page yields none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lede.functions.text import (
    SENTENCE_END_PATTERN,
    any_substring,
    first_sentence_of_tokens,
    java_trim,
    normalize_title,
    space_quote_runs,
    strip_markup,
    subject_name,
    tokens,
)
from lede.functions.balanced import balanced_strip_udf, bracket_passes
from lede.operators.pages import internal_flag, redirect_flag
from lede.rules import DEFAULT_RULES, PageRules

# Reasons a current page yields no sentence, in the order they are tested.
REASONS = ("internal_title", "null_text", "redirect", "empty_sentence", "disambiguation", "ok")


def _once(c: Column) -> Column:
    """Evaluate ``c`` once per row.

    Wrapping an expression in explode(array(...)) makes it a generator
    output. Filters on it then stay above it instead of being pushed down
    with the expression copied into them, so a tokenization over a long
    article is never run twice.
    """
    return F.explode(F.array(c))


def current_clean_texts(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """The fully cleaned text of every page that is valid, null for the others.

    ``pages`` holds one row per page (current revisions). Output: lang,
    page_id, rev_id, title, clean. Only valid pages are cleaned.
    """
    valid = F.col("text").isNotNull() & ~redirect_flag("text", rules) & ~internal_flag("title", rules)
    return pages.select(
        "lang",
        "page_id",
        "rev_id",
        "title",
        strip_markup(balanced_strip_udf(bracket_passes(rules.namespace_link_prefixes))(F.when(valid, F.col("text")))).alias(
            "clean"
        ),
    )


def tokenize_pages(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """One row per token of every valid page's cleaned text, pos from 0."""
    cleaned = current_clean_texts(pages, rules).filter(F.col("clean").isNotNull())
    return cleaned.select(
        "lang", "page_id", F.posexplode(tokens("clean")).alias("pos", "token")
    ).select("lang", "page_id", F.col("pos").cast("int").alias("pos"), "token")


def _cut(cleaned: DataFrame, keep: list[str], rules: PageRules) -> DataFrame:
    """First sentence and reason from the flags and the bracket-cleaned text.

    ``cleaned`` holds ``keep`` plus _internal, _redirect, _null_text and
    _clean (bracket passes done, null for pages that are not cleaned).
    """
    flags = ["_internal", "_redirect", "_null_text"]
    cleaned = cleaned.select(*keep, *flags, strip_markup("_clean").alias("_clean"))
    # Only the text up to its first standalone period is tokenized, or all of it
    # if there is none; each step is evaluated once per row.
    cut = cleaned.select(*keep, *flags, _once(java_trim("_clean")).alias("_clean"))
    head = F.regexp_extract("_clean", rf"(?s)\A.*?{SENTENCE_END_PATTERN}", 0)
    cut = cut.select(*keep, *flags, "_clean", _once(head).alias("_head"))
    cut = cut.select(
        *keep, *flags, _once(tokens(F.when(F.col("_head") != "", F.col("_head")).otherwise(F.col("_clean")))).alias("_tokens")
    )
    cut = cut.select(*keep, *flags, first_sentence_of_tokens(F.col("_tokens")).alias("first_sentence"))
    fs = F.col("first_sentence")
    reason = (
        F.when(F.col("_internal"), "internal_title")
        .when(F.col("_null_text"), "null_text")
        .when(F.col("_redirect"), "redirect")
        .when(fs == "", "empty_sentence")
        .when(any_substring(fs, rules.disambiguation_phrases), "disambiguation")
        .otherwise("ok")
    )
    return cut.select(
        *keep,
        F.when(~F.col("_internal") & ~F.col("_null_text") & ~F.col("_redirect"), fs).alias("first_sentence"),
        reason.alias("reason"),
    )


def first_sentence_stage(
    pages: DataFrame, rules: PageRules = DEFAULT_RULES, keep: tuple[str, ...] = ("lang", "page_id", "rev_id", "title")
) -> DataFrame:
    """Every page with its first sentence (valid pages only) and its reason.

    ``pages`` holds one row per page (lang, page_id, rev_id, title, text),
    normally the current revisions. Output: ``keep``, first_sentence, reason.

    Only valid pages are cleaned (the others pass a null text), in one
    Arrow-batched call for all bracket passes. Ranking revisions before
    cleaning costs a shuffle of the current texts, but cleaning is by far
    the dearer step per byte, so it runs only on each page's winner.
    """
    flagged = pages.select(
        *keep,
        "text",
        internal_flag("title", rules).alias("_internal"),
        redirect_flag("text", rules).alias("_redirect"),
    )
    valid = F.col("text").isNotNull() & ~F.col("_redirect") & ~F.col("_internal")
    cleaned = flagged.select(
        *keep,
        "_internal",
        "_redirect",
        F.col("text").isNull().alias("_null_text"),
        balanced_strip_udf(bracket_passes(rules.namespace_link_prefixes))(F.when(valid, F.col("text"))).alias("_clean"),
    )
    return _cut(cleaned, list(keep), rules)


def first_sentences(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """The first sentence of every valid page, "" when it has no tokens."""
    stage = first_sentence_stage(pages, rules)
    return stage.filter(F.col("first_sentence").isNotNull()).select(
        "lang", "page_id", "first_sentence"
    )


def validation_report(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Every page with its rev_id and the first reason that applies."""
    return first_sentence_stage(pages, rules).select("lang", "page_id", "rev_id", "reason")


def lead_sentences(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """The emitted pages with their final sentence and normalized title.

    Pages whose first sentence is empty or a disambiguation are dropped; the
    kept sentence has the markup deletions applied once more and its quote
    runs spaced. Output: lang, page_id, rev_id, title (normalized), sentence.
    """
    return emitted_sentences(first_sentence_stage(pages, rules))


def emitted_sentences(stage: DataFrame) -> DataFrame:
    """The lead sentences among the rows of first_sentence_stage."""
    return stage.filter(F.col("reason") == "ok").select(
        "lang", "page_id", "rev_id", normalize_title("title").alias("title"), final_sentence().alias("sentence")
    )


def final_sentence() -> Column:
    """The stored form of ``first_sentence``: marked-up spans that only show on one line are gone, quotes stand apart."""
    return space_quote_runs(strip_markup("first_sentence"))


def extract_subject_names(sentences: DataFrame, sentence: str = "sentence") -> DataFrame:
    """The last quoted span of every sentence, as ``subject_name``."""
    return sentences.select("lang", "page_id", subject_name(sentence).alias("subject_name"))


def drop_empty_sentences(df: DataFrame, col: str = "sentence") -> DataFrame:
    """Rows whose sentence kept at least one token."""
    return df.filter(F.length(col) > 0)


def drop_disambiguation(df: DataFrame, col: str = "sentence", rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Rows whose sentence holds none of the disambiguation phrases (case-sensitive)."""
    return df.filter(~F.coalesce(any_substring(col, rules.disambiguation_phrases), F.lit(False)))


def space_quotes(df: DataFrame, col: str = "sentence") -> DataFrame:
    """``col`` with every run of apostrophes set apart by spaces, trimmed."""
    return df.withColumn(col, space_quote_runs(col))
