"""Markup cleaning of revision texts.

The bracket passes (templates, parentheses, namespace links) run in one
Python call per text or batch of texts; the six regular-expression deletions
run natively afterwards. Comments are deleted only in that last step, so an
unclosed "(" inside a comment still truncates the text, as the job intends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lede.functions.balanced import Pass, balanced_strip_text_udf, balanced_strip_udf, bracket_passes
from lede.functions.text import strip_markup
from lede.operators.parallelism import spread
from lede.rules import DEFAULT_RULES, PageRules

TEMPLATE_PASS: Pass = ("{{", "{", "}")
PARENTHESIS_PASS: Pass = ("(", "(", ")")


def clean_text_col(text: Column | str, rules: PageRules = DEFAULT_RULES) -> Column:
    """Templates, parentheses, namespace links, then the markup deletions."""
    col = F.col(text) if isinstance(text, str) else text
    passes = bracket_passes(rules.namespace_link_prefixes)
    return strip_markup(balanced_strip_udf(passes)(col))


def _per_revision(revisions: DataFrame, transform) -> DataFrame:
    """One (rev_id, transform(text)) row per revision with text.

    Every step only deletes characters, so the result is never longer than
    the text: it is computed before the shuffle that drops the exported
    repeats (which are copies, so any copy gives the same result), and that
    shuffle moves the smaller, cleaned text.
    """
    texts = spread(revisions.filter(F.col("text").isNotNull()).select("rev_id", "text"))
    return texts.select("rev_id", transform(F.col("text")).alias("text")).dropDuplicates(["rev_id"])


def _passes(passes: Sequence[Pass]):
    udf = balanced_strip_text_udf(passes)
    return lambda text: udf(text)


def strip_templates(revisions: DataFrame) -> DataFrame:
    """Every revision's text without its (nested, multi-line) templates."""
    return _per_revision(revisions, _passes([TEMPLATE_PASS]))


def strip_parentheticals(revisions: DataFrame) -> DataFrame:
    """Every revision's text without parenthesised spans, cut at an unclosed one."""
    return _per_revision(revisions, _passes([PARENTHESIS_PASS]))


def strip_namespace_links(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Every revision's text without file, category, user and similar links."""
    return _per_revision(revisions, _passes([(p, "[", "]") for p in rules.namespace_link_prefixes]))


def strip_markup_texts(revisions: DataFrame) -> DataFrame:
    """Every revision's text after the six markup deletions."""
    return _per_revision(revisions, strip_markup)


def clean_texts(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Every revision's fully cleaned text, as the job cleans before cutting."""
    return _per_revision(revisions, lambda text: clean_text_col(text, rules))


def strip_markup_html(web_pages: DataFrame) -> DataFrame:
    """Raw web pages after the markup deletions (null html stays null)."""
    return web_pages.select("page_id", strip_markup("html").alias("text"))


def strip_balanced_spans(df: DataFrame, col: str, pattern: str, open_ch: str, close_ch: str) -> DataFrame:
    """``col`` without every bracket-balanced span starting with ``pattern``.

    ``pattern`` must start with ``open_ch``; an unbalanced span deletes the
    rest of the text.
    """
    return df.withColumn(col, balanced_strip_udf([(pattern, open_ch, close_ch)])(F.col(col)))


def clean_column(df: DataFrame, col: str = "text", rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """``col`` fully cleaned, as the job cleans before cutting the first sentence."""
    return df.withColumn(col, clean_text_col(col, rules))
