"""Page-level operators: current revisions, page filters, titles and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lede.functions.text import any_prefix, any_substring, normalize_title
from lede.rules import DEFAULT_RULES, PageRules

PAGE_KEY = ("lang", "page_id")


def current_revisions(revisions: DataFrame) -> DataFrame:
    """The latest revision of every (lang, page_id).

    Latest means the greatest rev_ts, then the greatest rev_id; rows repeated
    by the export are copies, so they never change the winner. The ranking is
    a row_number() = 1 filter, which Spark plans as a group limit both before
    and after the shuffle: each map task keeps one row per page, so a page
    with a huge number of revisions never reaches one task whole.
    """
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("rev_ts").desc(), F.col("rev_id").desc())
    return (
        revisions.select("lang", "page_id", "rev_id", "rev_ts", "ns", "title", "text")
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def redirect_flag(text: str = "text", rules: PageRules = DEFAULT_RULES):
    """True when the raw, untrimmed text starts with a redirect prefix."""
    return F.coalesce(any_prefix(text, rules.redirect_prefixes), F.lit(False))


def internal_flag(title: str = "title", rules: PageRules = DEFAULT_RULES):
    """True when the raw title holds an internal-page marker anywhere."""
    return F.coalesce(any_substring(title, rules.internal_title_markers), F.lit(False))


def valid_flag(rules: PageRules = DEFAULT_RULES):
    """Text present, not a redirect, not an internal page."""
    return F.col("text").isNotNull() & ~redirect_flag("text", rules) & ~internal_flag("title", rules)


def drop_redirects(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Pages whose raw text does not start with a redirect prefix (null text kept)."""
    return pages.filter(~redirect_flag("text", rules))


def drop_internal_pages(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Pages whose raw title holds none of the internal-page markers."""
    return pages.filter(~internal_flag("title", rules))


def valid_pages(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """The pages the lead-sentence job processes."""
    return pages.filter(valid_flag(rules))


def normalize_titles(pages: DataFrame, title: str = "title", out: str = "norm_title") -> DataFrame:
    """Add the underscore link form of ``title`` as ``out``."""
    return pages.withColumn(out, normalize_title(title))


def page_counts(pages: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """Per language: valid pages, and pages with an internal title.

    ``pages`` must hold one row per page (current revisions). A plain redirect
    with a clean title is in neither count.
    """
    return pages.groupBy("lang").agg(
        F.count_if(valid_flag(rules)).alias("valid_count"),
        F.count_if(internal_flag("title", rules)).alias("invalid_count"),
    )


def latest_per_page(revisions: DataFrame, **columns) -> DataFrame:
    """The latest revision of every page, reduced to derived columns.

    Each keyword names a column expression evaluated on every revision row
    before the shuffle (a flag, a title form, a link target), so ranking the
    revisions moves those few values instead of the revision's text. Output:
    lang, page_id, rev_id and the named columns, one row per page.
    """
    derived = revisions.select(
        "lang", "page_id", "rev_ts", "rev_id", *[expr.alias(name) for name, expr in columns.items()]
    )
    w = Window.partitionBy(*PAGE_KEY).orderBy(F.col("rev_ts").desc(), F.col("rev_id").desc())
    ranked = derived.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1)
    return ranked.drop("_rank", "rev_ts")


def current_page_flags(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """The latest revision of every page, reduced to its two flags (valid, internal)."""
    return latest_per_page(revisions, valid=valid_flag(rules), internal=internal_flag("title", rules))


def page_counts_of_revisions(revisions: DataFrame, rules: PageRules = DEFAULT_RULES) -> DataFrame:
    """page_counts over the current revisions of raw revision rows."""
    return current_page_flags(revisions, rules).groupBy("lang").agg(
        F.count_if("valid").alias("valid_count"), F.count_if("internal").alias("invalid_count")
    )


# The same results stated in SQL over the raw tables (DuckDB dialect); the
# tests compare the Spark jobs with them.
_CURRENT_SQL = """
    SELECT lang, page_id, rev_id, rev_ts, ns, title, text FROM (
        SELECT *, row_number() OVER (
            PARTITION BY lang, page_id ORDER BY rev_ts DESC, rev_id DESC) AS rn
        FROM page_revisions) WHERE rn = 1
"""
_REDIRECT_SQL = (
    "coalesce(starts_with(text, '#Redirect') OR starts_with(text, '#REDIRECT') "
    "OR starts_with(text, '#redirect'), false)"
)
_INTERNAL_SQL = "coalesce(" + " OR ".join(
    f"contains(title, '{m}')" for m in DEFAULT_RULES.internal_title_markers
) + ", false)"

CURRENT_REVISIONS_SQL = _CURRENT_SQL
DROP_REDIRECTS_SQL = f"SELECT lang, page_id, title, text FROM ({_CURRENT_SQL}) WHERE NOT {_REDIRECT_SQL}"
DROP_INTERNAL_PAGES_SQL = f"SELECT lang, page_id, title, text FROM ({_CURRENT_SQL}) WHERE NOT {_INTERNAL_SQL}"
VALID_PAGES_SQL = (
    f"SELECT lang, page_id, title, text FROM ({_CURRENT_SQL}) "
    f"WHERE text IS NOT NULL AND NOT {_REDIRECT_SQL} AND NOT {_INTERNAL_SQL}"
)
PAGE_COUNTS_SQL = f"""
    SELECT lang,
           count(*) FILTER (WHERE text IS NOT NULL AND NOT {_REDIRECT_SQL} AND NOT {_INTERNAL_SQL}) AS valid_count,
           count(*) FILTER (WHERE {_INTERNAL_SQL}) AS invalid_count
    FROM ({_CURRENT_SQL}) GROUP BY lang
"""
