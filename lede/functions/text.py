"""Column expressions for wiki text: trimming, titles, markup, tokens, words.

Everything here builds native Spark expressions (Java regular expressions run
inside whole-stage code generation); nothing leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 at either end, the set a Java String.trim() strips.
# Spark's own trim() only removes spaces, so newlines and tabs would survive.
_EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"

# The six markup deletions, applied in this order, each deleting all leftmost
# shortest matches: comments (may span lines), tags, headings, single-line
# brace spans, URLs with the following white-space character, dash entities.
# "." does not cross \n, \r, U+0085, U+2028 or U+2029; "\s" is [ \t\n\x0B\f\r].
MARKUP_DELETIONS: tuple[str, ...] = (
    r"(?s)<!--.*?-->",
    r"<.*?>",
    r"==.*?==",
    r"\{.*?\}",
    r"http.*?\s",
    r"&ndash",
)

# Token rule, first alternative wins at each position: wiki link brackets,
# guillemets, a run of apostrophes, a few abbreviations that keep their dot,
# a word (letters, marks and digits, single hyphens joining runs), else any
# one character that is not Unicode white space.
TOKEN_PATTERN = (
    r"\[\[|\]\]|<<|>>|'+|(?:St|Dr|Mr|Mrs|bzw)\."
    r"|[\p{L}\p{M}\p{N}]+(?:-[\p{L}\p{M}\p{N}]+)*+"
    r"|[^\p{IsWhite_Space}]"
)

# The first period that is a token of its own: not the dot of an abbreviation,
# unless that only ends a longer word.
SENTENCE_END_PATTERN = (
    r"(?<!(?<![\p{L}\p{M}\p{N}])(?<![\p{L}\p{M}\p{N}]-)(?:St|Dr|Mr|Mrs|bzw))\."
)

# Search words: maximal runs of letters, marks and digits.
WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# A quoted span: a run of apostrophes, the fewest characters on one line,
# then another run of apostrophes.
QUOTED_SPAN_PATTERN = r"'+.*?'+"

# Marks that keep a token out of lemmatization.
ANNOTATION_MARKS: tuple[str, ...] = ("[[", "]]", "'''")

# Escaped bracket tokens and the characters they stand for.
BRACKET_ESCAPES: tuple[tuple[str, str], ...] = (
    ("-lrb-", "("),
    ("-rrb-", ")"),
    ("-lcb-", "{"),
    ("-rcb-", "}"),
    ("-lsb-", "["),
    ("-rsb-", "]"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Remove every character up to U+0020 from both ends."""
    return F.regexp_replace(_col(c), _EDGE_CONTROL, "")


def any_prefix(c: Column | str, prefixes: Iterable[str]) -> Column:
    """True when the value starts with one of the prefixes (null stays null)."""
    col = _col(c)
    conds = [col.startswith(p) for p in prefixes]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def any_substring(c: Column | str, needles: Iterable[str]) -> Column:
    """True when the value contains one of the needles (null stays null)."""
    col = _col(c)
    conds = [col.contains(n) for n in needles]
    if not conds:
        return F.lit(False)
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def normalize_title(c: Column | str) -> Column:
    """Link form of a raw title.

    The part before the first "|", trimmed like Java's String.trim(), with
    spaces turned into underscores and the first character upper-cased when
    its upper-case form is one character ("ßa" stays as it is).
    """
    t = F.regexp_replace(java_trim(F.substring_index(_col(c), "|", 1)), " ", "_")
    first_up = F.upper(F.substring(t, 1, 1))
    return F.when(
        F.length(first_up) == 1, F.concat(first_up, F.substring(t, 2, 2147483647))
    ).otherwise(t)


def strip_markup(c: Column | str, deletions: Iterable[str] = MARKUP_DELETIONS) -> Column:
    """Apply the markup deletions in order, each to the previous result."""
    out = _col(c)
    for pattern in deletions:
        out = F.regexp_replace(out, pattern, "")
    return out


def tokens(c: Column | str) -> Column:
    """Array of tokens of a text by TOKEN_PATTERN, white space dropped."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def first_sentence_of_tokens(toks: Column) -> Column:
    """Tokens up to and including the first "." token, each followed by a space.

    All tokens when there is no "." token; "" when there are none.
    """
    idx = F.array_position(toks, ".")
    kept = F.when(idx > 0, F.slice(toks, F.lit(1), idx.cast("int"))).otherwise(toks)
    return F.when(F.size(kept) > 0, F.concat(F.array_join(kept, " "), F.lit(" "))).otherwise(
        F.lit("")
    )


def space_quote_runs(c: Column | str) -> Column:
    """Separate every run of apostrophes from its neighbours, then trim.

    "'''abc'''xyz" becomes "''' abc ''' xyz"; a plain apostrophe splits too.
    """
    spaced = F.regexp_replace(_col(c), r"([^ '])'", "$1 '")
    spaced = F.regexp_replace(spaced, r"'([^ '])", "' $1")
    return java_trim(spaced)


def subject_name(c: Column | str) -> Column:
    """The last quoted span of a sentence, without quotes and link brackets."""
    spans = F.regexp_extract_all(_col(c), F.lit(QUOTED_SPAN_PATTERN), 0)
    last = F.coalesce(F.try_element_at(spans, F.lit(-1)), F.lit(""))
    name = java_trim(F.regexp_replace(last, "'", ""))
    name = F.regexp_replace(F.regexp_replace(name, r"\[\[ ", ""), r" \]\]", "")
    return java_trim(name)


def words(c: Column | str) -> Column:
    """Search words: letter/mark/digit runs of the lower-cased value."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def has_annotation(c: Column | str) -> Column:
    """True for tokens carrying a wiki link bracket or a bold mark."""
    return any_substring(c, ANNOTATION_MARKS)


def restore_brackets(c: Column | str) -> Column:
    """Map the escaped bracket tokens back to bracket characters."""
    out = _col(c)
    for escaped, char in BRACKET_ESCAPES:
        out = F.replace(out, F.lit(escaped), F.lit(char))
    return out
