"""Default rule lists of the lead-sentence job.

Each list is an argument of the operators that use it; these are the values
the job applies when the caller passes nothing else.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

# Text prefixes that mark a redirect page, compared case-sensitively against
# the untrimmed raw text.
REDIRECT_PREFIXES: tuple[str, ...] = ("#Redirect", "#REDIRECT", "#redirect")

# Substrings of a raw title that mark an internal (non-article) page,
# matched anywhere in the title, case-sensitively.
INTERNAL_TITLE_MARKERS: tuple[str, ...] = (
    "Category:",
    "Template:",
    "Portal:",
    "File:",
    "List_of",
    "List of",
    "Benutzer:",
    "Wikipedia:",
    "Help:",
    "Liste_von",
    "Liste von",
)

# Link prefixes whose whole bracket-balanced link, caption included, is
# removed from the text, applied one after the other in this order.
NAMESPACE_LINK_PREFIXES: tuple[str, ...] = (
    "[[File:",
    "[[Category:",
    "[[Image:",
    "[[Datei:",
    "[[Kategorie:",
    "[[Bild:",
    "[[image:",
    "[[:",
    "[[User:",
    "[[Template:",
)

# Phrase whose presence in the first sentence marks a disambiguation page.
DISAMBIGUATION_PHRASES: tuple[str, ...] = ("may refer to",)

# Languages the lemmatizer handles; others get an empty lemma sentence.
LEMMA_LANGUAGES: tuple[str, ...] = ("en", "de")


@dataclass(frozen=True)
class PageRules:
    """The rule lists one run applies; the defaults are the job's own."""

    redirect_prefixes: tuple[str, ...] = REDIRECT_PREFIXES
    internal_title_markers: tuple[str, ...] = INTERNAL_TITLE_MARKERS
    namespace_link_prefixes: tuple[str, ...] = NAMESPACE_LINK_PREFIXES
    disambiguation_phrases: tuple[str, ...] = DISAMBIGUATION_PHRASES
    lemma_languages: tuple[str, ...] = field(default=LEMMA_LANGUAGES)

    def extended(self, **entries: Iterable[str]) -> PageRules:
        """These rules with more entries at the end of the named lists."""
        return replace(self, **{name: (*getattr(self, name), *more) for name, more in entries.items()})


DEFAULT_RULES = PageRules()
