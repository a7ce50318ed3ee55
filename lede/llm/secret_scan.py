"""Secrets in texts: known patterns, and strings of the same formats elsewhere.

Values that known patterns find are labelled credentials. Automata inferred from
them score every other candidate string of the corpus by how likely its format
is for a credential, against the formats of ordinary strings.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.llm.format_automata import Automaton
from lede.llm.staging import write_stage

# Pattern, shortest value and the group that holds the value, for each kind.
PATTERNS = {
    "assign": (
        re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        6,
        2,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 20, 0),
    "hex": (re.compile(r"[0-9a-f]+"), 24, 0),
}
FORMAT = "format"  # the kind of spans that only the automata find
KINDS = [*PATTERNS, FORMAT]
LONG_HEX = re.compile(r"[0-9a-f]{24,}")  # finds the same runs without stopping at short ones
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
DIGIT = re.compile(r"[0-9]")
TRAINING_FORMS = 2_000  # of credentials and of ordinary strings each
TRAINING_CHARS = 128  # longer values are scored, but not learned from
PASSING = 0.02  # share of labelled credentials that may score too low
SHAPES = str.maketrans(
    "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", "9" * 10 + "f" * 6 + "z" * 20 + "F" * 6 + "Z" * 20
)

Span = tuple[int, int, str]


def shape(value: str) -> str:
    """The value with its characters as classes: digits, hex letters, other letters, marks."""
    return value.translate(SHAPES)


def known_secrets(text: str) -> Iterator[tuple[Span, str]]:
    """Spans and values of the known patterns, leftmost and without overlap for each kind."""
    for kind, (pattern, shortest, group) in PATTERNS.items():
        for match in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if len(match[group]) >= shortest:
                yield (match.start(), match.end(), kind), match[group]


def other_candidates(text: str, known: list[Span]) -> Iterator[tuple[Span, str]]:
    """Long strings with a digit that no known secret overlaps."""
    ahead, reach, passed = sorted(known), 0, 0
    for match in CANDIDATE.finditer(text):
        while passed < len(ahead) and ahead[passed][0] < match.end():
            reach = max(reach, ahead[passed][1])
            passed += 1
        if reach <= match.start() and DIGIT.search(match[0]):
            yield (match.start(), match.end(), FORMAT), match[0]


class FormatModel:
    """Tells credentials from ordinary strings by the likelihood of their formats."""

    def __init__(self, credentials: Counter[str], ordinary: Counter[str]):
        self.credentials, self.ordinary = Automaton(credentials), Automaton(ordinary)
        scores = [self.score(form) for form in credentials]
        self.threshold = max(0.0, float(np.quantile(scores, PASSING))) if scores else np.inf

    def score(self, form: str) -> float:
        """The log likelihood ratio per character."""
        return (self.credentials.log_likelihood(form) - self.ordinary.log_likelihood(form)) / (len(form) + 1)

    def is_credential(self, value: str) -> bool:
        return self.score(shape(value)) > self.threshold


def learn_formats(docs: DataFrame) -> FormatModel:
    """A model from the values in all texts, of which at most TRAINING_FORMS of each sort are learned."""

    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter[tuple[bool, str]] = Counter()
            for text in batch["text"].fillna(""):
                known = list(known_secrets(text))
                found.update((True, shape(value)) for _, value in known)
                found.update((False, shape(value)) for _, value in other_candidates(text, [span for span, _ in known]))
            rows = [(secret, form, n) for (secret, form), n in found.items() if len(form) <= TRAINING_CHARS]
            yield pd.DataFrame(rows, columns=["secret", "form", "n"])

    counted = write_stage(
        docs.select("text").mapInPandas(forms, "secret boolean, form string, n long").groupBy("secret", "form").agg(F.sum("n").alias("n")),
        "forms",
    )

    def chosen(secret: bool) -> Counter[str]:
        rows = counted.where(F.col("secret") == secret).orderBy(F.xxhash64("form"), "form").limit(TRAINING_FORMS)
        # Copied documents repeat their strings, so a form counts once.
        return Counter(row["form"] for row in rows.select("form").collect())

    return FormatModel(chosen(True), chosen(False))


def text_secrets(text: str, model: FormatModel) -> list[Span]:
    """All secrets of a text by start, then kind; positions are code points."""
    known = [span for span, _ in known_secrets(text)]
    added = [span for span, value in other_candidates(text, known) if model.is_credential(value)]
    return sorted(known + added, key=lambda span: (span[0], KINDS.index(span[2])))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Every column of ``docs`` with ``secrets``, an array of (start, end, kind).

    Null and empty texts have no secrets. Rows are scanned one by one, so repeated
    rows get equal spans. A corpus without known secrets teaches no formats, and
    only the patterns apply.
    """
    model = learn_formats(docs)

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(texts: pd.Series) -> pd.Series:
        names = ("start", "end", "kind")
        return pd.Series([[dict(zip(names, span, strict=True)) for span in text_secrets(text or "", model)] for text in texts])

    return docs.withColumn("secrets", scan("text"))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with a mark in place of every secret; overlapping secrets share one mark.

    All rows and columns stay. Null and empty texts are left as they are, and
    repeated rows get equal texts.
    """

    @F.pandas_udf("string")
    def redact(texts: pd.Series, secrets: pd.Series) -> pd.Series:
        def clean(text: str | None, spans) -> str | None:
            parts, at = [], 0
            for span in spans:
                if span["start"] >= at:
                    parts += [text[at : span["start"]], mark]
                at = max(at, span["end"])
            return text if not parts else "".join([*parts, text[at:]])

        return pd.Series([clean(text, spans) for text, spans in zip(texts, secrets, strict=True)], dtype=object)

    found = find_secrets(docs.select("text", F.struct("*").alias("document")))
    columns = [redact("text", "secrets") if name == "text" else F.col("document")[name] for name in docs.columns]
    return found.select(*[column.alias(name) for column, name in zip(columns, docs.columns, strict=True)])
