"""Lemmatization of sentences against lexicon tables.

English: the lemma of each token alone, from the exact form, else the
lower-cased form. German: a tag from the token and its predecessor, then the
lemma from form and tag, else from the form's default entry. Lexicons are
small and of fixed size, so they are broadcast (behind a row-count check)
and the token rows, which grow with the corpus, are never shuffled for the
lookups; common tokens such as articles therefore cause no skew.
"""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lede.functions.text import has_annotation, java_trim, restore_brackets, tokens
from lede.operators.reuse import stored

# Lexicons with at most this many rows are shipped to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000

# Lemma marking a form that has no lemma: the token is kept as written.
NO_LEMMA = "--"


class LexiconConflict(ValueError):
    """A lexicon gives more than one answer for one lookup key."""


def lexicon_conflicts(lemma_lexicon: DataFrame, tag_lexicon: DataFrame) -> DataFrame:
    """Lookup keys with more than one distinct answer, in either lexicon.

    Null tags and null previous forms are key values of their own. Exact
    repeated rows are not conflicts.
    """
    lemma_keys = (
        lemma_lexicon.groupBy("lang", "form", "tag")
        .agg(F.count_distinct("lemma").alias("n_answers"))
        .select(
            F.lit("lemma_lexicon").alias("lexicon"),
            "lang",
            "form",
            F.col("tag").alias("context"),
            "n_answers",
        )
    )
    tag_keys = (
        tag_lexicon.groupBy("form", "prev_form")
        .agg(F.count_distinct("tag").alias("n_answers"))
        .select(
            F.lit("tag_lexicon").alias("lexicon"),
            F.lit(None).cast("string").alias("lang"),
            "form",
            F.col("prev_form").alias("context"),
            "n_answers",
        )
    )
    return lemma_keys.unionByName(tag_keys).filter(F.col("n_answers") > 1)


def require_consistent(lemma_lexicon: DataFrame, tag_lexicon: DataFrame) -> None:
    """Raise LexiconConflict when a lookup key has several answers."""
    bad = lexicon_conflicts(lemma_lexicon, tag_lexicon).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r.lexicon}:{r.lang}:{r.form}:{r.context}" for r in bad)
        raise LexiconConflict(f"lexicon keys with several answers, e.g. {sample}")


def _check_lexicons(lemma_lexicon: DataFrame, tag_lexicon: DataFrame, max_rows: int, check: bool):
    """(both lexicons within ``max_rows`` rows, up to five conflicting keys), in one job."""
    counts = lemma_lexicon.agg(F.count(F.lit(1)).alias("n_answers")).unionByName(
        tag_lexicon.agg(F.count(F.lit(1)).alias("n_answers"))
    )
    rows = counts.select(
        F.lit("count").alias("lexicon"),
        F.lit(None).cast("string").alias("lang"),
        F.lit(None).cast("string").alias("form"),
        F.lit(None).cast("string").alias("context"),
        "n_answers",
    )
    if check:
        rows = rows.unionByName(lexicon_conflicts(lemma_lexicon, tag_lexicon).limit(5))
    found = rows.collect()
    small = all(r.n_answers <= max_rows for r in found if r.lexicon == "count")
    return small, [r for r in found if r.lexicon != "count"]


class Lexicons:
    """The lookup tables derived from both lexicons, deduplicated by key."""

    def __init__(
        self,
        lemma_lexicon: DataFrame,
        tag_lexicon: DataFrame,
        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        check: bool = True,
    ):
        # One small job answers both questions: are the lookup keys
        # consistent, and are the lexicons small enough to broadcast? Every
        # lookup table below has at most as many rows as its lexicon, so the
        # raw counts bound all five broadcasts. Beyond the bound the lookups
        # become shuffle joins, which adaptive execution splits where common
        # tokens make them skewed.
        small, bad = _check_lexicons(lemma_lexicon, tag_lexicon, max_broadcast_rows, check)
        if bad:
            sample = ", ".join(f"{r.lexicon}:{r.lang}:{r.form}:{r.context}" for r in bad)
            raise LexiconConflict(f"lexicon keys with several answers, e.g. {sample}")

        self.small = small
        ship = self._ship
        en = lemma_lexicon.filter(F.col("lang") == "en")
        # English lookups use the form alone; a null-tag row is the entry.
        self.en = ship(
            en.groupBy("form").agg(
                F.coalesce(F.max(F.when(F.col("tag").isNull(), F.col("lemma"))), F.min("lemma")).alias(
                    "lemma"
                )
            )
        )
        de = lemma_lexicon.filter(F.col("lang") == "de")
        self.de_tagged = ship(
            de.filter(F.col("tag").isNotNull()).groupBy("form", "tag").agg(F.min("lemma").alias("lemma"))
        )
        self.de_default = ship(
            de.filter(F.col("tag").isNull()).groupBy("form").agg(F.min("lemma").alias("lemma"))
        )
        self.tag_context = ship(
            tag_lexicon.filter(F.col("prev_form").isNotNull())
            .groupBy("form", "prev_form")
            .agg(F.min("tag").alias("tag"))
        )
        self.tag_default = ship(
            tag_lexicon.filter(F.col("prev_form").isNull()).groupBy("form").agg(F.min("tag").alias("tag"))
        )

    def _ship(self, table: DataFrame) -> DataFrame:
        return F.broadcast(table) if self.small else table

    def derived_once(self) -> Lexicons:
        """The same lookup tables, stored, for runs that look tokens up in query after query."""
        ready = copy.copy(self)
        for name in ("en", "de_tagged", "de_default", "tag_context", "tag_default"):
            setattr(ready, name, self._ship(stored(getattr(self, name), name)))
        return ready


def token_rows(df: DataFrame, text: str, keep: list[str], languages=("en", "de")) -> DataFrame:
    """One row per token of ``text`` (pos from 0, with the previous token).

    Rows of other languages, and texts without tokens, keep one row with a
    null pos so that a later regrouping still sees them. The previous token
    comes from the token array itself, so no window or shuffle is needed.
    """
    toks = df.select(
        *keep,
        tokens(F.when(F.col("lang").isin(*languages), F.col(text))).alias("_toks"),
    )
    return toks.select(
        *keep,
        F.inline_outer(
            F.transform(
                "_toks",
                lambda t, i: F.struct(
                    i.alias("pos"),
                    t.alias("token"),
                    F.when(i > 0, F.element_at("_toks", i)).alias("prev_token"),
                ),
            )
        ),
    )


def _lookup(rows: DataFrame, table: DataFrame, on: list[tuple[Column, str]], value: str, out: str) -> DataFrame:
    """Left-join a deduplicated lookup table on key expressions, adding ``out``."""
    names = [f"_{out}_k{i}" for i in range(len(on))]
    right = table.select(*[F.col(col).alias(n) for (_, col), n in zip(on, names)], F.col(value).alias(out))
    keyed = rows
    for (expr, _), n in zip(on, names):
        keyed = keyed.withColumn(n + "_l", expr)
    cond = None
    for n in names:
        c = keyed[n + "_l"] == right[n]
        cond = c if cond is None else cond & c
    joined = keyed.join(right, cond, "left")
    return joined.drop(*[n + "_l" for n in names], *names)


def tag_tokens(rows: DataFrame, lex: Lexicons) -> DataFrame:
    """Add ``tag`` to German token rows: by (token, previous token), else by token."""
    de_tok = F.when(F.col("lang") == "de", F.col("token"))
    rows = _lookup(rows, lex.tag_context, [(de_tok, "form"), (F.col("prev_token"), "prev_form")], "tag", "_tag_ctx")
    rows = _lookup(rows, lex.tag_default, [(de_tok, "form")], "tag", "_tag_def")
    return rows.withColumn("tag", F.coalesce("_tag_ctx", "_tag_def")).drop("_tag_ctx", "_tag_def")


def lemmatize_tokens(rows: DataFrame, lex: Lexicons) -> DataFrame:
    """Add ``tag`` (German), ``lemma`` and ``known`` to token rows of en and de.

    ``known`` is true when a lexicon row was found for the token.
    """
    rows = tag_tokens(rows, lex)
    en_tok = F.when(F.col("lang") == "en", F.col("token"))
    rows = _lookup(rows, lex.en, [(en_tok, "form")], "lemma", "_en_exact")
    rows = _lookup(rows, lex.en, [(F.lower(en_tok), "form")], "lemma", "_en_lower")
    de_tok = F.when(F.col("lang") == "de", F.col("token"))
    rows = _lookup(rows, lex.de_tagged, [(de_tok, "form"), (F.col("tag"), "tag")], "lemma", "_de_tagged")
    rows = _lookup(rows, lex.de_default, [(de_tok, "form")], "lemma", "_de_default")

    token = F.col("token")
    en_found = F.coalesce(F.col("_en_exact"), F.col("_en_lower"))
    en_lemma = F.lower(restore_brackets(F.coalesce(en_found, token)))
    de_found = F.coalesce(F.col("_de_tagged"), F.col("_de_default"))
    de_lemma = (
        F.when(de_found == NO_LEMMA, token).when(de_found.isNotNull(), F.lower(de_found)).otherwise(F.lower(token))
    )
    lemma = (
        F.when(token.isNull(), F.lit(None))
        .when(has_annotation(token), token)
        .when(F.col("lang") == "en", en_lemma)
        .otherwise(de_lemma)
    )
    known = F.when(F.col("lang") == "en", en_found.isNotNull()).otherwise(de_found.isNotNull())
    return rows.withColumn("lemma", lemma).withColumn("known", known).drop(
        "_en_exact", "_en_lower", "_de_tagged", "_de_default"
    )


def join_neighbours(lemma_rows: DataFrame, keys: list[str]) -> DataFrame:
    """Neighbouring tokens of a text as one row: the first one's ``pos``, and their lemmas joined by spaces as ``lemma``.

    Grouping the tokens of whole texts sorts every token of a task. Tokens mostly
    arrive in text order, so nearly all of them are joined here, an Arrow batch at a
    time, and regroup_lemmas is left with a few rows for each text. Rows in any other
    order are right too, only more.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            before, after = batch.slice(0, batch.num_rows - 1), batch.slice(1)
            follows = pc.equal(after["pos"], pc.add(before["pos"], 1))
            for key in keys:
                follows = pc.and_(follows, pc.equal(after[key], before[key]))
            follows = pc.fill_null(follows, False).to_numpy(zero_copy_only=False)
            starts = np.append(0, np.flatnonzero(~follows) + 1)
            runs = pa.ListArray.from_arrays(pa.array(np.append(starts, len(batch)), pa.int32()), batch["lemma"])
            first = batch.select([*keys, "pos"]).take(pa.array(starts))
            yield pa.RecordBatch.from_arrays([*first.columns, pc.binary_join(runs, " ")], [*keys, "pos", "lemma"])

    rows = lemma_rows.select(*keys, "pos", "lemma")
    return rows.mapInArrow(join, rows.schema)


def regroup_lemmas(lemma_rows: DataFrame, keys: list[str], out: str = "lem_sentence") -> DataFrame:
    """Join each row group's lemmas in token order with single spaces, trimmed.

    Grouping on the page key: when the rows are already hash-partitioned by
    it (as after current_revisions), Spark adds no shuffle here.
    """
    return lemma_rows.groupBy(*keys).agg(
        java_trim(
            F.array_join(
                F.transform(
                    F.array_sort(
                        F.collect_list(F.when(F.col("pos").isNotNull(), F.struct("pos", "lemma")))
                    ),
                    lambda x: x["lemma"],
                ),
                " ",
            )
        ).alias(out)
    )


def lemmatize_column(
    df: DataFrame, text: str, keys: list[str], lex: Lexicons, out: str = "lem_sentence", long_texts: bool = False
) -> DataFrame:
    """``df`` grouped back by ``keys`` with the lemma sentence of ``text``.

    ``keys`` must identify a row and should carry every column to keep. Set
    ``long_texts`` for whole articles (see join_neighbours).
    """
    rows = lemmatize_tokens(token_rows(df, text, keys), lex)
    return regroup_lemmas(join_neighbours(rows, keys) if long_texts else rows, keys, out)


def sentence_token_lemmas(sentences: DataFrame, lex: Lexicons, languages=("en", "de")) -> DataFrame:
    """Token rows (lang, page_id, pos, token, tag, lemma, known) of ``sentences``."""
    rows = token_rows(sentences, "sentence", ["lang", "page_id"], languages)
    return lemmatize_tokens(rows.filter(F.col("pos").isNotNull()), lex).withColumn(
        "pos", F.col("pos").cast("int")
    )


def lemma_coverage(token_lemmas: DataFrame, languages=("en", "de")) -> DataFrame:
    """Per language: lemmatizable tokens, those a lexicon row covers, and the share."""
    spark = token_lemmas.sparkSession
    counted = (
        token_lemmas.filter(~has_annotation("token"))
        .groupBy("lang")
        .agg(F.count(F.lit(1)).alias("n_tokens"), F.count_if("known").alias("n_known"))
    )
    langs = spark.createDataFrame([(lang,) for lang in languages], "lang string")
    out = langs.join(counted, "lang", "left").select(
        "lang",
        F.coalesce("n_tokens", F.lit(0)).cast("long").alias("n_tokens"),
        F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"),
    )
    return out.withColumn(
        "share", F.when(F.col("n_tokens") > 0, F.col("n_known") / F.col("n_tokens"))
    )


def unknown_token_counts(token_lemmas: DataFrame) -> DataFrame:
    """Tokens with a letter that no lexicon row covers: occurrences and pages."""
    unknown = token_lemmas.filter(
        F.col("token").rlike(r"\p{L}") & ~has_annotation("token") & ~F.col("known")
    )
    per_page = unknown.groupBy("lang", "token", "page_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_page.groupBy("lang", "token").agg(
        F.sum("_n").cast("long").alias("occurrences"), F.count(F.lit(1)).alias("pages")
    )


def flag_annotation_tokens(token_rows_df: DataFrame, col: str = "token") -> DataFrame:
    """Add ``is_mark``: the token holds "[[", "]]" or "'''" and is never lemmatized."""
    return token_rows_df.withColumn("is_mark", has_annotation(col))


# The lexicon conflicts stated in SQL over the raw tables (DuckDB dialect);
# GROUP BY treats null tags and previous forms as one key value, as intended.
VALIDATE_LEXICONS_SQL = """
    SELECT 'lemma_lexicon' AS lexicon, lang, form, tag AS context, count(DISTINCT lemma) AS n_answers
    FROM lemma_lexicon GROUP BY lang, form, tag HAVING count(DISTINCT lemma) > 1
    UNION ALL
    SELECT 'tag_lexicon' AS lexicon, NULL AS lang, form, prev_form AS context, count(DISTINCT tag) AS n_answers
    FROM tag_lexicon GROUP BY form, prev_form HAVING count(DISTINCT tag) > 1
"""
