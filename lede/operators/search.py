"""Search postings over the sentence table, and what is derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lede.functions.text import words
from lede.operators.linking import distinct_phrases, phrase_key, phrase_matches
from lede.operators.reuse import materialize

TEXT_FIELDS = ("sentence", "lem_sentence")


def build_search_index(sentences: DataFrame) -> DataFrame:
    """Postings (lang, field, term, page_id, positions) of the sentence table.

    Words of both sentence fields with their word numbers, and each subject
    id as a whole term at position 0. All three fields come from one pass
    over the sentences (a single generator), so the sentence table's plan is
    evaluated once. Grouping is on (lang, field, term, page_id); a page's
    postings are pre-aggregated in the task that produced them.
    """

    def numbered(field: str, values) -> F.Column:
        return F.transform(
            values, lambda w, i: F.struct(F.lit(field).alias("field"), w.alias("term"), i.alias("pos"))
        )

    entries = F.concat(
        numbered("sentence", words("sentence")),
        numbered("lem_sentence", words("lem_sentence")),
        F.transform(
            F.filter(F.coalesce("subject_id", F.array().cast("array<string>")), lambda s: s.isNotNull()),
            lambda s: F.struct(F.lit("subject_id").alias("field"), s.alias("term"), F.lit(0).alias("pos")),
        ),
    )
    rows = sentences.select("lang", "page_id", F.inline(entries))
    grouped = rows.groupBy("lang", "field", "term", "page_id").agg(
        F.sort_array(F.collect_set(F.col("pos").cast("int"))).alias("positions")
    )
    return grouped.select("lang", "field", "term", "page_id", "positions")


def write_search_index(postings: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the postings as parquet partitioned by lang and field.

    Tasks are evened out by lang and field first, so each writes to few of these folders.
    """
    postings.hint("rebalance", "lang", "field").write.mode(mode).partitionBy("lang", "field").parquet(path)


def term_document_frequency(postings: DataFrame) -> DataFrame:
    """Per (lang, field, term): pages holding it (df) and total positions (tf)."""
    return postings.groupBy("lang", "field", "term").agg(
        F.count(F.lit(1)).alias("df"), F.sum(F.size("positions")).cast("long").alias("tf")
    )


def approx_distinct_terms(sentences: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct terms per (lang, field) of the text fields (HyperLogLog++)."""

    def terms(field: str) -> F.Column:
        return F.transform(words(field), lambda w: F.struct(F.lit(field).alias("field"), w.alias("term")))

    return (
        sentences.select("lang", F.inline(F.concat(*map(terms, TEXT_FIELDS))))
        .groupBy("lang", "field")
        .agg(F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms"))
    )


def top_terms(sentences: DataFrame, field: str = "lem_sentence", k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms of ``field`` per language, by occurrences.

    Counts are exact: they are pre-aggregated in each task, so the shuffle
    carries the vocabulary, not the occurrences, and the top-k filter is a
    group limit applied before the per-language shuffle. Ties at the cut are
    broken by term.
    """
    counts = (
        sentences.select("lang", F.explode(words(field)).alias("term"))
        .groupBy("lang", "term")
        .agg(F.count(F.lit(1)).alias("est_count"))
    )
    w = Window.partitionBy("lang").orderBy(F.col("est_count").desc(), F.col("term"))
    return counts.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= k).drop("_rn")


def search_sentences(mentions: DataFrame, sentences: DataFrame) -> DataFrame:
    """(mention_id, page_id) for every sentence containing the mention as a phrase."""
    phrases = distinct_phrases(mentions, "mention")
    docs = materialize(
        sentences.select("lang", F.col("page_id").alias("doc_id"), words("sentence").alias("dwords")).filter(
            F.size("dwords") > 0
        )
    )
    matches = phrase_matches(phrases, docs)
    keyed = (
        mentions.withColumn("_qwords", words("mention"))
        .filter(F.size("_qwords") > 0)
        .select("mention_id", "lang", phrase_key(F.col("_qwords")).alias("phrase"))
    )
    return keyed.join(matches, ["lang", "phrase"]).select(
        "mention_id", F.col("doc_id").alias("page_id")
    )
