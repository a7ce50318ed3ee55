"""Declared schemas of the input tables and of the sentence table."""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_REVISIONS = T.StructType(
    [
        T.StructField("rev_id", T.LongType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("ns", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("rev_ts", T.TimestampNTZType()),
        T.StructField("dump_ts", T.TimestampNTZType()),
        T.StructField("contributor_id", T.LongType()),
        T.StructField("contributor", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("minor", T.BooleanType()),
        T.StructField("text", T.StringType()),
    ]
)

DUMP_XML = T.StructType(
    [
        T.StructField("chunk_id", T.LongType()),
        T.StructField("dump_file", T.StringType()),
        T.StructField("xml", T.StringType()),
    ]
)

KB_ENTITIES = T.StructType(
    [
        T.StructField("entity_id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("labels", T.MapType(T.StringType(), T.StringType())),
        T.StructField("sitelinks", T.MapType(T.StringType(), T.StringType())),
        T.StructField("modified", T.TimestampNTZType()),
    ]
)

MENTIONS = T.StructType(
    [
        T.StructField("mention_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("mention", T.StringType()),
        T.StructField("page_id", T.LongType()),
    ]
)

PRIOR_SENTENCES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("rev_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("subject_id", T.ArrayType(T.StringType())),
        T.StructField("sentence", T.StringType()),
        T.StructField("lem_sentence", T.StringType()),
        T.StructField("indexed_ts", T.TimestampNTZType()),
    ]
)

LEMMA_LEXICON = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("form", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]
)

TAG_LEXICON = T.StructType(
    [
        T.StructField("form", T.StringType()),
        T.StructField("prev_form", T.StringType()),
        T.StructField("tag", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

WEB_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

# The stored sentence record: one row per emitted (lang, page_id).
SENTENCE_TABLE = T.StructType(
    [
        T.StructField("lang", T.StringType()),
        T.StructField("page_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("subject_id", T.ArrayType(T.StringType())),
        T.StructField("sentence", T.StringType()),
        T.StructField("lem_sentence", T.StringType()),
    ]
)

# The sentence table with run bookkeeping, as appends and merges store it.
STORED_SENTENCES = PRIOR_SENTENCES

TABLES: dict[str, T.StructType] = {
    "page_revisions": PAGE_REVISIONS,
    "dump_xml": DUMP_XML,
    "kb_entities": KB_ENTITIES,
    "mentions": MENTIONS,
    "prior_sentences": PRIOR_SENTENCES,
    "lemma_lexicon": LEMMA_LEXICON,
    "tag_lexicon": TAG_LEXICON,
    "documents": DOCUMENTS,
    "pages": WEB_PAGES,
}
