"""Exact duplicates: one document stays of all that share a text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lede.llm.staging import write_stage

SPACES = r"[\x20\x09-\x0D]+"


def normalized_text(text: Column) -> Column:
    """``text`` with every run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def content_hash(text: Column) -> Column:
    """The 128-bit MD5 digest as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = content_hash) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Documents are grouped by the ``digest`` of their normalized text, and the one
    with the smallest doc_id stays. Rows that repeat a doc_id with the same text
    are copies too: one of them stays. Documents without an id stay only where no
    copy has one. An empty table gives no rows.

    The texts themselves are compared by grouping on digest and text: each task
    first folds its copies into one row, so a text crosses the network once per
    task, however many copies it has. Should a digest turn out to cover several
    texts, its documents are grouped by the texts' SHA-256 as well.
    """
    text = normalized_text(F.col("text"))
    facts = write_stage(
        docs.select("doc_id", text.alias("_text")).select(
            "doc_id",
            F.monotonically_increasing_id().alias("_row"),
            digest(F.col("_text")).alias("_digest"),
            F.sha2("_text", 256).alias("text_sha256"),
        ),
        "digests",
    )
    texts = docs.select(text.alias("_text")).select(digest(F.col("_text")).alias("_digest"), "_text")
    collisions = write_stage(
        texts.groupBy("_digest", "_text").agg(F.count("*").alias("_copies"))
        .groupBy("_digest").agg(F.count("*").alias("_texts")).where("_texts > 1"),
        "collisions",
    )
    keyed = facts.join(collisions, "_digest", "left").withColumn(
        "_variant", F.when(F.col("_texts").isNotNull(), F.col("text_sha256")).otherwise("")
    )
    # Stored before the join, so that adaptive execution can split a text with very many copies.
    groups = write_stage(
        keyed.groupBy("_digest", "_variant").agg(
            F.min("doc_id").alias("keep_id"),
            F.coalesce(F.min_by("_row", "doc_id"), F.min("_row")).alias("_keep_row"),
            F.count("*").alias("group_size"),
        ),
        "groups",
    )
    return keyed.join(groups, ["_digest", "_variant"]).select(
        "doc_id", "keep_id", "group_size", (F.col("_row") == F.col("_keep_row")).alias("kept"), "text_sha256"
    )


def keep_one_copy(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of equal texts, that of the smallest doc_id.

    Where rows repeat their doc_id and text, or copies have no id at all, any one of them stays.
    """
    verdicts = write_stage(exact_duplicates(docs), "verdicts")
    keepers = verdicts.where("kept").select("keep_id", "text_sha256")
    keyed = docs.select(F.struct("*").alias("document"), F.sha2(normalized_text(F.col("text")), 256).alias("text_sha256"))
    same = keyed["text_sha256"] == keepers["text_sha256"]
    kept = keyed.join(keepers, same & F.col("document.doc_id").eqNullSafe(F.col("keep_id")), "left_semi")
    if not verdicts.where("not kept and doc_id <=> keep_id").isEmpty():
        kept = kept.withColumn("doc_id", F.col("document.doc_id")).dropDuplicates(["doc_id", "text_sha256"])
    return kept.select("document.*")
