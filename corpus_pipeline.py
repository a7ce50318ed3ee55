"""From raw documents to packed training sequences, in five stages.

Each stage reads all that the one before it kept, from Parquet, and all but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lede.llm.exact_copies import keep_one_copy
from lede.llm.jobs import read_table, tokenizer_file
from lede.llm.pack_sequences import pack_documents
from lede.llm.quality_rules import clean_documents
from lede.llm.secret_scan import redact_secrets
from lede.llm.simhash import keep_one_variant
from lede.llm.staging import write_stage


def recount(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` of the texts as they are now."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def clean_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop failing lines, and documents of too little or too repetitive text."""
    return recount(clean_documents(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return keep_one_copy(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_variant(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put a mark in place of every secret; no document goes."""
    return recount(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", clean_lines),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = write_stage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
