"""The operators applied to the ``documents`` table of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lede.llm.exact_copies import exact_duplicates
from lede.llm.labelled import held_out
from lede.llm.pack_sequences import pack_documents
from lede.llm.quality_classifier import quality_scores
from lede.llm.quality_rules import judge_documents
from lede.llm.repeated_passages import repeated_passages
from lede.llm.secret_scan import FORMAT, PATTERNS, find_secrets
from lede.llm.shuffle_shards import shard_documents
from lede.llm.simhash import near_duplicates
from lede.llm.source_mix import mix_sources
from lede.llm.subword_pieces import encode_texts, load_pieces
from lede.llm.toxicity import toxicity_scores
from lede.llm.whitening import grid_vector, is_finite, whiten_vectors

SHARDS = 8


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return judge_documents(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "rules.*"
    ).drop("clean_text")


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a reproducible shuffle over equal shards."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "row_number",
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity score of every document; 0.7 or more counts as toxic."""
    scored = toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return with_prediction(scored, 0.7)


def with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with earlier or later ones."""
    return repeated_passages(read_table(spark, tables_dir, "documents"))


def quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; 0.5 or more counts as good."""
    scored = quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return with_prediction(scored, 0.5)


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found = find_secrets(read_table(spark, tables_dir, "documents")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda span: span["kind"] != FORMAT)
    kinds = F.transform("secrets", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Unigram pieces of every document, and whether they decode to its text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, load_pieces(tokenizer_file("piece_bpe_32k.model")))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "round_trip")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the first principal components of all distinct vectors, one row for each component."""
    embedding = F.col("embedding")
    vectors = read_table(spark, tables_dir, "embeddings").where(is_finite(embedding))
    found = whiten_vectors(vectors.select("vec_id", grid_vector(embedding).alias("vector")))
    return found.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "on")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "on.whitened", "on.explained", "identity_error"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at weights of 3, 1 and 2 in turn."""
    docs = read_table(spark, tables_dir, "documents")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = docs.select("source").distinct().select("source", F.get(F.array(F.lit(2), F.lit(3), F.lit(1)), place % 3).alias("weight"))
    return mix_sources(docs, weights, share=1.5, most_repeats=2)
