"""A reproducible shuffle of all rows into equal shards.

Row numbers pass through a Feistel permutation, so a row's shard and slot are
computed from its number alone, and the row at any shard and slot from the
inverse. No random state, sort by random keys or second shuffle is needed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.llm.numbering import number_rows
from lede.llm.staging import write_stage


def mix(values: np.ndarray) -> np.ndarray:
    """The 64-bit finalizer of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class FeistelPermutation:
    """A permutation of 0 .. size - 1 chosen by ``seed``.

    A balanced Feistel network permutes the next even power of two. Numbers
    that land outside the range are permuted again until they are inside
    (cycle walking), which keeps the map one to one.
    """

    ROUNDS = 6

    def __init__(self, size: int, seed: int = 0):
        self.size = size
        self.half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
        self.mask = np.uint64((1 << int(self.half)) - 1)
        keys = np.arange(1, self.ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % 2**32) * np.uint64(self.ROUNDS)
        self.keys = mix(keys * np.uint64(0x9E3779B97F4A7C15))

    def _forward(self, values: np.ndarray) -> np.ndarray:
        left, right = values >> self.half, values & self.mask
        for key in self.keys:
            left, right = right, left ^ (mix(right ^ key) & self.mask)
        return (left << self.half) | right

    def _backward(self, values: np.ndarray) -> np.ndarray:
        left, right = values >> self.half, values & self.mask
        for key in self.keys[::-1]:
            left, right = right ^ (mix(left ^ key) & self.mask), left
        return (left << self.half) | right

    def _walk(self, step, numbers: np.ndarray) -> np.ndarray:
        values = step(np.asarray(numbers).astype(np.uint64))
        while (outside := values >= self.size).any():
            values[outside] = step(values[outside])
        return values.astype(np.int64)

    def permute(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(self._forward, numbers)

    def invert(self, numbers: np.ndarray) -> np.ndarray:
        return self._walk(self._backward, numbers)


def row_at(shard: int, slot: int, rows: int, shards: int, seed: int = 0) -> int:
    """The number of the row that ``shard_rows`` puts at a slot of a shard."""
    return int(FeistelPermutation(rows, seed).invert(np.array([slot * shards + shard]))[0])


def shard_rows(df: DataFrame, keys: list[str], shards: int, seed: int = 0) -> DataFrame:
    """``df`` with ``row_number``, ``shard`` (0 .. shards - 1) and ``slot``.

    Rows are numbered in the order of ``keys``, then permuted. Shards differ by
    one row at most, and slots count from 0 without gaps. The same rows, keys
    and seed give the same shuffle; rows that tie in all keys are
    interchangeable. An empty table gives an empty result.
    """
    numbered = number_rows(df, *keys)
    permutation = FeistelPermutation(max(df.count(), 1), seed)

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        return pd.Series(permutation.permute(numbers.to_numpy()))

    return (
        numbered.withColumn("_permuted", permuted("row_number"))
        .withColumn("shard", (F.col("_permuted") % shards).cast("int"))
        .withColumn("slot", F.expr(f"_permuted div {shards}"))
        .drop("_permuted")
    )


def shard_documents(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Per document: ``doc_id``, ``size``, ``text_crc32``, ``row_number``, ``shard``, ``slot``.

    The size is the text's UTF-8 length plus 1; a null text counts as empty.
    Only these narrow rows are sorted and numbered, never the texts. Documents
    without an id come first, repeated rows each get a slot of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    facts = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shard_rows(write_stage(facts, "sizes"), ["doc_id", "text_crc32", "size"], shards, seed)
