"""Word vectors by random indexing, and document vectors pooled from them."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"\w+|[^\w\s]+")
BUCKETS = 1 << 14  # words are hashed into so many vectors, which bounds the model for any vocabulary
DIMENSIONS = 48
ACTIVE = 4  # entries of +1 or -1 in a word's index vector
REACH = 2  # words to either side that count as context; a word is part of its own
REPEAT = "\0again"  # stands before a word that repeats the one before it
BATCH_TOKENS = 1 << 18


class Buckets(dict):
    """The bucket of every token seen so far; only as many as a batch of texts has."""

    def __missing__(self, token: str) -> int:
        self[token] = bucket = zlib.crc32(token.encode()) % BUCKETS
        return bucket


def token_buckets(text: str, buckets: Buckets) -> np.ndarray:
    """The text's words and marks as bucket numbers, case kept."""
    ids = np.array([buckets[token] for token in TOKEN.findall(text)], dtype=np.int64)
    again = np.flatnonzero(ids[1:] == ids[:-1]) + 1
    return np.insert(ids, again, buckets[REPEAT]) if len(again) else ids


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Per bucket, the places and signs of its index vector's entries."""
    random = np.random.default_rng(0)
    return random.integers(0, DIMENSIONS, (BUCKETS, ACTIVE)), random.choice([-1.0, 1.0], (BUCKETS, ACTIVE))


def add_contexts(vectors: np.ndarray, ids: np.ndarray, places: np.ndarray, signs: np.ndarray) -> None:
    """Add to each word's vector its own index vector and those of the words around it, for one text.

    Texts repeat their word pairs, so pairs are counted first and each is added once, times its count.
    """
    ids = ids.astype(np.int32)  # wide enough for the number of a pair, too
    for distance in range(REACH + 1):
        pairs, counts = np.unique(ids[: len(ids) - distance] * BUCKETS + ids[distance:], return_counts=True)
        left, right = np.divmod(pairs, BUCKETS)
        for words, around in ((left, right), (right, left)) if distance else ((left, right),):
            for active in range(ACTIVE):
                flat, weights = words * DIMENSIONS + places[around, active], signs[around, active] * counts
                vectors += np.bincount(flat, weights=weights, minlength=vectors.size).reshape(vectors.shape)


def batch_ids(texts: pd.Series) -> Iterator[np.ndarray]:
    """The texts' bucket numbers in long runs, texts kept apart by a gap word."""
    buckets, gap = Buckets(), np.full(REACH, zlib.crc32(b"\0gap") % BUCKETS)
    waiting, tokens = [], 0
    for text in texts:
        waiting += [token_buckets(text or "", buckets), gap]
        tokens += len(waiting[-2])
        if tokens >= BATCH_TOKENS:
            yield np.concatenate(waiting)
            waiting, tokens = [], 0
    if waiting:
        yield np.concatenate(waiting)


def train_vectors(docs: DataFrame) -> np.ndarray:
    """A unit vector for every bucket from the contexts of all documents.

    Each task adds up its texts' contexts and passes on one row for each bucket it
    has seen; Spark sums those. The driver gets BUCKETS short rows at most.
    """
    names = [f"v{i}" for i in range(DIMENSIONS)]

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places, signs = index_vectors()
        vectors = np.zeros((BUCKETS, DIMENSIONS))
        for batch in batches:
            for ids in batch_ids(batch["text"]):
                add_contexts(vectors, ids, places, signs)
        seen = np.flatnonzero(np.abs(vectors).sum(1))
        yield pd.DataFrame(vectors[seen].astype(np.float32), columns=names).assign(bucket=seen)

    schema = ", ".join([*(f"{name} float" for name in names), "bucket int"])
    sums = docs.select("text").mapInPandas(contexts, schema).groupBy("bucket").agg(*(F.sum(name).alias(name) for name in names))
    rows = sums.toPandas()
    vectors = np.zeros((BUCKETS, DIMENSIONS), dtype=np.float32)
    vectors[rows["bucket"].to_numpy(dtype=np.int64)] = rows[names].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled_vectors(texts: pd.Series, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; zeros for texts without words."""
    buckets, pooled = Buckets(), np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    for row, text in zip(pooled, texts, strict=True):
        ids = token_buckets(text or "", buckets)
        for start in range(0, len(ids), BATCH_TOKENS):
            row += vectors[ids[start : start + BATCH_TOKENS]].sum(0)
        row /= max(len(ids), 1)
    return pooled
