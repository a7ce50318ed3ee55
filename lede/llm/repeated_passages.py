"""Passages that repeat across documents, by content-defined chunking.

A gear hash rolls over each text, and a chunk begins at the word with the lowest
hash around, so chunks vary in length. Text inserted before a passage moves its
chunks but does not change them. Every chunk has a digest, and consecutive chunks
that are long enough together are looked up by the digest of their digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lede.llm.staging import write_stage

WINDOW_BITS = 16  # bytes that the gear hash remembers
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
GEAR = np.frombuffer(b"".join(xxhash.xxh32_digest(bytes([byte])) for byte in range(256)), dtype=">u4").astype(np.uint32)
CHUNK_WORDS = 8  # a chunk begins in every eight words in a row
# Chunks are looked up together from this length on. In a passage of 50 words, the hash
# forgets within 4 words what stands before, and the chunks are the same from the next
# beginning on, at most 7 words further, until one of the last 8 words.
SEQUENCE_WORDS = 24
# Narrow rows: the bytes of a sequence's start and end share a number, as do its first word and its length.
LENGTH_BITS = 8
SEQUENCES = "doc_id long, digest long, span long, place long"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the sum of the last 16 bytes' gear values, each shifted left by its age."""
    sums, span = GEAR[data], 1
    while span < WINDOW_BITS:
        older = np.zeros_like(sums)
        older[span:] = sums[:-span] << np.uint32(span)
        sums, span = sums + older, span * 2
    return sums & np.uint32((1 << WINDOW_BITS) - 1)


def text_chunks(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word, start, digest`` of all chunks: numbers of words and UTF-8 bytes before, and a digest of the whole chunk.

    One more word and start stand for the text's end. White space at a chunk's end
    doesn't count, and words before the first beginning belong to no chunk.
    """
    raw = text.encode()
    data = np.frombuffer(raw, dtype=np.uint8)
    space = SPACE[data]
    words = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])) if raw else np.array([], dtype=np.int64)
    if not len(words):
        return words, words, np.array([], dtype=np.uint64)
    before = gear_hash(data)[words - 1]  # the hash ends at the space before the word
    lowest = sliding_window_view(before, min(CHUNK_WORDS, len(words))).argmin(1)
    begins = np.unique(lowest + np.arange(len(lowest)))
    starts = np.append(words[begins], len(raw))
    digest, bounds = xxhash.xxh3_64_intdigest, starts.tolist()
    digests = [digest(raw[start:end].rstrip()) for start, end in zip(bounds, bounds[1:])]
    return np.append(begins, len(words)), starts, np.array(digests, dtype=np.uint64)


def text_sequences(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``digest, span, place`` of the shortest sequence of SEQUENCE_WORDS or more from each chunk on."""
    word, start, digests = text_chunks(text)
    end = np.searchsorted(word, word[:-1] + SEQUENCE_WORDS) if len(word) else word
    end = end[end < len(word)]
    first, packed = np.arange(len(end)), digests.tobytes()
    digest = xxhash.xxh3_64_intdigest
    found = [digest(packed[8 * i : 8 * j]) for i, j in enumerate(end.tolist())]
    place = word[first] << LENGTH_BITS | (word[end] - word[first])
    return np.array(found, dtype=np.uint64).view(np.int64), start[first] << 32 | start[end], place


def document_sequences(docs: DataFrame) -> DataFrame:
    """The chunk sequences of every whole text."""
    names = ["doc_id", "digest", "span", "place"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                digests, spans, places = text_sequences(text.as_py() or "")
                parts.append((np.full(len(digests), doc_id), digests, spans, places))
            columns = [np.concatenate(column) for column in zip(*parts, strict=True)] or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column).cast(pa.int64()) for column in columns], names=names)

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(cut, SEQUENCES)


def repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Passages of about 50 words or more that another document has too.

    One row for each passage of each document that has it: ``doc_id``, ``start``
    and ``end`` (UTF-8 bytes, end exclusive), ``words`` and ``first_doc_id``, the
    smallest id of a document that has every chunk sequence of the passage. The
    passage stays in that document and can go from the others (see
    ``remove_passages``). One other document has all of a row's sequences: the first
    one or, for the first one's own rows, the last. Where that document changes
    within a copied text, rows overlap.

    Spans begin and end with chunks, so some words at a passage's ends lie outside,
    and what is left of shorter passages is dropped if it is under ``min_words``. All
    shared passages of 55 words are found, and all but about one in a thousand of
    50 words; of shorter ones, some are. (Very short words at a passage's
    beginning count less, as the hash remembers bytes.) Repeats within one document
    don't count, nor do rows that repeat a doc_id; documents without an id, null
    and empty texts have no passages.
    """
    sequences = write_stage(document_sequences(docs), "sequences")
    # Common sequences are counted in the tasks before they are shuffled, and stored
    # before the join, so that adaptive execution can split one that very many documents have.
    shared = write_stage(
        sequences.groupBy("digest")
        .agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("_last"))
        .where("first_doc_id < _last"),
        "shared",
    )
    other = F.when(F.col("first_doc_id") < F.col("doc_id"), F.col("first_doc_id")).otherwise(F.col("_last"))
    word = F.shiftright("place", LENGTH_BITS)
    last_word = word + F.col("place").bitwiseAND((1 << LENGTH_BITS) - 1)
    found = sequences.join(shared, "digest").select("doc_id", other.alias("other"), "place", "span")
    in_text = Window.partitionBy("doc_id", "other").orderBy("place")
    # Sequences of neighbouring chunks overlap in most of their words.
    apart = word - F.lag(word).over(in_text) > CHUNK_WORDS
    runs = found.withColumn("_apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("run", F.sum("_apart").over(in_text))
    return (
        runs.groupBy("doc_id", "other", "run")
        .agg(
            F.min(F.shiftright("span", 32)).alias("start"),
            F.max(F.col("span").bitwiseAND((1 << 32) - 1)).alias("end"),
            (F.max(last_word) - F.min(word)).alias("words"),
        )
        .where(F.col("words") >= min_words)
        .select("doc_id", "start", "end", "words", F.least("doc_id", "other").alias("first_doc_id"))
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document keeps.

    All rows and columns stay; null and empty texts are left as they are. Rows that
    repeat a doc_id are cut at the same places and must have the same text.
    """
    spans = (
        passages.where("first_doc_id < doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_spans"))
    )

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def left(text: str, gone) -> str:
            raw, parts, at = text.encode(), [], 0
            for span in gone:
                parts.append(raw[at : span["start"]])
                at = max(at, span["end"])
            return b"".join([*parts, raw[at:]]).decode()

        return pd.Series([text if gone is None or text is None else left(text, gone) for text, gone in zip(texts, spans, strict=True)])

    return docs.join(spans, "doc_id", "left").withColumn("text", cut("text", "_spans")).select(*docs.columns)
