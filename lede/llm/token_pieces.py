"""Token counts of documents, cut into pieces that fit a training sequence."""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame

# How a byte-level BPE vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}  # not in the rank file
PART_CHARS = 1 << 20  # texts are encoded in parts of about this size
PART_END = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")  # tokens never reach across such a space from the left
# More white space (by Unicode) than the split pattern can match.
SPACE_RUN = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def load_encoding(file_name: str) -> tiktoken.Encoding:
    """The encoding of a .tiktoken rank file that was added to the Spark job."""
    with open(SparkFiles.get(file_name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)


def text_parts(text: str) -> Iterator[str]:
    """``text`` in parts whose tokens, joined, are those of the whole text."""
    start = 0
    while len(text) - start > PART_CHARS:
        end = PART_END.search(text, start + PART_CHARS)
        if end is None:
            break
        yield text[start : end.start()]
        start = end.start()
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text; the name of a special token gives that token.

    The split pattern takes a run of white space whole, but leaves its last
    character to a word that follows. Very long runs are cut out by that rule.
    """
    parts, at = [], 0
    for run in SPACE_RUN.finditer(text) if len(text) > PART_CHARS // 16 else ():
        alone = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
        end = run.end() - (not alone)
        parts += [text[at : run.start()], text[run.start() : end]]
        at = end
    parts.append(text[at:])
    ids = []
    for i, part in enumerate(parts):
        if i % 2:
            ids.append(encoding._encode_single_piece(part))
        else:
            ids += [encoding.encode_to_numpy(piece, allowed_special="all") for piece in text_parts(part)]
    return np.concatenate(ids)


def piece_starts(tokens: int, capacity: int) -> list[int]:
    """Where a document of so many tokens is cut: whole pieces at its end, the rest first."""
    first = tokens % capacity or capacity
    return [0, *range(first, tokens, capacity)]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document: ``doc_id, piece, start, length, ids_crc32``.

    ``vocabulary`` is the path of a .tiktoken rank file. Each text (null: empty)
    is encoded whole, and ``end_id`` closes it. Documents over ``capacity``
    tokens are cut into pieces of that length, the first one taking what is
    left over. ``ids_crc32`` is the checksum of a piece's ids as little-endian
    32-bit numbers. Repeated rows give repeated pieces.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    file_name = vocabulary.rstrip("/").rsplit("/", 1)[-1]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(file_name)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(encoding, text.as_py() or ""), end_id).astype("<u4")
                starts = piece_starts(len(ids), capacity)
                for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)
