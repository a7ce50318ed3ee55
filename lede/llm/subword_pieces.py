"""Unigram encoding of texts into vocabulary pieces, and decoding.

A text becomes the sequence of pieces with the greatest sum of log scores. White
space is marked inside the pieces, and characters that no piece has become bytes,
so that decoding gives the text back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lede.llm.double_array import DoubleArrayTrie

SPACE = "▁"  # stands for a space
MARKED_WORD = re.compile(f"{SPACE}+[^{SPACE}]*")
WORD_END = b"\xff"  # a byte that no UTF-8 text has
UNKNOWN_PENALTY = 10.0
SCORE_STEP = 2**-10  # scores are whole multiples, so that their sums are exact and ties are real
WORD_BATCH = 1 << 14  # words encoded at a time
TEXTS = 256  # texts encoded before their pieces are passed on
TEXT_BATCH = 1 << 20  # characters split into words at a time
KNOWN_WORDS = 1 << 18  # words remembered within a task; more are simply encoded again


def split_words(text: str) -> list[str]:
    """The text's words, each with the marks of the spaces before it; one is put before the first."""
    if not text:
        return []
    if text[0] != " " and "  " not in text:
        return (SPACE + text.replace(" ", " " + SPACE)).split(" ")
    return MARKED_WORD.findall(SPACE + text.replace(" ", SPACE))


@dataclass
class Pieces:
    """A vocabulary: the text of every piece, log scores, and the ids of the 256 bytes."""

    texts: list[str]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie  # the pieces that stand for text


def load_pieces(path: str) -> Pieces:
    """Read a SentencePiece model file that has byte pieces.

    Scores of BPE models are negated merge ranks. By Zipf's law a piece's
    frequency falls with its rank, so its log score is the log of 1 / rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    texts = [model.id_to_piece(i) for i in ids]
    scores = np.array([model.get_score(i) for i in ids])
    if scores.min() < -1000:
        scores = -np.log1p(-np.minimum(scores, 0))
    scores = np.round(scores / SCORE_STEP) * SCORE_STEP
    byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    if any(SPACE in texts[i].lstrip(SPACE) for i in plain):
        raise ValueError("pieces must not reach across words")
    return Pieces(texts, scores, byte_ids, DoubleArrayTrie({texts[i].encode(): i for i in plain}))


class Encoder:
    """Finds the best pieces of many words at once.

    No piece has a space mark after another character, so words can be encoded by
    themselves, and each distinct word once.
    """

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.scores = pieces.scores
        self.unknown = pieces.scores.min() - UNKNOWN_PENALTY
        self.known: dict[str, bytes] = {}

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The piece ids of each word as 32-bit numbers, by the Viterbi algorithm over all words' bytes together.

        Words are laid end to end, and positions at the same distance from their
        word's start are solved together. Of equal paths the one with the longer last piece wins.
        """
        data = np.frombuffer(b"".join([word.encode() + WORD_END for word in words]), dtype=np.uint8)
        stops = np.flatnonzero(data == WORD_END[0]).astype(np.int32)
        begins = np.append(0, stops[:-1] + 1).astype(np.int32)
        sizes = stops - begins
        steps = [(length, starts, ids, self.scores[ids]) for length, starts, ids in self.pieces.trie.matches(data)]
        # Every character can also stand alone, as bytes.
        lead = np.flatnonzero((data & 0xC0) != 0x80).astype(np.int32)
        widths = np.diff(np.append(lead, len(data))) * (data[lead] != WORD_END[0])
        for n in range(1, 5):
            alone = lead[widths == n]
            steps.append((n, alone, np.full(len(alone), -1, np.int32), np.full(len(alone), self.unknown)))
        steps.sort(key=lambda step: -step[0])
        starts, ids, scores = (np.concatenate([step[i] for step in steps]) for i in (1, 2, 3))
        lengths = np.repeat(np.array([step[0] for step in steps], np.int32), [len(step[1]) for step in steps])
        # By where steps end within their word; those that end together stay ordered from the longest.
        place = np.arange(len(data), dtype=np.int32) - np.repeat(begins, sizes + 1)
        ends = place[starts + lengths]
        if sizes.max(initial=0) < 1 << 16:
            ends = ends.astype(np.uint16)
        order = np.argsort(ends, kind="stable")
        ends, starts, ids, scores, lengths = ends[order], starts[order], ids[order], scores[order], lengths[order]
        targets = starts + lengths
        best, chosen = np.full(len(data), -np.inf), np.zeros(len(data), dtype=np.int64)
        best[begins] = 0
        # Steps of one end, length and sort lead to different places, so they are taken together.
        bounds = np.flatnonzero((ends[1:] != ends[:-1]) | (lengths[1:] != lengths[:-1]) | ((ids[1:] < 0) != (ids[:-1] < 0))) + 1
        for start, end in zip([0, *bounds.tolist()], [*bounds.tolist(), len(ends)], strict=True):
            into, total = targets[start:end], best[starts[start:end]] + scores[start:end]
            better = np.flatnonzero(total > best[into])
            best[into[better]] = total[better]
            chosen[into[better]] = start + better
        # Walk all paths back together, and write each piece at the byte where it starts.
        written = np.full(len(data), -1, dtype=np.int32)
        at, begin = stops, begins
        while (inside := at > begin).any():
            at, begin = at[inside], begin[inside]
            step = chosen[at]
            at = starts[step]
            written[at] = ids[step]
            for n in range(4):
                byte = at[(ids[step] < 0) & (n < lengths[step])] + n
                written[byte] = self.pieces.byte_ids[data[byte]]
        found = written >= 0
        cuts = np.append(0, np.cumsum(found)[stops]) * written.itemsize
        path = written[found].tobytes()
        return [path[start:end] for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of whole texts; a space is put before the first word."""
        found, start, chars = [], 0, 0
        for end, text in enumerate(texts, 1):
            chars += len(text)
            if chars >= TEXT_BATCH or end == len(texts):
                found += self._encode_some(texts[start:end])
                start, chars = end, 0
        return found

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        split = [split_words(text) for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list({word for words in split for word in words if word not in self.known})
        for start in range(0, len(new), WORD_BATCH):
            batch = new[start : start + WORD_BATCH]
            self.known.update(zip(batch, self.encode_words(batch), strict=True))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), dtype=np.int32) for words in split]


def piece_bytes(pieces: Pieces) -> list[bytes]:
    """What each piece adds to a decoded text."""
    table = [text.replace(SPACE, " ").encode() for text in pieces.texts]
    for byte, piece in enumerate(pieces.byte_ids):
        table[piece] = bytes([byte])
    return table


def decode_ids(ids: list[int], table: list[bytes]) -> str:
    """The text of piece ids without the space before its first word. Bytes that are
    no valid UTF-8 become replacement characters."""
    return b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")[1:]


def encode_texts(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """``docs`` with ``ids``, the pieces of every whole text, and ``round_trip``,
    whether they decode to it. Null and empty texts have no pieces. Columns of
    these two names are replaced."""
    rows = docs.drop("ids", "round_trip")
    names = [*rows.columns, "ids", "round_trip"]
    schema = T.StructType(rows.schema.fields + [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("round_trip", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, table = Encoder(pieces), piece_bytes(pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                part = batch.slice(start, TEXTS)
                texts = [text or "" for text in part.column("text").to_pylist()]
                ids = encoder.encode(texts)
                same = [decode_ids(found.tolist(), table) == text for found, text in zip(ids, texts, strict=True)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, lists, pa.array(same)], names=names)

    return rows.mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` with ``decoded``, the text that ``ids`` stand for; null ids give an empty text."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = piece_bytes(pieces)
        for batch in batches:
            yield pd.Series([decode_ids([] if ids is None else ids.tolist(), table) for ids in batch], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))
