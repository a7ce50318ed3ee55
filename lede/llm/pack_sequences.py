"""Packing document pieces into training sequences with little padding."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.llm.bin_completion import complete_bins
from lede.llm.numbering import number_rows
from lede.llm.staging import write_stage
from lede.llm.token_pieces import token_pieces


def plan_places(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the pieces go when they are numbered from the longest to the shortest.

    Returns runs of row numbers: first row, first sequence and offset. Each row
    further into a run takes the next sequence at the same offset.
    """
    next_row, row = {}, 0
    for length in sorted(counts, reverse=True):
        next_row[length] = row
        row += counts[length]
    runs, sequence = [], 0
    for filling, times in complete_bins(counts, capacity):
        offset = 0
        for length in filling:
            runs.append((next_row[length], sequence, offset))
            next_row[length] += times
            offset += length
        sequence += times
    rows, sequences, offsets = np.array(sorted(runs), dtype=np.int64).reshape(-1, 3).T
    return rows, sequences, offsets


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset`` in sequences of at most ``capacity``.

    The driver gets one count for each length (at most ``capacity`` rows) and
    plans fillings with multiplicities. Pieces are numbered by length with one
    distributed sort of narrow rows, and each finds its place from its number.
    ``pieces`` is read several times and should be a stored table.
    """
    counts = Counter({row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()})
    rows, sequences, offsets = plan_places(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(numbers: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(rows, numbers.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[run] + numbers.to_numpy() - rows[run], "offset": offsets[run]})

    numbered = number_rows(pieces.withColumn("_shorter", -F.col("length")), "_shorter", "doc_id", "piece")
    return (
        numbered.withColumn("_place", place("row_number"))
        .withColumn("sequence_id", F.col("_place.sequence_id"))
        .withColumn("offset", F.col("_place.offset"))
        .drop("_place", "_shorter", "row_number")
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Every document in as few training sequences as the packer finds.

    One row for each piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. Only documents over ``capacity`` tokens are cut. Null
    and empty texts are documents of one end token; an empty table gives no rows.
    """
    return pack_pieces(write_stage(token_pieces(docs, vocabulary, capacity, end_id), "pieces"), capacity)
