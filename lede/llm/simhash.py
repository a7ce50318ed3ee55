"""Near-duplicate documents by SimHash fingerprints.

Fingerprints of a few differing bits are found without comparing all pairs:
Golay codewords near parts of a fingerprint serve as join keys.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lede.llm.components import connected_components
from lede.llm.golay import codeword_keys
from lede.llm.staging import write_stage

HASH_SEED = 42
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BLOCK = 1 << 16  # shingles counted at a time, which bounds memory for long texts
MAX_DISTANCE = 2  # differing bits that the keys are sure to find
PARTS, PART_BITS = 4, 16
CROWD = 32  # fingerprints under one key up to which pairs are compared


def text_fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 without words.

    A bit is set if it is set in over half of the shingles' hashes. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined, ends, end = b" ".join(words), [], -1
    for word in words:
        end += len(word) + 1
        ends.append(end)
    last = ends[min(shingle, len(ends)) - 1 :]
    first = [0, *(end + 1 for end in ends[: len(last) - 1])]
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, dtype=np.int64)
    for block in range(0, len(last), BLOCK):
        spans = zip(first[block : block + BLOCK], last[block : block + BLOCK], strict=True)
        hashes = np.array([digest(joined[start:end], HASH_SEED) for start, end in spans], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(last), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id, fingerprint`` (a signed 64-bit number) of every document's whole text."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(text, shingle) for text in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def fuzzy_keys(values: np.ndarray) -> np.ndarray:
    """The join keys of fingerprints: 36 columns, in which some keys repeat.

    A fingerprint has four parts. Two differing bits leave at least two parts
    equal, and the Golay keys of a third part tolerate both bits. So for each
    pair of parts there are up to six keys: the pair's 32 bits with one codeword
    index of another part.
    """
    parts = [values >> (PART_BITS * i) & ((1 << PART_BITS) - 1) for i in range(PARTS)]
    near = [codeword_keys(part) for part in parts]
    keys = []
    for pair, (i, j) in enumerate(combinations(range(PARTS), 2)):
        other = next(k for k in range(PARTS) if k not in (i, j))
        exact = (pair << 2 * PART_BITS) | (parts[i] << PART_BITS) | parts[j]
        keys.append((exact[:, None] << 12) | near[other])
    return np.concatenate(keys, axis=1)


def fingerprint_links(distinct: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within MAX_DISTANCE bits of each other.

    Under each key, up to ``crowd`` fingerprints are compared in pairs. More than
    that under one key are many variants of one text; instead of their pairs,
    each lists the words one bit away from it, and those that share such a word
    (exactly those within 2 bits of each other) are linked to the smallest of
    them. Both ways are exact, and the work per fingerprint has a fixed bound.
    """

    @F.pandas_udf("array<long>")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series([np.unique(keys) for keys in fuzzy_keys(values.to_numpy())])

    # Spark takes exploded rows for as small as the table they come from and would
    # broadcast them all. Once they are stored, their size is known.
    keyed = write_stage(distinct.select("fingerprint", F.explode(keys_of("fingerprint")).alias("key")), "keys")
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    candidates = write_stage(keyed.join(shared, "key"), "candidates")
    # The two joins below grow with the documents, and no key in them has many rows: they are merged, never broadcast.
    few = candidates.where(F.col("members") <= crowd).hint("merge")
    near = (
        few.select("key", F.col("fingerprint").alias("a"))
        .join(few.select("key", F.col("fingerprint").alias("b")), "key")
        .where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_DISTANCE))
        .select("a", "b")
    )
    bits = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    many = candidates.where(F.col("members") > crowd).select("fingerprint").distinct()
    around = many.select("fingerprint", F.explode(bits).alias("bit")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("bit")).alias("between")
    )
    least = around.groupBy("between").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    crowded = around.hint("merge").join(least, "between").select(F.col("fingerprint").alias("a"), "b").where("a != b")
    return near.unionByName(crowded).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Documents whose fingerprints differ in at most 2 bits are linked;
    ``component_id`` is the smallest doc_id that links lead to, the
    document's own included. Null and empty texts have fingerprint 0, which links
    like any other. Repeated rows are copies of one document. Documents without
    an id take part; a component of such documents alone has no id.

    Copies share a fingerprint, so links are sought among distinct fingerprints
    only, and components never expand into pairs of documents.
    """
    marked = write_stage(fingerprints(docs, shingle), "fingerprints")
    distinct = write_stage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    components = connected_components(fingerprint_links(distinct))
    rooted = distinct.join(components, distinct["fingerprint"] == components["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_variant(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that of the smallest doc_id.

    Documents without an id stay, as no group can name them. Rows of different
    texts that share an id stay together if one of them does.
    """
    groups = near_duplicates(docs, shingle)
    dropped = groups.groupBy("doc_id").agg(F.min(F.col("doc_id") != F.col("component_id")).alias("all_go")).where("all_go")
    return docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
