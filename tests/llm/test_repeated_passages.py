"""Shared passages against all pairs of texts."""

from itertools import permutations

import numpy as np

from lede.llm.repeated_passages import CHUNK_WORDS, SEQUENCE_WORDS, repeated_passages, text_chunks


def test_chunks_are_whole_and_move_with_the_text():
    words = [f"w{i * i % 7919}" for i in range(2_000)]
    text = " ".join(words)
    word, start, digest = text_chunks(text)
    assert word[-1] == 2_000 and start[-1] == len(text) and np.diff(word).max() <= CHUNK_WORDS and len(set(np.diff(word).tolist())) > 4
    changed = text_chunks("a new beginning \n " + text.replace(words[1_000], "something else", 1))[2]
    assert len(set(digest.tolist()) - set(changed.tolist())) <= 8


def test_every_shared_passage_of_50_words(spark):
    """Made-up texts of random words; some share passages of 50 to 90 words, others of 10."""
    random = np.random.default_rng(4)
    prose = lambda n: random.choice([f"word{i}" for i in range(5_000)], n).tolist()
    long, short = [prose(int(n)) for n in random.integers(50, 90, 12)], [prose(10) for _ in range(12)]
    texts = {}
    for doc_id in range(1, 61):
        parts = [prose(int(random.integers(20, 80))) for _ in range(4)]
        parts[1:1] = [long[doc_id % 12]] if doc_id % 5 < 3 else []
        parts[3:3] = [short[doc_id % 7]]
        texts[doc_id] = sum(parts, [])
    grams = {doc_id: {tuple(words[i : i + 50]) for i in range(len(words) - 49)} for doc_id, words in texts.items()}
    sharing = {a for a, b in permutations(texts, 2) if grams[a] & grams[b]}
    docs = spark.createDataFrame([(doc_id, " ".join(words)) for doc_id, words in texts.items()], "doc_id long, text string")
    found = repeated_passages(docs).collect()
    assert {row.doc_id for row in found} == sharing and 20 < len(sharing) < 50
    for row in found:
        passage = " ".join(texts[row.doc_id]).encode()[row.start : row.end].decode().strip()
        assert passage in " ".join(texts[row.first_doc_id]) and len(passage.split()) == row.words >= SEQUENCE_WORDS
