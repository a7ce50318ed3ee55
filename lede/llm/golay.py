"""Fuzzy keys from the binary Golay code.

The perfect (23, 12) code has one codeword within 3 bits of every 23-bit word.
A word's keys are the indices of all codewords within 4 bits of it: one key if
the nearest codeword is at most 2 bits away, six keys otherwise. Two words that
differ in at most 2 bits have a word between them that is at most 1 bit from
each, so its nearest codeword is within 4 bits of both, and they share a key.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

GENERATOR = 0xAE3  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
LENGTH, CHECK_BITS = 23, 11
KEYS = 6


def remainder(word: int) -> int:
    """The syndrome of a word: its remainder modulo the generator polynomial."""
    for bit in range(LENGTH - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


def build_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Syndromes of single bits; per syndrome, the error pattern and the changes
    from the nearest codeword's index to the indices of all codewords in reach."""
    bits = np.array([remainder(1 << bit) for bit in range(LENGTH)], dtype=np.int64)
    messages = np.arange(1 << (LENGTH - CHECK_BITS), dtype=np.int64)
    words = messages << CHECK_BITS
    words |= np.array([remainder(int(word)) for word in words])
    light = words[np.array([int(word).bit_count() == 7 for word in words])]
    errors = np.zeros(1 << CHECK_BITS, dtype=np.int64)
    changes = np.zeros((1 << CHECK_BITS, KEYS), dtype=np.int64)
    for weight in range(1, 4):
        for places in combinations(range(LENGTH), weight):
            pattern = sum(1 << place for place in places)
            syndrome = int(np.bitwise_xor.reduce(bits[list(places)]))
            errors[syndrome] = pattern
            if weight == 3:
                changes[syndrome, 1:] = light[light & pattern == pattern] >> CHECK_BITS
    return bits, errors, changes


BIT_SYNDROMES, ERRORS, CHANGES = build_tables()


def codeword_keys(words: np.ndarray) -> np.ndarray:
    """Six key columns for each word of at most 23 bits; words with one key repeat it."""
    syndromes = np.zeros(len(words), dtype=np.int64)
    for bit, syndrome in enumerate(BIT_SYNDROMES):
        syndromes ^= (words >> bit & 1) * syndrome
    nearest = (words ^ ERRORS[syndromes]) >> CHECK_BITS
    return nearest[:, None] ^ CHANGES[syndromes]
