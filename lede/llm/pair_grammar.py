"""A grammar that replaces repeated neighbours by one symbol, for many texts at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Grammar:
    """Rules and where they occur.

    Rule ``r`` stands for the words from ``start[r]`` to ``end[r]``, joined from
    two symbols that meet at ``middle[r]``; these are the rule's first place. It
    occurs at every ``place[i]`` with ``rule[i] == r``.
    """

    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray
    rule: np.ndarray
    place: np.ndarray


def scattered(values: np.ndarray) -> np.ndarray:
    """Numbers that look random, equal for equal values."""
    mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(8)).astype(np.int64) & ((1 << 50) - 1)


def chosen_pairs(pairs: np.ndarray, inside: np.ndarray) -> np.ndarray:
    """Places of pairs to replace: the most frequent ones around, none overlapping.

    Frequencies count to within a factor of two, so that in any stretch a fixed
    share of all pairs goes. Of a pair that overlaps itself, as in "a a a", every
    other one goes.
    """
    pairs = np.where(inside, pairs, -1)
    _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    rank = np.where(inside, (np.frexp(counts[which])[1].astype(np.int64) << 50) + scattered(pairs), -1)
    blocks = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
    ranks = np.concatenate([[-1], rank[blocks], [-1]])
    best = (ranks[1:-1] > ranks[:-2]) & (ranks[1:-1] >= ranks[2:])
    sizes = np.diff(blocks, append=len(pairs))
    at = np.arange(len(pairs))
    return np.flatnonzero(np.repeat(best, sizes) & ((at - np.repeat(blocks, sizes)) % 2 == 0) & inside)


def build_grammar(words: np.ndarray, text: np.ndarray) -> Grammar:
    """Replace pairs until each text is one symbol. ``text`` has each word's text number, in order.

    Equal pairs get the same symbol in every text, whenever they are replaced.
    """
    symbols, place, names = words.astype(np.int64), np.arange(len(words)), {}
    rules, occurrences, end = [], [], np.arange(1, len(words) + 1)
    next_symbol = int(words.max(initial=0)) + 1
    while (inside := text[place[1:]] == text[place[:-1]]).any():
        pairs = symbols[:-1] << 32 | symbols[1:]
        first = chosen_pairs(pairs, inside)
        distinct, seen, which = np.unique(pairs[first], return_index=True, return_inverse=True)
        numbers = np.empty(len(distinct), dtype=np.int64)
        for i, pair in enumerate(distinct.tolist()):
            if (number := names.get(pair)) is None:
                names[pair] = number = len(names)
                at = first[seen[i]]
                rules.append((place[at], place[at + 1], end[at + 1]))
            numbers[i] = number
        occurrences.append((numbers[which], place[first]))
        symbols[first] = numbers[which] + next_symbol
        end[first] = end[first + 1]
        stay = np.ones(len(symbols), dtype=bool)
        stay[first + 1] = False
        symbols, place, end = symbols[stay], place[stay], end[stay]
    start, middle, stop = np.array(rules, dtype=np.int64).reshape(-1, 3).T
    rule, at = np.concatenate([np.empty((2, 0), dtype=np.int64), *map(np.array, occurrences)], axis=1)
    return Grammar(start, middle, stop, rule, at)
