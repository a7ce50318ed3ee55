"""Stretches of text that repeat themselves: the same words over and over.

A run is a stretch of words with a smallest period q (words q apart are equal),
of at least MIN_PERIODS periods and MIN_WORDS words, that no neighbouring word
extends. Runs are found in a grammar of the texts: a run lies across the middle
of the smallest symbol that covers it, so each symbol is searched once, and what
it holds there is carried to every place where the symbol occurs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lede.llm.pair_grammar import Grammar, build_grammar

MIN_PERIODS = 4
MIN_WORDS = 6
BATCH_WORDS = 1 << 19
BATCH_PERIODS = 1 << 22
PRIMES = (2_147_483_629, 2_147_483_587)
RUNS = "runs array<struct<start: long, length: long, period: long>>"


class Fingerprints:
    """Quick comparison of any two stretches of ``words``; different ones are very rarely taken for equal."""

    def __init__(self, words: np.ndarray, seed: int):
        random = np.random.default_rng(seed)
        self.powers, self.sums = [], []
        for prime in PRIMES:
            base, powers = int(random.integers(1 << 20, prime)), np.ones(1, dtype=np.int64)
            while len(powers) <= len(words):
                powers = np.concatenate([powers, powers * pow(base, len(powers), prime) % prime])
            self.powers.append(powers)
            values = random.integers(1, prime, int(words.max(initial=0)) + 1)[words]
            self.sums.append(np.concatenate([[0], np.cumsum(values * powers[: len(words)] % prime) % prime]))

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether ``length`` words from ``left`` equal those from ``right``, which is later."""
        same = np.ones(len(left), dtype=bool)
        for prime, powers, sums in zip(PRIMES, self.powers, self.sums, strict=True):
            moved = (sums[left + length] - sums[left]) % prime * powers[right - left] % prime
            same &= moved == (sums[right + length] - sums[right]) % prime
        return same

    def common(self, left: np.ndarray, right: np.ndarray, most: np.ndarray, forward: bool) -> np.ndarray:
        """How many words, up to ``most``, agree from both places on, or before them."""
        found = np.zeros_like(left)
        for step in 1 << np.arange(int(most.max(initial=0)).bit_length())[::-1]:
            longer = found + step
            fits = np.flatnonzero(longer <= most)
            back = 0 if forward else longer[fits]
            found[fits[self.equal(left[fits] - back, right[fits] - back, longer[fits])]] += step
        return found


def occurrences(keys: np.ndarray) -> np.ndarray:
    """How often each key occurs."""
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[which]


def stretches(at: np.ndarray, group: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split groups of neighbours where they aren't ``joined``, and keep the long ones."""
    joined = joined & (group[1:] == group[:-1])
    group = np.cumsum(np.concatenate([[0], ~joined]))[: len(at)]
    long = np.bincount(group, minlength=1)[group] >= MIN_WORDS
    return at[long], group[long]


def may_repeat(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words that can lie in a run, and a number for each unbroken stretch of them.

    In a run, each word occurs MIN_PERIODS times and each pair of neighbours one
    time less. Rarer ones break a stretch, which makes others rarer, until none is left.
    """
    at, group, before = np.arange(len(words)), text, None
    while (now := (len(at), np.count_nonzero(np.diff(group)))) != before:
        before = now
        often = occurrences(group << 32 | words[at]) >= MIN_PERIODS
        at, group = stretches(at, group, often[1:] & often[:-1])
        _, pair = np.unique(words[at[:-1]] << 32 | words[at[1:]], return_inverse=True)
        at, group = stretches(at, group, occurrences(group[:-1] * len(at) + pair) >= MIN_PERIODS - 1)
    return at, group


def squares(grammar: Grammar, prints: Fingerprints) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``rule, place, period`` where two equal neighbours of that period touch a rule's middle.

    A run across the middle has two whole periods on one of its sides.
    """
    found = []
    length = grammar.end - grammar.start
    for right in (True, False):
        side = grammar.end - grammar.middle if right else grammar.middle - grammar.start
        periods = np.where(length >= MIN_WORDS, np.minimum(side // 2, length // MIN_PERIODS), 0)
        parts = np.cumsum(periods) // BATCH_PERIODS
        for part in np.unique(parts):
            rules = np.flatnonzero((parts == part) & (periods > 0))
            rule = np.repeat(rules, periods[rules])
            period = np.arange(len(rule)) - np.repeat(np.cumsum(periods[rules]) - periods[rules], periods[rules]) + 1
            place = grammar.middle[rule] - (0 if right else period)
            first = place - (0 if right else period)
            same = prints.equal(first, first + period, period)
            found.append((rule[same], place[same], period[same]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def middle_runs(words: np.ndarray, grammar: Grammar, prints: Fingerprints) -> np.ndarray | None:
    """Rows ``rule, start, end, period`` of the runs across each rule's middle, at the rule's first place.

    None if a fingerprint took different words for equal.
    """
    rule, place, period = squares(grammar, prints)
    start = place - prints.common(place, place + period, place - grammar.start[rule], forward=False)
    end = place + period
    end = end + prints.common(place, end, grammar.end[rule] - end, forward=True)
    middle = grammar.middle[rule]
    across = (start < middle) & (middle < end) & (end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period))
    runs = np.stack([rule, start, end, period])[:, across]
    runs = runs[:, np.lexsort(runs[::-1])]
    smallest = np.ones(runs.shape[1], dtype=bool)  # multiples of the period give the same stretch
    smallest[1:] = (runs[:3, 1:] != runs[:3, :-1]).any(0)
    runs = runs[:, smallest].T
    right = all(np.array_equal(words[start : end - period], words[start + period : end]) for _, start, end, period in runs.tolist())
    return runs if right else None


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs, by start and period.

    ``words`` are numbers, ``text`` the number of each word's text, in order.
    """
    at, group = may_repeat(words, text)
    if not len(at):
        return np.empty((0, 3), dtype=np.int64)
    words = words[at]
    grammar = build_grammar(words, group)
    found = next(runs for seed in count() if (runs := middle_runs(words, grammar, Fingerprints(words, seed))) is not None)
    order = np.argsort(grammar.rule, kind="stable")
    first, last = (np.searchsorted(grammar.rule[order], found[:, 0], side) for side in ("left", "right"))
    times = last - first
    which = np.repeat(np.arange(len(found)), times)
    place = grammar.place[order[np.arange(len(which)) - np.repeat(np.cumsum(times) - times, times) + first[which]]]
    rule, start, end, period = found[which].T
    moved = place - grammar.start[rule]
    start, end = start + moved, end + moved
    # Of one run, smaller symbols see parts; the whole is there too and covers them.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = period * (len(words) + 1) + end
    whole = np.ones(len(order), dtype=bool)
    whole[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    runs = np.stack([at[start[whole]], (end - start)[whole], period[whole]], axis=1)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_texts(texts: list[list[bytes]]) -> tuple[pa.Array, pa.Array]:
    """For texts given as words: their runs, and their words without repeats, joined by spaces."""
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes) - sizes
    words = np.fromiter((numbers[word] for words in texts for word in words), dtype=np.int64, count=int(sizes.sum()))
    runs = find_runs(words, np.repeat(np.arange(len(texts)), sizes))
    repeats = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(repeats, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeats, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(repeats)[:-1] == 0
    collapsed = [
        b" ".join(words if kept[start : start + size].all() else compress(words, kept[start : start + size])).decode()
        for words, start, size in zip(texts, starts.tolist(), sizes.tolist(), strict=True)
    ]
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    text_runs = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - starts[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"]
    )
    offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), text_runs), pa.array(collapsed, pa.string())


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, text`` for every document: its runs, and its words without their repeats.

    Words are separated by ASCII white space and numbered from 0. ``runs`` are
    ordered by start and period. ``text`` keeps the first period of each run, and
    joins all words that are left by one space. Null, empty and blank texts give
    no runs and an empty text. Repeated rows give equal results, and other
    columns of ``docs`` are left out.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text")
            done, waiting, size = 0, [], 0
            for at, text in enumerate(texts, 1):
                waiting.append((text.as_py() or "").encode().split())
                size += len(waiting[-1])
                if size >= BATCH_WORDS or at == len(texts):
                    yield pa.RecordBatch.from_arrays([ids[done:at], *collapse_texts(waiting)], names=["doc_id", "runs", "text"])
                    done, waiting, size = at, [], 0

    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id long, {RUNS}, text string")
