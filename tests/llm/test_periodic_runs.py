"""Periodic runs against every stretch of short texts, and known runs of long ones."""

import numpy as np
import pytest

from lede.llm.pair_grammar import build_grammar
from lede.llm.periodic_runs import collapse_runs, find_runs


def all_runs(words):
    """For every period, each maximal stretch in which words that far apart are equal."""
    found, spans = [], set()
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period) and (start, end) not in spans:
                found.append((start, end - start, period))
                spans.add((start, end))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(random):
    """Few different words, often with a stretch that repeats, sometimes with one changed word."""
    words = random.integers(0, random.integers(1, 5), random.integers(0, 40)).tolist()
    for _ in range(random.integers(0, 3)):
        at, unit = random.integers(0, len(words) + 1), random.integers(0, 3, random.integers(1, 9)).tolist()
        stretch = (unit * 8)[: random.integers(1, 8 * len(unit) + 1)]
        if random.random() < 0.3:
            stretch[random.integers(0, len(stretch))] = 9
        words[at:at] = stretch
    return words


def test_runs_of_many_texts_at_once():
    random = np.random.default_rng(5)
    texts = [random_words(random) for _ in range(3_000)]
    starts = np.cumsum([0, *map(len, texts)])
    runs = find_runs(np.concatenate(texts).astype(np.int64), np.repeat(np.arange(len(texts)), np.diff(starts)))
    expected = [(start + at, length, period) for at, text in zip(starts, texts) for start, length, period in all_runs(text)]
    assert len(expected) > 1_000 and [tuple(run) for run in runs.tolist()] == expected


def test_rules_spell_the_same_words_everywhere():
    words = np.random.default_rng(2).integers(0, 3, 2_000)
    grammar = build_grammar(words, np.arange(2_000) // 700)
    length = grammar.end - grammar.start
    for rule, place in zip(grammar.rule, grammar.place):
        assert (words[place : place + length[rule]] == words[grammar.start[rule] : grammar.end[rule]]).all()
    assert set(length[grammar.rule[np.isin(grammar.place, [0, 700, 1400])]]) >= {600, 700}


@pytest.mark.parametrize("period", [1, 7, 1_000, 250_000])
def test_long_texts(period):
    words = np.arange(1_000_000) % period
    words[-1] = period + 1
    assert find_runs(words, np.zeros(len(words), dtype=np.int64)).tolist() == ([[0, 999_999, period]] if period < 250_000 else [])


def test_long_text_of_two_words():
    """Without any long run, but nothing in it is rare."""
    words = np.random.default_rng(0).integers(0, 2, 300_000)
    runs = find_runs(words, np.zeros(len(words), dtype=np.int64))
    assert all((words[s : s + n - q] == words[s + q : s + n]).all() and n >= max(6, 4 * q) for s, n, q in runs.tolist())
    assert [tuple(run) for run in runs.tolist() if run[0] + run[1] < 2_000] == [
        run for run in all_runs(words[:2_200].tolist()) if run[0] + run[1] < 2_000
    ]


def test_collapsed_documents(spark):
    texts = [None, "", " \t", "a b", "so so so so so so", "x\na b a b  a b a b a y", "a a " * 7, "no " * 5]
    docs = spark.createDataFrame([(i, text, 1) for i, text in enumerate(texts)] + [(None, texts[4], 2), (4, texts[4], 2)], "doc_id long, text string, runs int")
    found = sorted(((row.doc_id or -1, [tuple(run) for run in row.runs], row.text) for row in collapse_runs(docs).collect()))
    assert found == [
        (-1, [], ""), (-1, [(0, 6, 1)], "so"), (1, [], ""), (2, [], ""), (3, [], "a b"), (4, [(0, 6, 1)], "so"), (4, [(0, 6, 1)], "so"),
        (5, [(1, 9, 2)], "x a b y"), (6, [(0, 7, 1)], "a a"), (7, [], "no no no no no"),
    ]
    assert collapse_runs(docs.where("false")).count() == 0
