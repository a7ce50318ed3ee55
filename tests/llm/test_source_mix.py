"""Source mixing against plain versions: all subsets, and sharing by rounds."""

from itertools import product

import numpy as np
import pytest

from lede.llm.length_budget import EXACT_WORDS, best_sum, fit_budget
from lede.llm.source_mix import mix_sources


def test_best_sum_tries_all_counts():
    random = np.random.default_rng(0)
    for _ in range(200):
        sizes = random.choice(np.arange(1, 40), 4, replace=False)
        counts, budget = random.integers(0, 4, 4), int(random.integers(1, 120))
        taken = best_sum(sizes, counts, budget)
        nearest = min(abs(np.dot(sizes, tried) - budget) for tried in product(*(range(c + 1) for c in counts)))
        assert (taken <= counts).all() and abs(sizes @ taken - budget) == nearest


@pytest.mark.parametrize("top", [30, 3_000, 10 * EXACT_WORDS])
def test_budget_is_met_and_looks_like_the_whole(top):
    random = np.random.default_rng(top)
    sizes, counts = np.unique(random.integers(1, top, 4_000), return_counts=True)
    taken = fit_budget(sizes, counts, 0.3 * (sizes @ counts))
    assert ((taken >= 0) & (taken <= counts)).all() and abs(sizes @ taken - 0.3 * (sizes @ counts)) < 2 + top / 1_000
    assert abs(taken.sum() / counts.sum() - 0.3) < 0.02
    assert (fit_budget(sizes, counts, sizes @ counts) == counts).all()


def test_one_long_document():
    """The nearer of nothing and the whole document."""
    size = np.array([5 * EXACT_WORDS])
    assert fit_budget(size, np.array([3]), 0.4 * size[0]) == 0 and fit_budget(size, np.array([3]), 0.6 * size[0]) == 1


def shared_by_rounds(sizes, weights, budget, most):
    """Share by weight, stop sources at their limit, share what they leave, until nothing is left."""
    targets, open_sources = dict.fromkeys(sizes, 0.0), set(sizes)
    while budget > 1e-9 and open_sources:
        total = sum(weights[source] for source in open_sources)
        for source in open_sources:
            targets[source] += budget * weights[source] / total
        budget = sum(max(0, targets[s] - most * sizes[s]) for s in sizes)
        targets = {s: min(targets[s], most * sizes[s]) for s in sizes}
        open_sources = {s for s in open_sources if targets[s] < most * sizes[s]}
    return targets


def test_mix(spark):
    """With null texts and sources, repeated rows, one hot source and one without a weight."""
    random = np.random.default_rng(3)
    rows = [(i, "w " * int(random.integers(0, 90)), ["hot", "hot", "hot", "b", None, "c", "none"][i % 7], i) for i in range(1500)]
    rows += [(None, None, "hot", 0), (2000, "a b", "small\n", 0), rows[7], (2001, " ", "blank", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    weights = {"hot": 1, "b": 5, None: 2, "c": 1, "small\n": 3, "blank": 1}
    mix = mix_sources(docs, spark.createDataFrame(list(weights.items()), "source string, weight int"), 1.5, 2)
    found = mix.collect()
    assert len(found) == len(rows) and sorted(found, key=str) == sorted(mix.collect(), key=str)
    source_of, sizes = {row[0]: row[2] for row in rows}, dict.fromkeys(weights, 0)
    for _, text, source, _ in rows:
        if source in sizes:
            sizes[source] += len((text or "").split())
    targets, taken = shared_by_rounds(sizes, weights, 1.5 * sum(sizes.values()), 2), dict.fromkeys([*weights, "none"], 0)
    for row in found:
        source = source_of[row.doc_id]
        taken[source] += row.taken
        assert row.source_size == sizes.get(source) and row.target == pytest.approx(targets.get(source))
    assert taken.pop("none") == 0 and all(abs(taken[source] - targets[source]) <= 1 for source in taken)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in found)
    assert mix_sources(docs.where("false"), docs.selectExpr("source", "1 weight").where("false")).count() == 0
