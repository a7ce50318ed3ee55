"""Choosing documents whose lengths add up to a budget, by counts of equal lengths."""

from __future__ import annotations

import numpy as np

EXACT_WORDS = 1 << 15  # the last part of a budget, which is fitted exactly


def best_sum(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size to take so that the sum comes nearest to ``budget``.

    A bounded knapsack over sums up to twice the budget, as a further one is no
    better than taking nothing. Counts are split into powers of two, and a sum
    remembers the part that reached it first, so the way back is unique.
    """
    limit, parts = 2 * budget, []
    reached, by = np.zeros(limit + 1, dtype=bool), np.full(limit + 1, -1)
    reached[0] = True
    for at in np.flatnonzero((sizes <= limit) & (counts > 0)).tolist():
        left, copies = min(int(counts[at]), limit // int(sizes[at])), 1
        while left and not reached[budget]:
            copies = min(copies, left)
            words = copies * int(sizes[at])
            new = np.flatnonzero(reached[:-words] & ~reached[words:]) + words
            reached[new], by[new] = True, len(parts)
            parts.append((at, copies, words))
            left, copies = left - copies, copies * 2
    sums = np.flatnonzero(reached)
    total = int(sums[np.abs(sums - budget).argmin()])
    taken = np.zeros(len(sizes), dtype=np.int64)
    while total:
        at, copies, words = parts[by[total]]
        taken[at] += copies
        total -= words
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """How many documents of each size to take for a sum near ``budget`` words.

    ``sizes`` are all different and above 0. First, every so-manieth document in
    the order of sizes is taken, so the selection looks like the whole. From the
    longest down, this lacks at most one longest document. Documents that fit
    bring what is missing below EXACT_WORDS, and ``best_sum`` settles the rest.
    """
    order = np.argsort(-sizes)
    size, left = sizes[order], counts[order].astype(np.int64)
    words = int(size @ left)
    budget = min(round(budget), words)
    if not budget:
        return np.zeros(len(sizes), dtype=np.int64)
    share = np.floor(np.cumsum(left) * (budget / words)).astype(np.int64)
    taken = np.minimum(np.diff(share, prepend=0), left)
    missing = budget - int(size @ taken)
    for at in np.flatnonzero(size <= missing).tolist():
        if missing <= EXACT_WORDS:
            break
        more = min(int(left[at] - taken[at]), missing // int(size[at]))
        taken[at] += more
        missing -= more * int(size[at])
    if missing > EXACT_WORDS:  # all that is left is longer than that
        rest = np.flatnonzero(left > taken)
        if len(rest) and size[rest[-1]] < 2 * missing:
            taken[rest[-1]] += 1
    elif missing > 0:
        taken += best_sum(size, left - taken, missing)
    found = np.empty_like(taken)
    found[order] = taken
    return found
