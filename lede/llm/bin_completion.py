"""Bin packing by completing the bin of the largest item, over counts of lengths.

Items of one length are interchangeable, so the problem is a table of counts
that never grows beyond the capacity, however many items there are. A plan is a
list of (filling, times) pairs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

Counts = dict[int, int]
Plan = list[tuple[tuple[int, ...], int]]


class SearchEnded(Exception):
    """The search has done all the work it may."""


class Work:
    """Counts the steps of a search, of whatever kind, and ends it after ``limit``."""

    def __init__(self, limit: int):
        self.left = limit

    def step(self) -> None:
        self.left -= 1
        if self.left < 0:
            raise SearchEnded


def lower_bound(counts: Counts, capacity: int) -> int:
    """No packing has fewer bins: for each limit, items too large to share with
    one another take a bin each, and the rest must fit in the space they leave."""
    best = -(-sum(length * n for length, n in counts.items()) // capacity)
    lengths = sorted(counts)
    for limit in {0, *(length for length in lengths if 2 * length <= capacity)}:
        alone = sum(n for length, n in counts.items() if length > capacity - limit)
        large = {length: n for length, n in counts.items() if capacity < 2 * length <= 2 * (capacity - limit)}
        small = sum(length * n for length, n in counts.items() if limit <= length and 2 * length <= capacity)
        room = sum((capacity - length) * n for length, n in large.items())
        best = max(best, alone + sum(large.values()) + max(0, -(-(small - room) // capacity)))
    return best


def best_fit(counts: Counts, capacity: int) -> Plan:
    """Largest items first, each followed by the largest that still fit."""
    left, plan = dict(counts), []
    while left:
        filling, room = [], capacity
        used: Counts = {}
        for length in sorted(left, reverse=True):
            take = min(left[length], room // length)
            if take:
                used[length] = take
                filling += [length] * take
                room -= take * length
        times = min(left[length] // n for length, n in used.items())
        plan.append((tuple(filling), times))
        left = without(left, filling, times)
    return plan


def without(counts: Counts, filling, times: int) -> Counts:
    left = dict(counts)
    for length in filling:
        left[length] -= times
        if not left[length]:
            del left[length]
    return left


def fillings(counts: Counts, room: int, work: Work) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room``, the fullest first, then those with the largest items.

    ``reach[i]`` has bit s set if the i smallest lengths can add up to s, so the
    search enters no dead ends.
    """
    lengths = sorted(length for length in counts if length <= room)
    reach, within = [1], (1 << (room + 1)) - 1
    for length in lengths:
        work.step()
        sums, left, step = reach[-1], min(counts[length], room // length), 1
        while left:
            take = min(step, left)
            sums |= (sums << (take * length)) & within
            left, step = left - take, step * 2
        reach.append(sums)

    def adding_up(total: int, upto: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
            return
        for i in range(upto, 0, -1):
            work.step()
            length = lengths[i - 1]
            for n in range(min(counts[length], total // length), 0, -1):
                if reach[i - 1] >> (total - n * length) & 1:
                    for rest in adding_up(total - n * length, i - 1):
                        yield (length,) * n + rest

    for total in range(room, -1, -1):
        if reach[-1] >> total & 1:
            for filling in adding_up(total, len(lengths)):
                if not dominated(filling, counts, room - total, work):
                    yield filling


def dominated(filling: tuple[int, ...], counts: Counts, spare: int, work: Work) -> bool:
    """True if one unused item could stand in for some of the filling's items and
    take at least their room; the items it frees are easier to place than it is."""
    used = Counter(filling)
    for size in range(1, min(len(filling), 3) + 1):
        for some in combinations_with_replacement(sorted(used), size):
            work.step()
            if any(some.count(length) > used[length] for length in some):
                continue
            total = sum(some)
            for length in range(total + (size == 1), total + spare + 1):
                if counts.get(length, 0) > used[length]:
                    return True
    return False


def complete_bins(counts: Counts, capacity: int, search_steps: int = 300_000) -> Plan:
    """A packing of ``counts`` (items by length) into as few bins as the search finds.

    Depth-first: the largest item left opens a bin, each undominated filling of
    its remaining room is a branch, and a filling is used as often as the counts
    allow, or once when that turns out worse. Best fit gives the first incumbent.
    A branch ends when its waste leaves no way to beat the incumbent. The search
    stops at a proven optimum or after ``search_steps`` steps of any kind, which
    bounds its time; the incumbent is then the answer, so every item is placed
    in any case.
    """
    counts = {length: n for length, n in counts.items() if n}
    if not counts:
        return []
    if min(counts) < 1 or max(counts) > capacity:
        raise ValueError("lengths must lie between 1 and the capacity")
    incumbent = best_fit(counts, capacity)
    fewest, bound = sum(times for _, times in incumbent), lower_bound(counts, capacity)
    total = sum(length * n for length, n in counts.items())
    work = Work(search_steps)

    def branches(left: Counts) -> Iterator[tuple[tuple[int, ...], int]]:
        largest = max(left)
        others = without(left, (largest,), 1)
        for rest in fillings(others, capacity - largest, work):
            filling = (largest, *rest)
            most = min(left[length] // filling.count(length) for length in set(filling))
            yield filling, most
            if most > 1:
                yield filling, 1

    path: Plan = []
    stack = [(counts, 0, 0, branches(counts))]
    try:
        while stack and fewest > bound:
            work.step()
            left, bins, waste, options = stack[-1]
            option = next(options, None)
            allowed = (fewest - 1) * capacity - total  # waste of a packing with one bin less
            spilled = waste + option[1] * (capacity - sum(option[0])) if option else 0
            if option is None or waste > allowed or (spilled > allowed and option[1] == 1):
                # Later fillings waste at least as much.
                stack.pop()
                if path:
                    path.pop()
                continue
            if spilled > allowed:
                continue
            filling, times = option
            rest = without(left, filling, times)
            path.append((filling, times))
            if rest:
                stack.append((rest, bins + times, spilled, branches(rest)))
            else:
                incumbent, fewest = list(path), bins + times
                path.pop()
    except SearchEnded:
        pass
    return incumbent
