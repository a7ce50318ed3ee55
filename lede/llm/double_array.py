"""A double-array trie, walked for many positions of a text at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 257  # byte codes 1 .. 256; code 0 is unused


class DoubleArrayTrie:
    """Maps byte strings to numbers.

    A child for code c of state s is state base[s] + c, if its check is s. The
    root is state 0, and ``value`` is -1 where no string ends.
    """

    def __init__(self, keys: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for key, value in keys.items():
            node = 0
            for byte in key:
                if byte + 1 not in children[node]:
                    children[node][byte + 1] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte + 1]
            values[node] = value
        self.depth = max(map(len, keys), default=0)
        self._place(children, values)

    def _place(self, children: list[dict[int, int]], values: list[int]) -> None:
        """Give every node a slot, so that siblings lie at their codes from a common base."""
        size = 4 * len(children) + 4 * WIDTH
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.value = np.full(size, -1, np.int32)
        free = np.ones(size, bool)
        free[:WIDTH], slots = False, {0: 0}
        first = wide = WIDTH  # where to look for one slot, and for several
        for node, below in enumerate(children):  # parents come before their children
            slot = slots.pop(node)
            self.value[slot] = values[node]
            if not below:
                continue
            codes = np.array(sorted(below))
            first += int(free[first:].argmax())
            base = first - int(codes[0])
            while not free[base + codes].all():
                bases = np.flatnonzero(free[wide : wide + WIDTH]) + wide - codes[0]
                fits = free[bases[:, None] + codes].all(1)
                if fits.any():
                    base = int(bases[fits.argmax()])
                else:
                    wide += WIDTH // 4  # what is left there goes to nodes with one child
            self.base[slot], self.check[base + codes] = base, slot
            free[base + codes] = False
            slots.update({child: base + code for code, child in below.items()})

    def matches(self, data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``length, starts, values``: all strings of the trie at any position of ``data``."""
        codes = data.astype(np.int32) + 1
        starts = np.arange(len(data), dtype=np.int32)
        states = np.zeros(len(data), np.int32)
        for length in range(1, self.depth + 1):
            if len(starts) and starts[-1] + length > len(data):
                inside = starts + length <= len(data)
                starts, states = starts[inside], states[inside]
            following = self.base[states] + codes[starts + (length - 1)]
            known = np.flatnonzero(self.check[following] == states)
            if not len(known):
                return
            starts, states = starts[known], following[known]
            values = self.value[states]
            ends = np.flatnonzero(values >= 0)
            yield length, starts[ends], values[ends]
