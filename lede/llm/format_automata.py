"""Probabilistic automata of string formats, inferred from examples.

Examples form a prefix tree that counts how strings go on and where they end.
States whose counts differ by no more than chance are merged, which turns the
tree into a small automaton that also accepts strings it has never seen.
"""

from __future__ import annotations

import math
from collections import Counter

CONFIDENCE = 0.05  # chance of keeping two states apart that behave alike
UNSEEN = 1e-4  # probability of a step that no example takes
END = ""


class Automaton:
    """Counts of steps and ends for each state; state 0 is the start."""

    def __init__(self, examples: Counter[str]):
        self.counts: list[Counter[str]] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for example, times in examples.items():
            state = 0
            for symbol in example:
                self.counts[state][symbol] += times
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                state = self.next[state][symbol]
            self.counts[state][END] += times
        self._merge_states()

    def _alike(self, one: int, other: int) -> bool:
        """True if no pair of states reached by the same steps from both differs by more than chance."""
        pairs, root = [(one, other)], math.sqrt(0.5 * math.log(2 / CONFIDENCE))
        while pairs:
            a, b = pairs.pop()
            total_a, total_b = self.counts[a].total(), self.counts[b].total()
            limit = root * (total_a**-0.5 + total_b**-0.5)
            if limit >= 1:  # too few examples to tell, and fewer still further on
                continue
            for symbol in self.counts[a].keys() | self.counts[b].keys():
                if abs(self.counts[a][symbol] / total_a - self.counts[b][symbol] / total_b) > limit:
                    return False
            pairs += [(self.next[a][symbol], self.next[b][symbol]) for symbol in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, into: int, other: int) -> None:
        """Add the tree below ``other`` to ``into``."""
        pairs = [(into, other)]
        while pairs:
            a, b = pairs.pop()
            self.counts[a] += self.counts[b]
            for symbol, state in self.next[b].items():
                if symbol in self.next[a]:
                    pairs.append((self.next[a][symbol], state))
                else:
                    self.next[a][symbol] = state

    def _merge_states(self) -> None:
        """Merge every state into the first settled one it behaves like, the most used first."""
        settled = [0]
        while True:
            known = set(settled)
            open_steps = [
                (self.counts[state].total(), source, symbol)
                for source in settled
                for symbol, state in self.next[source].items()
                if state not in known
            ]
            if not open_steps:
                return
            _, source, symbol = max(open_steps)
            state = self.next[source][symbol]
            like = next((old for old in settled if self._alike(old, state)), None)
            if like is None:
                settled.append(state)
            else:
                self.next[source][symbol] = like
                self._fold(like, state)

    def log_likelihood(self, string: str) -> float:
        """The log probability of ``string``, its end included."""
        state: int | None = 0
        total = 0.0
        for symbol in [*string, END]:
            counts = self.counts[state] if state is not None else Counter()
            share = counts[symbol] / counts.total() if counts[symbol] else UNSEEN
            total += math.log(share)
            state = self.next[state].get(symbol) if state is not None else None
        return total
