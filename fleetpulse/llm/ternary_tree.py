"""A ternary search tree over sequences of integers, as it runs inside a task. Nothing here recurses."""

from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

# Cell 0 stands for the empty sequence. No link leads back to it, so 0 also marks a missing link.
ROOT = 0


class PrefixNode(NamedTuple):
    """A node of the trie: the position of its parent, its last symbol, and the sequence that ends at it, if any."""

    parent: int | None
    symbol: int | None
    ending: int | None


def balanced_insertion_order(count: int) -> Iterator[int]:
    """The positions of a sorted list in an order of insertion that keeps a search tree balanced."""
    ranges = deque([(0, count)])
    while ranges:
        low, high = ranges.popleft()
        if low < high:
            yield (middle := (low + high) // 2)
            ranges += (low, middle), (middle + 1, high)


class TernaryTree:
    """Each cell holds a symbol, and links to `lower` and `higher` symbols at its depth and to the `next` depth."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        """`sequences` are distinct and sorted."""
        self.symbols = [None]
        self.lower = [ROOT]
        self.next = [ROOT]
        self.higher = [ROOT]
        self.endings = {
            self._insert(sequences[number]): number
            for number in balanced_insertion_order(len(sequences))
        }

    def _insert(self, sequence: Sequence[int]) -> int:
        cell, symbols = ROOT, self.symbols
        for symbol in sequence:
            links = self.next
            while links[cell] and symbols[links[cell]] != symbol:
                cell = links[cell]
                links = self.lower if symbol < symbols[cell] else self.higher
            if not links[cell]:
                links[cell] = len(symbols)
                symbols.append(symbol)
                for side in (self.lower, self.next, self.higher):
                    side.append(ROOT)
            cell = links[cell]
        return cell

    def prefixes(self) -> list[PrefixNode]:
        """Every distinct prefix, the empty one first and each after its parent."""
        found, waiting = [], [(ROOT, None)]
        while waiting:
            cell, parent = waiting.pop()
            onward = (
                (self.lower[cell], parent),
                (self.higher[cell], parent),
                (self.next[cell], len(found)),
            )
            waiting += (link for link in onward if link[0])
            found.append(PrefixNode(parent, self.symbols[cell], self.endings.get(cell)))
        return found
