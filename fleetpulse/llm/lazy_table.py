"""Memoize an integer function in a hash table with vectorized NumPy lookups."""

from collections.abc import Callable

import numpy as np

# Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
EMPTY_SLOT = -1


class LazyHashTable:
    """Open-addressing hash table for batch lookups of non-negative integers. Calls `compute` on a cache miss."""

    def __init__(self, compute: Callable[[int], int]):
        self.size = 0
        self._compute = compute
        self._allocate(bits=12)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        slots, missing = self._probe(keys)
        values = self._values[slots]
        if len(missing):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            new_values = np.array(
                [self._compute(key) for key in new_keys.tolist()], np.int64
            )
            values[missing] = new_values[inverse]
            self._add(new_keys, new_values)
        return values

    def _allocate(self, bits: int) -> None:
        self._keys, self._values = np.full(1 << bits, EMPTY_SLOT, np.int64), np.zeros(
            1 << bits, np.int64
        )
        self._shift = np.uint64(64 - bits)

    def _probe(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's existing or insertion slot, found by linear probing, and the indices of missing keys."""
        slots = (keys.view(np.uint64) * HASH_MULTIPLIER >> self._shift).view(np.int64)
        pending = mismatched = np.flatnonzero(self._keys[slots] != keys)
        while len(pending := pending[self._keys[slots[pending]] != EMPTY_SLOT]):
            slots[pending] = (slots[pending] + 1) % len(self._keys)
            pending = pending[self._keys[slots[pending]] != keys[pending]]
        return slots, mismatched[self._keys[slots[mismatched]] == EMPTY_SLOT]

    def _add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.size += len(keys)
        if 2 * self.size > len(self._keys):
            occupied = self._keys != EMPTY_SLOT
            keys = np.append(keys, self._keys[occupied])
            values = np.append(values, self._values[occupied])
            self._allocate((2 * self.size).bit_length())
        while len(keys):
            slots, _ = self._probe(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._values[slots[inserted]] = values[inserted]
            keys, values = keys[~inserted], values[~inserted]
