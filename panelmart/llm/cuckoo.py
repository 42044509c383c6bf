"""A cuckoo filter over pairs of 64-bit hashes: a set that forgets, and may name a stranger.

An entry is 16 bits of a key in one of its two buckets of four. A key that was added is always
found; about one other key in 8,000 is found as well. Removing a key needs certainty that it was
added, as it takes out one equal entry.
"""

from __future__ import annotations

import numpy as np

WIDTH = 4


def _ranks(groups: np.ndarray) -> np.ndarray:
    """How many equal values stand before each value of a sorted array."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)]))


class CuckooFilter:
    """``slots`` is the number of entries, a power of 2; nine tenths of them fill without trouble."""

    def __init__(self, slots: int, table: bytes | None = None) -> None:
        self.table = (np.zeros((slots // WIDTH, WIDTH), np.uint16) if table is None
                      else np.frombuffer(table, np.uint16).reshape(-1, WIDTH).copy())

    def tobytes(self) -> bytes:
        return self.table.tobytes()

    def _other(self, entries: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (entries.astype(np.int64) * 0x5BD1E995 & len(self.table) - 1)

    def _places(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (b % 65535 + 1).astype(np.uint16), a & len(self.table) - 1

    def contains(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether each key (``a``, ``b``) may have been added."""
        entries, buckets = self._places(a, b)
        return ((self.table[buckets] == entries[:, None]) | (self.table[self._other(entries, buckets)] == entries[:, None])).any(1)

    def _exchange(self, old: np.ndarray | None, new: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Put ``new`` in place of equal ``old`` entries of each bucket (None: free ones); which keys found none."""
        wanted = np.zeros_like(new) if old is None else old
        order = np.lexsort((wanted, buckets))
        rows, sought = buckets[order], wanted[order]
        match = self.table[rows] == sought[:, None]
        nth = _ranks(rows << 16 | sought)[:, None] + 1
        hit = match & (match.cumsum(1) == nth)
        done = hit.any(1)
        self.table[rows[done], hit[done].argmax(1)] = new[order[done]]
        return order[~done]

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Add keys that are not in the filter yet, each once."""
        entries, buckets = self._places(a, b)
        left = self._exchange(None, entries, buckets)
        entries, buckets = entries[left], self._other(entries[left], buckets[left])
        chance = np.random.default_rng(len(a))
        for _ in range(2000):
            left = self._exchange(None, entries, buckets)
            entries, buckets = entries[left], buckets[left]
            if not len(entries):
                return
            # one entry of each full bucket makes way, and moves to its other bucket
            rows, first = np.unique(buckets, return_index=True)
            slots = chance.integers(0, WIDTH, len(rows))
            moved = self.table[rows, slots]
            self.table[rows, slots] = entries[first]
            entries[first], buckets[first] = moved, self._other(moved, rows)
        raise OverflowError("the filter is full")

    def remove(self, a: np.ndarray, b: np.ndarray) -> None:
        """Remove keys that were added."""
        entries, buckets = self._places(a, b)
        nothing = np.zeros_like(entries)
        left = self._exchange(entries, nothing, buckets)
        left = left[self._exchange(entries[left], nothing[left], self._other(entries[left], buckets[left]))]
        if len(left):
            raise KeyError("keys to remove were never added")
