"""Numbers for a fixed set of 64-bit keys: each key its own, from 0 without gaps."""

from __future__ import annotations

import numpy as np

from copperline.llm.words import mix

STEP = np.uint64(0x9E3779B97F4A7C13)


class PerfectHash:
    """A minimal perfect hash function in about three bits a key, beside the keys themselves.

    On each level the keys left over are thrown at twice as many places. Those that fall alone
    mark their place and are done; a key's number is the count of marks before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.marks, left = [], keys
        while len(left):
            places = self._places(left, len(self.marks), 64 * -(-2 * len(left) // 64))
            met = np.bincount(places, minlength=64 * -(-2 * len(left) // 64))
            self.marks.append(np.packbits(met == 1, bitorder="little").view(np.uint64))
            left = left[met[places] > 1]
        sums = np.cumsum([0, *(int(n) for m in self.marks for n in np.bitwise_count(m))])
        self.before = np.split(sums[:-1], np.cumsum([len(m) for m in self.marks])[:-1]) if self.marks else []
        self.keys = np.zeros(len(keys), dtype=np.uint64)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (mix(keys + np.uint64(level + 1) * STEP) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers; any number for a key outside the set."""
        numbers, left = np.zeros(len(keys), dtype=np.int64), np.arange(len(keys))
        for level, (marks, before) in enumerate(zip(self.marks, self.before)):
            places = self._places(keys[left], level, 64 * len(marks))
            words, bits = marks[places >> 6], (places & 63).astype(np.uint64)
            marked = (words >> bits) & np.uint64(1) == 1
            lower = np.bitwise_count(words & ((np.uint64(1) << bits) - np.uint64(1)))
            numbers[left[marked]] = (before[places >> 6] + lower)[marked]
            left = left[~marked]
        return numbers

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """The keys' numbers, each compared with the key it belongs to."""
        numbers = self._numbers(keys)
        if len(keys) and not (len(self.keys) and (self.keys[numbers] == keys).all()):
            raise KeyError("a key outside the hashed set")
        return numbers
