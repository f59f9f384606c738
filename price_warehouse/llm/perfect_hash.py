"""Minimal perfect hash over 64-bit keys, built and queried in bulk with numpy.

Every level is a bit array twice as long as its keys. A key that has a slot of its own
sets the bit and is done; keys that collide go on to the next level. A key's number is
the count of set bits before its own, so n keys get the numbers 0 to n-1. Keys outside
the set may get a number too: callers compare a stored fingerprint or the key itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _mixed(keys: np.ndarray, level: int) -> np.ndarray:
    """The SplitMix64 finaliser over keys shifted by a constant for each level."""
    x = keys + np.uint64((0x9E3779B97F4A7C15 * (level + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    bits: np.ndarray  # of all levels, one after the other
    sizes: list[int]  # bits in each level

    def __post_init__(self):
        self._before = np.cumsum(self.bits, dtype=np.int64) - self.bits

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """``keys`` are distinct unsigned 64-bit numbers; none at all gives an empty hash."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("keys repeat")
        levels, left = [], keys
        while len(left):
            size = 2 * len(left) + 1
            slots = (_mixed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slots, minlength=size) == 1
            levels.append(alone)
            left = left[~alone[slots]]
        return cls(np.concatenate(levels) if levels else np.zeros(0, bool), [len(x) for x in levels])

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 for keys that no level holds."""
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slots = start + (_mixed(keys[left], level) % np.uint64(size)).astype(np.int64)
            hit = self.bits[slots]
            found[left[hit]] = self._before[slots[hit]]
            left, start = left[~hit], start + size
        return found
