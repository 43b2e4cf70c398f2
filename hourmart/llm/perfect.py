"""Minimal perfect hashing: distinct keys to the numbers from 0, without storing the keys."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Bits a level has for each key that reaches it.
ROOM = 2
#: A key reaches a further level with a chance of about 0.4.
MOST_LEVELS = 200
GOLDEN = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit number in which every bit depends on all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hashes(high: np.ndarray, low: np.ndarray, level: int) -> np.ndarray:
    return mixed((high + np.uint64(level * GOLDEN % 2**64)) ^ mixed(low))


def build(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each level's table, and each table's size in bits, for distinct 128-bit keys.

    A key takes the first level in which no other key left has its position.
    """
    tables, sizes = [np.zeros(0, np.uint64)], []
    while len(high):
        if len(sizes) == MOST_LEVELS:
            raise ValueError("the keys to hash are not distinct")
        size = -(-ROOM * len(high) // 64) * 64
        at = (_hashes(high, low, len(sizes)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        tables.append(np.packbits(alone, bitorder="little").view(np.uint64))
        sizes.append(size)
        left = ~alone[at]
        high, low = high[left], low[left]
    return np.concatenate(tables), np.array(sizes, np.int64)


@dataclass
class PerfectHash:
    """The functions of several shards, which together number all their keys from 0, shard by shard."""

    words: np.ndarray
    sizes: np.ndarray  # by shard and level, in bits

    def __post_init__(self):
        ends = np.cumsum(self.sizes.reshape(-1)).reshape(self.sizes.shape)
        self.begins = ends - self.sizes
        held = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(held) - held

    @classmethod
    def joined(cls, shards: list[tuple[np.ndarray, np.ndarray]]) -> PerfectHash:
        """One function of those that ``build`` returned for each shard."""
        sizes = np.zeros((len(shards), max((len(s) for _, s in shards), default=0)), np.int64)
        for k, (_, own) in enumerate(shards):
            sizes[k, : len(own)] = own
        return cls(np.concatenate([np.zeros(0, np.uint64), *(w for w, _ in shards)]), sizes)

    def numbers(self, high: np.ndarray, low: np.ndarray, shard: np.ndarray) -> np.ndarray:
        """Each key's number; a key that the function was not built for gets any number, or -1."""
        out, left = np.full(len(high), -1, np.int64), np.arange(len(high))
        for level in range(self.sizes.shape[1]):
            size = self.sizes[shard[left], level]
            left, size = left[size > 0], size[size > 0]
            if not len(left):
                break
            at = (_hashes(high[left], low[left], level) % size.astype(np.uint64)).astype(np.int64) + self.begins[shard[left], level]
            word, bit = self.words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            hit = (word & bit) != 0
            out[left[hit]] = self.before[at[hit] >> 6] + np.bitwise_count(word[hit] & (bit[hit] - np.uint64(1)))
            left = left[~hit]
        return out
