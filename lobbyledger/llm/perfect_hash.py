"""Minimal perfect hashing of 64-bit keys using multi-level bit arrays (Limasset et al., 2017)."""

from typing import NamedTuple, Self

import numpy as np

from lobbyledger.llm.arrays import sizes_to_bounds, splitmix64

# With two bits per key, about 60% of the keys on each level are collision-free.
_BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = splitmix64(np.array([level + 1]))
    return (splitmix64(keys.view(np.uint64) ^ seed) % np.uint64(size)).view(np.int64)


class PerfectHash(NamedTuple):
    """Maps ``n`` distinct keys to slots ``0`` to ``n - 1``, using about 3.3 bits per key.

    Each key sets a bit on the first level where it has no collision. Its slot is the rank of that
    bit: the number of set bits before it.

    Attributes:
        bits: The concatenated bit arrays of all levels, packed into 64-bit words.
        levels: The level boundaries, as bit offsets.
        keys: The key in each slot, used to detect unknown keys, which can also hash to a slot.
    """

    bits: np.ndarray
    levels: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash of ``keys``. Key order and duplicates do not affect the result."""
        keys = remaining = np.unique(keys.astype(np.int64))
        levels = []
        while len(remaining):
            size = -(-len(remaining) * _BITS_PER_KEY // 64) * 64
            positions = _hash_positions(remaining, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            remaining = remaining[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        table = cls(
            bits.view("<i8"),
            sizes_to_bounds(list(map(len, levels))),
            np.empty_like(keys),
        )
        table.keys[table._hash(keys)] = keys
        return table

    def _hash(self, keys: np.ndarray) -> np.ndarray:
        words = self.bits.view(np.uint64)
        word_ranks = sizes_to_bounds(np.bitwise_count(words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        for level, (start, end) in enumerate(zip(self.levels, self.levels[1:])):
            positions = start + _hash_positions(keys[pending], level, end - start)
            prefix_bits = words[positions >> 6] << (63 - (positions & 63)).view(
                np.uint64
            )
            is_set = prefix_bits >= 1 << 63
            ranks = word_ranks[positions[is_set] >> 6] + np.bitwise_count(
                prefix_bits[is_set]
            )
            slots[pending[is_set]], pending = ranks - 1, pending[~is_set]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot and verify it against the stored key.

        Raises:
            KeyError: If a key is not in the set the hash was built from.
        """
        slots = self._hash(keys)
        is_known = slots >= 0
        is_known[is_known] = self.keys[slots[is_known]] == keys[is_known]
        if not is_known.all():
            raise KeyError(f"{keys[~is_known][0]} is not a key of the perfect hash")
        return slots
