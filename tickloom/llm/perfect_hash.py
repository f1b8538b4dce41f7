"""A minimal perfect hash over 256-bit digests, using just over three bits per key.

See Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive Key Sets" (2017). Keys
are hashed into a bit array, and colliding keys are rehashed into a smaller array at the next level.
A key's slot is the rank of its bit: the number of set bits before it.
"""

from typing import NamedTuple

import numpy as np

_BITS_PER_KEY = 2

# The odd integer closest to 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _hash_to_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    hashes = np.full(len(keys), level + 1, np.uint64) * _MULTIPLIER
    for word in keys.T:
        hashes = (hashes ^ word) * _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return ((hashes * _MULTIPLIER) >> np.uint64(32)).astype(np.int64) % size


class PerfectHash(NamedTuple):
    """Maps n distinct keys, each a row of four 64-bit words, to slots 0 to n - 1."""

    level_sizes: list[int]
    level_bits: bytes

    @classmethod
    def over(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash. The keys must be distinct."""
        sizes, bits = [], np.zeros(0, bool)
        while len(keys):
            size = _BITS_PER_KEY * len(keys)
            positions = _hash_to_positions(keys, len(sizes), size)
            has_single_key = np.bincount(positions, minlength=size) == 1
            sizes = [*sizes, size]
            bits = np.concatenate([bits, has_single_key])
            keys = keys[~has_single_key[positions]]
        return cls(sizes, np.packbits(bits).tobytes())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. Unknown keys return -1 or another key's slot, so callers must compare the keys."""
        bits = np.unpackbits(np.frombuffer(self.level_bits, np.uint8)).astype(bool)
        ranks = np.cumsum(bits) - 1
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            positions = level_offset + _hash_to_positions(keys[unresolved], level, size)
            found = bits[positions]
            slots[unresolved[found]] = ranks[positions[found]]
            unresolved = unresolved[~found]
            level_offset = level_offset + size
        return slots
