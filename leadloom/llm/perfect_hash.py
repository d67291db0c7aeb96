"""A minimal perfect hash function for distinct 32-byte digests, built in levels (Limasset et al., 2017).

Each level is a bit array twice as long as the number of keys that reach it. A key that hashes to a unique position
sets that bit, and colliding keys move on to the next level. A key's slot is the rank of its bit (the number of set
bits before it), so `n` keys map to exactly the slots 0 to n - 1, using about 3.3 bits per key.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leadloom.llm.texts import sizes_to_offsets, mix64

BITS_PER_KEY = 2
NO_SLOT = -1


def digest_words(digests: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert digests to rows of four 64-bit words."""
    return np.frombuffer(
        b"".join(digests.to_numpy(zero_copy_only=False)), "<u8"
    ).reshape(-1, 4)


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function, stored as the level lengths and their concatenated bit arrays."""

    levels: list[int]
    bits: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function for distinct keys in the format returned by `digest_words`."""
        if len(np.unique(keys.view("V32"))) < len(keys):
            raise ValueError("A perfect hash needs distinct keys")
        levels = []
        while len(keys):
            length = 8 * (BITS_PER_KEY * len(keys) // 8 + 1)
            positions = _bit_positions(keys, len(levels), length)
            levels.append(np.bincount(positions, minlength=length) == 1)
            keys = keys[~levels[-1][positions]]
        return cls(
            [len(level) for level in levels],
            b"".join(np.packbits(level).tobytes() for level in levels),
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key.

        An unknown key maps to `NO_SLOT` or to another key's slot, so slots must store their keys to verify membership.
        """
        bits = np.unpackbits(np.frombuffer(self.bits, np.uint8)).astype(bool)
        ranks = sizes_to_offsets(bits)
        slots = np.full(len(keys), NO_SLOT)
        pending = np.arange(len(keys))
        for level, (start, length) in enumerate(
            zip(sizes_to_offsets(self.levels), self.levels)
        ):
            positions = start + _bit_positions(keys[pending], level, length)
            slots[pending[bits[positions]]] = ranks[positions[bits[positions]]]
            pending = pending[~bits[positions]]
        return slots


def _bit_positions(keys: np.ndarray, level: int, length: int) -> np.ndarray:
    hashes = np.full(len(keys), level, np.uint64)
    for word in keys.T:
        hashes = mix64(mix64(hashes) ^ word)
    return (hashes % np.uint64(length)).astype(np.int64)
