"""Minimal perfect hash over distinct digests, in numpy.

Digests fall into a row of bits; those that fall alone set theirs and are
done, the others go on to the next, smaller row. The number of set bits
before a digest's own is its slot: n digests fill the slots 0 to n-1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

ROOM = 1.6  # bits for each digest that enters a row


def _mixed(digests: np.ndarray, level: int) -> np.ndarray:
    """64 bits of each digest (rows of unsigned 64-bit numbers), other ones on every level."""
    odd = np.random.default_rng(level).integers(0, 1 << 63, digests.shape[1], np.uint64) * np.uint64(2) + np.uint64(1)
    h = (digests * odd).sum(1, dtype=np.uint64)
    return (h ^ (h >> np.uint64(31))) * odd[0] >> np.uint64(8)


@dataclass
class PerfectHash:
    sizes: np.ndarray  # bits in each row
    bits: np.ndarray  # all rows, one after the other

    @classmethod
    def of(cls, digests: np.ndarray) -> PerfectHash:
        """``digests``: distinct rows of unsigned 64-bit numbers."""
        rows = []
        while len(digests):
            size = int(len(digests) * ROOM) + 8
            at = (_mixed(digests, len(rows)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            rows.append(alone)
            digests = digests[~alone[at]]
        return cls(np.array([len(r) for r in rows], np.int64), np.concatenate([np.zeros(0, bool), *rows]))

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest. One that was not hashed gets -1 or the slot of another."""
        out = np.full(len(digests), -1)
        rank = np.cumsum(self.bits) - 1
        left, start = np.arange(len(digests)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = start + (_mixed(digests[left], level) % np.uint64(size)).astype(np.int64)
            own = self.bits[at]
            out[left[own]] = rank[at[own]]
            left, start = left[~own], start + size
        return out

    def packed(self) -> bytes:
        return np.packbits(self.bits).tobytes()

    @classmethod
    def unpacked(cls, sizes: np.ndarray, packed: bytes) -> PerfectHash:
        return cls(sizes, np.unpackbits(np.frombuffer(packed, np.uint8), count=int(sizes.sum())).astype(bool))
