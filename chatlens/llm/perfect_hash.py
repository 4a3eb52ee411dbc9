"""A minimal perfect hash of 128-bit digests (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from __future__ import annotations

import numpy as np

from chatlens.llm.batches import lengths_to_offsets
from chatlens.llm.words import mix64

_BITS_PER_KEY = 2
_MAX_LEVELS = 64


class PerfectHash:
    """Maps ``n`` distinct digests, each a row of two 64-bit integers, to slots 0 to ``n - 1``.

    Each level is a bit array. A digest that hashes to a cell without a collision sets that bit;
    colliding digests move to the next level. A digest's slot is the rank of its bit, i.e. the
    number of set bits before it. ``digests`` stores each slot's digest to verify lookups.
    """

    def __init__(self, digests: np.ndarray):
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []
        colliding = digests
        while len(colliding):
            if len(self._levels) == _MAX_LEVELS:
                raise ValueError("the digests of a perfect hash must be distinct")
            n_words = _BITS_PER_KEY * len(colliding) // 64 + 1
            cells = _cells(colliding, len(self._levels), n_words)
            is_unique = np.bincount(cells, minlength=64 * n_words) == 1
            words = np.packbits(is_unique, bitorder="little").view("<u8")
            ranks = (
                len(digests)
                - len(colliding)
                + lengths_to_offsets(np.bitwise_count(words))
            )
            self._levels.append((words, ranks))
            colliding = colliding[~is_unique[cells]]
        self.digests = np.empty_like(digests)
        self.digests[self._probe(digests)] = digests

    def __len__(self) -> int:
        return len(self.digests)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Return each digest's slot. Unknown digests raise ``KeyError``, never a false positive."""
        slots = self._probe(digests)
        if (slots < 0).any() or (self.digests[slots] != digests).any():
            raise KeyError("a digest is not in the table")
        return slots

    def _probe(self, digests: np.ndarray) -> np.ndarray:
        slots = np.full(len(digests), -1)
        pending = np.arange(len(digests))
        for level, (words, ranks) in enumerate(self._levels):
            word, bit = np.divmod(_cells(digests[pending], level, len(words)), 64)
            prefix_bits = words[word] << (63 - bit).astype(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (ranks[word] + np.bitwise_count(prefix_bits) - 1)[
                is_set
            ]
            pending = pending[~is_set]
        return slots


def _cells(digests: np.ndarray, level: int, n_words: int) -> np.ndarray:
    high, low = digests.astype(np.uint64).T
    mixed = mix64(mix64(high + np.uint64(level)) + low)
    return (mixed % np.uint64(64 * n_words)).astype(np.int64)
