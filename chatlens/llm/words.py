"""Whitespace tokenization, as column expressions and as NumPy views over a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.llm.batches import (
    lengths_to_offsets,
    texts_to_bytes,
    expand_ranges,
    bytes_to_texts,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_PATTERN = r"[\x20\x09-\x0D]+"

# SplitMix64 constants: the increment, then the (shift, multiplier) pairs.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection on 64-bit integers with full avalanche."""
    values = values.astype(np.uint64) + np.uint64(_GOLDEN_RATIO_64)
    for shift, multiplier in _MIXING_STEPS:
        values ^= values >> shift
        values *= np.uint64(multiplier)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into ``data``, where each text is prefixed by a space.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = False) -> Words:
        """Split texts on whitespace. ``lower`` lowercases ASCII letters only."""
        data, offsets = texts_to_bytes(texts)
        # Pad with trailing spaces so that any word can be read in 8-byte blocks.
        data = np.insert(data, np.append(offsets, np.full(8, len(data))), ord(" "))
        if lower:
            data += (data - ord("A") < 26) * np.uint8(ord("a") - ord("A"))
        is_space = (data == ord(" ")) | (data - ord("\t") <= ord("\r") - ord("\t"))
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(starts, offsets + np.arange(len(offsets))),
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        blocks = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_blocks = (lengths[long_words] - 1) // 8
        word_idx, block_idx = expand_ranges(np.ones_like(long_words), n_tail_blocks)
        block_starts = self.starts[long_words][word_idx] + 8 * block_idx
        tail_blocks = (
            blocks[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(self.ends[long_words][word_idx] - block_starts, 8)
            ]
        )
        tail_blocks += block_idx.astype(np.uint64) * np.uint64(_GOLDEN_RATIO_64)
        hashes[long_words] += np.add.reduceat(
            mix64(tail_blocks), lengths_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(hashes)

    def take(self, indices: np.ndarray | None = None) -> pa.BinaryArray:
        """Return the bytes of the words at ``indices``, or of all words by default."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        indices = np.arange(len(self.starts)) if indices is None else indices
        return bytes_to_texts(self.data, offsets, pa.binary()).take(2 * indices)


class PhraseHashes:
    """Polynomial rolling hashes of word n-grams, each computed in O(1) from prefix sums."""

    def __init__(self, words: Words):
        hashes = words.hashes()
        powers, self._inverse_powers = (
            np.cumprod(np.full(len(hashes), base, np.uint64))
            for base in (_GOLDEN_RATIO_64, pow(_GOLDEN_RATIO_64, -1, 2**64))
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * powers)]
        )

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return signed 64-bit hashes of the n-grams that begin at word indices ``starts``."""
        sums = self._sums[starts + lengths] - self._sums[starts]
        return mix64(sums * self._inverse_powers[starts]).view(np.int64)
