"""FM-index for one shard of passages: a Burrows-Wheeler transform stored in a wavelet tree.

See Ferragina and Manzini (2000) for backward search, and Ohlebusch, Gog and Kügel (2010) for
matching statistics. Every step is vectorized over all passages in the shard.
"""

from __future__ import annotations

import numpy as np

from chatlens.llm.batches import lengths_to_offsets

END_SYMBOL = 0


class RankBitVector:
    """A packed bit vector that supports rank queries."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(self._words[word_idx] & mask)


class WaveletTree:
    """Stores a sequence in about its entropy in bits. Each of the symbols 0, 1, ... must occur.

    Nodes are balanced by symbol frequency rather than alphabet size, so frequent symbols are close
    to the root.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        low = np.array([0])
        high = np.array([len(self.smaller) - 1])
        levels, n_nodes = [], 0
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            medians = np.searchsorted(self.smaller, self.smaller[low] + sizes // 2)
            splits = np.clip(medians, low + 1, high - 1)
            bits = sequence >= np.repeat(splits.astype(sequence.dtype), sizes)
            low = np.concatenate([low, splits])
            high = np.concatenate([splits, high])
            is_internal = high - low > 1
            n_nodes += len(sizes)
            children = (
                np.where(is_internal, n_nodes + np.cumsum(is_internal) - 1, -1)
                .reshape(2, -1)
                .T
            )
            levels.append((bits, sizes, splits, children.ravel()))
            sequence = np.concatenate(
                [sequence.compress(~bits), sequence.compress(bits)]
            )
            sequence = sequence[
                np.repeat(is_internal, self.smaller[high] - self.smaller[low])
            ]
            low, high = low[is_internal], high[is_internal]
        bits, sizes, self._splits, self._children = map(np.concatenate, zip(*levels))
        self.n_bits = len(bits)
        self._bits = RankBitVector(bits)
        self._starts = lengths_to_offsets(sizes)
        self._ones_before = self._bits.rank(self._starts)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before the positions in its column of ``positions``."""
        ranks = np.empty_like(positions)
        query_idx = np.arange(len(symbols))
        node = np.zeros(len(symbols), np.int64)
        while len(query_idx):
            ones = (
                self._bits.rank(self._starts[node] + positions)
                - self._ones_before[node]
            )
            is_right = symbols >= self._splits[node]
            positions = np.where(is_right, ones, positions - ones)
            node = self._children[2 * node + is_right]
            if len(done := np.flatnonzero(node < 0)):
                ranks[:, query_idx[done]] = positions[:, done]
                active = np.flatnonzero(node >= 0)
                query_idx = query_idx[active]
                node = node[active]
                symbols = symbols[active]
                positions = positions.take(active, axis=1)
        return ranks


class FMIndex:
    """Finds the longest substring matches in a set of passages, without storing their text.

    Passages are sequences of the symbols 1, 2, ..., all of which must occur, and each passage is
    terminated by ``END_SYMBOL``. ``is_duplicated`` marks the positions of passages that represent
    two or more identical copies.
    """

    def __init__(self, symbols: np.ndarray, is_duplicated: np.ndarray):
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(symbols)
        self._preceding = WaveletTree(symbols[suffix_array - 1])
        self._doubled = RankBitVector(is_duplicated[suffix_array])
        next_smaller = len(symbols) - _previous_smaller(self._shared[::-1])[::-1]
        self._enclosing = np.stack([_previous_smaller(self._shared), next_smaller])

    def matching_statistics(
        self, symbols: np.ndarray, repeated: bool = False
    ) -> np.ndarray:
        """Return the length of the longest indexed substring that starts at each position.

        With ``repeated``, the substring must occur at least twice, which for an indexed passage
        means that it also occurs elsewhere. Matches are extended to the left by backward search.
        When that fails, the match is truncated on the right until its suffix array interval
        widens, and the extension is retried.
        """
        lengths = np.zeros(len(symbols), np.int64)
        cursor = np.flatnonzero(symbols == END_SYMBOL) - 1
        intervals = np.repeat([[0], [len(self._shared) - 1]], len(cursor), axis=1)
        match_len = np.zeros(len(cursor), np.int64)
        while len(active := np.flatnonzero(symbols[cursor] != END_SYMBOL)):
            cursor = cursor[active]
            match_len = match_len[active]
            intervals = intervals.take(active, axis=1)
            symbol = symbols[cursor]
            extended = self._preceding.smaller[symbol] + self._preceding.rank(
                symbol, intervals
            )
            start, end = extended + self._doubled.rank(extended)
            found = end - start > repeated
            lcp = self._shared[intervals]
            parents = self._enclosing[:, np.where(lcp[0] >= lcp[1], *intervals)]
            should_advance = found | (match_len == 0)
            intervals = np.where(found, extended, parents)
            lengths[cursor] = match_len = np.where(
                found, match_len + 1, lcp.max(axis=0)
            )
            cursor = cursor - should_advance
        return lengths


def _build_suffix_and_lcp_arrays(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, and its LCP array zero-padded at both ends."""
    n = len(symbols)
    is_end = symbols == END_SYMBOL
    # Give each terminator a unique rank so that comparisons never cross a passage boundary.
    ranks = [
        np.where(is_end, np.cumsum(is_end) - 1, symbols + is_end.sum() - 1).astype(
            np.int32
        )
    ]
    while ranks[-1].max() < n - 1:
        pairs = ranks[-1].astype(np.int64) * n + np.roll(
            ranks[-1], -(2 ** (len(ranks) - 1))
        )
        ranks.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    suffix_array = np.empty(n, np.int64)
    suffix_array[ranks.pop()] = np.arange(n)
    lcp = np.zeros(n - 1, np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        lcp += (
            rank[suffix_array[:-1] + lcp] == rank[suffix_array[1:] + lcp]
        ) * 2**level
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each previous smaller value, or 0 for zeros. ``values[0]`` must be 0."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
