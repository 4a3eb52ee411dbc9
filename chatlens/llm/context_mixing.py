"""Logistic context mixing over the bits of Huffman-coded symbols (Mahoney, 2005).

Each hashed context predicts the next bit from its counts, and one additional predictor uses counts
from the sequence being coded. Their logits are combined in a weighted sum, with the weight set
(gate) selected by the context counts and the bit's depth, and an adaptive probability map (APM)
refines the result. The weights and APM are learned online: each *segment* ("stretch") of symbols is
first coded and then used for an update.

Symbols are expanded into bits one *chunk* ("passage") of a few thousand at a time. Sequences of
similar length share a chunk and their segments are processed in lockstep. Long sequences span
several chunks and carry their weights, APM and adaptive counts from one to the next, so memory use
is independent of sequence length.

Codes are split into four-bit *blocks*. Hashing and sorting are done once per block, and per-bit
data is stored in arrays with four rows and one column per block.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, starmap
from typing import NamedTuple

import numpy as np

from chatlens.llm import batches
from chatlens.llm.words import mix64

_EVIDENCE_LEVELS = [1, 8, 64]
_MAX_COUNT = 255
_BITS_PER_DEPTH = 4
_BITS_PER_BLOCK = 4
_ROWS = np.arange(_BITS_PER_BLOCK, dtype=np.uint8)[:, None]
# Batch sizes chosen so that the arrays for one step fit in the CPU cache.
_SYMBOLS_AT_ONCE, _SYMBOLS_PER_SUM = 2_048, 4_096
_BLOCKS_PER_SORT = 2**21
_LISTED_SYMBOLS = 2**16
_N_GATES = 64
_N_MAP_CELLS = 24
_SMOOTHING = 3.0
_OWN_SMOOTHING_BY_DEPTH = np.float32([8, 8, 2, 0.5])
_OWN_WEIGHT = 0.5
_WEIGHT_DAMPING, _MAP_DAMPING = 150.0, 300.0
_FIRST_STRETCHES = [4, 8, 16, 32, 64, 128]
_STRETCH = 256
_PASSAGE = 4_096
# Process four long sequences in lockstep, each with about a million cells of adaptive counts.
_N_LANES, _CARRIED_BITS = 4, 20
# For up to this many chunks, each adaptive count fits comfortably in 16 bits.
_NARROW_PASSAGES = 4
_TALLY_BITS = _PASSAGE.bit_length()
_MAX_LOGIT = 30
# Multiplicative hashing constant: the odd integer nearest to 2**64 divided by the golden ratio.
_SPREAD = np.uint64(0x9E3779B97F4A7C15).astype(np.int64)


class Contexts(NamedTuple):
    """Context ``hashes``, one array per predictor.

    When a token spans several symbols, ``stems`` identifies the token prefix before each symbol,
    and ``stem_bits`` is the approximate code length of that prefix.
    """

    hashes: list[np.ndarray]
    stems: np.ndarray | int = 0
    stem_bits: np.ndarray | None = None


# Builds contexts from a lag function, which returns the symbols at a lag, or -1 before the start.
ContextFunction = Callable[[Callable[[int], np.ndarray]], Contexts]


class _SymbolChunk(NamedTuple):
    """A chunk of symbols, ordered by segment and then by sequence index (``owners``).

    ``parts`` holds batch offsets; each batch has one full segment from each of a few sequences.
    ``are_continued`` flags the batches in which at least one sequence has a further segment.
    """

    symbols: np.ndarray
    owners: np.ndarray
    parts: np.ndarray
    are_continued: np.ndarray
    contexts: Contexts


class Sequences(NamedTuple):
    """Concatenated symbols, the offsets of each sequence, and the function that builds contexts."""

    symbols: np.ndarray
    bounds: np.ndarray
    rule: ContextFunction

    def groups(self) -> Iterator[np.ndarray]:
        """Yield groups of sequence indices: a few long ones, or short ones using as much memory."""
        lengths = np.diff(self.bounds)
        order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        for bucket in np.split(order, [np.count_nonzero(lengths > _PASSAGE)]):
            sizes = np.minimum(lengths[bucket], _PASSAGE)
            yield from (
                bucket[batch]
                for batch in batches.chunk_slices(sizes, _N_LANES * _PASSAGE)
            )

    def passages(self, group: np.ndarray) -> Iterator[_SymbolChunk]:
        """Yield the chunks of a group in order."""
        starts = self.bounds[group]
        lengths = self.bounds[group + 1] - self.bounds[group]
        for offset in range(0, lengths[0], _PASSAGE):
            edges = np.arange(
                offset, min(offset + _PASSAGE, lengths[0]) + _STRETCH, _STRETCH
            )
            edges = edges if offset else np.union1d(edges, _FIRST_STRETCHES)
            sizes = np.diff(np.minimum(edges[:, None], lengths), axis=0)
            segment_idx, positions = batches.expand_ranges(
                edges[:-1].repeat(len(group)), sizes.ravel()
            )
            seq_idx = _take_unchecked(np.arange(sizes.size) % len(group), segment_idx)
            totals = sizes.sum(axis=1, keepdims=True).clip(1)
            batch_idx = (
                (sizes.cumsum(axis=1) - sizes)
                * -(-totals // _SYMBOLS_AT_ONCE)
                // totals
            )
            is_batch_start = (np.diff(batch_idx, axis=1, prepend=-1) > 0) & (sizes > 0)
            batch_offsets = batches.lengths_to_offsets(sizes.ravel())[
                np.append(is_batch_start, True)
            ]
            has_next = (lengths > edges[1:, None])[is_batch_start]
            yield self._passage(
                starts[seq_idx] + positions, positions, seq_idx, batch_offsets, has_next
            )

    def _passage(
        self, at: np.ndarray, places: np.ndarray, *layout: np.ndarray
    ) -> _SymbolChunk:
        def lag(distance: int) -> np.ndarray:
            symbols = self.symbols.take(at - distance, mode="clip").astype(np.int64)
            symbols[places < distance] = -1
            return symbols

        return _SymbolChunk(lag(0), *layout, self.rule(lag))


class _CodeBlocks(NamedTuple):
    """Each block's symbol index (``which``), code table index (``numbers``) and width in bits.

    ``digits`` holds the block's bits, zero-padded. Its node ids start at its ``bases`` entry.
    """

    which: np.ndarray
    numbers: np.ndarray
    widths: np.ndarray
    digits: np.ndarray
    bases: np.ndarray

    def paths(self) -> np.ndarray:
        """Return ``2 * node + bit`` for each bit, where ``node`` is its index within the block."""
        return (self.digits | 2**_BITS_PER_BLOCK) >> _ROWS[::-1]

    def cut(self, symbol_offsets: np.ndarray) -> Iterator[slice]:
        """Split the blocks into slices at the given symbol offsets."""
        return starmap(
            slice, pairwise(self.which.searchsorted(symbol_offsets).tolist())
        )

    def cut_evenly(self, max_symbols: int) -> Iterator[slice]:
        """Split the blocks into even slices of at most ``max_symbols`` symbols."""
        n_symbols = int(self.which[-1]) + 1
        n_batches = -(-n_symbols // max_symbols)
        return self.cut(np.arange(n_batches + 1) * n_symbols // n_batches)

    def are_real(self) -> np.ndarray:
        """Return a mask that is true for code bits and false for padding."""
        return self.widths > _ROWS


class HuffmanCode(NamedTuple):
    """A Huffman code whose table size depends on the distinct frequencies, not the alphabet size.

    Symbols of equal frequency form power-of-two-sized groups, starting at the symbols ``firsts``.
    A symbol's code, with a leading one bit, is its group's ``prefixes`` entry plus its offset in the
    group. ``bounds`` holds the offsets of each group's steps (one per bit). For each step,
    ``shifts`` is the number of following bits, ``depths`` the number of preceding bits, and
    ``shares`` the probability of a one. ``block_bounds`` holds the offsets of each group's blocks,
    which start at the steps ``block_steps``. ``listed`` is a symbol-to-group lookup table for the
    first symbols, which avoids a binary search.
    """

    firsts: np.ndarray
    prefixes: np.ndarray
    bounds: np.ndarray
    shifts: np.ndarray
    depths: np.ndarray
    shares: np.ndarray
    block_bounds: np.ndarray
    block_steps: np.ndarray
    listed: np.ndarray

    @classmethod
    def of(
        cls, frequencies: np.ndarray, n_symbols: np.ndarray | int = 1
    ) -> HuffmanCode:
        """Build the code for runs of ``n_symbols`` consecutive symbols that share a frequency."""
        group_weights, widths = [], []
        for frequency, n in np.broadcast(frequencies, n_symbols):
            set_bits = [width for width in range(int(n).bit_length()) if n >> width & 1]
            widths += set_bits
            group_weights += [float(frequency) * 2**width for width in set_bits]
        paths = [
            path + [(0, 0.5)] * width
            for path, width in zip(_huffman_paths(group_weights), widths)
        ]
        lengths = np.array([len(path) for path in paths])
        groups, depths = batches.expand_ranges(0, lengths)
        offsets = batches.lengths_to_offsets(1 << np.array(widths))
        return cls(
            offsets[:-1],
            np.int64(
                [int("1" + "".join(str(bit) for bit, _ in path), 2) for path in paths]
            ),
            batches.lengths_to_offsets(lengths),
            lengths[groups] - 1 - depths,
            np.uint8(depths),
            np.float32([p_one for path in paths for _, p_one in path]).clip(
                1e-6, 1 - 1e-6
            ),
            batches.lengths_to_offsets(-(-lengths // _BITS_PER_BLOCK)),
            np.flatnonzero(depths % _BITS_PER_BLOCK == 0),
            np.int32(
                offsets[1:].searchsorted(
                    np.arange(min(offsets[-1], _LISTED_SYMBOLS)), "right"
                )
            ),
        )

    def walk(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode symbols, returning each bit's symbol index, step and ``2 * node + bit``.

        Nodes are numbered in blocks of a few tree levels to improve the locality of table lookups.
        """
        groups = np.searchsorted(self.firsts, symbols, "right") - 1
        starts = self.bounds.take(groups)
        lengths = self.bounds.take(groups + 1) - starts
        symbol_idx = np.arange(len(symbols)).repeat(lengths)
        steps = _take_unchecked(
            starts - batches.lengths_to_offsets(lengths)[:-1], symbol_idx
        )
        steps += np.arange(len(symbol_idx))
        paths = _take_unchecked(
            symbols + (self.prefixes - self.firsts).take(groups), symbol_idx
        )
        paths >>= _take_unchecked(self.shifts, steps)
        n_local_bits = (_take_unchecked(self.depths, steps) & _BITS_PER_BLOCK - 1) + 1
        leading_one = np.uint8(1) << n_local_bits
        local_paths = paths.astype(np.uint8) & leading_one - 1 | leading_one
        paths >>= n_local_bits
        paths <<= _BITS_PER_BLOCK + 1
        paths |= local_paths
        return symbol_idx, steps, paths

    def blocks(self, symbols: np.ndarray) -> _CodeBlocks:
        """Encode symbols into the same bits as :meth:`walk`, packed into blocks."""
        groups = self.listed.take(symbols, mode="clip").astype(np.intp)
        uncached = np.flatnonzero(symbols >= len(self.listed))
        groups[uncached] = self.firsts.searchsorted(symbols[uncached], "right") - 1
        n_blocks = _take_unchecked(np.diff(self.block_bounds), groups)
        symbol_idx = np.arange(len(symbols)).repeat(n_blocks)
        block_ids = _take_unchecked(
            _take_unchecked(self.block_bounds[1:], groups) - n_blocks.cumsum(),
            symbol_idx,
        )
        block_ids += np.arange(len(symbol_idx))
        codes = symbols + _take_unchecked(self.prefixes - self.firsts, groups)
        shifts = _take_unchecked(np.uint8(self.shifts[self.block_steps]), block_ids)
        bases = _take_unchecked(codes << _BITS_PER_BLOCK - 1, symbol_idx)
        bases >>= shifts
        digits = bases.astype(np.uint8) & 2**_BITS_PER_BLOCK - 1
        bases &= -(2**_BITS_PER_BLOCK)
        return _CodeBlocks(
            symbol_idx, block_ids, (shifts + 1).clip(1, _BITS_PER_BLOCK), digits, bases
        )

    def count_into(self, counts: np.ndarray, sequences: Sequences) -> None:
        """Add every bit to ``counts`` in place.

        Each predictor has one row, of power-of-two length, with interleaved counts of zeros and ones.
        """
        n_pairs = counts.shape[1] // 2
        buffers = [[] for _ in counts]
        n_buffered = 0
        key_dtype = np.min_scalar_type((n_pairs << _BITS_PER_BLOCK + 1) - 1)
        for group in sequences.groups():
            for chunk in sequences.passages(group):
                blocks = self.blocks(chunk.symbols)
                full_paths = (
                    blocks.digits | 2**_BITS_PER_BLOCK
                ) >> _BITS_PER_BLOCK - blocks.widths
                for keys, hashes in zip(buffers, chunk.contexts.hashes):
                    cells = _block_start_cells(
                        hashes, blocks.which, blocks.bases, n_pairs
                    )
                    keys.append(
                        cells.astype(key_dtype) << _BITS_PER_BLOCK + 1 | full_paths
                    )
                if (n_buffered := n_buffered + len(full_paths)) >= _BLOCKS_PER_SORT:
                    _accumulate_block_counts(counts, buffers)
                    buffers, n_buffered = [[] for _ in counts], 0
        if n_buffered:
            _accumulate_block_counts(counts, buffers)


class _BitDecisions(NamedTuple):
    """Per-bit targets (1 or -1), prior logits, mixer inputs and weight set indices.

    Padding bits have sign 0, so they contribute no error.
    """

    signs: np.ndarray
    priors: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray


class _BitCounts(NamedTuple):
    """Per-bit counts for a chunk, from the predictors (``pairs``) and the sequence (``own``)."""

    blocks: _CodeBlocks
    pairs: np.ndarray
    own: np.ndarray
    own_smoothing: np.ndarray
    signs: np.ndarray
    gates: np.ndarray


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise counts of zeros and ones to one byte each, scaling large pairs proportionally."""
    pairs = counts.reshape(-1, 2)
    scales = np.maximum(np.maximum(pairs[:, :1], pairs[:, 1:]), _MAX_COUNT)
    return np.uint8(-(-np.int64(pairs) * _MAX_COUNT // scales)).reshape(counts.shape)


@dataclass(frozen=True)
class Predictors:
    """Each predictor's ``counts`` and ``noise``, the typical cell count due to hash collisions.

    ``priors`` holds three context-free values for each bit of every block in ``code``:
    ``1 / P(0)``, ``1 / P(1)`` and the logit of a one.
    """

    code: HuffmanCode
    counts: np.ndarray
    noise: list[float]
    priors: np.ndarray

    @classmethod
    def of(cls, code: HuffmanCode, counts: np.ndarray) -> Predictors:
        """Build from a :meth:`HuffmanCode.count_into` table after :func:`quantise_counts`."""
        noise = [float(np.median(np.uint16(row[::2]) + row[1::2])) for row in counts]
        p_one = code.shares.take(code.block_steps + _ROWS, mode="clip")
        priors = np.stack([1 / (1 - p_one), 1 / p_one, np.log(p_one / (1 - p_one))])
        return cls(code, counts, noise, priors)

    def look_up(
        self, sequences: Sequences, group: np.ndarray, counted: bool = False
    ) -> Iterator[tuple[_SymbolChunk, _BitCounts]]:
        """Yield each chunk of a group with the counts for its bits.

        Set ``counted`` if the sequences are already included in the counts. Each bit's own count
        is then subtracted (leave-one-out) to avoid target leakage.
        """
        max_length = sequences.bounds[group[0] + 1] - sequences.bounds[group[0]]
        adaptive_counts = _AdaptiveCounts(
            len(group), n_passages=-(-max_length // _PASSAGE)
        )
        for chunk in sequences.passages(group):
            contexts = chunk.contexts
            blocks = self.code.blocks(chunk.symbols)
            paths = blocks.paths()
            values = paths & 1
            pairs = self._pairs(contexts, blocks, paths >> 1)
            if counted:
                pairs -= values * np.uint16(255) + 1
            depths = _take_unchecked(
                self.code.depths[self.code.block_steps], blocks.numbers
            )
            if contexts.stem_bits is not None:
                depths = (
                    depths + _take_unchecked(contexts.stem_bits, blocks.which) + _ROWS
                )
            depths = _bucketize(
                depths, range(_BITS_PER_DEPTH, 4 * _BITS_PER_DEPTH, _BITS_PER_DEPTH)
            )
            gates = (
                depths * 16 + self._strength(pairs, 0) * 4 + self._strength(pairs, -1)
            )
            signs = (2 * values.view(np.int8) - 1) * blocks.are_real().view(np.int8)
            history = adaptive_counts.before(chunk, blocks)
            smoothing = _take_unchecked(_OWN_SMOOTHING_BY_DEPTH, depths)
            yield chunk, _BitCounts(blocks, pairs, history, smoothing, signs, gates)

    def predict(self, bit_counts: _BitCounts, batch: slice) -> _BitDecisions:
        """Compute mixer inputs for a batch of blocks: smoothed log-odds relative to the prior."""
        priors = _take_unchecked(self.priors, bit_counts.blocks.numbers[batch])
        pairs = bit_counts.pairs[..., batch]
        counts = np.empty((2, len(pairs) + 1, *pairs.shape[1:]), np.float32)
        counts[0, :-1] = pairs & 255
        counts[1, :-1] = pairs >> 8
        counts[:, -1] = bit_counts.own[..., batch]
        counts *= priors[:2, None]
        counts[:, :-1] += _SMOOTHING
        counts[:, -1] += bit_counts.own_smoothing[..., batch]
        zeros, odds = counts
        odds /= zeros
        signs = np.float32(bit_counts.signs[:, batch])
        gates = bit_counts.gates[:, batch]
        return _BitDecisions(signs, priors[2], np.log(odds, out=odds), gates)

    def _pairs(
        self, contexts: Contexts, blocks: _CodeBlocks, nodes: np.ndarray
    ) -> np.ndarray:
        pairs = np.empty((len(self.counts), *nodes.shape), np.uint16)
        for batch in blocks.cut_evenly(_SYMBOLS_AT_ONCE):
            offsets = np.intp(nodes[:, batch])
            symbol_idx = blocks.which[batch]
            bases = blocks.bases[batch]
            for out, table, hashes in zip(
                pairs, self.counts.view("<u2"), contexts.hashes
            ):
                cells = offsets + _block_start_cells(
                    hashes, symbol_idx, bases, len(table)
                )
                out[:, batch] = table.take(cells, mode="wrap")
        return pairs

    def _strength(self, pairs: np.ndarray, predictor: int) -> np.ndarray:
        noise = self.noise[predictor]
        thresholds = (
            int(np.ceil(noise + n * (1 + noise / 8))) for n in _EVIDENCE_LEVELS
        )
        return _bucketize(
            (pairs[predictor] & 255) + (pairs[predictor] >> 8), thresholds
        )


class _AdaptiveCounts:
    """Running counts of zeros and ones for each sequence, keyed by stem and node.

    Counts are exact within a chunk and are carried between chunks in a hash table.
    """

    def __init__(self, n_sequences: int, n_passages: int):
        self._salts = mix64(np.arange(n_sequences))
        self._n_to_come = n_passages
        self._pair_type = np.uint32 if n_passages <= _NARROW_PASSAGES else np.uint64
        self._carried: np.ndarray | None = None

    def before(self, chunk: _SymbolChunk, blocks: _CodeBlocks) -> np.ndarray:
        """Consume the next chunk and return the counts of zeros and ones preceding each bit."""
        stems = mix64(_take_unchecked(self._salts, chunk.owners) + chunk.contexts.stems)
        keys = (
            _take_unchecked(stems.view(np.int64), blocks.which) + blocks.bases
        ) * _SPREAD
        counts = _preceding_bit_counts(keys, blocks.digits)
        self._n_to_come -= 1
        if self._carried is None and not self._n_to_come:
            return counts
        paths = blocks.paths()
        cells = self._cells(chunk, blocks, paths >> 1)
        dtype = self._pair_type
        count_bits = np.iinfo(self._pair_type).bits // 2
        if self._carried is None:
            self._carried = np.zeros(len(self._salts) << _CARRIED_BITS, dtype)
        else:
            pairs = _take_unchecked(self._carried, cells)
            counts = counts + np.int32([pairs & 2**count_bits - 1, pairs >> count_bits])
        if self._n_to_come:
            increments = blocks.are_real().astype(dtype) << (paths & 1) * count_bits
            np.add.at(self._carried, cells.ravel(), increments.ravel())
        return counts

    def _cells(
        self, chunk: _SymbolChunk, blocks: _CodeBlocks, nodes: np.ndarray
    ) -> np.ndarray:
        """Return the hash table index for each bit.

        Sequences use separate table regions but the same salt, so results do not depend on grouping.
        """
        stems = mix64(self._salts[:1].repeat(len(chunk.owners)) + chunk.contexts.stems)
        keys = (
            _take_unchecked(stems.view(np.int64), blocks.which) + blocks.bases + nodes
        )
        keys *= _SPREAD
        unsigned = keys.view(np.uint64)
        unsigned >>= 64 - _CARRIED_BITS
        keys |= _take_unchecked(chunk.owners << _CARRIED_BITS, blocks.which)
        return keys


@dataclass(frozen=True)
class ContextMixer:
    """The initial mixer ``weights`` and APM ``corrections`` for every sequence.

    If ``adaptive``, each sequence updates its own copy online, so sequences remain independent.
    """

    weights: np.ndarray
    corrections: np.ndarray
    adaptive: bool

    @classmethod
    def untrained(cls, n_predictors: int, adaptive: bool = True) -> ContextMixer:
        """Create a mixer that weights all contexts equally."""
        weights = np.full(
            (n_predictors + 1, _N_GATES), 1 / (n_predictors + 1), np.float32
        )
        weights[-1] = _OWN_WEIGHT
        return cls(weights, np.zeros(_N_MAP_CELLS, np.float32), adaptive)

    @property
    def sums_shape(self) -> tuple[int, ...]:
        """Accumulator shape: a Hessian row and gradient per input and the APM, by gate and cell."""
        return len(self.weights) + 1, len(self.weights) + 2, _N_GATES * _N_MAP_CELLS

    def add_sums(
        self, sums: np.ndarray, predictors: Predictors, sequences: Sequences
    ) -> None:
        """Add the gradient and Hessian of the training sequences' code length to ``sums``."""
        n_inputs = len(self.weights)
        first_gate = self.weights[:, :1]
        weights = first_gate if (self.weights == first_gate).all() else self.weights
        by_gate = np.zeros((_N_GATES, n_inputs + 1, n_inputs))
        by_cell = np.zeros((_N_GATES * _N_MAP_CELLS, n_inputs + 2))
        for group in sequences.groups():
            for _, bit_counts in predictors.look_up(sequences, group, counted=True):
                for batch in bit_counts.blocks.cut_evenly(_SYMBOLS_PER_SUM):
                    bits = predictors.predict(bit_counts, batch)
                    cells, errors, _ = _mix(bits, weights, self.corrections)
                    _accumulate_newton_terms(bits, cells, errors, by_gate, by_cell)
        # Terms that involve only the weights are stored in the first APM cell of each gate.
        sums[:-1, :-2, ::_N_MAP_CELLS] += np.tril(by_gate[:, :-1]).T
        sums[:-1, -1, ::_N_MAP_CELLS] += by_gate[:, -1].T
        sums[:-1, -2] += by_cell.T[:-2]
        sums[-1, -1] += by_cell.T[-2]
        sums[-1, -2] += by_cell.T[-1]

    def improved(self, sums: np.ndarray) -> ContextMixer:
        """Return the mixer after one damped Newton step on the sums from :meth:`add_sums`."""
        n_inputs = len(self.weights)
        n_weights = self.weights.size
        gates, cells = np.divmod(np.arange(sums.shape[-1]), _N_MAP_CELLS)
        param_idx = np.vstack(
            [gates + _N_GATES * np.arange(n_inputs)[:, None], n_weights + cells]
        )
        hessian_upper = np.diag(
            np.repeat([_WEIGHT_DAMPING, _MAP_DAMPING], [n_weights, _N_MAP_CELLS])
        )
        np.add.at(hessian_upper, (param_idx[:, None], param_idx[None]), sums[:, :-1])
        gradient = np.bincount(param_idx.ravel(), sums[:, -1].ravel())
        step = np.float32(
            np.linalg.solve(hessian_upper + np.triu(hessian_upper, 1).T, gradient)
        )
        delta = step[:n_weights].reshape(self.weights.shape)
        # Limit the step: far from the optimum the curvature is small and a full step overshoots.
        weights = self.weights + delta / np.abs(delta).max(axis=0).clip(1)
        corrections = self.corrections + step[n_weights:].clip(-1, 1)
        return replace(self, weights=weights, corrections=corrections)

    def bits(self, predictors: Predictors, sequences: Sequences) -> np.ndarray:
        """Return each sequence's code length in bits, i.e. its negative log2 probability."""
        totals = np.zeros(len(sequences.bounds) - 1)
        for group in sequences.groups():
            weights = np.tile(self.weights[:, None], (len(group), 1))
            corrections = np.tile(self.corrections, (len(group), 1))
            for chunk, bit_counts in predictors.look_up(sequences, group):
                losses = self._costs(
                    predictors, chunk, bit_counts, weights, corrections
                )
                run_starts = batches.run_starts(chunk.owners)
                run_losses = np.add.reduceat(
                    losses, bit_counts.blocks.which.searchsorted(run_starts)
                )
                np.add.at(totals, group[chunk.owners[run_starts]], run_losses)
        return totals / np.log(2)

    def _costs(
        self,
        predictors: Predictors,
        chunk: _SymbolChunk,
        bit_counts: _BitCounts,
        weights: np.ndarray,
        corrections: np.ndarray,
    ) -> np.ndarray:
        """Return each block's log loss in nats, updating per-sequence weights and APM in place."""
        seq_idx = _take_unchecked(chunk.owners, bit_counts.blocks.which)
        losses = np.empty(len(seq_idx))
        for batch, has_next in zip(
            bit_counts.blocks.cut(chunk.parts), chunk.are_continued
        ):
            lanes = slice(seq_idx[batch.start], seq_idx[batch.stop - 1] + 1)
            state = weights[:, lanes].reshape(len(weights), -1), corrections[
                lanes
            ].reshape(-1)
            bits = predictors.predict(bit_counts, batch)
            lane_idx = seq_idx[batch] - lanes.start
            gates = np.intp(bits.gates)
            gates += lane_idx * _N_GATES
            bits = bits._replace(gates=gates)
            cells, errors, inv_probs = _mix(bits, *state, lane_idx * _N_MAP_CELLS)
            np.log(inv_probs, out=inv_probs)
            losses[batch] = np.einsum("ij,ij->j", inv_probs, np.abs(bits.signs))
            # The update is only needed if another segment follows.
            if has_next and self.adaptive:
                _apply_newton_step(bits.inputs, bits.gates, cells, errors, *state)
        return losses


def _take_unchecked(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Index the last axis, skipping the bounds check for indices known to be in range."""
    return values.take(at, axis=-1, mode="wrap")


def _block_start_cells(
    hashes: np.ndarray, symbol_idx: np.ndarray, bases: np.ndarray, size: int
) -> np.ndarray:
    """Return each block's first hash table index. Its nodes are contiguous and may wrap around."""
    cells = _take_unchecked(hashes.view(np.int64), symbol_idx)
    cells += bases
    cells &= size - 1
    return cells


def _accumulate_block_counts(
    counts: np.ndarray, buffers: list[list[np.ndarray]]
) -> None:
    """Add buffered blocks to ``counts``. Each key packs a start cell, a leading one and the bits.

    Sorting first lets identical blocks be aggregated and makes table access sequential.
    """
    for table, key_arrays in zip(counts, buffers):
        keys = np.concatenate(key_arrays)
        keys.sort()
        for batch in np.array_split(keys, len(key_arrays)):
            starts = batches.run_starts(batch)
            distinct = _take_unchecked(batch, starts)
            increments = np.diff(starts, append=len(batch))
            increments = increments.astype(table.dtype.type)
            paths = distinct & 2 ** (_BITS_PER_BLOCK + 1) - 1
            start_cells = (distinct - paths) >> _BITS_PER_BLOCK
            for _ in range(_BITS_PER_BLOCK):
                cells = np.intp((start_cells + paths) & len(table) - 1)
                np.add.at(table, cells, increments * (paths > 1))
                paths >>= 1


def _bucketize(values: np.ndarray, thresholds: Iterable[int]) -> np.ndarray:
    """Return the number of thresholds each value meets or exceeds, for a short threshold list."""
    return sum((values >= threshold).view(np.uint8) for threshold in thresholds)


def _preceding_bit_counts(keys: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Count the zeros and ones at each bit's node in preceding blocks with the same key."""
    counts = np.empty((2, _BITS_PER_BLOCK, len(keys)), np.uint16)
    for row, bit_pair, prefix_keys in (0, digits >> 2, keys), (
        2,
        digits & 3,
        keys + (digits >> 2),
    ):
        packed_counts = _packed_running_counts(prefix_keys, bit_pair)
        by_value = [
            (packed_counts >> _TALLY_BITS * value).astype(np.uint16)
            for value in range(4)
        ]
        high_bit = np.uint16(bit_pair >> 1)
        for bit in (0, 1):
            np.add(by_value[2 * bit], by_value[2 * bit + 1], out=counts[bit, row])
            counts[bit, row + 1] = by_value[bit] + high_bit * (
                by_value[2 + bit] - by_value[bit]
            )
    counts &= 2**_TALLY_BITS - 1
    return counts


def _packed_running_counts(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count earlier occurrences of the values 0 to 3 per key, packed into one integer per item.

    Keys are compared by hash, and ``keys`` is overwritten.
    """
    low_mask = 2 ** (len(keys).bit_length() + 2) - 1
    keys *= _SPREAD
    keys &= ~low_mask
    keys |= np.arange(0, 4 * len(keys), 4, np.int32) | values
    keys.sort()
    positions = keys.astype(np.int32) & low_mask
    keys &= ~low_mask
    boundaries = np.flatnonzero(keys[1:] != keys[:-1])
    increments = np.int64((positions.astype(np.uint8) & 3) * _TALLY_BITS)
    np.left_shift(1, increments, out=increments)
    # Per-key cumulative sum: the global running sum minus its value before each key's first item.
    sums = increments[:-1].cumsum()
    offsets = np.zeros(len(keys) - 1, np.int64)
    offsets[boundaries] = _take_unchecked(sums, boundaries)
    sums -= np.maximum.accumulate(offsets, out=offsets)
    positions >>= 2
    keys[positions[0]], keys[np.intp(positions[1:])] = 0, sums
    return keys


def _mix(
    bits: _BitDecisions,
    weights: np.ndarray,
    corrections: np.ndarray,
    cell_offsets: np.ndarray | None = None,
) -> tuple[np.ndarray, ...]:
    """Return each bit's APM cell, prediction error and the reciprocal of its predicted probability.

    If ``weights`` has a single column, it is shared by all gates.
    """
    if weights.shape[1] == 1:
        logits = (weights.ravel() @ bits.inputs.reshape(len(weights), -1)).reshape(
            bits.signs.shape
        )
    else:
        logits = np.einsum(
            "ijk,ijk->jk", _take_unchecked(weights, bits.gates), bits.inputs
        )
    logits += bits.priors
    cells = 2 * logits
    cells += _N_MAP_CELLS // 2
    cells = np.intp(np.int32(cells.clip(0, _N_MAP_CELLS - 1, out=cells)))
    if cell_offsets is not None:
        cells += cell_offsets
    logits += _take_unchecked(corrections, cells)
    logits *= bits.signs
    logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    errors = np.exp(np.negative(logits, out=logits), out=logits)
    inv_probs = 1 + errors
    errors *= bits.signs
    errors /= inv_probs
    return cells, errors, inv_probs


def _variances(errors: np.ndarray) -> np.ndarray:
    return np.abs(errors) - np.square(errors)


def _accumulate_newton_terms(
    bits: _BitDecisions,
    cells: np.ndarray,
    errors: np.ndarray,
    by_gate: np.ndarray,
    by_cell: np.ndarray,
) -> None:
    """Accumulate the per-bit Newton terms: each input times the variance, the error and the variance.

    ``by_cell`` sums the terms by gate and APM cell. ``by_gate`` sums all but the last term,
    multiplied by each input.
    """
    index_bits = cells.size.bit_length()
    is_padding = bits.signs == 0
    gates = bits.gates + is_padding.view(np.uint8) * _N_GATES
    keys = np.uint32(np.uint16(gates) * _N_MAP_CELLS + np.uint16(cells)).ravel()
    keys <<= index_bits
    keys |= np.arange(len(keys), dtype=np.uint32)
    keys.sort()
    keys = keys[: len(keys) - np.count_nonzero(is_padding)]
    order = np.intp(keys & 2**index_bits - 1)
    keys >>= index_bits
    inputs = _take_unchecked(bits.inputs.reshape(-1, cells.size), order)
    terms = np.empty((len(inputs) + 2, len(keys)), np.float32)
    terms[-2] = _take_unchecked(errors.ravel(), order)
    terms[-1] = _variances(terms[-2])
    np.multiply(inputs, terms[-1], out=terms[:-2])
    starts = batches.run_starts(keys)
    by_cell[keys[starts]] += np.add.reduceat(terms, starts, axis=1).T
    starts = starts[batches.run_starts(keys[starts] // _N_MAP_CELLS)]
    runs = starmap(slice, pairwise([*starts.tolist(), len(keys)]))
    by_gate[keys[starts] // _N_MAP_CELLS] += [
        terms[:-1, run] @ inputs.T[run] for run in runs
    ]


def _apply_newton_step(
    inputs: np.ndarray,
    gates: np.ndarray,
    cells: np.ndarray,
    errors: np.ndarray,
    weights: np.ndarray,
    corrections: np.ndarray,
) -> None:
    """Apply a damped Newton step to the weights and APM in place. ``inputs`` is overwritten."""
    gates = gates.ravel()
    cells = cells.ravel()
    errors = errors.ravel()
    inputs = inputs.reshape(len(inputs), -1)
    variances = _variances(errors)
    curvatures = np.einsum("ij,ij->j", inputs, inputs)
    curvatures *= variances
    inputs *= errors
    for params, keys, terms, damping in (
        (weights, gates, [*inputs, curvatures], _WEIGHT_DAMPING),
        (corrections[None], cells, [errors, variances], _MAP_DAMPING),
    ):
        totals = np.array(
            [np.bincount(keys, values, params.shape[1]) for values in terms]
        )
        params += totals[:-1] / (totals[-1] + damping)


def _huffman_paths(leaf_weights: list[float]) -> list[list[tuple[int, float]]]:
    """Return each leaf's path from the Huffman tree root as ``(bit, probability of a one)`` pairs."""
    heap = [(weight, [leaf]) for leaf, weight in enumerate(leaf_weights)]
    heapq.heapify(heap)
    paths = [[] for _ in heap]
    while len(heap) > 1:
        children = heapq.heappop(heap), heapq.heappop(heap)
        total = children[0][0] + children[1][0]
        for bit, (_, leaves) in enumerate(children):
            step = bit, children[1][0] / total
            for leaf in leaves:
                paths[leaf].insert(0, step)
        heapq.heappush(heap, (total, children[0][1] + children[1][1]))
    return paths
