"""Finite-state machines for byte-level BPE: token encoding and streaming UTF-8 decoding."""

from __future__ import annotations

import math
from array import array
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from chatlens.llm.batches import (
    lengths_to_offsets,
    texts_to_bytes,
    expand_ranges,
    to_list_column,
)

_NO_MERGE = 2**62
_END_OF_INPUT = 256
_FEW_PIECES, _SINGLE_STEPS = 64, 1_024

# Input positions read, the arc taken at each, and the index of each piece's last step.
_Steps = tuple[np.ndarray, np.ndarray, np.ndarray]


class BoundedCache(dict):
    """A dict that computes missing values and clears itself once it holds ``limit`` entries."""

    def __init__(self, compute: Callable, limit: float = math.inf):
        super().__init__()
        self._compute, self._limit = compute, limit

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class PackedArcs(NamedTuple):
    """A transducer's cached states and arcs, packed into flat arrays (about 40 bytes per arc)."""

    pending: pa.Array
    keys: np.ndarray
    targets: array
    ids: array
    id_bounds: array


class MergeTransducer:
    """A byte-at-a-time transducer that emits the same tokens as rank-based BPE merging.

    A token sequence is a valid BPE encoding if and only if every adjacent pair is (Berglund and van
    der Merwe, 2023). The merges therefore define a non-deterministic transducer that guesses where
    the current token starts. It is determinised lazily: a state is the bytes read but not yet
    emitted, and arcs are built on first use. An arc emits the tokens shared by all remaining
    candidates, so lookahead is bounded by the vocabulary rather than the text. States and arcs are
    reset once there are more than ``max_arcs`` arcs. Pass ``cached_arcs`` to reuse earlier arcs.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        max_arcs: int,
        cached_arcs: PackedArcs | None = None,
    ):
        self._ranks, self._max_arcs = ranks, max_arcs
        self._alone = {token: (token,) for token in ranks}
        self._unfinished = {token[:n] for token in ranks for n in range(len(token))}
        self._paths = BoundedCache(self._build_path, max_arcs // 3)
        self._may_follow = BoundedCache(self._stay_apart, max_arcs // 2)
        self._states, self._arcs = BoundedCache(self._build_state), BoundedCache(
            self._build_arc
        )
        self._start_afresh()
        if cached_arcs:
            self._pending = cached_arcs.pending.to_pylist()
            self._states.update(zip(self._pending, range(len(self._pending))))
            self._arcs.update(
                zip(cached_arcs.keys.tolist(), range(len(cached_arcs.keys)))
            )
            self._targets = cached_arcs.targets
            self._ids = cached_arcs.ids
            self._id_bounds = cached_arcs.id_bounds

    def encode(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece, advancing all pieces in lockstep."""
        data, offsets = texts_to_bytes(pieces)
        inputs = np.insert(data.astype(np.int16), offsets[1:], _END_OF_INPUT)
        offsets = offsets + np.arange(len(offsets))
        positions, arcs, emitted = [], [], []
        cursors, states = offsets[:-1], np.zeros(len(pieces), np.int64)
        while len(cursors):
            if len(self._arcs) > self._max_arcs:
                emitted.append(self._output(positions, arcs))
                pending = [self._pending[state] for state in states]
                self._start_afresh()
                positions, arcs, states = (
                    [],
                    [],
                    np.array([self._states[buffer] for buffer in pending]),
                )
            step = (
                self._step_together if len(cursors) > _FEW_PIECES else self._step_singly
            )
            step_positions, step_arcs, last_idx = step(inputs, cursors, states)
            positions.append(step_positions)
            arcs.append(step_arcs)
            last_idx = last_idx[inputs[step_positions[last_idx]] != _END_OF_INPUT]
            cursors, states = (
                step_positions[last_idx] + 1,
                np.frombuffer(self._targets, np.int64)[step_arcs[last_idx]],
            )
        positions, ids = map(
            np.concatenate, zip(*emitted, self._output(positions, arcs))
        )
        order = np.argsort(positions, kind="stable")
        return to_list_column(ids[order], np.searchsorted(positions[order], offsets))

    def close(self) -> PackedArcs:
        """Return the packed arcs and drop the caches, whose reference cycles would delay cleanup."""
        keys = np.fromiter(self._arcs, np.int64, len(self._arcs))
        pending = pa.array(self._pending, pa.binary())
        packed = PackedArcs(pending, keys, self._targets, self._ids, self._id_bounds)
        vars(self).clear()
        return packed

    def _step_together(
        self, inputs: np.ndarray, cursors: np.ndarray, states: np.ndarray
    ) -> _Steps:
        """Advance every piece by one byte, looking up each distinct arc only once."""
        codes, keys = pd.factorize(states * (_END_OF_INPUT + 1) + inputs[cursors])
        arcs = np.fromiter(
            map(self._arcs.__getitem__, keys.tolist()), np.int64, len(keys)
        )
        return cursors, arcs[codes], np.arange(len(cursors))

    def _step_singly(
        self, inputs: np.ndarray, cursors: np.ndarray, states: np.ndarray
    ) -> _Steps:
        """Advance each piece by many bytes, when too few remain to benefit from vectorisation."""
        arcs, ends = [], []
        for start, state in zip(cursors.tolist(), states.tolist()):
            for symbol in inputs[start : start + _SINGLE_STEPS].tolist():
                arcs.append(self._arcs[state * (_END_OF_INPUT + 1) + symbol])
                state = self._targets[arcs[-1]]
                if symbol == _END_OF_INPUT:
                    break
            ends.append(len(arcs))
        return (
            expand_ranges(cursors, np.diff(ends, prepend=0))[1],
            np.array(arcs),
            np.array(ends) - 1,
        )

    def _output(self, positions: list, arcs: list) -> tuple[np.ndarray, np.ndarray]:
        """Return the input position and id of each token emitted by ``arcs``."""
        positions, arcs = (
            np.concatenate([np.zeros(0, np.int64), *parts])
            for parts in (positions, arcs)
        )
        offsets = np.frombuffer(self._id_bounds, np.int64)
        step_idx, token_idx = expand_ranges(
            offsets[arcs], offsets[arcs + 1] - offsets[arcs]
        )
        return positions[step_idx], np.frombuffer(self._ids, np.int32)[token_idx]

    def _start_afresh(self) -> None:
        """Reset states and arcs. Ids follow creation order, and state 0 has no pending bytes."""
        self._states.clear()
        self._arcs.clear()
        self._pending, self._states[b""] = [b""], 0
        self._targets, self._ids, self._id_bounds = (
            array("q"),
            array("i"),
            array("q", [0]),
        )

    def _build_state(self, pending: bytes) -> int:
        self._pending.append(pending)
        return len(self._pending) - 1

    def _build_arc(self, key: int) -> int:
        state, symbol = divmod(key, _END_OF_INPUT + 1)
        pending = self._pending[state] + (
            b"" if symbol == _END_OF_INPUT else bytes([symbol])
        )
        for token in self._paths[pending]:
            if symbol != _END_OF_INPUT and not self._is_settled(token, pending):
                break
            self._ids.append(self._ranks[token])
            pending = pending[len(token) :]
        self._id_bounds.append(len(self._ids))
        self._targets.append(self._states[pending])
        return len(self._targets) - 1

    def _is_settled(self, first_token: bytes, pending: bytes) -> bool:
        """Check that ``first_token`` stays first for every possible start of an incomplete token."""
        for start in range(len(pending)):
            if pending[start:] in self._unfinished and self._paths[pending[:start]][
                :1
            ] != (first_token,):
                return False
        return True

    def _build_path(self, data: bytes) -> tuple[bytes, ...]:
        """Return the unique valid token sequence that encodes ``data``."""
        for start in range(len(data)):
            if suffix := self._alone.get(data[start:]):
                path = self._paths[data[:start]] + suffix
                if self._may_follow[path[-2:]]:
                    return path
        return ()

    def _stay_apart(self, tokens: tuple[bytes, ...]) -> bool:
        """Check that BPE-encoding the bytes of one or two tokens reproduces those tokens."""
        data, get_rank = b"".join(tokens), self._ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pair_ranks = [
            get_rank(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)
        ]
        while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
            i = pair_ranks.index(min_rank)
            parts[i] += parts.pop(i + 1)
            del pair_ranks[i]
            for j in range(max(i - 1, 0), min(i + 1, len(pair_ranks))):
                pair_ranks[j] = get_rank(parts[j] + parts[j + 1], _NO_MERGE)
        return tuple(parts) == tokens


_READY_STATE = 0
# Well-formed UTF-8 (Unicode, table 3-7). Each lead byte range selects a state. Each state accepts
# a range of continuation bytes and transitions to the next state.
_LEAD_BYTE_RANGES = (
    (0xC2, 0xDF, 1),
    (0xE0, 0xE0, 4),
    (0xE1, 0xEC, 2),
    (0xED, 0xED, 5),
    (0xEE, 0xEF, 2),
    (0xF0, 0xF0, 6),
    (0xF1, 0xF3, 3),
    (0xF4, 0xF4, 7),
)
_CONTINUATION_BYTE_RANGES = {
    1: (0x80, 0xBF, _READY_STATE),
    2: (0x80, 0xBF, 1),
    3: (0x80, 0xBF, 2),
    4: (0xA0, 0xBF, 1),
    5: (0x80, 0x9F, 1),
    6: (0x90, 0xBF, 2),
    7: (0x80, 0x8F, 2),
}
_REPLACEMENT_BYTES = np.frombuffer("\N{REPLACEMENT CHARACTER}".encode(), np.uint8)


class Utf8StreamDecoder:
    """Incrementally converts multiple byte streams to well-formed UTF-8.

    An incomplete character at the end of a chunk is buffered until the next chunk arrives.
    Each ill-formed sequence is replaced with a single U+FFFD.
    """

    def __init__(self, n_streams: int):
        self._next = np.zeros((len(_CONTINUATION_BYTE_RANGES) + 1, 256), np.uint8)
        self._continues = np.zeros(self._next.shape, bool)
        for low, high, state in _LEAD_BYTE_RANGES:
            self._next[:, low : high + 1] = state
        for state, (low, high, next_state) in _CONTINUATION_BYTE_RANGES.items():
            self._next[state, low : high + 1] = next_state
            self._continues[state, low : high + 1] = True
        self._held = np.zeros(0, np.uint8)
        self._n_held = np.zeros(n_streams, np.int64)

    def feed(
        self, data: np.ndarray, offsets: np.ndarray, final: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Decode the next chunk of each stream. Input and output are flat bytes plus offsets."""
        data = np.insert(data, np.repeat(offsets[:-1], self._n_held), self._held)
        offsets = offsets + lengths_to_offsets(self._n_held)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True

        # ASCII always resets to the ready state, and a state depends on at most three prior bytes.
        positions = np.flatnonzero(data >= 0x80)
        non_ascii = data[positions]
        is_adjacent = (np.diff(positions, prepend=-2) == 1) & ~is_boundary[positions]
        next_states = np.full(len(positions), _READY_STATE, np.uint8)
        for _ in range(4):
            prev_states = np.where(is_adjacent, np.roll(next_states, 1), _READY_STATE)
            next_states = self._next[prev_states, non_ascii]
        starts = np.flatnonzero(~self._continues[prev_states, non_ascii])
        lengths = np.diff(starts, append=len(positions))
        is_incomplete = next_states[starts + lengths - 1] != _READY_STATE
        is_buffered = (
            is_incomplete & is_boundary[positions[starts] + lengths] & (not final)
        )
        is_invalid = (is_incomplete | (lengths == 1)) & ~is_buffered

        buffered_idx = positions[np.repeat(is_buffered, lengths)]
        self._held, self._n_held = data[buffered_idx], np.diff(
            np.searchsorted(buffered_idx, offsets)
        )
        drop_idx = positions[np.repeat(is_buffered | is_invalid, lengths)]
        error_idx = positions[starts[is_invalid]]
        insert_idx = np.repeat(
            error_idx - np.searchsorted(drop_idx, error_idx), len(_REPLACEMENT_BYTES)
        )
        text = np.insert(
            np.delete(data, drop_idx),
            insert_idx,
            np.tile(_REPLACEMENT_BYTES, len(error_idx)),
        )
        shifts = len(_REPLACEMENT_BYTES) * np.searchsorted(
            error_idx, offsets
        ) - np.searchsorted(drop_idx, offsets)
        return text, offsets + shifts
