"""Run-length encoded bitmaps that mark which lines of a text to keep.

A bitmap stores the lengths of alternating runs of kept and dropped lines, starting with a kept run.
Each length is a varint: seven bits per byte, least significant first, with the continuation bit set
on all but the last byte. Lines after the last run are kept, so an empty bitmap keeps every line.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chatlens.functions.arrow import list_offsets
from chatlens.llm.batches import (
    lengths_to_offsets,
    texts_to_bytes,
    expand_ranges,
    to_list_column,
    bytes_to_texts,
)

_BITS, _MORE = 7, 128


def encode(dropped: pa.Array) -> pa.Array:
    """Encode each ascending list of dropped line positions as a bitmap."""
    positions = dropped.flatten().to_numpy().astype(np.int64)
    offsets = list_offsets(dropped)
    is_first = np.isin(np.arange(len(positions)), offsets)
    n_kept = positions - np.where(is_first, 0, np.roll(positions, 1) + 1)
    run_starts = np.flatnonzero(is_first | (n_kept > 0))
    run_lengths = np.stack(
        [n_kept[run_starts], np.diff(run_starts, append=len(positions))], axis=1
    ).ravel()
    n_bytes = 1 + sum(run_lengths >> shift > 0 for shift in range(_BITS, 32, _BITS))
    run_idx, byte_idx = expand_ranges(0, n_bytes)
    data = (run_lengths[run_idx] >> _BITS * byte_idx) % _MORE + _MORE * (
        byte_idx < n_bytes[run_idx] - 1
    )
    byte_offsets = lengths_to_offsets(n_bytes)[2 * np.searchsorted(run_starts, offsets)]
    return bytes_to_texts(data.astype(np.uint8), byte_offsets, pa.binary())


def decode(bitmaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitmap index and position of every dropped line. A null bitmap drops nothing."""
    data, byte_offsets = texts_to_bytes(bitmaps)
    varint_ends = np.flatnonzero(data < _MORE)
    run_idx, byte_idx = expand_ranges(0, np.diff(varint_ends, prepend=-1))
    run_lengths = np.bincount(
        run_idx, np.int64(data % _MORE) << _BITS * byte_idx
    ).astype(np.int64)
    run_offsets = np.searchsorted(varint_ends, byte_offsets)
    line_offsets = lengths_to_offsets(run_lengths)
    bitmap_idx = np.repeat(np.arange(len(bitmaps)), np.diff(run_offsets) // 2)
    drop_run_idx, positions = expand_ranges(
        line_offsets[1::2] - line_offsets[run_offsets[bitmap_idx]], run_lengths[1::2]
    )
    return bitmap_idx[drop_run_idx], positions


def kept_lines(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    """Return each text with the lines dropped by its bitmap removed."""
    lines = pc.split_pattern(texts, "\n")
    offsets, (text_idx, positions) = list_offsets(lines), decode(bitmaps)
    keep_mask = np.ones(offsets[-1], bool)
    keep_mask[offsets[text_idx] + positions] = False
    filtered = to_list_column(
        lines.flatten().filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]
    )
    return pc.binary_join(filtered, pa.scalar("\n", texts.type))
