"""Size-bounded chunking of Arrow batches, and offset arithmetic on flattened arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 * 2**20
CHUNK_ROWS = 2_048


def chunk_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices that exceed ``target_size`` by at most one item."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [*run_starts(offsets // target_size), len(sizes)]
    return (
        slice(int(start), int(stop)) for start, stop in zip(boundaries, boundaries[1:])
    )


def text_chunk_slices(
    texts: pa.Array, target_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return row slices of ``texts``, each of about ``target_bytes`` and a bounded row count."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    return chunk_slices(np.maximum(lengths, target_bytes // CHUNK_ROWS), target_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``target_bytes`` of data in the ``text`` column."""
    for batch in batches:
        for row_slice in text_chunk_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, n_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input grouped by ``key`` to about ``n_rows`` per batch without splitting a group."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += len(batch)
        if n_buffered > n_rows:
            combined = pa.concat_batches(buffered)
            group_starts = run_starts(combined[key].to_numpy())
            for group_slice in chunk_slices(np.diff(group_starts), n_rows):
                yield combined[
                    group_starts[group_slice.start] : group_starts[group_slice.stop]
                ]
            buffered = [combined[group_starts[-1] :]]
            n_buffered = len(combined) - group_starts[-1]
    if n_buffered:
        yield pa.concat_batches(buffered)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range index and the value of each element."""
    range_ids = np.repeat(np.arange(len(lengths)), lengths)
    return range_ids, (starts - lengths_to_offsets(lengths)[:-1])[
        range_ids
    ] + np.arange(len(range_ids))


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType | None = None
) -> pa.Array:
    """Invert :func:`texts_to_bytes`, returning strings unless ``data_type`` is the binary type."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type or pa.string(), len(offsets) - 1, buffers)


def to_list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat ``values``, with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def spanning_forest_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to at most one outgoing edge per node, preserving its connected components."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]
