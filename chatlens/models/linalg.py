"""Arrow/NumPy conversions, sparse matrix operations and distributed sums of fixed-size arrays."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chatlens.session import task_count

_STRIPE_SIZE = 2**16
_STRIPE_SCHEMA = "stripe int, cells binary, sums binary"
_BLOCK_ROWS = 256
_DENSE_BLOCK_ROWS = 2_048
_SMALL_RESULT_CELLS = 2**18


class SparseRows(NamedTuple):
    """A CSR-like batch of sparse vectors: row lengths plus flattened column indices and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def from_arrow(cls, columns: pa.ListArray, values: pa.ListArray) -> SparseRows:
        """Create a view over parallel Arrow list arrays of column indices and values."""
        lengths = columns.value_lengths().to_numpy()
        return cls(lengths, columns.flatten().to_numpy(), values.flatten().to_numpy())

    @classmethod
    def from_entries(
        cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        """Build a batch from coordinate (COO) entries in any order."""
        order = np.argsort(rows, kind="stable")
        return cls(np.bincount(rows), columns[order], values[order])

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix. Identical rows produce bitwise-identical results."""
        longest_first = np.argsort(-self.lengths, kind="stable")
        starts = np.cumsum(self.lengths) - self.lengths
        product = np.zeros((len(starts), dense.shape[1]), dense.dtype)
        for block_start in range(0, len(starts), _BLOCK_ROWS):
            rows = longest_first[block_start : block_start + _BLOCK_ROWS]
            sums, row_starts = product[rows], starts[rows]
            active_row_counts = len(rows) - np.cumsum(np.bincount(self.lengths[rows]))
            for offset, n_rows in enumerate(active_row_counts[:-1]):
                idx = row_starts[:n_rows] + offset
                sums[:n_rows] += self.values[idx, None] * dense[self.columns[idx]]
            product[rows] = sums
        return product

    def add_half_gram(self, half_gram: np.ndarray) -> None:
        """Update ``half_gram`` in place, adding this batch's Gram matrix to ``half_gram + half_gram.T``.

        Short rows are accumulated entry by entry; long rows are faster to multiply as dense blocks.
        """
        width = len(half_gram)
        ends = np.cumsum(self.lengths)
        is_long = self.lengths > width // 16
        row_end = np.repeat(ends, self.lengths)
        idx = np.flatnonzero(np.repeat(~is_long, self.lengths))
        for offset in range(self.lengths[~is_long].max(initial=0)):
            idx = idx[idx + offset < row_end[idx]]
            products = (
                self.values[idx] * self.values[idx + offset] * (1 if offset else 0.5)
            )
            np.add.at(
                half_gram.reshape(-1),
                self.columns[idx] * width + self.columns[idx + offset],
                products,
            )
        long_rows = np.flatnonzero(is_long)
        for block_start in range(0, len(long_rows), _DENSE_BLOCK_ROWS):
            rows = long_rows[block_start : block_start + _DENSE_BLOCK_ROWS]
            block = np.zeros((len(rows), width))
            for dense_row, row in zip(block, rows):
                entries = slice(ends[row] - self.lengths[row], ends[row])
                dense_row[self.columns[entries]] = self.values[entries]
            gram = block.T @ block
            half_gram += np.triu(gram, 1) + np.diag(gram.diagonal() / 2)


def to_matrix(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), len(vectors[0]))


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def sum_over_partitions(
    df: DataFrame,
    add_batch: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Accumulate every batch of ``df`` into an array of ``shape`` using ``add_batch``.

    Each task keeps one accumulator. Unless their combined size is small, their non-zero cells are
    shuffled in fixed-size stripes and summed on the executors, so the driver collects only one array.
    """
    n_stripes = math.ceil(math.prod(shape) / _STRIPE_SIZE)

    def serialize_stripes(
        stripes: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        for stripe_id, sums in stripes:
            indices = np.flatnonzero(sums).astype(np.uint16)
            if len(indices):
                columns = [
                    np.int32([stripe_id]),
                    [indices.tobytes()],
                    [sums[indices].tobytes()],
                ]
                yield pa.record_batch(columns, ["stripe", "cells", "sums"])

    def merge_stripes(serialized_rows: Iterable, accumulator) -> None:
        for row in serialized_rows:
            indices = np.frombuffer(row["cells"], np.uint16)
            accumulator[row["stripe"]][indices] += np.frombuffer(row["sums"])

    def create_accumulator() -> tuple[np.ndarray, np.ndarray]:
        stripes = np.zeros((n_stripes, _STRIPE_SIZE))
        return stripes, stripes.reshape(-1)[: math.prod(shape)].reshape(shape)

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes, total = create_accumulator()
        for batch in batches:
            add_batch(batch, total)
        yield from serialize_stripes(enumerate(stripes))

    def reduce_stripes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stripes = defaultdict(lambda: np.zeros(_STRIPE_SIZE))
        for batch in batches:
            merge_stripes(batch.to_pylist(), stripes)
        yield from serialize_stripes(stripes.items())

    n_tasks = task_count(df.sparkSession)
    partial_sums = df.coalesce(n_tasks).mapInArrow(sum_partition, _STRIPE_SCHEMA)
    if n_tasks * math.prod(shape) > _SMALL_RESULT_CELLS:
        by_stripe = partial_sums.repartitionById(min(n_tasks, n_stripes), "stripe")
        partial_sums = by_stripe.mapInArrow(reduce_stripes, _STRIPE_SCHEMA)
    stripes, total = create_accumulator()
    merge_stripes(partial_sums.collect(), stripes)
    return total


def gram_matrix(vectors: DataFrame, width: int) -> np.ndarray:
    """Compute ``A.T @ A``, where the rows of ``A`` are the sparse vectors in ``indices`` and ``values``."""

    def add_batch(batch: pa.RecordBatch, half_gram: np.ndarray) -> None:
        SparseRows.from_arrow(batch["indices"], batch["values"]).add_half_gram(
            half_gram
        )

    half_gram = sum_over_partitions(
        vectors.select("indices", "values"), add_batch, (width, width)
    )
    return half_gram + half_gram.T
