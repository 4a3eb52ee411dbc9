"""Exact top-k inner product search on a bit-sliced index.

Each bit of each quantised component is stored as one bitmap over the rows of a block. A query sums
shifted bitmaps with full adders to produce the bit slices of all scores, then selects the top rows
by scanning from the most significant slice down (Rinfret, O'Neil and O'Neil, 2001).

Rows are hash-partitioned into blocks and queries into groups, both of bounded size, and each
(block, group) pair is processed in one task. Neither side is broadcast, and each block emits at
most ``k`` rows per query.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.vectors import is_finite, to_padded_matrix
from chatlens.operators.ordering import top_n_per_group
from chatlens.session import task_count

_MAX_COMPONENT, _MAX_SCORE = 2.0**60, 2**63 - 1


def top_inner_products(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    scale: int = 1_024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_rows: int = 16_384,
    group_queries: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, 1-based ``rank``, row id and ``score``.

    Each component ``x`` is quantised to ``floor(scale * x)``, and the score is the integer inner
    product. Ties are broken by ascending id. A query never matches its own id, and returns fewer
    than ``k`` rows only if there are too few candidates. Short and empty vectors are zero-padded.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated on id and quantised vector, so rows that share only an id stay separate.
    Quantised components saturate at 2**60, and scores at the limits of the 64-bit range.

    The rows are shuffled and indexed once for every ``group_queries`` queries.
    """
    queries, rows = (
        _quantise_vectors(df, scale, id_column, vector_column) for df in (queries, rows)
    )
    n_groups = max(math.ceil(queries.count() / group_queries), 1)
    n_blocks = max(math.ceil(rows.count() / block_rows), 1)
    n_tasks = task_count(rows.sparkSession)

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        return (
            df.withColumn(
                bucket_col, F.pmod(F.xxhash64("id", "vector"), F.lit(n_buckets))
            )
            .distinct()
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1))),
            )
            .repartition(n_tasks, "block", "group")
            .groupBy("block", "group")
        )

    id_type = rows.schema["id"].dataType.simpleString()
    candidates_df = (
        bucket_and_replicate(queries, "group", n_groups, "block", n_blocks)
        .cogroup(bucket_and_replicate(rows, "block", n_blocks, "group", n_groups))
        .applyInArrow(
            partial(_search_block, k),
            f"query_id {id_type}, version long, id {id_type}, score long",
        )
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id", "version"], [F.desc("score"), "id"], k
    )
    return top_k_df.select("query_id", "rank", F.col("id").alias(id_column), "score")


def _quantise_vectors(
    rows: DataFrame, scale: int, id_column: str, vector_column: str
) -> DataFrame:
    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.floor(
            F.greatest(F.lit(-_MAX_COMPONENT), F.least(scaled, F.lit(_MAX_COMPONENT)))
        )

    is_valid = F.isnotnull(id_column) & is_finite(F.col(vector_column))
    vector = F.transform(vector_column, quantise)
    quantised_df = rows.filter(is_valid).select(
        F.col(id_column).alias("id"), vector.alias("vector")
    )
    return quantised_df.withColumn("version", F.xxhash64("vector"))


class BitSlicedIndex:
    """Bitmap index over the rows of an integer matrix: ``slices[negated, dimension, bit]``.

    Each dimension's minimum is subtracted, so no sign slice is needed. Negative query components
    use the complemented slices. Both adjustments shift all scores of a query by one known offset.
    """

    def __init__(self, matrix: np.ndarray):
        self.n_rows, self.width = matrix.shape
        self._least = matrix.min(axis=0).astype(np.int64)
        unsigned = (matrix - self._least).T.astype(np.uint64, order="C")
        self._depth = max(int(unsigned.max(initial=0)).bit_length(), 1)
        slices = np.stack(
            [to_bitmap(unsigned & (1 << bit) > 0) for bit in range(self._depth)], 1
        )
        self._slices = np.stack([slices, ~slices])

    def top(
        self, query: np.ndarray, k: int, row_mask: np.ndarray
    ) -> tuple[np.ndarray, list[int]]:
        """Return the indices and scores of the top ``k`` rows set in the ``row_mask`` bitmap.

        Ties are broken by ascending row index.
        """
        score_slices = self._weighted_sum(query)
        selected, tied = np.zeros_like(row_mask), row_mask
        for bit_slice in score_slices[::-1]:
            candidates = selected | (tied & bit_slice)
            if np.bitwise_count(candidates).sum() > k:
                tied = tied & bit_slice
            else:
                selected, tied = candidates, tied & ~bit_slice
        # The remaining tied rows match in every slice, so their scores are exactly equal.
        top_rows = np.concatenate([_rows_of(selected), _rows_of(tied)])[:k]
        bits = (
            score_slices[:, top_rows // 64] >> (top_rows % 64).astype(np.uint64) & 1
        ).T.tolist()
        dim_offsets = np.where(query < 0, self._least + 2**self._depth - 1, self._least)
        score_offset = sum(map(int.__mul__, query.tolist(), dim_offsets.tolist()))
        return top_rows, [
            score_offset + sum(bit << pos for pos, bit in enumerate(row))
            for row in bits
        ]

    def _weighted_sum(self, query: np.ndarray) -> np.ndarray:
        """Compute the bit slices of the shifted scores, least significant first."""
        dimensions, shifts = np.nonzero(np.abs(query)[:, None] >> np.arange(63) & 1)
        negated = (query[dimensions] < 0).astype(int)
        score_slices = []
        carries = np.zeros((1, self._slices.shape[-1]), np.uint64)
        while len(carries) or len(score_slices) < shifts.max(initial=0) + self._depth:
            bits = len(score_slices) - shifts
            in_range = (bits >= 0) & (bits < self._depth)
            addends = self._slices[
                negated[in_range], dimensions[in_range], bits[in_range]
            ]
            sum_slice, carries = _carry_save_add(np.concatenate([addends, carries]))
            score_slices.append(sum_slice)
        return np.stack(score_slices)


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    padding = [(0, 0)] * (packed.ndim - 1) + [(0, -packed.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(packed, padding)).view("<u8")


def _rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _carry_save_add(addends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the bitmaps of one bit position, three at a time, and return the sum and carries."""
    carries = []
    while (n_triples := len(addends) // 3) > 0:
        a, b, c = (addends[i * n_triples : (i + 1) * n_triples] for i in range(3))
        a_xor_b = a ^ b
        carries.append((a & b) | (a_xor_b & c))
        c ^= a_xor_b
        addends = addends[2 * n_triples :]
    carries.append(addends[:-1] & addends[1:])
    return np.bitwise_xor.reduce(addends, axis=0), np.concatenate(carries)


def _search_block(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("id")
    query_indices, row_indices, scores = [], [], []
    if len(queries) and len(rows):
        row_ids = rows["id"].to_numpy()
        index = BitSlicedIndex(to_padded_matrix(rows["vector"].combine_chunks()))
        vectors = to_padded_matrix(
            queries["vector"].combine_chunks(), index.width
        ).astype(np.int64)
        for query_index, (query_id, query) in enumerate(
            zip(queries["id"].to_numpy(), vectors)
        ):
            top_rows, top_scores = index.top(query, k, to_bitmap(row_ids != query_id))
            query_indices += [query_index] * len(top_rows)
            row_indices += top_rows.tolist()
            scores += [max(-_MAX_SCORE, min(score, _MAX_SCORE)) for score in top_scores]
    matched_queries = queries.take(np.array(query_indices, np.int64))
    return pa.table(
        {
            "query_id": matched_queries["id"],
            "version": matched_queries["version"],
            "id": rows["id"].take(np.array(row_indices, np.int64)),
            "score": pa.array(scores, pa.int64()),
        }
    )
