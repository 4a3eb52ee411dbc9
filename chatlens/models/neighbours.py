"""Cosine nearest-neighbour search over unit vectors: exact for a few queries, approximate for many.

Queries and items are DataFrames with a unique ``key`` and a ``vector``. Results have ``key``,
``rank``, ``neighbour`` and ``cosine``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.models.linalg import to_lists, to_matrix
from chatlens.operators.joins import broadcast_if, fits_broadcast, join_lookup
from chatlens.operators.ordering import top_n_per_group
from chatlens.session import materialize, task_count
from chatlens.sources.tables import empty_table

LEVELS_CONF_KEY = "spark.chatlens.search.levels"
MAX_EXACT_QUERIES = 1_000
COSINE_DECIMALS = 6

_MATCH_SCHEMA = "key bigint, neighbour bigint, cosine double"
_ROWS_PER_PRODUCT = 1_024
_TILES_PER_TASK = 16


def exact_neighbours(queries: DataFrame, items: DataFrame, n: int) -> DataFrame:
    """Find the ``n`` nearest items for a few queries in one pass. Ties go to the smaller key."""
    query_rows = queries.select("key", "vector").limit(MAX_EXACT_QUERIES + 1).collect()
    if len(query_rows) > MAX_EXACT_QUERIES:
        raise ValueError(f"use CellSearch for more than {MAX_EXACT_QUERIES} queries")

    def top_n_per_batch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            vectors = to_matrix(batch["vector"])
            for query_key, query_vector in query_rows:
                cosines = vectors @ query_vector
                top_idx = np.lexsort((keys, -cosines.round(COSINE_DECIMALS)))[:n]
                columns = [
                    np.full(len(top_idx), query_key),
                    keys[top_idx],
                    cosines[top_idx],
                ]
                yield pa.record_batch(columns, ["key", "neighbour", "cosine"])

    matches = items.select("key", "vector").mapInArrow(top_n_per_batch, _MATCH_SCHEMA)
    order = [F.round("cosine", COSINE_DECIMALS).desc(), "neighbour"]
    return top_n_per_group(matches, ["key"], order, n)


@dataclass(frozen=True)
class CellSearch:
    """Approximate nearest-neighbour search by cluster pruning (Chierichetti et al., 2007).

    One in ``cell_size`` items is sampled as a cell leader, every item is assigned to its nearest
    leader, and a query is compared with all items in the cells of its ``probes`` nearest leaders.
    With multiple ``levels``, the nearest leaders are found by applying this search recursively. That
    lowers recall but pays off from a few million items: each level divides the number of leaders a
    row is compared with by ``cell_size``. ``levels`` defaults to ``spark.chatlens.search.levels``,
    or one if that is unset.

    The top level is always searched exactly: by broadcast for up to ``max_leaders`` leaders, and
    otherwise in tiles of ``tile_size``, like oversized cells. Neither setting affects the result.
    """

    cell_size: int = 128
    probes: int = 12
    max_leaders: int = 8_192
    tile_size: int = 4_096
    levels: int | None = None

    def neighbours(self, queries: DataFrame, items: DataFrame, n: int) -> DataFrame:
        """Return ``n`` approximate nearest neighbours per query, or all items if there are fewer."""
        # A query returns at most n items, so keep no more than n duplicates of each vector.
        vector_hashes = [F.xxhash64("vector"), F.hash("vector")]
        candidates = top_n_per_group(
            _to_float_vectors(items), vector_hashes, ["key"], n
        )
        return self._search(
            _to_float_vectors(queries), materialize(candidates), n, level=0
        )

    def other_neighbours(self, items: DataFrame, n: int) -> DataFrame:
        """Return ``n`` approximate nearest neighbours per item, excluding the item itself."""
        matches = self.neighbours(items, items, n + 1).filter(
            F.col("key") != F.col("neighbour")
        )
        return _top_matches(matches, n)

    def _search(
        self, queries: DataFrame, items: DataFrame, n: int, level: int
    ) -> DataFrame:
        sample_hash = F.when(F.col("rank") == 1, F.xxhash64(F.lit(level), "key"))
        (min_hash,) = items.agg(F.min(sample_hash)).first()
        if min_hash is None:
            return _top_matches(empty_table(items.sparkSession, _MATCH_SCHEMA), n)
        is_leader = sample_hash <= max(
            min_hash, -(2**63) + (2**64 - 1) // self.cell_size
        )
        assign_cells = self._locator(items.filter(is_leader), level)
        item_cell = F.when(is_leader, F.array("key")).otherwise(F.col("cells"))
        assigned_queries = assign_cells(queries, max(self.probes, n))
        assigned_items = assign_cells(items, 1).withColumn("cells", item_cell)
        return _top_matches(
            self._compare_in_cells(assigned_queries, assigned_items, n), n
        )

    def _locator(
        self, leaders: DataFrame, level: int
    ) -> Callable[[DataFrame, int], DataFrame]:
        """Return a function that adds a ``cells`` column with the keys of each row's nearest leaders."""
        local_leaders = (
            leaders.select("key", "vector").limit(self.max_leaders + 1).toArrow()
        )

        def assign_by_search(df: DataFrame, n: int) -> DataFrame:
            df = materialize(df)
            if is_top_level:
                sides = (
                    side.withColumn("cells", F.array(F.lit(0)))
                    for side in (df, leaders)
                )
                nearest = _top_matches(self._compare_in_cells(*sides, n), n)
            else:
                nearest = self._search(df, leaders, n, level + 1)
            cells = nearest.groupBy("key").agg(
                F.collect_list("neighbour").alias("cells")
            )
            return df.join(cells, "key")

        levels = self.levels or int(leaders.sparkSession.conf.get(LEVELS_CONF_KEY, "1"))
        is_top_level = level + 1 >= levels
        if not is_top_level or len(local_leaders) > self.max_leaders:
            leaders = materialize(leaders)
            return assign_by_search
        local_leaders = local_leaders.sort_by("key")
        sc = leaders.sparkSession.sparkContext
        leaders_bc = sc.broadcast(
            (local_leaders["key"].to_numpy(), to_matrix(local_leaders["vector"]))
        )

        def assign_by_broadcast(df: DataFrame, n: int) -> DataFrame:
            @F.arrow_udf("array<bigint>")
            def find_nearest_leaders(vectors: pa.Array) -> pa.Array:
                keys, leader_vectors = leaders_bc.value
                return to_lists(
                    keys[_top_n_by_cosine(to_matrix(vectors), leader_vectors, n)[0]]
                )

            return df.withColumn("cells", find_nearest_leaders("vector"))

        return assign_by_broadcast

    def _compare_in_cells(
        self, queries: DataFrame, items: DataFrame, n: int
    ) -> DataFrame:
        def tag_side(df: DataFrame, is_query: bool) -> DataFrame:
            return df.select("key", "vector", "cells", F.lit(is_query).alias("asks"))

        def assign_tiles(count_col: str, is_split_side: Column) -> Column:
            """Hash rows on the split side to one tile; replicate the other side to every tile."""
            count = F.coalesce(count_col, F.lit(1))
            hashed_tile = F.array(F.pmod(F.xxhash64("key"), count))
            return F.explode(
                F.when(is_split_side, hashed_tile).otherwise(
                    F.sequence(F.lit(0), count - 1)
                )
            )

        def search_tile(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("key")
            keys = tile["key"].to_numpy()
            vectors = to_matrix(tile["vector"])
            query_mask = tile["asks"].to_numpy()
            top_idx, cosines = _top_n_by_cosine(
                vectors[query_mask], vectors[~query_mask], n
            )
            return pa.table(
                {
                    "key": keys[query_mask].repeat(top_idx.shape[1]),
                    "neighbour": keys[~query_mask][top_idx].reshape(-1),
                    "cosine": cosines.reshape(-1).astype(np.float64).clip(-1, 1),
                }
            )

        is_query = F.col("asks")
        combined = materialize(
            tag_side(queries, True).unionByName(tag_side(items, False))
        )
        assignments = combined.withColumn("cell", F.explode("cells")).drop("cells")
        n_queries = F.count_if(is_query)
        n_items = F.count_if(~is_query)
        n_rows, n_columns = (
            F.floor(count / self.tile_size) + 1 for count in (n_queries, n_items)
        )
        cell_stats = materialize(
            assignments.groupBy("cell").agg(
                n_rows.alias("n_rows"),
                n_columns.alias("n_columns"),
                (n_queries * n_columns + n_items * n_rows).alias("n_vectors"),
            )
        )
        # Scale the partition count with the number of shuffled vectors to keep task size bounded.
        n_tiles = (cell_stats.agg(F.sum("n_vectors")).first()[0] or 0) // self.tile_size
        n_tasks = max(task_count(queries.sparkSession), n_tiles // _TILES_PER_TASK)
        oversized = cell_stats.filter(F.col("n_rows") * F.col("n_columns") > 1).drop(
            "n_vectors"
        )
        return (
            join_lookup(
                assignments,
                broadcast_if(fits_broadcast(oversized), oversized),
                ["cell"],
                "left",
            )
            .withColumn("row", assign_tiles("n_rows", is_query))
            .withColumn("column", assign_tiles("n_columns", ~is_query))
            .repartition(n_tasks, "cell", "row", "column")
            .groupBy("cell", "row", "column")
            .applyInArrow(search_tile, _MATCH_SCHEMA)
        )


def _to_float_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select("key", F.col("vector").cast("array<float>"))


def _top_matches(matches: DataFrame, n: int) -> DataFrame:
    return top_n_per_group(matches, ["key"], [F.desc("cosine"), "neighbour"], n)


def _top_n_by_cosine(
    vectors: np.ndarray, targets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of each vector's ``n`` nearest targets, unsorted."""
    n = min(n, len(targets))
    top_idx = np.zeros((len(vectors), n), int)
    cosines = np.zeros((len(vectors), n), vectors.dtype)
    for block_start in range(0, len(vectors) if n else 0, _ROWS_PER_PRODUCT):
        block = slice(block_start, block_start + _ROWS_PER_PRODUCT)
        similarities = vectors[block] @ targets.T
        top_idx[block] = np.argpartition(similarities, -n, axis=1)[:, -n:]
        cosines[block] = np.take_along_axis(similarities, top_idx[block], axis=1)
    return top_idx, cosines
