"""Near-duplicate detection for embeddings, using collision-counting LSH on random projections.

For two unit vectors at distance ``d``, the difference between their Gaussian projections is normal
with standard deviation ``d``. A window is centred on each vector in every sorted projection, and
pairs that collide in enough windows are verified exactly (Huang, Feng, Zhang, Fang and Ng, 2015).
The required collision count is the highest that a pair exactly at the threshold reaches with the
target probability.

A window is a contiguous range of a sorted projection, so its members are the XOR of two prefix
bitmaps, and each machine word counts collisions for 64 pairs.

Windows cover a fixed fraction of any dataset, so counting across a whole label would be quadratic.
Each label is therefore partitioned into cells (LSH buckets) by random hyperplanes, repeated for as
many rounds ("cuts") as the target probability requires. The number of hyperplanes minimises the
estimated cost, given the measured rate at which a hyperplane separates two vectors of that label;
small labels use none. Each pair is processed in the first round that puts it in the same cell.
Skewed cells, such as large clusters of near-duplicates, are split into tiles, which return link
counts and a spanning forest instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.arrow import make_arrow_udf
from chatlens.llm import batches
from chatlens.llm.frames import text_key, with_lookup
from chatlens.llm.vectors import is_finite, to_padded_matrix
from chatlens.models.linalg import to_matrix
from chatlens.operators.graphs import connected_components
from chatlens.operators.joins import join_lookup
from chatlens.session import materialize, task_count

# Window half-width, in standard deviations for a pair exactly at the threshold.
_WINDOW_WIDTH = 1.5
_ROWS_PER_BATCH = 8_192
_COMPONENTS_PER_BATCH = 2**20
_TRIAL_PLANES, _MAX_PLANES = 24, 40
_RESULT_SCHEMA = "node long, n_verified long, n_links long, target long"


@dataclass(frozen=True)
class CollisionDedup:
    """Links same-label vectors whose double-precision cosine similarity is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability at least ``recall``, more similar pairs with higher probability, and identical
    vectors always. A vector is never linked if its label is null, if it is null, empty or zero, or
    if it has a null or non-finite component. Vectors of different dimensions are not linked.
    ``cell_rows`` is the target number of vectors per cell.
    """

    threshold: float = 0.93
    recall: float = 0.995
    n_projections: int = 32
    cell_rows: int = 512
    seed: int = 0
    id_column: str = "vec_id"
    vector_column: str = "embedding"
    label_column: str = "label"

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold and the recall lie strictly between 0 and 1"
            )

    def groups(self, df: DataFrame) -> DataFrame:
        """Add ``n_links``, ``component_id`` (minimum id in the connected component) and ``kept``.

        ``n_verified`` is the number of other distinct vectors a row was compared with exactly.
        Each row counts as a separate vector, so duplicate rows link to each other. A row with a
        null id links normally, but is kept only if every id in its component is null.
        """
        row_id, vector, label = map(
            F.col, (self.id_column, self.vector_column, self.label_column)
        )
        key = text_key(F.to_json(F.struct(label, vector)))
        is_valid = (
            label.isNotNull() & is_finite(vector) & F.exists(vector, lambda x: x != 0)
        )
        group_key = text_key(F.to_json(F.struct(label, F.size(vector))))
        nodes = materialize(
            df.filter(is_valid)
            .groupBy(key, group_key)
            .agg(F.first(vector), F.min(row_id), F.count("*"))
            .toDF("key", "group", "vector", "id", "copies")
            .withColumn("node", F.monotonically_increasing_id())
        )
        matches = materialize(
            self._tiles(nodes)
            .repartition(task_count(df.sparkSession), "tile")
            .sortWithinPartitions("tile", "group")
            .mapInArrow(self._search_tiles, _RESULT_SCHEMA)
        )
        edges = matches.filter(F.isnotnull("target")).select(
            F.col("node").alias("source"), "target"
        )
        totals = matches.groupBy("node").agg(
            *(F.sum(n).alias(n) for n in ("n_links", "n_verified"))
        )
        components = materialize(
            nodes.join(totals, "node", "left")
            .join(connected_components(edges), "node", "left")
            .select(
                "key",
                "id",
                "n_verified",
                (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias(
                    "n_links"
                ),
                F.coalesce("component", "node").alias("component"),
            )
        )
        canonical_ids = components.groupBy("component").agg(F.min("id").alias("leader"))
        lookup = join_lookup(components, canonical_ids, ["component"]).drop(
            "id", "component"
        )

        def build_result(entry: Column) -> Column:
            component_id = F.coalesce(entry["leader"], row_id)
            return F.struct(
                F.coalesce(entry["n_links"], F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                row_id.eqNullSafe(component_id).alias("kept"),
                F.coalesce(entry["n_verified"], F.lit(0)).alias("n_verified"),
            )

        return with_lookup(df, key, lookup, build_result)

    def needed_collisions(self) -> int:
        """Return the highest collision count with a miss rate of at most ``(1 - recall) / 2``."""
        n = self.n_projections
        p_collide = math.erf(_WINDOW_WIDTH / math.sqrt(2))
        p_miss = 0.0
        for count in range(n):
            p_miss += (
                math.comb(n, count) * p_collide**count * (1 - p_collide) ** (n - count)
            )
            if p_miss > (1 - self.recall) / 2:
                return count
        return n

    def _cuts(self, nodes: DataFrame) -> DataFrame:
        """Choose the ``n_planes`` and ``n_cuts`` that minimise per-vector cost for each ``group``.

        Uncentred embeddings fall on the same side of most hyperplanes, so they need more of them.
        """
        trial = make_arrow_udf(self._cells, "array<long>")(
            "vector", F.lit(_TRIAL_PLANES), F.lit(1)
        )
        bit_rates = [
            F.avg(F.getbit("trial", F.lit(plane))) for plane in range(_TRIAL_PLANES)
        ]
        p_same_side = (
            sum(rate**2 + (1 - rate) ** 2 for rate in bit_rates) / _TRIAL_PLANES
        )

        def estimate_cost(n_planes: Column) -> Column:
            p_same_cell = F.pow(
                F.lit(1 - math.acos(self.threshold) / math.pi), n_planes
            )
            min_cuts = F.ceil(math.log((1 - self.recall) / 2) / F.log1p(-p_same_cell))
            n_cuts = F.when(n_planes > 0, min_cuts).otherwise(1)
            cost = n_cuts * (F.col("n") * F.pow("together", n_planes) + self.cell_rows)
            return F.struct(
                cost.alias("work"), n_planes.alias("n_planes"), n_cuts.alias("n_cuts")
            )

        best = F.array_min(
            F.transform(F.sequence(F.lit(0), F.lit(_MAX_PLANES)), estimate_cost)
        )
        return (
            nodes.select("group", trial[0].alias("trial"))
            .groupBy("group")
            .agg(F.count("*").alias("n"), p_same_side.alias("together"))
            .select("group", best.alias("best"))
            .select("group", "best.n_planes", "best.n_cuts")
        )

    def _tiles(self, nodes: DataFrame) -> DataFrame:
        """Return one row per vector, round and ``tile``, with its cells from ``earlier`` rounds."""
        with_params = join_lookup(nodes, self._cuts(nodes), ["group"])
        cells_udf = make_arrow_udf(self._cells, "array<long>")
        cells = cells_udf("vector", "n_planes", "n_cuts").alias("cells")
        bucketed = materialize(
            with_params.select("node", "copies", "group", "vector", cells)
        )
        bucketed = bucketed.select("*", F.posexplode("cells").alias("cut", "cell"))
        cell_keys = ["group", "cut", "cell"]
        part_counts = bucketed.groupBy(cell_keys).agg(
            F.ceil(F.count("*") / (2 * self.cell_rows)).alias("n_parts")
        )
        n_parts = F.coalesce("n_parts", F.lit(1))
        part = F.pmod(F.xxhash64("node"), n_parts)
        other = F.col("other")
        return (
            join_lookup(
                bucketed, part_counts.filter(F.col("n_parts") > 1), cell_keys, "left"
            )
            .withColumn("other", F.explode(F.sequence(F.lit(0), n_parts - 1)))
            .select(
                F.xxhash64(
                    *cell_keys, F.least(part, other), F.greatest(part, other)
                ).alias("tile"),
                F.signum(part - other).cast("int").alias("side"),
                F.xxhash64("group").alias("group"),
                F.slice("cells", 1, F.col("cut")).alias("earlier"),
                "node",
                "copies",
                "vector",
            )
        )

    def _cells(
        self, vectors: pa.Array, n_planes: pa.Array, n_cuts: pa.Array
    ) -> pa.Array:
        """Hash each vector to one cell id per round, using one sign bit per hyperplane."""
        normalized = _l2_normalize(to_padded_matrix(vectors))
        n_planes = n_planes.to_numpy()
        n_cuts = n_cuts.to_numpy()
        cells = np.zeros((len(normalized), n_cuts.max()), np.int64)
        for cut, plane in np.ndindex(n_cuts.max(), n_planes.max()):
            normal = np.random.default_rng([self.seed, cut, plane, 1]).normal(
                size=normalized.shape[1]
            )
            cells[:, cut] += ((normalized @ normal > 0) & (plane < n_planes)) * 2**plane
        is_used = np.arange(cells.shape[1]) < n_cuts[:, None]
        return batches.to_list_column(
            cells[is_used], batches.lengths_to_offsets(n_cuts)
        )

    def _search_tiles(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=8)
        def get_projection_matrix(dim: int) -> np.ndarray:
            return np.random.default_rng(self.seed).normal(
                size=(self.n_projections, dim)
            )

        min_collisions = self.needed_collisions()
        for batch in batches.rebatch_by_key(record_batches, "tile", _ROWS_PER_BATCH):
            keys = batch["tile"].to_numpy(), batch["group"].to_numpy()
            starts = np.union1d(*map(batches.run_starts, keys))
            for start, stop in zip(starts, [*starts[1:], len(batch)]):
                if stop - start > 1:
                    tile = batch[start:stop]
                    vectors = _l2_normalize(to_matrix(tile["vector"]))
                    pairs = self._colliding(
                        get_projection_matrix(vectors.shape[1]) @ vectors.T,
                        min_collisions,
                    )
                    yield self._verify(tile, vectors, *pairs)

    def _colliding(
        self, projections: np.ndarray, min_collisions: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that collide on at least ``min_collisions`` projections."""
        n = projections.shape[1]
        half_width = _WINDOW_WIDTH * math.sqrt(2 - 2 * self.threshold)
        candidates = np.zeros((n, -(-n // 64)), np.uint64)
        # Bit-sliced counters (one bitmap per binary digit), set to overflow at min_collisions.
        n_digits = min_collisions.bit_length()
        digits = [
            ~candidates if -min_collisions >> digit & 1 else candidates
            for digit in range(n_digits)
        ]
        for values in projections:
            order = np.argsort(values)
            prefixes = np.zeros((n + 1, candidates.shape[1]), np.uint64)
            prefixes[np.arange(1, n + 1), order // 64] = np.uint64(1) << np.uint64(
                order % 64
            )
            np.bitwise_or.accumulate(prefixes, out=prefixes)
            start, stop = np.searchsorted(
                values[order], values + [[-half_width], [half_width]]
            )
            carry = prefixes[stop] ^ prefixes[start]
            for i, digit in enumerate(digits):
                digits[i], carry = digit ^ carry, digit & carry
            candidates = candidates | carry
        rows, words = np.nonzero(candidates)
        bits = np.unpackbits(
            candidates[rows, words, None].view(np.uint8), axis=1, bitorder="little"
        )
        word_idx, bit_idx = np.nonzero(bits)
        return rows[word_idx], 64 * words[word_idx] + bit_idx

    def _verify(
        self,
        tile: pa.RecordBatch,
        unit_vectors: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> pa.RecordBatch:
        """Verify a tile's candidates; return per-node comparison and link counts and forest edges."""
        nodes, copies, side = (
            tile[name].to_numpy() for name in ("node", "copies", "side")
        )
        earlier_cells = to_matrix(tile["earlier"])
        pairs = np.stack([left, right])[
            :, (left < right) & (side[left] == -side[right])
        ]
        verified, linked = np.zeros((2, pairs.shape[1]), bool)
        for chunk in batches.chunk_slices(
            np.full(len(linked), unit_vectors.shape[1]), _COMPONENTS_PER_BATCH
        ):
            verified[chunk] = is_new = np.not_equal(
                *earlier_cells[pairs[:, chunk]]
            ).all(axis=1)
            cosines = np.einsum("ij,ij->i", *unit_vectors[pairs[:, chunk][:, is_new]])
            linked[chunk][is_new] = cosines >= self.threshold
        n_verified = np.bincount(pairs[:, verified].ravel(), minlength=len(tile))
        pairs = pairs[:, linked]
        n_links = np.int64(
            np.bincount(pairs.ravel(), copies[pairs[::-1].ravel()], len(tile))
        )
        targets = np.full(len(tile), -1)
        sources, roots = batches.spanning_forest_edges(*pairs)
        targets[sources] = roots
        columns = [
            nodes,
            n_verified,
            n_links,
            pa.array(nodes[targets], mask=targets < 0),
        ]
        results = pa.record_batch(columns, ["node", "n_verified", "n_links", "target"])
        return results.filter(n_verified > 0)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalise rows to unit length, rescaling first to avoid overflow or underflow on squaring."""
    scaled = matrix.astype(float) / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
