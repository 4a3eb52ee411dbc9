"""An exact Jaccard similarity join on word shingles that uses set relations to prune work.

Implements both levels of Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017).

*Index level.* Shingles are globally ordered, rarest first, and only a prefix of each set is
indexed. Each shingle's posting list is split into blocks by set size, and each block is sorted by
the shingle's position. A block scan stops at the first entry too late to reach the threshold.

*Answer level.* Highly similar sets are clustered into a *family* around a *pivot* and stored as
deltas from it. Candidates are pairs of families. Only their pivots are compared in full; the
overlaps of all other members are derived from that result and the deltas.

Exact duplicates are collapsed into one set up front, and members that match their pivot are merged
into one graph node, so neither kind of group is ever expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatlens.llm import batches
from chatlens.llm.frames import quoted_col, text_key, unique_column_name, with_lookup
from chatlens.llm.set_relations import (
    derive_links,
    difference,
    probe_lists,
    shared_lists,
    meets_jaccard_threshold,
)
from chatlens.llm.words import PhraseHashes, Words
from chatlens.models.linalg import sum_over_partitions
from chatlens.operators.graphs import connected_components
from chatlens.operators.joins import join_lookup
from chatlens.session import materialize, task_count

_CLUSTER_RADIUS = 0.5
# Fraction of the hash space below the cutoff, as a multiple of the fraction of shingles that the
# smaller set of a pair may leave unmatched.
_DISTANCE_CUTOFF = 2.25
_SIZE_PER_SPARE = 32
_MEMBER_LOAD = 200
_ENTRIES_PER_BUCKET = 500
_EPSILON = 1e-9

_MATCH_SCHEMA = "a long, b long, n_matches long, spare long"
_SHINGLES_TYPE = pa.list_(pa.int64())
_PROFILE_SCHEMA = pa.schema(
    {"size": pa.int32(), "n_rare": pa.int32(), "kin": pa.int64()}
)
_SET_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "family": pa.int64(),
        "size": pa.int32(),
        "delta": _SHINGLES_TYPE,
        "distance": pa.float64(),
        "tight": pa.bool_(),
        "prefix": _SHINGLES_TYPE,
        "n_rare": pa.int32(),
        "n_early": pa.int32(),
        "spare": pa.int32(),
    }
)
_GAP_SCHEMA = pa.schema(
    {
        "a": pa.int64(),
        "b": pa.int64(),
        "gap": _SHINGLES_TYPE,
        "distance": pa.float64(),
        "linked": pa.bool_(),
    }
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    A shingle is a sequence of ``shingle_words`` words, ASCII-lowercased and compared by a 64-bit
    hash. A shorter text forms a single shingle. A text that is null or has no words has no shingles
    and matches nothing. Texts are never truncated, and the threshold is inclusive.

    The other settings affect only speed and memory, never the result. ``sketch_cells`` is the
    number of counters used to detect frequent shingles, posting lists longer than ``list_entries``
    are split across tasks, and families are processed in chunks of about ``chunk_shingles`` delta
    shingles.
    """

    percent: int = 75
    shingle_words: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"
    sketch_cells: int = 2**20
    list_entries: int = 5_000
    chunk_shingles: int = 100_000

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent runs from 1 to 100, and a shingle has at least one word"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Add ``n_shingles`` and ``component_id``, the smallest id in the connected component.

        Every row is a separate document, even if the row or its id is duplicated. Rows with a null
        id are matched as usual; ``component_id`` is null only if every id in the group is null.
        """
        doc_id = F.col(self.id_column)
        return with_lookup(
            docs,
            text_key(F.col(self.text_column)),
            self._text_groups(docs),
            lambda group: F.struct(
                F.coalesce(group["size"], F.lit(0)).cast("long").alias("n_shingles"),
                F.coalesce(group["leader"]["id"], doc_id).alias("component_id"),
            ),
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each group, breaking ties by content hash.

        Texts without words are all kept, except for duplicates with the same id and text.
        """
        key_col, keep_col, rank_col = (
            unique_column_name(docs, stem) for stem in ("row", "stays", "rank")
        )
        text = F.col(self.text_column)

        def row_key(key, doc_id):
            return F.concat(
                key, F.coalesce(doc_id.cast("string").cast("binary"), F.lit(b"\xff"))
            )

        leaders = (
            self._text_groups(docs)
            .where(F.col("text_key") == F.col("leader.text_key"))
            .select(
                row_key("text_key", F.col("leader.id")).alias(key_col),
                F.lit(True).alias(keep_col),
            )
        )
        other_cols = [
            quoted_col(name) for name in docs.columns if name != self.text_column
        ]
        dedup_window = Window.partitionBy(key_col).orderBy(
            F.xxhash64(F.to_json(F.struct(*other_cols)))
        )
        is_blank = F.coalesce(F.btrim(text, F.lit(" \t\n\v\f\r")), F.lit("")) == ""
        return (
            docs.withColumn(key_col, row_key(text_key(text), F.col(self.id_column)))
            .join(leaders, key_col, "left")
            .where(F.isnotnull(keep_col) | is_blank)
            .withColumn(rank_col, F.row_number().over(dedup_window))
            .where(F.col(rank_col) == 1)
            .drop(key_col, keep_col, rank_col)
        )

    def _text_groups(self, docs: DataFrame) -> DataFrame:
        """Return the ``size`` and group ``leader`` for the ``text_key`` of each non-blank text."""
        texts = self._distinct_texts(docs)
        levels = self._frequency_levels(texts)
        schema = f"{texts.drop('text').schema.toDDL()}, {from_arrow_schema(_PROFILE_SCHEMA).toDDL()}"
        nodes = materialize(texts.mapInArrow(partial(self._profiles, levels), schema))
        texts = texts.select("text_key", "node", "text")
        sets = materialize(self._families(nodes, texts, levels))
        unit = (
            F.when(F.col("tight"), F.col("family"))
            .otherwise(F.col("node"))
            .alias("unit")
        )
        members = materialize(
            sets.select("node", "family", "tight", unit, "size", "delta", "distance")
        )
        pivot_diffs = self._compare_pivots(
            materialize(self._candidates(sets)), nodes, texts
        )
        components = connected_components(self._links(pivot_diffs, members)).toDF(
            "unit", "component"
        )

        labelled = materialize(
            join_lookup(members.select("node", "unit"), components, ["unit"], "left")
            .join(nodes, "node")
            .select(
                "text_key",
                "size",
                "id",
                F.coalesce("component", "unit").alias("component"),
            )
        )
        leader = F.min(
            F.struct(F.isnull("id").alias("nameless"), "id", "text_key")
        ).alias("leader")
        leaders = labelled.groupBy("component").agg(leader)
        return materialize(
            join_lookup(labelled, leaders, ["component"]).select(
                "text_key", "size", "leader"
            )
        )

    def _distinct_texts(self, docs: DataFrame) -> DataFrame:
        """Return each distinct ``text`` with its ``text_key``, smallest ``id`` and ``node`` id.

        The result is stored sorted by key, so joins that look up a text do not shuffle this table.
        """
        text = F.col(self.text_column)
        distinct = (
            docs.groupBy(text_key(text).alias("text_key"))
            .agg(F.min(self.id_column).alias("id"), F.first(text).alias("text"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        return materialize(distinct, keep_layout=True)

    def _frequency_levels(self, texts: DataFrame) -> np.ndarray:
        """Return log2 of each sketch counter's excess over the median, or 0 if within the noise."""

        def add_batch(batch: pa.RecordBatch, counts: np.ndarray) -> None:
            for chunk in batches.split_text_batches([batch]):
                shingles = np.concatenate(self._shingle_sets(chunk["text"]))
                np.add.at(counts, shingles % self.sketch_cells, 1.0)

        counts = sum_over_partitions(
            texts.select("text"), add_batch, (self.sketch_cells,)
        )
        excess = counts - np.median(counts)
        is_frequent = excess > 8 * (1 + np.median(np.abs(excess)))
        return np.where(is_frequent, np.log2(excess.clip(1)), 0).astype(np.uint8)

    def _families(
        self, nodes: DataFrame, texts: DataFrame, levels: np.ndarray
    ) -> DataFrame:
        """Compare each set to its pivot: the set with the same ``kin`` and fewest rare shingles."""
        pivot = F.min(F.struct("n_rare", "size", "text_key", "node")).alias("pivot")
        pivots = nodes.groupBy("kin").agg(pivot)
        pivot_texts = texts.toDF("pivot_key", "pivot", "pivot_text")
        non_pivots = (
            join_lookup(nodes, pivots, ["kin"])
            .where(F.col("node") != F.col("pivot.node"))
            .select("text_key", F.col("pivot.text_key").alias("pivot_key"))
        )
        used_pivots = pivot_texts.join(
            non_pivots.select("pivot_key").distinct(), "pivot_key"
        )
        return (
            texts.join(
                join_lookup(non_pivots, used_pivots, ["pivot_key"]), "text_key", "left"
            )
            .select("node", "text", "pivot", "pivot_text")
            .mapInArrow(partial(self._relate, levels), from_arrow_schema(_SET_SCHEMA))
        )

    def _candidates(self, sets: DataFrame) -> DataFrame:
        """Return the candidate pairs of families, ``a`` and ``b``, that the index cannot prune.

        ``reach`` is an upper bound on a set's overlap from a given position onward. Each prefix is
        ``spare`` shingles longer than needed to guarantee one match, so a true pair has that many
        additional matches, unlike a pair that only shares an incidental phrase.

        Every set also indexes all of its rare shingles below a global hash cutoff. If no other
        family indexes such a shingle, it occurs in no other family and lowers the overlap bound of
        the whole set. Sets that only share a passage therefore never pair up, however many exist.

        As the sketch saturates, increasingly frequent shingles are classified as rare, so no
        posting list is assumed to be short. The lists are range-partitioned to find the shared
        ones, which are then tiled according to their actual length.
        """
        n_tasks = task_count(sets.sparkSession)
        position = F.col("position")
        postings = sets.select("*", F.posexplode("prefix").alias("position", "list"))
        is_rare = position < F.col("n_rare")
        shared = materialize(
            postings.where(is_rare)
            .select("list", "family", "node", "position")
            .repartitionByRange(n_tasks, "list", "node")
            .sortWithinPartitions("list")
            .mapInArrow(shared_lists, "list long, family long, node long, position int")
        ).join(sets.select("node", "size", "spare", "n_early"), "node")
        n_unique = F.max("n_early") - F.count_if(position < F.col("n_early"))
        unique_counts = shared.groupBy("node").agg(
            n_unique.cast("int").alias("n_unique")
        )
        max_overlap = F.col("size") - position + F.col("spare")
        frequent = postings.where(~is_rare).withColumn("reach", max_overlap)
        tighter_bound = F.least(max_overlap, F.col("size") - F.col("n_unique"))
        rare = shared.join(unique_counts, "node").withColumn("reach", tighter_bound)
        columns = ["list", "family", "size", "reach", "spare"]
        return (
            self._tile_lists(rare.select(columns).union(frequent.select(columns)))
            .repartition(n_tasks, "home")
            .sortWithinPartitions("home", "list")
            .select(columns)
            .mapInArrow(partial(probe_lists, self.percent), _MATCH_SCHEMA)
            .groupBy("a", "b")
            .agg((F.sum("n_matches") > F.min("spare")).alias("enough"))
            .where("enough")
            .select("a", "b")
        )

    def _tile_lists(self, postings: DataFrame) -> DataFrame:
        """Split the posting lists into tiles so that each probe and index entry share one tile.

        Two similar sets co-occur in many lists. Short lists with mostly the same families get the
        same partition key, ``home``, so that one task sums their matches instead of every task
        shuffling a partial count.
        """
        max_overlap, size = (F.col(name).cast("long") for name in ("reach", "size"))
        entries = materialize(
            postings.where(100 * max_overlap >= self.percent * size)
            .groupBy("list", "family", "size", "spare")
            .agg(F.max("reach").alias("reach"))
        )
        is_indexed = meets_jaccard_threshold(self.percent, max_overlap, 2 * size)
        grids = entries.groupBy("list").agg(
            F.ceil(F.count_if(is_indexed) / self.list_entries).alias("height"),
            F.ceil(F.count("*") / self.list_entries).alias("width"),
            F.min(F.xxhash64("family")).alias("first"),
            F.pmod("list", F.ceil(F.count("*") / _ENTRIES_PER_BUCKET)).alias("share"),
        )
        height = F.col("height")
        width = F.col("width")
        salt = F.xxhash64("family", "size")
        row_start = F.pmod(salt, height) * width
        probe_tiles = F.sequence(F.pmod(salt, width), height * width - 1, width)
        index_tiles = F.sequence(row_start, row_start + width - 1)
        tiles = F.when(is_indexed, F.array_union(probe_tiles, index_tiles)).otherwise(
            probe_tiles
        )
        return (
            join_lookup(entries, grids.where(height > 0), ["list"])
            .withColumn("tile", F.explode(tiles))
            .withColumn("list", F.xxhash64("list", "tile"))
            .withColumn("home", F.xxhash64("first", "share", "tile"))
        )

    def _compare_pivots(
        self, pairs: DataFrame, nodes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Compare each pair of pivots; ``gap`` is the symmetric difference of their sets."""
        pivot_keys = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        pivot_keys = nodes.join(pivot_keys, "node").select("text_key")
        pivots = materialize(texts.join(pivot_keys, "text_key").select("node", "text"))
        pairs = join_lookup(pairs, pivots.toDF("a", "text"), ["a"])
        pairs = join_lookup(pairs, pivots.toDF("b", "other_text"), ["b"])
        return pairs.mapInArrow(self._gaps, from_arrow_schema(_GAP_SCHEMA))

    def _links(self, pivot_diffs: DataFrame, members: DataFrame) -> DataFrame:
        """Return enough edges between units to preserve the connected components.

        The ``tight`` members of a family, which match its pivot, form one unit, and every other
        member is its own unit. Jaccard distance is a metric, so pairs of families or chunks are
        pruned by the triangle inequality, using their radii and the distance between their pivots.
        """
        chunk_counts = members.groupBy("family", "tight").agg(
            F.ceil(F.sum(F.size("delta") + _MEMBER_LOAD) / self.chunk_shingles).alias(
                "n_chunks"
            )
        )
        chunks = materialize(
            join_lookup(members, chunk_counts, ["family", "tight"])
            .groupBy("family", "tight", F.pmod(F.xxhash64("node"), "n_chunks"))
            .agg(
                F.max("distance").alias("radius"),
                F.collect_list(F.struct("unit", "size", "delta")).alias("members"),
            )
            .select("family", "tight", "radius", "members")
        )
        min_distance = F.col("distance") - F.col("radius_a") - F.col("radius_b")
        can_match = min_distance <= 1 - self.percent / 100 + _EPSILON
        radii = chunks.groupBy("family").agg(F.max("radius"))
        for side in "ab":
            pivot_diffs = join_lookup(
                pivot_diffs, radii.toDF(side, f"radius_{side}"), [side]
            )
        pivot_diffs = materialize(
            pivot_diffs.where(can_match).drop("radius_a", "radius_b")
        )

        self_pairs = chunks.where(~F.col("tight")).select("family").distinct()
        self_pairs = self_pairs.select(
            "family", "family", F.array(), F.lit(0.0), F.lit(True)
        )
        pairs = pivot_diffs.union(self_pairs)
        for side in "ab":
            pairs = pairs.withColumn(
                f"tight_{side}", F.explode(F.array(F.lit(True), F.lit(False)))
            )
        pairs = pairs.where(~(F.col("linked") & F.col("tight_a") & F.col("tight_b")))
        for side in "ab":
            side_chunks = chunks.toDF(
                side, *(f"{name}_{side}" for name in chunks.columns[1:])
            )
            pairs = pairs.join(side_chunks, [side, f"tight_{side}"])
        return (
            pairs.where(can_match)
            .select("gap", "members_a", "members_b")
            .mapInArrow(partial(derive_links, self.percent), "source long, target long")
            .union(pivot_diffs.where("linked").select("a", "b"))
        )

    def _shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = Words.of(texts, lower=True)
        widths = np.minimum(words.counts(), self.shingle_words)
        counts = np.where(widths > 0, words.counts() - widths + 1, 0)
        text_idx, starts = batches.expand_ranges(words.bounds[:-1], counts)
        hashes = np.split(
            PhraseHashes(words)(starts, widths[text_idx]), np.cumsum(counts)[:-1]
        )
        return [
            ordered[batches.run_starts(ordered)] for ordered in map(np.sort, hashes)
        ]

    def _profiles(
        self, levels: np.ndarray, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compute ``size``, ``n_rare`` and the clustering key ``kin`` for each non-blank text.

        ``kin`` is the smallest shingle of median frequency, which makes it robust to boilerplate.
        """
        for batch in batches.split_text_batches(record_batches):
            sets, profiles = self._shingle_sets(batch["text"]), []
            for shingles in filter(len, sets):
                level = levels[shingles % len(levels)]
                cum_counts = np.cumsum(np.bincount(level))
                median_idx = np.argmax(
                    level == np.searchsorted(cum_counts, len(shingles) / 2)
                )
                profiles.append((len(shingles), cum_counts[0], shingles[median_idx]))
            non_blank = batch.drop_columns("text").filter(
                [len(shingles) > 0 for shingles in sets]
            )
            columns = non_blank.columns + _to_batch(profiles, _PROFILE_SCHEMA).columns
            yield pa.record_batch(
                columns, non_blank.column_names + _PROFILE_SCHEMA.names
            )

    def _relate(
        self, levels: np.ndarray, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        max_miss_ratio = (100 - self.percent) / (100 + self.percent)
        hash_cutoff = int(2**64 * (_DISTANCE_CUTOFF * max_miss_ratio - 0.5))
        for batch in batches.split_text_batches(record_batches):
            rows = []
            node_sets, pivot_sets = map(
                self._shingle_sets, (batch["text"], batch["pivot_text"])
            )
            node_pairs = zip(batch["node"].to_pylist(), batch["pivot"].to_pylist())
            for (node, pivot), shingles, pivot_shingles in zip(
                node_pairs, node_sets, pivot_sets
            ):
                family, diff = node, (shingles[:0], 0.0, True)
                if pivot is not None:
                    pivot_diff = difference(self.percent, shingles, pivot_shingles)
                    if pivot_diff[1] <= _CLUSTER_RADIUS:
                        family, diff = pivot, pivot_diff
                size = len(shingles)
                level = levels[shingles % len(levels)]
                n_rare = size - np.count_nonzero(level)
                min_prefix = size * (100 - self.percent) // 100 + 1
                n_extra = max(0, min(n_rare - min_prefix, size // _SIZE_PER_SPARE + 1))
                n_early = np.count_nonzero((level == 0) & (shingles < hash_cutoff))
                prefix = shingles[
                    np.argsort(level, kind="stable")[
                        : max(min_prefix + n_extra, n_early)
                    ]
                ]
                rows.append(
                    (node, family, size, *diff, prefix, n_rare, n_early, n_extra)
                )
            yield _to_batch(rows, _SET_SCHEMA)

    def _gaps(
        self, record_batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.split_text_batches(record_batches):
            pairs = zip(batch["a"].to_pylist(), batch["b"].to_pylist())
            sets = map(self._shingle_sets, (batch["text"], batch["other_text"]))
            diffs = map(partial(difference, self.percent), *sets)
            yield _to_batch(
                [(*pair, *diff) for pair, diff in zip(pairs, diffs)], _GAP_SCHEMA
            )


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
