"""Build a prefix trie over conversation turns and measure how much text the prefixes share.

Each conversation prefix is hashed to a 128-bit digest, so no text is shuffled. Conversations are
partitioned into shards. Each shard maps its distinct digests to slots with a minimal perfect hash,
scatters its counts into flat arrays indexed by slot, and aggregates them bottom-up through an array
of parent slots.

Hot prefixes shared by many conversations, such as a system prompt, form the *trunk*. To avoid skew,
a conversation is sharded by its first prefix outside the trunk, or by its id if it has none. This
keeps shards small and puts every non-trunk node in a single shard with its whole subtree. Metrics
for trunk nodes are summed from per-shard partial aggregates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.batches import CHUNK_ROWS, run_starts, to_list_column
from chatlens.llm.frames import quoted_col, text_key
from chatlens.llm.perfect_hash import PerfectHash
from chatlens.operators.joins import broadcast_if, fits_broadcast
from chatlens.session import materialize, task_count

SHARD_PREFIXES = 250_000

_BRANCHES_PER_SHARD = 2
_HALVES = ["high", "low"]
_DIGEST = "struct<high: long, low: long>"
_LABELS = ["conv_id", "depth", "parent_conv_id", "n_bytes"]
_SUMS = ["n_convs", "n_ends", "n_children", "n_leaves", "saved_bytes"]
_SHARES = ", ".join(
    [f"node {_DIGEST}, parent {_DIGEST}", *(f"{name} long" for name in _LABELS + _SUMS)]
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie's ``nodes``, plus ``ends``, which maps each ``conv_id`` to its terminal ``node``.

    A node is a distinct prefix of ``depth`` turns; the root is the empty prefix. Its members are
    the conversations that start with that prefix. ``nodes`` has these columns:

    - ``node`` and ``parent``: digests, with a null ``parent`` for the root;
    - ``conv_id`` and ``parent_conv_id``: the smallest member id of the node and of its parent;
    - ``n_bytes``: the UTF-8 length of the text of the node's last turn;
    - ``n_convs``, ``n_ends``, ``n_children``: counts of members, members ending here and children;
    - ``n_leaves``: the number of leaves in the subtree, which includes the node itself;
    - ``saved_bytes``: the bytes of text in the subtree that prefix sharing avoids reprocessing.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        shard_prefixes: int = SHARD_PREFIXES,
        id_column: str = "conv_id",
        order_column: str = "turn",
        role_column: str = "role",
        text_column: str = "text",
    ) -> PrefixTrie:
        """Build the trie from a table with one row per turn and an integer conversation id.

        Ids in ``conversations`` are members of the root even if they have no turns. Null roles and
        texts are treated as empty, null turn numbers sort first, and rows with a null id are
        dropped. Ties on turn number are broken by digest, and duplicate rows count as separate
        turns. Texts are never truncated, and other columns are ignored. With no conversations, the
        trie is empty and has no root.

        ``shard_prefixes`` controls task size and does not affect the result. Any number of
        conversations may be identical, but a single conversation is never split across tasks, and
        each of its turns takes about 200 bytes of task memory.
        """
        conv_id = quoted_col(id_column).cast("long").alias("conv_id")
        role, text = (
            F.coalesce(quoted_col(name), F.lit(""))
            for name in (role_column, text_column)
        )
        turns = turns.select(
            conv_id,
            quoted_col(order_column).alias("turn"),
            role.alias("role"),
            text.alias("text"),
            text_key(F.concat(F.octet_length(role), F.lit(":"), role, text)).alias(
                "key"
            ),
        )
        ids = turns.select("conv_id")
        ids = ids if conversations is None else ids.union(conversations.select(conv_id))
        prefixes = materialize(_explode_prefixes(turns, ids))
        partial_aggs = materialize(
            _with_shards(prefixes, shard_prefixes)
            .groupBy("shard")
            .applyInArrow(_aggregate_shard_nodes, f"{_SHARES}, in_trunk boolean")
        )
        trunk = (
            partial_aggs.filter("in_trunk")
            .groupBy("node", "parent", *_LABELS)
            .agg(*(F.sum(name).alias(name) for name in _SUMS))
        )
        nodes = partial_aggs.filter("NOT in_trunk").drop("in_trunk").unionByName(trunk)
        return cls(nodes, prefixes.filter("is_end").select("conv_id", "node"), turns)

    def with_turns(self) -> DataFrame:
        """Return the nodes with the ``role`` and ``text`` of their last turn (null for the root)."""
        depth = F.row_number().over(
            Window.partitionBy("conv_id").orderBy("turn", "key")
        )
        turns = self.turns.select("conv_id", depth.alias("depth"), "role", "text")
        return self.nodes.join(turns, ["conv_id", "depth"], "left")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-joined ids ending there.

        The ids of a large group of duplicates are sorted and serialised in parallel. Only the hash,
        which is sequential, runs in a single task, and it streams the list in chunks.
        """
        sort_keys = ["node", "conv_id"]
        digests = (
            self.ends.repartitionByRange(task_count(self.ends.sparkSession), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(_concat_ids, f"conv_id long, node {_DIGEST}, ids string")
            .repartition("node")
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(_hash_ids, f"node {_DIGEST}, ends_sha256 string")
        )
        defaults = {"ends_sha256": hashlib.sha256().hexdigest()}
        return self.nodes.join(digests, "node", "left").fillna(defaults)


def _explode_prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row per conversation and depth, keyed by a running XOR of (depth, turn) hashes."""
    steps = turns.select(
        "conv_id", "turn", "key", F.octet_length("text").alias("n_bytes")
    )
    steps = steps.unionByName(ids.distinct(), allowMissingColumns=True).dropna(
        subset="conv_id"
    )
    turn_window = Window.partitionBy("conv_id").orderBy("is_turn", "turn", "key")
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def running_hash(seed: int) -> Column:
        return (
            F.bit_xor(F.xxhash64(F.lit(seed), "depth", "key"))
            .over(running_window)
            .alias(_HALVES[seed])
        )

    return (
        steps.withColumn("is_turn", F.isnotnull("key"))
        .withColumn("depth", F.row_number().over(turn_window).cast("long") - 1)
        .withColumn("node", F.struct(running_hash(0), running_hash(1)))
        .select(
            "conv_id",
            "depth",
            "node",
            F.coalesce(F.lag("node").over(turn_window), "node").alias("parent"),
            F.coalesce("n_bytes", F.lit(0)).cast("long").alias("n_bytes"),
            F.isnull(F.lead("depth").over(turn_window)).alias("is_end"),
        )
    )


def _with_shards(prefixes: DataFrame, shard_prefixes: int) -> DataFrame:
    """Add the ``shard`` and cross-shard attributes of trunk nodes, such as the ``first`` member."""
    n_prefixes, n_convs = prefixes.agg(F.count("*"), F.count_if("is_end")).first()
    n_shards = max(task_count(prefixes.sparkSession), n_prefixes // shard_prefixes)
    max_branch_size = max(n_convs // (_BRANCHES_PER_SHARD * n_shards), 1)
    trunk = materialize(
        prefixes.groupBy("node")
        .agg(
            F.count("*").alias("n_convs"),
            F.min("conv_id").alias("first"),
            F.bool_and("is_end").alias("all_end"),
        )
        .filter(F.col("n_convs") > max_branch_size)
    )
    non_trunk_prefix = F.when(F.isnull("first"), F.struct("depth", "node.high"))
    branch_key = F.min(non_trunk_prefix).over(Window.partitionBy("conv_id"))["high"]
    return prefixes.join(
        broadcast_if(fits_broadcast(trunk), trunk), "node", "left"
    ).select(
        *prefixes.columns,
        F.isnotnull("first").alias("in_trunk"),
        F.coalesce("first", "conv_id").alias("first"),
        (~F.coalesce("all_end", "is_end")).alias("goes_on"),
        F.pmod(F.xxhash64(F.coalesce(branch_key, "conv_id")), F.lit(n_shards)).alias(
            "shard"
        ),
    )


def _aggregate_shard_nodes(prefixes: pa.Table) -> pa.Table:
    """Compute a shard's partial aggregates for every node on its conversations' paths.

    To avoid double counting, once-per-node values come from the shard with the node's first member.
    """
    columns = {name: prefixes[name].combine_chunks() for name in prefixes.column_names}
    by_digest = pa.Table.from_struct_array(columns["node"]).group_by(
        _HALVES, use_threads=False
    )
    node_index = PerfectHash(np.stack(by_digest.aggregate([]).columns, axis=1))
    slots, parent_slots = (
        node_index.slots(np.stack(columns[name].flatten(), axis=1))
        for name in ("node", "parent")
    )
    row_indices = np.empty(len(node_index), np.int64)
    row_indices[slots] = np.arange(len(slots))
    parents = parent_slots[row_indices]
    if (parents[slots] != parent_slots).any():
        raise ValueError("two different prefixes have the same digest")

    def count_per_node(name: str) -> np.ndarray:
        return np.bincount(slots[np.asarray(columns[name])], minlength=len(node_index))

    def min_per_node(name: str) -> np.ndarray:
        values = np.asarray(columns[name])[row_indices]
        np.minimum.at(values, slots, np.asarray(columns[name]))
        return values

    depth, n_bytes = (
        np.asarray(columns[name])[row_indices] for name in ("depth", "n_bytes")
    )
    first_conv_id = min_per_node("first")
    n_convs = np.bincount(slots)
    is_owner = first_conv_id == min_per_node("conv_id")
    totals = np.stack(
        [is_owner & (count_per_node("goes_on") == 0), (n_convs - is_owner) * n_bytes]
    )
    deepest_first = np.argsort(-depth)
    for level in np.split(deepest_first, run_starts(depth[deepest_first]))[1:-1]:
        for total in totals:
            np.add.at(total, parents[level], total[level])
    return pa.table(
        {
            "node": columns["node"].take(row_indices),
            "parent": columns["parent"].take(pa.array(row_indices, mask=depth == 0)),
            "conv_id": first_conv_id,
            "depth": depth,
            "parent_conv_id": pa.array(first_conv_id[parents], mask=depth == 0),
            "n_bytes": n_bytes,
            "n_convs": n_convs,
            "n_ends": count_per_node("is_end"),
            "n_children": np.bincount(
                parents[is_owner & (depth > 0)], minlength=len(node_index)
            ),
            "n_leaves": totals[0],
            "saved_bytes": totals[1],
            "in_trunk": columns["in_trunk"].take(row_indices),
        }
    )


def _concat_ids(ends: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Comma-join each node's ids within a sorted batch, keeping the first id as the sort key."""
    for batch in filter(len, ends):
        starts = np.union1d(
            *(run_starts(half.to_numpy()) for half in batch["node"].flatten())
        )
        ids = to_list_column(
            batch["conv_id"].cast(pa.string()), np.append(starts, len(batch))
        )
        yield batch.take(starts).append_column("ids", pc.binary_join(ids, ","))


def _hash_ids(spelled: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_chunks(chunks: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(chunks)["ids"].encode())
        for chunk in chunks:
            hasher.update(f",{chunk['ids']}".encode())
        return hasher.hexdigest()

    by_node = groupby(
        (row for batch in spelled for row in batch.to_pylist()), itemgetter("node")
    )
    digests = (
        {"node": node, "ends_sha256": hash_chunks(chunks)} for node, chunks in by_node
    )
    while rows := list(islice(digests, CHUNK_ROWS)):
        yield pa.RecordBatch.from_pylist(rows)
