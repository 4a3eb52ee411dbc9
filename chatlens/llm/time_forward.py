"""Merkle tree construction using time-forward processing (Chiang et al., 1995).

Nodes are labelled so that children precede their parent, and are visited in label order. Instead of
a parent looking up its children, each child sends its digest to the parent's label through a
priority queue. A reverse pass sends each child the suffix of its inclusion proof in the same way.

The queue uses external memory. A label starts with the node's *tier*, a range of a few levels, and
its *block*, a subtree within that tier. Each tier's messages are materialized in the shared folder,
then shuffled and sorted by block. Blocks in the same tier never exchange messages, so they are
processed in parallel, and a task's heap holds only the messages local to its block.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from chatlens.llm.batches import lengths_to_offsets, to_list_column
from chatlens.session import materialize

# A node's label within its block: (end of its position range, level).
NodeLabel = tuple[int, int]

_PROOF_SCHEMA = "top binary, siblings array<binary>, places array<byte>"


class Message(NamedTuple):
    """A ``payload`` addressed to the node with this ``label``, delivered in ``sender`` order."""

    label: NodeLabel
    sender: int
    payload: Any


class MessageQueue:
    """A priority queue that merges a sorted stream of stored messages with newly sent ones."""

    def __init__(self, stored_messages: Iterable[Message]):
        self._stored = iter(stored_messages)
        self._heap = []
        self._admit()

    def __bool__(self) -> bool:
        return bool(self._heap)

    def send(self, message: Message) -> None:
        """Enqueue a message for a label that has not been visited yet."""
        heapq.heappush(self._heap, message)

    def deliver(self) -> tuple[NodeLabel, list]:
        """Pop all messages for the smallest pending label and return the label and their payloads."""
        label, payloads = self._heap[0].label, []
        while self._heap and self._heap[0].label == label:
            message = heapq.heappop(self._heap)
            payloads.append(message.payload)
            if message is self._admitted:
                self._admit()
        return label, payloads

    def _admit(self) -> None:
        self._admitted = next(self._stored, None)
        if self._admitted is not None:
            self.send(self._admitted)


@dataclass(frozen=True)
class MerkleTrees:
    """Merkle trees where each parent is the SHA-256 of the hex digests of ``fanout`` consecutive nodes.

    An incomplete last group is hashed too, and hashing repeats until only the root remains. Node
    DataFrames have a ``tree`` name, a zero-based ``position`` and a binary ``digest``.
    ``tier_levels`` controls the block size and does not affect the result.
    """

    fanout: int = 2
    tier_levels: int = 10

    def __post_init__(self):
        if (
            not 2 <= self.fanout <= 127
            or not 1 < self.fanout**self.tier_levels <= 2**16
        ):
            raise ValueError("a run has 2 to 127 nodes, and a block at most 65,536")

    def sweep_up(self, leaves: DataFrame) -> list[DataFrame]:
        """Return each tier's input nodes, from the materialized ``leaves`` up to the roots."""
        tiers = [leaves]
        max_position = leaves.agg(F.max("position")).first()[0]
        schema = "tree string, position long, digest binary"
        while max_position:
            block_roots = self._blocks(tiers[-1]).applyInArrow(
                lambda block: self._top(block), schema
            )
            tiers.append(materialize(block_roots))
            max_position //= self.fanout**self.tier_levels
        return tiers

    def sweep_down(self, tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
        """Return the leaves with their root digest (``top``) and inclusion proofs.

        A proof has one entry per level in both ``siblings``, the other digests in the group, and
        ``places``, the node's index in that group. ``roots`` is the last of the ``tiers`` with these
        two columns added; they hold the suffix shared by every proof in the tree.
        """
        proofs_df = roots.withColumn("top", F.col("digest"))
        for tier in reversed(tiers[:-1]):
            suffixes = proofs_df.select("tree", "position", "top", "siblings", "places")
            schema = f"{tier.schema.toDDL()}, {_PROOF_SCHEMA}"
            blocks = self._blocks(tier).cogroup(suffixes.groupBy("tree", "position"))
            proofs_df = blocks.applyInArrow(
                lambda block, root_proof: self._proofs(block, root_proof), schema
            )
        return proofs_df

    def _blocks(self, nodes: DataFrame) -> GroupedData:
        block = F.expr(f"position div {self.fanout**self.tier_levels}")
        return nodes.withColumn("block", block).groupBy("tree", "block")

    def _top(self, block: pa.Table) -> pa.Table:
        *_, (_, digest, _) = self._forward(block.sort_by("position"))
        root_key = block.select(["tree", "block"])[:1].rename_columns(
            ["tree", "position"]
        )
        return root_key.append_column("digest", [[digest]])

    def _proofs(self, block: pa.Table, root_proof: pa.Table) -> pa.Table:
        block, (suffix,) = block.sort_by("position"), root_proof.to_pylist()
        steps = list(zip(suffix["siblings"], suffix["places"]))
        proofs = self._backward(
            {label: children for label, _, children in self._forward(block)}, steps
        )
        step_indices = np.fromiter(chain.from_iterable(proofs), np.int64)
        offsets = lengths_to_offsets([len(proof) for proof in proofs])
        block = block.drop_columns("block").append_column(
            "top", [[suffix["top"]] * len(block)]
        )
        for i, (name, dtype) in enumerate(
            [("siblings", pa.binary()), ("places", pa.int8())]
        ):
            values = pa.array([step[i] for step in steps], dtype)
            block = block.append_column(
                name, to_list_column(values.take(step_indices), offsets)
            )
        return block

    def _forward(
        self, block: pa.Table
    ) -> Iterator[tuple[NodeLabel, bytes, list[bytes]]]:
        """Yield (label, digest, child digests) for the nodes of a sorted block, ending with its root."""
        digests = block["digest"].to_pylist()
        is_leftmost = block["block"][0].as_py() == 0
        if is_leftmost and len(digests) == 1:
            yield self._label(0, 0), digests[0], []
            return
        queue = MessageQueue(self._to_parent(0, *leaf) for leaf in enumerate(digests))
        while queue:
            (end, level), children = queue.deliver()
            digest = hashlib.sha256(b"".join(children).hex().encode()).digest()
            yield (end, level), digest, children
            index = end // self.fanout**level - 1
            is_tree_root = is_leftmost and index == 0 and not queue
            if level < self.tier_levels and not is_tree_root:
                queue.send(self._to_parent(level, index, digest))

    def _backward(
        self, children: dict[NodeLabel, list[bytes]], steps: list[tuple[bytes, int]]
    ) -> list[tuple[int, ...]]:
        """Extend ``steps``, the block root's proof, in place and return each leaf's indices into it."""

        def make_message(label: NodeLabel, suffix: tuple[int, ...]) -> Message:
            return Message((-label[0], -label[1]), 0, suffix)

        queue = MessageQueue([make_message(max(children), tuple(range(len(steps))))])
        proofs = []
        while queue:
            negated_label, (suffix,) = queue.deliver()
            end, level = -negated_label[0], -negated_label[1]
            if level == 0:
                proofs.append(suffix)
                continue
            digests = children[end, level]
            first_child = end // self.fanout ** (level - 1) - self.fanout
            for i in range(len(digests)):
                queue.send(
                    make_message(
                        self._label(level - 1, first_child + i), (len(steps), *suffix)
                    )
                )
                steps.append((b"".join(digests[:i] + digests[i + 1 :]), i))
        return proofs[::-1]

    def _to_parent(self, level: int, index: int, digest: bytes) -> Message:
        return Message(self._label(level + 1, index // self.fanout), index, digest)

    def _label(self, level: int, index: int) -> NodeLabel:
        return (index + 1) * self.fanout**level, level
