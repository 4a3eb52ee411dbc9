"""Merkle manifest: a root digest for a dataset and an inclusion proof for each row.

Each row is a leaf. A group's leaves, ordered by id, form a Merkle tree whose root is the group's
*subroot*. The subroots, ordered by group, form the top-level tree with the dataset's *root*. Any
row can be verified against a trusted root using only its proof. Texts are hashed map-side, so only
digests are shuffled. Trees and proofs are computed by :mod:`chatlens.llm.time_forward`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import quoted_col
from chatlens.llm.time_forward import MerkleTrees
from chatlens.operators.joins import join_lookup
from chatlens.operators.ordering import number_rows
from chatlens.session import materialize, scratch_folder
from chatlens.sources.tables import save_table

_HEX_DIGITS = 64


@dataclass(frozen=True)
class MerkleManifest:
    """Defines which ``fields`` a manifest covers and how rows are grouped and ordered.

    A leaf is the SHA-256 of the fields, each serialised as its UTF-8 length, a colon and its value,
    or as ``-`` if null, so null and empty values differ. Texts are never truncated, and other
    columns are ignored. Groups are sorted by their UTF-8 bytes. Null groups and ids sort first.
    Ties on id are broken by leaf digest, and each duplicate row gets its own leaf. An empty table
    produces an empty manifest.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_column: str = "doc_id"
    group_column: str = "lang"
    trees: MerkleTrees = field(default_factory=MerkleTrees)

    def write(self, docs: DataFrame, path: str | None = None) -> DataFrame:
        """Write the manifest as Parquet, by default to the shared scratch folder, and return it.

        It has one entry per row: ``id``, ``group``, ``position`` within the group, the hex-encoded
        ``leaf``, ``subroot`` and ``root``, and the proof in ``siblings`` and ``places``.
        """
        rows = materialize(
            self._leaves(docs).withColumn("copy", F.monotonically_increasing_id())
        )
        leaves = number_rows(rows, "position", ["id", "digest", "copy"], ["tree"]).drop(
            "copy"
        )
        group_tiers = self.trees.sweep_up(materialize(leaves))
        subroots = group_tiers[-1].select(
            F.col("tree").alias("group"), "digest", F.lit("").alias("tree")
        )
        root_tiers = self.trees.sweep_up(
            materialize(number_rows(subroots, "position", ["group"]))
        )
        root = root_tiers[-1].agg(F.max(_to_hex(F.col("digest")))).first()[0]

        empty_proof = {
            "siblings": F.array().cast("array<binary>"),
            "places": F.array().cast("array<byte>"),
        }
        subroot_proofs = self.trees.sweep_down(
            root_tiers, root_tiers[-1].withColumns(empty_proof)
        )
        subroot_proofs = subroot_proofs.select(
            F.col("group").alias("tree"), *empty_proof
        )
        entries = self.trees.sweep_down(
            group_tiers, join_lookup(group_tiers[-1], subroot_proofs, ["tree"])
        ).select(
            "id",
            F.col("tree").alias("group"),
            "position",
            _to_hex(F.col("digest")).alias("leaf"),
            _to_hex(F.col("top")).alias("subroot"),
            F.lit(root).cast("string").alias("root"),
            *empty_proof,
        )
        return save_table(
            entries, path or scratch_folder(docs.sparkSession, "manifest")
        )

    def verify(self, docs: DataFrame, entries: DataFrame) -> DataFrame:
        """Verify rows against a manifest, returning one result per row with its entry's columns.

        Each row is matched to the first entry with the same leaf, falling back to the first with
        the same id. ``folded_root`` is recomputed from the row's current values and that entry's
        proof, and ``verified`` is true if it equals the root. For an unknown id, the entry columns
        and ``folded_root`` are null.
        """
        first_entry = F.min(F.struct("group", "position"))
        by_leaf = entries.groupBy(F.col("leaf").alias("own_leaf")).agg(
            first_entry.alias("same_leaf")
        )
        by_id = entries.groupBy("id").agg(first_entry.alias("same_id"))
        rows = self._leaves(docs).select(
            "id", _to_hex(F.col("digest")).alias("own_leaf")
        )
        rows = join_lookup(
            join_lookup(rows, by_leaf, ["own_leaf"], "left"), by_id, ["id"], "left"
        )
        rows = rows.withColumn("at", F.coalesce("same_leaf", "same_id"))
        rows = rows.select("id", "own_leaf", "at.*")
        computed_root = compute_root_from_proof(
            F.col("own_leaf"), F.col("siblings"), F.col("places")
        )
        return (
            join_lookup(rows, entries.drop("id"), ["group", "position"], "left")
            .withColumn("folded_root", computed_root)
            .withColumn(
                "verified", (F.col("folded_root") == F.col("root")).eqNullSafe(True)
            )
            .drop("own_leaf")
        )

    def differences(self, docs: DataFrame, entries: DataFrame) -> DataFrame:
        """Reconcile a full copy of the dataset with the manifest and return each mismatched ``id``.

        Unlike :meth:`verify`, this detects missing and duplicated rows. ``n_missing`` counts entries
        without a row and ``n_extra`` counts rows without an entry. ``difference`` is ``missing``,
        ``extra`` or, if both apply, ``changed``. Duplicates are counted individually, and null is
        a valid id. An exact copy returns no rows; an empty copy reports every id as missing.
        """
        actual = self._leaves(docs).select("id", "digest", F.lit(1).alias("surplus"))
        expected = entries.select("id", F.unhex("leaf"), F.lit(-1))
        surplus = F.col("surplus")
        diff_type = F.when(F.col("n_extra") == 0, "missing").when(
            F.col("n_missing") == 0, "extra"
        )
        return (
            actual.union(expected)
            .groupBy("id", "digest")
            .agg(F.sum(surplus).alias("surplus"))
            .filter(surplus != 0)
            .groupBy("id")
            .agg(
                F.sum(F.greatest(-surplus, F.lit(0))).alias("n_missing"),
                F.sum(F.greatest(surplus, F.lit(0))).alias("n_extra"),
            )
            .withColumn("difference", diff_type.otherwise("changed"))
        )

    def _leaves(self, docs: DataFrame) -> DataFrame:
        def serialise_field(name: str) -> Column:
            value = quoted_col(name).cast("string")
            return F.coalesce(
                F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-")
            )

        return docs.select(
            quoted_col(self.id_column).alias("id"),
            quoted_col(self.group_column).cast("string").alias("tree"),
            F.unhex(F.sha2(F.concat(*map(serialise_field, self.fields)), 256)).alias(
                "digest"
            ),
        )


def compute_root_from_proof(leaf: Column, siblings: Column, places: Column) -> Column:
    """Compute the hex-encoded Merkle root from a hex-encoded leaf and its proof."""

    def hash_parent(digest: Column, step: Column) -> Column:
        start = _HEX_DIGITS * step["place"].cast("int") + 1
        return F.sha2(F.overlay(_to_hex(step["others"]), digest, start, 0), 256)

    return F.aggregate(
        F.arrays_zip(siblings.alias("others"), places.alias("place")), leaf, hash_parent
    )


def proof_to_hex(siblings: Column) -> Column:
    """Concatenate a proof's sibling digests as hex, ordered leaf to root and left to right."""
    return F.array_join(F.transform(siblings, _to_hex), "")


def _to_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))
