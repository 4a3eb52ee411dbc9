"""Tests for the Merkle manifest: tree construction, inclusion proofs and verification."""

import hashlib

import pytest
from pyspark.sql import functions as F

from chatlens.llm import queries
from chatlens.llm.manifest import MerkleManifest, proof_to_hex
from chatlens.llm.time_forward import MerkleTrees, Message, MessageQueue
from chatlens.sources.tables import create_small_table
from tests.llm.support import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows, group_rows, rows_of


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(doc_id, text, lang, source, n_chars):
    values = (doc_id, source, lang, n_chars, text)
    return digest(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_reference_tree(nodes, fanout):
    """Return the root hash and each leaf's proof: its left and right sibling hashes per level."""
    proofs, span = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // span, fanout)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes, span = [digest(*siblings) for siblings in sibling_groups], span * fanout
    return nodes[0], proofs


def build_reference_manifest(rows, fanout=2):
    """Yield each row with its leaf hash, subtree root, Merkle root and inclusion proof."""
    rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(*row))
    )
    groups = group_rows(rows, lambda row: (row[2] is not None, (row[2] or "").encode()))
    groups = [groups[key] for key in sorted(groups)]
    trees = [
        build_reference_tree([compute_leaf_hash(*row) for row in group], fanout)
        for group in groups
    ]
    root, subroot_proofs = build_reference_tree(
        [subroot for subroot, _ in trees], fanout
    )
    for group, (subroot, proofs), subroot_proof in zip(groups, trees, subroot_proofs):
        for row, proof in zip(group, proofs):
            yield row, compute_leaf_hash(*row), subroot, root, proof + subroot_proof


def assert_entries_match_reference(entries_df, rows, fanout=2):
    expected = [
        (row[0], *digests, "".join(map("".join, proof)))
        for row, *digests, proof in build_reference_manifest(rows, fanout)
    ]
    proof_hex = proof_to_hex(F.col("siblings")).alias("proof")
    assert_same_rows(
        entries_df.select("id", "leaf", "subroot", "root", proof_hex), expected
    )


def test_queue_merges_sent_and_stored_messages_in_order():
    queue = MessageQueue(Message((key, 0), 1, f"stored {key}") for key in (1, 3, 4))
    assert queue.deliver() == ((1, 0), ["stored 1"])
    for key in (3, 2):
        queue.send(Message((key, 0), 0, f"sent {key}"))
    delivered = [queue.deliver()[1] for _ in range(3)]
    assert delivered == [["sent 2"], ["sent 3", "stored 3"], ["stored 4"]] and not queue


@pytest.mark.parametrize("trees", [MerkleTrees(), MerkleTrees(2, 2), MerkleTrees(3, 2)])
def test_matches_reference_for_edge_case_rows_and_varied_group_sizes(spark, trees):
    group_sizes = {
        None: 3,
        "": 1,
        "en": 70,
        "é": 16,
        "z": 17,
        "￿": 4,
        "🙂": 5,
        "de": 2,
        "fr": 9,
    }
    langs = [lang for lang, size in group_sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 101 - 9, EDGE_CASE_TEXTS[i % 8], lang, "web", i)
        for i, lang in enumerate(langs)
    ]
    rows += [rows[5], rows[5], (None,) * 5, (None, "y" * 300_000, "en", None, None)]
    conflicting_columns = {
        name: F.lit("mine") for name in ("id", "tree", "digest", "position", "leaf")
    }
    docs_df = (
        create_small_table(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .withColumns(conflicting_columns)
    )
    manifest = MerkleManifest(trees=trees)
    entries_df = manifest.write(docs_df)
    assert_entries_match_reference(entries_df, rows, trees.fanout)
    assert [row.verified for row in rows_of(manifest.verify(docs_df, entries_df))] == [
        True
    ] * len(rows)


@pytest.mark.parametrize("langs", [["en"], ["en", "de"], ["en", "en"]])
def test_single_leaf_is_its_own_root(spark, langs):
    rows = [(i, "text", lang, "web", 4) for i, lang in enumerate(langs)]
    assert_entries_match_reference(
        MerkleManifest().write(create_small_table(spark, rows, DOCUMENTS_SCHEMA)), rows
    )


def test_persisted_manifest_detects_changed_moved_and_unknown_rows(spark, tmp_path):
    manifest = MerkleManifest()
    rows = [(i, "", "en", "web", 0) for i in range(9)]
    manifest.write(
        create_small_table(spark, rows, DOCUMENTS_SCHEMA), f"{tmp_path}/manifest"
    )
    received_rows = [
        rows[0],
        (1, None, "en", "web", 0),
        (2, "", "de", "web", 0),
        (99, *rows[0][1:]),
    ]
    entries_df = spark.read.parquet(f"{tmp_path}/manifest")
    results = sorted(
        rows_of(
            manifest.verify(
                create_small_table(spark, received_rows, DOCUMENTS_SCHEMA), entries_df
            )
        )
    )
    assert [row.verified for row in results] == [True, False, False, False]
    assert [row.folded_root is None for row in results] == [False, False, False, True]


def test_differences_reports_missing_extra_and_changed_rows(spark):
    texts = ["same", "lost", "doubled", "", "twin", "twin", None]
    ids = [0, 1, 2, 3, 4, 4, None]
    manifest = MerkleManifest()
    docs_df = documents(spark, texts, ids)
    entries_df = manifest.write(docs_df)
    modified_df = documents(
        spark, ["same", "doubled", "doubled", None, "twin", "new"], [0, 2, 2, 3, 4, 5]
    )
    assert_same_rows(
        manifest.differences(
            modified_df.withColumn("surplus", F.lit("mine")), entries_df
        ),
        [
            *((i, 1, 0, "missing") for i in (1, 4, None)),
            *((i, 0, 1, "extra") for i in (2, 5)),
            (3, 1, 1, "changed"),
        ],
    )
    assert manifest.differences(docs_df, entries_df).collect() == []
    missing_rows = rows_of(manifest.differences(documents(spark, []), entries_df))
    assert sum(row.n_missing for row in missing_rows) == len(texts)


def test_empty_table(spark):
    assert (
        queries.manifest_audit(documents(spark, []), documents(spark, [])).collect()
        == []
    )
