"""Tests for near-duplicate embedding detection against brute-force cosine similarity."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import queries
from chatlens.llm.collisions import CollisionDedup
from chatlens.sources.tables import create_small_table
from tests.llm.support import find_connected_components
from tests.support import assert_same_rows, rows_of, table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]
COUNT_COLUMNS = ["n_links", "n_verified"]


def units(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def expected_rows(vectors, labels):
    adjacency = (units(vectors) @ units(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    components = find_connected_components(
        len(labels), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    return [
        (i, adjacency[i].sum() - 1, component_id, component_id == i)
        for i, component_id in enumerate(components)
    ]


def make_embeddings_df(spark, vectors, labels):
    rows = zip(range(len(labels)), vectors.tolist(), labels.tolist())
    return create_small_table(spark, rows, EMBEDDINGS_SCHEMA)


@pytest.mark.parametrize("centre", [0, 1.2], ids=["centred", "mean cosine 0.6"])
def test_high_recall_and_no_false_positives_near_threshold(spark, centre):
    rng, n = np.random.default_rng(0), 2_000
    base_vectors = units(rng.normal(centre, size=(n, 64)))
    noise = rng.normal(size=(n, 64))
    orthogonal = units(
        noise - base_vectors * (noise * base_vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.where(np.arange(n) % 4 == 0, 0.9299, 0.9301)[:, None]
    vectors = np.concatenate(
        [
            base_vectors,
            3 * (cosines * base_vectors + np.sqrt(1 - cosines**2) * orthogonal),
        ]
    )
    labels = np.zeros(2 * n, int)
    result_df = CollisionDedup(cell_rows=64).groups(
        make_embeddings_df(spark, vectors, labels)
    )
    n_found, n_verified = np.array(
        sorted(rows_of(result_df.select("vec_id", *COUNT_COLUMNS)))
    ).T[1:]
    n_expected = np.array([row[1] for row in expected_rows(vectors, labels)])
    assert (n_found <= n_expected).all() and n_found.sum() >= 0.985 * n_expected.sum()
    assert n_found.sum() <= n_verified.sum() < 0.05 * len(vectors) ** 2


def test_bitmap_collision_counts_match_brute_force():
    projections = np.random.default_rng(2).normal(scale=0.4, size=(32, 130))
    distances = np.abs(projections[:, :, None] - projections[:, None])
    counts = (distances < 1.5 * math.sqrt(2 - 2 * 0.93)).sum(axis=0)
    for min_collisions in (1, 16, 22, 32):
        pairs = CollisionDedup()._colliding(projections, min_collisions)
        assert np.array_equal(pairs, np.nonzero(counts >= min_collisions))


def test_uncentred_vectors_use_more_hyperplanes(spark):
    rng = np.random.default_rng(3)
    dedup = CollisionDedup(cell_rows=2)
    rows = [
        (group, vector)
        for group in (0, 1)
        for vector in rng.normal(group / 2, size=(3_000, 32)).tolist()
    ]
    partition_params = sorted(
        rows_of(
            dedup._cuts(
                create_small_table(spark, rows, "group int, vector array<double>")
            )
        )
    )
    assert 0 < partition_params[0].n_planes < partition_params[1].n_planes


def test_edges_are_counted_once_for_dense_clusters_duplicates_and_chains(spark):
    rng = np.random.default_rng(1)
    cluster = rng.normal(size=16) + 0.05 * rng.normal(size=(300, 16))
    angles = 0.2 * np.arange(12)[:, None]
    chain = np.hstack([np.cos(angles), np.sin(angles), np.zeros((12, 14))])
    vectors = np.vstack(
        [cluster, cluster[:1].repeat(200, axis=0), chain, rng.normal(size=(200, 16))]
    )
    labels = np.where(np.arange(len(vectors)) < 400, np.arange(len(vectors)) % 2, 0)
    result_df = CollisionDedup(cell_rows=20).groups(
        make_embeddings_df(spark, vectors, labels)
    )
    assert_same_rows(result_df.select(RESULT_COLUMNS), expected_rows(vectors, labels))


def test_handles_edge_case_rows_and_column_name_conflicts(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(20 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(7, [1.0, 0.0], None), (8, [1.0, 0.0], None), (9, [1.0, 0.0, 0.0], 1)]
    expected_singletons = [(row[0], 0, row[0], True) for row in rows]
    rows += [
        (3, [1.0, 0.0], 1),
        (3, [1.0, 0.0], 1),
        (None, [1e300, 0.0], 1),
        (5, [1e-300, 0.0], 1),
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("key", "group", "node", "kept", "_found")
    }
    result_df = CollisionDedup().groups(
        create_small_table(spark, rows, EMBEDDINGS_SCHEMA).withColumns(
            conflicting_columns
        )
    )
    expected_duplicates = [
        (3, 3, 3, True),
        (3, 3, 3, True),
        (None, 3, 3, False),
        (5, 3, 3, False),
    ]
    assert_same_rows(
        result_df.select(RESULT_COLUMNS), expected_singletons + expected_duplicates
    )


def test_empty_table(spark):
    assert (
        CollisionDedup()
        .groups(create_small_table(spark, [], EMBEDDINGS_SCHEMA))
        .collect()
        == []
    )


def test_query_matches_brute_force(spark, corpus_dir):
    _, vectors, labels = map(np.array, zip(*sorted(table(corpus_dir, "embeddings"))))
    result_df = queries.near_duplicate_vectors(spark, corpus_dir)
    assert_same_rows(result_df, expected_rows(vectors, labels))


def test_query_finds_injected_near_duplicates(spark, corpus_dir, tmp_path):
    _, vectors, labels = map(np.array, zip(*sorted(table(corpus_dir, "embeddings"))))
    noise = 0.25 * units(np.random.default_rng(4).normal(size=vectors.shape))
    vectors = np.vstack([vectors, (units(vectors) + noise)[::2]])
    labels = np.append(labels, np.where(np.arange(len(labels)) % 8, labels, -1)[::2])
    make_embeddings_df(spark, vectors, labels).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = expected_rows(vectors, labels)
    assert sum(row[1] for row in expected) > len(labels) / 3
    assert_same_rows(queries.near_duplicate_vectors(spark, str(tmp_path)), expected)
