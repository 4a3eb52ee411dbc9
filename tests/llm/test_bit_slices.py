"""Tests for exact top-k inner product search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import queries, queries_sql
from chatlens.llm.bit_slices import top_inner_products
from chatlens.sources.tables import create_small_table
from tests.llm.support import assert_matches_sql
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def expected_rows(rows, k):
    quantised = {
        (i, tuple(math.floor(1_024 * x) for x in vector)) for i, vector in rows
    }
    for query_id, query in quantised:
        if query_id % 10 == 0:
            candidates = [
                (-sum(map(int.__mul__, query, v)), i)
                for i, v in quantised
                if i != query_id
            ]
            for rank, (negated_score, i) in enumerate(sorted(candidates)[:k], 1):
                yield query_id, rank, i, -negated_score


@pytest.mark.parametrize("k, block_rows", [(10, 70), (1, 1_000), (500, 100)])
def test_matches_brute_force(spark, k, block_rows):
    rng = np.random.default_rng(k)
    vectors = [
        *rng.normal(size=(150, 6)).tolist(),
        *(rng.integers(-1, 2, (150, 6)) / 1_024).tolist(),
        *([[0.0] * 6, [], [0.5], [1.0] * 9, [-1e6, 1e6], [1e6, -1e6], [0.25] * 6] * 10),
    ]
    valid_rows = [
        *enumerate(vectors),
        (0, vectors[0]),
        (3, vectors[3]),
        (10, vectors[11]),
    ]
    valid_rows.append((999, [0.0, 0.0, 1e9]))
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0]]
    rows = [
        *valid_rows,
        (None, [9.0] * 6),
        *zip(range(1_000, 1_050, 10), invalid_vectors),
    ]
    conflicting_columns = {
        name: F.lit("mine") for name in ("id", "vector", "block", "score", "rank")
    }
    vectors_df = create_small_table(spark, rows, VECTORS_SCHEMA).withColumns(
        conflicting_columns
    )
    queries_df = vectors_df.filter(F.col("vec_id") % 10 == 0)
    result_df = top_inner_products(
        queries_df, vectors_df, k, block_rows=block_rows, group_queries=15
    )
    assert_same_rows(result_df, expected_rows(valid_rows, k))


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = create_small_table(
        spark, [(0, [1e300]), (1, [1e30]), (2, [-1e30]), (3, [0.001])], VECTORS_SCHEMA
    )
    expected = [(0, 1, 1, 2**63 - 1), (0, 2, 3, 2**60), (0, 3, 2, 1 - 2**63)]
    assert_same_rows(
        top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df), expected
    )


def test_empty_and_single_row_inputs_return_no_matches(spark):
    empty_df = create_small_table(spark, [], VECTORS_SCHEMA)
    single_row_df = create_small_table(spark, [(0, [1.0])], VECTORS_SCHEMA)
    for queries_df, vectors_df in (
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert top_inner_products(queries_df, vectors_df).collect() == []


def test_query_matches_sql(spark, corpus_dir):
    result_df = queries.nearest_vectors(spark, corpus_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_matches_sql(result_df, queries_sql.NEAREST_VECTORS, corpus_dir)
