"""Tests for curriculum-based source mixing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chatlens.llm import queries, queries_sql
from chatlens.llm.curriculum import Curriculum, allocate_with_caps
from chatlens.sources.tables import create_small_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    split_words,
)
from tests.support import assert_same_rows, group_rows, rows_of


def make_corpus_df(spark, **docs_per_source):
    """Create ten-word documents for each source; the source name ``none`` maps to null."""
    sources = [name for name, n in docs_per_source.items() for _ in range(n)]
    rows = [
        (i, "word " * 10, None if name == "none" else name)
        for i, name in enumerate(sources)
    ]
    return create_small_table(spark, rows, "doc_id long, text string, source string")


def test_allocation_redistributes_excess_within_caps():
    allocations = allocate_with_caps(
        100, np.array([5.0, 2, 1]), np.array([30.0, 40, 300])
    )
    assert allocations.tolist() == [30, 40, 30]
    assert allocate_with_caps(
        100, np.array([1.0, 0]), np.array([30.0, 300])
    ).tolist() == [30, 0]


def test_targets_follow_code_point_order_with_nulls_last(spark):
    docs_df = make_corpus_df(spark, a=100, B=10, é=100, none=220)
    plan_df = Curriculum(queries.rotating_schedules).plan(docs_df)
    sampled_size = F.sum(F.col("size") * F.size("turns"))
    assert_same_rows(
        plan_df.groupBy("source", "source_size", "target").agg(
            sampled_size, F.max(F.size("turns"))
        ),
        [
            ("B", 100, 300.0, 300, 3),
            ("a", 1_000, 1_000.0, 1_000, 1),
            ("é", 1_000, 500.0, 500, 1),
            (None, 2_200, 2_500.0, 2_500, 2),
        ],
    )


def test_training_order_follows_schedules(spark):
    schedules = {"early": [2, 0], "late": [0, 0, 4], "steady": [1]}
    docs_df = make_corpus_df(spark, early=400, late=100, steady=400, unlisted=300)
    rows = rows_of(Curriculum(schedules, budget=0.75).arrange(docs_df))
    assert Counter(row.source for row in rows) == {
        "early": 300,
        "late": 300,
        "steady": 300,
    }
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    source_counts = Counter()
    for i, row in enumerate(rows):
        t = row.progress
        cumulative_weights = {
            "early": 2 * t - t * t,
            "late": 4 * max(t - 0.5, 0) ** 2,
            "steady": t,
        }
        assert 300 * cumulative_weights[row.source] == pytest.approx(
            source_counts[row.source] + 0.5
        )
        assert 3_000 * sum(cumulative_weights.values()) == pytest.approx(row.position)
        assert abs(row.position - 10 * i) <= 20
        assert row.epoch == (
            source_counts["late"] // 100 if row.source == "late" else 0
        )
        source_counts[row.source] += 1


def test_handles_edge_case_rows_column_name_conflicts_and_repartitioning(
    spark, settings
):
    texts = [*EDGE_CASE_TEXTS, "long " * 50_000, "same row", "same row", "no id"]
    ids = [*range(len(texts) - 3), 20, 20, None]
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("size", "turns", "_own", "_row", "range", "a.b")
    }
    docs_df = (
        documents(spark, texts, ids)
        .withColumns(conflicting_columns)
        .withColumn("source", F.lit("only"))
    )
    curriculum = Curriculum({"only": [1, 3]}, budget=2)
    baseline_rows = curriculum.arrange(docs_df, with_turns=False).collect()
    assert Counter(baseline_rows) == Counter(
        row for row in docs_df.collect() * 2 if split_words(row.text)
    )
    assert list(baseline_rows[0].asDict()) == docs_df.columns
    settings({"spark.sql.shuffle.partitions": "13"})
    assert (
        curriculum.arrange(docs_df.repartition(5), with_turns=False).collect()
        == baseline_rows
    )


def test_empty_table_and_negative_weights(spark):
    assert (
        Curriculum(queries.rotating_schedules).arrange(documents(spark, [])).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        Curriculum({"a": [1, -1]}).plan(make_corpus_df(spark, a=1))


def test_query_meets_source_targets_within_tolerance(spark, corpus_dir):
    result_df = queries.source_mix(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.SOURCE_SIZES, corpus_dir)
    rows_by_source = group_rows(
        rows_of(result_df), lambda row: (row.source_size, row.target)
    )
    assert sum(target - size for size, target in rows_by_source) == pytest.approx(
        0, abs=1e-6
    )
    for (_, target), rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in rows)


def test_mix_matches_reference_simulation_and_breaks_ties_by_id(spark):
    schedules = {"a": [3, 0, 1], "b": [1], "c": [1]}
    progress_grid = np.linspace(0, 1, 200_001)
    sizes = {"a": [1 + i % 7 for i in range(42)], "b": [4] * 20, "c": [4] * 20}
    texts = [("word " * size, source) for source in sizes for size in sizes[source]]
    rows = [(doc_id, *row) for doc_id, row in enumerate(texts)]
    docs_df = create_small_table(spark, rows, "doc_id long, text string, source string")
    shuffled_rows = docs_df.orderBy(
        F.pmod(F.xxhash64(F.lit(0), "doc_id", "text"), F.lit(2**62))
    ).collect()

    midpoints = (progress_grid[1:] + progress_grid[:-1]) / 2
    cumulative_weights = {}
    for source, weights in schedules.items():
        rates = np.interp(midpoints, np.linspace(0, 1, len(weights)), weights)
        cumulative_weights[source] = np.append(0, np.cumsum(rates))
    total = sum(cumulative_weights.values())
    scale = 2 * sum(map(sum, sizes.values())) / total[-1]
    samples = []
    for source, source_rows in group_rows(
        shuffled_rows, lambda row: row.source
    ).items():
        offset = 0
        for row in source_rows * 3:
            size = len(split_words(row.text))
            if offset + size / 2 < scale * cumulative_weights[source][-1]:
                position = np.interp(
                    offset + size / 2, scale * cumulative_weights[source], scale * total
                )
                samples.append((position, row.doc_id))
            offset += size
    positions, ids = zip(*sorted(samples))
    mixed_rows = rows_of(Curriculum(schedules, budget=2).arrange(docs_df))
    assert len(set(positions)) < len(positions)
    assert [row.doc_id for row in mixed_rows] == list(ids)
    assert [row.position for row in mixed_rows] == pytest.approx(positions, abs=1e-3)
