"""Tests that sketch-based estimates stay within their documented error bounds."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from chatlens.operators import heavy_hitters
from chatlens.operators.heavy_hitters import HeavyHitters
from chatlens.queries import chats, terms
from tests import brute_force
from tests.support import group_rows, rows_of, table


def test_turn_length_quantiles(spark, training_dir):
    turns = [
        ((row.agent, turn[0]), len(turn[2]))
        for row in table(training_dir, "transcripts")
        for turn in brute_force.turns(row.chat)
    ]
    groups = group_rows(turns, lambda turn: turn[0])
    result = rows_of(chats.approx_turn_length_quantiles(spark, training_dir))
    assert len(result) == len(groups)
    for row in result:
        lengths = [length for _, length in groups[row[:2]]]
        assert (row.n_turns, row.max_length) == (len(lengths), max(lengths))
        for quantile, value in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert value in lengths
            assert sum(length <= value for length in lengths) >= (
                quantile - 0.005
            ) * len(lengths)
            assert sum(length < value for length in lengths) <= (
                quantile + 0.005
            ) * len(lengths)


def test_vocabulary_growth(spark, training_dir):
    annotator = brute_force.Annotator(training_dir)
    tokens = [
        (
            row.department,
            row.chat_date.date() - timedelta(row.chat_date.weekday()),
            word,
        )
        for row in table(training_dir, "transcripts")
        if row.chat_date
        for word in annotator.chat_words(row.chat)
    ]
    by_department = group_rows(tokens, lambda token: token[0])
    result = rows_of(terms.approx_vocabulary_growth(spark, training_dir))
    assert len(result) == len({token[:2] for token in tokens})
    for row in result:
        cumulative = [
            token
            for token in by_department[row.department]
            if token[1] <= row.week_start
        ]
        weekly = [token for token in cumulative if token[1] == row.week_start]
        assert row.n_words == len(weekly)
        for estimate, window in (
            (row.est_distinct, weekly),
            (row.est_distinct_so_far, cumulative),
        ):
            exact = len({word for *_, word in window})
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_frequent_words(rows, counts):
    """Assert that all words with a frequency of at least 0.1% are reported, and none below 0.05%."""
    total = counts.total()
    assert {word for word in counts if 1_000 * counts[word] >= total} <= {
        row.word for row in rows
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total <= 2_000 * counts[word]
        assert 0 <= counts[word] - estimate <= total / 2_000


def test_frequent_terms(spark, training_dir):
    annotator = brute_force.Annotator(training_dir)
    rows = table(training_dir, "transcripts")
    counts = Counter(word for row in rows for word in annotator.chat_words(row.chat))
    assert_frequent_words(
        rows_of(terms.approx_frequent_terms(spark, training_dir)), counts
    )


def test_large_vocabulary_sketches_merge_within_error_bound(spark, tmp_path):
    samples = np.random.default_rng(0).zipf(1.1, size=(2, 3_000, 100)).astype(str)
    daily_dfs = [
        spark.createDataFrame(pa.table({"terms": sample.tolist()}))
        for sample in samples
    ]
    daily_dfs = [df.repartition(5) for df in daily_dfs]
    HeavyHitters.of(daily_dfs[0], 2_000).save(f"{tmp_path}/monday")
    merged = HeavyHitters.load(spark, f"{tmp_path}/monday").merge(
        HeavyHitters.of(daily_dfs[1], 2_000)
    )
    counts = Counter(samples.ravel().tolist())
    assert merged.counters.count() <= 2_001 < len(counts) / 50
    assert_frequent_words(rows_of(merged.frequent(0.001)), counts)
    assert HeavyHitters.of(daily_dfs[0].limit(0)).frequent(0.001).collect() == []
    with pytest.raises(ValueError, match="can miss"):
        merged.frequent(0.0001)


@pytest.mark.parametrize("n_words", [1_000, 1_200_000])
def test_partition_summary_is_bounded_regardless_of_vocabulary_size(n_words):
    indices = np.arange(1_200_000)
    words = pa.array(indices % n_words * (indices % 2)).cast(pa.string())
    documents = pa.table(
        {"terms": pa.ListArray.from_arrays(np.arange(0, 1_200_001, 100), words)}
    )
    summary = pa.Table.from_batches(
        heavy_hitters._summarise_partition(50, documents.to_batches(1_000))
    )
    counts = dict(zip(*summary.to_pydict().values()))
    assert (
        len(summary) <= 51
        and sum(counts.values()) == len(words)
        and counts["0"] > 570_000
    )
