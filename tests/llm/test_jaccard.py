"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from chatlens.llm import queries, queries_sql
from chatlens.llm.jaccard import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    assert_matches_sql,
    documents,
    generate_prose,
    find_connected_components,
    split_words,
)
from tests.support import assert_same_rows


def expected_groups(texts, join):
    shingle_size = join.shingle_words
    shingle_sets = []
    for words in (split_words(ascii_lower(text)) for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append({tuple(words[i : i + shingle_size]) for i in starts})
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= join.percent * len(left | right)
    ]
    return zip(
        range(len(texts)),
        map(len, shingle_sets),
        find_connected_components(len(texts), edges),
    )


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def assert_matches_expected_groups(spark, texts, join):
    result_df = join.groups(documents(spark, texts)).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_same_rows(result_df, expected_groups(texts, join))


def test_groups_match_brute_force_for_chains_boilerplate_and_near_misses(spark):
    rng = random.Random(1)
    chain = [generate_prose("chain", 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 5))
    boilerplate = generate_prose("banner", 80)
    long_text = generate_prose("long", 25_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *chain,
        *(
            apply_random_edits(rng, generate_prose(i % 12, 120), rng.randint(2, 9))
            for i in range(200)
        ),
        *(
            f"{boilerplate} {generate_prose(1_000 + i, rng.randint(8, 40))}"
            for i in range(60)
        ),
        *(generate_prose("cut", n) for n in (79, 104, 138)),
        "Two Words",
        "two\nwords",
        long_text,
        apply_random_edits(rng, long_text, 40),
    ]
    assert_matches_expected_groups(
        spark, texts, JaccardJoin(list_entries=4, chunk_shingles=700)
    )


@pytest.mark.parametrize("percent", [60, 75])
def test_dense_small_sets(spark, percent):
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(60)]
    weights = [1 / (rank + 3) for rank in range(60)]
    texts = [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 9)))
        for _ in range(600)
    ]
    assert_matches_expected_groups(
        spark, texts, JaccardJoin(percent, 1, sketch_cells=101, list_entries=10)
    )


def test_long_posting_lists_are_split_when_sketch_is_saturated(spark, monkeypatch):
    max_lengths = []
    original_tile_lists = JaccardJoin._tile_lists

    def spy_tile_lists(join, postings_df):
        tiles_df = original_tile_lists(join, postings_df)
        for df in (postings_df, tiles_df):
            max_lengths.append(
                df.groupBy("list").count().agg(F.max("count")).first()[0]
            )
        return tiles_df

    monkeypatch.setattr(JaccardJoin, "_tile_lists", spy_tile_lists)
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(25)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(6, 9))) for _ in range(500)]
    assert_matches_expected_groups(
        spark, texts, JaccardJoin(shingle_words=1, sketch_cells=1, list_entries=10)
    )
    assert max_lengths[0] > 100 and max_lengths[1] < 50


def test_deduplicate_keeps_one_row_per_group(spark):
    text = generate_prose(1, 100)
    other_text = generate_prose(2, 100)
    rows = [
        (7, text),
        (4, text + " more"),
        (4, text + " more"),
        (None, text),
        (None, other_text),
    ]
    rows += [
        (None, other_text),
        (4, generate_prose(3, 50)),
        (8, None),
        (8, None),
        (9, " "),
    ]
    ids, texts = zip(*rows)
    conflicting_columns = {
        name: F.lit(0)
        for name in ("_row", "_stays", "leader", "size", "text_key", "id")
    }
    docs_df = documents(spark, texts, ids).withColumns(conflicting_columns)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[i] for i in (1, 4, 6, 7, 9)]
    )
    groups_df = JaccardJoin().groups(docs_df.withColumn("component_id", F.lit("stale")))
    expected_component_ids = [4, 4, 4, 4, None, None, 4, 8, 8, 9]
    assert_same_rows(
        groups_df.select("doc_id", "component_id"), zip(ids, expected_component_ids)
    )


def test_empty_table(spark):
    assert JaccardJoin().groups(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, corpus_dir):
    result_df = queries.near_duplicate_groups(spark, corpus_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_GROUPS, corpus_dir)
