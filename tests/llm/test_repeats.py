"""Tests for repeated passage removal against brute-force n-gram counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.llm import queries, queries_sql
from chatlens.llm.fm_index import END_SYMBOL, FMIndex, WaveletTree
from chatlens.llm.repeats import remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    documents,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, rows_of


def expected_rows(texts, window):
    doc_words = [split_words(text) for text in texts]
    doc_ngrams = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    for text, words, ngrams in zip(texts, doc_words, doc_ngrams):
        removed_indices = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        yield text, len(words), sorted(removed_indices), [
            w for i, w in enumerate(words) if i not in removed_indices
        ]


def actual_rows(result):
    for row in rows_of(result):
        removed_indices = [
            i for span in row.removed_spans for i in range(span["start"], span["stop"])
        ]
        assert row.n_removed == len(removed_indices)
        yield row.text, row.n_words, removed_indices, split_words(row.kept_text)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(st.text("abcd", min_size=1, max_size=14), st.booleans()), min_size=1
    )
)
def test_matching_statistics_match_brute_force(passages):
    joined = "".join(f"{text} " for text, _ in passages)
    symbols = np.unique(list(joined), return_inverse=True)[1]
    duplicate_mask = np.repeat(
        [is_duplicate for _, is_duplicate in passages],
        [len(text) + 1 for text, _ in passages],
    )
    counts = Counter()
    for text, is_duplicate in passages:
        for stop in range(len(text) + 1):
            counts.update(
                [text[start:stop] for start in range(stop)] * (1 + is_duplicate)
            )
    assert symbols[-1] == END_SYMBOL
    for repeated in (False, True):
        match_lengths = [
            sum(counts[joined[i : i + n]] > repeated for n in range(1, 15))
            for i in range(len(joined))
        ]
        assert (
            FMIndex(symbols, duplicate_mask)
            .matching_statistics(symbols, repeated)
            .tolist()
            == match_lengths
        )


def test_wavelet_tree_size_is_within_entropy_bound():
    sequence = np.unique(
        np.random.default_rng(0).zipf(1.5, 20_000), return_inverse=True
    )[1]
    probs = np.bincount(sequence) / len(sequence)
    assert WaveletTree(sequence).n_bits < len(sequence) * (1 - probs @ np.log2(probs))


@pytest.mark.parametrize("window, shard_passages", [(1, 100), (9, 3), (35, 4_000)])
def test_matches_brute_force(spark, window, shard_passages):
    rng = random.Random(window)
    shared = generate_prose("shared", 60)
    footer = generate_prose("footer", 7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("abc", k=rng.randint(0, 80))) for _ in range(40)),
        *(
            f"{generate_prose(i, 30)}\n{footer} {generate_prose(-i - 1, 30)}"
            for i in range(30)
        ),
        f"  {generate_prose('a', 40)}  {shared}\n",
        shared.replace(" ", "\t\n") + " " + generate_prose("b", 40),
        shared.upper(),
        " ".join(shared.split()[:34]),
        " ".join(shared.split()[5:40]),
        "again " * 36,
        "once " * 35,
        f"{generate_prose('long', 30_000)} {shared} {generate_prose('end', 5)}",
    ]
    result = remove_repeated_passages(
        documents(spark, texts), window, "text", shard_passages
    )
    assert_same_rows(actual_rows(result), expected_rows(texts, window))


def test_preserves_whitespace_and_extra_columns_and_counts_duplicate_rows(spark):
    texts = ["a\nb  p q r\tc\n", "p q r d", "x y z", "x y z", None]
    docs = documents(spark, texts, [1, None, 3, 3, None]).withColumns(
        {
            name: F.lit("mine")
            for name in ("n_words", "text_key", "_found", "_FIELDS", "a.b")
        }
    )
    result = remove_repeated_passages(docs, 3)
    assert_same_rows(
        result.select("doc_id", "n_words", "kept_text"),
        [(1, 6, "a\nb  c\n"), (None, 4, "d"), (3, 3, ""), (3, 3, ""), (None, 0, "")],
    )
    passthrough_df = result.select("text_key", "_found", "_FIELDS", "`a.b`").distinct()
    assert_same_rows(passthrough_df, [("mine",) * 4])


def test_empty_table(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, corpus_dir):
    result = queries.repeated_passages(spark, corpus_dir)
    assert_matches_sql(result, queries_sql.REPEATED_PASSAGES, corpus_dir)
