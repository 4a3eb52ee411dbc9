"""Test topic models for recovery of known topics, output consistency and reproducibility."""

import math
import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chatlens import cli
from chatlens.models.sharded_topics import ShardedTopicModel
from chatlens.models.topic_updates import TopicCounts
from chatlens.models.topics import TopicModel, sampling_rate
from chatlens.queries import topics
from tests import brute_force
from tests.support import (
    assert_same_rows,
    group_rows,
    rows_of,
    table,
    write_files,
    write_stop_words,
)


def make_themed_corpus(spark, *themes, n_docs=200):
    """Generate documents that each sample from one theme's ten terms; the first is empty."""
    rng = random.Random(3)
    terms = [
        [f"{themes[i % len(themes)]}{rng.randrange(10)}" for _ in range(30 if i else 0)]
        for i in range(n_docs)
    ]
    return spark.createDataFrame(pa.table({"id": range(n_docs), "terms": terms}))


def extract_themes(labels):
    return sorted(
        "+".join(sorted({term[:-1] for term in label.split("|")})) for label in labels
    )


@pytest.fixture(scope="module")
def model(spark):
    return TopicModel.fit(make_themed_corpus(spark, "roof", "card"), iterations=40)


def test_sampling_rate_is_a_valid_fraction():
    assert [sampling_rate(n) for n in (0, 1, 200)] == [1, 1, 0.025]


def test_fit_recovers_known_topics(spark, model):
    assert extract_themes(model.labels()) == ["card", "roof"]
    assert model.weights.sum(axis=1) == pytest.approx(1)
    empty, *nonempty = (
        model.mixtures(make_themed_corpus(spark, "roof", "card"))
        .orderBy("id")
        .collect()
    )
    assert (empty.n_terms, empty.mixture) == (0, [0, 0])
    assert all(
        sum(row.mixture) == pytest.approx(1) and max(row.mixture) > 0.9
        for row in nonempty
    )


def test_fit_is_independent_of_row_order_and_partitioning(spark, model):
    shuffled_df = make_themed_corpus(spark, "roof", "card").repartition(3, "id")
    assert TopicModel.fit(shuffled_df, iterations=40).weights == pytest.approx(
        model.weights, rel=1e-9
    )


def test_model_save_and_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    loaded = TopicModel.load(spark, str(tmp_path))
    assert rows_of(loaded.top_terms(spark)) == rows_of(model.top_terms(spark))


def test_empty_documents_have_no_topics(spark):
    docs_df = spark.createDataFrame([(1, [])], "id int, terms array<string>")
    empty_model = TopicModel.fit(docs_df)
    assert empty_model.top_terms(spark).isEmpty()
    assert empty_model.mixtures(docs_df).select("n_terms", "mixture").first() == (
        0,
        [0, 0],
    )


def test_incremental_updates_drift_only_when_themes_change(spark):
    baseline = TopicCounts([], np.zeros((0, 2))).learn(
        make_themed_corpus(spark, "roof", "card"), 20
    )
    assert extract_themes(baseline.labels()) == ["card", "roof"]
    assert (
        baseline.learn(make_themed_corpus(spark, "roof", "card"), 20)
        .drift_from(baseline)
        .max()
        < 0.05
    )
    updated = baseline.learn(make_themed_corpus(spark, "roof", "vets"), 20, memory=0.1)
    assert extract_themes(updated.labels()) == ["roof", "vets"]
    min_drift, max_drift = sorted(updated.drift_from(baseline))
    assert min_drift < 0.2 and max_drift > 0.8


def test_term_just_below_cutoff_in_every_batch_enters_vocabulary(spark):
    model = TopicCounts(["old"], np.ones((1, 2)))
    for batch in range(2):
        terms = [f"a{batch}"] * 4 + [f"b{batch}"] * 4 + ["steady"] * 3
        model = model.learn(spark.createDataFrame(pa.table({"terms": [terms]})), 2)
    assert model.terms == ["steady", "a1"]


def test_documents_with_same_dominant_topic_share_more_terms(spark, training_dir):
    notes, words = brute_force.load_note_words(training_dir)
    counts = brute_force.build_count_matrix(
        words, brute_force.vocabulary(words, 1000, 1)[0]
    )
    actual = sorted(rows_of(topics.lda_document_topics(spark, training_dir)))
    assert [row[:4] for row in actual] == [
        (*note[:2], topic, row.sum())
        for note, row in zip(notes, counts)
        for topic in (0, 1)
    ]

    mixtures = np.reshape([row.probability for row in actual], (-1, 2))
    has_terms = counts.any(axis=1)
    assert mixtures.min() >= 0 and mixtures.sum(axis=1) == pytest.approx(
        has_terms.astype(float)
    )
    dominant = mixtures[has_terms].argmax(axis=1)
    presence = np.sign(counts[has_terms])
    pairs = np.triu_indices(len(dominant), 1)
    overlap = (presence @ presence.T)[pairs]
    same_topic = dominant[pairs[0]] == dominant[pairs[1]]
    assert (
        set(dominant) == {0, 1}
        and overlap[same_topic].mean() > overlap[~same_topic].mean()
    )


def test_choose_topic_count_selects_most_coherent_model(spark, training_dir):
    word_sets = list(map(set, brute_force.load_note_words(training_dir)[1]))

    def doc_frequency(*terms):
        return sum(words.issuperset(terms) for words in word_sets)

    actual = rows_of(topics.choose_topic_count(spark, training_dir))
    assert sorted(row[:2] for row in actual) == [
        (n, i) for n in (2, 5, 10) for i in range(n)
    ]
    for row in actual:
        pairs = combinations(row.top_terms.split("|"), 2)
        scores = [
            math.log((doc_frequency(a, b) + 1) / doc_frequency(a)) for a, b in pairs
        ]
        assert len(scores) == 45 and row.coherence == pytest.approx(np.mean(scores))
    models = group_rows(actual, lambda row: row.n_topics)
    best_n_topics = max(
        sorted(models), key=lambda n: np.mean([row.coherence for row in models[n]])
    )
    assert all(row.chosen == (row.n_topics == best_n_topics) for row in actual)
    assert all(len({row.top_terms for row in rows}) == n for n, rows in models.items())


def test_topic_shares_by_department_and_week(spark, training_dir):
    annotator = brute_force.Annotator(training_dir)
    chats = table(training_dir, "transcripts")
    words = [annotator.chat_words(chat.chat, "User") for chat in chats]
    vocab = set(brute_force.vocabulary(words, 1000, 1)[0])
    expected = Counter(
        (chat.department, chat.chat_date.date() - timedelta(chat.chat_date.weekday()))
        for chat, user_words in zip(chats, words)
        if chat.chat_date and vocab.intersection(user_words)
    )

    actual = rows_of(topics.department_topic_trends(spark, training_dir))
    groups = group_rows(actual, lambda row: row[:2])
    assert groups.keys() == expected.keys()
    for key, rows in groups.items():
        assert sorted(row[2:4] for row in rows) == [
            (topic, expected[key]) for topic in range(10)
        ]
        assert sum(row.mean_share for row in rows) == pytest.approx(1)
    labels = {row.top_terms for row in actual}
    assert len(labels) == 10 and all(
        len(vocab & set(label.split("|"))) == 10 for label in labels
    )
    dominant_topics = {
        max(rows, key=lambda row: row.mean_share).topic for rows in groups.values()
    }
    assert len(dominant_topics) >= 5


def test_sharded_model_recovers_topics_without_collecting_vocabulary(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    themes = ["roof", "card", "pets", "trip"]
    ranks = np.exp(rng.uniform(0, np.log(20_000), size=(2_000, 60))).astype(int)
    terms = [[f"{themes[i % 4]}{rank}" for rank in row] for i, row in enumerate(ranks)]
    docs_df = spark.createDataFrame(
        pa.table({"id": range(2_001), "terms": [*terms, []]})
    )
    collected, df_class = [], type(docs_df)
    with monkeypatch.context() as patch:
        collect = df_class.collect
        patch.setattr(
            df_class,
            "collect",
            lambda df: collected.append(collect(df)) or collected[-1],
        )
        patch.setattr(df_class, "toArrow", None)
        model = ShardedTopicModel.fit(docs_df, 4, n_passes=2, starting_uses=20_000)
    assert max(map(len, collected)) == 1

    rows = rows_of(model.table)
    assert len(rows) == len({term for row in terms for term in row}) > 20_000
    top_pairs = Counter(
        (row.term[:4], np.argmax(row.counts)) for row in rows
    ).most_common(4)
    topic_by_theme = dict(pair for pair, _ in top_pairs)
    assert sorted(topic_by_theme.values()) == [0, 1, 2, 3] and sum(
        n for _, n in top_pairs
    ) > 0.99 * len(rows)
    *nonempty, empty = sorted(rows_of(model.mixtures(docs_df)))
    assert all(
        row.mixture[topic_by_theme[themes[row.id % 4]]] > 0.9 for row in nonempty
    )
    assert empty.mixture == [0.25] * 4
    repartitioned_model = ShardedTopicModel.fit(
        docs_df.repartition(3), 4, 2, 20_000, block_weights=40_000
    )
    assert_same_rows(repartitioned_model.top_terms(), model.top_terms())


def test_full_topic_job_counts_every_word(spark, data_dir, tmp_path):
    input_dir = write_files(table(data_dir, "adhoc_lines"), tmp_path / "in")
    stop_words_path = write_stop_words(data_dir, tmp_path / "stop.txt")
    options = [
        "--stop-words-path",
        stop_words_path,
        "--model-path",
        f"{tmp_path}/model",
    ]
    cli.main(["full-topics", input_dir, f"{tmp_path}/out", *options])
    model = ShardedTopicModel.load(spark, f"{tmp_path}/model")
    notes, words = brute_force.load_note_words(data_dir)
    counts = Counter(word for note in words for word in note)
    assert {row.term: sum(row.counts) for row in rows_of(model.table)} == pytest.approx(
        counts
    )
    assert spark.read.csv(f"{tmp_path}/out/documents").count() == len(notes)
    assert_same_rows(topics.full_vocabulary_topics(spark, data_dir), model.top_terms())


def test_sharded_model_handles_empty_documents(spark):
    docs_df = spark.sql("SELECT 1 AS id, cast(array() AS array<string>) AS terms")
    model = ShardedTopicModel.fit(docs_df, 2, n_passes=1)
    assert model.top_terms().collect() == []
    assert rows_of(model.mixtures(docs_df)) == [(1, [0.5, 0.5])]
