"""Tests for the weakly supervised quality classifier against known accuracies and held-out labels."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatlens.llm import quality as internals
from chatlens.llm import queries
from chatlens.llm.frames import hash_sample
from chatlens.llm.quality import ABSTAIN, BAD, GOOD, LabelModel, QualityClassifier
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_same_rows, rows_of, table


def junk(seed):
    """Generate synthetic low-quality text by corrupting prose in one of four ways."""
    words = generate_prose(seed, 80).split()
    corrupted_variants = [
        [word.upper() + "!!" for word in words],
        [word + "$$$" for word in words],
        [word + " |" for word in words],
        words[:1] * 80,
    ]
    return " ".join(corrupted_variants[seed % 4])


def test_label_model_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    true_accuracies = np.array([0.95, 0.9, 0.9, 0.8, 0.7, 0.55])
    is_good = rng.random(50_000) < 0.7
    is_correct = rng.random((len(is_good), 6)) < true_accuracies
    votes = np.where(is_correct == is_good[:, None], GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(true_accuracies, abs=0.01)
    majority_vote = votes.mean(axis=1) >= ABSTAIN
    assert np.mean((model.posterior(votes) > 0.5) == is_good) > np.mean(
        majority_vote == is_good
    )


def test_query_agrees_with_held_out_labels(spark, corpus_dir):
    predictions = {
        row.doc_id: row.keep
        for row in rows_of(queries.quality_scores(spark, corpus_dir))
    }
    for quality in (0, 1):
        doc_ids = [
            row.doc_id for row in table(corpus_dir, "labels") if row.quality == quality
        ]
        assert (
            np.mean([predictions[doc_id] == quality for doc_id in doc_ids])
            > (0.9, 0.99)[quality]
        )


def test_edge_cases_column_name_collisions_and_repartitioning(spark):
    good_texts = [
        *(generate_prose(i, 5 + 3 * i) for i in range(80)),
        *[generate_prose("long", 40_000)] * 2,
    ]
    texts = [*EDGE_CASE_TEXTS, *good_texts, *map(junk, range(24))]
    colliding_columns = {
        name: F.lit("mine") for name in ("keep", "ballot", "features", "_fields")
    }
    docs = documents(spark, texts, [None] * len(texts)).withColumns(colliding_columns)
    model = QualityClassifier.fit(docs)
    scored_df = model.score(docs).select("text", "quality_score", "keep")
    predictions = {row.text: row[1:] for row in rows_of(scored_df)}
    assert all(predictions[text] == (0.0, False) for text in EDGE_CASE_TEXTS[:3])
    assert all(predictions[text][1] for text in good_texts)
    assert not any(predictions[junk(seed)][1] for seed in range(24))
    filtered_df = model.filter(docs)
    assert (
        filtered_df.columns == docs.columns
        and filtered_df.count() == scored_df.filter("keep").count()
    )
    rescored_df = QualityClassifier.fit(docs.repartition(7)).score(docs.coalesce(1))
    assert_same_rows(rescored_df.select(scored_df.columns), scored_df)


def test_fitting_on_clean_or_empty_corpus_keeps_all_documents(spark):
    docs = documents(spark, [generate_prose(i, 1 + i) for i in range(150)])
    assert QualityClassifier.fit(docs).filter(docs).count() == 150
    untrained_model = QualityClassifier.fit(documents(spark, []))
    assert untrained_model.score(documents(spark, [])).collect() == []
    assert_same_rows(
        untrained_model.score(docs).select("quality_score", "keep").distinct(),
        [(0.5, True)],
    )


def test_duplicates_do_not_change_sample_or_predictions(spark):
    docs = documents(
        spark, [*(generate_prose(i, 30) for i in range(80)), *map(junk, range(20))]
    )
    duplicated_df = docs.select(
        "text", F.explode(F.sequence(F.lit(1), F.lit(5_000)))
    ).select("text")
    for n_rows in (30, 8_000):
        assert_same_rows(
            hash_sample(duplicated_df, n_rows), hash_sample(docs.select("text"), n_rows)
        )
    assert_same_rows(
        QualityClassifier.fit(duplicated_df).filter(docs).select("doc_id"),
        zip(range(80)),
    )


def test_rejects_gibberish_but_keeps_another_language(spark, corpus_dir):
    def generate_gibberish(seed):
        """Generate synthetic text from random consonants."""
        rng = random.Random(seed)
        letters = (
            rng.choices("bcdfghjklmnpqrstvwxz", k=rng.randint(3, 9)) for _ in range(200)
        )
        return " ".join(map("".join, letters))

    english = (
        "We walked through the quiet town. Nobody was awake yet, and the air was cold. "
        * 3
    )
    model = QualityClassifier.fit(queries.read_corpus_table(spark, corpus_dir))
    filtered_df = model.filter(
        documents(spark, [english, *map(generate_gibberish, range(20))])
    )
    assert_same_rows(filtered_df.select("text"), [(english,)])


def compute_reference_posteriors(label_matrix):
    """Compute P(good) for each document using non-vectorised expectation-maximisation."""
    posteriors = [0.1 if BAD in votes else 1.0 for votes in label_matrix]
    for _ in range(100):
        class_counts = [1.0, 1.0]
        vote_counts = [
            [list(row) for _ in label_matrix[0]] for row in internals._PRIOR_VOTES
        ]
        for votes, posterior in zip(label_matrix, posteriors):
            for label, weight in enumerate((1 - posterior, posterior)):
                class_counts[label] += weight
                for counts, vote in zip(vote_counts[label], votes):
                    counts[vote] += weight
        for i, votes in enumerate(label_matrix):
            likelihoods = (
                [counts[v] / sum(counts) for counts, v in zip(class_votes, votes)]
                for class_votes in vote_counts
            )
            joint = [
                count * math.prod(probs)
                for count, probs in zip(class_counts, likelihoods)
            ]
            posteriors[i] = joint[1] / sum(joint) if BAD in votes else 1.0
    return posteriors


def test_scores_match_logistic_regression_on_reference_posteriors(spark):
    mixed_texts = [f"{generate_prose(i, 20 * i)} {junk(i)}" for i in range(1, 13)]
    texts = sorted(
        {
            *(generate_prose(i, 40) for i in range(40)),
            *map(junk, range(12)),
            *mixed_texts,
        }
    )
    docs = documents(spark, texts)
    model = QualityClassifier.fit(docs, n_features=128)
    profile = internals.TextProfile(pa.array(texts), model.letter_bits)
    labels = compute_reference_posteriors(
        list(zip(*(labeller(profile) for labeller in internals.LABELLERS.values())))
    )
    features = internals._extract_features(profile, 128).tolist()
    scores = [
        1 / (1 + math.exp(-sum(x * w for x, w in zip(row, model.weights))))
        for row in features
    ]
    assert_same_rows(
        model.score(docs).select("doc_id", "quality_score"), enumerate(scores), 1e-6
    )
    for i, weight in enumerate(model.weights):
        gradient = sum(
            row[i] * (score - label)
            for row, score, label in zip(features, scores, labels)
        )
        assert (
            i == internals._ODDNESS or abs(gradient + internals._RIDGE * weight) < 1e-3
        )
