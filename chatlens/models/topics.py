"""Latent Dirichlet allocation by online variational inference (Hoffman et al., 2010)."""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.models.linalg import gram_matrix
from chatlens.models.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from chatlens.operators.copies import repartition_deterministically
from chatlens.session import materialize
from chatlens.sources.tables import (
    empty_table,
    read_table,
    save_table,
    create_small_table,
)

N_TOPICS = 2
ITERATIONS = 100
VOCABULARY_SIZE = 1000
SEED = 1

MAX_WEIGHTS = 25_000_000
_ENTRIES_PER_PARTITION = 5_000_000
_MIN_PARTITIONS = 4


def sampling_rate(n_documents: int, iterations: int = ITERATIONS) -> float:
    """Return the mini-batch fraction at which training samples each document about twice."""
    return min(1.0, 2 / iterations + 1 / max(n_documents, 1))


def training_vectors(
    documents: DataFrame, vocabulary: Vocabulary, n_partitions: int | None = None
) -> DataFrame:
    """Return count vectors, partitioned deterministically so that seeded sampling is reproducible.

    Training runs ``n_partitions`` tasks, and its samples depend on that number. The default depends
    only on the corpus size, so the same topics are learned on any cluster.
    """
    n_default = max(
        math.ceil(sum(vocabulary.doc_freq) / _ENTRIES_PER_PARTITION), _MIN_PARTITIONS
    )
    vectors = vocabulary.vectorize(documents.select("terms"))
    return materialize(
        repartition_deterministically(vectors, n_partitions or n_default)
    )


@dataclass(frozen=True, eq=False)
class TopicModel:
    """An LDA model and its vocabulary. ``lda`` is ``None`` if the vocabulary is empty."""

    vocabulary: Vocabulary
    n_topics: int
    lda: LocalLDAModel | None

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_topics: int = N_TOPICS,
        vocabulary_size: int = VOCABULARY_SIZE,
        iterations: int = ITERATIONS,
        seed: int = SEED,
        max_iter: int | None = None,
        n_partitions: int | None = None,
    ) -> TopicModel:
        """Fit a model on ``documents``, which should be materialized as ``terms`` is read twice.

        ``iterations`` also sets the :func:`sampling_rate`; ``max_iter`` stops training early
        without changing that rate.
        """
        vocabulary = Vocabulary.fit(documents, vocabulary_size)
        vectors = training_vectors(documents, vocabulary, n_partitions)
        return cls.fit_vectors(
            vectors, vocabulary, n_topics, iterations, seed, max_iter
        )

    @classmethod
    def fit_vectors(
        cls,
        vectors: DataFrame,
        vocabulary: Vocabulary,
        n_topics: int,
        iterations: int = ITERATIONS,
        seed: int = SEED,
        max_iter: int | None = None,
    ) -> TopicModel:
        """Fit a model on the output of :func:`training_vectors`, which several models may share."""
        if n_topics < 2 or iterations < 1 or n_topics * len(vocabulary) > MAX_WEIGHTS:
            raise ValueError(
                f"need two topics, one iteration and at most {MAX_WEIGHTS} weights"
            )
        if not vocabulary:
            return cls(vocabulary, n_topics, None)
        estimator = LDA(
            optimizer="online",
            k=n_topics,
            maxIter=max_iter or iterations,
            subsamplingRate=sampling_rate(vocabulary.n_documents, iterations),
            # MLlib's default suits thousands of iterations; with fewer it leaves topics unused.
            learningOffset=iterations,
            seed=seed,
        )
        return cls(vocabulary, n_topics, estimator.fit(vectors))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        """Load a model written by :meth:`save`."""
        terms = read_table(
            spark, f"{path}/vocabulary", f"{VOCABULARY_SCHEMA}, n_documents bigint"
        )
        lda = LocalLDAModel.load(f"{path}/lda")
        return cls(
            Vocabulary.from_arrow(terms.toArrow().sort_by("term_id")), lda.getK(), lda
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and vocabulary under ``path``, which must not already contain a model."""
        if self.lda is None:
            raise ValueError("a model without terms cannot be saved")
        self.lda.save(f"{path}/lda")
        terms = spark.createDataFrame(self.vocabulary.to_arrow())
        save_table(terms.coalesce(1), f"{path}/vocabulary")

    @cached_property
    def weights(self) -> np.ndarray:
        """The topic-term probability matrix, with one row per topic."""
        if self.lda is None:
            return np.zeros((self.n_topics, 0))
        counts = self.lda.topicsMatrix().toArray().T
        return counts / counts.sum(axis=1, keepdims=True)

    def top_term_ids(self, n: int = 10) -> np.ndarray:
        """Return the ids of the top ``n`` terms by descending weight, with one row per topic."""
        return np.argsort(-self.weights, axis=1, kind="stable")[:, :n]

    def labels(self, n: int = 10) -> list[str]:
        """Return the top ``n`` terms of each topic, joined by ``|``."""
        return [
            "|".join(self.vocabulary.terms[i] for i in ids)
            for ids in self.top_term_ids(n)
        ]

    def top_terms(self, spark: SparkSession, n: int = 10) -> DataFrame:
        """Return ``rank``, ``term`` and ``weight`` for the top ``n`` terms of each ``topic``."""
        term_ids = self.top_term_ids(n)
        topic_ids, ranks = np.indices(term_ids.shape, dtype=np.int32)
        columns = {
            "topic": topic_ids.reshape(-1),
            "rank": ranks.reshape(-1) + 1,
            "term": pa.array(self.vocabulary.terms, pa.string()).take(
                term_ids.reshape(-1)
            ),
            "weight": self.weights[topic_ids, term_ids].reshape(-1),
        }
        return spark.createDataFrame(pa.table(columns))

    def mixtures(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``features``, ``n_terms`` and the topic distribution ``mixture``.

        The distribution sums to 1, or is all zeros for a document with no in-vocabulary terms.
        """
        n_terms = F.aggregate(
            F.unwrap_udt("features")["values"], F.lit(0.0), lambda acc, x: acc + x
        )
        vectors = self.vocabulary.vectorize(documents).withColumn(
            "n_terms", n_terms.cast("bigint")
        )
        if self.lda is None:
            return vectors.withColumn(
                "mixture", F.array_repeat(F.lit(0.0), self.n_topics)
            )
        scored = self.lda.transform(vectors)
        return scored.select(
            *vectors.columns, vector_to_array("topicDistribution").alias("mixture")
        )


def topic_shares(model: TopicModel, documents: DataFrame) -> DataFrame:
    """Compute the ``mean_share`` of each ``topic``, grouped by all columns except ``terms``.

    Documents with no in-vocabulary terms are excluded from both the mean and ``n_documents``.
    """
    group_cols = [column for column in documents.columns if column != "terms"]
    shares = F.when(F.col("n_terms") > 0, F.col("mixture"))
    return (
        model.mixtures(documents)
        .select(*group_cols, F.posexplode(shares).alias("topic", "share"))
        .groupBy(*group_cols, "topic")
        .agg(F.count("*").alias("n_documents"), F.avg("share").alias("mean_share"))
        .withColumn("top_terms", F.get(F.lit(model.labels()), F.col("topic")))
    )


def compute_coherence(
    models: Sequence[TopicModel], documents: DataFrame, n: int = 10
) -> list[np.ndarray]:
    """Compute the UMass coherence of every topic, for models that share one vocabulary.

    This is the measure of Mimno et al. (2011), averaged over term pairs. Document co-occurrence
    counts for the top terms of all topics are computed in a single pass.
    """
    top_ids = np.unique(
        np.concatenate([model.top_term_ids(n) for model in models], axis=None)
    )
    distinct_terms = documents.select(F.array_distinct("terms").alias("terms"))
    top_vocabulary = Vocabulary.of([models[0].vocabulary.terms[i] for i in top_ids])
    cooccurrence = gram_matrix(
        top_vocabulary.sparse_counts(distinct_terms), len(top_ids)
    )
    scores = []
    for model in models:
        ids = np.searchsorted(top_ids, model.top_term_ids(n))
        higher_ids, lower_ids = (
            ids[:, ranks] for ranks in np.triu_indices(ids.shape[1], 1)
        )
        ratios = (cooccurrence[higher_ids, lower_ids] + 1) / cooccurrence[
            higher_ids, higher_ids
        ]
        scores.append(np.log(ratios).mean(axis=1))
    return scores


def choose_topic_count(
    documents: DataFrame,
    candidates: Sequence[int] = (2, 5, 10),
    vocabulary_size: int = VOCABULARY_SIZE,
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> tuple[TopicModel | None, DataFrame]:
    """Fit a model per candidate topic count; return the most coherent one and a report on all.

    The models share the training vectors and are fitted concurrently. With fewer than two terms,
    the model is ``None`` and the report is empty.
    """
    spark = documents.sparkSession
    report_schema = (
        "n_topics int, topic int, top_terms string, coherence double, chosen boolean"
    )
    vocabulary = Vocabulary.fit(documents, vocabulary_size)
    if len(vocabulary) < 2:
        return None, empty_table(spark, report_schema)
    vectors = training_vectors(documents, vocabulary)

    def fit(n_topics: int) -> TopicModel:
        return TopicModel.fit_vectors(vectors, vocabulary, n_topics, iterations, seed)

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit), n)
            for n in sorted(candidates)
        ]
    models = [future.result() for future in futures]
    scores = compute_coherence(models, documents)
    best_model = models[int(np.argmax([score.mean() for score in scores]))]
    rows = [
        (model.n_topics, topic, label, score[topic], model is best_model)
        for model, score in zip(models, scores)
        for topic, label in enumerate(model.labels())
    ]
    return best_model, create_small_table(spark, rows, report_schema)
