"""Incremental topic model updates that do not reprocess earlier documents.

MLlib cannot resume a fit, so updates use incremental expectation maximisation (Cappé and
Moulines, 2009): the expected term counts of the new documents are added to the decayed old counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.models.linalg import SparseRows, sum_over_partitions, to_lists, to_matrix
from chatlens.models.topics import TopicModel, training_vectors
from chatlens.models.vocabulary import MAX_TERMS, Vocabulary
from chatlens.session import materialize

TOPIC_COUNTS_SCHEMA = "term string, counts array<double>"
USAGE_SCHEMA = "term string, usage double"

_TERM_PRIOR = 0.05
_TOPIC_PRIOR = 0.1
_MIXTURE_STEPS = 20
_INITIAL_ITERATIONS = 20


@dataclass(frozen=True, eq=False)
class TopicCounts:
    """Expected term-topic counts, with one row per term and one column per topic.

    ``usage`` is a materialized table with the decayed count of every term seen so far, including
    terms outside the vocabulary.
    """

    terms: list[str]
    counts: np.ndarray
    usage: DataFrame | None = None

    @classmethod
    def from_arrow(
        cls, table: pa.Table, n_topics: int, usage: DataFrame
    ) -> TopicCounts:
        """Deserialize the output of :meth:`to_arrow`. An empty table gives an untrained model."""
        table = table.sort_by("term")
        counts = to_matrix(table["counts"]) if len(table) else np.zeros((0, n_topics))
        return cls(table["term"].to_pylist(), counts, usage)

    def to_arrow(self) -> pa.Table:
        """Return the counts as an Arrow table matching ``TOPIC_COUNTS_SCHEMA``."""
        terms = pa.array(self.terms, pa.string())
        return pa.table({"term": terms, "counts": to_lists(self.counts)})

    def learn(
        self,
        documents: DataFrame,
        vocabulary_size: int,
        memory: float = 0.9,
        n_passes: int = 2,
        seed: int = 1,
    ) -> TopicCounts:
        """Return the topic counts updated with a batch of materialized ``documents``.

        Previous counts are multiplied by the decay factor ``memory``. The vocabulary is reselected
        from the decayed counts of all terms, so a term that becomes frequent, however gradually,
        replaces one that is no longer used.
        """
        if not 0 < vocabulary_size <= MAX_TERMS:
            raise ValueError(f"the vocabulary size must be between 1 and {MAX_TERMS}")
        freqs = documents.select(
            F.explode("terms").alias("term"), F.lit(1.0).alias("usage")
        )
        if freqs.isEmpty():
            return self
        freqs = freqs.groupBy("term").agg(F.sum("usage").alias("usage"))
        if self.usage is not None:
            freqs = freqs.unionByName(
                self.usage.withColumn("usage", memory * F.col("usage"))
            )
        usage = materialize(freqs.groupBy("term").agg(F.sum("usage").alias("usage")))
        terms = [
            row.term
            for row in usage.orderBy(F.desc("usage"), "term").take(vocabulary_size)
        ]
        vectors = Vocabulary.of(terms).sparse_counts(documents.select("terms"))

        counts = decayed_counts = memory * self.over(terms)
        if not self.terms:
            vocab = Vocabulary.fit(documents, vocabulary_size)
            counts = _fit_initial_topics(
                documents, vocab, self.counts.shape[1], seed
            ).over(terms)
        for _ in range(n_passes):
            counts = decayed_counts + _expected_counts(
                vectors, _term_probabilities(counts)
            )
        return TopicCounts(terms, counts, usage)

    def over(self, terms: list[str]) -> np.ndarray:
        """Return the counts reindexed to ``terms``, with zeros for out-of-vocabulary terms."""
        term_index = {term: i for i, term in enumerate(self.terms)}
        padded = np.vstack([self.counts, np.zeros(self.counts.shape[1])])
        return padded[[term_index.get(term, -1) for term in terms]]

    def drift_from(self, previous: TopicCounts) -> np.ndarray:
        """Return each topic's Hellinger distance from ``previous``: 0 if equal, 1 if disjoint."""
        terms = sorted({*self.terms, *previous.terms})
        new, old = (
            np.sqrt(_term_probabilities(model.over(terms)))
            for model in (self, previous)
        )
        return np.linalg.norm(new - old, axis=0) / np.sqrt(2)

    def labels(self, n: int = 10) -> list[str]:
        """Return the top ``n`` terms of each topic, joined by ``|``."""
        top_term_ids = np.argsort(-self.counts.T, axis=1, kind="stable")[:, :n]
        return ["|".join(self.terms[i] for i in ids) for ids in top_term_ids]


def _fit_initial_topics(
    documents: DataFrame, vocabulary: Vocabulary, n_topics: int, seed: int
) -> TopicCounts:
    vectors = training_vectors(documents, vocabulary)
    model = TopicModel.fit_vectors(
        vectors, vocabulary, n_topics, _INITIAL_ITERATIONS, seed
    )
    return TopicCounts(vocabulary.terms, model.lda.topicsMatrix().toArray())


def _term_probabilities(counts: np.ndarray) -> np.ndarray:
    return (counts + _TERM_PRIOR) / (counts + _TERM_PRIOR).sum(axis=0)


def _expected_counts(vectors: DataFrame, term_probs: np.ndarray) -> np.ndarray:
    """Run the E-step: fit each document's topic mixture and sum the expected term-topic counts."""

    def accumulate_batch(batch: pa.RecordBatch, acc: np.ndarray) -> None:
        term_counts = SparseRows.from_arrow(batch["indices"], batch["values"])
        doc_indices = np.repeat(np.arange(len(batch)), term_counts.lengths)
        mixtures = np.ones((len(batch), term_probs.shape[1]))
        for _ in range(_MIXTURE_STEPS):
            expected = mixtures[doc_indices] * term_probs[term_counts.columns]
            expected *= (term_counts.values / expected.sum(axis=1))[:, None]
            totals = [
                np.bincount(doc_indices, weights, len(batch)) for weights in expected.T
            ]
            mixtures = _TOPIC_PRIOR + np.column_stack(totals)
        np.add.at(acc, term_counts.columns, expected)

    return sum_over_partitions(vectors, accumulate_batch, term_probs.shape)
