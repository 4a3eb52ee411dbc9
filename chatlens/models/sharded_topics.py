"""Topic modelling over the full vocabulary, using a distributed term-topic table.

Implements latent Dirichlet allocation by expectation-maximisation on smoothed counts (Asuncion,
Welling, Smyth and Teh, 2009). Documents are partitioned into blocks once. In each pass, a block
joins to the table rows for its terms, fits its documents' topic mixtures, and emits partial
counts, which are summed by term. Only one total per topic is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.models.linalg import to_lists, to_matrix
from chatlens.operators.joins import join_lookup
from chatlens.operators.ordering import top_n_per_group
from chatlens.session import materialize, task_count
from chatlens.sources.tables import read_table, save_table

TERM_PRIOR, TOPIC_PRIOR = 0.01, 0.1
BLOCK_WEIGHTS = 4_000_000

_COUNTS_SCHEMA = "term string, counts array<double>"
_MIXTURE_STEPS = 15
_N_STARTS, _START_STEPS = 8, 40


@dataclass(frozen=True, eq=False)
class ShardedTopicModel:
    """An LDA model backed by a materialized ``table`` of expected per-topic ``counts`` by ``term``."""

    table: DataFrame
    n_topics: int

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        n_topics: int = 10,
        n_passes: int = 6,
        starting_uses: int = 50_000,
        block_weights: int = BLOCK_WEIGHTS,
        seed: int = 1,
    ) -> ShardedTopicModel:
        """Fit the model to the ``terms`` of materialized documents. Every pass reads all documents.

        Several random initializations are first run in parallel on a sample of distinct documents
        with about ``starting_uses`` tokens, and the one with the highest likelihood is kept.
        ``block_weights`` is the approximate block size in tokens times topics; it does not affect
        the result.
        """
        if n_topics < 2 or n_passes < 1:
            raise ValueError("need at least two topics and one pass")
        documents = documents.select("terms")
        model = cls(
            _select_best_initialization(documents, n_topics, starting_uses, seed),
            n_topics,
        )
        blocks = _DocumentBlocks.of(documents, block_weights // n_topics)
        for _ in range(n_passes):
            partial_counts = model._per_block(
                blocks, _compute_block_counts, _COUNTS_SCHEMA
            ).groupBy("term")
            model = cls(
                materialize(partial_counts.agg(_sum_topic_counts(n_topics))), n_topics
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ShardedTopicModel:
        """Load a model written by :meth:`save`. An empty table gives a model with zero topics."""
        table = read_table(spark, path, _COUNTS_SCHEMA)
        return cls(table, sum(len(row.counts) for row in table.take(1)))

    def save(self, path: str) -> None:
        """Write the table as Parquet, overwriting any existing one."""
        save_table(self.table, path)

    def top_terms(self, n: int = 10) -> DataFrame:
        """Return ``rank``, ``term`` and ``weight`` for the top ``n`` terms of each ``topic``."""
        topic_total = F.lit(self._totals.tolist())[F.col("topic")]
        counts = self.table.select(
            "term", F.posexplode("counts").alias("topic", "count")
        )
        weights = counts.withColumn(
            "weight", (F.col("count") + TERM_PRIOR) / topic_total
        )
        ranked = top_n_per_group(
            weights, ["topic"], [F.round("weight", 12).desc(), "term"], n
        )
        return ranked.select("topic", "rank", "term", "weight")

    def mixtures(
        self, documents: DataFrame, block_weights: int = BLOCK_WEIGHTS
    ) -> DataFrame:
        """Replace the ``terms`` of materialized documents with ``mixture``, their topic distribution.

        Out-of-vocabulary terms are uninformative, so a document with no known terms gets a uniform
        distribution.
        """

        def infer_mixtures(
            rows: pa.Table, block: _DocumentBlock, topics: np.ndarray
        ) -> pa.Table:
            unnormalised = block.fit(topics, _MIXTURE_STEPS)[0]
            mixtures = to_lists(unnormalised / unnormalised.sum(axis=1, keepdims=True))
            return rows.drop_columns(["terms", "_block"]).append_column(
                "mixture", mixtures
            )

        schema = (
            documents.drop("terms").withColumn("mixture", F.array(F.lit(0.0))).schema
        )
        blocks = _DocumentBlocks.of(documents, block_weights // max(self.n_topics, 1))
        return self._per_block(blocks, infer_mixtures, schema.toNullable())

    def _per_block(self, blocks: _DocumentBlocks, func: Callable, schema) -> DataFrame:
        """Apply ``func`` to each block's rows and the per-topic probabilities of its terms."""
        totals = self._totals

        def process_block(rows: pa.Table, term_counts: pa.Table) -> pa.Table:
            block = _DocumentBlock(rows["terms"].combine_chunks())
            topics = np.ones((len(block.terms), len(totals)))
            if len(term_counts):
                known_idx = pc.index_in(term_counts["term"], block.terms).to_numpy()
                topics[known_idx] = (
                    to_matrix(term_counts["counts"]) + TERM_PRIOR
                ) / totals
            return func(rows, block, topics)

        term_counts = join_lookup(blocks.routes, self.table, ["term"])
        term_counts = term_counts.repartitionById(blocks.n_blocks, "_block").groupBy(
            "_block"
        )
        return (
            blocks.rows.groupBy("_block")
            .cogroup(term_counts)
            .applyInArrow(process_block, schema)
        )

    @cached_property
    def _totals(self) -> np.ndarray:
        n_terms, sums = self.table.agg(
            F.count("*"), _sum_topic_counts(self.n_topics)
        ).first()
        return (
            np.array(sums) + TERM_PRIOR * n_terms if n_terms else np.ones(self.n_topics)
        )


@dataclass(frozen=True)
class _DocumentBlocks:
    """Documents partitioned by ``_block``, with each block's distinct terms listed in ``routes``."""

    rows: DataFrame
    routes: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, documents: DataFrame, tokens_per_block: int) -> _DocumentBlocks:
        spark = documents.sparkSession
        n_tokens = documents.agg(F.sum(F.size("terms"))).first()[0]
        n_blocks = max(task_count(spark), (n_tokens or 0) // tokens_per_block)
        block_id = F.pmod(
            F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks)
        ).cast("int")
        partitioned = documents.withColumn("_block", block_id).repartitionById(
            n_blocks, "_block"
        )
        rows = materialize(partitioned.sortWithinPartitions("_block"), keep_layout=True)
        routes = (
            rows.select("_block", F.explode("terms")).distinct().toDF("_block", "term")
        )
        return cls(rows, materialize(routes), n_blocks)


class _DocumentBlock:
    """The vocabulary (``terms``) and sparse document-term counts of one block of documents."""

    def __init__(self, term_lists: pa.ListArray):
        encoded = term_lists.flatten().dictionary_encode()
        self.terms = encoded.dictionary
        self._n_documents = len(term_lists)
        pairs = (
            np.int64(pc.list_parent_indices(term_lists)) << 32
            | encoded.indices.to_numpy()
        )
        pairs, self._uses = np.unique(pairs, return_counts=True)
        self._documents, self._columns = np.divmod(pairs, 2**32)

    def fit(
        self, topics: np.ndarray, n_steps: int, mixtures: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return unnormalised topic mixtures, expected term-topic counts and the log-likelihood."""
        mixtures = (
            np.ones((self._n_documents, topics.shape[1]))
            if mixtures is None
            else mixtures
        )
        non_empty_docs, starts = np.unique(self._documents, return_index=True)
        term_probs = topics[self._columns]
        for _ in range(n_steps):
            posteriors = (mixtures / mixtures.sum(axis=1, keepdims=True))[
                self._documents
            ] * term_probs
            likelihoods = posteriors.sum(axis=1)
            posteriors *= (self._uses / likelihoods)[:, None]
            mixtures = np.full(mixtures.shape, TOPIC_PRIOR)
            mixtures[non_empty_docs] += np.add.reduceat(posteriors, starts)
        counts = [
            np.bincount(self._columns, weights, len(self.terms))
            for weights in posteriors.T
        ]
        return (
            mixtures,
            np.double(np.column_stack(counts)),
            self._uses @ np.log(likelihoods),
        )


def _compute_block_counts(
    _: pa.Table, block: _DocumentBlock, topics: np.ndarray
) -> pa.Table:
    return pa.table(
        {"term": block.terms, "counts": to_lists(block.fit(topics, _MIXTURE_STEPS)[1])}
    )


def _select_best_initialization(
    documents: DataFrame, n_topics: int, n_tokens: int, seed: int
) -> DataFrame:
    def fit_random_init(rows: pa.Table) -> pa.Table:
        init_id = rows["start"][0].as_py()
        block = _DocumentBlock(rows.sort_by("draw")["terms"].combine_chunks())
        mixtures = None
        counts = np.random.default_rng([seed, init_id]).exponential(
            size=(len(block.terms), n_topics)
        )
        for _ in range(_START_STEPS):
            topics = (counts + TERM_PRIOR) / (counts + TERM_PRIOR).sum(axis=0)
            mixtures, counts, log_likelihood = block.fit(topics, 2, mixtures)
        score = pa.repeat({"likelihood": log_likelihood, "start": init_id}, len(counts))
        return pa.table(
            {"term": block.terms, "counts": to_lists(counts), "merit": score}
        )

    # Truncate long documents so that no single one dominates the sample.
    terms = F.slice("terms", 1, max(n_tokens // 100, 1))
    distinct_docs = (
        documents.filter(F.size("terms") > 0).select(terms.alias("terms")).distinct()
    )
    distinct_docs = materialize(
        distinct_docs.withColumn("draw", F.xxhash64(F.lit(seed), "terms"))
    )
    avg_doc_length = distinct_docs.agg(F.avg(F.size("terms"))).first()[0] or 1
    candidates = materialize(
        distinct_docs.orderBy("draw")
        .limit(int(n_tokens / avg_doc_length) + 1)
        .withColumn("start", F.explode(F.sequence(F.lit(0), F.lit(_N_STARTS - 1))))
        .repartitionById(_N_STARTS, "start")
        .groupBy("start")
        .applyInArrow(
            fit_random_init,
            f"{_COUNTS_SCHEMA}, merit struct<likelihood: double, start: bigint>",
        )
    )
    is_best = F.col("merit") == candidates.agg(F.max("merit")).scalar()
    return materialize(candidates.filter(is_best).drop("merit"))


def _sum_topic_counts(n_topics: int) -> Column:
    return F.array(*(F.sum(F.col("counts")[topic]) for topic in range(n_topics))).alias(
        "counts"
    )
