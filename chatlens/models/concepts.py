"""Latent semantic analysis: the truncated SVD of a TF-IDF matrix (Deerwester et al., 1990)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.arrays import bind
from chatlens.models.linalg import SparseRows, gram_matrix, to_lists, to_matrix
from chatlens.models.vocabulary import VOCABULARY_SCHEMA, Vocabulary
from chatlens.operators.ordering import top_n_per_group
from chatlens.session import materialize
from chatlens.sources.tables import read_table, save_table

VOCABULARY_SIZE = 2000
MIN_DOC_FREQ = 2
RANK = 100
SOLVERS = ("gram", "iterative")

MAX_WEIGHTS = 25_000_000
MAX_GRAM_TERMS = 5_000
ZERO_TOLERANCE = 1e-6
WEIGHT_DECIMALS = 6

_MODEL_SCHEMA = f"{VOCABULARY_SCHEMA}, n_documents bigint, weights array<double>, sigmas array<double>"


@dataclass(frozen=True, eq=False)
class ConceptModel:
    """An LSA model: a vocabulary, singular values, and a terms-by-concepts weight matrix.

    Model size is bounded by validated hyperparameters, so it does not grow with the corpus.
    """

    vocabulary: Vocabulary
    sigmas: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        vocabulary_size: int = VOCABULARY_SIZE,
        rank: int = RANK,
        min_doc_freq: int = MIN_DOC_FREQ,
        solver: str = "gram",
    ) -> ConceptModel:
        """Factorise the uncentred TF-IDF matrix of ``documents``, which should be materialized.

        One pass over ``terms`` builds the vocabulary. In a second, the ``gram`` solver computes the
        Gram matrix, whose eigenvectors are the concepts; it must fit in one task's memory, which
        limits the vocabulary size. The ``iterative`` solver uses MLlib and takes many passes.
        Concepts with a negligible singular value are dropped, and signs are normalised so that each
        concept's largest-magnitude weight is positive.
        """
        if rank < 1 or vocabulary_size * rank > MAX_WEIGHTS:
            raise ValueError(
                f"rank must be positive, and rank x vocabulary at most {MAX_WEIGHTS}"
            )
        if solver not in SOLVERS:
            raise ValueError(
                f"unknown solver {solver!r}; choose one of {', '.join(SOLVERS)}"
            )
        if solver == "gram" and vocabulary_size > MAX_GRAM_TERMS:
            raise ValueError(
                f"more than {MAX_GRAM_TERMS} terms need the iterative solver"
            )
        vocabulary = Vocabulary.fit(documents, vocabulary_size, min_doc_freq)
        if not vocabulary.idf.any():
            return cls(vocabulary, np.zeros(0), np.zeros((len(vocabulary), 0)))
        solve = _solve_by_gram if solver == "gram" else _solve_iteratively
        sigmas, weights = solve(documents, vocabulary, min(rank, len(vocabulary)))
        significant = sigmas > ZERO_TOLERANCE * sigmas[0]
        sigmas = sigmas[significant]
        weights = weights[:, significant]
        max_abs_idx = np.abs(weights).round(WEIGHT_DECIMALS).argmax(axis=0)
        return cls(
            vocabulary,
            sigmas,
            weights * np.sign(weights[max_abs_idx, range(len(sigmas))]),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConceptModel:
        """Load a model written by :meth:`save`."""
        table = read_table(spark, path, _MODEL_SCHEMA).toArrow().sort_by("term_id")
        vocabulary = Vocabulary.from_arrow(table)
        if not vocabulary:
            return cls(vocabulary, np.zeros(0), np.zeros((0, 0)))
        return cls(
            vocabulary,
            np.array(table["sigmas"][0].as_py()),
            to_matrix(table["weights"]),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a Parquet table with one row per term, overwriting any existing one."""
        save_table(self._to_frame(spark).coalesce(1), path)

    def factors(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``weight``, with its ``concept``, ``sigma``, ``term_id`` and ``term``."""
        entries = F.posexplode("weights").alias("concept", "weight")
        sigma = F.get("sigmas", F.col("concept")).alias("sigma")
        exploded = self._to_frame(spark).select("term_id", "term", "sigmas", entries)
        return exploded.select("concept", sigma, "term_id", "term", "weight")

    def leading(self, n_concepts: int) -> ConceptModel:
        """Return the model truncated to its first ``n_concepts`` concepts."""
        return ConceptModel(
            self.vocabulary, self.sigmas[:n_concepts], self.weights[:, :n_concepts]
        )

    def top_terms(
        self, spark: SparkSession, n_concepts: int = 10, n_terms: int = 10
    ) -> DataFrame:
        """Return the top terms by signed weight for each leading concept, ranked from 1."""
        factors = self.leading(n_concepts).factors(spark)
        ranked = top_n_per_group(
            factors, ["concept"], [_rounded_weight().desc(), "term_id"], n_terms
        )
        return ranked.select("concept", "rank", "term", "weight")

    def top_terms_chunked(
        self, spark: SparkSession, n_chunks: int = 10, n_terms: int = 10
    ) -> DataFrame:
        """Build the legacy report, for comparison with earlier outputs. Prefer :meth:`top_terms`.

        Weights are flattened concept by concept and split into chunks of ``n_terms``. Each is
        labelled with the term whose id equals its position in the chunk, usually the wrong term.
        """
        weights = self.weights.T.reshape(-1)[: n_chunks * n_terms]
        chunk, position = np.divmod(np.arange(len(weights), dtype=np.int32), n_terms)
        labels = pa.array(
            self.vocabulary.terms[:n_terms] + [None] * n_terms, pa.string()
        )
        weights_df = spark.createDataFrame(
            pa.table(
                {
                    "chunk": chunk,
                    "at": position,
                    "term": labels.take(position),
                    "weight": weights,
                }
            )
        )
        ranked = top_n_per_group(
            weights_df, ["chunk"], [_rounded_weight().desc(), "at"], n_terms
        )
        return ranked.select("chunk", "rank", "term", "weight")

    def related_terms(self, spark: SparkSession, n: int = 10) -> DataFrame:
        """Return each term's ``n`` nearest neighbours by cosine similarity in concept space.

        Terms are partitioned across tasks, which keep only the top matches for each term.
        """
        vectors = self.weights * self.sigmas
        norms = np.linalg.norm(vectors, axis=1)
        all_terms = pa.array(self.vocabulary.terms, pa.string())
        sorted_ids = pc.sort_indices(all_terms).to_numpy()
        nonzero_ids = sorted_ids[norms[sorted_ids] >= ZERO_TOLERANCE]
        unit_vectors = vectors[nonzero_ids] / norms[nonzero_ids, None]
        broadcast_vectors = spark.sparkContext.broadcast(
            (all_terms.take(nonzero_ids), unit_vectors)
        )

        def find_neighbours(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            terms, term_vectors = broadcast_vectors.value
            for batch in batches:
                for term_idx in batch["id"].to_numpy():
                    cosines = term_vectors @ term_vectors[term_idx]
                    order = np.argsort(-cosines.round(WEIGHT_DECIMALS), kind="stable")
                    neighbours = order[order != term_idx][:n]
                    yield pa.record_batch(
                        {
                            "term": pa.repeat(terms[term_idx], len(neighbours)),
                            "rank": np.arange(1, len(neighbours) + 1, dtype=np.int32),
                            "related_term": terms.take(neighbours),
                            "cosine": cosines[neighbours],
                        }
                    )

        schema = "term string, rank int, related_term string, cosine double"
        return spark.range(len(nonzero_ids)).mapInArrow(find_neighbours, schema)

    def project(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with the document's projection into concept space, without a shuffle.

        ``vector`` is the projection of the TF-IDF weights onto each concept, ``length`` its L2 norm,
        ``energy`` the sum of squared TF-IDF weights, and ``n_terms`` the in-vocabulary term count.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.vocabulary.idf, self.weights)
        )

        @F.arrow_udf(
            "n_terms bigint, energy double, length double, vector array<double>"
        )
        def project_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
            idf, weights = broadcast_model.value
            counts = SparseRows.from_arrow(indices, values)
            tfidf = counts._replace(values=counts.values * idf[counts.columns])
            vectors = tfidf.dot(np.ascontiguousarray(weights))
            row_idx = np.repeat(np.arange(len(indices)), counts.lengths)
            return pa.record_batch(
                {
                    "n_terms": np.bincount(row_idx, counts.values, len(indices)).astype(
                        np.int64
                    ),
                    "energy": np.bincount(
                        row_idx, tfidf.values**2, len(indices)
                    ).astype(np.float64),
                    "length": np.linalg.norm(vectors, axis=1),
                    "vector": to_lists(vectors),
                }
            ).to_struct_array()

        other_cols = [column for column in documents.columns if column != "terms"]
        term_counts = self.vocabulary.sparse_counts(documents)
        # Marked non-deterministic only to stop a downstream filter from evaluating the UDF twice.
        projected = project_batch.asNondeterministic()("indices", "values")
        return term_counts.select(*other_cols, projected.alias("projected")).select(
            *other_cols, "projected.*"
        )

    def coordinates(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with one row per ``concept``, holding the document's ``coordinate``."""
        other_cols = [column for column in documents.columns if column != "terms"]
        whitened = ConceptModel(
            self.vocabulary, self.sigmas, self.weights / self.sigmas
        )
        entries = F.posexplode("vector").alias("concept", "coordinate")
        return whitened.project(documents).select(*other_cols, entries)

    def directions(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with a unit ``vector`` in concept space; null if the norm is near zero."""
        other_cols = [column for column in documents.columns if column != "terms"]
        norm = F.col("length")
        unit_vector = F.when(
            norm >= ZERO_TOLERANCE, F.transform("vector", lambda x: x / norm)
        )
        return self.project(documents).select(*other_cols, unit_vector.alias("vector"))

    def score(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``n_terms``, ``top_concept``, its ``score``, and ``explained``.

        ``explained`` is the fraction of the squared TF-IDF norm captured by the concepts, or null
        if that norm is zero. ``top_concept`` is null for documents with no in-vocabulary terms.
        """
        other_cols = [column for column in documents.columns if column != "terms"]
        top_concept = F.when(F.col("n_terms") > 0, _argmax_abs(F.col("vector")))
        return (
            self.project(documents)
            .withColumn("top_concept", top_concept)
            .select(
                *other_cols,
                "n_terms",
                "top_concept",
                F.get("vector", F.col("top_concept")).alias("score"),
                F.when(
                    F.col("energy") > 0,
                    F.least(F.col("length") ** 2 / F.col("energy"), F.lit(1.0)),
                ).alias("explained"),
            )
        )

    def _to_frame(self, spark: SparkSession) -> DataFrame:
        table = self.vocabulary.to_arrow().append_column(
            "weights", to_lists(self.weights)
        )
        sigmas = to_lists(np.broadcast_to(self.sigmas, self.weights.shape))
        return spark.createDataFrame(table.append_column("sigmas", sigmas))


def _solve_by_gram(
    documents: DataFrame, vocabulary: Vocabulary, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    # Raw counts sum exactly in any order, so the model does not depend on the partitioning.
    gram = gram_matrix(vocabulary.sparse_counts(documents), len(vocabulary))
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram * np.outer(vocabulary.idf, vocabulary.idf)
    )
    return (
        np.sqrt(eigenvalues[::-1][:rank].clip(min=0)),
        eigenvectors[:, ::-1][:, :rank],
    )


def _solve_iteratively(
    documents: DataFrame, vocabulary: Vocabulary, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    idf_scaler = ElementwiseProduct(
        scalingVec=DenseVector(vocabulary.idf), inputCol="features", outputCol="tfidf"
    )
    tfidf = idf_scaler.transform(vocabulary.vectorize(documents)).select("tfidf")
    rows = materialize(MLUtils.convertVectorColumnsFromML(tfidf))
    svd = RowMatrix(rows, vocabulary.n_documents, len(vocabulary)).computeSVD(rank)
    return svd.s.toArray(), svd.V.toArray()


def _rounded_weight() -> Column:
    return F.round("weight", WEIGHT_DECIMALS)


def _argmax_abs(vector: Column) -> Column:
    """Return the zero-based index of the first element with the largest rounded magnitude."""
    magnitudes = F.transform(vector, lambda x: F.rint(F.abs(x) * 10**WEIGHT_DECIMALS))
    position = bind(
        magnitudes, lambda rounded: F.array_position(rounded, F.array_max(rounded))
    )
    return (position - 1).cast("int")
