"""Vocabulary fitting, count vectorization and TF-IDF weighting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.terms import term_frequencies

MAX_TERMS = 500_000
VOCABULARY_SCHEMA = (
    "term_id int, term string, corpus_freq bigint, doc_freq bigint, idf double"
)

_FREQUENCY_COLUMNS = ("term", "corpus_freq", "doc_freq")


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """Terms ordered by id, with their frequencies in a corpus of ``n_documents`` documents.

    The size is capped at ``MAX_TERMS``, so a vocabulary is always small enough to broadcast.
    """

    terms: list[str]
    corpus_freq: list[int]
    doc_freq: list[int]
    n_documents: int

    @classmethod
    def fit(cls, documents: DataFrame, size: int, min_doc_freq: int = 1) -> Vocabulary:
        """Select the ``size`` most frequent ``terms`` found in at least ``min_doc_freq`` documents.

        Ties are broken lexicographically. ``CountVectorizer.fit`` breaks them arbitrarily, which
        makes its vocabulary depend on the partitioning.
        """
        if not 0 < size <= MAX_TERMS:
            raise ValueError(f"the vocabulary size must be between 1 and {MAX_TERMS}")
        is_total = F.col("term").isNull()
        table = (
            term_frequencies(documents)
            .filter(is_total | (F.col("doc_freq") >= min_doc_freq))
            .orderBy(is_total.desc(), F.desc("corpus_freq"), "term")
            .limit(size + 1)
            .toArrow()
        )
        columns = (table[name][1:].to_pylist() for name in _FREQUENCY_COLUMNS)
        return cls(
            *columns, n_documents=table["doc_freq"][0].as_py() if len(table) else 0
        )

    @classmethod
    def of(cls, terms: Sequence[str]) -> Vocabulary:
        """Build a vocabulary from ``terms``, for counting only: all frequencies are set to zero."""
        return cls(list(terms), [0] * len(terms), [0] * len(terms), 0)

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Vocabulary:
        """Deserialize the output of :meth:`to_arrow`. Rows must be sorted by ``term_id``."""
        columns = (table[name].to_pylist() for name in _FREQUENCY_COLUMNS)
        return cls(*columns, table["n_documents"][0].as_py() if len(table) else 0)

    def __len__(self) -> int:
        return len(self.terms)

    @property
    def idf(self) -> np.ndarray:
        """The smoothed IDF, ``ln((N + 1) / (doc_freq + 1))``, where N includes empty documents."""
        return np.log((self.n_documents + 1) / (np.array(self.doc_freq) + 1))

    def to_arrow(self) -> pa.Table:
        """Return an Arrow table with the ``VOCABULARY_SCHEMA`` columns plus ``n_documents``."""
        return pa.table(
            {
                "term_id": pa.array(range(len(self)), pa.int32()),
                "term": pa.array(self.terms, pa.string()),
                "corpus_freq": pa.array(self.corpus_freq, pa.int64()),
                "doc_freq": pa.array(self.doc_freq, pa.int64()),
                "idf": self.idf,
                "n_documents": np.full(len(self), self.n_documents),
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame matching ``VOCABULARY_SCHEMA``, with one row per term."""
        return spark.createDataFrame(self.to_arrow()).drop("n_documents")

    def vectorize(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``features``, an MLlib count vector. Requires no shuffle."""
        if not self.terms:
            empty_vector = array_to_vector(F.array().cast("array<double>"))
            return documents.withColumn("features", empty_vector).drop("terms")
        return self._vectorizer.transform(documents).drop("terms")

    def sparse_counts(self, documents: DataFrame) -> DataFrame:
        """Replace ``terms`` with ``indices`` (ascending term ids) and ``values`` (their counts)."""
        vector = F.unwrap_udt("features")
        columns = {
            "indices": F.coalesce(vector["indices"], F.array()),
            "values": vector["values"],
        }
        return self.vectorize(documents).withColumns(columns).drop("features")

    def label_terms(self, df: DataFrame) -> DataFrame:
        """Add ``term`` and ``idf`` with a broadcast join on ``term_id``."""
        term_lookup = self.to_frame(df.sparkSession).select("term_id", "term", "idf")
        return df.join(F.broadcast(term_lookup), "term_id")

    def tfidf(self, documents: DataFrame) -> DataFrame:
        """Explode ``terms`` into rows of ``term_id``, ``term``, ``tf`` and ``tfidf``."""
        other_cols = [column for column in documents.columns if column != "terms"]
        entries = F.inline(F.arrays_zip("indices", "values")).alias("term_id", "tf")
        return self.label_terms(
            self.sparse_counts(documents).select(*other_cols, entries)
        ).select(
            *other_cols,
            "term_id",
            "term",
            F.col("tf").cast("bigint").alias("tf"),
            (F.col("tf") * F.col("idf")).alias("tfidf"),
        )

    @cached_property
    def _vectorizer(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(self.terms, "terms", "features")
