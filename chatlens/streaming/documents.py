"""Streaming jobs that process incoming files of document ids and texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import words
from chatlens.models import topics
from chatlens.models.topic_updates import TOPIC_COUNTS_SCHEMA, USAGE_SCHEMA, TopicCounts
from chatlens.operators.stop_list import StopList
from chatlens.operators.terms import content_words, term_frequencies, with_idf
from chatlens.sources.documents import adhoc_documents
from chatlens.sources.tables import AppendOnlyTable, KeyedTable, create_small_table
from chatlens.streaming.job import StreamJob

TOPIC_DRIFT_SCHEMA = "update_no int, topic int, n_documents bigint, share double, drift double, top_terms string"


class DocumentJob(StreamJob):
    """Base class for jobs that process the content words of incoming documents."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        stop_words: DataFrame,
        max_files: int | None = None,
    ):
        super().__init__(spark, landing, folder, max_files)
        self._stop_words = stop_words

    def _landed_texts(self) -> DataFrame:
        return adhoc_documents(self._landed_lines(), strict=True).select("text")


class TermStatistics(DocumentJob):
    """Maintains running term frequencies, upserting only the terms that a micro-batch changes."""

    output_mode = "update"

    def statistics(self) -> DataFrame:
        """Return ``corpus_freq``, ``doc_freq`` and ``idf`` per ``term``, excluding stop words."""
        term_stats_df = with_idf(self._counts.read())
        return StopList.lower_cased(self._stop_words).drop_rows(term_stats_df, "term")

    def updates(self) -> DataFrame:
        # Stop words are counted too and filtered at read time, so the list can be edited later.
        return term_frequencies(
            self._landed_texts().select(words(F.col("text")).alias("terms"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.replace(batch_df, version=batch_id)

    @property
    def _counts(self) -> KeyedTable:
        """The term counts. The document count is a row in this table, so both stay consistent."""
        return self._keyed(
            "counts", "term string, corpus_freq bigint, doc_freq bigint", "term"
        )


class TopicUpdates(DocumentJob):
    """Trains a topic model incrementally and records each topic's drift after every update."""

    n_topics = 10
    vocabulary_size = topics.VOCABULARY_SIZE

    @property
    def history(self) -> AppendOnlyTable:
        """One row per update and topic: new document count, word share, drift and top terms."""
        return self._appended("history", TOPIC_DRIFT_SCHEMA)

    def model(self, before: int | None = None) -> TopicCounts:
        """Load the current topic model, or the latest one before update ``before``."""
        latest_parts = self._models.parts(before)[-1:]
        counts = self._models.read(latest_parts).toArrow()
        return TopicCounts.from_arrow(
            counts, self.n_topics, self._usage.read(latest_parts)
        )

    def updates(self) -> DataFrame:
        return self._landed_texts()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_model = self.model(before=batch_id)
        documents_df = content_words(batch_df, self._stop_words).persist()
        try:
            n_documents = documents_df.count()
            model = previous_model.learn(documents_df, self.vocabulary_size)
        finally:
            documents_df.unpersist()
        if not model.terms:
            return
        shares = model.counts.sum(axis=0) / model.counts.sum()
        drifts = (
            model.drift_from(previous_model)
            if previous_model.terms
            else [None] * self.n_topics
        )
        history_rows = [
            (batch_id, topic, n_documents, *topic_stats)
            for topic, topic_stats in enumerate(zip(shares, drifts, model.labels()))
        ]
        self.history.write(
            create_small_table(self.spark, history_rows, TOPIC_DRIFT_SCHEMA).coalesce(
                1
            ),
            batch_id,
        )
        self._usage.write(model.usage, batch_id)
        self._models.write(
            self.spark.createDataFrame(model.to_arrow()).coalesce(1), batch_id
        )

    @property
    def _models(self) -> AppendOnlyTable:
        return self._appended("models", TOPIC_COUNTS_SCHEMA)

    @property
    def _usage(self) -> AppendOnlyTable:
        return self._appended("usage", USAGE_SCHEMA)
