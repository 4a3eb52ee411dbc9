"""Streaming jobs that process the live message feed, which arrives as Parquet files."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.models.concepts import ConceptModel
from chatlens.operators.messages import (
    SESSIONS_SCHEMA,
    messages_to_sessions,
    merge_sessions,
)
from chatlens.operators.terms import content_lemmas
from chatlens.operators.turns import longest
from chatlens.sources.tables import AppendOnlyTable, KeyedTable
from chatlens.streaming.job import StreamJob

TOP_CONVERSATIONS_SCHEMA = "trans_id string, n_turns bigint, last_sent timestamp"
CONCEPT_SCORES_SCHEMA = "msg_id bigint, n_terms bigint, top_concept int, score double"


class MessageJob(StreamJob):
    """Base class for jobs that must process each message of an at-least-once feed exactly once."""

    def _new_messages(self, *columns: str) -> DataFrame:
        """Return the message stream, deduplicated by ``msg_id``.

        A duplicate can arrive arbitrarily late, so no watermark can expire the state, which holds
        one id per message. Spark does no partial aggregation before stateful deduplication, so
        each task first deduplicates its own Arrow batches. This keeps a heavily duplicated message
        from skewing a single task.
        """
        messages_df = self._landed_rows(schemas.MESSAGES).select("msg_id", *columns)
        return messages_df.mapInArrow(
            _deduplicate_batches, messages_df.schema
        ).dropDuplicates(["msg_id"])


class LongestConversations(MessageJob):
    """Publishes the top conversations by message count after every micro-batch.

    Counts only increase, so the new top N comes from the previous top N and the conversations
    updated in this batch. The rest of the state is never scanned.
    """

    output_mode = "update"
    size = 10

    @property
    def leaders(self) -> AppendOnlyTable:
        """The rankings, one partition per micro-batch; the latest is the current ranking."""
        return self._appended("leaders", TOP_CONVERSATIONS_SCHEMA)

    def updates(self) -> DataFrame:
        return (
            self._new_messages("trans_id", "sent_at")
            .dropna(subset=["trans_id"])
            .groupBy("trans_id")
            .agg(F.count("*").alias("n_turns"), F.max("sent_at").alias("last_sent"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = (
            batch_df.unionByName(self.leaders.read_latest(before=batch_id))
            .groupBy("trans_id")
            .agg(
                F.max("n_turns").alias("n_turns"), F.max("last_sent").alias("last_sent")
            )
        )
        self.leaders.write(longest(candidates_df, self.size), batch_id)


class MessageSessions(MessageJob):
    """Groups messages into sessions that end after ``gap_minutes`` of inactivity.

    Late messages are never dropped and may merge two stored sessions into one. Only the
    conversations that received a message are rewritten, and only their buckets are read.
    """

    gap_minutes = 30

    @property
    def sessions(self) -> KeyedTable:
        """All sessions so far, including those that are still open."""
        return self._keyed("sessions", SESSIONS_SCHEMA, "trans_id")

    def updates(self) -> DataFrame:
        return messages_to_sessions(
            self._new_messages("trans_id", "sent_at", "agent_or_user")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # Materialize the cache first so the stateful operator runs once, not once per use below.
            batch_df.count()
            existing_df = self.sessions.read(before=batch_id, keys=batch_df)
            merged_df = merge_sessions(
                batch_df.unionByName(existing_df), self.gap_minutes
            )
            self.sessions.replace(merged_df, version=batch_id)
        finally:
            batch_df.unpersist()


class ConceptScores(MessageJob):
    """Labels each message with its strongest concept among the first ``n_concepts`` of a model."""

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        folder: str,
        model_path: str,
        stop_words: DataFrame,
        lexicon: DataFrame,
        n_concepts: int = 10,
        max_files: int | None = None,
    ):
        super().__init__(spark, landing, folder, max_files)
        self._model = ConceptModel.load(spark, model_path).leading(n_concepts)
        self._stop_words = stop_words
        self._lexicon = lexicon

    @property
    def scores(self) -> AppendOnlyTable:
        """The concept scores, one row per message."""
        return self._appended("scores", CONCEPT_SCORES_SCHEMA)

    def updates(self) -> DataFrame:
        return self._new_messages("chat").withColumnRenamed("chat", "text")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lemmas_df = content_lemmas(
            batch_df, self._stop_words, self._lexicon, key="msg_id"
        )
        self.scores.write(self._model.score(lemmas_df), batch_id)


def _deduplicate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, first_indices = np.unique(batch["msg_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
