"""Upsert externally annotated sentences into the sentences table, keyed by document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.operators.validation import NO_KEY, has_key
from chatlens.sources.lines import (
    accepted_rows,
    format_lines,
    hidden_file_rejects,
    materialize_validated,
    rejected_lines,
)
from chatlens.sources.sentences import validate_sentence_files
from chatlens.sources.tables import AppendOnlyTable, KeyedTable


class SentenceStore:
    """Annotated sentences keyed by ``doc_id``, and a quarantine table with one part per merge."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self.sentences = KeyedTable(
            spark, f"{folder}/sentences", schemas.SENTENCES, "doc_id"
        )
        self.quarantine = AppendOnlyTable(
            spark, f"{folder}/quarantine", schemas.QUARANTINE
        )

    def merge(self, sentences: DataFrame) -> DataFrame:
        """Upsert each document in ``sentences``, replacing all its rows with the deduplicated input.

        Returns one row per stored document, with its ``outcome`` (``kept``, ``added`` or
        ``replaced``), ``n_rows`` and ``n_tokens``.
        """
        rejected = format_lines(sentences.filter(~has_key())).withColumns(
            {"file_name": F.lit(None).cast("string"), "reason": F.lit(NO_KEY)}
        )
        return self._apply(sentences.filter(has_key()), rejected)

    def merge_files(self, folder: str) -> DataFrame:
        """Like :meth:`merge`, but read from a folder of plain or compressed ten-column files."""
        has_null_key = (
            F.col("row.doc_id").isNull() | F.col("row.sentence_index").isNull()
        )
        reason = F.coalesce("reason", F.when(has_null_key, NO_KEY))
        validated = validate_sentence_files(self._spark, folder).withColumn(
            "reason", reason
        )
        validated = materialize_validated(validated)
        rejected = rejected_lines(validated).union(
            hidden_file_rejects(self._spark, folder)
        )
        return self._apply(accepted_rows(validated), rejected)

    def _apply(self, updates: DataFrame, rejected: DataFrame) -> DataFrame:
        before = self.sentences.read()
        self.quarantine.write(rejected, len(self.quarantine.parts()))
        self.sentences.replace(updates.distinct())
        return _classify_merge_outcomes(before, updates, self.sentences.read())


def _classify_merge_outcomes(
    before: DataFrame, updates: DataFrame, after: DataFrame
) -> DataFrame:
    def tag_side(sentences: DataFrame, side: str) -> DataFrame:
        n_tokens = (
            F.coalesce(F.array_size("tokens"), F.lit(0))
            if side == "after"
            else F.lit(None)
        )
        return sentences.select(
            "doc_id", F.lit(side).alias("side"), n_tokens.alias("n_tokens")
        )

    was_stored, in_updates = (
        F.bool_or(F.col("side") == s) for s in ("before", "delivered")
    )
    outcome = (
        F.when(~in_updates, "kept").when(was_stored, "replaced").otherwise("added")
    )
    return (
        tag_side(after, "after")
        .unionByName(tag_side(before, "before"))
        .unionByName(tag_side(updates, "delivered"))
        .groupBy("doc_id")
        .agg(
            outcome.alias("outcome"),
            F.count("n_tokens").alias("n_rows"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
