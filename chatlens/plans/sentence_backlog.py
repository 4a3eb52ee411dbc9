"""Annotate a backlog in resumable stages, so an interruption loses at most one stage of work."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.operators.annotation import annotate_sentences, sentence_totals
from chatlens.operators.turns import annotatable_turns, split_turns
from chatlens.operators.versions import batch_ranges
from chatlens.session import task_count
from chatlens.sources.tables import AppendOnlyTable

_SENTENCES_SCHEMA = f"{schemas.SENTENCES}, batch_no int"
_LEDGER_SCHEMA = "batch_no int"


class Stage(NamedTuple):
    """The pending batches from ``first_batch`` to ``last_batch``, stored as part ``number``."""

    number: int
    first_batch: int
    last_batch: int


class SentenceBacklog:
    """Annotated sentences of delivered transcripts, with a ledger of committed stages.

    A stage is committed once it is recorded in the ledger. Uncommitted output is invisible to
    readers and is overwritten by the next run, even if that run uses different stage boundaries.
    The ledger lists every committed batch, so a late-arriving batch is annotated regardless of
    its number.
    """

    def __init__(
        self,
        transcripts: DataFrame,
        lexicon: DataFrame,
        gazetteer: DataFrame,
        folder: str,
    ):
        spark = transcripts.sparkSession
        self._transcripts = transcripts
        self._lexicon = lexicon
        self._gazetteer = gazetteer
        self._table = AppendOnlyTable(spark, f"{folder}/sentences", _SENTENCES_SCHEMA)
        self._ledger = AppendOnlyTable(spark, f"{folder}/ledger", _LEDGER_SCHEMA)

    def run(self, n_stages: int) -> None:
        """Annotate all pending batches in up to ``n_stages`` stages."""
        for stage in self.pending_stages(n_stages):
            self.write(stage)
            self.record(stage)

    def pending_stages(self, n_stages: int) -> list[Stage]:
        """Split the pending batches into stages."""
        committed_parts = self._ledger.parts()
        ranges = batch_ranges(self._unfinished(len(committed_parts)), n_stages)
        return [
            Stage(number, *bounds)
            for number, bounds in enumerate(ranges, len(committed_parts))
        ]

    def write(self, stage: Stage) -> None:
        """Write the sentences of a stage, overwriting any earlier attempt.

        A stage's batches tend to span only a few files, so repartition first to use all cores.
        """
        chats = self._rows_of(stage)
        n_partitions = max(
            task_count(chats.sparkSession), self._transcripts.rdd.getNumPartitions()
        )
        turns = split_turns(chats.repartition(n_partitions), "batch_no")
        eligible_turns = annotatable_turns(turns, "batch_no")
        sentences = annotate_sentences(eligible_turns, self._lexicon, self._gazetteer)
        self._table.write(sentences, stage.number)

    def record(self, stage: Stage) -> None:
        """Commit a written stage to the ledger."""
        self._ledger.write(
            self._rows_of(stage).select("batch_no").distinct(), stage.number
        )

    def sentences(self) -> DataFrame:
        """Return the sentences of all committed stages, each with its ``batch_no``."""
        return self._table.read(self._ledger.parts())

    def progress(self) -> DataFrame:
        """Count the stored documents, sentences and tokens per batch, defaulting to zero."""
        n_docs = F.count_distinct("doc_id").alias("n_docs")
        counts = self.sentences().groupBy("batch_no").agg(n_docs, *sentence_totals())
        batches = self._transcripts.select("batch_no").distinct()
        return batches.join(counts, "batch_no", "left").fillna(0)

    def _unfinished(self, before_stage: int) -> DataFrame:
        committed_batches = self._ledger.read(self._ledger.parts(before_stage))
        return self._transcripts.join(committed_batches, "batch_no", "left_anti")

    def _rows_of(self, stage: Stage) -> DataFrame:
        in_stage = F.col("batch_no").between(stage.first_batch, stage.last_batch)
        return self._unfinished(stage.number).filter(in_stage)
