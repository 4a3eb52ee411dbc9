"""Batch job that builds the transcripts, agents, turns and sentences tables from files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.functions.chat import transcript_id
from chatlens.operators.annotation import sentence_totals
from chatlens.operators.joins import join_lookup
from chatlens.operators.turns import distinct_agents, split_turns
from chatlens.plans.annotators import AnnotatorFiles
from chatlens.session import ensure_parallelism
from chatlens.sources import folders
from chatlens.sources.deliveries import Delivery, small_file_packing
from chatlens.sources.lines import write_with_quarantine
from chatlens.sources.tables import read_table, save_table
from chatlens.sources.transcripts import validate_delivery

SCHEMAS = {
    "transcripts": schemas.TRANSCRIPTS,
    "agents": schemas.AGENTS,
    "turns": schemas.TURNS,
    "sentences": schemas.SENTENCES,
    "quarantine": schemas.QUARANTINE,
}
DERIVED_FROM = {"agents": "transcripts", "turns": "transcripts", "sentences": "turns"}
TABLES = ("transcripts", *DERIVED_FROM)


@dataclass(frozen=True)
class ChatTables:
    """The tables of one corpus, each stored in a subfolder of ``folder``.

    A table is up to date if its write completed, it is no older than its upstream table, and its
    input fingerprint matches the current files. No other state is kept, so any step can be
    interrupted at any point and safely rerun.
    """

    spark: SparkSession
    folder: str
    annotator: AnnotatorFiles = field(default_factory=AnnotatorFiles)

    def read(self, table: str) -> DataFrame:
        """Read a stored table, or the ``quarantine`` of the last load."""
        return read_table(self.spark, self._path(table), SCHEMAS[table])

    def is_current(self, table: str) -> bool:
        """Check that a table is complete and up to date with the transcripts and annotator."""
        completed_at = self._finished_at(table)
        upstream = DERIVED_FROM.get(table)
        if completed_at is None or upstream is None:
            return completed_at is not None
        if table == "sentences" and not self._is_made_from(table, self._lookups()):
            return False
        return self.is_current(upstream) and completed_at >= self._finished_at(upstream)

    def load(self, input_folder: str, only_if_changed: bool = False) -> None:
        """Overwrite the transcripts table from the plain and archived files in a folder."""
        delivery = Delivery.at(self.spark, input_folder)
        with small_file_packing(self.spark):
            fingerprint = delivery.fingerprint()
        if only_if_changed and self._is_made_from("transcripts", fingerprint):
            return
        paths = self._path("transcripts"), self._path("quarantine")
        with small_file_packing(self.spark):
            write_with_quarantine(
                validate_delivery(delivery), delivery.unread(), *paths
            )
        folders.write_input_fingerprint(
            self.spark, self._path("transcripts"), fingerprint
        )

    def build(self, table: str) -> None:
        """Build a derived table if it is missing or stale, starting with its upstream table."""
        if self.is_current(table):
            return
        if table not in DERIVED_FROM:
            raise FileNotFoundError(
                f"there is no finished {table} table in {self.folder}"
            )
        self.build(DERIVED_FROM[table])
        self._derive(table)

    def reload(self, transcripts: DataFrame) -> None:
        """Overwrite the transcripts, then rebuild agents, turns and, if present, sentences."""
        had_sentences = self._finished_at("sentences") is not None
        columns = schemas.column_names(schemas.TRANSCRIPTS)
        save_table(transcripts.select(*columns), self._path("transcripts"))
        for table in DERIVED_FROM:
            if table != "sentences" or had_sentences:
                self._derive(table)

    def summary(self) -> DataFrame:
        """Count rows, agents, turns, sentences, tokens and entity tokens per transcript ``id``."""
        transcripts = self.read("transcripts").groupBy("id")
        totals = transcripts.agg(
            F.count("*").alias("n_rows"), F.count_distinct("agent").alias("n_agents")
        )
        turns = self.read("turns").groupBy(F.col("trans_id").alias("id"))
        sentences = self.read("sentences").groupBy(
            transcript_id(F.col("doc_id")).alias("id")
        )
        for counts in (
            turns.agg(F.count("*").alias("n_turns")),
            sentences.agg(*sentence_totals()),
        ):
            totals = join_lookup(totals, counts, ["id"], "left")
        return totals.fillna(0)

    def sizes(self) -> DataFrame:
        """Count rows, distinct keys and characters in transcripts, agents and turns, to verify a load."""

        def compute_stats(table: str, key_col: str, text_col: str) -> DataFrame:
            return self.read(table).agg(
                F.lit(table).alias("table_name"),
                F.count("*").alias("n_rows"),
                F.count_distinct(key_col).alias("n_keys"),
                F.coalesce(F.sum(F.length(text_col)), F.lit(0)).alias("n_chars"),
            )

        return (
            compute_stats("transcripts", "id", "chat")
            .unionByName(compute_stats("agents", "name", "name"))
            .unionByName(compute_stats("turns", "trans_id", "chat"))
        )

    def _derive(self, table: str) -> None:
        transforms = {
            "agents": distinct_agents,
            "turns": split_turns,
            "sentences": self._annotate,
        }
        fingerprint = self._lookups() if table == "sentences" else None
        save_table(transforms[table](self.read(DERIVED_FROM[table])), self._path(table))
        if fingerprint:
            folders.write_input_fingerprint(self.spark, self._path(table), fingerprint)

    def _annotate(self, turns: DataFrame) -> DataFrame:
        return self.annotator.annotate(ensure_parallelism(turns))

    def _lookups(self) -> str:
        return self.annotator.fingerprint(self.spark)

    def _is_made_from(self, table: str, fingerprint: str) -> bool:
        is_complete = self._finished_at(table) is not None
        return is_complete and folders.matches_input_fingerprint(
            self.spark, self._path(table), fingerprint
        )

    def _finished_at(self, table: str) -> int | None:
        return folders.get_completion_time(self.spark, self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}"


def build_chat_tables(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    table: str | None = None,
    lexicon_path: str | None = None,
    gazetteer_path: str | None = None,
    reload: bool = False,
    parser_path: str | None = None,
    boundaries_path: str | None = None,
    annotator_path: str | None = None,
) -> ChatTables:
    """Build one table, or all four, from a folder of plain and archived transcript files.

    Up-to-date tables are skipped, and missing upstream tables are built first. The input is
    reloaded if any file was added, changed or removed, or if ``reload`` is set; this invalidates
    all derived tables. Sentences are annotated by a saved, trained annotator if one is given, and
    otherwise by rules with an optional lexicon, gazetteer, parser and sentence boundary model.
    Changing any of these invalidates the sentences table.
    """
    if table is not None and table not in TABLES:
        raise ValueError(f"unknown table {table!r}; choose one of {', '.join(TABLES)}")
    paths = lexicon_path, gazetteer_path, parser_path, boundaries_path, annotator_path
    tables = ChatTables(spark, output_folder, AnnotatorFiles(*paths))
    tables.load(input_folder, only_if_changed=not reload)
    for name in [table] if table else TABLES:
        tables.build(name)
    return tables
