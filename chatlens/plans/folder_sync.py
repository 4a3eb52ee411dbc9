"""Incrementally sync the chat tables with a folder whose files are added, changed and removed.

Each update writes one numbered part per table with the rows of the files it loaded, followed by a
*ledger*: a manifest that maps each file to the part holding its rows. Readers see only the rows
referenced by the latest complete ledger. Writing the ledger therefore commits an update atomically
across all tables, omitting a file logically deletes its rows, and an interrupted update has no
effect.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.operators.joins import broadcast_if, fits_broadcast
from chatlens.operators.turns import split_turns
from chatlens.plans.annotators import AnnotatorFiles
from chatlens.plans.chat_tables import SCHEMAS
from chatlens.session import materialize, ensure_parallelism
from chatlens.sources.archives import find_superseded_archives
from chatlens.sources.deliveries import Delivery, small_file_packing
from chatlens.sources.lines import accepted_rows, rejected_lines
from chatlens.sources.tables import AppendOnlyTable
from chatlens.sources.transcripts import validate_delivery

# ``digest`` identifies a file's version, ``displaced`` marks an archive superseded by its plain
# file, ``annotator`` is the model fingerprint, and ``part_weight`` is the total size of the part's
# input files at the time it was written.
LEDGER_SCHEMA = (
    "file_name string, n_bytes bigint, stamp bigint, digest bigint, displaced boolean, "
    "annotator string, part int, part_weight bigint"
)
_PER_FILE_SCHEMAS = {
    **{table: f"{schema}, file_name string" for table, schema in SCHEMAS.items()},
    "quarantine": schemas.QUARANTINE,
}


@dataclass(frozen=True)
class SyncedChatTables:
    """Transcripts, agents, turns, sentences and quarantine of one input folder, in ``folder``."""

    spark: SparkSession
    folder: str
    annotator: AnnotatorFiles = field(default_factory=AnnotatorFiles)

    def ledger(self) -> DataFrame:
        """Return the latest ledger, which lists the loaded version of each file."""
        return self._parts("ledger").read_latest()

    def read(self, table: str) -> DataFrame:
        """Read a table. The result matches a full rebuild from the same files."""
        df = self.read_by_file(table).select(schemas.column_names(SCHEMAS[table]))
        return df.distinct() if table == "agents" else df

    def read_by_file(self, table: str) -> DataFrame:
        """Read a table with the source ``file_name`` of each row."""
        return self._live_rows([table], self.ledger())[table]

    def update(self, input_folder: str, rehash: bool = False) -> DataFrame:
        """Load new and changed files, drop removed ones, and return each file's ``outcome``.

        Files with unchanged size and modification time are not opened unless ``rehash`` is set.
        The rest are compared by digest, and are split and annotated only if it differs. Changing
        the annotator reprocesses all files. Once more than half of a part is deleted, its remaining
        rows are compacted into the new part.
        """
        delivery = Delivery.at(self.spark, input_folder)
        part = len(self._parts("ledger").parts())
        with small_file_packing(self.spark):
            files = materialize(self._compare(delivery, rehash))
        if not files.filter("outcome != 'unchanged' OR to_load OR restamped").isEmpty():
            current_files = files.filter("outcome != 'removed'")
            part_sizes = self._weights(current_files.filter("NOT to_load"))
            parts_to_compact = [
                part_no
                for part_no, live_size, total_size in part_sizes
                if 2 * live_size < total_size
            ]
            files_to_compact = current_files.filter(
                ~F.col("to_load") & F.col("part").isin(parts_to_compact)
            )
            in_new_part = F.col("to_load") | F.col("part").isin(parts_to_compact)
            new_part_size = (
                current_files.filter(in_new_part)
                .agg(F.sum(F.col("n_bytes") + 1))
                .first()[0]
            )
            if new_part_size:
                self._write(
                    part,
                    delivery.only(current_files.filter("to_load")),
                    files_to_compact,
                )
            new_values = {"part": part, "part_weight": new_part_size}
            updated_cols = {
                name: F.when(in_new_part, new_values[name]).otherwise(F.col(name))
                for name in new_values
            }
            self._parts("ledger").write(current_files.withColumns(updated_cols), part)
        return files.select("file_name", "outcome")

    def with_sizes(self, files: DataFrame) -> DataFrame:
        """Add the stored ``n_rows``, ``n_turns``, ``n_sentences`` and ``n_tokens`` of each file."""
        count_cols = {
            "transcripts": "n_rows",
            "turns": "n_turns",
            "sentences": "n_sentences",
        }
        for table, df in self._live_rows(list(count_cols), self.ledger()).items():
            aggregates = [F.count("*").alias(count_cols[table])]
            if table == "sentences":
                aggregates.append(F.sum(F.size("tokens")).alias("n_tokens"))
            files = files.join(
                df.groupBy("file_name").agg(*aggregates), "file_name", "left"
            )
        return files.fillna(0)

    def _compare(self, delivery: Delivery, rehash: bool) -> DataFrame:
        """Diff the folder against the ledger, returning a ledger row and change status per file."""
        previous = self.ledger().select("file_name", F.struct("*").alias("old"))
        superseded = find_superseded_archives(delivery.names()).withColumn(
            "displaced", F.lit(True)
        )
        files = materialize(
            delivery.stamps()
            .join(superseded, "file_name", "left")
            .join(previous, "file_name", "full")
            .withColumn(
                "restamped",
                F.lit(rehash) | ~F.col("stamp").eqNullSafe(F.col("old.stamp")),
            )
        )
        digests = delivery.only(files.filter("restamped")).digests()
        digest = F.when(F.col("restamped"), F.col("digest")).otherwise(
            F.col("old.digest")
        )
        annotator_fingerprint = F.lit(self.annotator.fingerprint(self.spark))
        has_changed = {
            name: ~F.col(name).eqNullSafe(F.col("old")[name])
            for name in ("digest", "displaced", "annotator")
        }
        outcome = (
            F.when(F.isnull("old"), "added")
            .when(F.isnull("stamp"), "removed")
            .when(has_changed["digest"], "changed")
            .otherwise("unchanged")
        )
        return (
            files.join(digests, "file_name", "left")
            .withColumns({"digest": digest, "annotator": annotator_fingerprint})
            .withColumns(
                {"outcome": outcome, "to_load": F.greatest(*has_changed.values())}
            )
            .select("*", "old.part", "old.part_weight")
        )

    def _write(
        self, part: int, delivery: Delivery, files_to_compact: DataFrame
    ) -> None:
        """Write one part per table with the delivery's rows and those of ``files_to_compact``."""
        retained_rows = self._live_rows(list(_PER_FILE_SCHEMAS), files_to_compact)

        def write_part(table: str, df: DataFrame) -> DataFrame:
            written = self._parts(table).write(
                df.unionByName(retained_rows[table]), part
            )
            return delivery.among_chosen(ensure_parallelism(written))

        with small_file_packing(self.spark):
            validated = validate_delivery(delivery)
            write_part("quarantine", rejected_lines(validated).union(delivery.unread()))
            transcripts = write_part(
                "transcripts", accepted_rows(validated, "file_name")
            )
        write_part(
            "agents",
            transcripts.select(F.col("agent").alias("name"), "file_name").distinct(),
        )
        turns = write_part("turns", split_turns(transcripts, "file_name"))
        write_part("sentences", self.annotator.annotate(turns, "file_name"))

    def _live_rows(self, tables: list[str], files: DataFrame) -> dict[str, DataFrame]:
        """Read the rows of the given ledger entries. Only parts that hold other files need a join."""
        part_sizes = self._weights(files)
        full_parts = [
            part
            for part, live_size, total_size in part_sizes
            if live_size == total_size
        ]
        partial_parts = [
            part for part, live_size, total_size in part_sizes if live_size < total_size
        ]
        rows_by_table = {table: self._parts(table).read(full_parts) for table in tables}
        if partial_parts:
            live_keys = files.filter(F.col("part").isin(partial_parts)).select(
                "file_name", "part"
            )
            live_keys = broadcast_if(fits_broadcast(live_keys), live_keys)
            for table in tables:
                stored = self._parts(table).read_numbered(partial_parts, "part")
                live_rows = stored.join(live_keys, live_keys.columns, "left_semi").drop(
                    "part"
                )
                rows_by_table[table] = rows_by_table[table].unionByName(live_rows)
        return rows_by_table

    def _weights(self, files: DataFrame) -> list[tuple[int, int, int]]:
        """Return (part, size of ``files`` in it, original size of all its files) for each part.

        One byte is added per file so that empty files count too.
        """
        aggregates = F.sum(F.col("n_bytes") + 1), F.max("part_weight")
        return files.groupBy("part").agg(*aggregates).collect()

    def _parts(self, table: str) -> AppendOnlyTable:
        return AppendOnlyTable(
            self.spark,
            f"{self.folder}/{table}",
            _PER_FILE_SCHEMAS.get(table, LEDGER_SCHEMA),
        )


def sync_chat_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    lexicon_path: str | None = None,
    gazetteer_path: str | None = None,
    parser_path: str | None = None,
    boundaries_path: str | None = None,
    annotator_path: str | None = None,
    rehash: bool = False,
) -> DataFrame:
    """Sync the chat tables with a folder, reprocessing only the affected files.

    Returns one row per current or just-removed file, with its outcome (added, changed, removed or
    unchanged) and its current number of transcripts, turns, sentences and tokens.
    """
    paths = lexicon_path, gazetteer_path, parser_path, boundaries_path, annotator_path
    tables = SyncedChatTables(spark, output_folder, AnnotatorFiles(*paths))
    return tables.with_sizes(tables.update(input_folder, rehash))
