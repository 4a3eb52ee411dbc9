"""Structured Streaming jobs that ingest and aggregate transcripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.functions.chat import count_turns
from chatlens.functions.dates import MICROS_PER_HOUR, time_bucket_start
from chatlens.operators.joins import join_lookup
from chatlens.operators.turns import split_turns
from chatlens.session import materialize
from chatlens.sources.archives import (
    ARCHIVE_SUFFIX,
    MISSING_MEMBER,
    UNREADABLE_ARCHIVE,
    unpack_archives,
)
from chatlens.sources.deliveries import inline_bytes
from chatlens.sources.lines import (
    accepted_rows,
    relative_file_name,
    materialize_validated,
    rejected_lines,
)
from chatlens.sources.tables import AppendOnlyTable, KeyedTable
from chatlens.sources.transcripts import validate_plain_files, validate_unpacked_lines
from chatlens.streaming.job import StreamJob

ARCHIVE_IN_STREAM = "archive_in_stream"
LOADED_IN_OTHER_FORM = "loaded_in_other_form"
AGENT_ROSTER_SCHEMA = "agent string, n_rows bigint, first_batch int, first_chat timestamp, last_chat timestamp"
DEPARTMENT_HOURS_SCHEMA = "department string, hour_start timestamp, n_chats bigint, n_turns bigint, n_late bigint"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class TranscriptFiles(StreamJob):
    """Ingests plain transcript files from the landing directory and splits them into turns."""

    @property
    def transcripts(self) -> AppendOnlyTable:
        """Transcript rows parsed from valid lines."""
        return self._appended("transcripts", schemas.TRANSCRIPTS)

    @property
    def turns(self) -> AppendOnlyTable:
        """Chat turns extracted from valid lines."""
        return self._appended("turns", schemas.TURNS)

    @property
    def quarantine(self) -> AppendOnlyTable:
        """Rejected lines with their file name and reason, plus one row per skipped archive."""
        return self._appended("quarantine", schemas.QUARANTINE)

    def updates(self) -> DataFrame:
        # List archives without opening them, because a corrupt one would fail the stream.
        archives = self._landed_archives().select(
            "file_name", F.lit(ARCHIVE_IN_STREAM).alias("reason")
        )
        validated = validate_plain_files(self._landed_lines())
        return validated.unionByName(archives, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.write(rejected_lines(batch), batch_id)
        stored = self.transcripts.write(accepted_rows(batch), batch_id)
        self.turns.write(split_turns(stored), batch_id)

    def _landed_archives(self) -> DataFrame:
        reader = self._reader().format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        files = reader.load(self.landing, pathGlobFilter=f"*{ARCHIVE_SUFFIX}")
        return files.select(
            relative_file_name(self.spark, self.landing).alias("file_name"), "*"
        )


class TranscriptDeliveries(TranscriptFiles):
    """Ingests plain and archived transcript files, deduplicating files delivered in both formats.

    The format that arrives first is loaded; within a micro-batch, the plain file takes precedence.
    The duplicate is recorded as a single quarantine row. A corrupt archive is quarantined the same
    way and does not prevent the plain file from loading. Large archives are streamed, and zero-byte
    files are not detected.
    """

    @property
    def loaded(self) -> KeyedTable:
        """Mapping from each ``plain_name`` to the file it was loaded from (``loaded_from``)."""
        return self._keyed(
            "loaded", "plain_name string, loaded_from string", "plain_name"
        )

    def updates(self) -> DataFrame:
        files = self._landed_archives()
        is_small = F.col("length") <= inline_bytes(self.spark)
        large_files = files.filter(~is_small).drop("content")
        archives = files.filter(is_small).unionByName(
            large_files, allowMissingColumns=True
        )
        plain_lines = validate_plain_files(self._landed_lines())
        return plain_lines.unionByName(
            validate_unpacked_lines(unpack_archives(archives)).select(
                plain_lines.columns
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        validated = materialize_validated(batch)
        is_archive_error = (
            F.col("reason").isin(UNREADABLE_ARCHIVE, MISSING_MEMBER).eqNullSafe(True)
        )
        duplicate_files = self._displaced(validated.filter(~is_archive_error), batch_id)
        quarantine_rows = duplicate_files.withColumn(
            "reason", F.lit(LOADED_IN_OTHER_FORM)
        )
        deduplicated = join_lookup(
            validated, duplicate_files, ["file_name"], "left_anti"
        )
        super().store(
            deduplicated.unionByName(quarantine_rows, allowMissingColumns=True),
            batch_id,
        )

    def _displaced(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Record the first file seen for each ``plain_name`` and return the duplicate file names."""
        file_name = F.col("file_name")
        unpacked_name = F.left(file_name, F.length(file_name) - len(ARCHIVE_SUFFIX))
        plain_name = F.when(
            file_name.endswith(ARCHIVE_SUFFIX), unpacked_name
        ).otherwise(file_name)
        files = materialize(
            lines.select(file_name).distinct().withColumn("plain_name", plain_name)
        )
        first_file = F.coalesce(
            "loaded_from", F.min(file_name).over(Window.partitionBy("plain_name"))
        )
        joined = files.join(
            self.loaded.read(before=batch_id, keys=files), "plain_name", "left"
        )
        resolved = materialize(joined.withColumn("loaded_from", first_file))
        self.loaded.replace(
            resolved.filter(file_name == F.col("loaded_from")), version=batch_id
        )
        return resolved.filter(file_name != F.col("loaded_from")).select(file_name)


class AgentRoster(StreamJob):
    """Aggregates Parquet transcript deliveries by agent. Late rows are never dropped."""

    output_mode = "update"

    @property
    def roster(self) -> KeyedTable:
        """Row count, first batch, and first and last chat timestamps per agent."""
        return self._keyed("roster", AGENT_ROSTER_SCHEMA, "agent")

    def updates(self) -> DataFrame:
        return (
            self._landed_rows(schemas.DELIVERED_TRANSCRIPTS)
            .groupBy("agent")
            .agg(
                F.count("*").alias("n_rows"),
                F.min("batch_no").alias("first_batch"),
                F.min("chat_date").alias("first_chat"),
                F.max("chat_date").alias("last_chat"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.roster.replace(batch, version=batch_id)


class DepartmentHours(StreamJob):
    """Counts chats and turns per department and hour, from deliveries in ascending ``batch_no``.

    A row is late if it is more than ``lateness_hours`` older than the latest chat of any earlier
    delivery. Spark's built-in watermark would make lateness depend on micro-batch boundaries and
    would silently drop late rows, so the job tracks its own watermark per delivery instead.
    """

    lateness_hours = 168

    @property
    def hours(self) -> KeyedTable:
        """Counts of on-time chats, their turns, and late chats per department and UTC hour."""
        return self._keyed("hours", DEPARTMENT_HOURS_SCHEMA, "hour_start")

    @property
    def late_rows(self) -> AppendOnlyTable:
        """Late-arriving transcripts, which are excluded from the chat and turn counts."""
        return self._appended("late_rows", schemas.DELIVERED_TRANSCRIPTS)

    def updates(self) -> DataFrame:
        return self._landed_rows(schemas.DELIVERED_TRANSCRIPTS).dropna(
            subset=["chat_date"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        flagged = self._with_lateness(batch, batch_id)
        self.late_rows.write(flagged.filter("late"), batch_id)

        is_on_time = ~F.col("late")
        increments = flagged.select(
            "department",
            time_bucket_start(F.col("chat_date"), MICROS_PER_HOUR).alias("hour_start"),
            is_on_time.cast("int").alias("n_chats"),
            F.when(is_on_time, count_turns(F.col("chat")))
            .otherwise(0)
            .alias("n_turns"),
            F.col("late").cast("int").alias("n_late"),
        )
        totals = [F.sum(name).alias(name) for name in ("n_chats", "n_turns", "n_late")]
        merged = increments.unionByName(
            self.hours.read(before=batch_id, keys=increments)
        )
        self.hours.replace(
            merged.groupBy("department", "hour_start").agg(*totals), version=batch_id
        )

    def _with_lateness(self, batch: DataFrame, batch_id: int) -> DataFrame:
        state_table = self._appended("marks", "batch_no int, chat_date timestamp")
        dates = batch.select("batch_no", "chat_date").unionByName(
            state_table.read_latest(before=batch_id)
        )
        max_dates = dates.groupBy("batch_no").agg(F.max("chat_date").alias("chat_date"))
        preceding_window = Window.orderBy("batch_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        watermarks = state_table.write(max_dates, batch_id).select(
            "batch_no", F.max("chat_date").over(preceding_window).alias("mark")
        )
        delay_micros = F.unix_micros("mark") - F.unix_micros("chat_date")
        is_late = (delay_micros > self.lateness_hours * MICROS_PER_HOUR).eqNullSafe(
            True
        )
        return join_lookup(batch, watermarks, ["batch_no"]).withColumn("late", is_late)
