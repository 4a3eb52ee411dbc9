"""Ingest transcript files with one conversation per line: id, date, department, agent and chat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.sources.archives import ARCHIVE_SUFFIX, read_archive_lines
from chatlens.sources.deliveries import Delivery, small_file_packing
from chatlens.sources.lines import (
    BAD_FIELDS,
    BLANK,
    hidden_file_rejects,
    validate_lines,
    materialize_validated,
    read_lines,
    write_with_quarantine,
)

UUID_PATTERN = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"

_AUDITED_REASONS = {
    "n_blank": BLANK,
    "n_bad_fields": BAD_FIELDS,
    "n_bad_id": "bad_id",
    "n_bad_date": "bad_chat_date",
    "n_accepted": None,
}


def validate_transcript_lines(lines_df: DataFrame) -> DataFrame:
    """Validate each line's field count, id and date. Ids must be UUIDs and are lowercased."""

    def parse_id(text: Column) -> Column:
        return F.when(text.rlike(UUID_PATTERN), F.lower(text))

    return validate_lines(lines_df, schemas.TRANSCRIPTS, {"id": parse_id})


def validate_plain_files(lines_df: DataFrame) -> DataFrame:
    """Validate the lines of a batch or streaming scan, skipping archives without opening them."""
    lines_df = lines_df.select("file_name", "line_text")
    return validate_transcript_lines(
        lines_df.filter(~F.col("file_name").endswith(ARCHIVE_SUFFIX))
    )


def validate_archives(delivery: Delivery) -> DataFrame:
    """Validate the lines of archives that have no matching plain file.

    Each corrupt archive yields one rejected row. Extraction is the expensive step, so the result
    is materialized for the two writes that follow.
    """
    with small_file_packing(delivery.spark):
        return materialize_validated(
            validate_unpacked_lines(read_archive_lines(delivery))
        )


def validate_unpacked_lines(lines_df: DataFrame) -> DataFrame:
    """Validate extracted lines. A corrupt archive's only row gets its ``fault`` as the reason."""
    return validate_transcript_lines(lines_df).withColumn(
        "reason", F.coalesce("fault", "reason")
    )


def validate_delivery(delivery: Delivery) -> DataFrame:
    """Return the union of the validated lines from plain files and archives."""
    return validate_plain_files(delivery.lines()).unionByName(
        validate_archives(delivery)
    )


def load_transcripts(
    spark: SparkSession, folder: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load a directory's plain files into a table, quarantine invalid lines, and return the table."""
    validated_df = validate_plain_files(read_lines(spark, folder))
    return write_with_quarantine(
        validated_df, hidden_file_rejects(spark, folder), table_path, quarantine_path
    )


def load_transcript_archives(
    spark: SparkSession, folder: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load archives like :func:`load_transcripts`, adding ``archive_name`` as the first column."""
    delivery = Delivery.at(spark, folder)
    archive_name = F.col("file_name").alias("archive_name")
    validated_df = validate_archives(delivery)
    return write_with_quarantine(
        validated_df, delivery.unread(), table_path, quarantine_path, archive_name
    )


def audit_transcript_lines(lines_df: DataFrame) -> DataFrame:
    """Compute per-file data quality counts: accepted lines, rejects by reason and suspect lines.

    ``n_repaired`` counts lines that had malformed bytes removed. ``n_repeated_ids`` counts valid
    lines whose id duplicates that of an earlier line in any file. Lines are pre-aggregated by file
    and id, so the window that finds an id's first occurrence sees at most one row per file.
    """
    reason = F.col("reason")
    counts = {
        "n_lines": F.count("*"),
        **{
            name: F.count_if(reason.eqNullSafe(value))
            for name, value in _AUDITED_REASONS.items()
        },
        "n_repaired": F.count_if(
            F.octet_length("line_text") < F.octet_length("raw_line")
        ),
    }
    has_first_occurrence = F.col("first_line") == F.min("first_line").over(
        Window.partitionBy("id")
    )
    n_duplicates = F.when(
        F.col("id").isNotNull(), F.col("n_accepted") - has_first_occurrence.cast("int")
    )
    return (
        validate_transcript_lines(lines_df)
        .groupBy("file_name", F.when(reason.isNull(), F.col("row.id")).alias("id"))
        .agg(
            F.min("line_id").alias("first_line"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .withColumn("n_repeated_ids", n_duplicates.otherwise(0))
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in [*counts, "n_repeated_ids"]))
    )
