"""Ingest sentences delivered by an external annotator as plain or compressed ten-column files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chatlens import schemas
from chatlens.sources.lines import (
    hidden_file_rejects,
    validate_lines,
    materialize_validated,
    read_lines,
    write_with_quarantine,
)


def validate_sentence_files(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each line against the schema. Consistency between its arrays is checked later."""
    return validate_lines(read_lines(spark, folder), schemas.SENTENCES)


def load_sentences(
    spark: SparkSession, folder: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load sentence files into a table, quarantine invalid lines, and return the table."""
    validated_df = materialize_validated(validate_sentence_files(spark, folder))
    return write_with_quarantine(
        validated_df, hidden_file_rejects(spark, folder), table_path, quarantine_path
    )
