"""Queries for reading, cleaning and exporting line-oriented data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens import schemas
from chatlens.functions import text
from chatlens.operators.ordering import number_rows
from chatlens.operators.turns import split_turns
from chatlens.queries import inputs
from chatlens.session import scratch_folder, ensure_parallelism
from chatlens.sources import documents, lines
from chatlens.sources.tables import input_table
from chatlens.sources.transcripts import audit_transcript_lines


def clean_utf8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode raw transcript lines as UTF-8 and count the malformed bytes dropped from each."""
    n_dropped = F.octet_length("raw_line") - F.octet_length("line_text")
    return _read_transcript_lines(spark, data_dir).select(
        "line_id", F.col("line_text").alias("text"), n_dropped.alias("n_dropped")
    )


def audit_transcript_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of loadable lines and the rejection reasons for each transcript file."""
    return audit_transcript_lines(_read_transcript_lines(spark, data_dir))


def read_transcript_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw transcript lines into documents with an id and text."""
    return documents.transcript_documents(_read_transcript_lines(spark, data_dir))


def read_faq_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse FAQ lines into one document per question-answer pair."""
    return documents.faq_documents(input_table(spark, data_dir, "faq_lines"))


def read_adhoc_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse case notes into documents with an id and text, ignoring any extra fields."""
    return documents.adhoc_documents(input_table(spark, data_dir, "adhoc_lines"))


def index_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse case notes in strict mode and assign consecutive zero-based indices."""
    notes = documents.adhoc_documents(
        input_table(spark, data_dir, "adhoc_lines"), strict=True
    )
    return number_rows(notes, "doc_index", order=["line_id"])


def escape_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Escape control characters and regex metacharacters in messages for a downstream loader."""
    escaped = text.escape_text(F.col("chat")).alias("escaped")
    return inputs.message_texts(spark, data_dir).select("msg_id", escaped)


def strip_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the HTML tags from every page and count the tags removed."""
    html = F.col("html")
    return input_table(spark, data_dir, "pages").select(
        "page_id",
        text.strip_markup(html).alias("text"),
        text.count_markup_tags(html).alias("n_tags"),
    )


def export_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the turns as database bulk-load files and return the written lines."""
    return _export_and_read_back(split_turns(inputs.chats(spark, data_dir)), "none")


def export_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the annotated sentences as bzip2 bulk-load files and return the written lines."""
    return _export_and_read_back(
        ensure_parallelism(inputs.parsed_sentences(spark, data_dir)), "bzip2"
    )


def append_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the even and then the odd batches to one TSV directory, and read all rows back."""
    transcripts = input_table(spark, data_dir, "transcripts")
    output_dir = scratch_folder(spark, "tsv")
    is_even = F.col("batch_no") % 2 == 0
    lines.append_tsv(transcripts.filter(is_even), output_dir)
    lines.append_tsv(transcripts.filter(~is_even), output_dir)
    return lines.read_tsv(spark, output_dir, schemas.DELIVERED_TRANSCRIPTS)


def _read_transcript_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.decode_lines(input_table(spark, data_dir, "transcript_lines"))


def _export_and_read_back(df: DataFrame, compression: str) -> DataFrame:
    output_dir = scratch_folder(df.sparkSession, "export")
    lines.export_table(df, output_dir, compression)
    return df.sparkSession.read.text(output_dir).toDF("line_text")
