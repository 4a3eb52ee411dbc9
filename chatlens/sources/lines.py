"""Read and write line-oriented files, and parse tab-separated lines into typed rows."""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatlens import schemas
from chatlens.functions.arrays import evaluate_once
from chatlens.functions.fields import encode_field, parse_value, unescape_field
from chatlens.functions.text import clean_utf8, is_blank
from chatlens.session import materialize
from chatlens.sources import folders
from chatlens.sources.tables import save_table, create_small_table

BLANK = "blank"
BAD_FIELDS = "bad_fields"
HIDDEN_NAME = "hidden_name"
BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def relative_file_name(
    spark: SparkSession, folder: str, uri_col: str = "_metadata.file_path"
) -> Column:
    """Return the path in ``uri_col`` (by default, the scanned file) relative to ``folder``.

    A directory of part files is treated as a single file.
    """
    path_pattern = (
        rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]++){{{folders.depth(spark, folder)}}}/(.*)"
    )
    relative_path = F.nullif(F.regexp_extract(uri_col, path_pattern, 1), F.lit(""))
    name = F.coalesce(relative_path, F.substring_index(uri_col, "/", -1))
    logical_name = F.regexp_replace(name, r"/part-[^/]*+(?<!\.tar\.gz)\z", "")
    return F.url_decode(F.replace(logical_name, F.lit("+"), F.lit("%2B")))


def scan_to_lines(scan_df: DataFrame, folder: str) -> DataFrame:
    """Select ``file_name``, ``raw_line`` and clean ``line_text`` from a batch or streaming scan."""
    return scan_df.select(
        relative_file_name(scan_df.sparkSession, folder).alias("file_name"),
        F.col("value").cast("binary").alias("raw_line"),
        clean_utf8(F.col("value")).alias("line_text"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, or of all files under a directory, plain or compressed.

    ``line_id`` is unique but not consecutive. It is assigned during the scan, so a retried task
    produces the same ids. Names that start with ``_`` or ``.`` trigger a warning, because Spark
    cannot read such files.
    """
    if hidden_paths := folders.list_hidden_entries(spark, path):
        warnings.warn(
            f"{path} has {len(hidden_paths)} unread entries, such as {hidden_paths[0]}",
            stacklevel=2,
        )
    lines_df = scan_to_lines(spark.read.text(path, recursiveFileLookup=True), path)
    return lines_df.select(F.monotonically_increasing_id().alias("line_id"), "*")


def decode_lines(raw_lines_df: DataFrame) -> DataFrame:
    """Add ``line_text`` by decoding ``raw_line`` as UTF-8 and dropping malformed bytes."""
    return raw_lines_df.withColumn("line_text", clean_utf8(F.col("raw_line")))


def write_lines(lines_df: DataFrame, folder: str, compression: str = "none") -> None:
    """Write a single text column as headerless UTF-8 files, overwriting existing output."""
    folders.overwrite_writer(lines_df, folder).format("text").option(
        "compression", compression
    ).save()


def validate_lines(
    lines_df: DataFrame,
    schema: str,
    parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Parse ``line_text`` into a typed ``row`` struct and add the rejection ``reason``, if any.

    The reason is the first match among ``blank``, ``bad_fields`` and ``bad_<column>``.
    ``parsers`` overrides the parser for individual columns; each returns null for invalid input.
    """
    fields = StructType.fromDDL(schema).fields
    line = F.col("line_text")
    reason = F.when(is_blank(line), BLANK).when(
        F.array_size("_texts") != len(fields), BAD_FIELDS
    )
    values = []
    for index, field in enumerate(fields):
        text = F.get("_texts", index)
        parser = (parsers or {}).get(field.name)
        value = parser(text) if parser else parse_value(text, field.dataType)
        values.append(value.alias(field.name))
        parse_failed = text.isNotNull() & F.col("row")[field.name].isNull()
        reason = reason.when(parse_failed, f"bad_{field.name}")
    return (
        lines_df.withColumn("_texts", F.transform(F.split(line, "\t"), unescape_field))
        .withColumn("row", evaluate_once(F.struct(*values)))
        .withColumn("reason", reason)
        .drop("_texts")
    )


def accepted_rows(validated_df: DataFrame, *leading_cols: str | Column) -> DataFrame:
    """Return the parsed rows of the lines that passed :func:`validate_lines`."""
    return validated_df.filter(F.col("reason").isNull()).select(*leading_cols, "row.*")


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the file name, reason and text of each invalid line, excluding blank lines."""
    return validated_df.filter(F.col("reason") != BLANK).select(
        *schemas.column_names(schemas.QUARANTINE)
    )


def hidden_file_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return a quarantine row for each file or directory that Spark skips because of its name."""
    rows = [
        (name, HIDDEN_NAME, None) for name in folders.list_hidden_entries(spark, folder)
    ]
    return create_small_table(spark, rows, schemas.QUARANTINE)


def materialize_validated(validated_df: DataFrame) -> DataFrame:
    """Materialize validated lines, keeping ``line_text`` only for those that were not accepted."""
    rejected_text = F.when(F.col("reason").isNotNull(), F.col("line_text")).alias(
        "line_text"
    )
    return materialize(validated_df.select("file_name", rejected_text, "row", "reason"))


def write_with_quarantine(
    validated_df: DataFrame,
    skipped_files_df: DataFrame,
    table_path: str,
    quarantine_path: str,
    *leading_cols: str | Column,
) -> DataFrame:
    """Quarantine rejected lines and skipped files, then write and return the valid rows.

    The table is written last, so a complete table implies a complete quarantine. Scanning plain
    files twice moves less data than materializing them between the two writes.
    """
    save_table(rejected_lines(validated_df).union(skipped_files_df), quarantine_path)
    return save_table(accepted_rows(validated_df, *leading_cols), table_path)


def format_lines(df: DataFrame) -> DataFrame:
    """Serialize each row as tab-separated ``line_text``; the inverse of :func:`validate_lines`."""
    fields = [encode_field(df[field.name], field.dataType) for field in df.schema]
    return df.select(F.concat_ws("\t", *fields).alias("line_text"))


def export_table(df: DataFrame, folder: str, compression: str = "none") -> None:
    """Export a table as TSV files that a database can bulk-load, overwriting existing output."""
    write_lines(format_lines(df), folder, compression)


def append_tsv(df: DataFrame, folder: str) -> None:
    """Append rows to a directory of TSV files that :func:`read_tsv` can read back."""
    line = F.col("line_text")
    # Text readers strip a byte order mark at the start of a file unless it is escaped.
    escaped_line = F.when(
        line.startswith(BYTE_ORDER_MARK), F.concat(F.lit("\\"), line)
    ).otherwise(line)
    format_lines(df).select(escaped_line).write.mode("append").text(folder)


def read_tsv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the output of :func:`append_tsv` or :func:`export_table`, failing on malformed lines."""
    validated_df = validate_lines(read_lines(spark, folder), schema)
    parse_error = F.raise_error(F.concat_ws(" in ", "reason", "file_name"))
    row = F.when(F.col("reason") != BLANK, parse_error).otherwise(F.col("row"))
    return validated_df.select(evaluate_once(row).alias("row")).select("row.*")
