"""Format, write and read the text reports of the concept and topic jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.arrays import collect_in_order
from chatlens.sources.lines import write_lines

LIST_SEPARATOR = "|"
ZERO_COUNT_SUFFIX = ",0.0)"

# Use RFC 4180 quoting and disable whitespace trimming so that values round-trip unchanged.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def format_concepts(top_terms_df: DataFrame) -> DataFrame:
    """Format each ``concept`` as a ``line_text`` like ``term(weight), term(weight), ...``."""
    entry = F.concat(F.coalesce("term", F.lit("")), F.lit("("), "weight", F.lit(")"))
    line = F.array_join(collect_in_order(entry, F.col("rank")), ", ")
    return top_terms_df.groupBy("concept").agg(line.alias("line_text"))


def write_concept_report(top_terms_df: DataFrame, folder: str) -> None:
    """Overwrite the report in ``folder`` with a single file of one line per concept, in order."""
    lines_df = format_concepts(top_terms_df).coalesce(1).sortWithinPartitions("concept")
    write_lines(lines_df.select("line_text"), folder)


def format_topics(top_terms_df: DataFrame) -> DataFrame:
    """Return the ``terms`` and ``weights`` of each ``topic`` as ``|``-delimited strings."""
    return top_terms_df.groupBy("topic").agg(
        join_list_values(collect_in_order(F.col("term"), F.col("rank"))).alias("terms"),
        join_list_values(collect_in_order(F.col("weight"), F.col("rank"))).alias(
            "weights"
        ),
    )


def join_list_values(values: Column) -> Column:
    """Join the elements of an array column with ``|``."""
    return F.array_join(values.cast("array<string>"), LIST_SEPARATOR)


def format_dense_counts(features: Column, terms: list[str]) -> Column:
    """Format a sparse count vector as ``(term,2.0)|(other,0.0)|...``, with an entry for every term.

    Runs of zero entries are sliced from a constant all-zero template, so the work per document
    scales with its number of terms rather than with the vocabulary size.
    """
    template = LIST_SEPARATOR.join(
        f"({term}{ZERO_COUNT_SUFFIX}" for term in terms
    ).encode()
    digit_offsets, entry_end = [], 0
    for term in terms:
        entry_end += len(f"{LIST_SEPARATOR}({term}{ZERO_COUNT_SUFFIX}".encode())
        digit_offsets.append(entry_end - len("0.0)"))
    offset_lookup = F.from_json(F.lit(str(digit_offsets)), "array<int>")
    term_ids = F.unwrap_udt(features)["indices"]
    counts = F.unwrap_udt(features)["values"]

    def format_segment(count: Column, index: Column) -> Column:
        """Slice the template between the previous and current count digits and append ``count``."""
        prev_offset = F.coalesce(
            F.get(offset_lookup, F.get(term_ids, index - 1)), F.lit(0)
        )
        offset = F.coalesce(
            F.get(offset_lookup, F.get(term_ids, index)), F.lit(len(template) + 1)
        )
        segment = F.substring(
            F.lit(template), prev_offset + 1, offset - prev_offset - 1
        ).cast("string")
        return F.concat_ws("", segment, count.cast("bigint"))

    return F.array_join(F.transform(F.array_append(counts, None), format_segment), "")


def count_entries(dense_counts: Column) -> Column:
    """Count the entries in a :func:`format_dense_counts` string."""
    return F.octet_length(dense_counts) - F.octet_length(
        F.replace(dense_counts, F.lit("("))
    )


def drop_zero_counts(dense_counts: Column) -> Column:
    """Remove the zero-count entries from a :func:`format_dense_counts` string."""
    return join_list_values(
        F.regexp_extract_all(dense_counts, F.lit(r"\([^,]*+,[1-9][0-9]*+\.0\)"), 0)
    )


def append_csv(df: DataFrame, folder: str) -> None:
    """Append rows to a directory of headerless CSV files."""
    df.write.mode("append").options(**CSV_OPTIONS).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the output of :func:`append_csv`. Empty strings are read as null."""
    return spark.read.schema(schema).options(**CSV_OPTIONS, mode="FAILFAST").csv(folder)
