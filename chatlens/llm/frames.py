"""DataFrame helpers for adding result columns without affecting the others, and for sampling."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.arrow import make_arrow_udf
from chatlens.llm.batches import text_chunk_slices
from chatlens.session import scratch_folder, using_settings
from chatlens.sources.tables import save_table

_COPY_SPARK_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_key(text: Column) -> Column:
    """Return a 16-byte hash key for a text. Null gets the same key as the empty string."""
    digest = F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)
    # Make the key non-nullable so that Spark does not recompute it for a join's null check.
    return F.coalesce(digest, F.lit(b""))


def select_keyed_texts(docs: DataFrame, text_column: str) -> DataFrame:
    """Select the ``text_key`` and ``text`` of every row."""
    text = F.col(text_column)
    return docs.select(text_key(text).alias("text_key"), text.alias("text"))


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def unique_column_name(df: DataFrame, stem: str) -> str:
    """Return a column name that does not collide with any in ``df``, ignoring case."""
    existing = {column.lower() for column in df.columns}
    name = f"_{stem}"
    while name in existing:
        name = f"_{name}"
    return name


def restore_write_order(df: DataFrame, order_column: str) -> DataFrame:
    """Range-sort a DataFrame read from Spark part files back into the order it was written in.

    A scan assigns files to partitions by size, which loses that order. ``order_column`` records it
    as an increasing, non-consecutive id. Rows not read directly from Parquet keep their order.
    """
    try:
        sort_keys = [
            df.metadataColumn("_metadata")[field]
            for field in ("file_path", "row_index")
        ]
        ordered = df.orderBy(*sort_keys)
    except AnalysisException:
        ordered = df
    return ordered.withColumn(order_column, F.monotonically_increasing_id())


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns of the same name."""
    struct_col = unique_column_name(df, "fields")
    packed = df.withColumn(struct_col, struct)
    fields = packed.schema[struct_col].dataType.names
    return packed.withColumns(
        {field: F.col(struct_col)[field] for field in fields}
    ).drop(struct_col)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: DataFrame,
    derive_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup`` and add fields derived from the match.

    ``derive_fields`` receives the remaining lookup columns as a struct, or null if there is no
    match, and returns a struct of the fields to add. Adaptive query execution handles skewed keys.
    """
    left_key, right_key, match_col = (
        unique_column_name(df, stem) for stem in ("own_key", "other_key", "found")
    )
    key_col, *value_cols = lookup.columns
    packed = lookup.select(
        F.col(key_col).alias(right_key), F.struct(*value_cols).alias(match_col)
    )
    joined = df.withColumn(left_key, key).join(
        packed, F.col(left_key) == F.col(right_key), "left"
    )
    return with_struct_fields(joined, derive_fields(F.col(match_col))).drop(
        left_key, right_key, match_col
    )


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies ``func`` to bounded chunks of texts and any additional columns."""

    def apply_in_chunks(*columns):
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in text_chunk_slices(columns[0])
            ]
        )

    return make_arrow_udf(apply_in_chunks, result_type)


def materialize_compressed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder, using far less space than a checkpoint."""
    with using_settings(df.sparkSession, _COPY_SPARK_CONF):
        return save_table(df, scratch_folder(df.sparkSession, "copy"))


def hash_sample(df: DataFrame, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` distinct rows with the smallest hashes, regardless of duplicate counts.

    The cutoff hash is computed first, so that only the sampled rows are shuffled in full.
    """
    row_hash = F.xxhash64(*df.columns)
    smallest_hashes = (
        df.select(row_hash.alias("draw")).distinct().orderBy("draw").limit(n_rows)
    )
    cutoff = smallest_hashes.agg(F.max("draw")).first()[0]
    return (
        df.filter(row_hash <= F.lit(cutoff)).distinct().orderBy(row_hash).limit(n_rows)
    )
