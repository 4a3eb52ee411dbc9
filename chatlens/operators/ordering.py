"""Skew-resistant ranking and row numbering that avoid shuffling a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.arrays import count_at_most, evaluate_once
from chatlens.operators.joins import join_lookup
from chatlens.session import task_count

_BOUNDARIES_PER_TASK = 16
_MAX_BOUNDARIES = 50_000


def top_n_per_group(
    df: DataFrame, group: Sequence[str | Column], order: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit in each task before the shuffle, so skewed groups are pruned map-side.
    """
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def number_rows(
    df: DataFrame,
    output_col: str,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a 0-based row number per group as ``output_col``. ``order`` must be unique per group.

    A fixed number of boundaries, sampled by hash, range-partition the table so that a large group
    spans many tasks. Rows are numbered within their range in a single shuffle. Only groups that
    contain a boundary need an offset for their preceding ranges, so at most two rows per boundary
    are broadcast. The sort columns are scanned three times and the other columns once.
    """
    group_hash = F.xxhash64(F.lit(0), *group)
    sort_key = F.struct(group_hash.alias("owner"), F.struct(*order).alias("order"))
    n_boundaries = min(
        _BOUNDARIES_PER_TASK * task_count(df.sparkSession), _MAX_BOUNDARIES
    )
    boundaries = _sample_range_boundaries(
        df.select(sort_key.alias("key")), n_boundaries
    )
    with_range = df.withColumn(
        "_range", evaluate_once(count_at_most(boundaries, sort_key, n_boundaries))
    )

    range_keys = [*group, "_range"]
    lower_hash, upper_hash = (
        F.get(boundaries["owner"], F.col("_range") + shift) for shift in (-1, 0)
    )
    running_count = F.sum("count").over(Window.partitionBy(*group).orderBy("_range"))
    range_offsets = (
        with_range.filter((group_hash == lower_hash) | (group_hash == upper_hash))
        .groupBy(*range_keys)
        .count()
        .select(*range_keys, (running_count - F.col("count")).alias("_earlier"))
    )
    index_in_range = (
        F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order)) - 1
    )
    return join_lookup(
        with_range, F.broadcast(range_offsets), range_keys, "left"
    ).select(
        *df.columns,
        (F.coalesce("_earlier", F.lit(0)) + index_in_range).alias(output_col),
    )


def _sample_range_boundaries(keys: DataFrame, n: int) -> Column:
    """Sample up to ``n`` values of ``key`` as a sorted constant array, avoiding per-row copies."""
    sample = (
        keys.orderBy(F.xxhash64("key"))
        .limit(n)
        .agg(F.collect_list("key").alias("keys"))
    )
    sample_json = sample.select(F.to_json("keys")).first()[0]
    return F.sort_array(F.from_json(F.lit(sample_json), sample.schema["keys"].dataType))
