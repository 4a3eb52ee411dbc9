"""Helpers for array columns that run in time linear in the array length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHORT_ARRAY_LENGTH = 100


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates any expression referenced in a lambda for every element, which makes a
    single pass over a computed array quadratic.
    """
    return F.transform(F.array(value), body)[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for a select so that downstream filters reuse it instead of recomputing it."""
    return F.explode(F.array(value))


def array_indices(values: Column) -> Column:
    """Return the 1-based indices of an array, or an empty array if it has no elements."""
    return F.array_remove(F.sequence(F.lit(0), F.array_size(values)), 0)


def neighbours(values: Column) -> Column:
    """Return each pair of adjacent elements as a ``(left, right)`` struct."""
    n_pairs = F.greatest(F.array_size(values) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(values, 1, n_pairs).alias("left"),
        F.slice(values, 2, n_pairs).alias("right"),
    )


def runs(values: Column) -> Column:
    """Run-length encode an array as ``(value, start, length)`` structs with 1-based starts."""

    def encode_runs(items: Column) -> Column:
        starts = F.filter(
            array_indices(items),
            lambda i: (i == 1) | (F.get(items, i - 1) != F.get(items, i - 2)),
        )
        bounds = bind(F.array_append(starts, F.array_size(items) + 1), neighbours)
        return F.transform(
            bounds,
            lambda bound: F.struct(
                F.get(items, bound.left - 1).alias("value"),
                bound.left.alias("start"),
                (bound.right - bound.left).alias("length"),
            ),
        )

    return bind(values, encode_runs)


def count_at_most(sorted_values: Column, value: Column, max_length: int) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""
    steps = F.lit([2**power for power in reversed(range(max_length.bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda n, step: F.when(
            F.get(sorted_values, n + step - 1) <= value, n + step
        ).otherwise(n),
    )


def cumulative_offsets(segments: Column, base_offset: Column) -> Column:
    """Return the start offsets of non-empty ``segments`` concatenated from ``base_offset``.

    A running sum copies its accumulator at every step, which is fastest for short arrays but
    quadratic for long ones. Long arrays are instead expanded to one element per code point, and
    the index of each segment's first code point is kept.
    """

    def offsets_by_running_sum(lengths: Column) -> Column:
        prefix_sums = F.aggregate(
            lengths,
            F.array(base_offset),
            lambda acc, length: F.concat(acc, F.array(F.element_at(acc, -1) + length)),
        )
        return F.slice(prefix_sums, 1, F.array_size(lengths))

    def offsets_by_expansion(lengths: Column, base: Column) -> Column:
        positions = F.flatten(
            F.transform(lengths, lambda length: F.sequence(F.lit(1), length))
        )
        return F.array_compact(
            F.transform(positions, lambda pos, i: F.when(pos == 1, base + i))
        )

    def compute_offsets(lengths: Column) -> Column:
        is_short = F.array_size(lengths) <= _SHORT_ARRAY_LENGTH
        long_array_offsets = bind(
            base_offset, lambda base: offsets_by_expansion(lengths, base)
        )
        return F.when(is_short, offsets_by_running_sum(lengths)).otherwise(
            long_array_offsets
        )

    return bind(F.transform(segments, F.length), compute_offsets)


def collect_in_order(value: Column, sort_key: Column) -> Column:
    """Aggregate the non-null values of a small group into an array ordered by ``sort_key``."""
    entry = F.when(
        value.isNotNull(), F.struct(sort_key.alias("place"), value.alias("value"))
    )
    return F.sort_array(F.collect_list(entry))["value"]
