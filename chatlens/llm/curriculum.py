"""Mix data sources according to target weights that change over the course of training.

Each source has a weight schedule. Its integral gives the source's share of the budget, and its
cumulative integral gives the *demand*: the number of words consumed from the source at any point
in training. Each source's documents are shuffled, and that order repeats every epoch. Inverting
the demand at a document's midpoint gives the training progress at which it is scheduled, and the
total demand of all sources at that point is its training position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import quoted_col, unique_column_name, with_struct_fields
from chatlens.llm.words import word_count
from chatlens.operators.joins import broadcast_if, fits_broadcast, join_lookup
from chatlens.session import materialize, task_count
from chatlens.sources.tables import create_small_table

MAX_SOURCES = 100_000
_RANGES_PER_TASK = 4
_RANDOM_DRAW_RANGE = 2**62

Schedules = Mapping[str | None, Sequence[float]]


@dataclass(frozen=True)
class Curriculum:
    """A data mix of ``budget`` times the corpus word count, capped at ``max_epochs`` per source.

    ``schedules`` maps each source to its weights at evenly spaced points from the start to the end
    of training, linearly interpolated; a single weight is constant. It may also be a function that
    builds this mapping from the list of sources, sorted by code point with null last. Sources
    without a schedule are excluded. Any allocation above a source's cap is redistributed to the
    other sources by weight until none exceeds its cap.

    A document's size is its word count. Documents are never split, so a source meets its target to
    within half of its longest document. Null is treated as a regular source. Texts that are null,
    empty or have no words have size 0 and are never selected. Every row counts as a document, even
    if its id is null or duplicated; ties in position are broken by id. ``seed`` seeds the shuffle.
    """

    schedules: Schedules | Callable[[list[str | None]], Schedules]
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def plan(self, docs: DataFrame) -> DataFrame:
        """Add ``size``, ``source_size``, ``target`` and ``turns`` to every document.

        ``turns`` has one entry per occurrence of the document in training, with its zero-based
        ``epoch``, ``progress`` from 0 to 1 and ``position`` in words. Each source's shuffled order
        is split into ranges that are summed in separate tasks, so a large source causes no skew.
        """
        doc_col, range_col, offset_col = (
            unique_column_name(docs, stem) for stem in ("own", "place", "before")
        )
        n_ranges = _RANGES_PER_TASK * task_count(docs.sparkSession)
        shuffle_key = F.pmod(
            F.xxhash64(F.lit(self.seed), self.id_column, self.text_column),
            F.lit(_RANDOM_DRAW_RANGE),
        )
        annotated = docs.withColumn(
            doc_col,
            F.struct(
                F.col(self.source_column).cast("string").alias("source"),
                F.floor(shuffle_key / _RANDOM_DRAW_RANGE * n_ranges).alias("range"),
                shuffle_key.alias("draw"),
                word_count(F.col(self.text_column)).alias("size"),
            ),
        )
        range_sizes = materialize(
            annotated.select(f"{doc_col}.*")
            .groupBy("source", "range")
            .agg(F.sum("size").alias("size"))
        )
        sources, total_rates = self._sources(range_sizes)
        running_size = F.sum("size").over(Window.partitionBy("source").orderBy("range"))
        offsets = range_sizes.select(
            "source", "range", (running_size - F.col("size")).alias("start")
        )
        offsets = materialize(join_lookup(offsets, F.broadcast(sources), ["source"]))
        offsets = broadcast_if(
            fits_broadcast(offsets), offsets.select(F.struct("*").alias(range_col))
        )

        doc, range_info = F.col(doc_col), F.col(range_col)
        range_window = Window.partitionBy(doc["source"], doc["range"]).orderBy(
            doc["draw"]
        )
        end_offset = F.sum(doc["size"]).over(
            range_window.rowsBetween(Window.unboundedPreceding, 0)
        )
        joined = annotated.withColumn(offset_col, end_offset - doc["size"]).join(
            offsets,
            doc["source"].eqNullSafe(range_info["source"])
            & doc["range"].eqNullSafe(range_info["range"]),
        )
        occurrences = self._turns(
            doc["size"],
            range_info["start"] + F.col(offset_col),
            range_info,
            total_rates,
        )
        fields = F.struct(
            doc["size"].alias("size"),
            range_info["source_size"].alias("source_size"),
            range_info["target"].alias("target"),
            occurrences.alias("turns"),
        )
        return with_struct_fields(joined, fields).drop(doc_col, range_col, offset_col)

    def arrange(self, docs: DataFrame, with_turns: bool = True) -> DataFrame:
        """Return one row per occurrence, range-sorted so that output files are in training order.

        ``with_turns`` adds the ``epoch``, ``progress`` and ``position`` of each occurrence.
        """
        struct_col = unique_column_name(docs, "row")
        required = dict.fromkeys([self.id_column, self.text_column, self.source_column])
        other_cols = [quoted_col(name) for name in docs.columns if name not in required]
        planned = self.plan(
            docs.select(*required, F.struct(*other_cols).alias(struct_col))
        )
        input_cols = [
            F.col(name) if name in required else F.col(struct_col)[name]
            for name in docs.columns
        ]
        exploded = planned.select(*input_cols, F.explode("turns")).toDF(
            *docs.columns, struct_col
        )
        ordered = exploded.orderBy(F.col(struct_col)["position"], self.id_column)
        return (
            with_struct_fields(ordered, F.col(struct_col)) if with_turns else ordered
        ).drop(struct_col)

    def _sources(self, range_sizes: DataFrame) -> tuple[DataFrame, np.ndarray]:
        """Return each source's size, target and demand, plus the demand rates over all sources."""
        totals = (
            range_sizes.groupBy("source")
            .agg(F.sum("size"))
            .orderBy(F.asc_nulls_last("source"))
        )
        sizes = dict(totals.limit(MAX_SOURCES + 1).collect())
        if len(sizes) > MAX_SOURCES:
            raise ValueError(
                f"a mix has at most {MAX_SOURCES} sources; group them more coarsely"
            )
        schedules = (
            self.schedules(list(sizes)) if callable(self.schedules) else self.schedules
        )
        weights = _resample_schedules(
            [schedules.get(source, [0.0]) for source in sizes]
        )
        shares = _cumulative_integral(weights)[:, -1]
        word_counts = np.array(list(sizes.values()), float)
        targets = allocate_with_caps(
            self.budget * word_counts.sum(), shares, self.max_epochs * word_counts
        )
        rates = weights * (targets / np.where(shares > 0, shares, 1))[:, None]
        rows = zip(sizes, sizes.values(), targets, rates, _cumulative_integral(rates))
        schema = (
            "source string, source_size long, target double, "
            "rates array<double>, demand array<double>"
        )
        return create_small_table(range_sizes.sparkSession, rows, schema), rates.sum(
            axis=0
        )

    def _turns(
        self, size: Column, offset: Column, source: Column, summed_rates: np.ndarray
    ) -> Column:
        n_steps = len(summed_rates) - 1
        total_rates = F.lit(summed_rates.tolist())
        total_demand = F.lit(_cumulative_integral(summed_rates).tolist())

        def midpoint(epoch: Column) -> Column:
            return epoch * source["source_size"] + offset + size / 2

        def build_occurrence(epoch: Column) -> Column:
            step = (
                F.size(
                    F.filter(source["demand"], lambda demand: demand < midpoint(epoch))
                )
                - 1
            )
            step = F.least(step, F.lit(n_steps - 1))
            rate = source["rates"][step]
            next_rate = source["rates"][step + 1]
            remainder = (midpoint(epoch) - source["demand"][step]) * n_steps
            # Demand is quadratic within a step; this root formula is stable for any slope.
            root = F.sqrt(
                F.greatest(rate * rate + 2 * (next_rate - rate) * remainder, F.lit(0.0))
            )
            fraction = F.least(F.try_divide(2 * remainder, rate + root), F.lit(1.0))
            mean_rate = (
                total_rates[step]
                + (total_rates[step + 1] - total_rates[step]) * fraction / 2
            )
            return F.struct(
                epoch.alias("epoch"),
                ((step + fraction) / n_steps).alias("progress"),
                (total_demand[step] + mean_rate * fraction / n_steps).alias("position"),
            )

        epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(self.max_epochs) - 1, 0)))
        scheduled = F.filter(
            epochs, lambda epoch: (size > 0) & (midpoint(epoch) < source["target"])
        )
        return F.transform(scheduled, build_occurrence)


def allocate_with_caps(
    total: float, weights: np.ndarray, caps: np.ndarray
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any excess over a cap to uncapped entries."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum() or 1.0
        shares = np.where(
            is_capped, caps, (total - caps[is_capped].sum()) * weights / uncapped_weight
        )
        if not (shares > caps).any():
            return shares
        is_capped |= shares > caps


def _resample_schedules(schedules: list[Sequence[float]]) -> np.ndarray:
    """Interpolate the schedules, one row each, onto a uniform grid containing all their points."""
    grid = np.linspace(0, 1, math.lcm(*(max(len(row) - 1, 1) for row in schedules)) + 1)
    rows = [np.interp(grid, np.linspace(0, 1, len(row)), row) for row in schedules]
    weights = np.reshape(rows, (len(rows), len(grid)))
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights are finite and not negative")
    return weights


def _cumulative_integral(rates: np.ndarray) -> np.ndarray:
    """Integrate along the last axis from the start of training, using the trapezoidal rule."""
    cumulative = np.cumsum(rates, axis=-1) - (rates + rates[..., :1]) / 2
    return cumulative / (rates.shape[-1] - 1)
