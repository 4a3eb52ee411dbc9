"""Find frequent words in a corpus with fixed-size Misra-Gries summaries (Misra and Gries, 1982).

A summary holds at most k counters. When it exceeds that limit, the (k + 1)-th largest count is
subtracted from every counter. Summaries are mergeable with the same error bound (Agarwal et al.,
2012), so each task builds its own, and daily summaries can be persisted and merged later. Shuffle
size is independent of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.session import materialize
from chatlens.sources.tables import read_table, save_table

N_COUNTERS = 20_000

_WORDS_PER_BATCH = 2**19
_COUNTERS_SCHEMA = "word string, count bigint"


@dataclass(frozen=True, eq=False)
class HeavyHitters:
    """A Misra-Gries summary with at most ``n_counters`` rows of ``word`` and ``count``.

    An extra row with a null word holds the remaining occurrences. Counts are never overestimated.
    The undercount of any word, including a missing one, is at most the null row's count divided
    by ``n_counters + 1``.
    """

    counters: DataFrame
    n_counters: int

    @classmethod
    def of(cls, documents: DataFrame, n_counters: int = N_COUNTERS) -> HeavyHitters:
        """Build a summary of the ``terms`` array column in a single pass."""
        partials = documents.select("terms").mapInArrow(
            partial(_summarise_partition, n_counters), _COUNTERS_SCHEMA
        )
        return cls._reduced(partials, n_counters)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> HeavyHitters:
        """Load a summary written by :meth:`save`."""
        stored = read_table(spark, path, f"{_COUNTERS_SCHEMA}, n_counters int")
        return cls(
            stored.drop("n_counters"), stored.agg(F.min("n_counters")).first()[0]
        )

    def save(self, path: str) -> None:
        """Write the summary as a Parquet table, overwriting any existing one."""
        save_table(self.counters.withColumn("n_counters", F.lit(self.n_counters)), path)

    def merge(self, other: HeavyHitters) -> HeavyHitters:
        """Merge two summaries, using the smaller of their ``n_counters``."""
        n_counters = min(self.n_counters, other.n_counters)
        return self._reduced(self.counters.union(other.counters), n_counters)

    def frequent(self, min_share: float) -> DataFrame:
        """Return every word whose relative frequency is at least ``min_share``.

        The columns are ``word``, ``est_count`` and the exact ``total_words``. The result may
        include false positives that are below the threshold but within the summary's error bound.
        """
        if min_share * (self.n_counters + 1) <= 1:
            raise ValueError(
                f"{self.n_counters} counters can miss a share of {min_share}"
            )
        remainder = F.sum(F.when(F.isnull("word"), F.col("count")))
        total, remainder_count = self.counters.agg(F.sum("count"), remainder).first()
        upper_bound = F.col("count") + remainder_count // (self.n_counters + 1)
        return (
            self.counters.filter(
                F.isnotnull("word") & (upper_bound / max(total, 1) >= min_share)
            )
            .withColumnRenamed("count", "est_count")
            .withColumn("total_words", F.lit(total).cast("bigint"))
        )

    @classmethod
    def _reduced(cls, counters: DataFrame, n_counters: int) -> HeavyHitters:
        word_counts = materialize(
            counters.groupBy("word").agg(F.sum("count").alias("count"))
        )
        top_counts = (
            word_counts.dropna()
            .orderBy(F.desc("count"))
            .limit(n_counters + 1)
            .toArrow()
        )
        total = word_counts.agg(F.sum("count")).first()[0] or 0
        summary = _append_remainder(_prune_counters(top_counts, n_counters), total)
        return cls(counters.sparkSession.createDataFrame(summary), n_counters)


def _summarise_partition(
    n_counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summary = pa.table(
        {"word": pa.array([], pa.string()), "count": pa.array([], pa.int64())}
    )
    buffer, total = [], 0

    def merge_buffer() -> pa.Table:
        counts = pa.chunked_array(buffer, pa.string()).value_counts()
        buffer_counts = pa.table(counts.flatten(), summary.column_names)
        by_word = pa.concat_tables([summary, buffer_counts]).group_by(
            "word", use_threads=False
        )
        word_counts = by_word.aggregate([("count", "sum")]).rename_columns(
            summary.column_names
        )
        return _prune_counters(word_counts, n_counters)

    for batch in batches:
        buffer.append(batch["terms"].flatten().drop_null())
        total += len(buffer[-1])
        if sum(map(len, buffer)) >= _WORDS_PER_BATCH:
            summary, buffer = merge_buffer(), []
    yield from _append_remainder(merge_buffer(), total).to_batches()


def _prune_counters(counters: pa.Table, n_counters: int) -> pa.Table:
    counts = counters["count"].to_numpy()
    if len(counts) > n_counters:
        counts = counts - np.partition(counts, -n_counters - 1)[-n_counters - 1]
    return pa.table({"word": counters["word"], "count": counts}).filter(counts > 0)


def _append_remainder(counters: pa.Table, total: int) -> pa.Table:
    remainder = {"word": [None], "count": [total - counters["count"].to_numpy().sum()]}
    return pa.concat_tables([counters, pa.table(remainder, counters.schema)])
