"""Stop-word removal that scales to stop lists of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.joins import join_lookup

MAX_INLINE_WORDS = 5_000


class StopList:
    """An exact-match stop-word filter backed by a table with a ``word`` column.

    A list of up to ``max_inline`` words is inlined into the query plan as a hash set, which avoids
    a join. A larger list stays distributed and is applied with a join.
    """

    def __init__(self, words: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        self._table = words.select("word").dropna()
        head = self._table.limit(max_inline + 1).collect()
        self._inline = (
            sorted({row.word for row in head}) if len(head) <= max_inline else None
        )

    @classmethod
    def lower_cased(cls, words: DataFrame) -> StopList:
        """Build a stop list with lower-cased entries, for use on lower-cased text."""
        return cls(words.select(F.lower("word").alias("word")))

    def blank_out(self, df: DataFrame, column: str) -> DataFrame:
        """Replace stop words in ``column`` with null."""
        word = F.col(column)
        if self._inline is not None:
            return df.withColumn(column, F.when(~word.isin(self._inline), word))
        stop_words = self._table.distinct().select(
            F.col("word").alias(column), F.lit(1).alias("_stop")
        )
        joined = join_lookup(df, stop_words, [column], "left")
        return joined.withColumn(column, F.when(F.col("_stop").isNull(), word)).drop(
            "_stop"
        )

    def drop_rows(self, df: DataFrame, column: str) -> DataFrame:
        """Drop rows where ``column`` is null or a stop word."""
        if self._inline is not None:
            return df.filter(
                F.col(column).isNotNull() & ~F.col(column).isin(self._inline)
            )
        return self.blank_out(df, column).dropna(subset=[column])

    def drop_from_lists(self, df: DataFrame, column: str) -> DataFrame:
        """Remove stop words from the arrays in ``column``, preserving order and duplicates."""
        if self._inline is not None:
            return df.withColumn(
                column, F.filter(column, lambda word: ~word.isin(self._inline))
            )
        keyed = df.withColumn("_list", F.sha2(F.to_json(column), 224))
        matches = (
            keyed.select("_list", F.explode(F.array_distinct(column)).alias("word"))
            .join(self._table, "word", "left_semi")
            .groupBy("_list")
            .agg(F.collect_set("word").alias("_stops"))
        )
        stop_words = F.col("_stops")
        filtered_words = F.filter(
            column,
            lambda word: stop_words.isNull() | ~F.array_contains(stop_words, word),
        )
        joined = join_lookup(keyed, matches, ["_list"], "left")
        return joined.withColumn(column, filtered_words).select(*df.columns)
