"""Deduplicate lines across documents without shuffling text.

Each line is reduced to a 128-bit hash, its document and its position. These records are range
partitioned and sorted by all three, and each task streams through its partition, keeping each hash
in its first document. Including the document in the partition key avoids skew: a very common line
is spread over many partitions. Each partition emits the records of its first and last hash that
are needed to determine the first document globally.

The result is a compressed keep bitmap per document. Bitmaps can be stored instead of a second copy
of the corpus and applied at read time.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.arrays import evaluate_once
from chatlens.functions.arrow import make_arrow_udf
from chatlens.llm import keep_bitmaps
from chatlens.llm.batches import run_starts
from chatlens.llm.frames import quoted_col, make_text_udf, with_lookup
from chatlens.session import materialize, task_count

_HASH_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class LineDedup:
    """Deduplicates lines, keeping each only in the document with the smallest id that contains it.

    Texts are split on line feeds, and a null or empty text is one empty line. Lines are compared
    after trimming ASCII whitespace and lowercasing A-Z. Lines shorter than ``min_length`` code
    points are always kept, as are duplicates within the first document. Texts and lines are never
    truncated.

    Rows with the same id are treated as one document and are not deduplicated against each other.
    Null ids sort last.
    """

    min_length: int = 10
    id_column: str = "doc_id"
    text_column: str = "text"

    def bitmaps(self, docs: DataFrame) -> DataFrame:
        """Return ``keep_bitmap`` and ``n_dropped`` for each ``document`` with dropped lines.

        ``document`` combines the id and a text hash, so a stale bitmap is never applied to modified
        text. See :mod:`chatlens.llm.keep_bitmaps` for the format.
        """
        occurrences = materialize(self._occurrences(docs))
        sort_keys = [*_HASH_COLUMNS, F.asc_nulls_last("id"), "text_hash", "position"]
        partitioned = occurrences.repartitionByRange(
            task_count(docs.sparkSession), *sort_keys
        )
        schema = occurrences.withColumn("is_later", F.lit(None).cast("boolean")).schema
        candidates = materialize(
            partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
                _find_duplicate_candidates, schema
            )
        )
        # Small enough to broadcast: at most the first and last hash of each partition.
        first_ids = (
            candidates.filter(~F.col("is_later"))
            .groupBy(_HASH_COLUMNS)
            .agg(F.min("id").alias("first"))
        )
        return (
            candidates.join(F.broadcast(first_ids), _HASH_COLUMNS, "left")
            .filter(F.col("is_later") | ~F.col("id").eqNullSafe(F.col("first")))
            .groupBy("id", "text_hash")
            .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
            .select(
                F.struct("id", "text_hash").alias("document"),
                F.size("dropped").cast("long").alias("n_dropped"),
                make_arrow_udf(keep_bitmaps.encode, "binary")("dropped").alias(
                    "keep_bitmap"
                ),
            )
        )

    def apply(self, docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
        """Add ``n_lines``, ``n_dropped``, ``keep_bitmap`` and ``kept_text`` to every row.

        A row without a bitmap keeps all its lines. If all lines are dropped, ``kept_text`` is empty.
        """
        text = self._text()
        kept_lines_udf = make_text_udf(keep_bitmaps.kept_lines, "string")

        def build_result(match: Column) -> Column:
            bitmap = F.coalesce(match["keep_bitmap"], F.lit(b""))
            n_newlines = F.octet_length(text) - F.octet_length(
                F.replace(text, F.lit("\n"))
            )
            return F.struct(
                (n_newlines + 1).cast("long").alias("n_lines"),
                F.coalesce(match["n_dropped"], F.lit(0)).alias("n_dropped"),
                bitmap.alias("keep_bitmap"),
                kept_lines_udf(text, bitmap).alias("kept_text"),
            )

        return with_lookup(docs, F.struct(*self._document()), bitmaps, build_result)

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Compute the bitmaps for ``docs`` and :meth:`apply` them in one call."""
        return self.apply(docs, materialize(self.bitmaps(docs)))

    def _occurrences(self, docs: DataFrame) -> DataFrame:
        line, key = F.col("line"), F.col("key")
        is_ascii = F.octet_length(key) == F.length(key)
        ascii_lowered = F.translate(key, string.ascii_uppercase, string.ascii_lowercase)
        hashes = [
            F.xxhash64(F.lit(seed), key).alias(name)
            for seed, name in enumerate(_HASH_COLUMNS)
        ]
        return (
            docs.select(*self._document(), self._text().alias("text"))
            .select("*", F.posexplode(F.split("text", "\n")).alias("position", "line"))
            .withColumn("key", evaluate_once(F.btrim(line, F.lit(string.whitespace))))
            .filter(F.length(key) >= self.min_length)
            .withColumn("key", F.when(is_ascii, F.lower(key)).otherwise(ascii_lowered))
            .select(*hashes, "id", "text_hash", "position")
        )

    def _document(self) -> list[Column]:
        return [
            quoted_col(self.id_column).alias("id"),
            F.xxhash64(self._text()).alias("text_hash"),
        ]

    def _text(self) -> Column:
        return F.coalesce(quoted_col(self.text_column), F.lit(""))


def _find_duplicate_candidates(
    rows: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a sorted partition that come after the first document with their hash.

    Also yield the boundary rows that must be resolved across partitions: all rows of the first
    hash, which may start in an earlier partition, and the first row of the last hash, which may
    continue in the next.
    """
    carry_row = first_hash = None
    for batch in filter(len, rows):
        batch = batch if carry_row is None else pa.concat_batches([carry_row, batch])
        high, low = (batch[name].to_numpy() for name in _HASH_COLUMNS)
        first_hash = first_hash or (high[0], low[0])
        starts = np.union1d(run_starts(high), run_starts(low))
        ids = batch["id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_later = ids != np.repeat(ids[starts], np.diff(starts, append=len(batch)))
        is_first_hash = (high == first_hash[0]) & (low == first_hash[1])
        yield batch.append_column("is_later", pa.array(is_later)).filter(
            is_later | is_first_hash
        )
        carry_row = batch.take(starts[-1:])
    if carry_row is not None:
        yield carry_row.append_column("is_later", pa.array([False]))
