"""Exact corpus word counts, and encoding of texts as sequences of word ids (symbols).

The counts stay distributed. A fixed number of the most frequent entries are broadcast, and the
remaining words are looked up in shards of the other entries, with the same result either way.
Only the word ids and unresolved words are shuffled, rather than the full text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm import batches
from chatlens.llm.frames import materialize_compressed, make_text_udf
from chatlens.llm.words import SPACE_PATTERN, Words
from chatlens.session import task_count

END, UNSEEN, FIRST_WORD = range(3)
TRAVELLING_WORDS = 1_000_000

_LEVELS_PER_DOUBLING = 16
_SHARD_WORDS, _LANE_PIECES = 1_000_000, 500_000
_COUNTING_BYTES, _STRETCH_BYTES = 6 * 2**20, 2**19
# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33
_SUMS = {"n_bytes": "long", "n_known": "long", "log_counts": "double"}
_ENTRY = ("hash", "count", "symbol")
_ANSWERS = ", ".join(["piece long", *(f"{name} array<long>" for name in _ENTRY)])


@dataclass(frozen=True)
class WordTable:
    """Every distinct ASCII-lowercased ``word`` in a corpus, with its ``count`` and ``hash``.

    ``entries`` assigns each hash a ``symbol`` id by descending count. ``levels`` is a histogram of
    a few hundred buckets of similar counts, each holding its number of words and of occurrences.
    """

    words: DataFrame
    entries: DataFrame
    levels: np.ndarray

    @classmethod
    def count(cls, texts: DataFrame) -> WordTable:
        """Count the words in the ``text`` column."""
        words = materialize_compressed(
            texts.select("text")
            .mapInArrow(_count_words, "word binary, count long")
            .groupBy("word")
            .agg(F.sum("count").alias("count"))
            .withColumn("hash", make_text_udf(_word_hashes, "long")("word"))
        )
        order = [F.desc("count"), "hash"]
        ranked = materialize_compressed(
            words.drop("word")
            .repartitionByRange(task_count(texts.sparkSession), *order)
            .sortWithinPartitions(*order)
            .withColumn("at", F.monotonically_increasing_id())
        )
        partition_id = F.shiftright("at", _ROW_BITS)
        level = F.floor(_LEVELS_PER_DOUBLING * F.log2("count"))
        buckets = (
            ranked.groupBy(partition_id, -level)
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        buckets = pd.DataFrame(
            buckets, columns=["part", "level", "n_words", "n_uses"], dtype=np.int64
        )
        offsets = FIRST_WORD + batches.lengths_to_offsets(
            np.bincount(buckets.part, buckets.n_words)
        )
        partition_offset = F.from_json(
            F.lit(json.dumps(offsets.tolist())), "array<long>"
        )[partition_id]
        symbol = partition_offset + F.col("at") % 2**_ROW_BITS
        entries = ranked.select("hash", "count", symbol.alias("symbol"))
        return cls(
            words,
            entries,
            buckets.groupby("level")[["n_words", "n_uses"]].sum().to_numpy(),
        )

    @property
    def symbol_type(self) -> np.dtype:
        """The smallest dtype that can hold every symbol."""
        return np.min_scalar_type(FIRST_WORD + self.levels[:, 0].sum())

    def tokenize(
        self, texts: DataFrame, travelling_words: int = TRAVELLING_WORDS
    ) -> DataFrame:
        """Encode ``text`` as ``symbols``, leaving only unseen words and their separators in ``text``.

        ``n_bytes`` is the byte length of the known words plus one per word, ``n_known`` is their
        number, and ``log_counts`` is the sum of ``log10(count + 1)`` over them.
        """
        spark = texts.sparkSession
        dtype = self.symbol_type
        is_frequent = F.col("symbol") < FIRST_WORD + travelling_words
        broadcast_entries = spark.sparkContext.broadcast(
            _columns(self.entries.where(is_frequent).toArrow())
        )
        initial_sums = {
            name: F.lit(0).cast(sum_type) for name, sum_type in _SUMS.items()
        }
        texts = texts.withColumns(
            {"text": F.col("text").cast("binary"), **initial_sums}
        )
        schema = f"{texts.schema.toNullable().toDDL()}, symbols binary, piece long"

        def encode_frequent_words(
            rows: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = _EntryIndex(*broadcast_entries.value, dtype)
            partition_id = TaskContext.get().partitionId()
            pieces = batches.split_text_batches(rows, _STRETCH_BYTES)
            for piece_id, batch in enumerate(pieces, partition_id << _ROW_BITS):
                yield index.fill_in(batch).append_column(
                    "piece", pa.repeat(piece_id, len(batch))
                )

        def encode_rare_words(rows: pa.Table, fetched: pa.Table) -> pa.Table:
            (batch,) = rows.combine_chunks().to_batches()
            rare_entries = pa.table(
                {name: pc.list_flatten(fetched[name]) for name in _ENTRY}
            )
            return pa.Table.from_batches(
                [_EntryIndex(*_columns(rare_entries), dtype).fill_in(batch)]
            )

        tokens = texts.mapInArrow(encode_frequent_words, schema)
        if self.levels[:, 0].sum() <= travelling_words:
            return tokens.drop("piece")
        tokens = materialize_compressed(tokens)
        broadcast_entries.destroy()
        fetched = materialize_compressed(
            self._fetch(tokens, self.entries.where(~is_frequent))
        )
        sides = (
            side.repartition(task_count(spark), "piece") for side in (tokens, fetched)
        )
        cogrouped = next(sides).groupBy("piece").cogroup(next(sides).groupBy("piece"))
        return cogrouped.applyInArrow(encode_rare_words, schema).drop("piece")

    def _fetch(self, tokens: DataFrame, entries: DataFrame) -> DataFrame:
        """Look up the unresolved words of each piece, returning a row of lists per piece and shard.

        The shard count scales with the entries and requests. A word may be unresolved in every
        piece, so large corpora are also salted by ``lane``, with each shard replicated per salt.
        """
        n_bytes, n_pieces = tokens.agg(
            F.sum(F.length("text")), F.count_distinct("piece")
        ).first()
        n_tasks = task_count(tokens.sparkSession)
        n_words = int(self.levels[:, 0].sum())
        n_shards = max(n_tasks, (n_words + (n_bytes or 0) // 2) // _SHARD_WORDS)
        n_salts = F.lit(n_pieces // _LANE_PIECES + 1).cast("long")
        requests = (
            tokens.select("piece", "text")
            .mapInArrow(
                partial(_build_lookup_requests, n_shards),
                "piece long, shard long, hash array<long>",
            )
            .withColumn("lane", F.pmod(F.xxhash64("piece"), n_salts))
        )
        replicas = entries.withColumn("shard", F.pmod("hash", F.lit(n_shards)))
        replicas = replicas.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        keys = "shard", "lane"
        sides = (
            side.repartition(n_tasks, *keys).groupBy(*keys)
            for side in (requests, replicas)
        )
        return (
            next(sides)
            .cogroup(next(sides))
            .applyInArrow(_resolve_lookup_requests, _ANSWERS)
        )


class _EntryIndex:
    """A subset of the word table's entries, indexed by hash."""

    def __init__(
        self,
        hashes: np.ndarray,
        counts: np.ndarray,
        symbols: np.ndarray,
        kind: np.dtype,
    ):
        self._index = pd.Index(hashes)
        self._counts = counts
        self._symbols, self._kind = symbols, kind

    def fill_in(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        """Move words found in this index from ``text`` to ``symbols`` and update the sum columns."""
        segments, first_segments = _split_long_texts(rows["text"])
        slices = batches.text_chunk_slices(segments, _STRETCH_BYTES)
        results = (self._find(segments[chunk_slice]) for chunk_slice in slices)
        new_symbols, unseen, sums = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*results)
        )
        n_unseen_bytes, *increments = np.add.reduceat(sums, first_segments, axis=1)
        columns = dict(zip(rows.column_names, rows.columns))
        for name, increment in zip(_SUMS, increments[1:]):
            columns[name] = pa.array(increment + rows[name].to_numpy()).cast(
                rows[name].type
            )
        columns["text"] = batches.bytes_to_texts(
            unseen, batches.lengths_to_offsets(n_unseen_bytes), pa.binary()
        )
        if "symbols" in columns:
            data, offsets = batches.texts_to_bytes(rows["symbols"])
            symbols = data.view(self._kind).copy()
            symbols[symbols == UNSEEN] = new_symbols
        else:
            symbols = new_symbols
            offsets = batches.lengths_to_offsets(increments[0]) * new_symbols.itemsize
        columns["symbols"] = batches.bytes_to_texts(symbols, offsets, pa.binary())
        return pa.record_batch(columns)

    def _find(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return symbols, unseen words, and per-text totals (unseen bytes, words, ``_SUMS``)."""
        words = Words.of(texts, lower=True)
        entry_idx = self._index.get_indexer(words.hashes().view(np.int64))
        is_known = entry_idx >= 0
        lengths = words.ends - words.starts + 1
        symbols = np.full(len(entry_idx), UNSEEN, self._kind)
        log_counts = np.zeros(len(entry_idx))
        symbols[is_known] = self._symbols[entry_idx[is_known]]
        log_counts[is_known] = np.log10(self._counts[entry_idx[is_known]] + 1)
        unseen = words.data[
            batches.expand_ranges(words.starts[~is_known], lengths[~is_known])[1]
        ]
        sums = np.zeros((5, len(texts)))
        has_words = words.counts() > 0
        word_stats = (
            lengths * ~is_known,
            lengths > 0,
            lengths * is_known,
            is_known,
            log_counts,
        )
        for row, values in zip(sums, word_stats):
            row[has_words] = np.add.reduceat(values, words.bounds[:-1][has_words])
        return symbols, unseen, sums


def _split_long_texts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split long texts at whitespace; return the segments and each text's first segment index."""
    data, offsets = batches.texts_to_bytes(texts)
    whitespace = re.compile(SPACE_PATTERN.encode())
    matches = (
        whitespace.search(data.data, pos)
        for pos in range(_STRETCH_BYTES, len(data), _STRETCH_BYTES)
    )
    split_points = np.setdiff1d(
        np.int64([match.start() for match in matches if match]), offsets
    )
    first_segments = np.arange(len(texts)) + np.searchsorted(split_points, offsets[:-1])
    return (
        batches.bytes_to_texts(
            data, np.sort(np.append(offsets, split_points)), pa.binary()
        ),
        first_segments,
    )


def _columns(entries: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hash, count and symbol arrays sorted by symbol, keeping the first entry per hash."""
    entries = entries.sort_by("symbol")
    is_first = ~pd.Index(entries["hash"].to_numpy()).duplicated()
    return tuple(
        entries[name].to_numpy()[is_first] for name in ("hash", "count", "symbol")
    )


def _count_words(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_text_batches(rows, _COUNTING_BYTES):
        texts = _split_long_texts(batch["text"])[0]
        chunks = (
            texts[chunk_slice]
            for chunk_slice in batches.text_chunk_slices(texts, _STRETCH_BYTES)
        )
        words = pa.chunked_array(Words.of(chunk, lower=True).take() for chunk in chunks)
        word_counts = words.value_counts()
        yield pa.record_batch(word_counts.flatten(), ["word", "count"])


def _word_hashes(words: pa.Array) -> pa.Array:
    return pa.array(Words.of(words).hashes().view(np.int64))


def _build_lookup_requests(
    n_shards: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct word hashes to look up, grouped by piece and shard."""
    for batch in batches.split_text_batches(rows):
        words = Words.of(batch["text"])
        hashes = words.hashes().view(np.int64)
        piece_ids = batch["piece"].take(words.owners())
        lookups = pa.table(
            {"piece": piece_ids, "shard": hashes % n_shards, "hash": hashes}
        )
        grouped = lookups.group_by(["piece", "shard"], use_threads=False)
        requests = grouped.aggregate([("hash", "distinct")])
        yield from requests.rename_columns({"hash_distinct": "hash"}).to_batches()


def _resolve_lookup_requests(requests: pa.Table, entries: pa.Table) -> pa.Table:
    """Return the entries of one shard that match the hashes in each request."""
    columns = _columns(entries)
    requested_hashes = requests["hash"].combine_chunks()
    entry_idx = pd.Index(columns[0]).get_indexer(requested_hashes.flatten().to_numpy())
    offsets = batches.lengths_to_offsets(entry_idx >= 0)[
        batches.lengths_to_offsets(requested_hashes.value_lengths().to_numpy())
    ]
    list_columns = (
        batches.to_list_column(column[entry_idx[entry_idx >= 0]], offsets)
        for column in columns
    )
    return pa.table([requests["piece"], *list_columns], ["piece", *_ENTRY])
