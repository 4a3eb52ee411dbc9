"""Exact substring deduplication: remove repeated passages using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content.
The *anchor* of a window is its minimizer: the smallest hash among its n-grams. Identical windows
have the same anchor, and adjacent windows usually do too; such a run of windows is a *passage*.

1. Count anchors and filter out passages whose anchor occurs only once, as they cannot repeat.
2. Deduplicate identical passages and fetch the words of one representative.
3. Shard passages by anchor. Index each shard, query the index with the shard's own passages, and
   emit the spans whose matching statistics are at least the window length.
4. Join the spans back to every occurrence of their passage and remove them from the texts.

To handle skew, an anchor with more distinct passages than fit in a shard (e.g. in a common footer)
is replaced by the hashes of its individual windows. This bounds shard size and drops no windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm import batches
from chatlens.llm.fm_index import END_SYMBOL, FMIndex
from chatlens.llm.frames import select_keyed_texts, make_text_udf, text_key, with_lookup
from chatlens.llm.words import PhraseHashes, Words
from chatlens.operators.joins import join_lookup
from chatlens.session import materialize, task_count

WINDOW_WORDS = 35
PASSAGES_PER_SHARD = 4_000

_PASSAGE_KEY = ["anchor", "content"]
_OCCURRENCE_SCHEMA = "text_key binary, places array<struct<anchor long, content long, start int, length int>>"
_INDEX_ENTRY_SCHEMA = (
    "anchor long, content long, offset int, route long, words binary, copies long"
)
_MATCH_SCHEMA = "route long, words binary, first int, stop int"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start int, stop int>>, "
    "kept_text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word indices, ``stop`` exclusive)
    and ``kept_text``, which is the text without those words and their trailing whitespace.

    Words are compared exactly, ignoring the whitespace between them. Repeats within one text count,
    even if they overlap, and so do duplicate rows. All occurrences are removed, so no tie-breaking
    is needed. Nothing is removed from texts that are null, empty or shorter than ``window``; a null
    text yields an empty ``kept_text``. Texts are never truncated, and no id column is required.
    """
    spans = find_repeated_spans(docs, window, text_column, shard_passages)
    text = F.col(text_column)
    remove_udf = make_text_udf(_remove_spans, _RESULT_SCHEMA)
    return with_lookup(
        docs, text_key(text), spans, lambda match: remove_udf(text, match["spans"])
    )


def find_repeated_spans(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    text_column: str = "text",
    shard_passages: int = PASSAGES_PER_SHARD,
) -> DataFrame:
    """Return unordered, possibly overlapping word ``spans`` for each ``text_key`` with repeats."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_keyed_texts(docs, text_column)
    occurrences = _find_shared_anchor_occurrences(texts, window)
    entries = materialize(
        _build_index_entries(occurrences, texts, window, shard_passages)
    )
    matches = (
        entries.groupBy("route", "words")
        .agg(F.sum("copies").alias("copies"))
        .repartition(task_count(docs.sparkSession), "route")
        .sortWithinPartitions("route")
        .mapInArrow(partial(_search_shards, window, shard_passages), _MATCH_SCHEMA)
    )
    hashed_words = {"words": F.xxhash64("words")}
    start, stop = (F.col("offset") + F.col(column) for column in ("first", "stop"))
    passage_matches = (
        entries.withColumns(hashed_words)
        .join(matches.withColumns(hashed_words), ["route", "words"])
        .groupBy(*_PASSAGE_KEY)
        .agg(
            F.collect_set(F.struct(start.alias("first"), stop.alias("stop"))).alias(
                "matches"
            )
        )
    )
    start, stop = (F.col("start") + F.col(column) for column in ("first", "stop"))
    return materialize(
        join_lookup(occurrences, passage_matches, _PASSAGE_KEY)
        .select("text_key", "start", F.inline("matches"))
        .groupBy("text_key")
        .agg(
            F.collect_set(F.struct(start.alias("start"), stop.alias("stop"))).alias(
                "spans"
            )
        )
    )


def _find_shared_anchor_occurrences(texts: DataFrame, window: int) -> DataFrame:
    """Return the occurrences of passages whose anchor appears more than once."""
    passages_by_text = materialize(
        texts.mapInArrow(partial(_find_passages, window), _OCCURRENCE_SCHEMA)
    )
    occurrences = passages_by_text.select("text_key", F.inline("places"))
    shared_anchors = (
        occurrences.groupBy("anchor")
        .count()
        .filter(F.col("count") > 1)
        .select("anchor")
    )
    return materialize(join_lookup(occurrences, shared_anchors, ["anchor"]))


def _build_index_entries(
    occurrences: DataFrame, texts: DataFrame, window: int, shard_passages: int
) -> DataFrame:
    """Return ``words`` and shard key ``route`` per distinct passage, or per window if skewed."""
    passages = occurrences.groupBy(*_PASSAGE_KEY).agg(
        F.count("*").alias("copies"),
        F.min(F.struct("text_key", "start", "length")).alias("place"),
    )
    skewed_anchors = (
        passages.groupBy("anchor").count().filter(F.col("count") > shard_passages)
    )
    should_split = F.isnotnull("count").alias("split")
    request = F.struct(
        *_PASSAGE_KEY, "copies", "place.start", "place.length", should_split
    )
    return (
        join_lookup(passages, skewed_anchors, ["anchor"], "left")
        .groupBy(F.col("place.text_key").alias("text_key"))
        .agg(F.collect_list(request).alias("requests"))
        .join(texts.dropDuplicates(["text_key"]), "text_key")
        .mapInArrow(partial(_fetch_words, window), _INDEX_ENTRY_SCHEMA)
    )


def _find_passages(
    window: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ngram_size = -(-window // 3)
    ngrams_per_window = window - ngram_size + 1
    for batch in batches.split_text_batches(rows):
        words = Words.of(batch["text"])
        hash_phrases = PhraseHashes(words)
        text_idx, starts = batches.expand_ranges(
            words.bounds[:-1], (words.counts() - window + 1).clip(0)
        )
        ngram_hashes = hash_phrases(
            np.arange(len(words.starts) - ngram_size + 1), ngram_size
        )
        anchors = _sliding_minimum(ngram_hashes, ngrams_per_window)[starts]
        run_starts = np.union1d(
            batches.run_starts(anchors), batches.run_starts(text_idx)
        )
        # A run that extends past its anchor's first occurrence may contain an internal repeat.
        # Split it into two or more passages of bounded length so that the anchor counts as shared.
        past_anchor = np.setdiff1d(
            np.flatnonzero(ngram_hashes[starts[:-1]] == anchors[:-1]) + 1, run_starts
        )
        run_starts = np.union1d(
            run_starts, run_starts[np.searchsorted(run_starts, past_anchor) - 1] + 1
        )
        run_idx, part_idx = batches.expand_ranges(
            0, -(-np.diff(run_starts, append=len(starts)) // ngrams_per_window)
        )
        first_windows = run_starts[run_idx] + part_idx * ngrams_per_window
        lengths = np.diff(first_windows, append=len(starts)) + window - 1
        occurrences = batches.to_structs(
            anchor=anchors[first_windows],
            content=hash_phrases(starts[first_windows], lengths),
            start=(
                starts[first_windows] - words.bounds[text_idx[first_windows]]
            ).astype(np.int32),
            length=lengths.astype(np.int32),
        )
        bounds = np.searchsorted(starts[first_windows], words.bounds)
        yield pa.record_batch(
            {
                "text_key": batch["text_key"],
                "places": batches.to_list_column(occurrences, bounds),
            }
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _fetch_words(
    window: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches.split_text_batches(rows, batches.CHUNK_BYTES // 4):
        words = Words.of(batch["text"])
        anchor, content, copies, start, length, should_split = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["requests"].flatten().flatten()
        )
        start = start + np.repeat(words.bounds[:-1], batch["requests"].value_lengths())
        request_idx, offset = batches.expand_ranges(
            0, np.where(should_split, length - window + 1, 1)
        )
        first_words = start[request_idx] + offset
        lengths = np.where(should_split, window, length)[request_idx]
        data = words.data.tobytes()
        byte_ranges = zip(
            words.starts[first_words].tolist(),
            words.ends[first_words + lengths - 1].tolist(),
        )
        window_hashes = (
            PhraseHashes(words)(first_words, lengths) if should_split.any() else 0
        )
        yield pa.record_batch(
            {
                "anchor": anchor[request_idx],
                "content": content[request_idx],
                "offset": offset.astype(np.int32),
                "route": np.where(
                    should_split[request_idx], window_hashes, anchor[request_idx]
                ),
                "words": pa.array(
                    [data[begin:end] for begin, end in byte_ranges], pa.binary()
                ),
                "copies": copies[request_idx],
            }
        )


def _search_shards(
    window: int, shard_passages: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in batches.rebatch_by_key(rows, "route", shard_passages):
        key_starts = batches.run_starts(shard["route"].to_numpy())
        key_counts = np.add.reduceat(shard["copies"].to_numpy(), key_starts)
        shard = shard.filter(
            np.repeat(key_counts > 1, np.diff(key_starts, append=len(shard)))
        )
        if not len(shard):
            continue
        words = Words.of(shard["words"])
        word_ids = words.take().dictionary_encode().indices.to_numpy()
        symbols = np.insert(word_ids + 1, words.bounds[1:], END_SYMBOL)
        row_idx, offsets = batches.expand_ranges(0, words.counts() + 1)
        index = FMIndex(symbols, (shard["copies"].to_numpy() > 1)[row_idx])
        lengths = index.matching_statistics(symbols, repeated=True)
        # Keep only maximal matches; a suffix of the previous match is redundant.
        match_starts = np.flatnonzero(
            (lengths >= window) & (lengths >= np.roll(lengths, 1))
        )
        yield (
            shard.select(["route", "words"])
            .take(row_idx[match_starts])
            .append_column("first", offsets[match_starts].astype(np.int32))
            .append_column("stop", (offsets + lengths)[match_starts].astype(np.int32))
        )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    data, offsets = batches.texts_to_bytes(texts)
    words = Words.of(texts)
    text_idx = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    # Leave a one-position gap between texts so that spans from adjacent texts are not merged.
    bases = words.bounds + np.arange(len(words.bounds))
    starts, stops = (
        np.sort(field.to_numpy() + bases[text_idx])
        for field in spans.flatten().flatten()
    )
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > stops[:-1]
    text_idx = text_idx[is_new_span]
    starts = starts[is_new_span] - bases[text_idx]
    stops = stops[np.roll(is_new_span, -1)] - bases[text_idx]

    word_offsets = np.insert(
        words.starts - words.owners() - 1, words.bounds[1:], offsets[1:]
    )
    byte_ranges = word_offsets[
        np.stack([starts, stops], axis=1) + bases[text_idx, None]
    ]
    segment_lengths = np.diff(byte_ranges.ravel(), prepend=0, append=len(data))
    kept_bytes = data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    merged_spans = batches.to_structs(
        start=starts.astype(np.int32), stop=stops.astype(np.int32)
    )
    bytes_removed = batches.lengths_to_offsets(byte_ranges[:, 1] - byte_ranges[:, 0])[
        bounds
    ]
    return batches.to_structs(
        n_words=words.counts(),
        n_removed=np.diff(batches.lengths_to_offsets(stops - starts)[bounds]),
        removed_spans=batches.to_list_column(merged_spans, bounds),
        kept_text=batches.bytes_to_texts(kept_bytes, offsets - bytes_removed),
    )
