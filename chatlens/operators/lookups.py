"""Map-side lookups of token arrays in a lexicon or gazetteer that is small enough to broadcast.

A join requires exploding to one row per token and a shuffle to regroup them. These lookups work on
the arrays directly. Callers must check the table size with :func:`fits_broadcast` first.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from chatlens.functions.arrow import make_arrow_udf, list_offsets, unflatten_like


def lookup_words(words: Column, entries: DataFrame) -> Column:
    """Return a struct with one array per value column of ``entries``, aligned with ``words``.

    The first column of ``entries`` is the lookup key and must hold distinct words. The remaining
    columns hold string values. Unmatched words map to null.
    """
    table = entries.toArrow()
    key_col, *value_cols = table.column_names

    def lookup_batch(arrays: pa.Array) -> pa.Array:
        matches = table.select(value_cols).take(
            pc.index_in(arrays.flatten(), table[key_col].combine_chunks())
        )
        fields = [
            unflatten_like(arrays, column.combine_chunks())
            for column in matches.columns
        ]
        return pa.StructArray.from_arrays(fields, value_cols)

    return make_arrow_udf(
        lookup_batch, ", ".join(f"{name} array<string>" for name in value_cols)
    )(words)


def lookup_phrase_tags(words: Column, phrases: DataFrame) -> Column:
    """Return the ``tag`` of the longest phrase covering each word; ties go to the earliest match.

    The ``words`` arrays in ``phrases`` must be distinct and non-empty. They are compiled into a
    trie, which is traversed level by level, vectorized over all token positions in a batch.
    """
    table = phrases.toArrow()
    phrase_words = table["words"].combine_chunks()
    tags = table["tag"].combine_chunks()
    encoded = phrase_words.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    offsets = list_offsets(phrase_words)
    levels, active_ids, nodes = (
        [],
        np.arange(len(phrase_words)),
        np.zeros(len(phrase_words), np.int64),
    )
    while len(active_ids):
        positions = offsets[active_ids] + len(levels)
        edges = nodes * (len(vocabulary) + 1) + encoded.indices.to_numpy()[positions]
        edges, nodes = np.unique(edges, return_inverse=True)
        phrase_by_node, is_last = (
            np.full(len(edges), -1),
            positions + 1 == offsets[active_ids + 1],
        )
        phrase_by_node[nodes[is_last]] = active_ids[is_last]
        levels.append((pd.Index(edges), phrase_by_node))
        active_ids, nodes = active_ids[~is_last], nodes[~is_last]

    def lookup_batch(arrays: pa.Array) -> pa.Array:
        word_ids = (
            pc.index_in(arrays.flatten(), vocabulary)
            .fill_null(len(vocabulary))
            .to_numpy()
        )
        row_ends = np.repeat(list_offsets(arrays)[1:], np.diff(list_offsets(arrays)))
        best_matches = np.full(len(word_ids), -1)
        starts = np.arange(len(word_ids))
        nodes = np.zeros(len(word_ids), np.int64)
        for depth, (edges, phrase_by_node) in enumerate(levels):
            is_active = (nodes >= 0) & (starts + depth < row_ends[starts])
            starts = starts[is_active]
            nodes = edges.get_indexer(
                nodes[is_active] * (len(vocabulary) + 1) + word_ids[starts + depth]
            )
            matched = np.flatnonzero((nodes >= 0) & (phrase_by_node[nodes] >= 0))
            # Later writes take precedence, so the longest phrase wins, then the earliest start.
            for offset in range(depth + 1 if len(matched) else 0):
                best_matches[starts[matched] + offset] = phrase_by_node[nodes[matched]]
        return unflatten_like(
            arrays, tags.take(pa.array(best_matches, mask=best_matches < 0))
        )

    return make_arrow_udf(lookup_batch, "array<string>")(words)
