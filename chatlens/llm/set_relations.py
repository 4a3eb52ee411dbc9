"""Executor-side steps of the Jaccard join: probing posting lists and comparing family member chunks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from chatlens.llm import batches

_POSTINGS_PER_BATCH = 2**17
_PAIRS_PER_BATCH = 2**19
_SHINGLES_PER_BATCH = 4_096


def meets_jaccard_threshold(percent: int, overlap, total_size):
    """Check whether two sets reach ``percent`` Jaccard similarity. Accepts arrays and columns."""
    return overlap * (100 + percent) >= total_size * percent


def difference(
    percent: int, one: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, float, bool]:
    """Return two sets' symmetric difference, Jaccard distance, and whether they meet the threshold."""
    delta = np.setxor1d(one, other, assume_unique=True)
    total_size = len(one) + len(other)
    overlap = (total_size - len(delta)) // 2
    return (
        delta,
        len(delta) / (total_size - overlap),
        meets_jaccard_threshold(percent, overlap, total_size),
    )


def shared_lists(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Filter postings sorted by ``list`` to the lists that may contain more than one ``family``.

    The first and last lists of a batch may continue in another batch, so they are always kept.
    """
    for batch in filter(len, rows):
        starts = batches.run_starts(batch["list"].to_numpy())
        family = batch["family"].to_numpy()
        is_shared = np.minimum.reduceat(family, starts) != np.maximum.reduceat(
            family, starts
        )
        is_shared[[0, -1]] = True
        yield batch.filter(np.repeat(is_shared, np.diff(starts, append=len(batch))))


def probe_lists(
    percent: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Probe each posting against the blocks in its list that hold sets of equal or smaller size.

    Postings have the columns ``list`` (the grouping key), ``family``, ``size``, ``reach`` and
    ``spare``. Similar sets match in hundreds of lists, so matches are pre-aggregated here: each
    family pair (``a``, ``b``) is emitted with its ``n_matches`` and minimum ``spare``.
    """
    for batch in batches.rebatch_by_key(rows, "list", _POSTINGS_PER_BATCH):
        columns = np.stack([column.to_numpy() for column in batch.columns])
        list_ids, _, size, reach, _ = columns
        list_ids, family, size, reach, spare = columns[
            :, np.lexsort((-reach, size, list_ids))
        ]
        dense_list_ids = np.unique(list_ids, return_inverse=True)[1]
        for probe, entry in _candidate_posting_pairs(
            percent, dense_list_ids, size, reach
        ):
            is_canonical = (size[probe] > size[entry]) | (family[probe] > family[entry])
            pairs = np.stack([probe, entry])[
                :, is_canonical & (family[probe] != family[entry])
            ]
            a, b = np.sort(family[pairs], axis=0)
            matches = pa.table({"a": a, "b": b, "spare": spare[pairs].min(axis=0)})
            match_counts = matches.group_by(["a", "b"]).aggregate(
                [([], "count_all"), ("spare", "min")]
            )
            yield from match_counts.rename_columns(
                ["a", "b", "n_matches", "spare"]
            ).to_batches()


def _candidate_posting_pairs(
    percent: int, list_ids: np.ndarray, size: np.ndarray, reach: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate index pairs. Postings must be sorted by list, size and descending reach."""
    entries = np.flatnonzero(meets_jaccard_threshold(percent, reach, 2 * size))
    block_keys, block_starts, block_ids = np.unique(
        (list_ids[entries] << 32) + size[entries],
        return_index=True,
        return_inverse=True,
    )
    entry_keys = (block_ids << 32) - reach[entries]
    min_size = -(-size * percent // 100)
    max_size = np.minimum(size, reach * (100 + percent) // percent - size)
    first_block = np.searchsorted(block_keys, (list_ids << 32) + min_size)
    n_blocks = (
        np.searchsorted(block_keys, (list_ids << 32) + max_size, "right") - first_block
    ).clip(0)
    for posting_slice in batches.chunk_slices(n_blocks, _PAIRS_PER_BATCH):
        probe, block = batches.expand_ranges(
            first_block[posting_slice], n_blocks[posting_slice]
        )
        probe = probe + posting_slice.start
        start = block_starts[block]
        min_overlap = -(
            -(size[probe] + size[entries[start]]) * percent // (100 + percent)
        )
        n_entries = (
            np.searchsorted(entry_keys, (block << 32) - min_overlap, "right") - start
        )
        for probe_slice in batches.chunk_slices(n_entries, _PAIRS_PER_BATCH):
            probe_index, entry = batches.expand_ranges(
                start[probe_slice], n_entries[probe_slice]
            )
            yield probe[probe_slice][probe_index], entries[entry]


def derive_links(
    percent: int, rows: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the similarity edges between each pair of member chunks.

    Distances are derived from the gap, the symmetric difference of the two pivots. Each shingle in
    a member's delta from its pivot changes the size of that difference by +1 or -1. A shingle in
    both members' deltas cancels out, so its contribution is subtracted again.
    """
    for batch in rows:
        for gap, *chunks in zip(*batch.columns):
            gap = gap.values.to_numpy()
            left, right = (_MemberChunk(chunk.values, gap) for chunk in chunks)
            diff_sizes = len(gap) + left.widening[:, None] + right.widening
            common_shingles = np.intersect1d(left.shingles, right.shingles)
            for start in range(0, len(common_shingles), _SHINGLES_PER_BATCH):
                shingles = common_shingles[start : start + _SHINGLES_PER_BATCH]
                signed_incidence = left.incidence(
                    shingles
                ) * _symmetric_difference_deltas(shingles, gap)
                diff_sizes -= 2 * (signed_incidence @ right.incidence(shingles).T)
            sizes = left.sizes[:, None] + right.sizes
            left_idx, right_idx = np.nonzero(
                meets_jaccard_threshold(percent, (sizes - diff_sizes) // 2, sizes)
            )
            if len(left_idx):
                edges = batches.spanning_forest_edges(
                    left.units[left_idx], right.units[right_idx]
                )
                yield pa.record_batch(list(edges), ["source", "target"])


class _MemberChunk:
    """A chunk of family members, with each member's net effect on the size of the pivot gap."""

    def __init__(self, members: pa.StructArray, gap: np.ndarray):
        units, sizes, deltas = members.flatten()
        self.units = units.to_numpy()
        self.sizes = sizes.to_numpy().astype(np.int64)
        self.shingles = deltas.flatten().to_numpy()
        self.owners = np.repeat(np.arange(len(members)), deltas.value_lengths())
        size_changes = _symmetric_difference_deltas(self.shingles, gap)
        self.widening = np.bincount(self.owners, size_changes, len(members)).astype(
            float
        )

    def incidence(self, shingles: np.ndarray) -> np.ndarray:
        """Return the incidence matrix of member deltas (rows) by sorted ``shingles`` (columns)."""
        mask = np.isin(self.shingles, shingles)
        matrix = np.zeros((len(self.units), len(shingles)), np.float32)
        matrix[self.owners[mask], np.searchsorted(shingles, self.shingles[mask])] = 1
        return matrix


def _symmetric_difference_deltas(shingles: np.ndarray, gap: np.ndarray) -> np.ndarray:
    return np.where(np.isin(shingles, gap), np.float32(-1), np.float32(1))
