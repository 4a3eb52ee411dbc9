"""Compute the leading singular values of a TF-IDF matrix with an unbounded vocabulary.

Implements randomised subspace iteration (Halko, Martinsson and Tropp, 2011). Documents are
partitioned into blocks and terms into buckets, and one short vector is shuffled between them for
every term in a block. Neither side is collected: only small square matrices reach the driver.

Blocks are as large as a task can hold, since most terms recur in every block. Each pass writes one
vector per term, overwriting the output from two passes earlier, so disk usage does not grow with
the number of passes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.models.concepts import MIN_DOC_FREQ, ZERO_TOLERANCE
from chatlens.models.linalg import SparseRows, sum_over_partitions
from chatlens.operators.terms import term_frequencies, compute_term_weights, with_idf
from chatlens.session import materialize, scratch_folder
from chatlens.sources.tables import save_intermediate

ENTRIES_PER_BLOCK = 8_000_000
TERMS_PER_BLOCK = 100_000
FAN_IN = 1_024
_ENTRIES_PER_PIECE = 250_000
_MAX_PASSES = 30

# Each row holds the vector for one (block, term) pair, or a Gram matrix if block is null.
_MESSAGES = "block int, term bigint, numbers binary"
# Like _MESSAGES, but each term's vector is stored once, with the list of blocks that use it.
_SUMS = "block array<int>, term bigint, numbers binary"
# A chunk of a block's documents as sparse rows, with column indices into the chunk's terms.
_PIECES = "block int, terms binary, hefts binary, lengths binary, columns binary, weights binary"
_PIECE_TYPES = {
    "terms": "i8",
    "hefts": "f8",
    "lengths": "i8",
    "columns": "i4",
    "weights": "f8",
}
_DOCUMENT_SIDE, _TERM_SIDE = 0, 1


def spectrum(
    documents: DataFrame,
    n_values: int = 100,
    tolerance: float = 0.04,
    entries_per_block: int = ENTRIES_PER_BLOCK,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Estimate the leading singular values of the TF-IDF matrix of materialized documents.

    Returns ``concept``, ``n_terms``, ``sigma`` and the cumulative ``energy_share``. Iterates until
    the estimated relative error is below ``tolerance``, or a tenth of it for the first ten values.
    The estimates are lower bounds on the true values.
    """
    weights = with_idf(materialize(term_frequencies(documents)))
    weights = weights.filter(F.col("doc_freq") >= MIN_DOC_FREQ)
    indexed_docs = documents.select(
        F.monotonically_increasing_id().alias("document"), "terms"
    )
    entries = materialize(
        compute_term_weights(indexed_docs, weights).select(
            "document",
            F.xxhash64("term").alias("term"),
            (F.col("tf") * F.col("idf")).alias("weight"),
            (F.col("corpus_freq") * F.col("idf") ** 2).alias("heft"),
        )
    )
    n_entries, energy, n_terms = entries.agg(
        F.count("*"), F.sum(F.col("weight") ** 2), weights.agg(F.count("*")).scalar()
    ).first()
    sigmas = np.zeros(0)
    if energy:
        n_blocks = _block_count(weights, math.ceil(n_entries / entries_per_block))
        n_chunks = n_blocks * math.ceil(n_entries / n_blocks / _ENTRIES_PER_PIECE)
        sigmas = _compute_singular_values(
            entries, n_blocks, n_chunks, n_values, tolerance, fan_in
        )
    report = {
        "concept": np.arange(len(sigmas), dtype=np.int32),
        "n_terms": np.full(len(sigmas), n_terms),
        "sigma": sigmas,
        "energy_share": np.cumsum(sigmas**2) / (energy or 1),
    }
    return documents.sparkSession.createDataFrame(pa.table(report))


def _block_count(weights: DataFrame, min_blocks: int) -> int:
    """Choose enough blocks to use every core and keep expected terms within ``TERMS_PER_BLOCK``."""
    min_blocks = max(min_blocks, weights.sparkSession.sparkContext.defaultParallelism)
    candidates = [min_blocks * 2**exponent for exponent in range(10)]
    sizes = weights.agg(
        *(F.sum(F.least(F.col("doc_freq") / n, F.lit(1))) for n in candidates)
    ).first()
    return next(
        (n for n, size in zip(candidates, sizes) if size <= TERMS_PER_BLOCK),
        candidates[-1],
    )


def _compute_singular_values(
    entries: DataFrame,
    n_blocks: int,
    n_chunks: int,
    n_values: int,
    tolerance: float,
    fan_in: int,
) -> np.ndarray:
    """Return the largest singular values of a matrix of ``document``, ``term``, ``weight`` entries."""
    width = 2 * n_values
    folder = scratch_folder(entries.sparkSession, "spectrum")
    by_chunk = _hash_partition(entries, "piece", n_chunks, "document").groupBy("piece")
    chunks = by_chunk.applyInArrow(lambda chunk: _pack_chunk(chunk, n_blocks), _PIECES)
    partitioned = chunks.repartitionById(n_blocks, "block").sortWithinPartitions(
        "block"
    )
    blocks = materialize(partitioned, keep_layout=True).groupBy("block")
    partials = blocks.applyInArrow(lambda block: _start(block, width), _MESSAGES)
    max_error = np.where(np.arange(n_values) < 10, tolerance / 10, tolerance)
    is_gram = F.col("block").isNull()
    for n_passes in range(1, _MAX_PASSES + 1):
        reduced = _all_reduce(
            partials, n_blocks, n_blocks, fan_in, f"{folder}/{n_passes % 2}"
        )
        document_sigmas, sigmas, basis = _estimate(reduced.filter(is_gram), width)
        sigmas = sigmas[sigmas > ZERO_TOLERANCE * sigmas[0]][:n_values]
        # On a flat spectrum the error decays as 1/n_passes, so it is about n_passes x the last change.
        error = n_passes * np.abs(1 - document_sigmas[: len(sigmas)] / sigmas)
        if n_passes > 1 and (error <= max_error[: len(sigmas)]).all():
            return sigmas
        term_vectors = (
            reduced.filter(~is_gram).repartitionById(n_blocks, "block").groupBy("block")
        )
        partials = blocks.cogroup(term_vectors).applyInArrow(
            _make_iteration_step(basis), _MESSAGES
        )
    raise RuntimeError(f"the singular values did not settle in {_MAX_PASSES} passes")


def _hash_partition(
    df: DataFrame, group: str, n_groups: int, *keys: str | Column
) -> DataFrame:
    """Hash ``keys`` into a new ``group`` column and repartition to one partition per group."""
    partition_id = F.pmod(F.xxhash64(*keys), F.lit(n_groups)).cast("int")
    return df.withColumn(group, partition_id).repartitionById(n_groups, group)


def _all_reduce(
    shares: DataFrame, n_blocks: int, n_buckets: int, fan_in: int, folder: str
) -> DataFrame:
    """Replace each partial term vector with its sum over all blocks, and append the sums' Gram matrix.

    At most ``fan_in`` partial vectors per term are combined at once. With more blocks than that,
    blocks are grouped and their subtotals reduced recursively (tree aggregation). Gram matrices in
    the input are passed through. Intermediate results that are read twice are written under
    ``folder``, overwriting those of an earlier pass.
    """
    is_gram = F.col("block").isNull()
    if n_blocks <= fan_in:
        buckets = _hash_partition(
            shares, "bucket", n_buckets, "term", F.when(is_gram, F.col("numbers"))
        )
        sums = buckets.groupBy("bucket").applyInArrow(_sum_term_vectors, _SUMS)
        sums = save_intermediate(sums, f"{folder}/sums")
        return sums.withColumn("block", F.explode_outer("block"))
    persisted = save_intermediate(shares, f"{folder}/shares")
    shares = persisted.filter(~is_gram)
    group_id = (F.col("block") / fan_in).cast("int")
    group_buckets = _hash_partition(
        shares.withColumn("block", group_id), "bucket", n_buckets, "block", "term"
    )
    subtotals = group_buckets.groupBy("bucket").applyInArrow(
        _compute_partial_sums, _MESSAGES
    )
    totals = _all_reduce(
        subtotals, math.ceil(n_blocks / fan_in), n_buckets, fan_in, f"{folder}/teams"
    )
    block_terms = shares.select("block", "term", group_id.alias("team")).hint("merge")
    block_totals = block_terms.join(
        totals.withColumnRenamed("block", "team"), ["team", "term"]
    )
    return block_totals.select(totals.columns).union(
        totals.union(persisted).filter(is_gram)
    )


def _pack_chunk(entries: pa.Table, n_blocks: int) -> pa.Table:
    """Serialize a chunk's entries into one row, so that passes do not need to sort or index them."""
    terms, first_idx, columns, _ = np.unique_all(entries["term"].to_numpy())
    _, rows = _dense_ids(entries["document"])
    documents = SparseRows.from_entries(rows, columns, entries["weight"].to_numpy())
    arrays = zip(
        _PIECE_TYPES.items(), (terms, entries["heft"].to_numpy()[first_idx], *documents)
    )
    packed = {
        name: [values.astype(dtype).tobytes()] for (name, dtype), values in arrays
    }
    return pa.table(
        {"block": np.int32([entries["piece"][0].as_py() % n_blocks]), **packed}
    )


def _unpack_chunk_field(block: pa.Table, name: str) -> list[np.ndarray]:
    return [
        np.frombuffer(packed.as_buffer(), _PIECE_TYPES[name]) for packed in block[name]
    ]


def _start(block: pa.Table, width: int) -> pa.Table:
    """Run the first pass with pseudo-random term vectors, derived from term hashes so blocks agree.

    Vectors are scaled by term weight, which saves about one pass.
    """
    terms, first_idx = np.unique(
        np.concatenate(_unpack_chunk_field(block, "terms")), return_index=True
    )
    term_scales = np.concatenate(_unpack_chunk_field(block, "hefts"))[first_idx]
    multipliers = np.random.default_rng(0).integers(2**63, size=width) | 1
    uniform = terms[:, None] * multipliers / 2**63
    return _multiply_block(block, uniform * term_scales[:, None], np.eye(width))


def _make_iteration_step(basis: np.ndarray) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def step(block: pa.Table, term_vectors: pa.Table) -> pa.Table:
        return _multiply_block(
            block, _unpack_vectors(term_vectors.sort_by("term")), basis
        )

    return step


def _multiply_block(
    block: pa.Table, term_vectors: np.ndarray, basis: np.ndarray
) -> pa.Table:
    """Return ``A.T @ Y`` and the Gram matrix of ``Y = A @ term_vectors @ basis`` for block ``A``."""
    terms = np.unique(np.concatenate(_unpack_chunk_field(block, "terms")))
    sums = np.zeros(term_vectors.shape)
    gram = np.zeros(basis.shape)
    fields = (
        _unpack_chunk_field(block, name)
        for name in ("terms", "lengths", "columns", "weights")
    )
    for chunk_terms, lengths, columns, weights in zip(*fields):
        term_idx = np.searchsorted(terms, chunk_terms)
        rows = np.arange(len(lengths)).repeat(lengths)
        document_vectors = (
            SparseRows(lengths, term_idx[columns], weights).dot(term_vectors) @ basis
        )
        sums[term_idx] += SparseRows.from_entries(columns, rows, weights).dot(
            document_vectors
        )
        gram += document_vectors.T @ document_vectors
    partials = _pack_vectors(pa.repeat(block["block"][0], len(terms)), terms, sums)
    return pa.concat_tables([partials, _pack_gram(_DOCUMENT_SIDE, gram)])


def _sum_term_vectors(bucket: pa.Table) -> pa.Table:
    """Sum the partial vectors of each term and list the blocks that contributed them."""
    grams = bucket.filter(bucket["block"].is_null()).drop_columns("bucket")
    results = []
    partials = bucket.drop_null().sort_by(
        [("term", "ascending"), ("block", "ascending")]
    )
    if len(partials):
        terms, term_ids = _dense_ids(partials["term"])
        sums = _sum_by(term_ids, partials)
        offsets = np.append(0, np.bincount(term_ids).cumsum())
        results = [
            _pack_vectors(
                pa.ListArray.from_arrays(offsets, partials["block"].to_numpy()),
                terms,
                sums,
            )
        ]
        grams = pa.concat_tables([grams, _pack_gram(_TERM_SIDE, sums.T @ sums)])
    null_blocks = pa.nulls(len(grams), pa.list_(pa.int32()))
    return pa.concat_tables([*results, grams.set_column(0, "block", null_blocks)])


def _compute_partial_sums(bucket: pa.Table) -> pa.Table:
    """Sum vectors by block group and term. The ``block`` column holds the group ID."""
    keys = np.stack([bucket["block"].to_numpy(), bucket["term"].to_numpy()])
    (group_ids, terms), key_ids = np.unique(keys, axis=1, return_inverse=True)
    return _pack_vectors(
        group_ids.astype(np.int32), terms, _sum_by(key_ids.ravel(), bucket)
    )


def _sum_by(groups: np.ndarray, shares: pa.Table) -> np.ndarray:
    indicator_matrix = SparseRows.from_entries(
        groups, np.arange(len(groups)), np.ones(len(groups))
    )
    return indicator_matrix.dot(_unpack_vectors(shares))


def _estimate(
    grams: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document-side and term-side singular value estimates and the next change of basis."""

    def add_batch(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        np.add.at(sums, batch["term"].to_numpy(), _unpack_vectors(pa.table(batch)))

    document_gram, term_gram = sum_over_partitions(
        grams, add_batch, (2, width**2)
    ).reshape(2, width, -1)
    document_sigmas, whitening = _whiten(document_gram)
    term_sigmas, rotation = _whiten(whitening.T @ term_gram @ whitening)
    return document_sigmas, term_sigmas, whitening @ rotation


def _whiten(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given ``gram = X.T @ X``, return the singular values of ``X`` and its whitening transform.

    Singular values that are negligible relative to the largest are clipped in the transform, so
    their directions are only partly rescaled. They are not dropped and can recover in the next pass.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    sigmas = np.sqrt(eigenvalues[::-1].clip(min=0))
    return sigmas, eigenvectors[:, ::-1] / sigmas.clip(
        min=ZERO_TOLERANCE / 2 * sigmas[0]
    )


def _dense_ids(keys: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys.to_numpy(), return_inverse=True)


def _pack_vectors(blocks: Sequence, terms: Sequence, vectors: np.ndarray) -> pa.Table:
    row_type = pa.binary(vectors.shape[1] * vectors.itemsize)
    packed = pa.Array.from_buffers(
        row_type, len(vectors), [None, pa.py_buffer(vectors.ravel())]
    )
    return pa.table(
        {"block": blocks, "term": terms, "numbers": packed.cast(pa.binary())}
    )


def _pack_gram(side: int, gram: np.ndarray) -> pa.Table:
    return _pack_vectors(pa.nulls(1, pa.int32()), [side], gram.reshape(1, -1))


def _unpack_vectors(messages: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(messages["numbers"].to_numpy())).reshape(
        len(messages), -1
    )
