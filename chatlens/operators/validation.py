"""Data quality checks for externally annotated sentences."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.functions.arrays import bind, evaluate_once
from chatlens.functions.trees import is_tree
from chatlens.operators.joins import join_lookup

OK = "ok"
UNPARSED = "unparsed"
NO_KEY = "no_key"
SENTENCE_KEY = ["doc_id", "sentence_index"]


def has_key() -> Column:
    """Return whether both ``doc_id`` and ``sentence_index`` are non-null."""
    return F.col("doc_id").isNotNull() & F.col("sentence_index").isNotNull()


def arrays_aligned(*array_cols: str) -> Column:
    """Return whether each array column has exactly one non-null element per token."""
    n_tokens = F.array_size("tokens")
    checks = [
        (F.array_size(name) == n_tokens) & ~F.exists(name, F.isnull)
        for name in array_cols
    ]
    return F.coalesce(reduce(and_, checks), F.lit(False))


def with_validation_status(sentences: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with the first validation status that applies to each sentence.

    In order of precedence: ``no_key``, ``no_tokens``, ``ragged`` (misaligned arrays),
    ``bad_offsets`` (a token does not match the text at its offset), ``unparsed`` (valid, but
    without a dependency parse), ``bad_tree`` and ``ok``.
    """
    has_tokens = F.col("sentence_text").isNotNull() & (
        F.array_size("tokens") > 0
    ).eqNullSafe(True)
    is_unparsed = F.col("dep_types").isNull() & F.col("dep_tokens").isNull()
    tags_aligned = arrays_aligned(
        "tokens", "lemmas", "pos_tags", "ner_tags", "doc_offsets"
    )
    status = (
        F.when(~has_key(), NO_KEY)
        .when(~has_tokens, "no_tokens")
        .when(
            ~(tags_aligned & (is_unparsed | arrays_aligned("dep_types", "dep_tokens"))),
            "ragged",
        )
        .when(~_token_offsets_match(), "bad_offsets")
        .when(is_unparsed, UNPARSED)
        .when(~is_tree(F.col("dep_tokens")), "bad_tree")
        .otherwise(OK)
    )
    return sentences.withColumn("verdict", evaluate_once(status))


def filter_valid_sentences(sentences: DataFrame) -> DataFrame:
    """Return the sentences that pass all checks and have a dependency tree."""
    return (
        with_validation_status(sentences).filter(F.col("verdict") == OK).drop("verdict")
    )


def filter_invalid_sentences(sentences: DataFrame) -> DataFrame:
    """Return the sentences to quarantine, with their ``verdict``."""
    return with_validation_status(sentences).filter(
        ~F.col("verdict").isin(OK, UNPARSED)
    )


def validation_report(sentences: DataFrame) -> DataFrame:
    """Return each sentence's key, ``verdict`` and ``n_same_key`` (the row count for that key).

    Only duplicate keys are joined back, so the lookup table is usually small.
    """
    duplicate_keys = sentences.groupBy(*SENTENCE_KEY).count().filter(F.col("count") > 1)
    statuses = with_validation_status(sentences).select(*SENTENCE_KEY, "verdict")
    return join_lookup(statuses, duplicate_keys, SENTENCE_KEY, "left").select(
        *statuses.columns,
        F.when(has_key(), F.coalesce("count", F.lit(1))).alias("n_same_key"),
    )


def _token_offsets_match() -> Column:
    """Check each token against the text at its offset, using UTF-32 for constant-time indexing."""

    def all_tokens_match(encoded_text: Column) -> Column:
        def token_matches(token: Column, offset: Column) -> Column:
            start = 4 * (offset.cast("bigint") - F.get("doc_offsets", 0))
            actual = F.substring(
                encoded_text, (start + 1).cast("int"), 4 * F.length(token)
            )
            in_bounds = start.between(0, F.length(encoded_text))
            return F.when(in_bounds, actual == F.encode(token, "UTF-32")).otherwise(
                False
            )

        return ~F.array_contains(
            F.zip_with("tokens", "doc_offsets", token_matches), False
        )

    return bind(F.encode("sentence_text", "UTF-32"), all_tokens_match)
