"""Tokenization, sentence splitting and word-shape heuristics for out-of-vocabulary words.

The patterns use possessive quantifiers, so matching neither backtracks nor recurses and works on
text of any length. Offsets are 0-based and measured in code points.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlens.functions.arrays import (
    bind,
    neighbours,
    cumulative_offsets,
    array_indices,
)
from chatlens.functions.arrow import make_arrow_udf, list_offsets, unflatten_like
from chatlens.functions.text import (
    WHITE_SPACE,
    WHITE_SPACE_CHARACTERS,
    is_capitalised,
    starts_with_digit,
)

TOKEN_PATTERN = (
    rf"(?:[\p{{L}}\p{{M}}]++|\p{{Nd}}++(?:[.,](?=\p{{Nd}}))?+)++|[^{WHITE_SPACE}]"
)

# Titles whose trailing period does not end a sentence.
ABBREVIATIONS = ("Mr", "Mrs", "Ms", "Dr")

# Suffixes used to guess the part-of-speech tag of an unknown word, checked in this order.
SUFFIX_TAGS = {"ing": "VBG", "ed": "VBD", "ly": "RB", "s": "NNS"}


def tokens(text: Column, pattern: str = TOKEN_PATTERN) -> Column:
    """Tokenize text into runs of letters, marks and digits, and other non-whitespace characters.

    A number such as ``1,200.50`` is a single token.
    """
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def token_offsets(
    text: Column, base_offset: Column | int = 0, pattern: str = TOKEN_PATTERN
) -> Column:
    """Return the start offset of each of the :func:`tokens`, shifted by ``base_offset``."""
    return _match_offsets(text, pattern, base_offset)


def offsets_from_tokens(
    token_array: Column, text: Column, base_offset: Column
) -> Column:
    """Compute :func:`token_offsets` for existing tokens, which must cover all non-whitespace text.

    This uses a vectorized Arrow UDF, which is worthwhile when the rows already go through Python.
    """

    def compute_offsets(
        token_lists: pa.Array, texts: pa.Array, base_offsets: pa.Array
    ) -> pa.Array:
        texts = texts.fill_null("")
        list_bounds = list_offsets(token_lists)
        utf32_bytes = "".join(texts.to_numpy(zero_copy_only=False)).encode("utf-32-le")
        is_space = np.isin(
            np.frombuffer(utf32_bytes, "<i4"), [*map(ord, WHITE_SPACE_CHARACTERS)]
        )
        non_space_indices = np.flatnonzero(~is_space)
        text_starts = np.append(0, pc.utf8_length(texts).to_numpy().cumsum())[:-1]
        n_chars_before = np.append(
            0, pc.utf8_length(token_lists.flatten()).to_numpy().cumsum()
        )[:-1]
        shifts = (base_offsets.fill_null(0).to_numpy() - text_starts).repeat(
            np.diff(list_bounds)
        )
        return unflatten_like(
            token_lists,
            pa.array(non_space_indices[n_chars_before] + shifts, pa.int32()),
        )

    return make_arrow_udf(compute_offsets, "array<int>")(token_array, text, base_offset)


def build_token_pattern(protected_tokens: Sequence[str], clitics: Sequence[str]) -> str:
    """Build a :func:`tokens` regex that preserves ``protected_tokens`` and splits ``clitics``."""

    def any_of(words: Sequence[str]) -> str:
        longest_first = sorted(words, key=lambda word: (-len(word), word))
        inside_word = r"(?<=[\p{L}\p{M}\p{Nd}])[\p{L}\p{M}\p{Nd}]"
        return f"(?:{'|'.join(map(re.escape, longest_first))})(?!{inside_word})"

    suffixes = [clitic for clitic in clitics if clitic[0].isalpha()]
    stem_patterns = [rf"[\p{{L}}\p{{M}}]+?(?={any_of(suffixes)})"] if suffixes else []
    return "|".join(
        [
            *([any_of(protected_tokens)] if protected_tokens else []),
            *stem_patterns,
            TOKEN_PATTERN,
        ]
    )


def sentence_spans(
    text: Column, abbreviations: Sequence[str] = ABBREVIATIONS
) -> Column:
    """Split text into trimmed sentences, as ``(sentence_text, char_offset)`` structs.

    A sentence ends at ``.``, ``!`` or ``?`` followed by whitespace, except after an abbreviation.
    """

    def to_spans(untrimmed: Column) -> Column:
        trimmed = F.transform(
            untrimmed, lambda sentence: F.rtrim(sentence, F.lit(WHITE_SPACE_CHARACTERS))
        )
        offsets = cumulative_offsets(untrimmed, _leading_whitespace_length(text))
        return F.arrays_zip(
            trimmed.alias("sentence_text"), offsets.alias("char_offset")
        )

    return bind(
        _matches_with_trailing_whitespace(text, _sentence_pattern(abbreviations)),
        to_spans,
    )


def merged_sentence_spans(
    text: Column, should_merge: Callable[[Column, Column], Column]
) -> Column:
    """Split text like :func:`sentence_spans` with no abbreviations, then merge adjacent segments.

    A segment is merged with the next one when ``should_merge(segment, next_segment)`` is true.
    """
    untrimmed = _matches_with_trailing_whitespace(text, _sentence_pattern(()))

    def merge_segments(segments: Column) -> Column:
        def segment_text(index: Column) -> Column:
            return F.get(segments["spans"], index - 1)["sentence_text"]

        def build_sentence(bound: Column) -> Column:
            leading = F.slice(
                segments["padded"], bound.left + 1, bound.right - bound.left - 1
            )
            return F.struct(
                F.concat(F.array_join(leading, ""), segment_text(bound.right)).alias(
                    "sentence_text"
                ),
                F.get(segments["spans"], bound.left)["char_offset"].alias(
                    "char_offset"
                ),
            )

        def is_sentence_end(index: Column) -> Column:
            return segment_text(index + 1).isNull() | ~should_merge(
                segment_text(index), segment_text(index + 1)
            )

        boundaries = F.array_prepend(
            F.filter(array_indices(segments["spans"]), is_sentence_end), 0
        )
        return F.transform(bind(boundaries, neighbours), build_sentence)

    return bind(
        F.struct(sentence_spans(text, ()).alias("spans"), untrimmed.alias("padded")),
        merge_segments,
    )


def guess_word_class(token: Column) -> Column:
    """Guess a Penn-style part-of-speech tag from a token's shape and suffix."""
    tag = (
        F.when(starts_with_digit(token), "CD")
        .when(~token.rlike(r"\A\p{L}"), "SYM")
        .when(is_capitalised(token), "NNP")
    )
    for suffix, suffix_tag in SUFFIX_TAGS.items():
        tag = tag.when(token.endswith(suffix), suffix_tag)
    return tag.otherwise("NN")


def guess_lemma(token: Column) -> Column:
    """Lowercase a token and strip a plural ``s``, leaving capitalised tokens unchanged."""
    lowered = F.lower(token)
    is_plural = (
        lowered.endswith("s") & ~lowered.endswith("ss") & (F.length(lowered) > 3)
    )
    return (
        F.when(is_capitalised(token), token)
        .when(is_plural, F.left(lowered, F.length(lowered) - 1))
        .otherwise(lowered)
    )


def guess_entity_tag(prev_token: Column, token: Column, next_token: Column) -> Column:
    """Tag a dollar sign and its amount as ``MONEY``, other numbers as ``NUMBER``, else ``O``."""
    return (
        F.when(
            starts_with_digit(token),
            F.when(prev_token == "$", "MONEY").otherwise("NUMBER"),
        )
        .when((token == "$") & starts_with_digit(next_token), "MONEY")
        .otherwise("O")
    )


def _sentence_pattern(abbreviations: Sequence[str]) -> str:
    alternatives = [
        *(re.escape(f"{abbreviation}.") for abbreviation in abbreviations),
        r"[\p{L}\p{M}\p{Nd}]++",
        rf"{WHITE_SPACE}++(?!\z)",
        f"[^.!?{WHITE_SPACE}]",
        f"[.!?](?!{WHITE_SPACE})",
    ]
    return f"(?=[^{WHITE_SPACE}])(?:{'|'.join(alternatives)})*+[.!?]?"


def _match_offsets(text: Column, pattern: str, base_offset: Column | int) -> Column:
    """Return the start offset of each match. The pattern must match all non-whitespace text."""
    return cumulative_offsets(
        _matches_with_trailing_whitespace(text, pattern),
        _leading_whitespace_length(text) + base_offset,
    )


def _matches_with_trailing_whitespace(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?:{pattern}){WHITE_SPACE}*+"), 0)


def _leading_whitespace_length(text: Column) -> Column:
    return F.length(F.regexp_extract(text, rf"\A{WHITE_SPACE}*+", 0))
