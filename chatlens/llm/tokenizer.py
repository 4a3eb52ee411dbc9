"""Byte-level BPE encoding and decoding of text columns."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.arrow import make_arrow_udf
from chatlens.llm import batches
from chatlens.llm.frames import with_struct_fields
from chatlens.llm.transducer import MergeTransducer, PackedArcs, Utf8StreamDecoder

# Matches contractions; letters, digits or other characters after an optional space; and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
RANKS_FILE = "byte_bpe_50k.tiktoken"

_PLAIN_WORD_PATTERN = r"\A ?[A-Za-z]+\z"
_BYTES_PER_BATCH = _TOKENS_AT_ONCE = 2**20


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer in which each token's rank is both its id and its merge priority.

    Each match of ``pattern`` is encoded independently; what counts as a letter depends on the
    Unicode version of the ``regex`` package. There are no special tokens, so their literal strings
    are encoded as ordinary text. Each task caches about ``max_arcs`` transducer arcs and packs them
    when it finishes. Rows are processed independently, so duplicate rows, ids and other columns do
    not affect the result.
    """

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN
    max_arcs: int = 500_000

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary has a token for every byte")

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> Tokenizer:
        """Load a file with one base64 token and rank per line, by default from ``TOKENIZER_DIR``.

        The file is only needed on the driver.
        """
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], RANKS_FILE)
        entries = (line.split() for line in file.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(
        self, docs: DataFrame, text_column: str = "text", output_column: str = "ids"
    ) -> DataFrame:
        """Add each text's token ids, without truncation or a shuffle. Null and empty texts have none."""
        return docs.withColumn(
            output_column, self._encoded(text_column, _Encoder.encode, "array<int>")
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``ids`` and their ``decoded`` text, using one Python worker per task instead of two."""
        result_type = "ids array<int>, decoded string"
        return with_struct_fields(
            docs, self._encoded(text_column, _Encoder.round_trip, result_type)
        )

    def decode(
        self, df: DataFrame, ids_column: str = "ids", output_column: str = "decoded"
    ) -> DataFrame:
        """Add the decoded text of each id list. Null and empty lists decode to an empty string.

        Null ids, unknown ids and invalid UTF-8 bytes are replaced with U+FFFD.
        """

        def decode_lists(id_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _tokens_by_id(self.ranks)
            for id_lists in id_batches:
                lengths = id_lists.value_lengths().fill_null(0).to_numpy()
                for row_slice in batches.chunk_slices(lengths, _TOKENS_AT_ONCE):
                    yield _decode(id_lists[row_slice], tokens)

        return df.withColumn(
            output_column, make_arrow_udf(decode_lists, "string")(ids_column)
        )

    def decode_stream(self, id_chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any buffered bytes."""
        tokens = _tokens_by_id(self.ranks)
        decoder = Utf8StreamDecoder(1)

        def decode_chunk(ids: list[int], final: bool) -> str:
            bytes_and_offsets = _ids_to_bytes(
                pa.array([ids], pa.list_(pa.int64())), tokens
            )
            return decoder.feed(*bytes_and_offsets, final)[0].tobytes().decode()

        yield from (decode_chunk(list(ids), final=False) for ids in id_chunks)
        yield decode_chunk([], final=True)

    def _encoded(self, text_column: str, method: Callable, result_type: str) -> Column:
        settings = dict(self.ranks), self.pattern, self.max_arcs
        broadcast_state = SparkSession.active().sparkContext.broadcast(
            {"settings": settings}
        )

        def encode_texts(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # Workers keep broadcast values between tasks, so arcs cached there can be reused.
            encoder = _Encoder(
                *broadcast_state.value["settings"],
                broadcast_state.value.pop("arcs", None),
            )
            for texts in text_batches:
                pa.default_memory_pool().release_unused()
                for row_slice in batches.text_chunk_slices(texts, _BYTES_PER_BATCH):
                    yield method(encoder, texts[row_slice])
            broadcast_state.value["arcs"] = encoder.transducer.close()

        text = F.make_valid_utf8(F.coalesce(text_column, F.lit("")))
        return make_arrow_udf(encode_texts, result_type)(text)


class _Encoder:
    """Pre-tokenizes texts with a regex and encodes each distinct match with the transducer."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str,
        max_arcs: int,
        cached_arcs: PackedArcs | None = None,
    ):
        self._split = regex.compile(pattern).findall
        self._is_usual = pattern == SPLIT_PATTERN
        self.transducer = MergeTransducer(ranks, max_arcs, cached_arcs)
        self._tokens = pa.array(list(ranks), pa.binary())
        self._by_id = _tokens_by_id(ranks)
        self._own_ids = pa.array(
            [[rank] for rank in ranks.values()], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = batches.texts_to_bytes(texts)
        splits = (
            _safe_split_offsets(data, offsets) if self._is_usual else np.unique(offsets)
        )
        segments = batches.to_list_column(
            batches.bytes_to_texts(data, splits), splits.searchsorted(offsets)
        )
        return _encode_parts(segments, self._encode_stretches)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return batches.to_structs(ids=ids, decoded=_decode(ids, self._by_id))

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        """Encode text segments. Most are plain words, which the default pattern never splits."""
        is_word = (
            np.asarray(pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN))
            & self._is_usual
        )
        words = segments.filter(is_word).cast(pa.binary())
        words = batches.to_list_column(words, np.arange(len(words) + 1))
        split_segments = pa.array(
            map(self._split, np.asarray(segments.filter(~is_word))), words.type
        )
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return _encode_parts(
            pa.concat_arrays([words, split_segments]), self._encode_matches
        ).take(indices)

    def _encode_matches(self, matches: pa.Array) -> pa.ListArray:
        """Encode matches. An in-vocabulary match is one token, even if BPE merges would not produce it."""
        vocab_idx = pc.index_in(matches, self._tokens).fill_null(-1).to_numpy()
        merged_ids = self.transducer.encode(matches.filter(vocab_idx < 0))
        indices = np.where(
            vocab_idx < 0, np.cumsum(vocab_idx < 0) - 1, len(merged_ids) + vocab_idx
        )
        return pa.concat_arrays([merged_ids, self._own_ids]).take(indices)


def _safe_split_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus offsets where the default pattern always starts a match.

    A match always starts at a space next to a visible character, and at any non-letter ASCII
    character that follows a letter.
    """
    is_visible = (data > ord(" ")) & (data <= ord("~"))
    is_letter = (data - ord("a") < 26) | (data - ord("A") < 26)
    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    next_is_visible = is_visible[2:] & ~is_split[2:-1]
    is_split[1:-2] |= (data[1:-1] == ord(" ")) & (is_visible[:-2] | next_is_visible)
    is_split[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_split)


def _encode_parts(
    part_lists: pa.ListArray, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Encode each distinct part once, then concatenate the ids of the parts in each list."""
    parts = part_lists.flatten().dictionary_encode()
    ids = encode(parts.dictionary).take(parts.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(part_lists.offsets), ids.values)


def _tokens_by_id(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing fallback entry for out-of-range ids."""
    tokens = ["\N{REPLACEMENT CHARACTER}".encode()] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.large_binary())


def _decode(id_lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    return batches.bytes_to_texts(
        *Utf8StreamDecoder(len(id_lists)).feed(
            *_ids_to_bytes(id_lists, tokens), final=True
        )
    )


def _ids_to_bytes(
    id_lists: pa.ListArray, tokens: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token bytes of all id lists and each list's byte offsets."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    data, offsets = batches.texts_to_bytes(tokens.take(ids))
    return (
        data,
        offsets[
            batches.lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ],
    )
