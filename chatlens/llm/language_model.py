"""Score texts by how well a context-mixing model trained on a corpus compresses them.

A text is tokenised into words, with A-Z lowercased, followed by an end token. Each training word
has its own Huffman code, whose bits a :class:`ContextMixer` predicts from the two preceding words
and the text so far. An out-of-vocabulary (OOV) word is encoded as an escape symbol, predicted the
same way, plus its bytes, which a second mixer predicts from the preceding bytes and the text's
other OOV words.

Word counts are exact and stay distributed in a :class:`WordTable`. Training contexts are hashed
into fixed-size tables, so the broadcast size does not grow with the number of contexts.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatlens.llm import batches
from chatlens.llm.context_mixing import (
    HuffmanCode,
    ContextMixer,
    Contexts,
    Predictors,
    Sequences,
    quantise_counts,
)
from chatlens.llm.frames import make_text_udf, with_struct_fields
from chatlens.llm.word_table import END, FIRST_WORD, TRAVELLING_WORDS, UNSEEN, WordTable
from chatlens.llm.words import mix64
from chatlens.models.linalg import sum_over_partitions
from chatlens.session import broadcast_model, materialize, task_count

N_BUCKETS = 8_192

_CELLS_PER_BUCKET = 512
_SPELLING_CELLS_PER_BUCKET = 128
_DISCOUNT = 0.75
_END_OF_WORD = ord(" ")
_BITS_PER_LETTER, _STEM_LETTERS = 4, 7
_STRIPE = 2**16
_STRIPES = "first long, counts binary"
_MAX_TASK_SYMBOLS = 2**29


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted on ``n_tokens`` tokens (``n_texts`` end tokens, ``n_distinct`` distinct).

    A null, empty or wordless text consists of the end token only. Texts are never truncated and
    duplicate rows all count; a task needs memory for a small multiple of its longest text. A model
    fitted on no texts has an empty vocabulary but still assigns every text a probability.
    """

    vocabulary: WordTable
    n_texts: int
    n_tokens: int
    n_distinct: int
    words: _BroadcastMixer
    spelling: _BroadcastMixer

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        n_buckets: int = N_BUCKETS,
        travelling_words: int = TRAVELLING_WORDS,
    ) -> LanguageModel:
        """Count words and contexts, and learn the mixers' initial weights from the full corpus.

        Each context type is hashed into ``n_buckets`` buckets, which must be a power of two. The
        tables take 4 kB per bucket in total, and a counting task needs 12 kB per bucket. More
        buckets reduce hash collisions between the rare contexts of a large corpus.
        """
        texts = docs.select(
            F.col(text_column).alias("text"), F.lit(True).alias("trains")
        )
        settings = n_buckets, travelling_words
        return cls.fit_and_score(texts, F.col("trains"), ["trains"], "text", *settings)[
            0
        ]

    @classmethod
    def fit_and_score(
        cls,
        docs: DataFrame,
        is_training: Column,
        keep: Sequence[str] = ("doc_id",),
        text_column: str = "text",
        n_buckets: int = N_BUCKETS,
        travelling_words: int = TRAVELLING_WORDS,
    ) -> tuple[LanguageModel, DataFrame]:
        """Fit on rows matching ``is_training`` and score all rows, tokenising each text once."""
        if n_buckets.bit_count() != 1:
            raise ValueError("the number of buckets is a power of two")
        texts = _select_texts(docs, keep, text_column, is_training.alias("trains"))
        vocabulary = WordTable.count(texts.filter("trains"))
        tokens = materialize(vocabulary.tokenize(texts, travelling_words))
        train_df = tokens.filter("trains").select(F.col("symbols").alias("text"))
        n_texts, (n_words, n_occurrences) = train_df.count(), vocabulary.levels.T
        # Absolute discounting: OOV words get the discounted mass and replace singletons in training.
        oov_mass = _DISCOUNT * n_words.sum() + 1
        frequencies = [n_texts + 0.5, oov_mass, *(n_occurrences / n_words - _DISCOUNT)]
        first_singleton = FIRST_WORD + int(n_words[n_occurrences > n_words].sum())
        word_mixer = _BroadcastMixer.fit(
            train_df,
            partial(
                _word_sequences, vocabulary.symbol_type, first_unseen=first_singleton
            ),
            HuffmanCode.of(np.array(frequencies), np.append([1, 1], n_words)),
            (3, 2 * _CELLS_PER_BUCKET * n_buckets),
        )
        words_df = vocabulary.words.select(F.concat("word", F.lit(b" ")).alias("text"))
        words_df = materialize(
            words_df.repartition(task_count(docs.sparkSession), "text")
        )
        spelling_mixer = _BroadcastMixer.fit(
            words_df,
            _spelling_sequences,
            HuffmanCode.of(sum_over_partitions(words_df, _count_bytes, (256,)) + 0.5),
            (4, 2 * _SPELLING_CELLS_PER_BUCKET * n_buckets),
        )
        totals = n_texts + int(n_occurrences.sum()), int(n_words.sum()) + (n_texts > 0)
        model = cls(vocabulary, n_texts, *totals, word_mixer, spelling_mixer)
        return model, model._scores(tokens, keep)

    def score(
        self,
        docs: DataFrame,
        keep: Sequence[str] = ("doc_id",),
        text_column: str = "text",
        travelling_words: int = TRAVELLING_WORDS,
    ) -> DataFrame:
        """Score each row of ``docs``, returning the ``keep`` columns (not necessarily a key) and:

        - ``n_tokens`` and ``n_known``: the number of tokens and of in-vocabulary tokens;
        - ``score``: the log10 probability of the text under the model;
        - ``bits_per_byte``: the code length divided by the word bytes plus one per token;
        - ``base_score``: the log10 probability under a unigram model with add-one smoothing.
        """
        tokens = self.vocabulary.tokenize(
            _select_texts(docs, keep, text_column), travelling_words
        )
        return self._scores(tokens, keep)

    def _scores(self, tokens: DataFrame, keep: Sequence[str]) -> DataFrame:
        dtype = self.vocabulary.symbol_type
        word_mixer = self.words
        spelling_mixer = self.spelling

        def compute_code_lengths(symbols: pa.Array, oov_words: pa.Array) -> pa.Array:
            word_bits = word_mixer.bits(_word_sequences(dtype, symbols))
            return pa.array(
                word_bits + spelling_mixer.bits(_spelling_sequences(oov_words))
            )

        bits = F.col("bits")
        n_tokens = (F.length("symbols") / dtype.itemsize).cast("long") + 1
        log_counts = F.col("log_counts") + math.log10(self.n_texts + 1)
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        scores = F.struct(
            n_tokens.alias("n_tokens"),
            (F.col("n_known") + int(self.n_texts > 0)).alias("n_known"),
            (log_counts - n_tokens * log_total).alias("base_score"),
            (-math.log10(2) * bits).alias("score"),
            (bits / (F.col("n_bytes") + F.length("text") + 1)).alias("bits_per_byte"),
        )
        temp_col = "_".join(["scores", *keep])
        bits_df = tokens.withColumn(
            "bits", make_text_udf(compute_code_lengths, "double")("symbols", "text")
        )
        return with_struct_fields(
            bits_df.select("kept.*", scores.alias(temp_col)), F.col(temp_col)
        ).drop(temp_col)


@dataclass(frozen=True)
class _BroadcastMixer:
    """A mixer with its broadcast predictors."""

    predictors: Broadcast
    mixer: ContextMixer

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        to_sequences: Callable[[pa.Array], Sequences],
        code: HuffmanCode,
        shape: tuple[int, int],
    ) -> _BroadcastMixer:
        """Fit in two passes over the ``text`` column: count contexts, then learn the weights."""
        untrained = ContextMixer.untrained(shape[0])

        def iter_sequences(
            record_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[Sequences]:
            return (
                to_sequences(chunk["text"])
                for chunk in batches.split_text_batches(record_batches)
            )

        def count_contexts(
            record_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts, n_symbols = np.zeros(shape, np.uint32), 0
            for chunk in iter_sequences(record_batches):
                if (n_symbols := n_symbols + len(chunk.symbols)) > _MAX_TASK_SYMBOLS:
                    yield from _to_compressed_stripes(counts.reshape(-1))
                    counts[:], n_symbols = 0, len(chunk.symbols)
                code.count_into(counts, chunk)
            yield from _to_compressed_stripes(counts.reshape(-1))

        def accumulate_sums(batch: pa.RecordBatch, sums: np.ndarray) -> None:
            for chunk in iter_sequences([batch]):
                untrained.add_sums(sums, predictors.value, chunk)

        spark = df.sparkSession
        table = np.zeros(math.prod(shape), np.uint8)
        stripes = df.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(
            count_contexts, _STRIPES
        )
        totals = materialize(
            stripes.groupBy("first").applyInArrow(_sum_stripes, _STRIPES)
        )
        for offset, counts in totals.collect():
            table[offset : offset + _STRIPE] = np.frombuffer(counts, np.uint8)[
                : len(table) - offset
            ]
        predictors = broadcast_model(spark, Predictors.of(code, table.reshape(shape)))
        sums = sum_over_partitions(df, accumulate_sums, untrained.sums_shape)
        return cls(predictors, untrained.improved(sums))

    def bits(self, sequences: Sequences) -> np.ndarray:
        return self.mixer.bits(self.predictors.value, sequences)


def _select_texts(
    docs: DataFrame, keep: Sequence[str], text_column: str, *extra_cols: Column
) -> DataFrame:
    return docs.select(
        F.struct(*keep).alias("kept"), F.col(text_column).alias("text"), *extra_cols
    )


def _to_compressed_stripes(counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero stripes, byte-shuffled before compression since most counts are small."""
    for offset in range(0, len(counts), _STRIPE):
        if (stripe := counts[offset : offset + _STRIPE]).any():
            byte_planes = np.resize(stripe, (_STRIPE, 1)).view(np.uint8).T.copy()
            compressed = pa.compress(byte_planes, "zstd", asbytes=True)
            yield pa.record_batch({"first": [offset], "counts": [compressed]})


def _sum_stripes(stripes: pa.Table) -> pa.Table:
    total = np.zeros((4, _STRIPE), np.int64)
    for compressed in stripes["counts"]:
        byte_planes = pa.decompress(compressed.as_py(), total.size, "zstd")
        total += np.frombuffer(byte_planes, np.uint8).reshape(total.shape)
    counts = quantise_counts(256 ** np.arange(4) @ total)
    return pa.table({"first": stripes["first"][:1], "counts": [counts.tobytes()]})


def _count_bytes(words: pa.RecordBatch, counts: np.ndarray) -> None:
    counts += np.bincount(
        batches.texts_to_bytes(words["text"])[0], minlength=len(counts)
    )


def _word_sequences(
    kind: np.dtype, packed: pa.Array, first_unseen: int | None = None
) -> Sequences:
    data, offsets = batches.texts_to_bytes(packed)
    offsets //= kind.itemsize
    symbols = np.insert(data.view(kind), offsets[1:], END)
    if first_unseen is not None:
        symbols[symbols >= first_unseen] = UNSEEN
    return Sequences(symbols, offsets + np.arange(len(offsets)), _word_contexts)


def _word_contexts(back: Callable[[int], np.ndarray]) -> Contexts:
    """Hash the previous word, the word before it, and the pair of both."""
    prev_hash = mix64(back(1))
    second_prev = back(2).view(np.uint64)
    return Contexts([prev_hash, mix64(second_prev), mix64(prev_hash + second_prev)])


def _spelling_sequences(words: pa.Array) -> Sequences:
    return Sequences(*batches.texts_to_bytes(words), _spelling_contexts)


def _spelling_contexts(back: Callable[[int], np.ndarray]) -> Contexts:
    """Hash the order-1 to order-4 byte contexts within a word; order 1 includes the length so far."""
    ngrams, in_word, length = [0], True, np.uint8(0)
    for distance in range(1, _STEM_LETTERS + 1):
        byte = np.int16(back(distance))
        in_word = in_word & (byte >= 0) & (byte != _END_OF_WORD)
        ngrams.append(
            ngrams[-1] << 8 | np.int64(_END_OF_WORD + in_word * (byte - _END_OF_WORD))
        )
        length = length + in_word.view(np.uint8)
    hashes = [mix64(ngram) for ngram in (ngrams[1] << 8 | length, *ngrams[2:5])]
    return Contexts(hashes, ngrams[-1].view(np.uint64), _BITS_PER_LETTER * length)
