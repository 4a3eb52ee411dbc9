"""Tests for the context-mixing language model: counts, normalisation and held-out performance."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from chatlens.llm import context_mixing, language_model, queries, word_table
from chatlens.llm.context_mixing import (
    HuffmanCode,
    ContextMixer,
    Contexts,
    Predictors,
    Sequences,
    quantise_counts,
)
from chatlens.llm.language_model import LanguageModel
from chatlens.llm.words import Words, mix64
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_prose,
    split_words,
)
from tests.support import assert_same_rows, rows_of, table


def tokens_of(text):
    return [*split_words(ascii_lower(text)), None]


def compute_reference_scores(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + len(counts) + 1
    for tokens in map(tokens_of, texts):
        base_score = math.fsum(
            math.log10((counts[token] + 1) / total) for token in tokens
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), base_score


def make_sequences(rows):
    """Build sequences that use the previous symbol as their only context."""
    offsets = np.cumsum([0, *map(len, rows)])
    return Sequences(
        np.concatenate(rows), offsets, lambda lag: Contexts([mix64(lag(1))])
    )


def train_mixer(rows, adaptive=True):
    code = HuffmanCode.of(np.bincount(rows.ravel()))
    counts = np.zeros((1, 4_096), np.uint32)
    code.count_into(counts, make_sequences(rows))
    predictors = Predictors.of(code, quantise_counts(counts))
    mixer = ContextMixer.untrained(1, adaptive)
    sums = np.zeros(mixer.sums_shape)
    mixer.add_sums(sums, predictors, make_sequences(rows[:10]))
    return mixer.improved(sums), predictors


def compute_reference_code_length(mixer, predictors, symbols, context_fn):
    """Compute the code length of a single sequence, one bit at a time."""
    weights = mixer.weights.astype(float)
    corrections = mixer.corrections.astype(float)
    code = predictors.code
    local_counts = Counter()
    pending_updates = []
    total_bits = 0.0
    for position, symbol in enumerate(symbols):
        contexts = context_fn(
            lambda n, index=position: np.array(
                [int(symbols[index - n]) if index >= n else -1]
            )
        )
        prefix, prefix_bits = (
            int(np.sum(part if part is not None else 0)) for part in contexts[1:]
        )
        _, steps, paths = code.walk(np.array([int(symbol)]))
        for bit_index, (prior, path) in enumerate(
            zip(code.shares[steps].tolist(), paths.tolist())
        ):
            (node, bit), depth = divmod(path, 2), min((bit_index + prefix_bits) // 4, 3)
            counts, levels = [], []
            tables = zip(predictors.counts, predictors.noise, contexts.hashes)
            for table, noise, (context_hash,) in tables:
                slot = 2 * (int(context_hash) + node) % len(table)
                zeros, ones = table[slot : slot + 2].tolist()
                counts.append((zeros, ones, 3))
                evidence = (zeros + ones - noise) / (1 + noise / 8)
                levels.append(sum(evidence >= threshold for threshold in (1, 8, 64)))
            counts.append(
                (
                    local_counts[prefix, node, 0],
                    local_counts[prefix, node, 1],
                    (8, 8, 2, 0.5)[depth],
                )
            )
            odds = [
                (ones / prior + s) / (zeros / (1 - prior) + s)
                for zeros, ones, s in counts
            ]
            inputs = np.log(odds)
            gate = 16 * depth + 4 * levels[0] + levels[-1]
            logit = math.log(prior / (1 - prior)) + weights[:, gate] @ inputs
            bucket = int(min(max(2 * logit + 12, 0), 23))
            p_one = 1 / (1 + math.exp(-min(max(logit + corrections[bucket], -30), 30)))
            total_bits -= math.log2(p_one if bit else 1 - p_one)
            local_counts[prefix, node, bit] += 1
            pending_updates.append(
                (gate, bucket, inputs, bit - p_one, p_one * (1 - p_one))
            )
        if position + 1 in (4, 8, 16, 32, 64, 128) or (position + 1) % 256 == 0:
            gate_curvature = Counter()
            bucket_curvature = Counter()
            for gate, bucket, inputs, _, variance in pending_updates:
                gate_curvature[gate] += variance * inputs @ inputs
                bucket_curvature[bucket] += variance
            for gate, bucket, inputs, error, _ in pending_updates:
                weights[:, gate] += error * inputs / (150 + gate_curvature[gate])
                corrections[bucket] += error / (300 + bucket_curvature[bucket])
            pending_updates = []
    return total_bits


@pytest.mark.parametrize("adaptive", [False, True])
def test_next_symbol_probabilities_sum_to_one(adaptive):
    rows = np.cumsum(np.random.default_rng(0).integers(0, 2, (50, 80)), axis=1) % 5
    mixer, predictors = train_mixer(rows, adaptive)
    code_lengths = partial(mixer.bits, predictors)
    for length in (3, 4, 70, 4_096, 5_000):
        prefix = np.resize(rows[-1], length).tolist()
        prefix_bits, *extended_bits = code_lengths(
            make_sequences([prefix, *([*prefix, symbol] for symbol in range(5))])
        )
        assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
            1, abs=1e-4
        )
    assert code_lengths(make_sequences(rows[-1:]))[0] < 1.2 * 80


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, corpus_dir
):
    docs = table(corpus_dir, "documents")
    held_out_mask = [zlib.crc32(str(row.doc_id).encode()) % 7 == 2 for row in docs]
    train_texts = [
        row.text for row, is_held_out in zip(docs, held_out_mask) if not is_held_out
    ]
    reference = zip(
        docs,
        held_out_mask,
        compute_reference_scores(train_texts, [row.text for row in docs]),
    )
    rows = rows_of(queries.language_model_scores(spark, corpus_dir))
    expected = [
        (row.doc_id, is_held_out, *scores) for row, is_held_out, scores in reference
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(row.score < 0 for row in rows)
    # The base score does not distinguish between out-of-vocabulary (OOV) words. Scoring their
    # spelling by byte frequency makes it a probability of the full text, like the model score.
    vocabulary = {token for text in train_texts for token in tokens_of(text)}
    byte_counts = Counter(" ".join(vocabulary - {None}).encode())
    tokens = [
        token
        for row, is_held_out in zip(docs, held_out_mask)
        if is_held_out
        for token in tokens_of(row.text)
    ]
    oov_byte_counts = Counter(
        " ".join(token for token in tokens if token not in vocabulary).encode()
    )
    total = byte_counts.total()
    spelling_score = sum(
        n * math.log10((byte_counts[byte] + 1) / total)
        for byte, n in oov_byte_counts.items()
    )
    oov_score = sum(token not in vocabulary for token in tokens) * -math.log10(
        rows[0].train_tokens
    )
    baseline_score = (
        sum(row.base_score for row in rows if row.held_out) - oov_score + spelling_score
    )
    assert sum(row.score for row in rows if row.held_out) > 0.9 * baseline_score


def test_learns_word_order_and_repetition(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(40)]

    def random_walk():
        return [
            vocabulary[index % 40] for index in np.cumsum(rng.choices([1, 2], k=200))
        ]

    train_df = documents(spark, [" ".join(random_walk()) for _ in range(100)])
    model = LanguageModel.fit(train_df, n_buckets=256)
    words = random_walk()
    texts = [
        " ".join(words),
        " ".join(rng.sample(words, 200)),
        "w7 " * 20,
        "w7 " * 2_000,
    ]
    ordered, shuffled, short_repeat, long_repeat = sorted(
        rows_of(model.score(documents(spark, texts)))
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > 0.25 * ordered.base_score > shuffled.score
    assert long_repeat.bits_per_byte < 0.2 * short_repeat.bits_per_byte


def generate_similar_words(n):
    """Generate ``n`` synthetic words with the same length, first letter and last letter."""
    return [f"a{i:05}z" for i in range(n)]


def test_learns_word_order_with_large_vocabulary(spark):
    rng = random.Random(0)
    chain = rng.sample(generate_similar_words(3_000), 3_000)
    train_texts = [
        " ".join((chain * 2)[start : start + 100]) for start in range(0, 3_000, 10)
    ]
    model = LanguageModel.fit(documents(spark, train_texts))
    words = [word for word in chain[500:700] if word > "a00200z"]
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    ordered, shuffled = sorted(rows_of(model.score(documents(spark, texts))))
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > 0.5 * ordered.base_score > shuffled.score


def test_learns_repetition_with_large_vocabulary(spark):
    rng = random.Random(0)
    words = generate_similar_words(6_000)
    known_words, oov_words = words[::2], words[1::2]
    train_texts = [
        " ".join(rng.choices(rng.sample(known_words, 60), k=100)) for _ in range(300)
    ]
    model = LanguageModel.fit(documents(spark, train_texts), travelling_words=1_000)
    for sample in (rng.sample(known_words, 200), rng.sample(oov_words, 200)):
        texts = [" ".join(sample), " ".join(rng.choices(sample[:10], k=200))]
        varied, repeated = sorted(rows_of(model.score(documents(spark, texts))))
        assert repeated.bits_per_byte < 0.6 * varied.bits_per_byte


def test_initial_weights_are_learned_from_long_texts_regardless_of_partitioning(spark):
    texts = [generate_prose(seed, 4_000) for seed in range(4)]
    assert min(map(len, texts)) > 2**14
    docs_df = documents(spark, texts)
    model, coalesced_model = (
        LanguageModel.fit(df, n_buckets=256) for df in (docs_df, docs_df.coalesce(1))
    )
    for coder, coalesced_coder in (
        (model.words, coalesced_model.words),
        (model.spelling, coalesced_model.spelling),
    ):
        untrained = ContextMixer.untrained(len(coder.mixer.weights) - 1)
        assert coder.mixer.adaptive and coder.mixer.corrections.any()
        assert np.abs(coder.mixer.weights - untrained.weights).max() > 0.1
        assert coder.mixer.weights == pytest.approx(
            coalesced_coder.mixer.weights, abs=1e-4
        )


def test_join_and_broadcast_scores_match_on_edge_case_rows(spark):
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(i, 60) for i in range(40)),
        generate_prose(0, 60),
    ]
    texts = [
        *train_texts,
        generate_prose("long", 30_000),
        "UNSEEN Ünseen " + "y" * 50_000,
    ]
    model = LanguageModel.fit(documents(spark, train_texts), n_buckets=256)
    conflicting_columns = {
        name: F.lit("mine") for name in ("row", "bits", "rare", "score")
    }
    docs_df = documents(spark, texts, [None] * len(texts)).withColumns(
        conflicting_columns
    )
    scored_df = model.score(docs_df, ["text", *conflicting_columns])
    counts_df = scored_df.select(
        "text", "n_tokens", "n_known", F.lit(model.n_tokens), "base_score"
    )
    assert_same_rows(
        counts_df,
        [(t, *s) for t, s in zip(texts, compute_reference_scores(train_texts, texts))],
    )
    assert all(
        -math.inf < row.score < 0 and row.bits == "mine" for row in rows_of(scored_df)
    )
    join_scored_df = model.score(
        docs_df.repartition(5), ["text", *conflicting_columns], travelling_words=0
    )
    assert_same_rows(join_scored_df, scored_df, 1e-6)


def test_salted_lookup_of_skewed_word_preserves_tokenization(spark, monkeypatch):
    vocabulary = word_table.WordTable.count(
        documents(spark, [generate_prose(i, 80) for i in range(20)])
    )
    docs_df = documents(
        spark, [f"unseen {generate_prose(i, 60)}" for i in range(10, 40)]
    )
    expected = rows_of(vocabulary.tokenize(docs_df))
    monkeypatch.setattr(word_table, "_LANE_PIECES", 1)
    monkeypatch.setattr(word_table, "_SHARD_WORDS", 300)
    assert_same_rows(vocabulary.tokenize(docs_df, travelling_words=5), expected)


def test_code_length_is_independent_of_batching():
    rng = np.random.default_rng(0)
    mixer, predictors = train_mixer(rng.integers(0, 3_000, (20, 2_000)))
    rows = [
        rng.integers(0, 3_000, n)
        for n in (9_000, 1, 4_097, 4_096, 300, 5_000, 8_192, 6_000)
    ]
    unbatched_bits = [mixer.bits(predictors, make_sequences([row]))[0] for row in rows]
    assert mixer.bits(predictors, make_sequences(rows)) == pytest.approx(
        unbatched_bits, rel=1e-6
    )


def test_identical_contexts_are_aggregated_before_table_update():
    update_sizes = []

    class SpyArray(np.ndarray):
        def __array_ufunc__(self, ufunc, method, table, indices, increments):
            update_sizes.append(indices.size)
            getattr(ufunc, method)(np.asarray(table), indices, increments)

    code = HuffmanCode.of(np.ones(1), 16)
    counts = np.zeros((1, 4_096), np.uint32)
    rows = np.random.default_rng(0).integers(0, 16, (50, 1_000))
    code.count_into(counts.view(SpyArray), make_sequences(rows))
    assert counts.sum() == 4 * rows.size
    assert 0 < sum(update_sizes) < 2_000


@pytest.mark.parametrize("n_cells", [64, 2**16])
def test_block_counts_match_per_bit_counts(monkeypatch, n_cells):
    monkeypatch.setattr(context_mixing, "_BLOCKS_PER_SORT", 20_000)
    code = HuffmanCode.of(np.array([9_000, 700, 30, 1]), np.array([3, 50, 999, 90_000]))
    rng = np.random.default_rng(0)
    rows = [np.int64(91_052 ** rng.random(n)) - 1 for n in (1, 0, 300, 9_000, 4_096)]
    counts = np.zeros((1, n_cells), np.uint32)
    expected = np.zeros(n_cells, int)
    code.count_into(counts, make_sequences(rows))
    for row in rows:
        symbol_indices, _, paths = code.walk(row)
        hashes = mix64(np.append(-1, row[:-1])).view(np.int64)
        np.add.at(expected, (2 * hashes[symbol_indices] + paths) % n_cells, 1)
    assert counts[0].tolist() == expected.tolist()


@pytest.mark.parametrize("length", [1, 4_096, 16_384, 80_000])
def test_local_counts_do_not_overflow_for_repeated_symbol(length):
    predictors = Predictors.of(
        HuffmanCode.of(np.ones(1), 16), np.zeros((1, 64), np.uint8)
    )
    for symbol in (0, 6, 9, 15):
        chunks = predictors.look_up(
            make_sequences([np.full(length, symbol)]), np.arange(1)
        )
        local_counts = np.concatenate([evidence.own for _, evidence in chunks], axis=-1)
        for depth, bit in enumerate(map(int, f"{symbol:04b}")):
            assert local_counts[bit, depth].tolist() == list(range(length))
            assert not local_counts[1 - bit, depth].any()


def test_score_matches_per_bit_reference(spark):
    model = LanguageModel.fit(
        documents(spark, [generate_prose(i, 200) for i in range(60)]), n_buckets=64
    )
    entries_df = model.vocabulary.words.join(model.vocabulary.entries, "hash").select(
        "word", "symbol"
    )
    word_to_symbol = {word.decode(): symbol for word, symbol in rows_of(entries_df)}
    texts = [
        None,
        "one",
        generate_prose(3, 200),
        generate_prose("new", 700),
        generate_prose("long", 4_500),
    ]
    expected = []
    for words in (split_words(ascii_lower(text)) for text in texts):
        symbols = [
            *(word_to_symbol.get(word, word_table.UNSEEN) for word in words),
            word_table.END,
        ]
        oov_bytes = "".join(
            f"{word} " for word in words if word not in word_to_symbol
        ).encode()
        streams = [
            (model.words, symbols, language_model._word_contexts),
            (model.spelling, oov_bytes, language_model._spelling_contexts),
        ]
        bits = sum(
            compute_reference_code_length(coder.mixer, coder.predictors.value, *args)
            for coder, *args in streams
        )
        expected.append(-bits * math.log10(2))
    scores_df = model.score(documents(spark, texts)).select("doc_id", "score")
    assert_same_rows(scores_df.filter("doc_id < 3"), enumerate(expected[:3]), 1e-5)
    # Use a looser tolerance: long texts carry their local counts between chunks in a hashed table.
    assert_same_rows(scores_df, enumerate(expected), 2e-3)


def test_scoring_8mb_text_has_bounded_peak_memory():
    text = pa.array([" ".join([generate_prose("long", 13_000)] * 100).encode()])
    known_words = Words.of(pa.array([generate_prose("long", 12_900)]), lower=True)
    hashes = np.unique(known_words.hashes().view(np.int64))
    dtype = np.dtype(np.uint32)
    counts = np.ones(len(hashes), int)
    entry_index = word_table._EntryIndex(
        hashes, counts, np.arange(len(hashes)) + 2, dtype
    )
    predictors = Predictors.of(
        HuffmanCode.of(np.ones(1), len(hashes) + 2), np.zeros((3, 512), np.uint8)
    )
    batch = pa.record_batch(
        {"text": text, "n_bytes": [0], "n_known": [0], "log_counts": [0.0]}
    )
    tracemalloc.start()
    tokens = language_model._word_sequences(
        dtype, entry_index.fill_in(batch)["symbols"]
    )
    (bits,) = ContextMixer.untrained(3).bits(predictors, tokens)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        len(tokens.symbols) == 1_300_001 and bits > 0 and peak_bytes < 3 * text.nbytes
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(documents(spark, []), n_buckets=16)
    assert model.score(documents(spark, [])).collect() == []
    (row,) = rows_of(model.score(documents(spark, ["two words"])))
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0) and row.score < 0
