"""A weakly supervised document quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on each document or abstain. Expectation-maximisation
estimates the accuracy of each from their agreement across the corpus (Dawid and Skene, 1979). The
posterior labels then train a logistic regression on hashed word and word-shape features, which
generalises to documents that fall between the heuristics' thresholds. Both stages use a letter
bigram model of the corpus to distinguish real words from gibberish.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm import batches
from chatlens.llm.frames import hash_sample, make_text_udf, with_struct_fields
from chatlens.llm.words import Words, mix64
from chatlens.models.linalg import sum_over_partitions

BAD, ABSTAIN, GOOD = 0, 1, 2
MAX_LABELLERS = 12

_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _EXCLAMATION, _SYMBOL, _NON_ASCII = (
    2**n for n in range(8)
)
_CHAR_CLASSES = {
    _LOWER: b"abcdefghijklmnopqrstuvwxyz",
    _UPPER: b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    _DIGIT: b"0123456789",
    _STOP: b".?",
    _PAUSE: b",;:'\"()-",
    _EXCLAMATION: b"!",
    _SYMBOL: b"#$%&*+/<=>@[\\]^_`{|}~",
    _NON_ASCII: bytes(range(128, 256)),
}
_LETTER = _LOWER | _UPPER | _NON_ASCII

# Pseudo-counts (bad, abstain, good) for bad and good documents, to stabilise EM on a small corpus.
_PRIOR_VOTES = np.array([[2.0, 2.0, 1.0], [0.05, 2.0, 3.0]])
_EM_STEPS = 100
_NEWTON_STEPS = 12
_RIDGE = 0.05
_WORD_FEATURE_SCALE = 0.25

_N_LETTERS = 26
# Cross-entropy in bits per bigram. A uniform model gives 4.7; foreign-language text gives about 5.
_FOREIGN_BITS, _MASHED_BITS = 5.5, 6.5
_MIN_LETTER_BIGRAMS = 40
# The first two features are the intercept and the gibberish score, whose prior weight is negative.
_CONSTANT = 0
_ODDNESS = 1
_PRIOR_ODDNESS_WEIGHT = -30.0


class TextProfile:
    """Word statistics for a batch of texts, used by the labellers and for feature extraction.

    ``letter_bits[i, j]`` is the corpus surprisal, in bits, of letter j following letter i (a to z).
    """

    def __init__(self, texts: pa.Array, letter_bits: np.ndarray):
        self.words = words = Words.of(texts)
        self._letter_bits = letter_bits
        self.n_words = words.counts()
        self.owners = words.owners()
        self.hashes = words.hashes()
        self.lengths = words.ends - words.starts
        class_by_byte = np.zeros(256, np.uint8)
        for char_class, chars in _CHAR_CLASSES.items():
            class_by_byte[list(chars)] = char_class
        self.kinds = np.bitwise_or.reduceat(
            class_by_byte.take(words.data), words.starts
        )
        self.echoes = self.hashes == self.previous(self.hashes)

    def has(self, char_classes: int) -> np.ndarray:
        """Return a mask of the words that contain a character in any of ``char_classes``."""
        return self.kinds & char_classes > 0

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one word, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.words.bounds[:-1][self.n_words > 0]] = 0
        return shifted

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words for which ``mask`` is true."""
        counts = np.diff(np.searchsorted(np.flatnonzero(mask), self.words.bounds))
        return counts / np.maximum(self.n_words, 1)

    @cached_property
    def n_distinct(self) -> np.ndarray:
        """The number of distinct words in each text."""
        keys = np.sort(self.owners << 40 | (self.hashes >> 24).view(np.int64))
        return np.diff(np.searchsorted(batches.run_starts(keys), self.words.bounds))

    @cached_property
    def oddness(self) -> np.ndarray:
        """The gibberish score of each text, from 0 (natural language) to 1 (random letters)."""
        has_words = self.n_words > 0
        mean_bits = np.zeros(len(self.n_words))
        starts = self.words.starts[self.words.bounds[:-1][has_words]]
        bits = np.pad(np.float32(self._letter_bits), (0, 1)).take(
            _letter_bigram_indices(self.words.data)
        )
        n_bigrams = np.maximum(
            np.add.reduceat(np.sign(bits), starts), _MIN_LETTER_BIGRAMS
        )
        mean_bits[has_words] = np.add.reduceat(bits, starts) / n_bigrams
        return np.interp(mean_bits, [_FOREIGN_BITS, _MASHED_BITS], [0, 1])


def vote(bad: np.ndarray | bool = False, good: np.ndarray | bool = False) -> np.ndarray:
    """Convert boolean masks to a BAD, GOOD or ABSTAIN vote per text. BAD takes precedence."""
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def _label_plain_words(texts: TextProfile) -> np.ndarray:
    is_plain = (
        texts.has(_LOWER | _NON_ASCII)
        & ~texts.has(_SYMBOL | _EXCLAMATION)
        & ~texts.echoes
    )
    ratio = texts.share(is_plain) * (1 - texts.oddness)
    return vote(ratio < 0.6, ratio > 0.9)


def _label_sentences(texts: TextProfile) -> np.ndarray:
    starts_sentence = (
        texts.previous(texts.kinds) & (_STOP | _SYMBOL) == _STOP
    ) & ~texts.echoes
    ratio = texts.share(
        starts_sentence & texts.has(_LOWER) & texts.has(_UPPER | _NON_ASCII)
    )
    return vote(good=(ratio > 0.02) & (ratio < 0.4))


def _label_lexical_diversity(texts: TextProfile) -> np.ndarray:
    return vote((texts.n_words >= 8) & (texts.n_distinct < texts.n_words**0.65))


Labellers = Mapping[str, Callable[[TextProfile], np.ndarray]]
LABELLERS: Labellers = {
    "plain_words": _label_plain_words,
    "sentences": _label_sentences,
    "variety": _label_lexical_diversity,
    "stutter": lambda texts: vote(texts.share(texts.echoes) > 0.3),
    "symbols": lambda texts: vote(texts.share(texts.has(_SYMBOL)) > 0.25),
    "letterless": lambda texts: vote(texts.share(~texts.has(_LETTER)) > 0.3),
    "capitals": lambda texts: vote(
        texts.share(texts.has(_UPPER) & ~texts.has(_LOWER)) > 0.5
    ),
    "exclamations": lambda texts: vote(texts.share(texts.has(_EXCLAMATION)) > 0.3),
    "letter_sequences": lambda texts: vote(texts.oddness > 0.5),
}


@dataclass(frozen=True)
class LabelModel:
    """Class priors ``shares`` (bad, good) and vote likelihoods ``rates[class, labeller, vote]``."""

    shares: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model by EM from the distinct rows of ``votes`` and their document counts."""
        one_hot = np.eye(3)[votes]
        p_good = np.where((votes == BAD).any(axis=1), 0.1, 1.0)
        for _ in range(_EM_STEPS):
            soft_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = (
                np.einsum("cd,dlv->clv", soft_counts, one_hot) + _PRIOR_VOTES[:, None]
            )
            class_sizes = soft_counts.sum(axis=1) + 1
            model = cls(
                class_sizes / class_sizes.sum(),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            p_good = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that each document is good.

        A document with no BAD vote has probability 1. Without this constraint, the two latent
        classes of a clean corpus could converge on an unrelated split, such as short versus long.
        """
        labeller_ids = np.arange(votes.shape[1])
        joint_bad, joint_good = self.shares[:, None] * self.rates[
            :, labeller_ids, votes
        ].prod(axis=2)
        return np.where(
            (votes == BAD).any(axis=1), joint_good / (joint_bad + joint_good), 1.0
        )

    def accuracies(self) -> np.ndarray:
        """Return the estimated accuracy of each labeller, excluding abstentions."""
        joint = self.shares[:, None, None] * self.rates[:, :, [BAD, GOOD]]
        return (joint[0, :, 0] + joint[1, :, 1]) / joint.sum(axis=(0, 2))


@dataclass(frozen=True)
class QualityClassifier:
    """A quality classifier with fitted ``weights`` and estimated labeller ``accuracies``.

    Texts are scored without truncation. Null, empty and whitespace-only texts are excluded from
    fitting, score 0 and are rejected. The threshold is inclusive. Duplicate rows get equal scores
    and all contribute to the vote counts and ``letter_bits``, but the logistic regression trains
    on distinct texts. With no training data, every text that contains a word scores 0.5.
    """

    weights: np.ndarray
    accuracies: Mapping[str, float]
    letter_bits: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        text_column: str = "text",
        labellers: Labellers = LABELLERS,
        n_features: int = 1_024,
        max_training_rows: int = 8_000,
    ) -> QualityClassifier:
        """Fit the label model on all rows and the classifier on up to ``max_training_rows``."""
        if not 0 < len(labellers) <= MAX_LABELLERS:
            raise ValueError(f"use from 1 to {MAX_LABELLERS} labellers")
        vote_dims = (3,) * len(labellers)
        texts = docs.select(F.col(text_column).alias("text"))
        bigram_counts = (
            1
            + sum_over_partitions(texts, _count_letter_bigrams, (_N_LETTERS + 1,) * 2)[
                :-1, :-1
            ]
        )
        letter_bits = np.log2(bigram_counts.sum(axis=1, keepdims=True) / bigram_counts)

        def encode_votes(texts: pa.Array) -> pa.Array:
            profile = TextProfile(texts, letter_bits)
            codes = np.ravel_multi_index(
                [labeller(profile) for labeller in labellers.values()], vote_dims
            )
            return pa.array(codes, mask=profile.n_words == 0)

        def decode_votes(codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
            return np.stack(np.unravel_index(codes.to_numpy(), vote_dims), axis=1)

        def train(sample: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            blocks = []
            for chunk in batches.split_text_batches(sample):
                codes = encode_votes(chunk["text"])
                profile = TextProfile(
                    chunk["text"].filter(codes.is_valid()), letter_bits
                )
                labels = label_model.posterior(decode_votes(codes.drop_null()))
                blocks.append((_extract_features(profile, n_features), labels))
            yield pa.record_batch(
                {"weight": _fit_logistic_regression(blocks, n_features)}
            )

        vote_code = make_text_udf(encode_votes, "long")("text").alias("ballot")
        vote_counts = (
            texts.select(vote_code).groupBy("ballot").count().toArrow().drop_null()
        )
        label_model = LabelModel.fit(
            decode_votes(vote_counts["ballot"]), vote_counts["count"].to_numpy()
        )
        sample = hash_sample(texts, max_training_rows).coalesce(1)
        weights = (
            sample.mapInArrow(train, "weight double").toArrow()["weight"].to_numpy()
        )
        weights = weights if len(weights) else np.zeros(n_features)
        return cls(
            weights,
            dict(zip(labellers, label_model.accuracies().tolist())),
            letter_bits,
        )

    def score(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Add ``quality_score``, the probability that a document is good, and a ``keep`` flag."""
        score_udf = make_text_udf(
            lambda texts: self._judge(texts, threshold),
            "quality_score double, keep boolean",
        )
        return with_struct_fields(docs, score_udf(text_column))

    def filter(
        self, docs: DataFrame, text_column: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that meet the threshold, preserving the input schema."""
        keep_udf = make_text_udf(
            lambda texts: self._judge(texts, threshold).field("keep"), "boolean"
        )
        return docs.filter(keep_udf(text_column))

    def _judge(self, texts: pa.Array, threshold: float) -> pa.StructArray:
        profile = TextProfile(texts, self.letter_bits)
        logits = (_extract_features(profile, len(self.weights)) * self.weights).sum(
            axis=1
        )
        has_words = profile.n_words > 0
        scores = _sigmoid(logits) * has_words
        return batches.to_structs(
            quality_score=scores, keep=has_words & (scores >= threshold)
        )


def _letter_bigram_indices(data: np.ndarray) -> np.ndarray:
    """Map adjacent bytes to flat bigram matrix indices. Non-letters use the last row and column."""
    letters = np.minimum((data | 0x20) - np.uint8(ord("a")), _N_LETTERS)
    return letters[:-1] * np.uint16(_N_LETTERS + 1) + letters[1:]


def _count_letter_bigrams(batch: pa.RecordBatch, counts: np.ndarray) -> None:
    for chunk in batches.split_text_batches([batch]):
        data, offsets = batches.texts_to_bytes(chunk["text"])
        indices = _letter_bigram_indices(np.insert(data, offsets, ord(" ")))
        counts += np.bincount(indices, minlength=counts.size).reshape(counts.shape)


def _extract_features(texts: TextProfile, n_features: int) -> np.ndarray:
    """Return square-root frequencies of hashed word shapes and shape bigrams, then of words."""
    n_buckets = n_features // 2

    def sqrt_frequencies(buckets: np.ndarray) -> np.ndarray:
        counts = np.bincount(
            texts.owners * n_buckets + buckets, minlength=len(texts.n_words) * n_buckets
        )
        return np.sqrt(
            counts.reshape(-1, n_buckets) / np.maximum(texts.n_words, 1)[:, None]
        )

    n_shapes = 512
    bucket_lookup = (mix64(np.arange(n_shapes * (n_shapes + 1))) % n_buckets).astype(
        np.int64
    )
    shapes = texts.kinds + 256 * texts.echoes
    bigrams = (texts.previous(shapes) + 1) * n_shapes + shapes
    word_buckets = ((texts.hashes >> 32) * n_buckets >> 32).view(np.int64)
    features = np.zeros((len(texts.n_words), n_features), np.float32)
    features[:, :n_buckets] = sqrt_frequencies(
        bucket_lookup[shapes]
    ) + sqrt_frequencies(bucket_lookup[bigrams])
    features[:, -n_buckets:] = _WORD_FEATURE_SCALE * sqrt_frequencies(word_buckets)
    features[:, _CONSTANT], features[:, _ODDNESS] = 1, texts.oddness
    return features


def _fit_logistic_regression(
    blocks: list[tuple[np.ndarray, np.ndarray]], n_features: int
) -> np.ndarray:
    """Fit L2-regularised weights by Newton's method on blocks of features and soft labels."""
    prior = np.zeros(n_features, np.float32)
    prior[_ODDNESS] = _PRIOR_ODDNESS_WEIGHT
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        hessian = _RIDGE * np.eye(n_features)
        gradient = _RIDGE * (weights - prior)
        for features, labels in blocks:
            predicted = _sigmoid(features @ weights)
            scaled = features * np.sqrt(predicted * (1 - predicted))[:, None]
            hessian += scaled.T @ scaled
            gradient += np.float32(predicted - labels) @ features
        weights -= np.linalg.solve(hessian, gradient)
    return weights.astype(float)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
