"""Secret detection and redaction.

High-recall regexes extract candidates, and a random forest filters out the false positives. Its
features include a candidate's length, character transitions, dictionary word coverage, document
path and context words. It is trained on labelled findings: rows matching
``LABELLED_FINDINGS_SCHEMA``, such as the output of :meth:`SecretScanner.findings` after triage.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm import batches
from chatlens.llm.frames import (
    hash_sample,
    make_text_udf,
    unique_column_name,
    with_struct_fields,
)
from chatlens.models.linalg import to_lists
from chatlens.session import scratch_folder

LABELLED_FINDINGS_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
CONTEXT_CHARS = 60
REDACTION = "[SECRET]"

# Group names give the candidate kind. The patterns match identically in Python and Arrow.
_CANDIDATE_PATTERN = "|".join(
    [
        r"(?P<private_key>-----BEGIN [A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"
        r"(?:(?:[^-]|-[^-])*-----END [A-Z ]{11,37}-----|(?:\s+[A-Za-z0-9+/=]{20,})*))",
        r"(?:\b[\w-]{1,64})?(?i:password|passwd|pwd|secret|token|key)"
        r"[\"']?[ \t]{0,8}[:=][ \t]{0,8}"
        r'(?:"(?P<assigned_in_quotes>(?:[^"\\\n]|\\.){6,})"'
        r"|'(?P<assigned_in_apostrophes>(?:[^'\\\n]|\\.){6,})'"
        r"|[\"']?(?P<assigned>[!#-&(-+\--:<-~]{6,}))",
        r"://[^/\s:@]{1,64}:(?P<url_password>[^/\s@]{4,128})@",
        r"(?P<long_token>[A-Za-z0-9+/_-]{20,}(?:\.[A-Za-z0-9_-]{10,})*={0,2})",
    ]
)
# Issuer-specific credential prefixes, and words commonly used in placeholder values.
_ISSUER_PREFIXES = (
    "-----BEGIN",
    "AIza",
    "AKIA",
    "eyJ",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xox",
)
_PLACEHOLDER_WORDS = "api change dummy example here insert key password placeholder secret test token your"
# Prefixes of Subresource Integrity (SRI) hashes.
_DIGEST_PREFIXES = ("sha1-", "sha256-", "sha384-", "sha512-")

_NEIGHBOURS_BEFORE, _NEIGHBOURS_AFTER = 3, 2
_MIN_CUE_FINDINGS = 10
_SHORTEST_WORD, _LONGEST_WORD = 3, 16
_FINDING_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "stop": pa.int32(),
        "kind": pa.string(),
        "probability": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = (
    "n_candidates int, redacted string, "
    "secrets array<struct<start int, stop int, kind string, probability double>>"
)


class Candidate(NamedTuple):
    """A potential credential with its surrounding text and document path."""

    value: str
    before: str
    after: str
    path: str

    def neighbours(self) -> list[str]:
        """Return the preceding context words (nearest first), then the following ones."""
        before = _extract_words(self.before)[::-1][:_NEIGHBOURS_BEFORE] or [""]
        return before + [
            f">{word}" for word in _extract_words(self.after)[:_NEIGHBOURS_AFTER]
        ]


@dataclass(frozen=True)
class FeatureExtractor:
    """Converts candidates to feature vectors using text statistics from labelled findings.

    A cue is the log odds that a finding is a secret, given a word in its context or path.
    """

    dictionary: frozenset[str]
    transitions: Mapping[tuple[str, str], float]
    neighbour_cues: Mapping[str, float]
    path_cues: Mapping[str, float]

    @classmethod
    def fit(
        cls, candidates: list[Candidate], labels: list[bool], words: Iterable[str]
    ) -> FeatureExtractor:
        """Fit the extractor. The dictionary includes ``words`` and all words in the candidates' context."""
        context_words = (
            word for c in candidates for word in _extract_words(f"{c.before} {c.after}")
        )
        dictionary = frozenset(
            [*context_words, *_PLACEHOLDER_WORDS.split(), *map(str.lower, words)]
        )
        bigram_counts = Counter(
            bigram for word in dictionary for bigram in pairwise(word)
        )
        total = bigram_counts.total()

        def compute_log_odds(
            get_words: Callable[[Candidate], list[str]],
        ) -> dict[str, float]:
            counts = Counter(), Counter()
            for candidate, label in zip(candidates, labels):
                counts[label].update(set(get_words(candidate)))
            negatives, positives = counts
            frequent_words = (
                word
                for word, n in (negatives + positives).items()
                if n >= _MIN_CUE_FINDINGS
            )
            return {
                word: math.log((positives[word] + 5) / (negatives[word] + 5))
                for word in frequent_words
            }

        return cls(
            dictionary,
            {
                bigram: math.log1p(n * 1e4 / total)
                for bigram, n in bigram_counts.items()
            },
            compute_log_odds(Candidate.neighbours),
            compute_log_odds(lambda c: _extract_words(c.path)),
        )

    def __call__(self, candidate: Candidate) -> list[float]:
        value = candidate.value
        length = max(len(candidate.value), 1)
        char_classes = [
            1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit() else 0
            for c in value
        ]
        char_freqs = [n / length for n in Counter(value).values()]
        context_scores = [
            self.neighbour_cues.get(word, 0.0) for word in candidate.neighbours()
        ]
        path_scores = [
            self.path_cues.get(word, 0.0) for word in _extract_words(candidate.path)
        ] or [0.0]
        adjacent_prefix = re.split(r"[\s\"']", candidate.before)[-1]
        return [
            length,
            *(char_classes.count(char_class) / length for char_class in range(4)),
            sum(prev != curr for prev, curr in pairwise(char_classes)) / length,
            sum(abs(ord(prev) - ord(curr)) <= 1 for prev, curr in pairwise(value))
            / length,
            sum(self.transitions.get(bigram, 0.0) for bigram in pairwise(value.lower()))
            / length,
            -sum(freq * math.log2(freq) for freq in char_freqs),
            value.startswith(_ISSUER_PREFIXES),
            value.startswith(_DIGEST_PREFIXES) or adjacent_prefix.endswith(";base64,"),
            bool(re.search(r"(://|www\.)[^:?@]*\Z", adjacent_prefix)),
            value.count(" ") / length,
            sum(map(self._covered, _extract_words(value))) / length,
            min(path_scores),
            max(path_scores),
            context_scores[0],
            min(context_scores),
            max(context_scores),
        ]

    def _covered(self, letters: str) -> int:
        """Count the letters covered by dictionary words, using greedy left-to-right longest match."""
        pos = n_covered = 0
        while pos < len(letters):
            lengths = range(
                min(_LONGEST_WORD, len(letters) - pos), _SHORTEST_WORD - 1, -1
            )
            length = next(
                (n for n in lengths if letters[pos : pos + n] in self.dictionary), 0
            )
            pos, n_covered = pos + max(length, 1), n_covered + length
        return n_covered


@dataclass(frozen=True)
class FlattenedForest:
    """An MLlib random forest as flat arrays, so one task can both extract and score candidates."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    secret_share: np.ndarray

    @classmethod
    def fit(
        cls, spark: SparkSession, features: np.ndarray, labels: list[bool], **settings
    ) -> FlattenedForest:
        """Train an MLlib forest with ``settings`` and load its nodes from the saved model."""
        train_df = spark.createDataFrame(
            pa.table({"row": to_lists(features), "label": np.double(labels)})
        )
        # Bootstrap samples are drawn per partition; coalesce so they do not depend on the cluster.
        train_df = train_df.coalesce(1).select(
            array_to_vector(F.col("row")).alias("features"), "label"
        )
        model_dir = scratch_folder(spark, "forest")
        RandomForestClassifier(**settings).fit(train_df).save(model_dir)
        node_rows = (
            spark.read.parquet(f"{model_dir}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
        nodes = sorted(node_rows, key=lambda node: (node.treeID, node.id))
        ids = np.array([node.id for node in nodes])
        indices = np.arange(len(nodes))[:, None]
        children = np.array([(node.leftChild, node.rightChild) for node in nodes])
        return cls(
            roots=np.flatnonzero(ids == 0),
            feature=np.array([node.split.featureIndex for node in nodes]),
            threshold=np.array(
                [sum(node.split.leftCategoriesOrThreshold) for node in nodes]
            ),
            children=np.where(children < 0, indices, indices - ids[:, None] + children),
            secret_share=np.array(
                [sum(n.impurityStats[1:]) / sum(n.impurityStats) for n in nodes]
            ),
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return each row's secret probability: the mean fraction of secrets in the leaves it reaches."""
        nodes = None
        next_nodes = np.tile(self.roots, (len(features), 1))
        while not np.array_equal(nodes, next_nodes):
            nodes = next_nodes
            go_right = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                > self.threshold[nodes]
            )
            next_nodes = self.children[nodes, go_right.astype(int)]
        return self.secret_share[nodes].mean(axis=1)


@dataclass(frozen=True)
class SecretScanner:
    """Reports candidates whose probability is greater than or equal to ``threshold``.

    Texts are scanned in full, row by row and without a shuffle, so duplicate rows get identical
    results. Null and empty texts have no secrets and are left unchanged. A null path is treated as
    empty. A quoted value is scored and redacted as a whole, up to its closing quote.
    """

    features: FeatureExtractor
    forest: FlattenedForest
    threshold: float = 0.5

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        dictionary: Iterable[str] = (),
        max_findings: int = 20_000,
        n_trees: int = 40,
        max_depth: int = 12,
        seed: int = 0,
    ) -> SecretScanner:
        """Train on up to ``max_findings`` distinct findings with a non-null value and label."""
        fields = [F.coalesce(name, F.lit("")).alias(name) for name in Candidate._fields]
        valid_df = labelled_df.dropna(subset=["value", "is_secret"]).select(
            *fields, "is_secret"
        )
        rows = hash_sample(valid_df, max_findings).collect()
        candidates = [Candidate(*row[:-1]) for row in rows]
        labels = [row.is_secret for row in rows]
        if len(set(labels)) < 2:
            raise ValueError("training needs both true and false findings")
        extractor = FeatureExtractor.fit(candidates, labels, dictionary)
        features = np.array([extractor(candidate) for candidate in candidates])
        settings = {"numTrees": n_trees, "maxDepth": max_depth, "seed": seed}
        return cls(
            extractor,
            FlattenedForest.fit(labelled_df.sparkSession, features, labels, **settings),
        )

    def scan(
        self, docs: DataFrame, text_column: str = "text", path_column: str | None = None
    ) -> DataFrame:
        """Add columns for ``n_candidates``, the ``redacted`` text and the detected ``secrets``.

        Each secret has a ``kind``, a ``probability``, and zero-based ``start`` and ``stop``
        character offsets.
        """
        temp_column = unique_column_name(docs, "scanned")
        result = F.col(temp_column)
        filled_result = result.withField(
            "redacted", F.coalesce(result["redacted"], text_column)
        )
        scanned_df = docs.withColumn(
            temp_column, self._scanned(text_column, path_column)
        )
        return with_struct_fields(scanned_df, filled_result).drop(temp_column)

    def redact(
        self, docs: DataFrame, text_column: str = "text", path_column: str | None = None
    ) -> DataFrame:
        """Replace every secret with ``REDACTION``, preserving all rows and columns."""
        redacted = self._scanned(text_column, path_column)["redacted"]
        return docs.withColumn(text_column, F.coalesce(redacted, text_column))

    def findings(
        self, docs: DataFrame, text_column: str = "text", path_column: str | None = None
    ) -> DataFrame:
        """Return one row per secret for triage. Add ``is_secret`` to use them as labelled findings."""
        secrets_df = docs.select(
            F.col(text_column).alias("text"),
            _path(path_column).alias("path"),
            self._scanned(text_column, path_column)["secrets"].alias("secrets"),
        ).select("text", "path", F.inline("secrets"))
        start, stop = F.col("start"), F.col("stop")
        n_before = F.least(start, F.lit(CONTEXT_CHARS))
        return secrets_df.select(
            F.substr("text", start + 1, stop - start).alias("value"),
            F.substr("text", start + 1 - n_before, n_before).alias("before"),
            F.substr("text", stop + 1, F.lit(CONTEXT_CHARS)).alias("after"),
            "path",
            "kind",
            "probability",
        )

    def _scanned(self, text_column: str, path_column: str | None) -> Column:
        scan_udf = make_text_udf(self._scan_texts, _SCAN_RESULT_SCHEMA)
        return scan_udf(F.make_valid_utf8(text_column), _path(path_column))

    def _scan_texts(self, texts: pa.Array, paths: pa.Array) -> pa.StructArray:
        """Scan a batch. ``redacted`` is null for unchanged texts to avoid sending most of them back."""
        matched_rows = pc.indices_nonzero(
            pc.match_substring_regex(texts, _CANDIDATE_PATTERN)
        ).to_pylist()
        n_candidates = np.zeros(len(texts), np.int32)
        secrets = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in matched_rows:
            text = texts[row].as_py()
            scored = list(self._judge(text, paths[row].as_py()))
            n_candidates[row] = len(scored)
            secrets[row] = [
                finding for finding in scored if finding[-1] >= self.threshold
            ]
            if secrets[row]:
                starts, stops, *_ = zip(*secrets[row])
                clean_spans = zip((0, *stops), (*starts, None))
                redacted[row] = REDACTION.join(
                    text[start:stop] for start, stop in clean_spans
                )
        return batches.to_structs(
            n_candidates=n_candidates,
            redacted=pa.array(redacted, pa.string()),
            secrets=pa.array(secrets, pa.list_(_FINDING_TYPE)),
        )

    def _judge(self, text: str, path: str) -> Iterator[tuple[int, int, str, float]]:
        matches = re.finditer(_CANDIDATE_PATTERN, text, re.ASCII)
        spans = [
            (*match.span(match.lastgroup), match.lastgroup.split("_in_")[0])
            for match in matches
        ]
        feature_rows = []
        for start, stop, _ in spans:
            before = text[max(start - CONTEXT_CHARS, 0) : start]
            after = text[stop : stop + CONTEXT_CHARS]
            feature_rows.append(
                self.features(Candidate(text[start:stop], before, after, path))
            )
        probabilities = (
            self.forest.probabilities(np.array(feature_rows)).tolist()
            if feature_rows
            else []
        )
        return ((*span, probability) for span, probability in zip(spans, probabilities))


def _path(path_column: str | None) -> Column:
    return F.coalesce(path_column, F.lit("")) if path_column else F.lit("")


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())
