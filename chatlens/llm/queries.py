"""Queries that run the corpus operators with default settings on a directory of Parquet tables."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.bit_slices import top_inner_products
from chatlens.llm.collisions import CollisionDedup
from chatlens.llm.curriculum import Curriculum, Schedules
from chatlens.llm.jaccard import JaccardJoin
from chatlens.llm.language_model import LanguageModel
from chatlens.llm.lines import LineDedup
from chatlens.llm.manifest import MerkleManifest, proof_to_hex
from chatlens.llm.prefix_trie import PrefixTrie
from chatlens.llm.quality import QualityClassifier
from chatlens.llm.repeats import remove_repeated_passages
from chatlens.llm.secrets import SecretScanner
from chatlens.llm.starter_findings import generate_synthetic_findings
from chatlens.llm.tokenizer import Tokenizer
from chatlens.llm.words import SPACE_PATTERN

# Source weights at the start and end of training. They average 5, 2 and 1, and even out over time.
_SCHEDULES = ((7.0, 3.0), (2.0, 2.0), (0.5, 1.5))


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rotating_schedules(sources: list[str | None]) -> Schedules:
    """Assign weight schedules round-robin: high decreasing, medium constant, low increasing."""
    return dict(zip(sources, cycle(_SCHEDULES)))


def train_bootstrap_scanner(docs: DataFrame) -> SecretScanner:
    """Train a secret scanner on synthetic findings, for a corpus with no triaged findings yet."""
    return SecretScanner.fit(generate_synthetic_findings(docs, path_column="source"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of the remaining words."""
    normalised_text = F.btrim(
        F.regexp_replace("kept_text", SPACE_PATTERN, " "), F.lit(" ")
    )
    return remove_repeated_passages(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and training positions under a curriculum."""
    plan = Curriculum(rotating_schedules).plan(read_corpus_table(spark, data_dir))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.size("turns")).alias("taken"),
        F.col("turns.position").alias("positions"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and decoded text."""
    encoded = Tokenizer.load().round_trip(read_corpus_table(spark, data_dir))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised classifier trained on the same corpus."""
    docs = read_corpus_table(spark, data_dir)
    return (
        QualityClassifier.fit(docs)
        .score(docs)
        .select("doc_id", "quality_score", "keep")
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of secrets in each document and a digest of its redacted text."""
    docs = read_corpus_table(spark, data_dir)
    scanned = train_bootstrap_scanner(docs).scan(docs, path_column="source")
    return scanned.select(
        "doc_id",
        "n_candidates",
        F.size("secrets").alias("n_secrets"),
        "secrets",
        F.sha2("redacted", 256).alias("redacted_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th embedding by quantised inner product."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter(F.col("vec_id") % 100 == 0), vectors)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained with one of seven folds held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", fold.eqNullSafe(2))
    model, scores = LanguageModel.fit_and_score(
        docs, ~F.col("held_out"), ["doc_id", "held_out"]
    )
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label embeddings at 0.93 cosine similarity and flag one to keep per group."""
    groups = CollisionDedup().groups(read_corpus_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.75 over five-word shingles."""
    groups = JaccardJoin().groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents; return counts and a digest of the remaining text."""
    deduplicated = LineDedup().deduplicate(read_corpus_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def prefix_report(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each distinct conversation prefix and the byte-level tokens saved by sharing it."""
    return (
        PrefixTrie.build(turns, conversations)
        .with_end_digests()
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved_bytes").alias("saved_tokens"),
            "ends_sha256",
        )
    )


def manifest_audit(published: DataFrame, received: DataFrame) -> DataFrame:
    """Build a Merkle manifest of ``published`` and verify each row of ``received`` against it."""
    manifest = MerkleManifest()
    return manifest.verify(received, manifest.write(published)).select(
        F.col("id").alias("doc_id"),
        "leaf",
        "subroot",
        "root",
        F.sha2(proof_to_hex(F.col("siblings")), 256).alias("proof_sha256"),
        "folded_root",
        "verified",
    )
