"""Pipeline that converts raw documents to token ids in training order.

Each stage takes the Spark session, the output of the previous stage, and the tables directory.
All but the last preserve the schema of the documents table: ``doc_id``, ``text``, ``lang``,
``source`` and ``n_chars``, plus any extra columns, regardless of name. Empty input produces empty
output, and texts are never truncated. This module belongs to ``chatlens.llm``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.curriculum import Curriculum
from chatlens.llm.frames import restore_write_order, unique_column_name
from chatlens.llm.jaccard import JaccardJoin
from chatlens.llm.quality import QualityClassifier
from chatlens.llm.queries import (
    read_corpus_table,
    rotating_schedules,
    train_bootstrap_scanner,
)
from chatlens.llm.tokenizer import Tokenizer
from chatlens.session import scratch_folder
from chatlens.sources.tables import save_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null texts and texts with no words.

    Only the text is scored, so duplicate rows are kept or dropped together. A score of exactly 0.5
    passes.
    """
    return QualityClassifier.fit(docs).filter(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, and identical rows are reduced to one. Null texts and texts with no words
    are not clustered.
    """
    return JaccardJoin().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for the modified texts.

    All rows are kept, including duplicates. Rows with no secret or no text are unchanged.
    """
    original_hash_col = unique_column_name(docs, "before")
    hashed = docs.withColumn(original_hash_col, F.xxhash64("text"))
    redacted = train_bootstrap_scanner(docs).redact(hashed, path_column="source")
    is_unchanged = F.xxhash64("text") == F.col(original_hash_col)
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, in training order.

    Null is treated as a separate source, duplicate rows count as separate documents, and texts with
    no words are dropped.
    """
    return Curriculum(rotating_schedules).arrange(docs, with_turns=False)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, token count, and a round-trip decoding flag.

    Returns one row per input row, range-sorted by ``training_order``, which follows the file order
    of the mix stage's output. Null and empty texts have no ids. Input columns with the same names as
    the added ones are overwritten, and any column named ``decoded`` is dropped.
    """
    derived_columns = {
        "n_tokens": F.size("ids").cast("long"),
        "round_trips": F.col("decoded") == F.coalesce("text", F.lit("")),
    }
    encoded = Tokenizer.load().round_trip(restore_write_order(docs, "training_order"))
    return encoded.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mix", mix_sources),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written as Parquet under ``work_dir`` and read back by the next stage.
    ``work_dir`` defaults to a new directory in the cluster's shared scratch location.
    """
    work_dir = work_dir or scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs
