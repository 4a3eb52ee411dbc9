"""Tests for the corpus pipeline stages, from raw documents to token IDs."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from chatlens.llm.secrets import REDACTION
from chatlens.sources.tables import save_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import rows_of


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = [
        *(generate_prose(i, 100) for i in range(60)),
        generate_prose("long", 20_000),
    ]
    # Synthetic test data: a fake credential and deliberately low-quality texts.
    secret_template = generate_prose("leak", 80) + ' token = "{}"'
    text_with_secret = secret_template.format(
        "9f2c41d7be03a6584c1e7d92f0ab36c85e14d7a9"
    )
    low_quality_texts = [
        generate_prose(-i, 60).upper().replace(" ", "!! ") for i in range(1, 9)
    ]
    texts = [
        *clean_texts,
        text_with_secret,
        clean_texts[0],
        clean_texts[1] + " more",
        *low_quality_texts,
        *EDGE_CASE_TEXTS[:3],
        *clean_texts[2:4],
    ]
    extra_columns = {
        name: F.lit("mine")
        for name in ("size", "keep", "position", "leader", "_before")
    }
    docs_df = documents(spark, texts, [*range(len(texts) - 2), 2, None]).withColumns(
        extra_columns
    )
    docs_df = docs_df.withColumn("source", F.nullif("source", F.lit("src2")))
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    tokenized = rows_of(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work"))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/work/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])
    filtered, deduplicated, redacted, mixed = map(rows_of, stage_dfs[:-1])
    assert Counter(row.doc_id for row in filtered) == Counter([*range(64), 2, None])
    assert sorted(row.doc_id for row in deduplicated) == list(range(62))
    assert [row.text for row in sorted(redacted)] == [
        *clean_texts,
        secret_template.format(REDACTION),
    ]
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 3
    assert Counter(row.doc_id for row in tokenized) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0 for row in tokenized
    )


def test_token_files_preserve_training_order(spark, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    conflicting_columns = {
        name: F.lit("mine") for name in ("ids", "n_tokens", "decoded", "_metadata")
    }
    docs_df = documents(
        spark, [generate_prose(i, 5 + i % 40) for i in range(300)]
    ).withColumns(conflicting_columns)
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, "")
    expected_order = [row.doc_id for row in mixed_df.collect()]
    reloaded_df = save_table(mixed_df, f"{tmp_path}/mix")
    assert [row.doc_id for row in reloaded_df.collect()] != expected_order

    tokens_df = save_table(
        corpus_pipeline.encode_documents(spark, reloaded_df, ""), f"{tmp_path}/tokens"
    )
    part_tables = [
        pq.read_table(path) for path in sorted(tmp_path.glob("tokens/part-*"))
    ]
    assert len(part_tables) > 3
    assert [
        doc_id for part in part_tables for doc_id in part["doc_id"].to_pylist()
    ] == expected_order
    rows = tokens_df.orderBy("training_order").collect()
    assert [
        row.doc_id for row in rows
    ] == expected_order and "decoded" not in tokens_df.columns
    assert all(
        row.n_tokens == len(row.ids) and row["_metadata"] == "mine" for row in rows
    )


def test_downstream_stages_handle_unfiltered_input(spark, tmp_path):
    docs_df = documents(spark, EDGE_CASE_TEXTS * 2, [None] * 2 * len(EDGE_CASE_TEXTS))
    docs_df = docs_df.withColumns(
        {name: F.nullif(name, name) for name in ("source", "n_chars")}
    )
    redacted_df = save_table(
        corpus_pipeline.redact_secrets(spark, docs_df, ""), f"{tmp_path}/redacted"
    )
    assert Counter(redacted_df.collect()) == Counter(docs_df.collect())
    assert corpus_pipeline.mix_sources(spark, docs_df, "").count() == 2 * len(
        EDGE_CASE_TEXTS[3:]
    )
    encoded_df = corpus_pipeline.encode_documents(spark, docs_df, "")
    assert encoded_df.filter("round_trips").count() == 2 * len(EDGE_CASE_TEXTS)


def test_empty_table(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
