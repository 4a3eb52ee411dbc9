"""Tests for query plan properties that affect scalability on a cluster, run on small data."""

import re
import subprocess
import sys
from unittest.mock import Mock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatlens import session
from chatlens.models.neighbours import CellSearch
from chatlens.operators import joins
from chatlens.operators.annotation import annotate_sentences
from chatlens.operators.copies import (
    repartition_deterministically,
    collapse_duplicates,
    expand_duplicates,
)
from chatlens.operators.ordering import number_rows, top_n_per_group
from chatlens.operators.terms import content_lemmas
from chatlens.operators.turns import annotatable_turns, split_turns
from chatlens.operators.validation import with_validation_status
from chatlens.queries import chats, inputs
from chatlens.sources.tables import input_table
from tests.support import assert_same_rows, get_final_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half the rows have key 0."""
    return spark.range(20_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id) AS key"
    )


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def find_shuffles(plan):
    return [line for line in plan.splitlines() if "- Exchange " in line]


def test_split_turns_prunes_columns_and_avoids_shuffle(spark, data_dir):
    plan = get_final_plan(
        annotatable_turns(split_turns(input_table(spark, data_dir, "transcripts")))
    )
    assert "ReadSchema: struct<id:string,chat:string>" in plan
    assert "PushedFilters: [IsNotNull(id)]" in plan
    assert not find_shuffles(plan)


def test_count_agents_reads_only_agent_column(spark, data_dir):
    assert "ReadSchema: struct<agent:string>" in get_final_plan(
        chats.count_agents(spark, data_dir)
    )


def test_annotation_and_lemmatisation_avoid_shuffles_and_row_at_a_time_udfs(
    spark, data_dir
):
    turns = annotatable_turns(split_turns(input_table(spark, data_dir, "transcripts")))
    lookups = inputs.lexicon(spark, data_dir), inputs.gazetteer(spark, data_dir)
    texts = turns.toDF("line_id", "text")
    stop_words = inputs.stop_words(spark, data_dir)
    for df in annotate_sentences(turns, *lookups), content_lemmas(
        texts, stop_words, lookups[0]
    ):
        plan = get_final_plan(df)
        assert (
            not find_shuffles(plan)
            and "Join" not in plan
            and "BatchEvalPython" not in plan
        )


def test_lemmas_match_when_lexicon_is_too_large_to_broadcast(
    spark, data_dir, monkeypatch
):
    broadcast_result = inputs.note_lemmas(spark, data_dir)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(inputs.note_lemmas(spark, data_dir), broadcast_result)


def test_very_long_sentence_is_annotated_and_validated_without_truncation(
    spark, data_dir
):
    # Any step that is quadratic in the length of a sentence would take many minutes here.
    n_tokens = 200_000
    turn = spark.range(1).select(
        F.lit("a_1").alias("doc_id"),
        F.repeat(F.lit("é $5 fee "), n_tokens // 4).alias("chat"),
    )
    lookups = inputs.lexicon(spark, data_dir), inputs.gazetteer(spark, data_dir)
    validated = with_validation_status(annotate_sentences(turn, *lookups))
    assert_same_rows(
        validated.select("verdict", F.array_size("ner_tags")), [("unparsed", n_tokens)]
    )


def test_top_n_per_group_prunes_rows_before_shuffle(skewed):
    plan = get_final_plan(top_n_per_group(skewed, ["key"], ["id"], 2))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_number_rows_distributes_hot_key_across_partitions(skewed, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = skewed.withColumn("key", F.nullif("key", F.lit(0)))
    numbered = number_rows(df, "n", [-F.col("id")], ["key"])
    window_row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy(F.desc("id"))) - 1
    )
    assert_same_rows(numbered, df.withColumn("n", window_row_number))
    assert max(get_partition_sizes(numbered)) < 6_000


def test_join_lookup_splits_skewed_partition_when_joining_own_aggregate(
    skewed, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    joined = joins.join_lookup(skewed, skewed.groupBy("key").count(), ["key"], "left")
    assert "skew=true" in get_final_plan(joined)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_matches_regular_join(skewed, how):
    lookup = skewed.filter("key != 7").groupBy("key").count()
    joined = joins.skew_join(skewed, lookup, ["key"], "count", how, hot_keys=3)
    assert_same_rows(joined, skewed.join(lookup, "key", how))


def test_fits_broadcast_enforces_row_and_byte_limits(spark):
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**12))
    assert not joins.fits_broadcast(
        spark.range(100).select(F.repeat(F.lit("x"), 10**6).alias("x"))
    )


def test_collapse_duplicates_avoids_skew_and_round_trips(skewed):
    df = skewed.select("key")
    collapsed = collapse_duplicates(df)
    assert collapsed.agg(F.max("copies")).first()[0] == 1250
    assert_same_rows(expand_duplicates(collapsed), df)


def test_deterministic_repartition_is_balanced_and_independent_of_input_partitioning(
    skewed,
):
    df = skewed.select("key")
    repartitioned = repartition_deterministically(df, 4)
    assert (
        repartitioned.collect()
        == repartition_deterministically(df.repartition(3), 4).collect()
    )
    assert_same_rows(repartitioned, df)
    assert max(get_partition_sizes(repartitioned)) < 5_500


def test_search_parallelism_scales_with_vector_count(spark):
    def count_tasks(n_vectors):
        items = spark.range(n_vectors).selectExpr(
            "id AS key", "array(sin(id), cos(id)) AS vector"
        )
        search = CellSearch(cell_size=8, probes=2, tile_size=16)
        plan = get_final_plan(search.neighbours(items, items, 1))
        return int(
            re.search(
                r"hashpartitioning\(cell#\w+, row#\w+, column#\w+, (\d+)\)", plan
            )[1]
        )

    assert count_tasks(3_200) > 3 * count_tasks(800)


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    shared_dir = session.shared_folder(spark)
    assert shared_dir == spark.conf.get(session.SHARED_FOLDER_SETTING).rstrip("/")
    assert session.scratch_folder(spark, "a").startswith(f"{shared_dir}/")
    assert session.scratch_folder(spark, "a") != session.scratch_folder(spark, "a")


def test_shared_folder_must_be_configured_on_cluster():
    cluster_spark = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(cluster_spark)


def test_broadcast_model_unpickles_without_library_installed(spark, tmp_path):
    broadcast = session.broadcast_model(spark, CellSearch(probes=7))
    script = f"import pickle; assert pickle.load(open({broadcast._path!r}, 'rb')).probes == 7"
    subprocess.run([sys.executable, "-I", "-c", script], cwd=tmp_path, check=True)
