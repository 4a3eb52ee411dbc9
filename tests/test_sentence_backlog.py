"""Tests for staged sentence annotation. All chats are synthetic."""

from chatlens.plans.sentence_backlog import SentenceBacklog
from chatlens.sources.documents import read_gazetteer, read_lexicon


def test_single_partition_stage_is_distributed_across_tasks(spark, tmp_path):
    chats = spark.range(400, numPartitions=4).selectExpr(
        "string(id) AS id",
        "'[User (Kim)]# Hello there.' AS chat",
        "int(id / 100) AS batch_no",
    )
    lookups = read_lexicon(spark, None), read_gazetteer(spark, None)
    backlog = SentenceBacklog(chats, *lookups, str(tmp_path))
    stage = backlog.pending_stages(4)[0]
    backlog.write(stage)
    backlog.record(stage)
    assert backlog.sentences().count() == 100
    assert len(backlog.sentences().inputFiles()) >= 8
