"""Check that streaming jobs match the batch results across restarts and a micro-batch replay."""

import random
import tarfile
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chatlens.models.concepts import ConceptModel
from chatlens.queries import inputs
from chatlens.sources.deliveries import INLINE_SETTING
from chatlens.sources.tables import BUCKETS_SETTING
from chatlens.streaming.documents import TermStatistics, TopicUpdates
from chatlens.streaming.messages import (
    ConceptScores,
    LongestConversations,
    MessageSessions,
)
from chatlens.streaming.transcripts import (
    AgentRoster,
    DepartmentHours,
    TranscriptDeliveries,
    TranscriptFiles,
)
from tests import brute_force, expectations
from tests.support import assert_same_rows, group_rows, rows_of, table, write_files


@pytest.fixture
def folders(tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "2"})
    (tmp_path / "landing").mkdir()
    return str(tmp_path / "landing"), str(tmp_path / "job")


def read_arrow_table(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def delete_last_commit(job):
    """Simulate a crash after a micro-batch is written but before its checkpoint commit."""
    commits_dir = Path(job.folder, "progress", "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()


def feed(job, batches, write_batch):
    for i, batch in enumerate(batches):
        write_batch(i, batch)
        job.catch_up()
    delete_last_commit(job)
    job.catch_up()


def feed_rows(job, data_dir, table_name, order_by=None):
    """Feed a table to the job in two halves, in random order or sorted by ``order_by``.

    The split is at the midpoint, so rows with the same sort key may span both halves.
    """
    rows = read_arrow_table(data_dir, table_name)
    rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))
    rows = rows.sort_by(order_by) if order_by else rows
    batches = rows[: len(rows) // 2], rows[len(rows) // 2 :]
    feed(
        job,
        batches,
        lambda i, batch: pq.write_table(batch, f"{job.landing}/{i}.parquet"),
    )


def feed_files(job, data_dir, table_name):
    def write_batch(i, batch):
        write_files(
            [(key, f"{i}-{file}", line) for key, file, line in batch], job.landing
        )

    lines = table(data_dir, table_name)
    feed(job, (lines[::2], lines[1::2]), write_batch)


def test_file_is_loaded_only_in_first_format_received(
    spark, folders, tmp_path, settings
):
    settings({INLINE_SETTING: "1000", "spark.sql.sources.binaryFile.maxLength": "1000"})
    settings({BUCKETS_SETTING: "2"})
    job = TranscriptDeliveries(spark, *folders)

    def write_batch(_, names):
        # Each file contains one synthetic chat whose text is the file name.
        for name in names:
            path = Path(job.landing, name)
            plain_path = tmp_path / name.removesuffix(".tar.gz")
            line = f"00000000-0000-0000-0000-000000000000\t\\N\tPets\tSam\t{name}\n"
            for file in (path, plain_path):
                file.write_text(line)
            if name != plain_path.name and not name.startswith("broken"):
                with tarfile.open(
                    path, "w:gz", compresslevel=0 if "large" in name else 9
                ) as tar:
                    tar.add(plain_path, plain_path.name)

    first_batch = ["both", "both.tar.gz", "plain", "packed.tar.gz", "broken.tar.gz"]
    feed(
        job,
        [first_batch, ["plain.tar.gz", "packed", "broken", "large.tar.gz"]],
        write_batch,
    )
    loaded = ["both", "plain", "packed.tar.gz", "broken", "large.tar.gz"]
    assert_same_rows(job.transcripts.read().select("chat"), zip(loaded))
    assert_same_rows(job.loaded.read().select("loaded_from"), zip(loaded))
    duplicates = [
        (name, "loaded_in_other_form")
        for name in ("both.tar.gz", "plain.tar.gz", "packed")
    ]
    quarantine = job.quarantine.read().select("file_name", "reason")
    assert_same_rows(quarantine, [*duplicates, ("broken.tar.gz", "unreadable_archive")])


def test_transcript_files(spark, data_dir, folders):
    job = TranscriptFiles(spark, *folders)
    write_files(table(data_dir, "transcript_archives"), job.landing)
    feed_files(job, data_dir, "transcript_lines")
    validated = brute_force.validate_transcripts(data_dir)
    assert_same_rows(job.turns.read(), expectations.plain_file_turns(data_dir))
    assert_same_rows(job.transcripts.read(), brute_force.loaded(validated))
    errors = [(row,) for _, row in validated if isinstance(row, str) and row != "blank"]
    archives = [
        row for row in table(data_dir, "transcript_archives") if row.archive_bytes
    ]
    errors += [("archive_in_stream",)] * len(archives)
    assert_same_rows(job.quarantine.read().select("reason"), errors)


def test_agent_roster(spark, data_dir, folders):
    job = AgentRoster(spark, *folders)
    feed_rows(job, data_dir, "transcripts")
    assert_same_rows(job.roster.read(), expectations.agent_roster(data_dir))


def test_long_running_stream_compacts_output_table(spark, data_dir, folders, settings):
    settings({BUCKETS_SETTING: "1"})
    job = AgentRoster(spark, *folders, max_files=1)
    rows = read_arrow_table(data_dir, "transcripts")
    for i in range(11):
        batch = rows.take(list(range(i, len(rows), 11)))
        pq.write_table(batch, f"{job.landing}/{i}.parquet")
    query = job.start("10 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert len(list(Path(job.roster.path).glob("*-snapshot"))) == 2
    assert_same_rows(job.roster.read(), expectations.agent_roster(data_dir))


def test_department_hours(spark, data_dir, folders):
    job = DepartmentHours(spark, *folders)
    feed_rows(job, data_dir, "transcripts", order_by="batch_no")
    assert_same_rows(job.hours.read(), expectations.department_hours(data_dir))
    assert_same_rows(job.late_rows.read(), expectations.late_transcripts(data_dir))


def test_longest_conversations(spark, data_dir, folders):
    job = LongestConversations(spark, *folders, max_files=1)
    feed_rows(job, data_dir, "chat_messages")
    assert job.leaders.parts() == [0, 1]
    assert_same_rows(
        job.leaders.read_latest(), expectations.longest_conversations(data_dir)
    )


def test_message_sessions(spark, data_dir, folders):
    job = MessageSessions(spark, *folders)
    feed_rows(job, data_dir, "chat_messages")
    assert_same_rows(job.sessions.read(), expectations.message_sessions(data_dir))


def test_concept_scores(spark, data_dir, folders, tmp_path):
    ConceptModel.fit(inputs.faq_lemmas(spark, data_dir)).save(
        spark, f"{tmp_path}/model"
    )
    word_lists = inputs.stop_words(spark, data_dir), inputs.lexicon(spark, data_dir)
    job = ConceptScores(spark, *folders, f"{tmp_path}/model", *word_lists)
    feed_rows(job, data_dir, "chat_messages")
    assert_same_rows(job.scores.read(), expectations.concept_scores(data_dir), 1e-7)


def test_term_statistics(spark, data_dir, folders):
    job = TermStatistics(spark, *folders, inputs.stop_words(spark, data_dir))
    feed_files(job, data_dir, "adhoc_lines")
    assert_same_rows(job.statistics(), expectations.term_statistics(data_dir))


def test_topic_updates(spark, data_dir, folders):
    job = TopicUpdates(spark, *folders, inputs.stop_words(spark, data_dir))
    feed_files(job, data_dir, "adhoc_lines")
    updates = group_rows(sorted(rows_of(job.history.read())), lambda row: row.update_no)
    first, second = updates.values()
    n_documents = len(brute_force.documents(data_dir, "strict"))
    assert first[0].n_documents + second[0].n_documents == n_documents
    assert all(row.drift is None for row in first) and all(
        0 < row.drift < 1 for row in second
    )
    assert sum(row.share for row in second) == pytest.approx(1)
    assert [row.top_terms for row in second] == job.model().labels()


def test_archive_in_stream_is_quarantined(spark, data_dir, folders):
    archive = max(
        table(data_dir, "transcript_archives"), key=lambda row: len(row.archive_bytes)
    )
    write_files([archive], folders[0])
    job = TranscriptFiles(spark, *folders)
    job.catch_up()
    assert_same_rows(
        job.quarantine.read(), [(archive.archive_name, "archive_in_stream", None)]
    )
