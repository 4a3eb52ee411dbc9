"""End-to-end job tests, from input files to output tables, including restarts and reloads.

All chats are synthetic.
"""

import csv
import re

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from chatlens import cli, schemas
from chatlens.models.concepts import ConceptModel
from chatlens.models.topics import TopicModel
from chatlens.operators.validation import with_validation_status
from chatlens.plans.chat_tables import TABLES, ChatTables, build_chat_tables
from chatlens.plans.concept_job import run_concept_job
from chatlens.plans.sentence_backlog import SentenceBacklog
from chatlens.plans.sentence_merge import SentenceStore
from chatlens.plans.topic_job import run_topic_job
from chatlens.sources.documents import read_gazetteer, read_lexicon
from chatlens.sources.tables import input_table, create_small_table
from tests import brute_force, expectations
from tests.awkward_rows import TRANSCRIPT_LINE
from tests.support import (
    assert_same_rows,
    rows_of,
    table,
    write_files,
    write_stop_words,
)

REPORT_ENTRY_PATTERN = re.compile(r"(\w+)\((.+)\)")


def list_part_files(folder):
    return sorted(folder.glob("part-*"))


def read_csv_rows(folder):
    return [
        row
        for part in list_part_files(folder)
        for row in csv.reader(part.open(encoding="utf-8"))
    ]


def make_delivery_df(spark, batch_no, **chats):
    rows = [(key, None, "Pets", "Sam", chat, batch_no) for key, chat in chats.items()]
    null_key_row = (None, None, None, None, None, batch_no)
    return spark.createDataFrame(
        [*rows, null_key_row], schemas.DELIVERED_TRANSCRIPTS
    ).coalesce(1)


def test_chat_tables_are_built_on_demand_and_resumed(spark, data_dir, tmp_path):
    write_files(table(data_dir, "transcript_lines"), tmp_path / "in")
    write_files(table(data_dir, "transcript_archives"), tmp_path / "in")
    out_dir = tmp_path / "out"
    folders = str(tmp_path / "in"), str(out_dir)
    lookups = f"{data_dir}/lexicon.parquet", f"{data_dir}/gazetteer.parquet"

    build_chat_tables(spark, *folders, "turns")
    assert {path.name for path in out_dir.iterdir()} == {
        "quarantine",
        "transcripts",
        "turns",
    }
    transcript_files = list_part_files(out_dir / "transcripts")
    turn_files = list_part_files(out_dir / "turns")
    (out_dir / "turns" / "_SUCCESS").unlink()

    tables = build_chat_tables(spark, *folders, None, *lookups)
    assert (
        list_part_files(out_dir / "transcripts") == transcript_files
        and list_part_files(out_dir / "turns") != turn_files
    )
    assert_same_rows(tables.summary(), expectations.chat_table_summary(data_dir))

    paths_before_rerun = sorted(out_dir.rglob("*"))
    build_chat_tables(spark, *folders, None, *lookups)
    assert sorted(out_dir.rglob("*")) == paths_before_rerun


def test_reload_invalidates_downstream_tables(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "chats.tsv").write_bytes(TRANSCRIPT_LINE)
    cli.main(["build", f"{tmp_path}/in", f"{tmp_path}/out"])
    tables = ChatTables(spark, f"{tmp_path}/out")
    assert tables.read("sentences").count() == 2

    tables.reload(make_delivery_df(spark, 1, new="[User (Kim)]# Hi"))
    assert_same_rows(tables.read("sentences").select("doc_id"), [("new_1",)])
    expected = [("transcripts", 2, 1, 16), ("agents", 2, 1, 3), ("turns", 1, 1, 2)]
    assert_same_rows(tables.sizes(), expected)

    cli.main(
        ["build", f"{tmp_path}/in", f"{tmp_path}/out", "--table", "agents", "--reload"]
    )
    assert [name for name in TABLES if tables.is_current(name)] == [
        "transcripts",
        "agents",
    ]


def test_new_files_and_lookups_rebuild_affected_tables(spark, data_dir, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.tsv").write_bytes(TRANSCRIPT_LINE)
    folders = f"{tmp_path}/in", f"{tmp_path}/out"
    build_chat_tables(spark, *folders)
    (tmp_path / "in" / "two.tsv").write_bytes(TRANSCRIPT_LINE)
    assert build_chat_tables(spark, *folders).read("sentences").count() == 4

    turn_files = list_part_files(tmp_path / "out" / "turns")
    cli.main(
        ["train-parser", f"{data_dir}/parsed_sentences.parquet", f"{tmp_path}/parser"]
    )
    cli.main(["build", *folders, "--parser-path", f"{tmp_path}/parser"])
    assert list_part_files(tmp_path / "out" / "turns") == turn_files
    validated_df = with_validation_status(
        ChatTables(spark, folders[1]).read("sentences")
    )
    assert_same_rows(validated_df.select("verdict"), [("ok",)] * 4)


def test_late_arriving_batch_is_annotated_once(spark, tmp_path):
    lookups = read_lexicon(spark, None), read_gazetteer(spark, None)
    for batches in ([1, 3], [0, 1, 2, 3, 4]):
        rows = [
            (f"c{batch}", None, None, None, "[User (Kim)]# Hi.", batch)
            for batch in batches
        ]
        transcripts_df = create_small_table(spark, rows, schemas.DELIVERED_TRANSCRIPTS)
        backlog = SentenceBacklog(transcripts_df, *lookups, str(tmp_path))
        backlog.run(1)
    assert_same_rows(backlog.sentences().select("batch_no"), zip(range(5)))


def get_shuffle_row_counts(node):
    """Yield the number of rows written by each shuffle in an executed plan."""
    if node.nodeName() == "Exchange":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    for i in range(node.children().size()):
        yield from get_shuffle_row_counts(node.children().apply(i))


def test_existing_model_path_fails_fast(spark, tmp_path):
    (tmp_path / "lda").mkdir()
    with pytest.raises(FileExistsError):
        run_topic_job(
            spark, f"{tmp_path}/missing", f"{tmp_path}/out", model_path=str(tmp_path)
        )


def test_backlog_recovers_from_interruption_between_write_and_commit(
    spark, data_dir, tmp_path
):
    names = "transcripts", "lexicon", "gazetteer"
    tables = [input_table(spark, data_dir, name) for name in names]
    backlog = SentenceBacklog(*tables, str(tmp_path))
    first_stage, second_stage, *_ = backlog.pending_stages(4)
    backlog.write(first_stage)
    backlog.record(first_stage)
    backlog.write(second_stage)
    assert backlog.sentences().filter(f"batch_no > {first_stage.last_batch}").isEmpty()
    committed_files = list_part_files(tmp_path / "sentences" / "batch=0")

    restarted = SentenceBacklog(*tables, str(tmp_path))
    restarted.run(1)
    assert list_part_files(tmp_path / "sentences" / "batch=0") == committed_files
    assert restarted.pending_stages(4) == []
    assert_same_rows(restarted.progress(), expectations.backlog_progress(data_dir))


def test_merge_upserts_documents(spark, data_dir, tmp_path):
    folder = write_files(table(data_dir, "sentence_lines"), tmp_path / "in")
    store = SentenceStore(spark, str(tmp_path / "store"))
    store.merge(input_table(spark, data_dir, "parsed_sentences"))
    n_null_keys = sum(None in row[:2] for row in table(data_dir, "parsed_sentences"))
    assert_same_rows(
        store.quarantine.read().select("reason"), [("no_key",)] * n_null_keys
    )
    assert_same_rows(store.merge_files(folder), expectations.merge_outcomes(data_dir))

    merged_rows = rows_of(store.sentences.read())
    store.merge_files(folder)
    assert_same_rows(store.sentences.read(), merged_rows)


@pytest.mark.parametrize(
    ("layout", "lines"),
    [
        ("adhoc", "adhoc_lines"),
        ("transcripts", "transcript_lines"),
        ("faqs", "faq_lines"),
    ],
)
def test_concept_job(spark, data_dir, tmp_path, layout, lines):
    spark.range(50).selectExpr("'an earlier report'").write.text(
        str(tmp_path / "report")
    )
    top_terms_df = run_concept_job(
        spark,
        write_files(table(data_dir, lines), tmp_path / "in"),
        str(tmp_path / "report"),
        layout,
        write_stop_words(data_dir, tmp_path / "stop.txt"),
        f"{data_dir}/lexicon.parquet",
        str(tmp_path / "model"),
    )
    dense_model = brute_force.DenseConceptModel(data_dir, layout)
    assert_same_rows(top_terms_df, dense_model.top_terms(), 1e-7)
    assert ConceptModel.load(spark, str(tmp_path / "model")).sigmas == pytest.approx(
        dense_model.sigmas
    )

    (report_file,) = list_part_files(tmp_path / "report")
    written_rows = [
        (concept, rank, entry[1], float(entry[2]))
        for concept, line in enumerate(report_file.read_text("utf-8").splitlines())
        for rank, entry in enumerate(
            map(REPORT_ENTRY_PATTERN.fullmatch, line.split(", ")), 1
        )
    ]
    assert_same_rows(written_rows, dense_model.top_terms(), 1e-7)


def test_topic_job_log_likelihood_exceeds_unigram_baseline(spark, data_dir, tmp_path):
    top_terms_df = run_topic_job(
        spark,
        write_files(table(data_dir, "adhoc_lines"), tmp_path / "in"),
        str(tmp_path / "out"),
        write_stop_words(data_dir, tmp_path / "stop.txt"),
        str(tmp_path / "model"),
        with_counts=True,
    )
    written_rows = [
        (int(topic), rank, term, float(weight))
        for topic, terms, weights in read_csv_rows(tmp_path / "out" / "topics")
        for rank, (term, weight) in enumerate(
            zip(terms.split("|"), weights.split("|")), 1
        )
    ]
    assert len(written_rows) == 20
    assert_same_rows(top_terms_df, written_rows)

    notes, words = brute_force.load_note_words(data_dir)
    terms, _ = brute_force.vocabulary(words, 1000, 1)
    matrix = brute_force.build_count_matrix(words, terms)
    formatted_counts = [
        "|".join(f"({term},{count})" for term, count in zip(terms, row))
        for row in matrix
    ]
    documents = read_csv_rows(tmp_path / "out" / "documents")
    assert_same_rows(
        [row[:2] for row in documents],
        zip((note[1] for note in notes), formatted_counts),
    )

    topic_mixtures = {
        text: list(map(float, proportions.split("|")))
        for _, text, proportions in documents
    }
    topic_weights = TopicModel.load(spark, str(tmp_path / "model")).weights
    nonzero = matrix > 0
    model_probs = (
        np.array([topic_mixtures[text] for text in formatted_counts]) @ topic_weights
    )[nonzero]
    unigram_probs = np.broadcast_to(matrix.sum(axis=0) / matrix.sum(), matrix.shape)[
        nonzero
    ]
    assert matrix[nonzero] @ np.log(model_probs) > matrix[nonzero] @ np.log(
        unigram_probs
    )


@pytest.mark.parametrize(
    ("job", "bad_setting"),
    [
        (run_concept_job, {"rank": 0}),
        (run_concept_job, {"layout": "poems"}),
        (run_topic_job, {"n_topics": 1}),
        (build_chat_tables, {"table": "poems"}),
    ],
)
def test_jobs_raise_on_invalid_setting_or_missing_input(
    spark, tmp_path, job, bad_setting
):
    with pytest.raises(ValueError):
        job(spark, str(tmp_path), f"{tmp_path}/out", **bad_setting)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        job(spark, f"{tmp_path}/missing", f"{tmp_path}/out")


def test_cli_runs_query(spark, data_dir, tmp_path, capsys):
    cli.main(["query", "count_agents", data_dir])
    assert "n_agents" in capsys.readouterr().out
    cli.main(["query", "count_agents", data_dir, "--output", str(tmp_path)])
    agents = {row.agent for row in table(data_dir, "transcripts")} - {None}
    assert_same_rows(spark.read.parquet(str(tmp_path)), [(len(agents),)])
