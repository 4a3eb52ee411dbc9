"""Tests for reading and writing files and tables. All chats and corrupt files are synthetic."""

from collections import Counter
from contextlib import closing
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from chatlens.queries import chats, files
from chatlens.sources import lines
from chatlens.sources.database import (
    CONNECTIONS_SETTING,
    TYPE_SETTING,
    URL_SETTING,
    Database,
)
from chatlens.sources.documents import read_stop_words
from chatlens.sources.sentences import load_sentences
from chatlens.sources.tables import (
    AppendOnlyTable,
    KeyedTable,
    input_table,
    save_table,
    create_small_table,
)
from chatlens.sources.transcripts import load_transcript_archives, load_transcripts
from tests import brute_force
from tests.awkward_rows import TRANSCRIPT_LINE
from tests.support import assert_same_rows, group_rows, rows_of, table, write_files

PAIRS = "name string, amount int"


def get_output_paths(tmp_path):
    return str(tmp_path / "table"), str(tmp_path / "quarantine")


def test_clean_utf8(spark, data_dir):
    expected = []
    for line_id, _, raw in table(data_dir, "transcript_lines"):
        text = raw.decode(errors="ignore")
        expected.append((line_id, text, len(raw) - len(text.encode())))
    assert_same_rows(files.clean_utf8(spark, data_dir), expected)


def test_read_transcript_documents(spark, data_dir):
    expected = brute_force.documents(data_dir, "transcripts")
    assert_same_rows(files.read_transcript_documents(spark, data_dir), expected)


def test_audit_counts_every_line_once(spark, data_dir):
    counts, seen_ids = Counter(), set()
    for _, name, raw in sorted(table(data_dir, "transcript_lines")):
        row = brute_force.transcript_line(raw)
        counts.update(
            [(name, "lines"), (name, "accepted" if isinstance(row, tuple) else row)]
        )
        counts[name, "repaired"] += raw.decode(errors="ignore").encode() != raw
        if isinstance(row, tuple) and row[0] is not None:
            counts[name, "repeated"] += row[0] in seen_ids
            seen_ids.add(row[0])
    metrics = (
        "lines blank bad_fields bad_id bad_chat_date accepted repaired repeated".split()
    )
    expected = {
        (name, *(counts[name, metric] for metric in metrics)) for name, _ in counts
    }
    assert_same_rows(files.audit_transcript_files(spark, data_dir), expected)


def test_plain_files_are_loaded_or_quarantined(spark, data_dir, tmp_path):
    write_files(table(data_dir, "transcript_archives"), tmp_path / "in put")
    folder = write_files(table(data_dir, "transcript_lines"), tmp_path / "in put")
    validated = brute_force.validate_transcripts(data_dir)

    stored = load_transcripts(spark, folder, *get_output_paths(tmp_path))
    assert_same_rows(stored, brute_force.loaded(validated))
    quarantine = spark.read.parquet(get_output_paths(tmp_path)[1]).select(
        "file_name", "reason"
    )
    errors = [
        (name, row)
        for name, row in validated
        if isinstance(row, str) and row != "blank"
    ]
    assert_same_rows(quarantine, errors)


def test_archives_are_loaded_unless_shadowed_or_corrupt(spark, data_dir, tmp_path):
    write_files(table(data_dir, "transcript_lines"), tmp_path / "input")
    folder = write_files(table(data_dir, "transcript_archives"), tmp_path / "input")
    original_files = {path: path.read_bytes() for path in Path(folder).iterdir()}
    validated = brute_force.validate_transcripts(data_dir, archived=True)

    expected = [(name, *row) for name, row in validated if isinstance(row, tuple)]
    assert_same_rows(
        load_transcript_archives(spark, folder, *get_output_paths(tmp_path)), expected
    )
    quarantine = rows_of(spark.read.parquet(get_output_paths(tmp_path)[1]))
    assert_same_rows(
        [
            (row.file_name, "broken" if row.line_text is None else row.reason)
            for row in quarantine
        ],
        [
            (name, row)
            for name, row in validated
            if isinstance(row, str) and row != "blank"
        ],
    )
    assert {
        path: path.read_bytes() for path in Path(folder).iterdir()
    } == original_files


def test_sentence_files_are_loaded_or_quarantined(spark, data_dir, tmp_path):
    input_lines = table(data_dir, "sentence_lines")
    validated = [
        (line, brute_force.parse_sentence_line(line.line_text)) for line in input_lines
    ]
    stored = load_sentences(
        spark, write_files(input_lines, tmp_path / "input"), *get_output_paths(tmp_path)
    )

    assert_same_rows(stored, brute_force.loaded(validated))
    quarantine = spark.read.parquet(get_output_paths(tmp_path)[1]).select(
        "file_name", "line_text"
    )
    assert_same_rows(
        quarantine, [line[1:] for line, row in validated if row == "rejected"]
    )


def test_exported_sentences_round_trip(spark, data_dir, tmp_path):
    sentences = input_table(spark, data_dir, "parsed_sentences")
    folder = tmp_path / "export"
    lines.export_table(sentences.limit(3), str(folder), "bzip2")
    lines.export_table(sentences, str(folder), "bzip2")
    assert {path.suffix for path in folder.glob("part-*")} == {".bz2"}
    assert_same_rows(
        load_sentences(spark, str(folder), *get_output_paths(tmp_path)), sentences
    )


def test_append_tsv_preserves_existing_files_and_values(spark, tmp_path):
    schema = "reason string, row bigint, ratio double, flag boolean, day date"
    first_batch = [
        ("\N{BYTE ORDER MARK} a ", -(2**63), 1e-300, True, date(2024, 2, 29))
    ]
    second_batch = [("", None, None, None, None)]
    lines.append_tsv(spark.createDataFrame(first_batch, schema), str(tmp_path))
    original_files = {path: path.read_bytes() for path in tmp_path.glob("part-*")}
    lines.append_tsv(spark.createDataFrame(second_batch, schema), str(tmp_path))

    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert_same_rows(
        lines.read_tsv(spark, str(tmp_path), schema), first_batch + second_batch
    )
    (tmp_path / "damaged.tsv").write_text("a\tnot a number\t1\ttrue\t2024-01-01")
    with pytest.raises(PySparkException, match="bad_row in damaged.tsv"):
        lines.read_tsv(spark, str(tmp_path), schema).collect()


def test_read_lines_treats_part_file_directory_as_one_file(spark, tmp_path):
    spark.range(4).selectExpr("string(id)").write.text(
        str(tmp_path / "week 1" / "notes.tsv")
    )
    (tmp_path / "single.tsv").write_text("x")
    names = [row.file_name for row in lines.read_lines(spark, str(tmp_path)).collect()]
    assert sorted(names) == ["single.tsv", *["week 1/notes.tsv"] * 4]
    assert (
        lines.read_lines(spark, str(tmp_path / "single.tsv")).first().file_name
        == "single.tsv"
    )


def test_stop_words_are_read_verbatim(spark, tmp_path):
    (tmp_path / "stop.txt").write_text("The\n\n pad \n")
    words = read_stop_words(spark, str(tmp_path / "stop.txt"))
    assert_same_rows(words, [("The",), ("",), (" pad ",)])
    assert ("the",) in rows_of(read_stop_words(spark, None))


def test_save_table_does_not_overwrite_non_spark_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            save_table(spark.range(1), str(path))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_append_only_table_skips_uncommitted_batches_and_overwrites_on_replay(
    spark, tmp_path
):
    log = AppendOnlyTable(spark, str(tmp_path / "log"), PAIRS)
    assert log.read().count() == 0
    for batch_id, name in [(0, "a"), (1, "lost"), (1, "b"), (2, "unfinished")]:
        log.write(spark.sql(f"SELECT '{name}' AS name, {batch_id} AS amount"), batch_id)
    (tmp_path / "log" / "batch=2" / "_SUCCESS").unlink()
    assert_same_rows(log.read(), [("a", 0), ("b", 1)])
    assert_same_rows(log.read_latest(before=1), [("a", 0)])


def test_keyed_table_upserts_and_deletes_by_key_across_snapshots(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), PAIRS, "name", max_changes=2, n_buckets=1
    )
    changes = [
        ([("a", 1), ("a", 2), ("b", 1), (None, 1)], []),
        ([("a", 3), ("c", 1)], ["b"]),
        ([(None, 2)], ["c", None]),
        ([("b", 2)], ["a"]),
        ([], [None]),
    ]
    expected = []
    for rows, deleted_keys in changes:
        keys = spark.createDataFrame([(key,) for key in deleted_keys], "name string")
        keyed_table.replace(
            spark.createDataFrame(rows, PAIRS).coalesce(1), keys.coalesce(1)
        )
        affected_keys = {*deleted_keys, *group_rows(rows, lambda row: row[0])}
        expected = [row for row in expected if row[0] not in affected_keys] + rows
        assert_same_rows(keyed_table.read(), expected)
    assert len(list(tmp_path.glob("*-snapshot"))) == 2


def test_keyed_table_reads_and_compacts_only_affected_buckets(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    keyed_table = KeyedTable(
        spark, str(tmp_path), PAIRS, "name", max_changes=1, n_buckets=4
    )
    keyed_table.replace(
        spark.range(100).selectExpr("string(id) AS name", "0 AS amount")
    )
    reopened = KeyedTable(spark, str(tmp_path), PAIRS, "name", max_changes=1)
    for amount in (1, 2, 3):
        reopened.replace(create_small_table(spark, [("7", amount)], PAIRS))
    snapshots = sorted(tmp_path.glob("*-snapshot"))
    assert [len(list(folder.glob("bucket_*"))) for folder in snapshots] == [4, 1]
    assert_same_rows(keyed_table.read(), [(str(i), 3 * (i == 7)) for i in range(100)])
    single_key_df = keyed_table.read(
        keys=create_small_table(spark, [("7",)], "name string")
    )
    assert_same_rows(single_key_df, [("7", 3)])
    assert len({Path(file).parent.name for file in single_key_df.inputFiles()}) == 1


def test_hidden_files_are_quarantined(spark, tmp_path):
    for name in ("a.tsv", "_b.tsv", "deep/.c.tsv", "_drafts/d.tsv", "_SUCCESS"):
        (tmp_path / "in" / name).parent.mkdir(exist_ok=True)
        (tmp_path / "in" / name).write_bytes(TRANSCRIPT_LINE)
    with pytest.warns(UserWarning, match="3 unread"):
        assert (
            load_transcripts(
                spark, f"{tmp_path}/in", *get_output_paths(tmp_path)
            ).count()
            == 1
        )
    expected = [
        (name, "hidden_name", None) for name in ("_b.tsv", "deep/.c.tsv", "_drafts")
    ]
    assert_same_rows(spark.read.parquet(get_output_paths(tmp_path)[1]), expected)


def test_save_table_does_not_overwrite_unknown_underscore_prefixed_entries(
    spark, tmp_path
):
    (tmp_path / "_drafts").mkdir()
    with pytest.raises(FileExistsError):
        save_table(spark.range(1), str(tmp_path))


def test_keyed_table_stays_readable_after_failed_update(spark, tmp_path):
    keyed_table = KeyedTable(spark, str(tmp_path), PAIRS, "name")
    keyed_table.replace(spark.sql("SELECT 'a' AS name, 1 AS amount"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        keyed_table.replace(
            spark.range(1).selectExpr("'a' AS name", "int(1 / id) AS amount")
        )
    assert_same_rows(keyed_table.read(), [("a", 1)])
    keyed_table.replace(spark.sql("SELECT 'a' AS name, 2 AS amount"))
    assert_same_rows(keyed_table.read(), [("a", 2)])


def test_database_replace_overwrites_table_and_preserves_values(spark, settings):
    settings({URL_SETTING: Database.from_session(spark).url, CONNECTIONS_SETTING: "3"})
    database = Database.from_session(spark)
    rows = [(None, 1), ("", 2), (" 🙂\0 " * 30_000, None), ("twice", 3), ("twice", 3)]
    for _ in range(2):
        database.replace("pairs", spark.createDataFrame(rows, PAIRS))
    stored = database.read(spark, "pairs", PAIRS, split_by="name")
    assert stored.rdd.getNumPartitions() == database.max_connections == 3
    assert_same_rows(stored, rows)


def get_declared_columns(spark, url, table_name):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as conn:
        metadata = (
            conn.createStatement()
            .executeQuery(f"SELECT * FROM {table_name}")
            .getMetaData()
        )
        indices = range(1, metadata.getColumnCount() + 1)
        return [
            f"{metadata.getColumnName(i)} {metadata.getColumnTypeName(i)}"
            for i in indices
        ]


def test_republishing_preserves_declared_schema_and_values(spark, data_dir, settings):
    url = Database.from_session(spark).url
    settings({URL_SETTING: url, TYPE_SETTING.format("int"): "BIGINT"})
    annotator = brute_force.Annotator(data_dir)
    transcripts = table(data_dir, "transcripts")
    annotated = [
        row for chat in transcripts for row in annotator.annotate(chat.id, chat.chat)
    ]
    totals = rows_of(chats.publish_to_database(spark, data_dir))
    chats.publish_sentences(spark, data_dir)
    republished_totals = chats.publish_to_database(spark, data_dir)
    sentences = chats.publish_sentences(spark, data_dir)
    assert_same_rows(republished_totals, totals)
    assert_same_rows(sentences, [*annotated, *table(data_dir, "parsed_sentences")])
    text_cols = [
        f"{name} CLOB" for name in ("trans_id", "agent_or_user", "name", "chat")
    ]
    assert get_declared_columns(spark, url, "turns") == [
        *text_cols,
        "turn_id BIGINT",
        "reply_to BIGINT",
    ]
    assert len(get_declared_columns(spark, url, "sentences")) == 10
