"""Tests for keyed table I/O, atomic publishing and reading archives of any size.

All chats and corrupt files are synthetic.
"""

import random
import tarfile
import tracemalloc
from contextlib import closing
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from chatlens.sources import archives, database, deliveries, tables
from chatlens.sources.database import Database, KeyedChange
from chatlens.sources.deliveries import INLINE_SETTING, Delivery
from chatlens.sources.tables import KeyedTable, create_small_table
from tests.awkward_rows import TRANSCRIPT_LINE
from tests.support import assert_same_rows, rows_of, table, write_files

PAIRS = "name string, amount int"
# Vectored reads bypass the file system's statistics, and its read-ahead would inflate them.
EXACT_IO_METRICS_CONF = {
    "parquet.hadoop.vectored.io.enabled": "false",
    "fs.file.impl.disable.cache": "true",
    "io.file.buffer.size": "512",
}


def get_bytes_read(spark):
    """Return the total number of bytes Spark has read from local files so far."""
    statistics = spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    return statistics.get("file").getLong("bytesRead")


def get_parquet_size(folder):
    return sum(path.stat().st_size for path in Path(folder).rglob("*.parquet"))


def make_transcripts_df(spark, ids, batch_no):
    """Build transcripts whose chat text is 512 bytes of hash output, so it compresses poorly."""
    text = F.concat(
        *(F.sha2(F.concat("id", F.lit(f"{batch_no}-{n}")), 512) for n in range(4))
    )
    df = ids.selectExpr(
        "string(id) id", "timestamp(null) chat_date", "'Pets' department"
    )
    return df.withColumns(
        {"agent": F.lit("Sam"), "chat": text, "batch_no": F.lit(batch_no)}
    )


def test_multi_key_read_skips_row_groups_using_bloom_filters(
    spark, tmp_path, settings, monkeypatch
):
    settings(EXACT_IO_METRICS_CONF)
    monkeypatch.setitem(tables._SKIPPABLE_FILES, "parquet.block.size", 2**16)
    monkeypatch.setattr(tables, "_ROW_GROUP_BYTES", 2**16)
    monkeypatch.setattr(tables, "_MAX_PAGE_KEYS", 0)
    full_df, lookup_df = (
        make_transcripts_df(spark, spark.range(0, 30_000, step), 1)
        for step in (1, 1_500)
    )
    keyed_table = KeyedTable(
        spark, str(tmp_path), "id string, chat string", "id", n_buckets=2
    )
    keyed_table.replace(full_df)
    bytes_before = get_bytes_read(spark)
    assert_same_rows(keyed_table.read(keys=lookup_df), lookup_df.select("id", "chat"))
    assert get_bytes_read(spark) - bytes_before < 0.4 * get_parquet_size(tmp_path)
    monkeypatch.setattr(tables, "_MAX_ROW_GROUP_KEYS", 3)
    assert_same_rows(keyed_table.read(keys=lookup_df), lookup_df.select("id", "chat"))


def test_small_updates_are_merged_without_full_table_rewrite(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), PAIRS, "name", max_changes=2, n_buckets=2
    )
    full_df = spark.range(20_000).selectExpr("string(id) AS name", "0 AS amount")
    keyed_table.replace(full_df)
    expected = dict(rows_of(full_df))
    rng = random.Random(0)
    for amount in range(1, 9):
        *updated_keys, deleted_key = rng.sample([None, *"012345"], 3)
        rows = [(name, amount) for name in updated_keys]
        for _ in range(1 + amount % 2):
            deletes_df = create_small_table(spark, [(deleted_key,)], "name string")
            keyed_table.replace(
                create_small_table(spark, rows, PAIRS), deletes_df, version=amount
            )
        expected.update(rows)
        expected.pop(deleted_key, None)
    assert_same_rows(keyed_table.read(), expected.items())
    assert len(list(tmp_path.glob("*-snapshot"))) == 1 and list(
        tmp_path.glob("*-since-*")
    )
    lookup_df = create_small_table(spark, zip([None, *"012345"]), "name string")
    expected_matches = [row for row in expected.items() if row[0] in (None, *"012345")]
    assert_same_rows(keyed_table.read(keys=lookup_df), expected_matches)

    for _ in range(3):
        keyed_table.replace(full_df)
    assert len(list(tmp_path.glob("*-snapshot"))) > 1
    assert_same_rows(keyed_table.read(), {**expected, **dict(rows_of(full_df))}.items())


def list_table_names(spark, url):
    with closing(spark._jvm.java.sql.DriverManager.getConnection(url)) as conn:
        result_set = conn.getMetaData().getTables(None, "APP", "%", None)
        names = set()
        while result_set.next():
            names.add(result_set.getString("TABLE_NAME"))
        return names


@pytest.mark.parametrize("failure", ["computing", "loading", "swapping"])
def test_failed_publish_preserves_existing_tables(spark, monkeypatch, failure):
    db = Database.from_session(spark)
    old_df, new_df = (
        create_small_table(spark, [(name, 1)], PAIRS) for name in ("old", "new")
    )
    db.publish({"one": old_df, "other": old_df})
    other_df = new_df
    original_rename = Database._rename

    def rename_with_missing_table(db, session, pairs):
        original_rename(db, session, [*pairs, ("absent", "elsewhere")])

    if failure == "computing":
        other_df = spark.range(1).selectExpr("'new' AS name", "int(1 / id) AS amount")
    elif failure == "loading":
        monkeypatch.setattr(Database, "_append", lambda *_: None)
    else:
        monkeypatch.setattr(Database, "_rename", rename_with_missing_table)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO|does not hold|does not exist"):
        db.publish({"one": new_df, "other": other_df})
    assert list_table_names(spark, db.url) == {"ONE", "OTHER"}
    for name in ("one", "other"):
        assert_same_rows(db.read(spark, name, PAIRS, "name"), old_df)


def test_task_retry_does_not_duplicate_rows(spark, monkeypatch):
    original_append, row_counts = Database._append, []

    def append_with_task_retry(db, name, df):
        original_append(db, name, df)
        if not row_counts:
            original_append(db, name, df.filter(F.col(database._PARTITION_COLUMN) == 1))
        row_counts.append(df.count())

    monkeypatch.setattr(Database, "_append", append_with_task_retry)
    db = Database.from_session(spark)
    df = spark.range(0, 90, 1, 3).selectExpr("string(id % 7) AS name", "1 AS amount")
    db.replace("pairs", df)
    assert row_counts == [90, 30]
    assert_same_rows(db.read(spark, "pairs", PAIRS, "name"), df)


def test_update_replaces_only_matching_keys_and_is_atomic_across_tables(spark):
    def make_change(*rows, cleared=None):
        return KeyedChange(
            "name", create_small_table(spark, rows, PAIRS).coalesce(1), cleared
        )

    db = Database.from_session(spark)
    long_key = "k" * 40_000
    unchanged_rows = [("a ", 1), ("A", 1), ("null", 1), (f"{long_key}!", 1)]
    db.update(
        {
            "pairs": make_change(
                *unchanged_rows, ("a", 1), ("a", 1), (None, 1), (long_key, 1)
            )
        }
    )
    db._execute(spark, "CREATE VIEW seen AS SELECT * FROM pairs")
    new_rows = [("a", 2), (None, 2), ("b", 2), ("b", 2)]
    for _ in range(2):
        db.update(
            {"pairs": make_change(*new_rows, cleared=make_change((long_key, 0)).rows)}
        )
    with pytest.raises(Exception, match="not updatable"):
        db.update({"pairs": make_change(("a", 3)), "seen": make_change(("b", 3))})
    assert_same_rows(db.read(spark, "seen", PAIRS, "name"), unchanged_rows + new_rows)
    assert list_table_names(spark, db.url) == {"PAIRS", "SEEN"}


def test_streamed_and_inline_reads_match(spark, data_dir, tmp_path, settings):
    folder = write_files(table(data_dir, "transcript_archives"), tmp_path / "in put")
    delivery = Delivery.at(spark, folder)
    lines = rows_of(archives.read_archive_lines(delivery))
    digests = rows_of(delivery.digests())
    assert {row.fault for row in lines} == {
        None,
        "unreadable_archive",
        "missing_member",
    }
    settings({INLINE_SETTING: "0", "spark.sql.sources.binaryFile.maxLength": "0"})
    assert_same_rows(archives.read_archive_lines(delivery), lines)
    assert_same_rows(delivery.digests(), digests)


def test_large_file_digest_covers_every_byte_range(
    spark, tmp_path, settings, monkeypatch
):
    settings({INLINE_SETTING: "0"})
    monkeypatch.setattr(deliveries, "_RANGE_BYTES", 2**20)
    chunk_a, chunk_b = b"a" * 2**20, b"b" * 2**20
    files = {
        "first": chunk_a + chunk_b + b"c",
        "same": chunk_a + chunk_b + b"c",
        "swapped": chunk_b + chunk_a + b"c",
    }
    for name, content in {**files, "tail": chunk_a + chunk_b + b"d"}.items():
        (tmp_path / name).write_bytes(content)
    digests = dict(rows_of(Delivery.at(spark, str(tmp_path)).digests()))
    assert digests["first"] == digests["same"] and len(set(digests.values())) == 3


def test_archive_extraction_uses_bounded_memory(tmp_path):
    def measure_peak_bytes(n_lines):
        (tmp_path / "big.tsv").write_bytes((TRANSCRIPT_LINE * 10 + b"\n") * n_lines)
        with tarfile.open(tmp_path / "big.tsv.tar.gz", "w:gz", compresslevel=0) as tar:
            tar.add(tmp_path / "big.tsv", "big.tsv")
        name = "big.tsv.tar.gz"
        row = {
            "file_name": [name],
            "path": [f"file:{tmp_path}/{name}"],
            "content": [None],
        }
        tracemalloc.start()
        assert (
            sum(map(len, archives._unpack_batches([pa.record_batch(row)]))) == n_lines
        )
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak

    assert measure_peak_bytes(100_000) < 1.1 * measure_peak_bytes(15_000) < 24 * 2**20
