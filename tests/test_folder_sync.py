"""Tests for syncing tables with an input folder. All chats are synthetic."""

import os

import pytest
from chatlens.plans.chat_tables import SCHEMAS, build_chat_tables
from chatlens.plans.folder_sync import sync_chat_folder
from chatlens.sources.deliveries import Delivery
from chatlens.sources.transcripts import validate_archives
from tests.awkward_rows import UUID, make_archive
from tests.support import assert_same_rows, get_final_plan, rows_of


def make_transcript_line(agent, text="Hello there. Bye."):
    return f"{UUID}\t2024-01-07 14:40:36+00\tPets\t{agent}\t[User (Kim)]# {text}\n".encode()


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def deliver(folder, files):
    for name, content in files.items():
        if content is None:
            (folder / name).unlink()
        else:
            (folder / name).write_bytes(content)


def assert_matches_full_rebuild(spark, tables, folder):
    rebuilt = build_chat_tables(spark, str(folder), f"{folder}-fresh")
    for name in SCHEMAS:
        assert tables.read(name).columns == rebuilt.read(name).columns
        assert_same_rows(tables.read(name), rebuilt.read(name))


def test_large_file_selection_keeps_plan_small_and_skips_other_files(spark, folder):
    deliver(folder, {f"{i}.tsv": make_transcript_line("Sam") for i in range(40)})
    selected_files_df = spark.range(0, 10_000, 2).selectExpr(
        "concat(id, '.tsv') AS file_name"
    )
    delivery = Delivery.at(spark, str(folder)).only(selected_files_df)
    # Delete the unselected files after listing, so any attempt to read them fails.
    deliver(folder, {f"{i}.tsv": None for i in range(1, 40, 2)})
    digests_df = delivery.digests()
    assert {row.file_name for row in rows_of(digests_df)} == {
        f"{n}.tsv" for n in range(0, 40, 2)
    }
    assert len(get_final_plan(digests_df)) < 50_000


def test_small_archives_are_packed_into_few_partitions(spark, folder, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "8m",
            "spark.sql.files.minPartitionNum": "1",
        }
    )
    names = [f"{i}.tsv" for i in range(60)]
    deliver(
        folder,
        {
            f"{name}.tar.gz": make_archive((name, make_transcript_line("Sam")))
            for name in names
        },
    )
    validated_df = validate_archives(Delivery.at(spark, str(folder)))
    assert validated_df.count() == 60 and validated_df.rdd.getNumPartitions() < 15
