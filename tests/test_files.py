"""Tests for work folders, CSV I/O, JSON document folders and topics."""

import re
from pathlib import Path
from unittest.mock import Mock

import pytest

from sievemill.frames import create_local_df
from sievemill.sources import folders
from sievemill.sources.files import read_csv, read_documents, write_csv
from sievemill.sources.locations import open_topic
from sievemill.sources.topics import FolderTopic, KafkaTopic, kafka_records_to_messages
from tests.support import assert_rows, utc_datetime, get_physical_plan, write_files


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    with folders.temporary_work_folder(spark, "trial") as folder:
        assert Path(folder).parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert folder != folders.new_work_folder(spark, "trial")
        assert folders.materialize(spark.range(3), folder).count() == 3
    assert not folders.exists(spark, folder)


def test_cluster_requires_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_folder(mock_spark)


def test_write_manifest_overwrites_only_previous_manifest(spark, tmp_path):
    folder = write_files(tmp_path, {"notes.txt": "kept"})
    with pytest.raises(FileNotFoundError):
        folders.read_manifest(spark, folder)
    for version in ("a much longer first text", "é"):
        folders.write_manifest(spark, folder, {"version": version})
    assert folders.read_manifest(spark, folder) == {"version": "é"}
    assert "notes.txt" in folders.list_folder(spark, folder)


def test_write_csv_overwrites_and_round_trips_special_characters(spark, tmp_path):
    rows = list(
        enumerate(['say "a,b"', "back\\slash\\", " padded\t", "#note", '"', "null"])
    )
    write_csv(spark.range(5), str(tmp_path))
    write_csv(create_local_df(spark, rows, "at int, text string"), str(tmp_path))
    inferred_df = read_csv(spark, str(tmp_path))
    assert inferred_df.dtypes == [("at", "int"), ("text", "string")]
    assert_rows(inferred_df, rows)


def test_read_documents_returns_one_row_per_json_file(spark, tmp_path):
    expected = {
        "two lines.json": "{\r\n}",
        "empty.json": "",
        "50%+é.json": "1",
        "_b é.json": "é",
        ".c.json": "",
    }
    folder = write_files(
        tmp_path, expected | {"upper.JSON": "1", "old.json.bak": "1", "_SUCCESS": ""}
    )
    assert_rows(read_documents(spark, folder), list(expected.items()))


def test_read_documents_finds_empty_files_without_collecting_file_names(
    spark, tmp_path, monkeypatch
):
    expected = {f"{i}.json": "{}" if i % 9 else "" for i in range(40)} | {
        "no 5%+é,[a].json": "",
        "%41.json": "",
    }
    monkeypatch.setattr(
        type(spark.range(0)),
        "inputFiles",
        Mock(side_effect=AssertionError("names came to Python")),
    )
    documents_df = read_documents(
        spark, write_files(tmp_path, expected | {"empty.txt": ""})
    )
    assert not re.search("LocalTable|Broadcast", get_physical_plan(documents_df))
    assert_rows(documents_df, list(expected.items()))


def test_read_documents_uses_plain_scan_and_reports_hidden_files_over_size_limit(
    spark, tmp_path, monkeypatch
):
    documents_df = read_documents(spark, write_files(tmp_path, {"a.json": "1"}))
    assert not re.search("Join|Union|LocalTable", get_physical_plan(documents_df))
    monkeypatch.setattr("sievemill.sources.files.MAX_HIDDEN_BYTES", 1)
    with pytest.raises(ValueError, match=r"_b\.json"):
        read_documents(spark, write_files(tmp_path, {"_b.json": "{}"}))


def test_folder_topic_assigns_unique_ids_to_duplicate_messages(spark, tmp_path):
    # The last line is corrupted on purpose.
    topic = FolderTopic(write_files(tmp_path, {"a": b"{}\n{}\n\n\xff\r\n", "b": b"{}"}))
    assert_rows(
        topic.read(spark).select("payload"), [(b"{}",)] * 3 + [(b"",), (b"\xff\r",)]
    )
    assert topic.read(spark).select("message_id").distinct().count() == 5


def test_open_topic_resolves_kafka_urls_and_folder_paths():
    assert open_topic("kafka://a:9092,b:9092/runs") == KafkaTopic(
        "a:9092,b:9092", "runs"
    )
    assert open_topic("some/folder") == FolderTopic("some/folder")
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        open_topic("kafka://a:9092")


def test_kafka_message_ids_are_unique_across_partitions(spark):
    timestamp = utc_datetime("2026-03-01")
    schema = "partition int, offset bigint, timestamp timestamp, value binary"
    records_df = create_local_df(
        spark, [(0, 7, timestamp, b"a"), (1, 7, timestamp, None)], schema
    )
    assert_rows(
        kafka_records_to_messages(records_df),
        [(7, timestamp, b"a"), (2**48 + 7, timestamp, None)],
    )
