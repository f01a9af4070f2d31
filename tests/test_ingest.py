"""Tests for ingesting chunk files into the raw topic. The corrupt files are synthetic."""

import json
import os
from datetime import datetime
from pathlib import Path

import pytest

from jobtide.flow import run_pipeline
from jobtide.plans import chunks, ingest
from jobtide.session import settings
from jobtide.sources.chunk_folders import ChunkFolder
from jobtide.sources.topics import FolderTopic
from jobtide.streaming.loading import outcome_table, start_ingesting_folder
from jobtide.streaming.runner import await_all
from tests.support import (
    ad,
    make_chunk_file,
    make_chunk_files_df,
    page,
    make_pages_df,
    collect_sorted_rows,
    run_and_count_jobs,
)

OLD_TIMESTAMP = datetime(2020, 1, 1).timestamp()


def write_files(root: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    return str(root)


def read_published_messages(spark, topic: FolderTopic) -> list[tuple]:
    return [
        (key, json.loads(v))
        for key, v in collect_sorted_rows(topic.read(spark), "msg_key", "msg_value")
    ]


def test_ingest_folder_maps_columns_by_name_and_skips_invalid_files(spark, tmp_path):
    folder = write_files(
        tmp_path / "chunk files",
        {
            "a/jobs_001.csv": '\ufefflist_id,min_salary,note,region\r\n7.0,12000000.0,"x,""y""",NA',
            "b/c/jobs_001.csv": "timestamp_iso,subject,Region,gap\n2024-01-15T15:30:00, Cần ,1.0\n",
            "b/jobs_002.csv": "",
            "b/jobs_003.csv": 'list_id\n"8',
            "b/old_jobs_004.csv": "list_id\n9",
        },
    )
    topic = FolderTopic(str(tmp_path / "topic"))
    outcomes_df = ingest.ingest_folder(
        spark, folder, topic, "Asia/Bangkok", datetime(2024, 1, 31)
    )

    assert [
        (Path(path).name, *rest) for path, *rest in collect_sorted_rows(outcomes_df)
    ] == [
        ("a", "jobs_001.csv", "ok", 1),
        ("b", "jobs_002.csv", "empty", 0),
        ("b", "jobs_003.csv", "malformed", 0),
        ("c", "jobs_001.csv", "ok", 1),
    ]
    nulls = dict.fromkeys(ingest.POSTING_FIELDS)
    unkeyed = {
        "subject": " Cần ",
        "Region": "1.0",
        "gap": None,
        "timestamp_iso": 1705307400000,
    }
    keyed = {
        "list_id": "7",
        "min_salary": 12e6,
        "note": 'x,"y"',
        "timestamp_iso": 1706659200000,
    }
    assert read_published_messages(spark, topic) == [
        (None, nulls | unkeyed),
        (b"7", nulls | keyed),
    ]


def test_oversized_file_is_split_across_tasks_without_data_loss(spark, folder):
    ids = [str(number) for number in range(9_001)]
    files = [make_chunk_file(1, "jobs_1.csv", "\n".join(["list_id", *ids]))]
    files += [
        make_chunk_file(1, "jobs_2.csv", "list_id\nsmall"),
        make_chunk_file(1, "jobs_3.csv", None),
    ]
    topic = FolderTopic(f"{folder}/topic")
    ingest.ingest_files(make_chunk_files_df(spark, files), topic)
    messages_df = topic.read(spark)
    assert collect_sorted_rows(messages_df, "msg_key") == sorted(
        (key.encode(),) for key in [*ids, "small"]
    )
    assert messages_df.select("_metadata.file_path").distinct().count() > 3


def test_pipeline_skips_scan_for_oversized_chunks(spark, folder, monkeypatch):
    original_in_slices = chunks.in_slices
    job_counts = []

    def in_slices_spy(*args):
        result, job_count = run_and_count_jobs(spark, lambda: original_in_slices(*args))
        job_counts.append(job_count)
        return result

    monkeypatch.setattr(chunks, "in_slices", in_slices_spy)
    table = run_pipeline(
        make_pages_df(spark, [page(1, 1, [ad(1), ad(1), ad(None)])]), folder
    )
    assert (collect_sorted_rows(table.read(), "list_id"), job_counts) == (
        [(None,), ("1",), ("1",)],
        [0],
    )


@pytest.mark.parametrize("longest", [None, 1, 10_000])
def test_file_length_hint_does_not_affect_messages(spark, folder, longest):
    contents = [
        None,
        "",
        'list_id\n"1',
        "list_id\n1\n1",
        "list_id\n1\n1",
        "list_id\nNA",
    ]
    files_df = make_chunk_files_df(
        spark, [make_chunk_file(None, "jobs_1.csv", content) for content in contents]
    )
    ingest.ingest_files(files_df, FolderTopic(folder), longest=longest)
    assert collect_sorted_rows(FolderTopic(folder).read(spark), "msg_key") == [
        (None,),
        *[(b"1",)] * 4,
    ]


def test_ingest_folder_succeeds_with_no_matching_files(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for folder in (
        write_files(tmp_path / "in", {"notes.txt": "x"}),
        str(tmp_path / "absent"),
    ):
        assert collect_sorted_rows(ingest.ingest_folder(spark, folder, topic)) == []
    assert read_published_messages(spark, topic) == []


def test_file_deleted_after_listing_is_reported_as_missing(
    spark, tmp_path, monkeypatch
):
    folder = write_files(
        tmp_path / "in", {"jobs_1.csv": "list_id\n1", "jobs_2.csv": "list_id\n2"}
    )
    original_ingest_files = ingest.ingest_files

    def delete_file_then_ingest(*args):
        (tmp_path / "in/jobs_1.csv").unlink()
        return original_ingest_files(*args)

    monkeypatch.setattr(ingest, "ingest_files", delete_file_then_ingest)
    outcomes_df = ingest.ingest_folder(
        spark, folder, FolderTopic(str(tmp_path / "topic"))
    )
    statuses = dict(collect_sorted_rows(outcomes_df, "file_name", "status"))
    assert statuses == {"jobs_1.csv": "missing", "jobs_2.csv": "ok"}


def test_json_recovery_matches_csv_output_and_reports_unrecoverable_chunks(
    spark, folder
):
    valid_csv = "list_id,region,min_salary,note\n200000407.0,NA,1.35e7,\n"
    json_copy = (
        '[{"list_id":200000407.0,"region":"NA","min_salary":1.35e7,"note":null}]'
    )
    files = [
        *[
            make_chunk_file(1, "jobs_1.csv", valid_csv),
            make_chunk_file(1, "jobs_1.json", json_copy),
        ],
        *[
            make_chunk_file(1, "jobs_2.csv", "a\n1,2"),
            make_chunk_file(1, "jobs_2.json", json_copy),
        ],
        *[
            make_chunk_file(1, "jobs_3.csv", None),
            make_chunk_file(1, "jobs_3.json", json_copy[:-1]),
        ],
        *[
            make_chunk_file(1, "jobs_4.csv", ""),
            make_chunk_file(2, "jobs_1.json", "[1]"),
        ],
    ]
    files = make_chunk_files_df(spark, files)
    now = datetime(2024, 1, 31)
    csv_topic = FolderTopic(f"{folder}/csv")
    json_topic = FolderTopic(f"{folder}/json")
    ingest.ingest_files(files, csv_topic, now=now)
    unrecoverable_df = ingest.recover_from_json(files, json_topic, now=now)

    assert (
        read_published_messages(spark, json_topic)
        == read_published_messages(spark, csv_topic)
        != []
    )
    assert collect_sorted_rows(unrecoverable_df) == [
        (1, "jobs_3", "missing", "unreadable"),
        (1, "jobs_4", "empty", "absent"),
        (2, "jobs_1", "absent", "unreadable"),
    ]


def test_streaming_ingest_publishes_each_file_once_and_records_every_outcome(
    spark, tmp_path
):
    topic = FolderTopic(str(tmp_path / "topic"))
    outcomes = outcome_table(spark, str(tmp_path / "outcomes"))
    text = "list_id\n1\n"
    invalid_checksum = "crc\0\0\0\2\0made"
    batches = [
        {"a/jobs_1.csv": text},
        {"b/jobs_1.csv": text, "b/jobs_2.csv": ""},
        {"b/jobs_3.csv": ""},
        {"b/jobs_4.csv": text, "b/.jobs_4.csv.crc": invalid_checksum},
        {},
    ]
    for new_files in batches:
        source = ChunkFolder(spark, write_files(tmp_path / "in + out", new_files))
        for name in new_files.keys() & {"b/jobs_1.csv"}:
            os.utime(Path(source.path, name), (OLD_TIMESTAMP, OLD_TIMESTAMP))
        with settings(spark, {"spark.sql.streaming.fileSource.log.compactInterval": 2}):
            await_all(
                start_ingesting_folder(
                    source, topic, outcomes, str(tmp_path / "progress")
                )
            )
    assert collect_sorted_rows(topic.read(spark), "msg_key") == [(b"1",), (b"1",)]
    statuses = [
        status
        for _, status in collect_sorted_rows(outcomes.read(), "file_name", "status")
    ]
    assert statuses == ["ok", "ok", "empty", "empty", "unreadable"]


def test_files_with_other_extensions_are_not_opened(spark, tmp_path):
    files = {"jobs_1.csv": "list_id\n1", "jobs_1.json": "[]"}
    files[".jobs_1.json.crc"] = "crc\0\0\0\2\0made"
    folder = ChunkFolder(spark, write_files(tmp_path / "in", files), extension="csv")
    assert collect_sorted_rows(folder.read(), "file_name", "content") == [
        ("jobs_1.csv", b"list_id\n1")
    ]
    assert (
        collect_sorted_rows(
            ChunkFolder(spark, str(tmp_path / "absent"), extension="csv").read()
        )
        == []
    )
