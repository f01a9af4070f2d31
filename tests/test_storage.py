"""Tests for shared storage, batch tables and topics."""

import os
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from jobtide.session import settings
from jobtide.sources import storage
from jobtide.sources.batch_tables import AppendTable, KeyedTable
from jobtide.sources.commits import select_parts_to_compact
from jobtide.sources.replay import stream_in_order
from jobtide.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from jobtide.streaming.runner import await_all, start_stream
from tests.support import (
    make_df,
    make_message,
    make_messages_df,
    get_executed_plan,
    collect_sorted_rows,
)

KEY_VALUE_SCHEMA = "key STRING, value INT"


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = storage.materialize(spark.range(3))
    assert collect_sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_exit(spark):
    with storage.scratch_tables(spark) as materialize:
        file, *_ = materialize(spark.range(3)).inputFiles()
        assert storage.exists(spark, file)
    assert not storage.exists(spark, file)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_write_table_rejects_existing_path(spark, folder):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        storage.write_table(spark.range(1), folder)


def test_metadata_file_is_write_once(spark, folder):
    assert [
        storage.remember(spark, f"{folder}/a/note", text) for text in ("é", "x")
    ] == ["é", "é"]


def test_settings_are_restored_on_exit(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["3", "5"]
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_batch_append_is_atomic_and_idempotent(spark, folder):
    table = AppendTable(spark, f"{folder}/t", KEY_VALUE_SCHEMA)
    df = make_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA)
    assert collect_sorted_rows(table.read()) == []
    with pytest.raises(Exception, match="made-up failure"):
        failing_col = F.when(
            F.col("value") == 2, F.raise_error("made-up failure")
        ).otherwise(1)
        table.append(df.repartition(2).withColumn("value", failing_col), "first")
    assert collect_sorted_rows(table.read()) == []
    table.append(df, "first")
    table.append(df, "first")
    assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_append_rejects_path_traversal_in_batch_name(spark, folder):
    with pytest.raises(ValueError):
        AppendTable(spark, folder, KEY_VALUE_SCHEMA).append(
            make_df(spark, [], KEY_VALUE_SCHEMA), "x/../../y"
        )


def test_keyed_table_keeps_latest_row_per_key_across_snapshot(spark, folder):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    assert collect_sorted_rows(table.read()) == []
    for batch_id in range(18):
        updates = {[None, "a", "b"][batch_id % 3]: batch_id, f"own{batch_id}": batch_id}
        table.upsert(
            make_df(spark, updates.items(), KEY_VALUE_SCHEMA).coalesce(1),
            f"b{batch_id}",
        )
        expected |= updates
    table.upsert(make_df(spark, [("a", -1)], KEY_VALUE_SCHEMA), "b3")
    assert dict(collect_sorted_rows(table.read())) == expected
    assert len({os.path.dirname(file) for file in table.read().inputFiles()}) == 2
    keys_df = make_df(
        spark, [(None, 0), (None, 0), ("own1", 0), ("unknown", 0)], KEY_VALUE_SCHEMA
    )
    assert collect_sorted_rows(table.lookup(keys_df)) == [(None, 15), ("own1", 1)]


def test_upsert_avoids_directory_listing_with_long_commit_log(
    spark, folder, monkeypatch
):
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["key"])
    exists_calls = []
    original_exists = storage.exists
    table.upsert(make_df(spark, [("a", 1), ("b", 2)], KEY_VALUE_SCHEMA), "first")
    (first_commit,) = Path(folder, "_commits").glob("commit-*")
    for version in range(1, 17_280):
        first_commit.with_name(f"commit-{version:012}").hardlink_to(first_commit)
    monkeypatch.delattr(storage, "child_names")
    monkeypatch.setattr(
        storage,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    table.upsert(make_df(spark, [("a", 3)], KEY_VALUE_SCHEMA), "next")
    assert len(exists_calls) < 100
    assert first_commit.with_name(f"commit-{17_280:012}").exists()
    assert collect_sorted_rows(table.read()) == [("a", 3), ("b", 2)]
    assert "EqualTo(_bucket" in get_executed_plan(
        table.lookup(make_df(spark, [("a", 0)], KEY_VALUE_SCHEMA))
    )


def test_compaction_selects_only_small_parts():
    assert select_parts_to_compact([900, 40, 3, 1, 1, 1], int, max_parts=5) == [
        3,
        1,
        1,
        1,
    ]
    assert select_parts_to_compact([900, 40, 3], int, max_parts=2) == [40, 3]
    assert select_parts_to_compact([1, 1], int, max_parts=2) == []


def test_missing_topic_raises_and_is_not_created(spark, folder):
    topic = FolderTopic(f"{folder}/mistyped")
    for read_topic in (
        lambda: topic.read(spark),
        lambda: topic.stream(spark, f"{folder}/progress"),
    ):
        with pytest.raises(FileNotFoundError):
            read_topic()
    assert os.listdir(folder) == []


def test_unsorted_table_is_streamed_in_ordered_batches(spark, folder):
    df = spark.range(3_000).select((F.col("id") % 1_000).alias("n")).repartition(4)
    batches = []
    stream_df = stream_in_order(df, "n", f"{folder}/staged")
    await_all(
        start_stream(
            stream_df,
            lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)),
            f"{folder}/p",
        )
    )
    assert len(batches) >= 3 and sum(batches, []) == collect_sorted_rows(df)


@pytest.mark.parametrize(("start", "expected"), [("earliest", [1, 2]), ("latest", [2])])
def test_starting_position_is_ignored_on_restart(spark, folder, start, expected):
    source_topic = FolderTopic(f"{folder}/topic")
    checkpoint_dir = f"{folder}/progress"
    sink_topic = FolderTopic(f"{folder}/copy")
    for offset, position in ((1, start), (2, "latest")):
        source_topic.publish(make_messages_df(spark, [make_message(offset, "{}")]))
        time.sleep(0.01)
        await_all(
            start_stream(
                source_topic.stream(spark, checkpoint_dir, position),
                sink_topic.publish,
                checkpoint_dir,
            )
        )
    assert collect_sorted_rows(sink_topic.read(spark), "msg_offset") == [
        (offset,) for offset in expected
    ]


def test_open_topic_parses_uris():
    assert open_topic("s3a://lake/raw?maxFilesPerTrigger=9") == FolderTopic(
        "s3a://lake/raw", {"maxFilesPerTrigger": "9"}
    )
    topic = open_topic("kafka://a.example:9092,b.example:9092/raw?minPartitions=64")
    assert topic == KafkaTopic(
        "a.example:9092,b.example:9092", "raw", {"minPartitions": "64"}
    )
    common_options = {"kafka.bootstrap.servers": topic.servers, "minPartitions": "64"}
    assert topic.write_options() == common_options | {
        "topic": "raw",
        "kafka.acks": "all",
    }
    assert topic.read_options("latest") == common_options | {
        "subscribe": "raw",
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }


def test_messages_round_trip_through_kafka_record_schema(spark):
    messages_df = make_messages_df(
        spark,
        [make_message(4, b"\xff", b"k") | {"headers": {"run": "é", "none": None}}],
    )
    producer_df = to_kafka(messages_df)
    assert producer_df.dtypes == [
        ("key", "binary"),
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    consumer_df = producer_df.withColumns(
        {
            "offset": F.lit(9),
            "timestamp": F.current_timestamp(),
            "headers": F.concat("headers", "headers"),
        }
    )
    headers = {"source_offset": "4", "run": "é", "none": None}
    assert from_kafka(consumer_df).drop("sent_at").collect() == [
        (9, b"k", b"\xff", headers)
    ]
    assert to_kafka(messages_df.select("msg_value")).collect() == [(None, b"\xff", [])]


def test_bucketed_table_aggregates_without_shuffle_and_is_dropped_on_exit(spark):
    original_tables = spark.catalog.listTables()
    df = spark.range(9).selectExpr("nullif(id % 3, 0) AS key", "id % 2 AS half")
    with pytest.raises(ZeroDivisionError), storage.bucketed_table(
        df, "key", 4, "half"
    ) as bucketed_df:
        counts_df = bucketed_df.groupBy("key").count()
        files = bucketed_df.inputFiles()
        assert "Exchange" not in get_executed_plan(counts_df)
        assert collect_sorted_rows(counts_df) == [(None, 3), (1, 3), (2, 3)]
        raise ZeroDivisionError
    assert files and not any(storage.exists(spark, file) for file in files)
    assert spark.catalog.listTables() == original_tables


def test_split_tables_use_separate_files_and_are_deleted_on_exit(spark):
    df = make_df(spark, [("a", 1), ("b", 2), ("c", None)], KEY_VALUE_SCHEMA).coalesce(1)
    with storage.split_tables(df, F.col("value") > 1) as splits:
        assert [collect_sorted_rows(split_df) for split_df in splits] == [
            [("b", 2)],
            [("a", 1), ("c", None)],
        ]
        files = {
            file
            for split_df in splits
            for (file,) in collect_sorted_rows(split_df.select(F.input_file_name()))
        }
    assert len(files) == 2 and not any(storage.exists(spark, file) for file in files)
