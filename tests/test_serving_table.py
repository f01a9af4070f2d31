"""Tests for serving table loads, migrations, retention and compaction."""

import re
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from jobtide.functions.times import DAY_MS, HOUR_MS
from jobtide.plans import dashboard, maintenance
from jobtide.plans.cleanse import cleanse, cleansed_messages
from jobtide.schemas import SERVING_SCHEMA
from jobtide.sources import storage
from jobtide.sources.serving_table import ServingTable
from jobtide.sources.topics import FolderTopic
from jobtide.streaming.loading import Retention, start_serving_load
from jobtide.streaming.runner import await_all
from tests.support import (
    START,
    START_MS,
    simulate_crash_before_commit,
    make_message,
    make_messages_df,
    get_executed_plan,
    make_posting,
    make_postings_df,
    collect_sorted_rows,
)


@pytest.fixture
def table(spark, folder) -> ServingTable:
    serving_table = ServingTable.in_folder(spark, f"{folder}/serving data")
    serving_table.create()
    return serving_table


def listed_at(spark, timestamps):
    rows = [
        make_posting(index, timestamp_iso=ts) for index, ts in enumerate(timestamps)
    ]
    return cleanse(make_postings_df(spark, rows))


def read_times_by_file(folder: str) -> dict[Path, list]:
    """Read the listing timestamps from each Parquet file, bypassing Spark."""
    files = Path(folder).rglob("listing_date=*/*/*.parquet")
    return {
        file: pq.ParquetFile(file).read()["timestamp_iso"].to_pylist() for file in files
    }


def count_stored_times(folder: str) -> Counter:
    return Counter(
        ts for timestamps in read_times_by_file(folder).values() for ts in timestamps
    )


def fail(*_):
    raise ConnectionError("made-up failure")


def test_append_is_idempotent_per_load_id(spark, folder, table, monkeypatch):
    df = listed_at(spark, [START_MS, START_MS, None])
    table.append(df)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(storage, "remember", fail)
        table.append(df, "load-1")
    for _ in range(2):
        maintenance.compact(table)
        table.append(df, "load-1")
        assert table.read().count() == 6
    assert count_stored_times(folder) == {START_MS: 4, None: 2}


def test_stream_resumes_from_checkpoint_and_reloads_after_migration(
    spark, folder, table
):
    topic = FolderTopic(f"{folder}/topic")
    for offset in (1, 2):
        topic.publish(
            cleansed_messages(
                make_messages_df(spark, [make_message(offset, {"list_id": offset})])
            )
        )
        await_all(start_serving_load(topic, table))
        assert spark.table(table.name).count() == offset
    table.recreate()
    assert read_times_by_file(folder) == {}
    await_all(start_serving_load(topic, table))
    assert collect_sorted_rows(table.read(), "list_id", "region") == [
        ("1", None),
        ("2", None),
    ]


def test_sql_view_matches_serving_schema(spark, table):
    table.append(listed_at(spark, [START_MS]))
    assert (
        dashboard.run_sql(table.read(), "SELECT * FROM job_postings").schema
        == SERVING_SCHEMA
    )


def test_time_range_query_prunes_date_partitions(spark, table):
    table.append(listed_at(spark, [START_MS - 1, START_MS, START_MS + DAY_MS, None]))
    statement = "SELECT timestamp_iso FROM job_postings"
    by_range_df = dashboard.query_table(table, statement, START_MS, START_MS + DAY_MS)
    by_date_df = dashboard.query_table(
        table, f"{statement}_by_date WHERE listing_date = '2024-01-10'"
    )
    for result_df in (by_range_df, by_date_df):
        assert collect_sorted_rows(result_df) == [(START_MS,)]
        assert re.search(
            r"PartitionFilters: \[[^]]*listing_date", get_executed_plan(result_df)
        )


def test_loader_applies_retention_and_compaction_across_restarts_and_replays(
    spark, folder, table
):
    topic = FolderTopic(f"{folder}/topic")
    retention = Retention(days=2, clock=F.col("sent_at"), slack=timedelta(0))
    future_ms = START_MS + 9 * DAY_MS
    noon_ms = START_MS + 12 * HOUR_MS
    batches = [
        (0, [START_MS, noon_ms, future_ms, None, 0], [START_MS, noon_ms, future_ms]),
        (2.5, [future_ms, noon_ms - 1], [noon_ms, future_ms, future_ms]),
        (1, [future_ms, START_MS], [noon_ms, future_ms, future_ms, future_ms]),
        (5, [future_ms], [future_ms] * 4),
    ]
    for days, timestamps, expected in batches:
        sent_at = START + timedelta(days=days)
        messages = [
            make_message(0, {"timestamp_iso": ts}, sent_at=sent_at) for ts in timestamps
        ]
        topic.publish(cleansed_messages(make_messages_df(spark, messages)))
        query = start_serving_load(
            topic, table, retention=retention, max_loads_per_date=2
        )
        simulate_crash_before_commit(query, folder)
        assert count_stored_times(folder) == Counter(expected)
        assert table.read().count() == spark.table(table.name).count() == len(expected)
    assert len(read_times_by_file(folder)) <= 2


def test_added_dimensions_default_to_null(spark, table):
    table.append(listed_at(spark, [1]))
    for _ in range(2):
        table.add_dimensions(["shift"])
    table.append(listed_at(spark, [2]).withColumn("shift", F.lit("night")))
    table.append(listed_at(spark, [3]))
    maintenance.compact(table)
    for df in (table.read(), spark.table(table.name)):
        assert collect_sorted_rows(df, "timestamp_iso", "shift") == [
            (1, None),
            (2, "night"),
            (3, None),
        ]
    with pytest.raises(ValueError):
        table.add_dimensions(["region"])


def test_drop_is_idempotent(table):
    table.drop()
    table.drop()
    assert not table.exists()
    with pytest.raises(ValueError, match="no table"):
        dashboard.query_table(table, "SELECT * FROM job_postings")


def test_drop_rejects_non_serving_table(spark, table):
    other_table_name = f"{table.name}_of_others"
    spark.range(1).write.saveAsTable(other_table_name)
    with pytest.raises(ValueError, match="not a serving table"):
        ServingTable(spark, other_table_name).drop()
    assert spark.table(other_table_name).count() == 1


def test_externally_written_files_are_read_only(spark, folder):
    external_path = f"{folder}/job_postings/listing_date=2024-01-10/load_id=earlier"
    listed_at(spark, [START_MS]).to(SERVING_SCHEMA).write.parquet(external_path)
    table = ServingTable.in_folder(spark, folder)
    assert table.read().count() == 1
    destructive_ops = (
        ServingTable.recreate,
        maintenance.compact,
        lambda t: maintenance.expire(t, START),
    )
    for operation in destructive_ops:
        with pytest.raises(ValueError, match="not a serving table"):
            operation(table)
    with pytest.raises(ValueError, match="other data"):
        ServingTable.in_folder(spark, external_path)
    assert count_stored_times(folder) == {START_MS: 1}


def test_expire_deletes_only_expired_rows_from_storage(spark, folder, table):
    cutoff = START_MS + 5 * HOUR_MS
    retained_times = [cutoff, cutoff, cutoff + DAY_MS, 2**63 - 1]
    table.append(
        listed_at(spark, [*retained_times, cutoff - 1, START_MS - 1, 0, -1, None])
    )
    assert collect_sorted_rows(table.read(since_ms=cutoff), "timestamp_iso") == [
        (ts,) for ts in retained_times
    ]
    assert "PartitionFilters: [(isnull(listing_date" in get_executed_plan(
        table.read(since_ms=cutoff)
    )

    as_of = START + timedelta(days=3, hours=5)
    maintenance.expire(table, as_of, days=3)
    assert count_stored_times(folder) == Counter(retained_times)
    times_by_file = read_times_by_file(folder)
    maintenance.expire(table, as_of, days=3)
    assert read_times_by_file(folder) == times_by_file
    table.append(listed_at(spark, [0]))
    assert table.read().count() == len(retained_times) + 1


@pytest.mark.parametrize("interrupted_at", [None, "_insert", "_commit", "_remove"])
def test_compaction_minimizes_file_count(
    spark, folder, table, monkeypatch, interrupted_at
):
    for size in (3, 12, 4, 4):
        table.append(listed_at(spark, [START_MS] * size + [None]))
    original_rows = collect_sorted_rows(table.read())
    if interrupted_at:
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(
                ServingTable, interrupted_at, lambda *args, **_: args[1] == [] or fail()
            )
            maintenance.compact(table, rows_per_file=5)
        assert collect_sorted_rows(table.read()) == original_rows

    maintenance.compact(table, rows_per_file=5)
    times_by_file = read_times_by_file(folder)
    assert sorted(map(len, times_by_file.values())) == [3, 4, 5, 5, 5, 5]
    assert collect_sorted_rows(table.read()) == original_rows
    maintenance.compact(table, rows_per_file=5)
    assert read_times_by_file(folder) == times_by_file


def test_backfill_inserts_each_missing_version_once(spark, table):
    table.append(listed_at(spark, [START_MS]))
    versions = [(0, START_MS), (0, 5), (0, 5), (None, 5), (1, None)]
    messages = [
        make_message(n, {"list_id": list_id, "timestamp_iso": ts})
        for n, (list_id, ts) in enumerate(versions)
    ]
    assert collect_sorted_rows(
        maintenance.backfill(table, make_messages_df(spark, messages)), "msg_offset"
    ) == [(1,)]
    assert (
        collect_sorted_rows(
            maintenance.backfill(table, make_messages_df(spark, messages))
        )
        == []
    )
    assert collect_sorted_rows(table.read(), "list_id", "timestamp_iso") == [
        ("0", 5),
        ("0", START_MS),
    ]
