"""Tests for streaming across micro-batches, restarts and replays. Malformed messages are synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from jobtide.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from jobtide.plans.cleanse import decode_cleansed
from jobtide.schemas import POSTING_SCHEMA
from jobtide.session import expected_cores
from jobtide.sources.batch_tables import AppendTable
from jobtide.sources.storage import unique_name
from jobtide.sources.tables import MESSAGES, POSTINGS
from jobtide.sources.topics import FolderTopic
from jobtide.streaming import cleansing, monitors
from jobtide.streaming.bursts import BurstDetector
from jobtide.streaming.pay import PayChangeDetector
from jobtide.streaming.resends import start_deduplicating
from jobtide.streaming.runner import await_all, start_stream
from jobtide.streaming.unanswered import ArrivalMonitor
from tests.support import (
    START,
    START_MS,
    make_arrow_table,
    simulate_crash_before_commit,
    make_message,
    salary_fields,
    make_posting,
    collect_sorted_rows,
)


@pytest.fixture
def deliver(spark, folder):
    """Provide a function that appends a Parquet file to an input table and returns its stream."""

    def append_and_stream(table, rows):
        path = Path(table.path(folder))
        path.mkdir(exist_ok=True)
        if rows:
            pq.write_table(
                make_arrow_table(rows, table.schema), path / f"{unique_name()}.parquet"
            )
        return table.stream(spark, folder)

    return append_and_stream


def test_cleansing_is_exactly_once_across_replays(spark, folder, deliver):
    raw_topic = FolderTopic(MESSAGES.path(folder))
    cleansed_topic = FolderTopic(f"{folder}/cleansed")
    counts_table = monitors.throughput_table(spark, f"{folder}/counts")
    payload = {"list_id": 7, "min_salary": 2e7, "max_salary": 3e7}
    stream_df = deliver(MESSAGES, [make_message(1, payload), make_message(2, "oops")])
    simulate_crash_before_commit(
        cleansing.start_cleansing(stream_df, cleansed_topic, f"{folder}/progress"),
        folder,
    )
    initial_files = cleansed_topic.read(spark).inputFiles()

    for batch in ([make_message(3, payload, b"7")], []):
        deliver(MESSAGES, batch)
        cleansing.run_cleansing(
            spark,
            raw_topic,
            cleansed_topic,
            f"{folder}/progress",
            report=counts_table.upsert,
        )
    result_df = decode_cleansed(cleansed_topic.read(spark))
    assert collect_sorted_rows(
        result_df, "msg_offset", "msg_key", "list_id", "salary_tier"
    ) == [
        (1, None, "7", "Senior"),
        (2, None, None, "Entry"),
        (3, None, "7", "Senior"),
    ]
    assert set(initial_files) < set(cleansed_topic.read(spark).inputFiles())
    assert (
        sum(
            count
            for (count,) in collect_sorted_rows(
                counts_table.read(), "processed_records"
            )
        )
        == 3
    )


@pytest.mark.parametrize("failing", ["publish", "report"])
def test_failure_in_either_sink_stops_all_queries(
    spark, folder, deliver, monkeypatch, failing
):
    def fail(*_):
        raise ConnectionError("made-up failure")

    if failing == "publish":
        monkeypatch.setattr(FolderTopic, "publish", fail)
    deliver(MESSAGES, [make_message(1, {})])
    topics = FolderTopic(MESSAGES.path(folder)), FolderTopic(f"{folder}/cleansed")
    report = fail if failing == "report" else None
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        cleansing.run_cleansing(
            spark, *topics, f"{folder}/p", report=report, interval="1 second"
        )
    assert spark.streams.active == []


def test_each_message_is_quarantined_or_cleansed_exactly_once(spark, folder, deliver):
    topics = FolderTopic(f"{folder}/cleansed"), FolderTopic(f"{folder}/quarantine")
    batches = [
        [make_message(1, {"min_salary": None}), make_message(2, b"\xff", b"key")],
        [
            make_message(3, '{"max_salary": "NaN", "timestamp_iso": 7.0}'),
            make_message(4, {}),
        ],
    ]
    for batch in batches:
        query = cleansing.start_validating(
            deliver(MESSAGES, batch), *topics, f"{folder}/progress"
        )
        simulate_crash_before_commit(query, folder)
    assert collect_sorted_rows(topics[0].read(spark), "msg_offset") == [(1,), (4,)]
    quarantined_df = topics[1].read(spark)
    assert collect_sorted_rows(
        quarantined_df, "msg_offset", "msg_key", "msg_value", "headers.reason"
    ) == [
        (2, b"key", b"\xff", "malformed"),
        (3, None, batches[1][0]["msg_value"], "bad_salary"),
    ]


def test_throughput_reports_running_totals_for_updated_windows_only(folder, deliver):
    reports = []

    def capture_report(batch_df, _):
        counts = collect_sorted_rows(batch_df, "window_start", "processed_records")
        reports.append(
            [((start - START).total_seconds(), count) for start, count in counts]
        )

    for seconds in ([0, 4.999], [5, 900_000], [1, 2]):
        batch = [
            make_message(0, None, sent_at=START + timedelta(seconds=s)) for s in seconds
        ]
        counts_df = monitors.throughput_counts(
            deliver(MESSAGES, batch), time=F.col("sent_at")
        )
        await_all(start_stream(counts_df, capture_report, f"{folder}/progress"))
    assert reports == [[(0, 2)], [(5, 1), (900_000, 1)], [(0, 4)]]


def test_throughput_windows_default_to_processing_time(folder, deliver):
    messages_df = deliver(MESSAGES, [make_message(1, None), make_message(2, None)])
    started_at = datetime.now(UTC)
    totals_df = monitors.run_window_aggregation(
        monitors.throughput_counts(messages_df), ["window_start"], folder
    )
    ((start, end, count),) = collect_sorted_rows(
        totals_df, "window_start", "window_end", "processed_records"
    )
    assert started_at < end and start <= datetime.now(UTC)
    assert (end - start, start.timestamp() % 5, count) == (timedelta(seconds=5), 0, 2)


def test_alert_clears_when_failure_rate_drops_to_ten_percent(folder, deliver):
    for payloads, expected in (
        ([None, *[{}] * 8], (9, 1, True)),
        ([{}], (10, 1, False)),
    ):
        rates_df = monitors.failure_rates(
            deliver(MESSAGES, [make_message(0, payload) for payload in payloads])
        )
        totals_df = monitors.run_window_aggregation(
            rates_df, ["hour_start"], f"{folder}/alerts"
        )
        assert collect_sorted_rows(
            totals_df, "processed_records", "failure_records", "alert"
        ) == [expected]


def test_postings_up_to_a_week_late_update_their_windows(folder, deliver):
    week_later = {"received_at": START + timedelta(days=7)}
    batches = [
        [
            make_posting(1, **salary_fields(10)),
            make_posting(2, timestamp_iso=START_MS + HOUR_MS + 1),
        ],
        [
            make_posting(
                3, region="new", timestamp_iso=START_MS + 7 * DAY_MS, **week_later
            )
        ],
        [
            make_posting(4, **salary_fields(20), **week_later),
            make_posting(5, timestamp_iso=START_MS - 1, **week_later),
        ],
    ]
    for batch in batches:
        demand_df = monitors.region_demand(deliver(POSTINGS, batch))
        totals_df = monitors.run_window_aggregation(
            demand_df, ["window_start", "region"], f"{folder}/demand"
        )
    assert collect_sorted_rows(
        totals_df.filter("region = '12'"), "window_start", "postings", "mean_salary"
    ) == [(START - timedelta(hours=hours), 2, 15) for hours in (18, 12, 6, 0)]


def test_resends_are_deduplicated_across_restarts(spark, folder, deliver):
    output_table = AppendTable(spark, f"{folder}/distinct", POSTING_SCHEMA.toDDL())
    shared_ids = {"ad_id": None, "list_id": "1"}
    batches = [
        [
            make_posting(1, **shared_ids, min_salary=None),
            make_posting(2, **shared_ids, min_salary=-0.0),
        ],
        [
            make_posting(3, **shared_ids, min_salary=float("nan")),
            make_posting(4, **shared_ids, min_salary=5.0),
        ],
    ]
    for batch, expected in zip(batches, ([(0,)], [(0,), (5,)])):
        query = start_deduplicating(
            deliver(POSTINGS, batch), output_table.append, f"{folder}/state"
        )
        simulate_crash_before_commit(query, folder)
        assert collect_sorted_rows(output_table.read(), "min_salary") == expected


def test_state_partitions_scale_with_backlog_and_stay_fixed_across_restarts(
    spark, folder, deliver
):
    output_table = AppendTable(spark, f"{folder}/distinct", POSTING_SCHEMA.toDDL())
    num_partitions = expected_cores(spark) + 9
    state_dir = f"{folder}/state"
    for list_ids, backlog_bytes in (
        (["1", "1"], num_partitions * 2**23),
        (["1", "2"], 2 * num_partitions * 2**23),
    ):
        postings_df = deliver(
            POSTINGS, [make_posting(1, list_id=list_id) for list_id in list_ids]
        )
        await_all(
            start_deduplicating(
                postings_df,
                output_table.append,
                state_dir,
                expected_bytes=backlog_bytes,
            )
        )
        assert (
            len(list(Path(state_dir).glob("checkpoint/state/0/[0-9]*")))
            == num_partitions
        )
    assert collect_sorted_rows(output_table.read(), "list_id") == [("1",), ("2",)]


def test_late_posting_merges_two_bursts(spark, folder, deliver):
    detector = BurstDetector(spark, f"{folder}/bursts")
    for minutes, expected in (
        ([0, 0, 30, 90, 151], [(0, 30, 3)]),
        ([60, 120], [(0, 120, 6)]),
    ):
        batch = [
            make_posting(1, timestamp_iso=START_MS + minute * MINUTE_MS)
            for minute in minutes
        ]
        simulate_crash_before_commit(detector.start(deliver(POSTINGS, batch)), folder)
        assert collect_sorted_rows(
            detector.bursts(), "burst_start", "burst_end", "postings"
        ) == [
            (START + timedelta(minutes=start), START + timedelta(minutes=end), count)
            for start, end, count in expected
        ]


def test_pay_changes_compare_to_last_accepted_version_across_restarts(
    spark, folder, deliver
):
    detector = PayChangeDetector(spark, f"{folder}/changes")
    batches = [
        [(1, 10, 100), (2, 30, 200), (3, 20, 900)],
        [(2, 30, 200), (4, 30, 900), (5, 40, None), (6, 35, 200), (7, 36, 50)],
    ]
    for batch in batches:
        rows = [
            make_posting(n, list_id="1", timestamp_iso=ts, **salary_fields(salary))
            for n, ts, salary in batch
        ]
        simulate_crash_before_commit(detector.start(deliver(POSTINGS, rows)), folder)
    assert collect_sorted_rows(detector.changes()) == [
        (2, "1", 30, 100, 200, "up"),
        (7, "1", 36, 200, 50, "down"),
    ]


def test_arrival_monitor_matches_messages_and_postings_in_any_order(
    spark, folder, deliver
):
    def make_received_posting(list_id: int, **delay):
        return make_posting(list_id, received_at=sent_at + timedelta(**delay))

    def make_sent_messages(*list_ids: int):
        return [
            make_message(list_id, None, str(list_id).encode(), sent_at)
            for list_id in list_ids
        ]

    monitor = ArrivalMonitor(spark, f"{folder}/watch")
    sent_at = START + timedelta(minutes=3)
    too_early = make_received_posting(3, microseconds=-1)
    too_late = make_received_posting(3, minutes=10, microseconds=1)
    batches = [
        ([], [make_received_posting(1, minutes=10), too_early], []),
        (make_sent_messages(1, 2, 3), [], [2, 3]),
        ([], [make_received_posting(2), too_late], [3]),
    ]
    for messages, postings, expected in batches:
        streams = deliver(MESSAGES, messages), deliver(POSTINGS, postings)
        simulate_crash_before_commit(monitor.start(*streams), folder)
        assert collect_sorted_rows(monitor.unanswered()) == [
            (n, str(n), sent_at) for n in expected
        ]
