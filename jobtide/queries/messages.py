"""Queries that read from the raw topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.plans import topic_audit
from jobtide.plans.cleanse import decode_cleansed
from jobtide.queries.period import NEW_YEAR
from jobtide.schemas import CLEANSED_FIELDS, TIME_FIELD
from jobtide.sources.batch_tables import AppendTable
from jobtide.sources.storage import new_folder
from jobtide.sources.tables import CHUNK_FILES, MESSAGES, POSTINGS
from jobtide.sources.topics import FolderTopic
from jobtide.streaming import cleansing, monitors, pay
from jobtide.streaming.runner import await_all
from jobtide.streaming.unanswered import ArrivalMonitor


def cleanse_posting_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the raw topic and return the messages published to the cleansed topic."""
    folder = new_folder(spark, "cleanse")
    raw = FolderTopic(MESSAGES.path(data_dir))
    cleansed = FolderTopic(f"{folder}/cleansed_topic")
    throughput = monitors.throughput_table(spark, f"{folder}/throughput")
    cleansing.run_cleansing(
        spark, raw, cleansed, f"{folder}/progress", report=throughput.upsert
    )
    return decode_cleansed(cleansed.read(spark)).select(*CLEANSED_FIELDS)


def resume_cleanse_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse messages sent before ``NEW_YEAR``, then resume from the checkpoint for the rest."""
    folder = new_folder(spark, "resume")
    raw = FolderTopic(f"{folder}/raw_topic")
    cleansed = FolderTopic(f"{folder}/cleansed_topic")
    checkpoint = f"{folder}/progress"
    is_early = F.col("sent_at") < times.timestamp_literal(NEW_YEAR)
    for run_id, arrival_filter in (("1", is_early), ("2", ~is_early)):
        raw.publish(MESSAGES.read(spark, data_dir).filter(arrival_filter))
        messages = raw.stream(spark, checkpoint)
        await_all(cleansing.start_cleansing(messages, cleansed, checkpoint, run=run_id))
    run_no = F.col("headers")["run"].cast("int").alias("run_no")
    return decode_cleansed(cleansed.read(spark)).select(
        "msg_offset", run_no, "list_id", TIME_FIELD, "average_salary", "salary_tier"
    )


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse valid messages and return the quarantined ones with their rejection reason."""
    folder = new_folder(spark, "validate")
    cleansed = FolderTopic(f"{folder}/cleansed")
    quarantine = FolderTopic(f"{folder}/quarantine")
    raw_stream = MESSAGES.stream(spark, data_dir)
    await_all(
        cleansing.start_validating(
            raw_stream, cleansed, quarantine, f"{folder}/progress"
        )
    )
    return quarantine.read(spark).select(
        "msg_offset",
        "sent_at",
        F.col("headers")["reason"].alias("reason"),
        F.length("msg_value").cast("long").alias("value_bytes"),
    )


def stream_throughput_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest counts per 5-second window, using ``sent_at`` for reproducible results."""
    counts = monitors.throughput_counts(
        MESSAGES.stream(spark, data_dir), time=F.col("sent_at")
    )
    return monitors.run_window_aggregation(
        counts, ["window_start"], new_folder(spark, "throughput")
    )


def stream_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual decoding failures per hour and flag hours with a failure rate above 10%."""
    rates = monitors.failure_rates(MESSAGES.stream(spark, data_dir))
    return monitors.run_window_aggregation(
        rates, ["hour_start"], new_folder(spark, "failures")
    )


def stream_pay_against_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incoming postings that have a salary to the stored median by region and category."""
    folder = new_folder(spark, "market-labels")
    labels = AppendTable(spark, f"{folder}/labels", pay.MARKET_LABEL_SCHEMA)
    raw_stream = MESSAGES.stream(spark, data_dir)
    stored_df = POSTINGS.read(spark, data_dir)
    await_all(
        pay.start_market_labeling(
            raw_stream, stored_df, labels.append, f"{folder}/progress"
        )
    )
    return labels.read()


def stream_unprocessed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messages whose listing did not reach the posting log within ten minutes."""
    monitor = ArrivalMonitor(spark, new_folder(spark, "arrival-watch"))
    await_all(
        monitor.start(
            MESSAGES.stream(spark, data_dir), POSTINGS.stream(spark, data_dir)
        )
    )
    return monitor.unanswered()


def replay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message in the raw topic, with its key and value decoded as text."""
    return topic_audit.decode_as_text(FolderTopic(MESSAGES.path(data_dir)).read(spark))


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day whether message keys match the listing in their payloads."""
    return topic_audit.key_audit(MESSAGES.read(spark, data_dir))


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw topic's fields and JSON types per day, flagging fields not in the schema."""
    return topic_audit.schema_drift(MESSAGES.read(spark, data_dir))


def reconcile_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listings across chunk files, topic and log to find lost or duplicated records."""
    stage_dfs = (
        table.read(spark, data_dir) for table in (CHUNK_FILES, MESSAGES, POSTINGS)
    )
    return topic_audit.trace_listings(*stage_dfs)
