"""Stream chunk files into the raw topic, and cleansed messages into the serving table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions import times
from jobtide.operators.frames import repartition_small_input
from jobtide.plans import chunks, maintenance
from jobtide.plans.cleanse import decode_cleansed
from jobtide.plans.ingest import csv_messages, with_unread_files
from jobtide.schemas import TIME_FIELD
from jobtide.sources.batch_tables import AppendTable
from jobtide.sources.chunk_folders import ChunkFolder
from jobtide.sources.commits import MAX_PARTS, CommitLog
from jobtide.sources.serving_table import ServingTable
from jobtide.sources.storage import scratch_tables
from jobtide.sources.topics import Topic
from jobtide.streaming.runner import get_batch_files, start_stream


@dataclass(frozen=True)
class Retention:
    """The loader's retention period for postings, based on listing time.

    The reference time is the maximum ``clock`` value across all messages seen, or wall-clock time
    by default. Stored rows may exceed the retention period by up to ``slack``, which avoids
    rewriting the oldest date in every batch. An idle loader runs no batches, so nothing expires.
    """

    days: int = maintenance.RETENTION_DAYS
    clock: Column | None = None
    slack: timedelta = timedelta(hours=1)


def outcome_table(spark: SparkSession, folder: str) -> AppendTable:
    """Return the table in which streaming ingestion records the outcome of each file."""
    schema = "folder_id STRING, file_name STRING, status STRING, records BIGINT"
    return AppendTable(spark, folder, schema)


def start_ingesting(
    files: DataFrame,
    destination: Topic,
    outcomes: AppendTable,
    progress: str,
    *,
    zone: str = "UTC",
    now: datetime | None = None,
    interval: str | None = None,
    complete: Callable[
        [DataFrame, str], DataFrame
    ] = lambda outcomes_df, _: outcomes_df,
) -> StreamingQuery:
    """Publish the records of each CSV chunk in a file stream, and record each file's outcome.

    The file source's checkpoint prevents files from being reprocessed. The ``complete`` callback
    receives each batch's outcomes and name, and may add further outcomes.
    """

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        with scratch_tables(batch_df.sparkSession) as materialize:
            parsed_df = materialize(
                chunks.split_csv_files(repartition_small_input(batch_df))
            )
            destination.publish(csv_messages(parsed_df, zone, now), batch_name)
            outcomes.append(
                complete(chunks.file_outcomes(parsed_df), batch_name), batch_name
            )

    destination.create(files.sparkSession)
    csv_files = files.filter(chunks.is_chunk_file("csv"))
    normalized_files = csv_files.withColumn(
        "folder_id", F.col("folder_id").cast("string")
    )
    return start_stream(normalized_files, publish_batch, progress, interval)


def start_ingesting_folder(
    folder: ChunkFolder,
    destination: Topic,
    outcomes: AppendTable,
    progress: str,
    **options,
) -> StreamingQuery:
    """Run ``start_ingesting`` on a directory, also recording files that yield no content."""

    def add_unread_outcomes(outcomes_df: DataFrame, batch_name: str) -> DataFrame:
        return with_unread_files(
            outcomes_df, get_batch_files(outcomes_df.sparkSession, progress, batch_name)
        )

    files = folder.stream()
    return start_ingesting(
        files, destination, outcomes, progress, complete=add_unread_outcomes, **options
    )


def start_serving_load(
    source: Topic,
    table: ServingTable,
    *,
    retention: Retention | None = None,
    max_loads_per_date: int = MAX_PARTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Append the cleansed topic to the serving table, starting from the earliest message.

    Each batch also compacts the small loads for each date and enforces ``retention``, if set.
    """
    table.create()
    added_dimensions = table.added_dimensions()

    def load_batch(batch_df: DataFrame, batch_name: str) -> None:
        postings = decode_cleansed(batch_df, added_dimensions)
        if retention:
            postings = postings.filter(
                F.col(TIME_FIELD)
                >= _enforce_retention(retention, table, batch_df, batch_name)
            )
        table.append(postings, batch_name)
        maintenance.merge_small_loads(table, max_loads_per_date)

    messages = source.stream(table.spark, table.progress_folder)
    return start_stream(messages, load_batch, table.progress_folder, interval)


def _enforce_retention(
    retention: Retention, table: ServingTable, batch_df: DataFrame, batch_name: str
) -> int:
    """Advance the saved cutoff, expire old rows when due, and return the cutoff for new rows."""
    commit_log = CommitLog(table.spark, f"{table.progress_folder}/retention")
    state = commit_log.state() or dict.fromkeys(["cutoff_ms", "enforced_ms"], -(2**62))
    clock = F.current_timestamp() if retention.clock is None else retention.clock
    batch_cutoff_ms = F.unix_millis(F.max(clock)) - retention.days * times.DAY_MS
    cutoff_ms = batch_df.agg(
        F.greatest(batch_cutoff_ms, F.lit(state["cutoff_ms"]))
    ).first()[0]
    if cutoff_ms - state["enforced_ms"] > times.duration_ms(retention.slack):
        maintenance.expire_before(table, cutoff_ms)
        state["enforced_ms"] = cutoff_ms
    commit_log.commit(batch_name, lambda _: state | {"cutoff_ms": cutoff_ms})
    return cutoff_ms
