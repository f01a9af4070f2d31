"""Queries over chunk files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.plans import chunks, file_audit, ingest
from jobtide.queries.period import NOW
from jobtide.sources.storage import new_folder, write_table
from jobtide.sources.tables import CHUNK_FILES
from jobtide.sources.topics import FolderTopic
from jobtide.streaming.loading import outcome_table, start_ingesting
from jobtide.streaming.runner import await_all


def ingest_chunk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all records from valid CSV chunks, then read the messages back."""
    folder = new_folder(spark, "ingest")
    topic = FolderTopic(f"{folder}/raw_topic")
    outcomes = ingest.ingest_files(CHUNK_FILES.read(spark, data_dir), topic, now=NOW)
    write_table(outcomes, f"{folder}/file_outcomes")
    return _with_numeric_folder_id(ingest.published_records(topic.read(spark)))


def recover_from_json_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON copies of missing or corrupt CSV chunks and return the messages."""
    folder = new_folder(spark, "recovery")
    topic = FolderTopic(f"{folder}/raw_topic")
    lost_chunks = ingest.recover_from_json(
        CHUNK_FILES.read(spark, data_dir), topic, now=NOW
    )
    write_table(lost_chunks, f"{folder}/lost_chunks")
    return _with_numeric_folder_id(ingest.published_records(topic.read(spark)))


def stream_ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each CSV chunk once as it arrives, and count files and messages per folder."""
    folder = new_folder(spark, "ingest-stream")
    topic = FolderTopic(f"{folder}/raw_topic")
    outcomes = outcome_table(spark, f"{folder}/outcomes")
    files = CHUNK_FILES.stream(spark, data_dir)
    await_all(start_ingesting(files, topic, outcomes, f"{folder}/progress", now=NOW))
    return _with_numeric_folder_id(
        ingest.folder_totals(outcomes.read(), topic.read(spark))
    )


def file_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV chunk's validation status, failure reason and record count."""
    return chunks.file_outcomes(
        chunks.parse_csv_files(CHUNK_FILES.read(spark, data_dir))
    )


def ingest_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw cell values that ingestion silently coerces to null or the current time."""
    return file_audit.ingest_losses(CHUNK_FILES.read(spark, data_dir))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct CSV chunk headers and the posting fields missing from each."""
    return file_audit.header_drift(CHUNK_FILES.read(spark, data_dir))


def reconcile_csv_json_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each chunk's CSV and JSON files contain the same ads."""
    return file_audit.reconcile_csv_json(CHUNK_FILES.read(spark, data_dir))


def _with_numeric_folder_id(df: DataFrame) -> DataFrame:
    """Cast ``folder_id``, a string in message headers, to long to match the input table."""
    return df.withColumn("folder_id", F.col("folder_id").cast("long"))
