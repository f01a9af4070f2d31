"""Individual ingestion steps, for debugging how a CSV value is transformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import cells, salary, times
from jobtide.plans import chunks, ingest
from jobtide.queries.period import NOW
from jobtide.schemas import POSTING_FIELDS, SALARY_FIELDS, TIME_FIELD
from jobtide.sources.tables import CHUNK_FILES

_FILE_KEYS = ("folder_id", "file_name")


def files_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw posting fields of all valid CSV chunks by column name."""
    posting_cols = [F.col("cells")[name].alias(name) for name in POSTING_FIELDS]
    return _records(spark, data_dir).select(*_FILE_KEYS, *posting_cols)


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and tokens such as ``NA`` in the posting fields with null."""
    normalised_cols = {
        name: cells.missing_to_null(F.col(name)) for name in POSTING_FIELDS
    }
    return files_union(spark, data_dir).withColumns(normalised_cols)


def salary_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw salary strings and their parsed 32-bit float values."""
    text_cols = [F.col(name).alias(f"{name}_text") for name in SALARY_FIELDS]
    numeric_cols = [
        cells.parse_number(F.col(name)).alias(name) for name in SALARY_FIELDS
    ]
    parsed = files_union(spark, data_dir).select(*_FILE_KEYS, *text_cols, *numeric_cols)
    return parsed.withColumns(
        {name: salary.stated_bound(name) for name in SALARY_FIELDS}
    )


def iso_to_epoch_ms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw timestamp string and its published value in epoch milliseconds."""
    raw_time = F.col(TIME_FIELD)
    epoch_ms = times.iso_to_epoch_ms(raw_time, now=NOW).alias(TIME_FIELD)
    return files_union(spark, data_dir).select(
        *_FILE_KEYS, raw_time.alias("time_text"), epoch_ms
    )


def message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that ingestion would publish for each key."""
    messages = ingest.to_messages(_records(spark, data_dir), now=NOW)
    key = F.col("msg_key").cast("string").alias("msg_key")
    return messages.groupBy(key).agg(F.count("*").alias("messages"))


def json_encode_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and JSON value of each message that ingestion would publish, as strings."""
    messages = ingest.to_messages(_records(spark, data_dir), now=NOW)
    return messages.select(
        F.col("msg_key").cast("string"), F.col("msg_value").cast("string")
    )


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return chunks.all_csv_records(CHUNK_FILES.read(spark, data_dir))
