"""Ingest chunk files into the raw topic as keyed JSON messages."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import cells, times
from jobtide.functions.json_text import merge_objects
from jobtide.plans import chunks
from jobtide.schemas import (
    CODE_FIELDS,
    POSTING_FIELDS,
    SALARY_FIELDS,
    TEXT_FIELDS,
    TIME_FIELD,
)
from jobtide.session import run_concurrently
from jobtide.sources import storage
from jobtide.sources.chunk_folders import ChunkFolder, parse_file_uris
from jobtide.sources.storage import materialize, scratch_tables
from jobtide.sources.topics import Topic

_FILE_KEYS = ["folder_id", "file_name"]
_CHUNK_KEYS = ["folder_id", "chunk"]
_PUBLISHED_SCHEMA = ", ".join(
    [f"{name} STRING" for name in TEXT_FIELDS]
    + [f"{name} DOUBLE" for name in SALARY_FIELDS]
    + [f"{TIME_FIELD} BIGINT"]
)


def ingest_folder(
    spark: SparkSession,
    folder: str,
    destination: Topic,
    zone: str = "UTC",
    now: datetime | None = None,
) -> DataFrame:
    """Recursively publish the CSV chunks under a folder and return each file's outcome."""
    files = ChunkFolder(spark, folder, skip_unreadable=True)
    return with_unread_files(
        ingest_files(files.read(), destination, zone, now), files.uris()
    )


def with_unread_files(outcomes: DataFrame, uris: DataFrame) -> DataFrame:
    """Append outcomes for listed CSV chunks that were empty, missing or unreadable.

    Only files without an outcome are rechecked in storage to determine their status.
    """
    spark = outcomes.sparkSession

    def get_status(path: str) -> str:
        if not storage.exists(spark, path):
            return chunks.MISSING
        return chunks.UNREADABLE if storage.size_in_bytes(spark, path) else chunks.EMPTY

    unread = (
        parse_file_uris(uris)
        .filter(chunks.is_chunk_file("csv"))
        .join(outcomes, _FILE_KEYS, "left_anti")
    )
    rows = [
        (folder, name, get_status(path), 0) for folder, name, path in unread.collect()
    ]
    return (
        outcomes.union(spark.createDataFrame(rows, outcomes.schema))
        if rows
        else outcomes
    )


def ingest_files(
    files: DataFrame,
    destination: Topic,
    zone: str = "UTC",
    now: datetime | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Publish all records from valid CSV chunks and return each file's outcome.

    ``longest`` is an optional upper bound on records per file, used to skip the scan for
    oversized files. It does not affect the published messages.
    """
    with scratch_tables(files.sparkSession) as store:
        parsed = store(chunks.split_csv_files(files))
        _, outcomes = run_concurrently(
            files.sparkSession,
            lambda: destination.publish(csv_messages(parsed, zone, now, longest)),
            lambda: materialize(chunks.file_outcomes(parsed)),
        )
    return outcomes


def recover_from_json(
    files: DataFrame, destination: Topic, zone: str = "UTC", now: datetime | None = None
) -> DataFrame:
    """Publish the JSON copy of every chunk whose CSV file is missing or rejected.

    Returns the unrecoverable chunks, with ``csv_status`` and ``json_status``.
    """
    files = files.withColumn("chunk", chunks.chunk_name_from_file())
    is_valid = F.col("status") == chunks.OK
    with scratch_tables(files.sparkSession) as store:
        csv_files = store(chunks.parse_csv_files(files).select(*_CHUNK_KEYS, "status"))
        json_files = store(
            chunks.parse_json_files(
                files.join(csv_files.filter(is_valid), _CHUNK_KEYS, "left_anti")
            )
        )
        records = chunks.json_records(chunks.in_slices(json_files, "objects"))
        destination.publish(to_messages(records, zone, now))
        json_status = F.when(F.col("objects").isNull(), chunks.UNREADABLE).otherwise(
            chunks.OK
        )
        statuses = json_files.select(
            *_CHUNK_KEYS, json_status.alias("json_status")
        ).join(
            csv_files.filter(~is_valid).withColumnRenamed("status", "csv_status"),
            _CHUNK_KEYS,
            "full",
        )
        unrecoverable = statuses.fillna("absent").filter(
            F.col("json_status") != chunks.OK
        )
        return materialize(
            unrecoverable.select(*_CHUNK_KEYS, "csv_status", "json_status")
        )


def normalise(
    records: DataFrame, zone: str = "UTC", now: datetime | None = None
) -> DataFrame:
    """Replace ``cells`` with typed posting fields and an ``others`` map of the remaining fields.

    Timestamps without an offset are parsed in ``zone``. Missing or invalid ones default to ``now``.
    """
    raw_fields = {
        name: cells.missing_to_null(F.col("cells")[name]) for name in POSTING_FIELDS
    }
    others = F.map_filter("cells", lambda name, _: ~name.isin(*POSTING_FIELDS))
    others = F.transform_values(others, lambda _, cell: cells.missing_to_null(cell))
    return _cast_fields(
        records.withColumns({**raw_fields, "others": others}).drop("cells"), zone, now
    )


def to_messages(
    records: DataFrame, zone: str = "UTC", now: datetime | None = None
) -> DataFrame:
    """Build one message per record, keyed by listing, with explicit nulls and source file headers."""
    return _encode_messages(normalise(records, zone, now), F.to_json("others"))


def csv_messages(
    parsed: DataFrame,
    zone: str = "UTC",
    now: datetime | None = None,
    longest: int | None = None,
) -> DataFrame:
    """Build messages from split, materialized CSV files, spreading oversized files across tasks.

    ``longest`` is the maximum number of records per file, if known.
    """
    raw_postings = chunks.csv_fields(
        chunks.in_slices(parsed, "rows", longest), POSTING_FIELDS
    )
    return _encode_messages(_cast_fields(raw_postings, zone, now), F.col("others"))


def published_records(messages: DataFrame) -> DataFrame:
    """Deserialize published messages into their source file, key and posting fields."""
    return messages.select(
        *[F.col("headers")[name].alias(name) for name in _FILE_KEYS],
        F.col("msg_key").cast("string"),
        F.inline(
            F.array(F.from_json(F.col("msg_value").cast("string"), _PUBLISHED_SCHEMA))
        ),
    )


def folder_totals(outcomes: DataFrame, messages: DataFrame) -> DataFrame:
    """Count accepted files, rejected files, messages and distinct listings per folder."""
    is_valid = F.col("status") == chunks.OK
    file_counts = outcomes.groupBy("folder_id").agg(
        F.count_if(is_valid).alias("files_ok"),
        F.count_if(~is_valid).alias("files_failed"),
    )
    message_counts = messages.groupBy(
        F.col("headers")["folder_id"].alias("folder_id")
    ).agg(F.count("*").alias("messages"), F.count_distinct("msg_key").alias("listings"))
    return file_counts.join(message_counts, "folder_id", "left").fillna(
        0, ["messages", "listings"]
    )


def _cast_fields(raw_postings: DataFrame, zone: str, now: datetime | None) -> DataFrame:
    typed_columns = {
        **{name: cells.strip_float_suffix(F.col(name)) for name in CODE_FIELDS},
        **{name: cells.parse_number(F.col(name)) for name in SALARY_FIELDS},
        TIME_FIELD: times.iso_to_epoch_ms(F.col(TIME_FIELD), zone, now),
    }
    return raw_postings.withColumns(typed_columns)


def _encode_messages(postings: DataFrame, others: Column) -> DataFrame:
    fields = F.to_json(F.struct(*POSTING_FIELDS), {"ignoreNullFields": "false"})
    headers = F.map_from_arrays(
        F.lit(_FILE_KEYS), F.array(*[F.col(c).cast("string") for c in _FILE_KEYS])
    )
    return postings.withColumns({"fields": fields, "others": others}).select(
        F.col("list_id").cast("binary").alias("msg_key"),
        merge_objects(F.col("fields"), F.col("others"))
        .cast("binary")
        .alias("msg_value"),
        headers.alias("headers"),
    )
