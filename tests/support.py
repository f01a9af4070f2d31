"""Builders for small synthetic inputs, and pure Python reference implementations of shared logic."""

import json
import math
import re
import unicodedata
import uuid
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtide import schemas
from jobtide.functions.times import epoch_ms
from jobtide.sources import tables
from jobtide.streaming.runner import await_all

START = datetime(2024, 1, 10, tzinfo=timezone.utc)
START_MS = epoch_ms(START)
INPUT_TABLES = (tables.PAGES, tables.CHUNK_FILES, tables.MESSAGES, tables.POSTINGS)


def make_arrow_table(rows, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows, schema: StructType | str) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def evaluate_column_function(
    spark: SparkSession, function, values, data_type: str = "string"
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, enumerate(values), f"place INT, value {data_type}").repartition(
        2
    )
    results = df.select("place", function(F.col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row.place)]


def make_posting(record_no: int, **fields) -> dict:
    return {
        "record_no": record_no,
        "received_at": START + timedelta(hours=1),
        "ad_id": f"a{record_no}",
        "list_id": str(record_no),
        "subject": "Tuyển bảo vệ",
        "company_name": "Công ty Ví Dụ",
        "region": "12",
        "category": "13010",
        "min_salary": 8e6,
        "max_salary": 1e7,
        "timestamp_iso": START_MS,
    } | fields


def salary_fields(amount: float) -> dict:
    return {"min_salary": amount, "max_salary": amount}


def make_message(
    offset: int, value, key: bytes | None = None, sent_at: datetime = START
) -> dict:
    return {
        "msg_offset": offset,
        "sent_at": sent_at,
        "msg_key": key,
        "msg_value": _to_bytes(value),
    }


def page(crawl_id: int, page_number: int, ads, status: int | None = 200) -> dict:
    body = (
        json.dumps({"ads": ads}, ensure_ascii=False) if isinstance(ads, list) else ads
    )
    fetched_at = START + timedelta(hours=crawl_id % 100, seconds=page_number % 1000)
    return dict(
        zip(
            schemas.PAGE_SCHEMA.names, (crawl_id, page_number, fetched_at, status, body)
        )
    )


def ad(ad_id: int, **fields) -> dict:
    return {
        "ad_id": ad_id,
        "list_id": ad_id,
        "category": 13010,
        "list_time": START_MS,
    } | fields


def make_chunk_file(folder_id: int, name: str, content) -> dict:
    return dict(
        zip(
            schemas.CHUNK_FILE_SCHEMA.names,
            (folder_id, name, START, _to_bytes(content)),
        )
    )


def make_postings_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, schemas.LOGGED_POSTING_SCHEMA)


def make_messages_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, schemas.MESSAGE_SCHEMA)


def make_pages_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, schemas.PAGE_SCHEMA)


def make_chunk_files_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, rows, schemas.CHUNK_FILE_SCHEMA)


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and all timestamps in UTC."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    values = [
        (
            c.cast(pa.timestamp("us", "UTC")) if pa.types.is_timestamp(c.type) else c
        ).to_pylist()
        for c in result.columns
    ]
    return sorted(zip(*values), key=_row_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} is not {expected_row}"


def simulate_crash_before_commit(query, folder: str) -> None:
    """Wait for a stream to finish, then delete its last checkpoint commit to simulate a crash."""
    await_all(query)
    for commits_dir in Path(folder).rglob("checkpoint/commits"):
        last_batch_id = max((file.name for file in commits_dir.glob("[0-9]*")), key=int)
        for name in (last_batch_id, f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_and_count_jobs(spark: SparkSession, action) -> tuple:
    """Call `action` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return result, len(sc.statusTracker().getJobIdsForGroup(job_group))


def reference_normalize_text(text: str) -> str:
    base_chars = [
        c
        for c in unicodedata.normalize("NFD", text)
        if unicodedata.category(c)[0] != "M"
    ]
    return " ".join(
        re.findall("[a-z0-9]+", "".join(base_chars).lower().replace("đ", "d"))
    )


def reference_latest_listings(postings: list[dict]) -> list[dict]:
    """Return the latest version of each listing, with `pay` set to its salary midpoint or None."""
    latest_by_id = {}
    for row in sorted(
        postings, key=lambda r: _row_sort_key((r["timestamp_iso"], r["record_no"]))
    ):
        bounds = np.array([row["min_salary"], row["max_salary"]], dtype=np.float32)
        has_salary = np.isfinite(bounds).all() and (bounds > 0).all()
        latest_by_id[row["list_id"]] = row | {
            "pay": float(bounds.sum()) / 2 if has_salary else None
        }
    return [row for list_id, row in latest_by_id.items() if list_id is not None]


def reference_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def group_by_label(pairs) -> set[frozenset]:
    groups = {}
    for member, label in pairs:
        groups.setdefault(label, set()).add(member)
    return set(map(frozenset, groups.values()))


def _to_bytes(value) -> bytes | None:
    if isinstance(value, (dict, list)):
        value = json.dumps(value, ensure_ascii=False)
    return value.encode() if isinstance(value, str) else value


def _row_sort_key(row) -> list:
    """Sort by non-float columns, then by rounded floats, so rounding error does not reorder rows."""
    exact_keys = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
    float_keys = [
        (math.isnan(v), v == v and float(f"{v:.7g}"))
        for v in row
        if isinstance(v, float)
    ]
    return exact_keys + float_keys


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
