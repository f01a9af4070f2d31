"""Job posting schemas for each pipeline stage, from listing page to serving table."""

from collections.abc import Sequence

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Posting field names, as they appear in the source listing and the topics.
TEXT_FIELDS = ("ad_id", "list_id", "subject", "company_name", "region", "category")
CODE_FIELDS = ("ad_id", "list_id", "region", "category")
SALARY_FIELDS = ("min_salary", "max_salary")

# The listing time: an ISO string in chunk files, but epoch milliseconds from the raw topic onward.
TIME_FIELD = "timestamp_iso"

POSTING_FIELDS = (*TEXT_FIELDS, *SALARY_FIELDS, TIME_FIELD)

# The dimensions that dashboards filter on. Data files are sorted by these columns.
INDEXED_DIMENSIONS = ("region", "category", "salary_tier")


def with_string_fields(schema: StructType, names: Sequence[str]) -> StructType:
    """Return a copy of the schema with the given string fields appended."""
    return StructType([*schema, *(StructField(name, StringType()) for name in names)])


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_TEXT_TYPES = dict.fromkeys(TEXT_FIELDS, StringType())
_SALARY_TYPES = dict.fromkeys(SALARY_FIELDS, FloatType())

PAGE_SCHEMA = _struct(
    crawl_id=LongType(),
    page=IntegerType(),
    fetched_at=TimestampType(),
    status=IntegerType(),
    body=StringType(),
)

CHUNK_FILE_SCHEMA = _struct(
    folder_id=LongType(),
    file_name=StringType(),
    modified_at=TimestampType(),
    content=BinaryType(),
)

MESSAGE_SCHEMA = _struct(
    msg_offset=LongType(),
    sent_at=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    headers=MapType(StringType(), StringType()),
)

POSTING_SCHEMA = _struct(**_TEXT_TYPES, **_SALARY_TYPES, timestamp_iso=LongType())

LOGGED_POSTING_SCHEMA = _struct(
    record_no=LongType(),
    received_at=TimestampType(),
    **_TEXT_TYPES,
    **_SALARY_TYPES,
    timestamp_iso=LongType(),
)

CLEANSED_FIELDS = (
    *POSTING_FIELDS,
    "average_salary",
    "salary_tier",
    "success",
    "failure",
)

SERVING_SCHEMA = _struct(
    **_TEXT_TYPES,
    salary_tier=StringType(),
    **_SALARY_TYPES,
    average_salary=DoubleType(),
    timestamp_iso=LongType(),
)
