"""Cleansing: decode raw messages and derive the average salary and salary tier.

All transformations are row-level, so they support both batch and streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobtide.functions import salary
from jobtide.functions.binding import let
from jobtide.functions.json_text import parse_document, decode_utf8
from jobtide.functions.salary import DEFAULT_TIERS, SalaryTiers
from jobtide.schemas import (
    CLEANSED_FIELDS,
    POSTING_SCHEMA,
    SALARY_FIELDS,
    SERVING_SCHEMA,
    TIME_FIELD,
    with_string_fields,
)

_NUMERIC_FIELDS = (*SALARY_FIELDS, TIME_FIELD)
_NUMERIC_SCHEMA = StructType([POSTING_SCHEMA[name] for name in _NUMERIC_FIELDS])
_NUMERIC_AS_STRING_SCHEMA = StructType(
    [StructField(name, StringType()) for name in _NUMERIC_FIELDS]
)


def decode(messages: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Replace ``msg_value`` with the nine posting fields, plus any ``extra_fields`` as strings.

    No message is dropped: a type mismatch gives a null field, and an unparseable message all nulls.
    """
    posting = parse_document(
        decode_utf8(F.col("msg_value")),
        with_string_fields(POSTING_SCHEMA, extra_fields),
    )
    return messages.select("*", F.inline(F.array(posting))).drop("msg_value")


def fill_salaries(postings: DataFrame) -> DataFrame:
    """Cast both salary bounds to 32-bit floats and fill missing values with 0."""
    return postings.withColumns(
        {name: salary.filled_bound(name) for name in SALARY_FIELDS}
    )


def cleanse(postings: DataFrame, tiers: SalaryTiers = DEFAULT_TIERS) -> DataFrame:
    """Fill the salary bounds, and add ``average_salary`` and ``salary_tier``."""
    filled_df = fill_salaries(
        postings.withColumn("average_salary", salary.average_salary())
    )
    return filled_df.withColumn(
        "salary_tier", salary.salary_tier(F.col("average_salary"), tiers)
    )


def with_status_flags(df: DataFrame, failed: Column | None = None) -> DataFrame:
    """Add 0/1 ``success`` and ``failure`` flags. All rows succeed if ``failed`` is omitted."""
    failure = F.lit(0) if failed is None else failed.cast("int")
    flagged_df = df.withColumn("failure", failure).withColumn(
        "success", 1 - F.col("failure")
    )
    return flagged_df.select(*df.columns, "success", "failure")


def status_counts() -> list[Column]:
    """Return aggregate expressions that count processed, successful and failed rows."""
    return [
        F.count("*").alias("processed_records"),
        F.sum("success").alias("success_records"),
        F.sum("failure").alias("failure_records"),
    ]


def cleansed_messages(
    messages: DataFrame,
    tiers: SalaryTiers = DEFAULT_TIERS,
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Convert raw messages to unkeyed ones with the 13 cleansed fields and any ``extra_fields``.

    Null fields are omitted. The source message's ``msg_offset`` and ``sent_at`` are preserved.
    """
    payload = F.to_json(
        F.struct(*CLEANSED_FIELDS, *extra_fields), {"ignoreNullFields": "true"}
    )
    cleansed = with_status_flags(cleanse(decode(messages, extra_fields), tiers))
    return cleansed.select("msg_offset", "sent_at", payload.alias("msg_value"))


def decode_cleansed(messages: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Replace ``msg_value`` in cleansed messages with their 13 fields and any ``extra_fields``."""
    schema = (
        with_string_fields(SERVING_SCHEMA, extra_fields)
        .add("success", "integer")
        .add("failure", "integer")
    )
    fields = F.inline(F.array(F.from_json(F.col("msg_value").cast("string"), schema)))
    passthrough_cols = [name for name in messages.columns if name != "msg_value"]
    return messages.select("*", fields).select(
        *passthrough_cols, *CLEANSED_FIELDS, *extra_fields
    )


def fault(payload: Column) -> Column:
    """Classify a raw message as empty, malformed, bad_salary or bad_time, or null if it is valid.

    A type mismatch is a value that does not parse as its declared type. Detecting one takes a
    second parse, which is only needed when a numeric field decodes to null.
    """
    text = decode_utf8(payload)

    def check_types(parsed: Column, raw: Column) -> Column:
        bad_min, bad_max, bad_time = (
            parsed[f].isNull() & raw[f].isNotNull() for f in _NUMERIC_FIELDS
        )
        return F.when(bad_min | bad_max, "bad_salary").when(bad_time, "bad_time")

    def classify_error(parsed: Column) -> Column:
        null_min, null_max, null_time = (
            parsed[name].isNull() for name in _NUMERIC_FIELDS
        )
        type_error = let(
            parse_document(text, _NUMERIC_AS_STRING_SCHEMA),
            lambda raw: check_types(parsed, raw),
        )
        return F.when(parsed.isNull(), "malformed").when(
            null_min | null_max | null_time, type_error
        )

    is_blank = payload.isNull() | text.rlike(r"\A[ \t\r\n]*\z")
    return F.when(is_blank, "empty").otherwise(
        let(parse_document(text, _NUMERIC_SCHEMA), classify_error)
    )
