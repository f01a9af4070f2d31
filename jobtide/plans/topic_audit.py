"""Audits of the raw topic: message contents, keys and payload fields."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.functions import open_json, times
from jobtide.functions.binding import let
from jobtide.functions.json_text import parse_document, decode_utf8
from jobtide.plans import chunks, ingest
from jobtide.schemas import POSTING_SCHEMA, POSTING_FIELDS
from jobtide.sources.storage import materialize


def decode_as_text(messages: DataFrame) -> DataFrame:
    """Decode each message's key and value as UTF-8, returning null for invalid input."""
    return messages.select(
        "msg_offset",
        "sent_at",
        decode_utf8(F.col("msg_key")).alias("key_text"),
        decode_utf8(F.col("msg_value")).alias("value_text"),
        F.length("msg_value").cast("long").alias("value_bytes"),
    )


def key_audit(messages: DataFrame) -> DataFrame:
    """Compare message keys with the payload's ``list_id`` and count each outcome per day."""
    key = F.col("msg_key")

    def classify_key(list_id: Column) -> Column:
        return (
            F.when(list_id.isNull(), "no_list_id")
            .when(key == list_id.cast("binary"), "match")
            .when(key == F.concat(list_id, F.lit(".0")).cast("binary"), "float_form")
            .otherwise("mismatch")
        )

    key_status = (
        F.when(key.isNull() | (F.length(key) == 0), "no_key")
        .when(key == F.lit(b"None"), "placeholder")
        .otherwise(let(_payload_list_id(), classify_key))
    )
    return messages.groupBy(_sent_date(), key_status.alias("verdict")).agg(
        F.count("*").alias("messages"), F.count_distinct(key).alias("distinct_keys")
    )


def schema_drift(messages: DataFrame) -> DataFrame:
    """Profile payload fields and JSON types per day, flagging those in the posting schema."""
    field = F.col("field")
    counts = materialize(
        messages.select(_sent_date(), F.inline(open_json.profile_fields(_payload())))
        .groupBy("sent_date", field, F.col("kind").alias("json_type"))
        .agg(F.count("*").alias("messages"))
    )
    daily_totals = counts.filter(field.isNull()).select(
        "sent_date", F.col("messages").alias("objects")
    )
    return (
        counts.filter(field.isNotNull())
        .join(daily_totals, "sent_date")
        .withColumn("share", F.col("messages") / F.col("objects"))
        .withColumn("declared", field.isin(*POSTING_FIELDS))
        .drop("objects")
    )


def trace_listings(
    files: DataFrame, messages: DataFrame, postings: DataFrame
) -> DataFrame:
    """Count each listing's records in the files, topic and log, and flag where it was dropped."""
    stages = {
        "file_records": ingest.normalise(chunks.all_csv_records(files)),
        "messages": messages.select(
            F.explode(F.array(_payload_list_id())).alias("list_id")
        ),
        "stored_records": postings.select("record_no", "list_id").distinct(),
    }
    file_rows, topic_rows, log_rows = (
        df.select("list_id", F.lit(stage).alias("stage"))
        for stage, df in stages.items()
    )
    gap = (
        F.when(F.col("messages") == 0, "not_published")
        .when(F.col("stored_records") == 0, "not_stored")
        .otherwise("none")
    )
    return (
        file_rows.union(topic_rows)
        .union(log_rows)
        .dropna(subset="list_id")
        .groupBy("list_id")
        .agg(*[F.count_if(F.col("stage") == stage).alias(stage) for stage in stages])
        .filter(F.col("file_records") + F.col("messages") > 0)
        .withColumn("gap", gap)
    )


def _sent_date() -> Column:
    return times.utc_date(F.col("sent_at")).alias("sent_date")


def _payload() -> Column:
    return open_json.parse_object(decode_utf8(F.col("msg_value")))


def _payload_list_id() -> Column:
    """Extract the payload's ``list_id`` if it is a JSON string or integer, otherwise null.

    A digits-only value must be one of those types, so the slower lossless parse is rarely needed.
    """
    lossless_id = let(
        open_json.get_member(_payload(), "list_id"),
        lambda value: F.when(
            open_json.kind(value).isin("string", "integer"), open_json.as_text(value)
        ),
    )
    return let(
        parse_document(
            decode_utf8(F.col("msg_value")), StructType([POSTING_SCHEMA["list_id"]])
        )["list_id"],
        lambda text: F.when(text.rlike(r"\A[1-9]\d*\z"), text).when(
            text.isNotNull(), lossless_id
        ),
    )
