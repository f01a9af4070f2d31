"""Individual cleansing and serving steps, for debugging how a value was derived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.plans import cleanse, dashboard, topic_audit
from jobtide.plans.maintenance import migrate, retention_cutoff_ms
from jobtide.queries.period import NOW
from jobtide.schemas import INDEXED_DIMENSIONS, SALARY_FIELDS, SERVING_SCHEMA
from jobtide.sources.serving_table import ServingTable
from jobtide.sources.storage import new_folder
from jobtide.sources.tables import MESSAGES, POSTINGS
from jobtide.sources.topics import FolderTopic
from jobtide.streaming.cleansing import run_cleansing
from jobtide.streaming.monitors import throughput_table


def payload_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each raw message's payload to the string passed to the JSON parser."""
    return topic_audit.decode_as_text(MESSAGES.read(spark, data_dir)).select(
        "msg_offset", "value_text"
    )


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message into nine typed columns, without filling missing salaries."""
    return cleanse.decode(
        MESSAGES.read(spark, data_dir).select("msg_offset", "msg_value")
    )


def status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw message decodes successfully."""
    is_failed = cleanse.fault(F.col("msg_value")).isNotNull()
    flagged = cleanse.with_status_flags(MESSAGES.read(spark, data_dir), is_failed)
    return flagged.select("msg_offset", "sent_at", "success", "failure")


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed, successful and failed messages per day."""
    sent_date = times.utc_date(F.col("sent_at")).alias("sent_date")
    return (
        status_flags(spark, data_dir).groupBy(sent_date).agg(*cleanse.status_counts())
    )


def json_encode_cleansed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse each raw message and serialise it as JSON for the cleansed topic."""
    return cleanse.cleansed_messages(MESSAGES.read(spark, data_dir)).drop("sent_at")


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleansing job and return the message count for each of its two sinks."""
    folder = new_folder(spark, "fanout")
    raw = FolderTopic(MESSAGES.path(data_dir))
    cleansed = FolderTopic(f"{folder}/cleansed_topic")
    throughput = throughput_table(spark, f"{folder}/throughput")
    run_cleansing(spark, raw, cleansed, f"{folder}/progress", report=throughput.upsert)
    published = cleansed.read(spark).select(F.lit("cleansed_topic"), F.count("*"))
    processed = throughput.read().select(
        F.lit("throughput"), F.zeroifnull(F.sum("processed_records"))
    )
    return published.union(processed).toDF("output", "messages")


def salary_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged posting's salary bounds, with missing values filled with 0."""
    filled = cleanse.fill_salaries(POSTINGS.read(spark, data_dir))
    return filled.select("record_no", *SALARY_FIELDS)


def average_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged posting's zero-filled salary bounds and their average."""
    cleansed = cleanse.cleanse(POSTINGS.read(spark, data_dir))
    return cleansed.select("record_no", *SALARY_FIELDS, "average_salary")


def salary_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged posting's average salary and salary tier."""
    cleansed = cleanse.cleanse(POSTINGS.read(spark, data_dir))
    return cleansed.select("record_no", "average_salary", "salary_tier")


def serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleanse the logged postings and project them onto the eleven-column serving schema."""
    return cleanse.cleanse(POSTINGS.read(spark, data_dir)).to(SERVING_SCHEMA)


def retention_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all postings and read back those within retention, pruning older date partitions."""
    table = ServingTable.in_folder(spark, new_folder(spark, "retention"))
    migrate(table, POSTINGS.read(spark, data_dir))
    return table.read(since_ms=retention_cutoff_ms(NOW))


def dimension_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all salary metrics by region, category and tier."""
    return dashboard.summarise(
        cleanse.cleanse(POSTINGS.read(spark, data_dir)), INDEXED_DIMENSIONS
    )
