"""Streaming jobs that cleanse messages from the raw topic and publish them to the cleansed topic."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions.salary import DEFAULT_TIERS, SalaryTiers
from jobtide.operators.frames import cached, repartition_small_input
from jobtide.plans.cleanse import cleansed_messages, fault
from jobtide.sources.topics import StartingOffsets, Topic
from jobtide.streaming.monitors import throughput_counts
from jobtide.streaming.runner import BatchWriter, await_all, start_stream


def run_cleansing(
    spark: SparkSession,
    source: Topic,
    destination: Topic,
    progress: str,
    *,
    start: StartingOffsets = "earliest",
    tiers: SalaryTiers = DEFAULT_TIERS,
    added: Sequence[str] = (),
    report: BatchWriter | None = None,
    interval: str | None = None,
) -> None:
    """Cleanse every message in a topic and measure throughput in a separate streaming query.

    Updated 5-second counts are written to ``report``, or to the console by default. If either query
    fails, both are stopped and the error is raised.
    """
    messages = source.stream(spark, progress, start)
    options = {"tiers": tiers, "added": added, "interval": interval}
    cleansing_query = start_cleansing(messages, destination, progress, **options)
    try:
        throughput_query = start_stream(
            throughput_counts(messages), report, f"{progress}/counts", interval
        )
        await_all(cleansing_query, throughput_query)
    finally:
        cleansing_query.stop()


def start_cleansing(
    messages: DataFrame,
    destination: Topic,
    progress: str,
    *,
    tiers: SalaryTiers = DEFAULT_TIERS,
    added: Sequence[str] = (),
    run: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Publish one cleansed message per raw message, including malformed ones.

    ``added`` lists extra fields to pass through as strings. ``run`` is written to the header of the
    same name to identify the job run that produced each message.
    """
    headers = {"headers": F.create_map(F.lit("run"), F.lit(run))} if run else {}

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        cleansed_df = cleansed_messages(repartition_small_input(batch_df), tiers, added)
        destination.publish(cleansed_df.withColumns(headers), batch_name)

    destination.create(messages.sparkSession)
    projected_df = messages.select("msg_offset", "sent_at", "msg_value")
    return start_stream(projected_df, publish_batch, progress, interval)


def start_validating(
    messages: DataFrame,
    destination: Topic,
    quarantine: Topic,
    progress: str,
    *,
    tiers: SalaryTiers = DEFAULT_TIERS,
    interval: str | None = None,
) -> StreamingQuery:
    """Cleanse valid messages and route invalid ones to a quarantine topic.

    Quarantined messages keep their original offset, key and payload, and get a ``reason`` header.
    """
    reason = F.col("reason")
    headers = F.create_map(F.lit("reason"), reason)

    def route_batch(batch_df: DataFrame, batch_name: str) -> None:
        with cached(
            repartition_small_input(batch_df).withColumn(
                "reason", fault(F.col("msg_value"))
            )
        ) as validated_df:
            invalid_df = validated_df.filter(reason.isNotNull())
            quarantine.publish(invalid_df.withColumn("headers", headers), batch_name)
            destination.publish(
                cleansed_messages(validated_df.filter(reason.isNull()), tiers),
                batch_name,
            )

    for topic in (destination, quarantine):
        topic.create(messages.sparkSession)
    return start_stream(messages, route_batch, progress, interval)
