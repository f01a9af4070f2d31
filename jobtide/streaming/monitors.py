"""Streaming window aggregations for throughput, decoding failures and regional demand."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import salary, times
from jobtide.plans.cleanse import fault, status_counts, with_status_flags
from jobtide.plans.maintenance import RETENTION_DAYS
from jobtide.schemas import TIME_FIELD
from jobtide.sources.batch_tables import KeyedTable
from jobtide.streaming.runner import await_all, start_stream


def run_window_aggregation(
    totals_df: DataFrame, keys: Sequence[str], folder: str, interval: str | None = None
) -> DataFrame:
    """Upsert each micro-batch's updated windows and return the totals when the query terminates."""
    table = KeyedTable(
        totals_df.sparkSession, f"{folder}/totals", totals_df.schema.toDDL(), keys
    )
    await_all(start_stream(totals_df, table.upsert, f"{folder}/progress", interval))
    return table.read()


def throughput_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the sink table for ``throughput_counts``."""
    schema = """
        window_start TIMESTAMP, window_end TIMESTAMP,
        processed_records BIGINT, success_records BIGINT, failure_records BIGINT
    """
    return KeyedTable(spark, folder, schema, ["window_start"])


def throughput_counts(
    messages: DataFrame, window: str = "5 seconds", time: Column | None = None
) -> DataFrame:
    """Count processed, successful and failed messages per tumbling window.

    Windows use processing time by default. No data can be late in that case, so a watermark evicts
    past windows from the state. With a custom ``time``, all windows stay open for late messages.
    """
    timestamps_df = messages.select(
        (F.current_timestamp() if time is None else time).alias("time")
    )
    if time is None:
        timestamps_df = timestamps_df.withWatermark("time", window)
    counts_df = (
        with_status_flags(timestamps_df)
        .groupBy(F.window("time", window))
        .agg(*status_counts())
    )
    return _with_window_bounds(counts_df)


def failure_rates(messages: DataFrame, alert_threshold: float = 0.1) -> DataFrame:
    """Count actual decoding failures per ``sent_at`` hour and flag rates above the threshold."""
    flagged_df = with_status_flags(
        messages, failed=fault(F.col("msg_value")).isNotNull()
    )
    counts_df = flagged_df.groupBy(F.window("sent_at", "1 hour")).agg(*status_counts())
    failure_rate = F.col("failure_records") / F.col("processed_records")
    return counts_df.select(
        F.col("window.start").alias("hour_start"),
        *counts_df.drop("window").columns,
        failure_rate.alias("failure_rate"),
        (failure_rate > alert_threshold).alias("alert"),
    )


def region_demand(
    postings: DataFrame,
    window: str = "24 hours",
    slide: str = "6 hours",
    allowed_lateness: timedelta = timedelta(days=RETENTION_DAYS),
) -> DataFrame:
    """Compute the posting count and mean salary per region over sliding windows of listing time.

    A posting is included if it was received between zero and ``allowed_lateness`` after it was
    listed. The watermark uses the same delay, so it never drops an eligible posting as long as
    postings are processed in arrival order.
    """
    listed_ms = F.col(TIME_FIELD)
    listed_at = F.col("listed_at")
    received_at = F.col("received_at")
    age_us = F.unix_micros(received_at) - F.unix_micros(listed_at)
    event_time = F.when(
        times.within_years(listed_ms, first_year=1), F.timestamp_millis(listed_ms)
    )
    demand_df = (
        postings.withColumn("listed_at", event_time)
        .filter(age_us.between(0, allowed_lateness // timedelta(microseconds=1)))
        .withWatermark(
            "listed_at", f"{times.duration_ms(allowed_lateness)} milliseconds"
        )
        .groupBy(F.window(listed_at, window, slide), "region")
        .agg(
            F.count("*").alias("postings"),
            F.avg(salary.average_salary()).alias("mean_salary"),
        )
    )
    return _with_window_bounds(demand_df)


def _with_window_bounds(totals_df: DataFrame) -> DataFrame:
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return totals_df.select(*bounds, *totals_df.drop("window").columns)
