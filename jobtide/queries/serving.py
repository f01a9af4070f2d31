"""Queries that load and maintain the serving table and the tables derived from it."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.functions.salary import SENIOR
from jobtide.operators.frames import null_safe_join
from jobtide.plans import dashboard, maintenance
from jobtide.plans.cleanse import cleanse, decode_cleansed
from jobtide.plans.incremental import CurrentListings, DailyRollup
from jobtide.queries.period import LAST_WEEK, MID_JANUARY, NEW_YEAR, NOW
from jobtide.schemas import TIME_FIELD
from jobtide.session import file_stream_options
from jobtide.sources.replay import stream_in_order
from jobtide.sources.serving_table import ServingTable
from jobtide.sources.storage import materialize, new_folder, size_in_bytes
from jobtide.sources.tables import MESSAGES, POSTINGS
from jobtide.sources.topics import FolderTopic
from jobtide.streaming.cleansing import start_cleansing
from jobtide.streaming.loading import Retention, start_serving_load
from jobtide.streaming.runner import await_all


def load_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw messages through the cleansed topic into the serving table and return its rows."""
    folder = new_folder(spark, "load")
    cleansed = FolderTopic(f"{folder}/cleansed_topic")
    table = ServingTable.in_folder(spark, f"{folder}/serving")
    await_all(
        start_cleansing(
            MESSAGES.stream(spark, data_dir), cleansed, f"{folder}/progress"
        )
    )
    await_all(start_serving_load(cleansed, table))
    return table.read()


def serve_with_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with retention and compaction enabled, then count live and expired postings per date."""
    folder = new_folder(spark, "retention")
    table = ServingTable.in_folder(spark, f"{folder}/serving")
    cleansed = FolderTopic(f"{folder}/cleansed_topic")
    raw_stream = stream_in_order(
        MESSAGES.read(spark, data_dir), "sent_at", f"{folder}/raw_topic"
    )
    await_all(start_cleansing(raw_stream, cleansed, f"{folder}/progress"))

    max_bytes = size_in_bytes(spark, cleansed.path) // 3 + 1
    throttled = FolderTopic(
        cleansed.path, file_stream_options(spark, {}, at_most_bytes=max_bytes)
    )
    retention = Retention(clock=F.col("sent_at"), slack=timedelta(0))
    await_all(
        start_serving_load(throttled, table, retention=retention, max_loads_per_date=2)
    )

    listing_date = times.listing_date(F.col(TIME_FIELD)).alias("listing_date")
    source_counts = decode_cleansed(cleansed.read(spark)).groupBy(listing_date).count()
    table_summary = dashboard.summarise(spark.table(table.name), ["listing_date"])
    live_count = F.zeroifnull("postings")
    return null_safe_join(
        source_counts, table_summary, ["listing_date"], "left"
    ).select(
        "listing_date",
        live_count.alias("live_postings"),
        F.zeroifnull("salary_sum").alias("live_salary_sum"),
        (F.col("count") - live_count).alias("expired_postings"),
    )


def add_serving_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add two dimensions to a populated table in mid-January, resume loading and group by them."""
    folder = new_folder(spark, "dimensions")
    raw = FolderTopic(f"{folder}/raw_topic")
    cleansed = FolderTopic(f"{folder}/cleansed_topic")
    table = ServingTable.in_folder(spark, f"{folder}/serving")
    checkpoint = f"{folder}/progress"
    table.create()
    is_early = F.col("sent_at") < times.timestamp_literal(MID_JANUARY)
    for arrival_filter, dims in (
        (is_early, []),
        (~is_early, ["contract_type", "verified"]),
    ):
        table.add_dimensions(dims)
        raw.publish(MESSAGES.read(spark, data_dir).filter(arrival_filter))
        await_all(
            start_cleansing(
                raw.stream(spark, checkpoint), cleansed, checkpoint, added=dims
            )
        )
        await_all(start_serving_load(cleansed, table))
    return (
        table.read()
        .groupBy(*table.added_dimensions(), "salary_tier")
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("list_id").alias("listings"),
            F.avg("average_salary").alias("mean_salary"),
        )
    )


def recreate_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate and reload the table twice, overwriting the first load, and summarise the result."""
    table = ServingTable.in_folder(spark, new_folder(spark, "migrate"))
    for _ in range(2):
        maintenance.migrate(table, POSTINGS.read(spark, data_dir))
    summary = dashboard.summarise(
        spark.table(table.name), ["listing_date", "salary_tier"]
    )
    return summary.select("listing_date", "salary_tier", "postings", "salary_sum")


def expire_old_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all postings, apply the seven-day retention period and return the remaining rows."""
    table = ServingTable.in_folder(spark, new_folder(spark, "expire"))
    maintenance.migrate(table, POSTINGS.read(spark, data_dir))
    maintenance.expire(table, as_of=NOW)
    return table.read()


def compact_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write separate files per arrival week, compact them and return sizes per listing date."""
    table = ServingTable.in_folder(spark, new_folder(spark, "compact"))
    table.create()
    arrival_week = times.week_start(F.unix_millis("received_at"))
    table.append(
        cleanse(POSTINGS.read(spark, data_dir)), apart_by=F.unix_date(arrival_week)
    )
    maintenance.compact(table)
    return maintenance.date_sizes(table)


def maintain_earlier_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maintenance commands, reopening the table by path for each, and return per-step stats."""

    def load_postings(table: ServingTable) -> None:
        table.create()
        table.append(cleanse(POSTINGS.read(spark, data_dir)))

    commands = {
        "load": load_postings,
        "expire": lambda table: maintenance.expire(table, as_of=NOW),
        "compact": maintenance.compact,
        "migrate": ServingTable.recreate,
        "drop": ServingTable.drop,
    }
    folder = new_folder(spark, "maintain")
    step_stats = []
    for step_no, command in enumerate(
        "load expire compact migrate load drop drop".split(), 1
    ):
        table = ServingTable.in_folder(spark, folder)
        commands[command](table)
        stats_df = table.read().agg(
            F.lit(step_no).alias("step_no"),
            F.lit(command).alias("command"),
            F.lit(table.exists()).alias("table_exists"),
            F.count("*").alias("postings"),
            F.count_distinct("list_id").alias("listings"),
            F.count_if(F.col("salary_tier") == SENIOR).alias("senior_postings"),
            F.min(TIME_FIELD).alias("oldest_ms"),
        )
        step_stats.append(materialize(stats_df))
        table.close()
    return reduce(DataFrame.union, step_stats)


def backfill_missed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving table from the raw topic and return the inserted postings."""
    table = ServingTable.in_folder(spark, new_folder(spark, "backfill"))
    maintenance.migrate(table, POSTINGS.read(spark, data_dir))
    return maintenance.backfill(table, MESSAGES.read(spark, data_dir)).select(
        "list_id",
        TIME_FIELD,
        "msg_offset",
        "subject",
        "region",
        "average_salary",
        "salary_tier",
    )


def repair_float_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the log to fix IDs and codes like ``12.0``, and return the affected records."""
    postings = POSTINGS.read(spark, data_dir)
    return maintenance.repair_float_codes(
        postings, new_folder(spark, "repaired-postings")
    )


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches of postings into a table holding the latest version of each listing."""
    listings = CurrentListings(spark, new_folder(spark, "current-listings"))
    postings = POSTINGS.read(spark, data_dir)
    received_at = F.col("received_at")
    new_year = times.timestamp_literal(NEW_YEAR)
    mid_jan = times.timestamp_literal(MID_JANUARY)
    listings.merge(postings.filter(received_at < new_year), "december")
    listings.merge(
        postings.filter(received_at >= new_year).filter(received_at < mid_jan),
        "new-year",
    )
    listings.merge(postings.filter(received_at >= mid_jan), "late-january")
    return listings.read()


def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily rollup, then update it incrementally with the last week's postings."""
    rollup = DailyRollup(spark, new_folder(spark, "rollup"))
    postings = POSTINGS.read(spark, data_dir)
    is_recent = F.col("received_at") >= times.timestamp_literal(LAST_WEEK)
    rollup.add(postings.filter(~is_recent), "history")
    rollup.add(postings.filter(is_recent), "last-week")
    return rollup.read()
