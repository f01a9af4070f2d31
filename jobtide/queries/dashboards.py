"""Exact and approximate dashboard queries over all postings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from jobtide.functions.salary import MID_LEVEL, SENIOR
from jobtide.plans import dashboard, quality, sketches, trends
from jobtide.plans.cleanse import cleanse
from jobtide.plans.pages import JOB_CATEGORY
from jobtide.queries.period import FIRST_DAY, LAST_DAY, LOCAL_OFFSET
from jobtide.schemas import INDEXED_DIMENSIONS, TIME_FIELD
from jobtide.sources.replay import stream_in_order
from jobtide.sources.storage import new_folder, write_table
from jobtide.sources.tables import POSTINGS
from jobtide.streaming import monitors


def serving_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ad-hoc SQL over ``job_postings`` to find the top employers by number of senior jobs."""
    postings = cleanse(POSTINGS.read(spark, data_dir))
    return dashboard.run_sql(postings, dashboard.TOP_SENIOR_EMPLOYERS)


def filter_by_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main category's mid-level and senior postings in the two largest regions."""
    allowed_values = {
        "region": ["12", "13"],
        "category": [JOB_CATEGORY],
        "salary_tier": [MID_LEVEL, SENIOR],
    }
    return dashboard.filter_dimensions(
        cleanse(POSTINGS.read(spark, data_dir)), allowed_values
    ).select(
        "record_no",
        "list_id",
        "subject",
        "company_name",
        *INDEXED_DIMENSIONS,
        "average_salary",
        TIME_FIELD,
    )


def region_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting counts and the three salary metrics by region and tier."""
    postings = cleanse(POSTINGS.read(spark, data_dir))
    summary = dashboard.summarise(postings, ["region", "salary_tier"])
    return summary.drop("lowest_salary", "highest_salary")


def hourly_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting counts and average salaries by category and listing hour."""
    summary = dashboard.summarise_hourly(
        cleanse(POSTINGS.read(spark, data_dir)), ["category"]
    )
    return summary.drop("mean_min", "mean_max", "lowest_min", "highest_max")


def dimension_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube over region, category and tier for drill-down."""
    return dashboard.cube(cleanse(POSTINGS.read(spark, data_dir)))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of average salaries per category, with a bin width of one million."""
    return dashboard.salary_histogram(cleanse(POSTINGS.read(spark, data_dir)))


def weekly_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the three salary tiers into columns per category and week."""
    return dashboard.weekly_tier_mix(cleanse(POSTINGS.read(spark, data_dir)))


def daily_posting_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily counts per region, with a seven-day mean and weekly change."""
    return trends.daily_trend(POSTINGS.read(spark, data_dir), FIRST_DAY, LAST_DAY)


def posting_time_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's postings by local weekday and hour."""
    return trends.weekly_heatmap(POSTINGS.read(spark, data_dir), LOCAL_OFFSET)


def live_listings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute serving table counts as of midnight at the end of each day."""
    day = timedelta(days=1)
    return trends.live_at_midnight(
        POSTINGS.read(spark, data_dir), FIRST_DAY + day, LAST_DAY + day
    )


def volume_spike_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly listing spikes per region, relative to the same hour in the previous week."""
    second_week_start = FIRST_DAY + timedelta(days=7)
    return trends.spike_hours(
        POSTINGS.read(spark, data_dir), second_week_start, LAST_DAY
    )


def stream_sliding_region_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count and mean salary per region in 24-hour sliding windows, including late data."""
    folder = new_folder(spark, "demand")
    stream = stream_in_order(
        POSTINGS.read(spark, data_dir), "received_at", f"{folder}/arrivals"
    )
    return monitors.run_window_aggregation(
        monitors.region_demand(stream), ["window_start", "region"], folder
    )


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues that cleansing does not catch, by arrival date."""
    return quality.daily_quality_issues(POSTINGS.read(spark, data_dir))


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily arrival lag and the number of postings that arrived past retention."""
    return quality.arrival_lags(POSTINGS.read(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and employer counts per region, per category and overall."""
    return sketches.distinct_counts(POSTINGS.read(spark, data_dir))


def approx_rolling_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct employers per region and rolling week using only stored daily sketches."""
    daily_sketches = sketches.daily_employer_sketches(POSTINGS.read(spark, data_dir))
    stored_sketches = write_table(
        daily_sketches, new_folder(spark, "employer-sketches")
    )
    return sketches.rolling_employers(stored_sketches, FIRST_DAY, LAST_DAY)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and upper percentiles of average salary per region."""
    return sketches.salary_quantiles(POSTINGS.read(spark, data_dir))


def approx_frequent_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent employers (heavy hitters) without counting every name."""
    return sketches.frequent_employers(POSTINGS.read(spark, data_dir))
