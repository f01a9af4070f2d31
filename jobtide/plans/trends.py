"""Posting volume over time."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.operators.series import dense_counts, span_counts
from jobtide.plans.maintenance import RETENTION_DAYS
from jobtide.schemas import TIME_FIELD

_HOURS_PER_WEEK = 7 * 24
_FIRST_MONDAY = date(1970, 1, 5)


def daily_counts(postings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count postings per region and day, zero-filling gaps. ``step`` 0 is ``first_day``."""
    listed_ms = F.col(TIME_FIELD)
    first_epoch_day = times.epoch_day(first_day)
    counts = dense_counts(
        postings.filter(times.within_days(listed_ms, first_day, last_day)),
        "region",
        times.day_number(listed_ms) - first_epoch_day,
        (last_day - first_day).days + 1,
    )
    return counts.withColumn(
        "listing_date", times.epoch_day_to_date(F.col("step") + first_epoch_day)
    )


def daily_trend(postings: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return ``daily_counts`` with a trailing seven-day mean and a week-over-week ratio."""
    region_window = Window.partitionBy("region").orderBy("step")
    return daily_counts(postings, first_day, last_day).select(
        "region",
        "listing_date",
        "postings",
        F.avg("postings").over(region_window.rowsBetween(-6, 0)).alias("mean_7d"),
        F.try_divide("postings", F.lag("postings", 7).over(region_window)).alias(
            "week_ratio"
        ),
    )


def weekly_heatmap(postings: DataFrame, utc_offset: timedelta) -> DataFrame:
    """Count postings per category, local weekday (Monday is 1) and hour, zero-filling gaps."""
    listed_ms, hour = F.col(TIME_FIELD), F.col("step")
    since_monday_ms = listed_ms + (
        times.duration_ms(utc_offset) - times.epoch_ms(_FIRST_MONDAY)
    )
    hour_of_week = F.pmod(F.floor(since_monday_ms / times.HOUR_MS), _HOURS_PER_WEEK)
    valid_postings = postings.filter(times.within_years(listed_ms))
    return dense_counts(
        valid_postings, "category", hour_of_week, _HOURS_PER_WEEK
    ).select(
        "category",
        (F.floor(hour / 24) + 1).cast("int").alias("local_weekday"),
        (hour % 24).alias("local_hour"),
        "postings",
        (
            F.col("postings") / F.sum("postings").over(Window.partitionBy("category"))
        ).alias("share"),
    )


def live_at_midnight(
    postings: DataFrame,
    first_day: date,
    last_day: date,
    retention_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Compute serving table counts per region as of each day's start (received, not expired)."""
    first_epoch_day = times.epoch_day(first_day)
    first_live_day = times.day_number(F.unix_millis("received_at")) + 1
    last_live_day = times.day_number(F.col(TIME_FIELD)) + retention_days
    spans = postings.dropna(subset=TIME_FIELD).select(
        "region",
        F.col("list_id").alias("listings"),
        F.col("company_name").alias("employers"),
        F.greatest(first_live_day - first_epoch_day, F.lit(0)).alias("first"),
        F.least(
            last_live_day - first_epoch_day, F.lit((last_day - first_day).days)
        ).alias("last"),
    )
    return span_counts(spans, "region", ["listings", "employers"]).select(
        F.timestamp_millis((F.col("step") + first_epoch_day) * times.DAY_MS).alias(
            "as_of"
        ),
        "region",
        F.col("rows").alias("postings"),
        "listings",
        "employers",
    )


def spike_hours(
    postings: DataFrame,
    first_day: date,
    last_day: date,
    factor: int = 3,
    min_listings: int = 5,
) -> DataFrame:
    """Find hours in which a region's listing count exceeds ``factor`` times its baseline.

    The baseline is the mean count for the same hour of day over the previous week.
    """
    listed_ms = F.col(TIME_FIELD)
    hour = F.col("hour")
    listing_count = F.col("listings")
    same_hour_window = Window.partitionBy("region", F.pmod(hour, 24)).orderBy(hour)
    prior_week_total = F.sum(listing_count).over(
        same_hour_window.rangeBetween(-_HOURS_PER_WEEK, -1)
    )
    return (
        postings.filter(
            times.within_days(listed_ms, first_day - timedelta(days=7), last_day)
        )
        .groupBy("region", F.floor(listed_ms / times.HOUR_MS).alias("hour"))
        .agg(F.count_distinct("list_id").alias("listings"))
        .withColumn("week_before", F.zeroifnull(prior_week_total))
        .filter(hour * times.HOUR_MS >= times.epoch_ms(first_day))
        .filter(
            (listing_count >= min_listings)
            & (listing_count * 7 > F.col("week_before") * factor)
        )
        .select(
            "region",
            F.timestamp_millis(hour * times.HOUR_MS).alias("hour_start"),
            listing_count,
            (F.col("week_before") / 7).alias("baseline"),
        )
    )
