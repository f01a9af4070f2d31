"""Approximate aggregations that shuffle fixed-size, mergeable sketches instead of raw values."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import salary, times
from jobtide.schemas import TIME_FIELD

# 2^14 HyperLogLog registers: at most 16 KiB, with a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

# The count error of a frequent-items sketch is at most factor * total rows / tracked items.
_FREQUENCY_ERROR_FACTOR = 3.5
_MERGE_GROUPS = 256


def distinct_counts(postings: DataFrame) -> DataFrame:
    """Estimate distinct listings and employers per region, per category and overall."""
    sketches = postings.groupBy("region", "category").agg(
        F.count("*").alias("postings"),
        _build_hll_sketch("list_id").alias("listings"),
        _build_hll_sketch("company_name").alias("employers"),
    )
    dimension = (
        F.when(F.grouping("region") == 0, "region")
        .when(F.grouping("category") == 0, "category")
        .otherwise("all")
    )
    totals = sketches.groupingSets(
        [["region"], ["category"], []], "region", "category"
    ).agg(
        dimension.alias("dimension"),
        F.sum("postings").alias("postings"),
        _estimate_distinct_count("listings").alias("listings_estimate"),
        _estimate_distinct_count("employers").alias("employers_estimate"),
    )
    code = F.coalesce("region", "category").alias("code")
    return totals.select(
        "dimension", code, "postings", "listings_estimate", "employers_estimate"
    )


def daily_employer_sketches(postings: DataFrame) -> DataFrame:
    """Count postings with an employer and build an employer HLL sketch per region and listing date."""
    listed_ms = F.col(TIME_FIELD)
    return (
        postings.filter(
            F.col("company_name").isNotNull() & times.within_years(listed_ms)
        )
        .groupBy("region", times.listing_date(listed_ms).alias("listing_date"))
        .agg(
            F.count("*").alias("postings"),
            _build_hll_sketch("company_name").alias("employers"),
        )
    )


def rolling_employers(
    daily_sketches: DataFrame, first_day: date, last_day: date, window_days: int = 7
) -> DataFrame:
    """Estimate distinct employers per region over a trailing window for each day in a date range."""
    day = F.unix_date("listing_date")
    return (
        daily_sketches.withColumn(
            "end_day", F.explode(F.sequence(day, day + (window_days - 1)))
        )
        .filter(
            F.col("end_day").between(
                times.epoch_day(first_day), times.epoch_day(last_day)
            )
        )
        .groupBy("region", times.epoch_day_to_date(F.col("end_day")).alias("end_date"))
        .agg(
            F.sum("postings").alias("postings"),
            _estimate_distinct_count("employers").alias("employers_estimate"),
        )
    )


def salary_quantiles(
    postings: DataFrame, percents: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of each region's finite average salaries, including zeros."""
    average = salary.average_salary()
    fractions = [percent / 100 for percent in percents]
    region_stats = (
        postings.filter(salary.is_finite(average))
        .groupBy("region")
        .agg(
            F.count("*").alias("postings"),
            F.percentile_approx(average, fractions, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
    )
    exploded_estimates = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "estimates")
    )
    rows = region_stats.select(
        "*", exploded_estimates.alias("percentile", "salary_estimate")
    )
    return rows.select("region", "percentile", "postings", "salary_estimate")


def frequent_employers(
    postings: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find employers with more than ``share`` of the postings that have an employer, in one pass.

    Regardless of row order, employers below ``share - error`` are never reported and counts are
    accurate to within ``error`` times the total. Sketches are merged in two stages so that no
    single task receives one from every input partition.
    """
    if not 0 < error < share:
        raise ValueError("error must lie between 0 and share")
    max_tracked = F.lit(math.ceil(2 * _FREQUENCY_ERROR_FACTOR / error))
    max_results = F.lit(math.ceil(1 / (share - error)))
    sketch = F.col("sketch")
    total = F.col("total_postings")
    partial_sketches = (
        postings.dropna(subset="company_name")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "company_name", max_tracked
            ).alias("sketch"),
            F.count("*").alias("total_postings"),
        )
    )
    # Without a grouping key, an empty partition would emit an untyped sketch, which Spark rejects.
    merged = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function("approx_top_k_combine", sketch, max_tracked).alias("sketch"),
        F.sum(total).alias("total_postings"),
    )
    top_employers = F.inline(
        F.call_function("approx_top_k_estimate", sketch, max_results)
    )
    return merged.select(
        top_employers.alias("company_name", "postings_estimate"), total
    ).filter(F.col("postings_estimate") >= total * (share - error / 2))


def _build_hll_sketch(column: str) -> Column:
    """Build an HLL sketch of non-null values, hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), _REGISTER_BITS
    )


def _estimate_distinct_count(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
