"""Employer reports. Names are matched exactly, except where spelling variants are merged.

A single agency can heavily skew the data, so every report pre-aggregates postings per employer
before ranking or joining.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import salary, times
from jobtide.functions.text import fold
from jobtide.operators.frames import null_safe_join, with_expensive_column
from jobtide.operators.near_keys import with_typo_group
from jobtide.operators.ranking import top_per_group
from jobtide.operators.scans import with_running_aggregates, sum_after, sum_before
from jobtide.plans.listings import current_listings, priced_listings
from jobtide.schemas import TIME_FIELD
from jobtide.sources.storage import materialize

_EMPLOYER = "company_name"
_MARKET = ("region", "category")
_BLOCKS_PER_MARKET = 1_024


def top_by_region(postings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` employers with the most distinct listings in each region."""
    counts = (
        postings.dropna(subset=[_EMPLOYER, "list_id"])
        .groupBy("region", _EMPLOYER)
        .agg(
            F.count_distinct("list_id").alias("listings"),
            F.count("*").alias("postings"),
        )
    )
    top_k = top_per_group(counts, ["region"], [F.desc("listings"), F.asc(_EMPLOYER)], k)
    return top_k.select("region", "place", _EMPLOYER, "listings", "postings")


def build_profiles(postings: DataFrame) -> DataFrame:
    """Report each employer's volume, regions, main category, active period and pay disclosure."""
    valid_df = postings.dropna(subset=_EMPLOYER)
    activity = valid_df.groupBy(_EMPLOYER).agg(
        F.count("*").alias("postings"),
        F.count_distinct("region").alias("regions"),
        F.min(TIME_FIELD).alias("first_listed_ms"),
        F.max(TIME_FIELD).alias("last_listed_ms"),
        (F.count(salary.pay()) / F.count("*")).alias("disclosed_share"),
        F.avg(salary.pay()).alias("mean_pay"),
    )
    listing_counts = valid_df.groupBy(_EMPLOYER).agg(
        F.count_distinct("list_id").alias("listings")
    )
    most_frequent = F.min_by("category", F.struct(-F.col("count"), "category"))
    category_counts = (
        valid_df.dropna(subset="category").groupBy(_EMPLOYER, "category").count()
    )
    main_categories = category_counts.groupBy(_EMPLOYER).agg(
        most_frequent.alias("main_category")
    )
    metric_cols = "first_listed_ms", "last_listed_ms", "disclosed_share", "mean_pay"
    return (
        activity.join(listing_counts, _EMPLOYER)
        .join(main_categories, _EMPLOYER, "left")
        .select(
            _EMPLOYER, "postings", "listings", "regions", "main_category", *metric_cols
        )
    )


def concentration(postings: DataFrame) -> DataFrame:
    """Compute the top-1 and top-4 employer shares and Herfindahl-Hirschman index per market."""
    employer_listings = F.col("count")
    market_listings = F.col("listings")
    employer_totals = (
        current_listings(postings, *_MARKET, _EMPLOYER)
        .dropna(subset=_EMPLOYER)
        .groupBy(*_MARKET, _EMPLOYER)
        .count()
    )
    market_totals = employer_totals.groupBy(*_MARKET).agg(
        F.sum(employer_listings).alias("listings"),
        F.count("*").alias("employers"),
        F.sum(employer_listings**2).alias("squares"),
    )
    top_totals = (
        top_per_group(employer_totals, _MARKET, [employer_listings.desc()], 4)
        .groupBy(*_MARKET)
        .agg(
            F.max(employer_listings).alias("top"),
            F.sum(employer_listings).alias("top4"),
        )
    )
    return null_safe_join(market_totals, top_totals, _MARKET).select(
        *_MARKET,
        market_listings,
        "employers",
        (F.col("top") / market_listings).alias("top_share"),
        (F.col("top4") / market_listings).alias("top4_share"),
        (F.col("squares") / market_listings**2).alias("concentration"),
    )


def cohort_retention(postings: DataFrame) -> DataFrame:
    """Compute weekly employer retention, with cohorts defined by the week of first posting."""
    listed_ms, week = F.col(TIME_FIELD), F.col("week")
    valid_df = postings.filter(
        times.within_years(listed_ms, times.FIRST_PLAUSIBLE_YEAR)
    )
    active_weeks = valid_df.dropna(subset=_EMPLOYER).select(
        _EMPLOYER, times.week_start(listed_ms).alias("week")
    )
    weeks_since = (F.datediff(week, "cohort_week") / 7).cast("int")
    # After ``distinct`` an employer has at most one row per calendar week.
    cohorts = (
        active_weeks.distinct()
        .withColumn("cohort_week", F.min(week).over(Window.partitionBy(_EMPLOYER)))
        .groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(F.count("*").alias("active_employers"))
    )
    cohort_size = F.max("active_employers").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumns(
        {
            "cohort_size": cohort_size,
            "retained_share": F.col("active_employers") / cohort_size,
        }
    )


def pay_premium(postings: DataFrame) -> DataFrame:
    """Compare each employer's mean pay with other employers' in the same regions and categories."""
    employer_totals = (
        priced_listings(postings, _EMPLOYER, *_MARKET)
        .dropna()
        .groupBy(_EMPLOYER, *_MARKET)
        .agg(F.count("*").alias("own_listings"), F.sum("pay").alias("own_pay"))
    )
    own_listings = F.col("own_listings")
    own_pay = F.col("own_pay")
    # Use prefix and suffix sums: subtracting one huge salary from a total would lose precision.
    running_sums = {
        "listings_before": sum_before(own_listings),
        "listings_after": sum_after(own_listings),
        "pay_before": sum_before(own_pay),
        "pay_after": sum_after(own_pay),
    }
    block = F.pmod(F.xxhash64(_EMPLOYER), _BLOCKS_PER_MARKET)
    with_sort_key = employer_totals.withColumn("order", F.struct(block, _EMPLOYER))
    other_listings = F.col("listings_before") + F.col("listings_after")
    market_pay = (F.col("pay_before") + F.col("pay_after")) / other_listings
    return (
        with_running_aggregates(with_sort_key, _MARKET, "order", block, **running_sums)
        .filter(other_listings > 0)
        .groupBy(_EMPLOYER)
        .agg(
            F.sum(own_listings).alias("listings"),
            (F.sum(own_pay) / F.sum(own_listings)).alias("mean_pay"),
            (F.sum(own_listings * market_pay) / F.sum(own_listings)).alias(
                "mean_market_pay"
            ),
        )
        .withColumn("pay_ratio", F.try_divide("mean_pay", "mean_market_pay"))
    )


def alias_groups(postings: DataFrame) -> DataFrame:
    """Map each employer name to the most frequent spelling in its cluster of typo variants."""
    counts = postings.dropna(subset=_EMPLOYER).groupBy(_EMPLOYER).count()
    names = with_expensive_column(counts, "key", fold(F.col(_EMPLOYER))).filter(
        F.col("key") != ""
    )
    clustered = materialize(with_typo_group(materialize(names), "key"))
    group_stats = clustered.groupBy("typo_group").agg(
        F.min_by(_EMPLOYER, F.struct(-F.col("count"), _EMPLOYER)).alias(
            "canonical_name"
        ),
        F.count("*").alias("spellings"),
        F.sum("count").alias("group_postings"),
    )
    return null_safe_join(clustered, group_stats, ["typo_group"]).drop(
        "count", "key", "typo_group"
    )
