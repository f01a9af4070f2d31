"""Pay benchmarks based on the current version of each listing, excluding those with null pay."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import salary, times
from jobtide.functions.salary import DEFAULT_TIERS, SalaryTiers
from jobtide.operators.frames import null_safe_join
from jobtide.operators.quantiles import exact_quantiles
from jobtide.operators.ranking import last_per_key, top_per_group
from jobtide.plans.listings import VERSION_ORDER, priced_listings
from jobtide.schemas import SALARY_FIELDS, TIME_FIELD

_MARKET = ("region", "category")


def top_paid(postings: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-paying listings for each region and category."""
    listings = priced_listings(postings, *_MARKET, "subject", "company_name")
    top_listings = top_per_group(
        listings, _MARKET, [F.desc("pay"), F.asc("list_id")], k
    )
    return top_listings.select(
        *_MARKET, "place", "list_id", "subject", "company_name", "pay"
    )


def percentiles(
    postings: DataFrame, percents: tuple[int, ...] = (10, 25, 50, 75, 90)
) -> DataFrame:
    """Compute exact, interpolated pay percentiles for each region and category."""
    fractions = {f"p{percent}": percent / 100 for percent in percents}
    benchmarks = exact_quantiles(
        priced_listings(postings, *_MARKET), _MARKET, "pay", fractions
    )
    return benchmarks.withColumnRenamed("total", "listings")


def outliers(postings: DataFrame, factor: float = 4) -> DataFrame:
    """Find listings paying above ``median * factor`` or below ``median / factor`` for their category."""
    listings = priced_listings(postings, "category")
    medians = exact_quantiles(listings, ["category"], "pay", {"median_pay": 0.5})
    pay, median = F.col("pay"), F.col("median_pay")
    side = F.when(pay > median * factor, "high").when(pay * factor < median, "low")
    flagged = null_safe_join(listings, medians, ["category"]).withColumn("side", side)
    return flagged.dropna(subset="side").select(
        "list_id", "category", pay, median, "side"
    )


def range_coverage(
    postings: DataFrame, step: int = 1_000_000, steps: int = 100
) -> DataFrame:
    """Count listings per region whose range contains each target salary, and whose maximum meets it.

    Ranges are pre-aggregated by first and last step, so only those counts are exploded per target.
    """
    min_salary, max_salary = (F.col(name).cast("double") for name in SALARY_FIELDS)
    first_step, last_step, target_step, listing_count = map(
        F.col, ("first", "last", "asked", "count")
    )
    range_counts = (
        priced_listings(postings, "region", *SALARY_FIELDS)
        .filter(min_salary <= max_salary)
        .groupBy(
            "region",
            F.least(F.ceil(min_salary / step), F.lit(steps + 1)).alias("first"),
            F.least(F.floor(max_salary / step), F.lit(steps)).alias("last"),
        )
        .count()
    )
    covering_count = F.sum(
        F.when(target_step.between(first_step, last_step), listing_count).otherwise(0)
    )
    reaching_count = F.sum(F.when(target_step <= last_step, listing_count).otherwise(0))
    return (
        range_counts.withColumn(
            "asked", F.explode(F.sequence(F.lit(1), F.lit(steps).cast("long")))
        )
        .groupBy("region", (target_step * step).alias("asked_salary"))
        .agg(
            covering_count.alias("covering"),
            reaching_count.alias("reaching"),
            (reaching_count / F.sum(listing_count)).alias("reaching_share"),
        )
    )


def weekly_growth(postings: DataFrame, now: datetime) -> DataFrame:
    """Compute a like-for-like, chained weekly pay index (base 100) for each category.

    ``pay_ratio`` is the geometric mean of week-over-week ratios across employer-region pairs present
    in both weeks. Each listing counts once per week, using its latest version in that week.
    """
    segment_keys = ["category", "company_name", "region"]
    listed_ms = F.col(TIME_FIELD)
    valid_postings = (
        postings.dropna(subset=["list_id", *segment_keys])
        .withColumns({"pay": salary.pay(), "week_start": times.week_start(listed_ms)})
        .filter(
            times.is_plausible_time(listed_ms, now) & salary.is_finite(F.col("pay"))
        )
        .select("list_id", "week_start", *VERSION_ORDER, *segment_keys, "pay")
    )
    segment_stats = (
        last_per_key(valid_postings, ["list_id", "week_start"], VERSION_ORDER)
        .groupBy(*segment_keys, "week_start")
        .agg(F.count("*").alias("listings"), F.avg("pay").alias("pay"))
    )
    # Both the segment and category window partitions have at most one row per calendar week.
    prior_week = (
        Window.partitionBy(*segment_keys)
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_stats = (
        segment_stats.withColumn(
            "growth", F.ln(F.col("pay") / F.max("pay").over(prior_week))
        )
        .groupBy("category", "week_start")
        .agg(
            F.sum("listings").alias("listings"),
            F.count("growth").alias("matched_cells"),
            F.exp(F.avg("growth")).alias("pay_ratio"),
        )
    )
    cumulative_ratio = F.product("pay_ratio").over(
        Window.partitionBy("category").orderBy("week_start")
    )
    return weekly_stats.withColumn(
        "pay_index", 100 * F.coalesce(cumulative_ratio, F.lit(1.0))
    )


def tier_shift(postings: DataFrame, tiers: SalaryTiers = DEFAULT_TIERS) -> DataFrame:
    """Count each category's postings by stored tier and by the tier from stated bounds only.

    This measures how imputing missing bounds as 0 affects the tiers, so every posting is counted.
    """
    counts = postings.groupBy(
        "category",
        salary.salary_tier(salary.average_salary(), tiers).alias("salary_tier"),
        salary.salary_tier(salary.salary_midpoint(), tiers).alias("stated_tier"),
    ).agg(F.count("*").alias("postings"))
    category_total = F.sum("postings").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("postings") / category_total)
