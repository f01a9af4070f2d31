"""Dashboard queries over cleansed postings: filters, summaries, drill-down and ad-hoc SQL.

Resent rows are not deduplicated. Missing salary bounds were filled with 0, which lowers the means
here; ``jobtide.plans.salaries`` reports on disclosed pay only.
"""

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtide.functions import salary, times
from jobtide.schemas import INDEXED_DIMENSIONS, SERVING_SCHEMA, TIME_FIELD
from jobtide.session import expected_cores
from jobtide.sources.serving_table import TABLE_NAME, ServingTable

_CUBE_CELLS_PER_TASK = 500_000

TOP_SENIOR_EMPLOYERS = """
    WITH leaders AS (
        SELECT company_name,
               count(*) AS senior_postings,
               count(DISTINCT list_id) AS listings,
               count(DISTINCT region) AS regions,
               max(average_salary) AS top_salary
        FROM job_postings
        WHERE salary_tier = 'Senior' AND company_name IS NOT NULL
        GROUP BY company_name
        ORDER BY senior_postings DESC, company_name
        LIMIT 100
    )
    SELECT company_name,
           row_number() OVER (ORDER BY senior_postings DESC, company_name) AS place,
           senior_postings, listings, regions, top_salary
    FROM leaders
"""


def run_sql(cleansed: DataFrame, statement: str) -> DataFrame:
    """Run a Spark SQL query against a ``job_postings`` view of the eleven serving columns."""
    cleansed.to(SERVING_SCHEMA).createOrReplaceTempView(TABLE_NAME)
    return cleansed.sparkSession.sql(statement)


def query_table(
    table: ServingTable,
    statement: str,
    since_ms: int | None = None,
    until_ms: int | None = None,
) -> DataFrame:
    """Run a Spark SQL query on the serving table, pruning date partitions to a time range.

    ``job_postings`` has the declared columns. ``job_postings_by_date`` also has ``listing_date``,
    which the statement can filter on for further partition pruning.
    """
    if not table.exists():
        raise ValueError(f"there is no table {table.name}")
    postings = table.read_dated(since_ms, until_ms)
    postings.createOrReplaceTempView(f"{TABLE_NAME}_by_date")
    postings.drop("listing_date").createOrReplaceTempView(TABLE_NAME)
    return table.spark.sql(statement)


def filter_dimensions(
    cleansed: DataFrame, filters: Mapping[str, Collection[str]]
) -> DataFrame:
    """Keep postings that exactly match one of the allowed values in every given dimension."""
    for dimension, values in filters.items():
        cleansed = cleansed.filter(F.col(dimension).isin(list(values)))
    return cleansed


def summarise(cleansed: DataFrame, dimensions: Sequence[str | Column]) -> DataFrame:
    """Aggregate counts and salary measures by ``dimensions``. Spark prunes unselected measures."""
    return cleansed.groupBy(*dimensions).agg(
        F.count("*").alias("postings"),
        F.sum("average_salary").alias("salary_sum"),
        F.avg("average_salary").alias("mean_salary"),
        F.min("average_salary").alias("lowest_salary"),
        F.max("average_salary").alias("highest_salary"),
        F.avg("min_salary").alias("mean_min"),
        F.avg("max_salary").alias("mean_max"),
        F.min("min_salary").alias("lowest_min"),
        F.max("max_salary").alias("highest_max"),
    )


def summarise_hourly(cleansed: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Apply ``summarise`` per UTC hour of listing time, excluding postings without a valid time."""
    listed_ms = F.col(TIME_FIELD)
    hour_start = F.timestamp_millis(listed_ms - listed_ms % times.HOUR_MS).alias(
        "hour_start"
    )
    return summarise(
        cleansed.filter(times.within_years(listed_ms)), [hour_start, *dimensions]
    )


def region_tier_overview(cleansed: DataFrame, live_since_ms: int) -> DataFrame:
    """Report postings, distinct listings, mean salary and live postings by region and tier."""
    return cleansed.groupBy("region", "salary_tier").agg(
        F.count("*").alias("postings"),
        F.count_distinct("list_id").alias("listings"),
        F.avg("average_salary").alias("mean_salary"),
        F.count_if(F.col(TIME_FIELD) >= live_since_ms).alias("live_postings"),
    )


def cube(
    cleansed: DataFrame, dimensions: Sequence[str] = INDEXED_DIMENSIONS
) -> DataFrame:
    """Compute totals for every grouping set of the dimensions.

    ``rolled_up`` has one bit per dimension, the first being the most significant. A set bit marks
    a rolled-up dimension, which distinguishes a subtotal from a null in the data.

    Spark's built-in ``cube`` would shuffle every listing once per grouping set for the distinct
    count. Instead, each listing's few cells are co-located by ``list_id`` and aggregated within
    the partition. Adaptive execution would size those partitions before the explode multiplies
    their rows, so the partition count is derived from an upfront count of the postings.
    """
    max_cells = cleansed.count() * 2 ** len(dimensions)
    num_partitions = max(
        expected_cores(cleansed.sparkSession),
        math.ceil(max_cells / _CUBE_CELLS_PER_TASK),
    )
    rolled_up = F.col("rolled_up")
    aggregates = [
        F.sum("postings").alias("postings"),
        F.sum("salary_sum").alias("salary_sum"),
        F.min("lowest_salary").alias("lowest_salary"),
        F.max("highest_salary").alias("highest_salary"),
    ]
    measures = "salary_sum", "lowest_salary", "highest_salary"
    salary_cols = dict.fromkeys(measures, F.col("average_salary"))
    masked_dimensions = {
        name: F.when(F.bit_get(rolled_up, F.lit(bit)) == 0, F.col(name))
        for bit, name in enumerate(reversed(dimensions))
    }
    return (
        cleansed.withColumns({"postings": F.lit(1), **salary_cols})
        .groupBy("list_id", *dimensions)
        .agg(*aggregates)
        .repartition(num_partitions, "list_id")
        .withColumn("rolled_up", F.explode(F.lit(list(range(2 ** len(dimensions))))))
        .withColumns(masked_dimensions)
        .groupBy("list_id", rolled_up, *dimensions)
        .agg(*aggregates)
        .groupBy(rolled_up, *dimensions)
        .agg(F.count("list_id").alias("listings"), *aggregates)
        .select(
            rolled_up,
            *dimensions,
            "postings",
            "listings",
            (F.col("salary_sum") / F.col("postings")).alias("mean_salary"),
            "lowest_salary",
            "highest_salary",
        )
    )


def salary_histogram(
    cleansed: DataFrame, bucket_width: int = 1_000_000, upper_bound: int = 100_000_000
) -> DataFrame:
    """Count postings per category and salary bucket.

    Negative salaries share an underflow bucket; those at or above ``upper_bound``, an overflow one.
    """
    average_salary = F.col("average_salary")
    posting_count = F.col("postings")
    clipped = F.greatest(
        F.least(average_salary, F.lit(upper_bound)), F.lit(-bucket_width)
    )
    buckets = (
        cleansed.filter(salary.is_finite(average_salary))
        .groupBy(
            "category",
            (F.floor(clipped / bucket_width) * bucket_width).alias("bucket_start"),
        )
        .agg(F.count("*").alias("postings"))
    )
    category_window = Window.partitionBy("category")
    total = F.sum(posting_count).over(category_window)
    running_total = F.sum(posting_count).over(category_window.orderBy("bucket_start"))
    return buckets.withColumns(
        {"share": posting_count / total, "cumulative_share": running_total / total}
    )


def weekly_tier_mix(cleansed: DataFrame) -> DataFrame:
    """Pivot tier counts by category and week, with the current and previous week's senior share."""
    listed_ms = F.col(TIME_FIELD)
    tier = F.col("salary_tier")
    weekly_counts = (
        cleansed.filter(times.within_years(listed_ms))
        .groupBy("category", times.week_start(listed_ms).alias("week_start"))
        .agg(
            F.count_if(tier == salary.ENTRY).alias("entry_postings"),
            F.count_if(tier == salary.MID_LEVEL).alias("mid_postings"),
            F.count_if(tier == salary.SENIOR).alias("senior_postings"),
            (F.count_if(tier == salary.SENIOR) / F.count("*")).alias("senior_share"),
        )
    )
    category_window = Window.partitionBy("category").orderBy(F.unix_date("week_start"))
    previous_share = F.max("senior_share").over(category_window.rangeBetween(-7, -7))
    return weekly_counts.withColumn("previous_senior_share", previous_share)
