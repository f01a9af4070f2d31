"""Decompose pay into employer, region and category fixed effects.

A region's raw mean is confounded by its employer mix. Fitting the three effects jointly on log
pay allows regions to be compared while controlling for employer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.salary import finite_pay
from jobtide.operators.additive_effects import fit_effects, with_fitted
from jobtide.plans.listings import current_listings
from jobtide.sources.storage import materialize, write_table

_FACTORS = ("company_name", "region", "category")


def fit_pay_effects(postings: DataFrame, effects_folder: str) -> DataFrame:
    """Write the effects, and return observed and fitted pay per employer, region and category."""
    cells = _aggregate_by_factors(postings)
    effects = write_table(fit_effects(cells, _FACTORS[0], _FACTORS[1:]), effects_folder)
    return with_fitted(cells, effects, _FACTORS).select(
        *_FACTORS,
        F.col("weight").alias("listings"),
        F.exp("value").alias("observed_pay"),
        F.exp("fitted").alias("fitted_pay"),
    )


def region_index(postings: DataFrame) -> DataFrame:
    """Compute each region's observed and adjusted pay index relative to the whole market.

    ``net_index`` controls for employer and category, so it is only meaningful for regions that
    share employers with other regions.
    """
    cells = _aggregate_by_factors(postings)
    listing_count = F.col("listings")
    effects = fit_effects(cells, _FACTORS[0], _FACTORS[1:]).filter(
        F.col("factor") == "region"
    )
    mean_log_pay = F.sum(F.col("weight") * F.col("value")) / F.sum("weight")
    regions = materialize(
        cells.groupBy("region")
        .agg(F.sum("weight").alias("listings"), mean_log_pay.alias("observed"))
        .join(effects.select(F.col("level").alias("region"), "effect"), "region")
    )

    def compute_index(log_value: Column) -> Column:
        market_mean = regions.agg(
            F.sum(listing_count * log_value) / F.sum(listing_count)
        ).scalar()
        return F.exp(log_value - market_mean)

    return regions.select(
        "region",
        listing_count,
        compute_index(F.col("observed")).alias("observed_index"),
        compute_index(F.col("effect")).alias("net_index"),
    )


def _aggregate_by_factors(postings: DataFrame) -> DataFrame:
    with_log_pay = postings.withColumn("log_pay", F.ln(finite_pay()))
    listings = current_listings(with_log_pay, *_FACTORS, "log_pay").dropna()
    aggregates = F.count("*").alias("weight"), F.avg("log_pay").alias("value")
    return materialize(listings.groupBy(*_FACTORS).agg(*aggregates))
