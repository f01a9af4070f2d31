"""Exact quantiles per group.

Spark's ``percentile`` holds every distinct value of a group in the memory of one task. This module
counts each distinct value first, then ranks the values in blocks of adjacent values.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.scans import with_running_aggregates, sum_after, sum_before

_BLOCKS_PER_DOUBLING = 256


def ranked_values(
    df: DataFrame, keys: Sequence[str], value_col: str, block: Column | None = None
) -> DataFrame:
    """Return each group's distinct non-null values with their frequency and rank.

    ``occurrences`` counts the rows with the value, ``below`` counts those with a smaller value and
    ``total`` counts all non-null rows. The default blocks are log-scaled, and each holds at most
    tens of thousands of distinct 32-bit floats.
    """
    value = F.col(value_col)
    occurrences = F.col("occurrences")
    if block is None:
        block = F.floor(
            F.signum(value) * F.log2(F.abs(value) + 1) * _BLOCKS_PER_DOUBLING
        )
    counts = (
        df.filter(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("occurrences"))
    )
    # A non-nullable block lets both branches of the running aggregation reuse one shuffle.
    aggregates = {"below": sum_before(occurrences), "above": sum_after(occurrences)}
    ranked = with_running_aggregates(
        counts, keys, value_col, F.zeroifnull(block), **aggregates
    )
    return ranked.withColumn(
        "total", F.col("below") + occurrences + F.col("above")
    ).drop("above")


def value_at(value_col: str, position: Column) -> Column:
    """Build an aggregate over ``ranked_values`` for the value at a zero-based position."""
    return F.max(F.when(F.col("below") <= position, F.col(value_col)))


def nearest_rank(value_col: str, percent: int) -> Column:
    """Build an aggregate over ``ranked_values`` for the nearest-rank percentile."""
    return F.max(
        F.when(F.col("below") * 100 < F.col("total") * percent, F.col(value_col))
    )


def interpolated(value_col: str, fraction: float) -> Column:
    """Build an aggregate over ``ranked_values`` for a linearly interpolated quantile."""
    position = (F.col("total") - 1) * fraction
    lower = value_at(value_col, F.floor(position))
    upper = value_at(value_col, F.ceil(position))
    weight = F.max(position - F.floor(position))
    return F.when(lower == upper, lower).otherwise(
        lower * (1 - weight) + upper * weight
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with its non-null count in ``total`` and a column per quantile."""
    quantiles = [
        interpolated(value_col, fraction).alias(name)
        for name, fraction in fractions.items()
    ]
    return (
        ranked_values(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.max("total").alias("total"), *quantiles)
    )
