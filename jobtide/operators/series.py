"""Count aggregations over a bounded range, such as the days of a report or the hours of a week."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS_PER_WORD = 62


def dense_counts(df: DataFrame, key: str, step: Column, num_steps: int) -> DataFrame:
    """Count ``postings`` per key and ``step`` from 0 to ``num_steps - 1``, filling gaps with 0.

    All rows must fall within that range, which bounds the size of the map collected per key.
    """
    counts = df.groupBy(key, step.cast("int").alias("step")).count()
    counts_by_step = F.map_from_entries(F.collect_list(F.struct("step", "count")))
    return (
        counts.groupBy(key)
        .agg(counts_by_step.alias("counts"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(num_steps - 1))))
        .select(
            key,
            "step",
            F.zeroifnull(F.try_element_at("counts", "step")).alias("postings"),
        )
    )


def span_counts(spans: DataFrame, key: str, distinct_cols: Sequence[str]) -> DataFrame:
    """Count the ``rows`` whose span covers each ``step``, and their distinct values, per key.

    Each input row covers the non-negative steps ``first`` to ``last``, inclusive. Spans are merged
    as bitmasks to avoid shuffling a value once for every step it covers.
    """
    first = F.col("first")
    last = F.col("last")
    word = F.col("word")
    word_indices = F.sequence(
        F.floor(first / _STEPS_PER_WORD), F.floor(last / _STEPS_PER_WORD)
    )

    def step_bit(step: Column) -> Column:
        shift = F.least(
            F.greatest(step - word * _STEPS_PER_WORD, F.lit(0)), F.lit(_STEPS_PER_WORD)
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), shift.cast("int"))

    masks = (
        spans.filter(first <= last)
        .withColumn("word", F.explode(word_indices))
        .withColumn("bits", step_bit(last + 1) - step_bit(first))
    )
    distinct_masks = {
        name: masks.dropna(subset=name)
        .groupBy(key, word, name)
        .agg(F.bit_or("bits").alias("bits"))
        for name in distinct_cols
    }
    masks_by_measure = {"rows": masks, **distinct_masks}
    count_dfs = [
        df.groupBy(key, word, "bits").agg(F.count("*").alias(name))
        for name, df in masks_by_measure.items()
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), count_dfs)
        .withColumn(
            "place", F.explode(F.sequence(F.lit(0), F.lit(_STEPS_PER_WORD - 1)))
        )
        .filter(F.bit_get("bits", "place") == 1)
        .groupBy(key, (word * _STEPS_PER_WORD + F.col("place")).alias("step"))
        .agg(*[F.zeroifnull(F.sum(name)).alias(name) for name in masks_by_measure])
    )
