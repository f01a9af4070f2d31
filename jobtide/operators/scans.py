"""Running aggregates per key, without shuffling all rows of a key to one task.

A window partitioned by key sorts each key on one core. This module splits each key into *blocks*
of consecutive rows. One window runs within each block, a second runs over the block totals, and
each row's result combines the two.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_KEY_ROWS = 10_000
_MAX_LISTED_HOT_KEYS = 1_000


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate of ``value`` over the rows strictly before or after a row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    looks_back: bool

    def over(self, value: Column, partition_by: Sequence[str], order_by: str) -> Column:
        """Return the aggregate as a window expression.

        Aggregates over following rows reverse the sort order to keep evaluation linear in time.
        """
        window = Window.partitionBy(*partition_by).orderBy(
            F.asc(order_by) if self.looks_back else F.desc(order_by)
        )
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_before(value: Column) -> RunningAggregate:
    """Define a sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, looks_back=True)


def sum_after(value: Column) -> RunningAggregate:
    """Define a sum over following rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, _add, looks_back=False)


def max_before(value: Column) -> RunningAggregate:
    """Define a maximum over preceding rows.

    Equivalent to ``lag`` for a struct whose first field is the ordering column.
    """
    return RunningAggregate(value, F.max, F.greatest, looks_back=True)


def min_after(value: Column) -> RunningAggregate:
    """Define a minimum over following rows.

    Equivalent to ``lead`` for a struct whose first field is the ordering column.
    """
    return RunningAggregate(value, F.min, F.least, looks_back=False)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add one column for each running aggregate.

    ``order_by`` must be unique within a key, and ``block`` must be non-decreasing in that order. A
    key whose rows all have a null block is not split and costs no more than a plain window.
    """
    with_block_key = rows.withColumn("_block", block_key(keys, block))
    block_totals = (
        with_block_key.filter(block.isNotNull())
        .groupBy("_block")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    partition_cols = [f"_block.{key}" for key in keys]
    cross_block_exprs = [
        agg.over(F.col(name), partition_cols, "_block._number").alias(name)
        for name, agg in aggregates.items()
    ]
    cross_block_totals = block_totals.select(
        "_block", F.struct(*cross_block_exprs).alias("_outside")
    )
    result_cols = {
        name: agg.combine(
            F.col("_outside")[name], agg.over(agg.value, ["_block"], order_by)
        )
        for name, agg in aggregates.items()
    }
    return (
        with_block_key.join(cross_block_totals, "_block", "left")
        .withColumns(result_cols)
        .drop("_block", "_outside")
    )


def block_key(keys: Sequence[str], block: Column) -> Column:
    """Return the partition key used by ``with_running_aggregates``.

    Rows already partitioned by this key are not shuffled again.
    """
    return F.struct(*keys, block.alias("_number"))


def blocks_for_hot_keys(
    rows: DataFrame, key: str, block: Column, hot_key_threshold: int = HOT_KEY_ROWS
) -> Column:
    """Return ``block`` for keys with more than ``hot_key_threshold`` rows, and null otherwise.

    When most keys have few rows, splitting them all would shuffle the table several times, so this
    runs one count to find the hot keys. If there are more than ``_MAX_LISTED_HOT_KEYS``, every key
    is split.
    """
    key_counts = rows.groupBy(F.xxhash64(key).alias("key_hash")).count()
    hot_keys = key_counts.filter(F.col("count") > hot_key_threshold).take(
        _MAX_LISTED_HOT_KEYS + 1
    )
    if len(hot_keys) > _MAX_LISTED_HOT_KEYS:
        return block
    return F.when(F.xxhash64(key).isin([row.key_hash for row in hot_keys]), block)


def _add(first: Column, second: Column) -> Column:
    return F.zeroifnull(first) + F.zeroifnull(second)
