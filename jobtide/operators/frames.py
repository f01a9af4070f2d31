"""DataFrame helpers shared across jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.session import expected_cores, settings, wide_task_count


def with_expensive_column(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, such as a parse, that downstream filters use.

    Predicate pushdown copies a projected expression into the filter, evaluating it again. Spark
    does not do this for generators, so this column is computed once per row.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, as in grouping. Supports inner and left join types.

    Also used to attach group totals to rows without a window. The join never reuses the
    aggregation's partitioning, so adaptive query execution (AQE) can still split a skewed key.
    """
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def repartition_small_input(rows: DataFrame, tasks_per_core: float = 0.5) -> DataFrame:
    """Repartition a small input evenly across all cores before an expensive step.

    An input that already has more than ``tasks_per_core`` partitions per core is left unchanged.
    """
    cores = expected_cores(rows.sparkSession)
    is_small = rows.rdd.getNumPartitions() <= cores * tasks_per_core
    return rows.repartition(cores) if is_small else rows


def repartition_for_fan_out(rows: DataFrame) -> DataFrame:
    """Repartition rows evenly before a fan-out step such as ``explode``.

    AQE sizes tasks by their input, and would otherwise concentrate the work in a few tasks.
    """
    return rows.repartition(wide_task_count(rows.sparkSession))


def split_long_arrays(
    rows: DataFrame,
    array_col: str,
    size: Column,
    max_items: int = 2_000,
    longest: int | None = None,
) -> DataFrame:
    """Split long arrays into one row per slice, and repartition those rows across all tasks.

    Other rows are not shuffled. ``rows`` is scanned more than once, so it should be materialized
    with the array ``size`` in its own column. Passing the maximum size as ``longest`` saves a scan.
    """
    has_long_arrays = (
        rows.filter(size > max_items).count() > 0
        if longest is None
        else longest > max_items
    )
    if not has_long_arrays:
        return rows
    starts = F.sequence(F.lit(1), F.size(array_col), F.lit(max_items))
    slices = F.explode(
        F.transform(starts, lambda start: F.slice(array_col, start, max_items))
    )
    sliced_rows = rows.filter(size > max_items).withColumn(array_col, slices)
    return rows.filter(size <= max_items).unionByName(
        repartition_for_fan_out(sliced_rows)
    )


@contextmanager
def cached(rows: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed.

    ``eager`` populates the cache immediately, so two branches of one plan do not race to do it.
    """
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()
