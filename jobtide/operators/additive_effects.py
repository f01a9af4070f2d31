"""Weighted least squares for an additive fixed-effects model over categorical factors.

The input has one row per *cell*, a combination of non-null levels, with the cell's mean ``value``
and its ``weight``. Effects are returned as rows of ``factor``, ``level`` and ``effect``. Individual
effects are not uniquely identified, but their sum for each cell is.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.operators.frames import null_safe_join
from jobtide.sources.storage import materialize, scratch_tables

_LEVEL_KEYS = ["factor", "level"]
_LEVEL_SCHEMA = "factor STRING, level STRING"
_RELATIVE_RESIDUAL = 1e-13


def fit_effects(
    cells: DataFrame, large_factor: str, small_factors: Sequence[str]
) -> DataFrame:
    """Jointly fit a high-cardinality ``large_factor`` and low-cardinality ``small_factors``.

    The large factor is absorbed by demeaning within its groups (Frisch-Waugh-Lovell), leaving one
    unknown per small-factor level. The conjugate gradient method solves for those: each iteration
    is one aggregation, and the driver only holds vectors with one element per such level.
    """
    spark = cells.sparkSession
    weight = F.col("weight")
    level_index = F.col("_place")
    cell_levels = cells.select("*", F.inline(_level_structs(small_factors)))
    levels = (
        cell_levels.select(*_LEVEL_KEYS)
        .distinct()
        .toArrow()
        .sort_by([(key, "ascending") for key in _LEVEL_KEYS])
    )

    def create_level_df(name: str, data_type: str, values: np.ndarray) -> DataFrame:
        table = levels.append_column(name, pa.array(values))
        return spark.createDataFrame(table, f"{_LEVEL_SCHEMA}, {name} {data_type}")

    def collect_level_sums(df: DataFrame, *values: Column) -> np.ndarray:
        totals = np.zeros((len(levels), len(values)))
        for index, *sums in df.groupBy(level_index).agg(*map(F.sum, values)).collect():
            totals[index] = sums
        return totals.T

    with scratch_tables(spark) as store:
        cell_levels = store(
            cell_levels.join(
                create_level_df("_place", "BIGINT", np.arange(len(levels))), _LEVEL_KEYS
            )
        )
        mean = (F.sum(weight * F.col("value")) / F.sum(weight)).alias("mean")
        with_group_mean = null_safe_join(
            cell_levels, cell_levels.groupBy(large_factor).agg(mean), [large_factor]
        )
        level_weights, scale, rhs = collect_level_sums(
            with_group_mean,
            weight,
            weight * F.abs("value"),
            weight * (F.col("value") - F.col("mean")),
        )
        terms = store(_rank_one_terms(cell_levels, large_factor, small_factors))

        def matvec(vector: np.ndarray) -> np.ndarray:
            values = F.split(F.lit(",".join(map(str, vector.tolist()))), ",").cast(
                "array<double>"
            )
            dot_product = F.aggregate(
                "entries",
                F.lit(0.0),
                lambda acc, x: acc + x["entry"] * values[x["_place"]],
            )
            scaled = terms.select(
                (F.col("scale") * dot_product).alias("product"), "entries"
            )
            exploded = scaled.select("product", F.inline("entries"))
            return collect_level_sums(exploded, F.col("product") * F.col("entry"))[0]

        tolerance = _RELATIVE_RESIDUAL**2 * np.sum(scale**2 / level_weights)
        solution = _conjugate_gradients(matvec, rhs, level_weights, tolerance)
        small_effects = create_level_df("effect", "DOUBLE", solution)
        # A cell has one row per small factor, each holding one component of its fitted value.
        mean_residual = F.sum(
            weight * (F.col("value") - len(small_factors) * F.col("effect"))
        ) / F.sum(weight)
        large_effects = (
            cell_levels.join(small_effects, _LEVEL_KEYS)
            .groupBy(large_factor)
            .agg(mean_residual.alias("effect"))
        )
        return materialize(
            small_effects.union(
                large_effects.select(F.lit(large_factor), large_factor, "effect")
            )
        )


def with_fitted(
    cells: DataFrame, effects: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Add ``fitted``, the sum of the effects of each cell's levels."""
    fitted = cells.withColumn("fitted", F.lit(0.0))
    for factor in factors:
        factor_effects = effects.filter(F.col("factor") == factor)
        fitted = null_safe_join(
            fitted,
            factor_effects.select(F.col("level").alias(factor), "effect"),
            [factor],
        )
        fitted = fitted.withColumn("fitted", F.col("fitted") + F.col("effect")).drop(
            "effect"
        )
    return fitted


def _rank_one_terms(
    cell_levels: DataFrame, large_factor: str, small_factors: Sequence[str]
) -> DataFrame:
    """Decompose the reduced matrix into a sum of rank-one terms.

    Each term is ``scale`` times the outer product of the sparse vector ``entries`` with itself.
    Each combination of small-factor levels adds its weights, and each large-factor level subtracts
    the part explained by its mean. A term has at most one entry per small-factor level.
    """

    def build_terms(keys: Sequence[str], sign: int) -> DataFrame:
        weights = cell_levels.groupBy(*keys, "_place").agg(
            F.sum("weight").cast("double").alias("entry")
        )
        entries = F.collect_list(F.struct("_place", "entry")).alias("entries")
        scale = (sign * len(small_factors) / F.sum("entry")).alias("scale")
        return weights.groupBy(*keys).agg(scale, entries).drop(*keys)

    return build_terms(small_factors, 1).union(build_terms([large_factor], -1))


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / preconditioner
    error = residual @ direction
    while error > tolerance:
        product = matvec(direction)
        if (curvature := direction @ product) <= 0:
            raise ArithmeticError("rounding errors keep the effects from settling")
        solution = solution + error / curvature * direction
        residual = residual - error / curvature * product
        prev_error = error
        error = residual @ (residual / preconditioner)
        direction = residual / preconditioner + error / prev_error * direction
    return solution


def _level_structs(factors: Sequence[str]) -> Column:
    return F.array(*[_level_struct(factor, F.col(factor)) for factor in factors])


def _level_struct(factor: str, level: Column) -> Column:
    return F.struct(F.lit(factor).alias("factor"), level.alias("level"))
