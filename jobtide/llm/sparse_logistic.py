"""Sparse logistic regression with non-negative weights, for any number of features.

Elastic net regularization zeroes out features that merely correlate with a stronger one, so few
weights are non-zero. Training uses an active-set method: Spark finds the features that would
improve the fit, the driver fits them, and this repeats until no candidates remain. The result is
the optimum over all features.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LASSO, _RIDGE = 0.1, 0.002
_TOLERANCE, _FIRST_BATCH = 1e-4, 2_048


def fit_weights(
    features: DataFrame, labels: DataFrame
) -> tuple[dict[str, float], float]:
    """Fit the model and return the positive feature weights and the intercept.

    ``labels`` has ``example`` and a ``label`` in [0, 1], and is collected to the driver.
    ``features`` has ``example``, ``feature`` and a positive ``value``. It is scanned repeatedly,
    so it should be materialized.
    """
    spark = features.sparkSession
    examples, targets = (
        c.to_numpy() for c in labels.toArrow().sort_by("example").columns
    )
    if not len(examples):
        return {}, 0.0
    active, weights, batch_size = features.limit(0).toArrow(), {}, _FIRST_BATCH
    while True:
        active = active.sort_by([("feature", "ascending"), ("example", "ascending")])
        encoded = active["feature"].combine_chunks().dictionary_encode()
        names = encoded.dictionary.to_pylist()
        solution, intercept, probs = _solve(
            np.searchsorted(examples, active["example"].to_numpy()),
            encoded.indices.to_numpy(),
            active["value"].to_numpy(),
            targets,
            np.array([weights.get(name, 0.0) for name in names]),
        )
        weights = {
            name: weight for name, weight in zip(names, solution.tolist()) if weight > 0
        }

        fit = {
            "example": examples,
            "error": targets - probs,
            "doubt": probs * (1 - probs),
        }
        value = F.col("value")
        residuals = F.broadcast(spark.createDataFrame(pa.table(fit)))
        gradients = (
            features.join(residuals, "example")
            .groupBy("feature")
            .agg(
                (F.sum(value * F.col("error")) - _LASSO).alias("slope"),
                (F.sum(value * value * F.col("doubt")) + _RIDGE).alias("curvature"),
            )
        )
        active_names = _broadcast_features(features, encoded.dictionary)
        candidates = gradients.filter(F.col("slope") > _TOLERANCE).join(
            active_names, "feature", "anti"
        )
        gain = F.col("slope") ** 2 / F.col("curvature")
        top_names = (
            candidates.orderBy(gain.desc(), "feature")
            .limit(batch_size)
            .toArrow()["feature"]
        )
        if not len(top_names):
            return weights, intercept
        added = features.join(
            _broadcast_features(features, top_names), "feature", "semi"
        ).select(*features.columns)
        active = pa.concat_tables([active, added.toArrow()])
        batch_size = 2 * batch_size


def _broadcast_features(df: DataFrame, names: pa.Array) -> DataFrame:
    return F.broadcast(df.sparkSession.createDataFrame(pa.table({"feature": names})))


def _solve(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    warm_start: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Fit by projected Newton with backtracking; return weights, intercept and probabilities."""
    n, weights = len(labels), np.append(warm_start, 0.0)
    rows, columns = np.append(rows, np.arange(n)), np.append(
        columns, np.full(n, len(warm_start))
    )
    values = np.append(values, np.ones(n))
    lasso = np.append(np.full_like(warm_start, _LASSO), 0)
    lower_bounds = np.append(0 * warm_start, -np.inf)

    def log_odds(weights: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * weights[columns], n)

    def loss(weights: np.ndarray) -> float:
        z = log_odds(weights)
        return (
            np.sum(np.logaddexp(0, z) - labels * z)
            + (lasso + _RIDGE * weights / 2) @ weights
        )

    while True:
        probs = (1 + np.tanh(log_odds(weights) / 2)) / 2
        neg_grad = (
            np.bincount(columns, values * (labels - probs)[rows])
            - lasso
            - _RIDGE * weights
        )
        scaled_values = values * np.sqrt(probs * (1 - probs))[rows]
        hessian_diag = np.bincount(columns, scaled_values**2) + _RIDGE
        is_free = weights + neg_grad / hessian_diag > lower_bounds
        if (
            np.abs(np.where(is_free, neg_grad, weights * hessian_diag)).max()
            <= _TOLERANCE / 10
        ):
            break
        mask = is_free[columns]
        step = _newton_step(
            rows[mask],
            columns[mask],
            scaled_values[mask],
            neg_grad * is_free,
            hessian_diag,
        )
        step = np.where(is_free, step, neg_grad / hessian_diag)
        current_loss = loss(weights)
        while (
            new_loss := loss(np.maximum(weights + step, lower_bounds))
        ) > current_loss:
            step /= 2
        if new_loss == current_loss:
            break
        weights = np.maximum(weights + step, lower_bounds)
    return (weights * is_free)[:-1], float(weights[-1]), probs


def _newton_step(
    rows: np.ndarray,
    columns: np.ndarray,
    x: np.ndarray,
    neg_grad: np.ndarray,
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Solve (x'x + ridge) step = neg_grad for a sparse x by preconditioned conjugate gradients."""
    step = np.zeros_like(neg_grad)
    residual = neg_grad
    direction = neg_grad / hessian_diag
    norm_sq = initial_norm_sq = residual @ direction
    while norm_sq > initial_norm_sq / 100:
        x_direction = np.bincount(rows, x * direction[columns])
        hessian_product = (
            np.bincount(columns, x * x_direction[rows], len(step)) + _RIDGE * direction
        )
        alpha = norm_sq / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        norm_sq, prev_norm_sq = residual @ (residual / hessian_diag), norm_sq
        direction = residual / hessian_diag + norm_sq / prev_norm_sq * direction
    return step
