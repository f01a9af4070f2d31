"""Impute pay for listings that omit it, instead of treating it as zero.

The model is a ridge regression of log pay on hashed binary features for title terms, employer,
region and category. Feature hashing fixes the model size regardless of the number of employers.
Training examples get Cauchy weights instead of being filtered: outliers such as hourly rates or
extra zeros lie far from the median, so they have little influence on the fit.
"""

from datetime import datetime

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.cells import strip_float_suffix
from jobtide.functions.salary import DEFAULT_TIERS, finite_pay
from jobtide.functions.text import fold
from jobtide.models.holdout import Predictions, split, title_terms
from jobtide.operators.quantiles import exact_quantiles
from jobtide.plans.listings import current_listings
from jobtide.sources.storage import materialize

# A listing's weight is halved at this many interquartile ranges of log pay from the median.
_HALF_WEIGHT_RANGES = 2.0

# Regularization strength as an equivalent listing count. Shrinks rare employers toward the market.
_PRIOR_LISTINGS = 3.0

# Training stops only when an iteration's relative loss improvement falls below this tolerance.
_TOLERANCE = 1e-3
_NO_ITERATION_LIMIT = 2**31 - 1

HASHED_FEATURES = 2**16


def predict_pay(
    postings: DataFrame, train_before: datetime, num_features: int = HASHED_FEATURES
) -> Predictions:
    """Train on listings with pay received before ``train_before``, and predict pay for the rest.

    Terms are hashed into ``num_features`` buckets, regardless of the number of listings. The score
    is the median absolute log error; the baseline always predicts the training median.
    """
    input_cols = "subject", "company_name", "region", "category"
    postings = postings.withColumn("finite_pay", finite_pay())
    listings = current_listings(
        postings, "received_at", "pay", "finite_pay", *input_cols
    )
    listings = materialize(listings.withColumn("terms", _terms()).drop(*input_cols))
    train_df, scoring_df = split(listings, "pay", train_before)

    fractions = {"low": 0.25, "median": 0.5, "high": 0.75}
    quartiles = exact_quantiles(train_df, [], "finite_pay", fractions)
    median, log_iqr = quartiles.select(
        "median", F.ln(F.col("high") / F.col("low"))
    ).first()
    # Without training data, fall back to the lower bound of the mid-level tier.
    median = median or DEFAULT_TIERS.mid_level
    label = F.ln(F.col("finite_pay") / median)
    weight = 1 / (1 + (label / (_HALF_WEIGHT_RANGES * (log_iqr or 1))) ** 2)
    weighted_train_df = train_df.withColumns({"label": label, "weight": weight})
    predictions = materialize(
        _predict_log_ratio(scoring_df, weighted_train_df, num_features).select(
            "list_id",
            "row_kind",
            F.col("pay").alias("actual_pay"),
            (F.exp("log_ratio") * median).alias("predicted_pay"),
        )
    )
    errors = [
        F.abs(F.ln(pred) - F.ln("actual_pay"))
        for pred in ("predicted_pay", F.lit(median))
    ]
    score, baseline = predictions.agg(
        *[F.percentile_approx(error, 0.5) for error in errors]
    ).first()
    return Predictions(predictions, "median absolute log error", score, baseline)


def _terms() -> Column:
    categoricals = {
        "employer": fold(F.col("company_name")),
        "region": strip_float_suffix(F.col("region")),
        "category": strip_float_suffix(F.col("category")),
    }
    tokens = [
        F.concat_ws("=", F.lit(f"#{name}"), value)
        for name, value in categoricals.items()
    ]
    return F.concat(title_terms(), F.array(*tokens))


def _predict_log_ratio(
    scoring_df: DataFrame, train_df: DataFrame, num_features: int
) -> DataFrame:
    """Fit on ``train_df`` and add ``log_ratio``, the predicted ln(pay / median), to ``scoring_df``."""
    weight, label = F.col("weight"), F.col("label")
    aggregates = F.sum(weight), F.sum(weight * label**2), F.min(label) < F.max(label)
    total_weight, sum_squares, has_variance = train_df.agg(*aggregates).first()
    if not has_variance:
        return scoring_df.withColumn("log_ratio", F.lit(0.0))

    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=num_features, binary=True
    )
    model = LinearRegression(
        predictionCol="log_ratio",
        weightCol="weight",
        regParam=_PRIOR_LISTINGS * (sum_squares / total_weight) ** 0.5 / total_weight,
        standardization=False,
        solver="l-bfgs",
        tol=_TOLERANCE,
        maxIter=_NO_ITERATION_LIMIT,
    ).fit(hashing_tf.transform(train_df))
    return model.transform(hashing_tf.transform(scoring_df))
