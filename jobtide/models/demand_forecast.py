"""Top-down forecasting of daily postings per region.

Most regions have too little data to estimate weekly seasonality, so seasonality and trend are
fitted to market-wide totals. The forecast is then allocated by each region's share of postings on
recent, non-outlier days.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtide.plans.trends import daily_counts
from jobtide.sources.storage import materialize

_HALF_LIFE_DAYS = 21
_IRLS_ITERATIONS = 30

# Huber loss: log residuals above this are penalized linearly, so spikes barely affect the fit.
_ROBUST_LOSS_THRESHOLD = 0.05


def forecast_postings(
    postings: DataFrame, first_day: date, last_known_day: date, days_ahead: int = 7
) -> DataFrame:
    """Forecast the days after the training period, with actuals and a 7-day naive baseline."""
    train_days = (last_known_day - first_day).days + 1
    last_day = last_known_day + timedelta(days=days_ahead)
    series = materialize(
        daily_counts(postings.dropna(subset="region"), first_day, last_day)
    )
    step = F.col("step")

    # Only one market-wide total per training day is collected to the driver.
    daily_totals = np.zeros(train_days)
    for day, total in (
        series.filter(step < train_days).groupBy(step).sum("postings").collect()
    ):
        daily_totals[day] = total
    forecast_totals, day_weights = _forecast_daily_totals(daily_totals, days_ahead)
    day_weights *= daily_totals > 0
    share_per_posting = (
        day_weights / (day_weights.sum() or 1) / np.maximum(daily_totals, 1)
    )

    region_window = Window.partitionBy("region")
    share = F.sum(F.col("postings") * F.get(F.lit(share_per_posting), step)).over(
        region_window
    )
    naive_forecast = F.lag("postings", 7, 0).over(region_window.orderBy(step))
    return (
        series.withColumns({"share": share, "naive_postings": naive_forecast})
        .filter((step >= train_days) & (F.col("share") > 0))
        .select(
            "region",
            F.col("listing_date").alias("forecast_date"),
            F.col("postings").alias("actual_postings"),
            "naive_postings",
            (F.col("share") * F.lit(forecast_totals)[step - train_days]).alias(
                "forecast_postings"
            ),
        )
    )


def _forecast_daily_totals(
    daily_totals: np.ndarray, days_ahead: int
) -> tuple[np.ndarray, np.ndarray]:
    """Forecast daily totals by robust regression of log totals on weekday and trend.

    Also returns each training day's weight in the fit, which is low for older days and outliers.
    """
    days = np.arange(-len(daily_totals), days_ahead)
    design = np.column_stack([np.eye(7)[days % 7], days / len(daily_totals)])
    x_train = design[days < 0]
    x_future = design[days >= 0]
    log_totals = np.log1p(daily_totals)
    weights = recency = 2.0 ** (days[days < 0] / _HALF_LIFE_DAYS)
    for _ in range(_IRLS_ITERATIONS):
        sqrt_weights = np.sqrt(weights)
        coefs = np.linalg.lstsq(
            x_train * sqrt_weights[:, None], log_totals * sqrt_weights, rcond=None
        )[0]
        weights = recency / np.maximum(
            np.abs(log_totals - x_train @ coefs), _ROBUST_LOSS_THRESHOLD
        )
    return np.expm1(np.maximum(x_future @ coefs, 0)), weights
