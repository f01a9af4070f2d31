"""Queries that fit a model to the postings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from jobtide.models import (
    demand_forecast,
    job_families,
    pay_effects,
    pay_prediction,
    salary_bands,
    title_category,
)
from jobtide.queries.period import END_OF_TRAINING, FIRST_DAY, LAST_DAY
from jobtide.sources.storage import new_folder
from jobtide.sources.tables import POSTINGS


def fit_salary_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three salary tiers to each category's pay distribution."""
    return salary_bands.fit_bands(POSTINGS.read(spark, data_dir))


def fit_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit employer, region and category effects, and return observed and fitted pay."""
    effects_folder = new_folder(spark, "pay-effects")
    return pay_effects.fit_pay_effects(POSTINGS.read(spark, data_dir), effects_folder)


def region_pay_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each region's pay against the market, raw and adjusted for employer and category."""
    return pay_effects.region_index(POSTINGS.read(spark, data_dir))


def predict_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict pay for listings with no salary and for held-out listings with a known salary."""
    predictions = pay_prediction.predict_pay(
        POSTINGS.read(spark, data_dir), END_OF_TRAINING
    )
    predictions.report(new_folder(spark, "pay-model"))
    return predictions.rows


def classify_title_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the category from the title for uncategorised and held-out listings."""
    predictions = title_category.classify_titles(
        POSTINGS.read(spark, data_dir), END_OF_TRAINING
    )
    predictions.report(new_folder(spark, "category-model"))
    return predictions.rows


def forecast_daily_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily posting counts per region for the last week."""
    last_training_day = LAST_DAY - timedelta(days=7)
    postings = POSTINGS.read(spark, data_dir)
    return demand_forecast.forecast_postings(postings, FIRST_DAY, last_training_day)


def discover_job_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each current listing to a job family derived from the free-text titles."""
    return job_families.assign_job_families(POSTINGS.read(spark, data_dir))


def job_family_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pay quartiles per job family."""
    return job_families.pay_quartiles_by_family(POSTINGS.read(spark, data_dir))
