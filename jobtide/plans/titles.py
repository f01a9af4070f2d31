"""Job title reports. Titles are normalised before comparison, and a *term* is a word bigram."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.functions.binding import let
from jobtide.functions.text import contains_phrase, fold, ngrams
from jobtide.operators.quantiles import interpolated, ranked_values
from jobtide.operators.ranking import top_overall
from jobtide.plans.listings import current_listings, priced_listings
from jobtide.schemas import TIME_FIELD


def search(postings: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Return one row per phrase and current listing whose title contains it as whole words."""

    def match_phrases(title: Column) -> Column:
        matches = [
            F.when((title != "") & contains_phrase(title, fold(F.lit(phrase))), phrase)
            for phrase in dict.fromkeys(phrases)
        ]
        return F.array_compact(F.array(*matches).cast("array<string>"))

    listings = current_listings(postings, "subject", "company_name", "region")
    return listings.select(
        F.explode(let(fold(F.col("subject")), match_phrases)).alias("phrase"), "*"
    )


def term_salaries(postings: DataFrame, min_listings: int = 10) -> DataFrame:
    """Compute mean and exact median pay per term found in at least ``min_listings`` listings."""
    term_pay = priced_listings(postings, "subject").select(_explode_terms(), "pay")
    listing_count = F.sum("occurrences")
    return (
        ranked_values(term_pay, ["term"], "pay")
        .filter(F.col("total") >= min_listings)
        .groupBy("term")
        .agg(
            listing_count.alias("listings"),
            (F.sum(F.col("pay") * F.col("occurrences")) / listing_count).alias(
                "mean_pay"
            ),
            interpolated("pay", 0.5).alias("median_pay"),
        )
    )


def trending_terms(
    postings: DataFrame, last_day: date, days: int = 7, k: int = 50
) -> DataFrame:
    """Return the top ``k`` terms by listing growth in the last ``days`` versus the prior period.

    Both counts use add-one smoothing to avoid dividing by zero for new terms.
    """
    listed_ms = F.col(TIME_FIELD)
    recent = F.col("recent")
    earlier = F.col("earlier")
    is_recent = listed_ms >= times.epoch_ms(last_day - timedelta(days=days - 1))
    in_period = times.within_days(
        listed_ms, last_day - timedelta(days=2 * days - 1), last_day
    )
    titles = (
        postings.filter(in_period & F.col("list_id").isNotNull())
        .groupBy("list_id", "subject")
        .agg(F.max(is_recent).alias("recent"), F.max(~is_recent).alias("earlier"))
    )
    terms = (
        titles.select(_explode_terms(), "list_id", recent, earlier)
        .groupBy("term", "list_id")
        .agg(F.max(recent).alias("recent"), F.max(earlier).alias("earlier"))
        .groupBy("term")
        .agg(F.count_if(recent).alias("recent"), F.count_if(earlier).alias("earlier"))
        .filter(recent > 0)
        .withColumn("growth", (recent + 1) / (earlier + 1))
    )
    top_terms = top_overall(terms, [F.desc("growth"), F.asc("term")], k)
    return top_terms.select("term", "place", recent, earlier, "growth")


def _explode_terms() -> Column:
    return F.explode(F.array_distinct(ngrams(fold(F.col("subject")), 2))).alias("term")
