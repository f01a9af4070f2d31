"""Predict a listing's category from its title, to fill missing values and find miscategorized ads.

The model is a decision list (Yarowsky, 1994): each unigram and bigram maps to its most frequent
category, and a title is classified by its highest-confidence term. With one row per term, training
is an aggregation and inference is a join, regardless of the number of terms and categories.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.models.holdout import Predictions, split, title_terms
from jobtide.operators.frames import null_safe_join
from jobtide.plans.listings import current_listings
from jobtide.sources.storage import materialize

# Pseudocount of counterexamples added to each term, which lowers the confidence of rare terms.
_CONFIDENCE_SMOOTHING = 2


def classify_titles(postings: DataFrame, train_before: datetime) -> Predictions:
    """Train on categorized listings received before ``train_before``, and classify the rest.

    The score is accuracy. The baseline always predicts the most frequent training category, which
    is also the fallback for titles with no higher-confidence term.
    """
    listings = materialize(
        current_listings(postings, "received_at", "subject", "category")
    )
    train_df, scoring_df = split(listings, "category", train_before)

    fallback = (
        _learn_term_rules(train_df.withColumn("term", F.lit("")))
        .select("rule.*")
        .first()
    )
    default_confidence, majority_category = fallback or (0.0, None)
    default_rule = F.struct(
        F.lit(default_confidence).alias("confidence"),
        F.lit(majority_category).cast("string").alias("category"),
    )
    rules = _learn_term_rules(train_df.withColumn("term", F.explode(title_terms())))
    confident_rules = rules.filter(F.col("rule.confidence") > default_confidence)
    best_rule = F.coalesce(F.max("rule"), default_rule)
    terms = scoring_df.withColumn("term", F.explode_outer(title_terms()))
    predictions = materialize(
        null_safe_join(terms, confident_rules, ["term"], "left")
        .groupBy("list_id", "row_kind", "category")
        .agg(
            best_rule["category"].alias("predicted_category"),
            best_rule["confidence"].alias("confidence"),
        )
    )
    matches = [
        F.col("category") == pred
        for pred in (F.col("predicted_category"), majority_category)
    ]
    score, baseline = predictions.agg(
        *[F.avg(is_match.cast("int")) for is_match in matches]
    ).first()
    return Predictions(predictions, "accuracy", score, baseline)


def _learn_term_rules(occurrences: DataFrame) -> DataFrame:
    confidence = F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)
    category = F.min_by("category", F.struct(-F.col("count"), "category"))
    rule = F.struct(confidence.alias("confidence"), category.alias("category"))
    return (
        occurrences.groupBy("term", "category")
        .count()
        .groupBy("term")
        .agg(rule.alias("rule"))
    )
