"""Document quality classification using text features and site-level priors.

A logistic classifier scores each text. Site priors come from hierarchical empirical Bayes: a
path's rate of high-quality documents is shrunk toward its host's rate, and the host's toward the
corpus rate. Shrinkage strength at each level is estimated from the between-site variance, so a
small site stays close to its parent while a large site's estimate is dominated by its own data.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions.binding import let
from jobtide.llm.documents import (
    DOC_KEY,
    key_columns,
    select_keyed_texts,
    text_or_empty,
    join_results,
)
from jobtide.llm.quality_rules import RATIOS, measure
from jobtide.llm.sparse_logistic import fit_weights
from jobtide.operators.frames import repartition_for_fan_out, null_safe_join
from jobtide.session import expected_cores
from jobtide.sources.storage import materialize, scratch_tables

_MIN_PROBABILITY = 1e-4
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e9
_STEM_LENGTHS = range(3, 8)
_TYPICAL_TERM_COUNT = 100
_RIDGE, _TOLERANCE = 1.0, 1e-8


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model and the positive label rate of its training data."""

    weights: tuple[float, ...]
    intercept: float
    base_rate: float

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds of a positive label for a feature array."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda x, weight: x * weight
        )
        return F.aggregate(
            terms, F.lit(self.intercept), lambda acc, x: acc + F.zeroifnull(x)
        )


@dataclass(frozen=True)
class TextClassifier:
    """Models that predict quality from text statistics and toxicity from a weighted term sum."""

    quality: LogisticModel
    toxicity: LogisticModel
    term_weights: tuple[tuple[str, float], ...]

    @property
    def toxic_words(self) -> tuple[str, ...]:
        """The whole words that have a toxicity weight, excluding prefix features."""
        return tuple(term for term, _ in self.term_weights if not term.endswith("-"))


def url_host(url: Column) -> Column:
    """Return the URL's lowercase host without a leading ``www.``, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL's path, or an empty string for root-level pages."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def fit_classifier(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000
) -> TextClassifier:
    """Fit a classifier on at most ``max_labels`` labelled documents, sampled by ID hash.

    ``labels`` must contain ``doc_id`` and the 0/1 labels ``quality`` and ``toxic``. Null labels are
    ignored, and multiple labels are averaged per ID and then across identical texts. With no
    labels, every text gets a probability of 0.5.
    """
    label_means = [
        F.avg(F.col(name).cast("double")).alias(name) for name in ("quality", "toxic")
    ]
    matched_labels = (
        labels.groupBy("doc_id")
        .agg(*label_means)
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_labels
    )
    with scratch_tables(docs.sparkSession) as store:
        labelled = select_keyed_texts(docs).join(F.broadcast(sampled_labels), "doc_id")
        deduplicated = labelled.groupBy("doc_id").agg(
            F.min("text").alias("text"), *label_means
        )
        train_docs = store(
            repartition_for_fan_out(deduplicated.groupBy("text").agg(*label_means))
        )
        quality_model = _fit_logistic(train_docs, _shape_features(), "quality")
        return TextClassifier(quality_model, *_fit_toxicity(train_docs))


def classify(
    docs: DataFrame, model: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Add ``quality`` and ``toxicity`` probabilities and a ``kept`` flag.

    ``kept`` is true when quality is at least 0.5 and toxicity is at most 0.5. Also adds the
    intermediate probabilities: ``text_quality`` from the text alone, and ``host_quality`` and
    ``path_quality`` from the site's other documents.

    A null host or path is treated as a separate site, and null text as empty. Duplicate rows count
    once toward their site and get the same result. IDs may be null.

    Long texts are not truncated, other columns are preserved unless an output column has the same
    name, and empty input returns no rows.
    """
    key_exprs = {**key_columns(), "host": host, "path": path}
    with scratch_tables(docs.sparkSession) as store:
        text_scores = docs.select(
            *[expr.alias(name) for name, expr in key_exprs.items()],
            _sigmoid(model.quality.log_odds(_shape_features())).alias("text_quality"),
        ).dropDuplicates(list(key_exprs))
        with_term_sums = null_safe_join(
            text_scores, _term_sums(docs, model), DOC_KEY, "left"
        )
        toxicity = _sigmoid(model.toxicity.log_odds(F.array("term_sum")))
        text_scores = store(
            with_term_sums.withColumn("toxicity", toxicity).drop("term_sum")
        )
        with_posteriors = with_site_posteriors(text_scores)
        log_likelihood_ratio = _logit(F.col("text_quality")) - _logit(
            F.lit(model.quality.base_rate)
        )
        scored = with_posteriors.withColumn(
            "quality", _sigmoid(log_likelihood_ratio + _logit(F.col("path_quality")))
        )
        meets_thresholds = (F.col("quality") >= 0.5) & (F.col("toxicity") <= 0.5)
        return join_results(
            docs, materialize(scored.withColumn("kept", meets_thresholds)), key_exprs
        )


def with_site_posteriors(text_scores: DataFrame) -> DataFrame:
    """Add ``host_quality`` and ``path_quality`` from ``host``, ``path`` and ``text_quality``.

    Each is a leave-one-out beta posterior mean, so a row's own score is not counted twice.
    """
    text_quality = F.col("text_quality")
    global_mean = text_scores.agg(F.coalesce(F.avg(text_quality), F.lit(0.5))).first()[
        0
    ]
    path_stats = text_scores.groupBy("host", "path").agg(
        F.count("*").alias("path_n"), F.sum(text_quality).alias("path_good")
    )
    host_stats = path_stats.groupBy("host").agg(
        F.sum("path_n").alias("host_n"), F.sum("path_good").alias("host_good")
    )
    site_stats = null_safe_join(path_stats, host_stats, ["host"])
    host_mean = F.col("host_good") / F.col("host_n")
    host_strength = _estimate_prior_strength(
        host_stats, "host", F.lit(global_mean), F.lit(text_scores.count())
    )
    path_strength = _estimate_prior_strength(
        site_stats, "path", host_mean, F.col("host_n")
    )

    def posterior_mean(level: str, prior: Column, strength: float) -> Column:
        other_sum = F.col(f"{level}_good") - text_quality
        other_count = F.col(f"{level}_n") - 1
        return (other_sum + strength * prior) / (other_count + strength)

    host_quality = posterior_mean("host", F.lit(global_mean), host_strength)
    return null_safe_join(text_scores, site_stats, ["host", "path"]).select(
        *text_scores.columns,
        host_quality.alias("host_quality"),
        posterior_mean("path", host_quality, path_strength).alias("path_quality"),
    )


def _estimate_prior_strength(
    site_stats: DataFrame, level: str, parent_mean: Column, parent_n: Column
) -> float:
    """Estimate a level's prior strength, as a document pseudo-count, by the method of moments.

    Site means vary around their parent's mean from sampling noise alone. The excess variance gives
    the within-site correlation, which is 1 / (strength + 1) in a beta-binomial model.
    """
    n = F.col(f"{level}_n")
    expected_variance = parent_mean * (1 - parent_mean) * (1 - n / parent_n)
    observed_variance = n * (F.col(f"{level}_good") / n - parent_mean) ** 2
    excess, max_excess = site_stats.agg(
        F.sum(observed_variance - expected_variance), F.sum(expected_variance * (n - 1))
    ).first()
    if not max_excess or excess <= 0:
        return _STRONGEST_PRIOR
    return min(max(max_excess / excess - 1, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def _shape_features() -> Column:
    def build_features(metrics: Column) -> Column:
        ratios = [metrics[name] for name in RATIOS]
        return F.array(
            F.log1p(metrics["n_words"]), *map(F.log1p, ratios), *map(F.cbrt, ratios)
        )

    return let(measure(F.col("text")), build_features)


def _explode_term_features(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Explode texts into ``feature`` rows with word position ``place`` and word count ``n_terms``.

    Features are whole words and their prefixes (marked with a trailing hyphen), so rare forms of a
    word share weights.
    """
    terms = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"\p{L}+"), 0)
    tokenized = texts.select(*key_cols, terms.alias("terms")).withColumn(
        "n_terms", F.size("terms")
    )
    # An outer generator is required to stop Spark from repeating the regex in an inferred filter.
    occurrences = tokenized.select(
        *key_cols, "n_terms", F.posexplode_outer("terms").alias("place", "feature")
    )
    word, stem_marker = F.col("feature"), F.lit("-")
    stems = [
        F.when(F.length(word) > n, F.concat(word.substr(1, n), stem_marker))
        for n in _STEM_LENGTHS
    ]
    occurrences = occurrences.withColumn("feature", F.explode(F.array(word, *stems)))
    return occurrences.filter(F.col("feature").isNotNull())


def _term_value(term_frequency: Column) -> Column:
    """Return the sublinear term frequency, normalised by text length."""
    return F.sqrt(term_frequency * F.sqrt(_TYPICAL_TERM_COUNT / (F.col("n_terms") + 1)))


def _term_sums(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Compute ``term_sum`` for each document that contains at least one weighted feature.

    Occurrences are aggregated first, so each weight is looked up once per document regardless of
    term frequency.
    """
    weights = dict(model.term_weights)
    matched_terms = _explode_term_features(select_keyed_texts(docs), *DOC_KEY).filter(
        F.col("feature").isin(list(weights))
    )
    value = _term_value(F.size(F.collect_set("place"))).alias("value")
    feature_values = matched_terms.groupBy(*DOC_KEY, "n_terms", "feature").agg(value)
    weight = F.from_json(F.lit(json.dumps(weights)), "map<string, double>")[
        F.col("feature")
    ]
    return feature_values.groupBy(*DOC_KEY).agg(
        F.sum(weight * F.col("value")).alias("term_sum")
    )


def _fit_toxicity(
    train_docs: DataFrame,
) -> tuple[LogisticModel, tuple[tuple[str, float], ...]]:
    """Fit term weights jointly so benign words gain no weight by co-occurring with toxic ones."""
    spark = train_docs.sparkSession
    texts = train_docs.filter("toxic IS NOT NULL").select(
        F.xxhash64("text").alias("example"), F.col("toxic").alias("label"), "text"
    )
    # Skip features that never occur in a toxic text, since their weight can only be 0.
    toxic_features = (
        _explode_term_features(texts.filter("label > 0")).select("feature").distinct()
    )
    occurrences = _explode_term_features(
        texts.repartition(expected_cores(spark), "example"), "example"
    )
    occurrences = occurrences.join(F.broadcast(toxic_features), "feature", "semi")
    value = _term_value(F.count("*")).alias("value")
    feature_values = (
        occurrences.groupBy("example", "n_terms", "feature").agg(value).drop("n_terms")
    )
    with scratch_tables(spark) as store:
        weights, intercept = fit_weights(
            store(feature_values), texts.select("example", "label")
        )
    base_rate = texts.agg(
        (F.zeroifnull(F.sum("label")) + 1) / (F.count("*") + 2)
    ).first()[0]
    return LogisticModel((1.0,), intercept, base_rate), tuple(weights.items())


def _fit_logistic(
    train_docs: DataFrame, features: Column, label_col: str
) -> LogisticModel:
    """Fit ridge logistic regression on standardised features by Newton's method with step halving."""
    table = (
        train_docs.filter(F.col(label_col).isNotNull())
        .select(features, label_col)
        .toArrow()
    )
    if not len(table):
        return LogisticModel((), 0.0, 0.5)
    raw_features = np.stack(table[0].to_numpy())
    labels = table[1].to_numpy()
    mean = raw_features.mean(axis=0)
    std = np.maximum(raw_features.std(axis=0), 0.01)
    x = np.column_stack([(raw_features - mean) / std, np.ones(len(raw_features))])

    def loss(weights: np.ndarray) -> float:
        z = x @ weights
        return np.sum(np.logaddexp(0, z) - labels * z) + _RIDGE * weights @ weights / 2

    weights, step = np.zeros(x.shape[1]), np.ones(x.shape[1])
    while np.abs(step).max() > _TOLERANCE:
        probs = (1 + np.tanh(x @ weights / 2)) / 2
        hessian = (x.T * (probs * (1 - probs))) @ x + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, x.T @ (labels - probs) - _RIDGE * weights)
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
    coefs = weights[:-1] / std
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    return LogisticModel(
        tuple(coefs.tolist()), float(weights[-1] - coefs @ mean), float(base_rate)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _logit(probability: Column) -> Column:
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return F.log(clipped / (1 - clipped))
