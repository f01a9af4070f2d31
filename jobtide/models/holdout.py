"""Shared helpers for the predictive models: time-based train/test split and title features."""

import json
import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.functions.binding import let
from jobtide.functions.text import fold, ngrams
from jobtide.sources.storage import remember

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """Model predictions, with test scores for the model and a constant baseline.

    The scores are None if there are no test rows.
    """

    rows: DataFrame
    measure: str
    score: float | None
    baseline_score: float | None

    def report(self, folder: str) -> None:
        """Log the scores and write them to ``scores.json`` in a new folder."""
        scores = {
            "measure": self.measure,
            "model": self.score,
            "baseline": self.baseline_score,
        }
        log.info("scores on the test rows: %s", scores)
        remember(self.rows.sparkSession, f"{folder}/scores.json", json.dumps(scores))


def split(
    listings: DataFrame, label_col: str, train_before: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split listings into a training set and the remaining rows to score.

    The training set holds labelled listings received before ``train_before``. The remaining rows
    get a ``row_kind`` of ``test`` if they are labelled and ``missing`` otherwise.
    """
    has_label = F.col(label_col).isNotNull()
    is_training = has_label & (
        F.col("received_at") < times.timestamp_literal(train_before)
    )
    row_kind = F.when(has_label, "test").otherwise("missing")
    return listings.filter(is_training), listings.filter(~is_training).withColumn(
        "row_kind", row_kind
    )


def title_terms() -> Column:
    """Return the distinct unigrams and bigrams of the normalized ``subject`` (empty if null)."""
    title = fold(F.coalesce("subject", F.lit("")))
    return let(title, lambda text: F.array_union(ngrams(text, 1), ngrams(text, 2)))
