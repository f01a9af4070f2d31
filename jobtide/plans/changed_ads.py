"""Change data capture: load only the ads that are new or changed since earlier crawls."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import open_json
from jobtide.operators.frames import null_safe_join
from jobtide.operators.ranking import first_per_key, last_per_key
from jobtide.operators.scans import (
    blocks_for_hot_keys,
    max_before,
    with_running_aggregates,
)
from jobtide.plans.pages import ad_text, explode_ads
from jobtide.sources.batch_tables import AppendTable, KeyedTable
from jobtide.sources.storage import materialize

TRACKED_FIELDS = ("list_time", "subject", "min_salary", "max_salary")

_OBSERVATION_SCHEMA = "crawl_id BIGINT, list_id STRING, " + ", ".join(
    f"{f} STRING" for f in TRACKED_FIELDS
)
_CRAWL_BLOCK_BITS = 12


@dataclass(frozen=True)
class ChangedAds:
    """An ad change log and the last-seen state of each listing, stored under one folder."""

    spark: SparkSession
    folder: str

    def land(self, pages: DataFrame, batch: str) -> None:
        """Append new and changed ads. Each run needs complete crawls, newer than those loaded.

        An ad is ignored unless its crawl is newer than the one stored for the listing, so
        overlapping inputs add no duplicates. Retry an interrupted run with the same ``batch`` name.
        """
        if self._last_seen.has_batch(batch):
            return
        observations = materialize(_first_observations(pages))
        stored_state = self._last_seen.lookup(observations)
        stored_crawls = stored_state.select(
            "list_id", F.col("crawl_id").alias("stored_crawl")
        )
        new_rows = (
            null_safe_join(observations, stored_crawls, ["list_id"], "left")
            .filter(
                F.col("stored_crawl").isNull()
                | (F.col("crawl_id") > F.col("stored_crawl"))
            )
            .drop("stored_crawl")
        )
        history = new_rows.unionByName(stored_state, allowMissingColumns=True)
        self._changes.append(_detect_changes(history), batch)
        self._last_seen.upsert(
            last_per_key(new_rows.drop("ad"), ["list_id"], ["crawl_id"]), batch
        )

    def read(self) -> DataFrame:
        """Return all changes with their ``change_type``, tracked fields and ``ad`` as JSON."""
        columns = "crawl_id", "list_id", "change_type", *TRACKED_FIELDS, "ad"
        return self._changes.read().select(*columns)

    @property
    def _changes(self) -> AppendTable:
        schema = f"{_OBSERVATION_SCHEMA}, change_type STRING, ad STRING"
        return AppendTable(self.spark, f"{self.folder}/changes", schema)

    @property
    def _last_seen(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/last_seen", _OBSERVATION_SCHEMA, ["list_id"]
        )


def _first_observations(pages: DataFrame) -> DataFrame:
    ads = explode_ads(pages).select(
        "crawl_id", "page", "position", ad_text("list_id"), "ad"
    )
    ads_with_id = ads.dropna(subset="list_id")
    deduplicated = first_per_key(
        ads_with_id, ["crawl_id", "list_id"], ["page", "position"]
    )
    return deduplicated.select(
        "crawl_id", "list_id", *map(ad_text, TRACKED_FIELDS), "ad"
    )


def _detect_changes(history: DataFrame) -> DataFrame:
    tracked_values = F.struct(*TRACKED_FIELDS)
    block = blocks_for_hot_keys(
        history, "list_id", F.shiftright("crawl_id", _CRAWL_BLOCK_BITS)
    )
    previous = max_before(F.struct("crawl_id", tracked_values.alias("values")))
    change_type = F.when(F.col("previous").isNull(), "new").when(
        F.col("previous.values") != tracked_values, "changed"
    )
    return (
        with_running_aggregates(
            history, ["list_id"], "crawl_id", block, previous=previous
        )
        .withColumn("change_type", change_type)
        .filter(F.col("change_type").isNotNull() & F.col("ad").isNotNull())
        .withColumn("ad", open_json.object_as_json(F.col("ad")))
        .drop("previous")
    )
