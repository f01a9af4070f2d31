"""Tables maintained incrementally by merging in batches of postings."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.functions import times
from jobtide.functions.salary import DEFAULT_TIERS, SalaryTiers
from jobtide.plans.cleanse import cleanse
from jobtide.plans.listings import VERSION_ORDER
from jobtide.schemas import TIME_FIELD
from jobtide.sources.batch_tables import KeyedTable

_VERSION_COLUMNS = {
    "record_no": "BIGINT",
    "ad_id": "STRING",
    "subject": "STRING",
    "company_name": "STRING",
    "region": "STRING",
    "category": "STRING",
    "average_salary": "DOUBLE",
    "salary_tier": "STRING",
    TIME_FIELD: "BIGINT",
}

_ROLLUP_KEYS = ("listing_date", "region", "salary_tier")
_ROLLUP_SCHEMA = """
    listing_date DATE, region STRING, salary_tier STRING,
    postings BIGINT, salary_sum DOUBLE, last_increment STRING, last_added BIGINT
"""


@dataclass(frozen=True)
class CurrentListings:
    """A table with the latest version of each listing, regardless of batch arrival order."""

    spark: SparkSession
    folder: str
    tiers: SalaryTiers = DEFAULT_TIERS

    def merge(self, postings: DataFrame, batch: str) -> None:
        """Upsert the batch's listings, keeping the latest version of each."""
        versions = cleanse(postings.dropna(subset="list_id"), self.tiers).select(
            "list_id",
            *_VERSION_COLUMNS,
            F.col("received_at").alias("first_received_at"),
        )
        self._table.merge(versions, batch, _get_latest_versions)

    def read(self) -> DataFrame:
        """Return one row per listing, with the time its first record was received."""
        return self._table.read()

    @property
    def _table(self) -> KeyedTable:
        columns = ", ".join(
            f"{name} {data_type}" for name, data_type in _VERSION_COLUMNS.items()
        )
        schema = f"list_id STRING, {columns}, first_received_at TIMESTAMP"
        return KeyedTable(self.spark, self.folder, schema, ["list_id"])


@dataclass(frozen=True)
class DailyRollup:
    """Totals per listing date, region and tier, retained after the source postings expire."""

    spark: SparkSession
    folder: str
    tiers: SalaryTiers = DEFAULT_TIERS

    def add(self, postings: DataFrame, batch: str) -> None:
        """Add postings by listing date, including late arrivals. Idempotent per ``batch`` name."""
        updates = cleanse(postings, self.tiers).withColumns(
            {
                "listing_date": times.listing_date(F.col(TIME_FIELD)),
                "postings": F.lit(1),
                "salary_sum": F.col("average_salary"),
                "last_increment": F.lit(batch),
            }
        )
        added_count = F.when(F.col("last_increment") == batch, F.col("postings"))
        aggregates = [
            F.sum("postings").alias("postings"),
            F.sum("salary_sum").alias("salary_sum"),
            F.lit(batch).alias("last_increment"),
            F.sum(added_count).alias("last_added"),
        ]
        self._table.merge(
            updates, batch, lambda df: df.groupBy(*_ROLLUP_KEYS).agg(*aggregates)
        )

    def read(self) -> DataFrame:
        """Return the totals, with the number of ``postings`` added by the latest batch."""
        is_latest = F.col("last_increment") == F.lit(self._table.last_batch())
        added_count = (
            F.when(is_latest, F.col("last_added")).otherwise(0).alias("added_postings")
        )
        return self._table.read().select(
            *_ROLLUP_KEYS, "postings", "salary_sum", added_count
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.folder, _ROLLUP_SCHEMA, _ROLLUP_KEYS)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_df = versions.groupBy("list_id").agg(
        F.max_by(F.struct(*_VERSION_COLUMNS), F.struct(*VERSION_ORDER)).alias("newest"),
        F.min("first_received_at").alias("first_received_at"),
    )
    return latest_df.select("list_id", "newest.*", "first_received_at")
