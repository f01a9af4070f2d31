"""Streaming pay change detection per listing and enrichment with median market pay."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions import salary
from jobtide.operators.frames import cached, repartition_small_input
from jobtide.operators.quantiles import exact_quantiles
from jobtide.operators.ranking import last_per_key
from jobtide.operators.scans import (
    blocks_for_hot_keys,
    max_before,
    with_running_aggregates,
)
from jobtide.plans.cleanse import decode
from jobtide.schemas import TIME_FIELD
from jobtide.sources.batch_tables import AppendTable, KeyedTable
from jobtide.sources.storage import materialize
from jobtide.streaming.runner import BatchWriter, start_stream

MARKET_LABEL_SCHEMA = """
    msg_offset BIGINT, list_id STRING, region STRING, category STRING,
    pay DOUBLE, market_pay DOUBLE, pay_ratio DOUBLE
"""

_MARKET_KEYS = ["region", "category"]
_LAST_PAY_SCHEMA = f"list_id STRING, {TIME_FIELD} BIGINT, pay DOUBLE"
_PAY_CHANGE_SCHEMA = f"""
    record_no BIGINT, list_id STRING, {TIME_FIELD} BIGINT,
    old_pay DOUBLE, new_pay DOUBLE, direction STRING
"""
_MIN_RECORD_NO = -(2**63)
_RECORD_BLOCK_BITS = 16


@dataclass(frozen=True)
class PayChangeDetector:
    """Detect pay increases and decreases per listing and persist the events under ``folder``.

    Each listing's latest timestamp and pay are stored in a state table and joined to each batch.
    A per-key state function would send all records of a hot key through a single Python call.
    """

    spark: SparkSession
    folder: str

    def start(
        self, postings: DataFrame, *, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query. Micro-batches must arrive in ``record_no`` order.

        A record with pay is accepted only if its listing time is later than that of all previous
        records for the listing, so duplicates and late-arriving older versions are ignored.
        """
        pay_df = postings.select(
            "record_no", "list_id", TIME_FIELD, salary.pay().alias("pay")
        )
        return start_stream(
            pay_df.dropna(), self._detect, f"{self.folder}/progress", interval
        )

    def changes(self) -> DataFrame:
        """Return the pay changes detected so far."""
        return self._changes.read()

    def _detect(self, batch_df: DataFrame, batch_name: str) -> None:
        versions_df = batch_df.groupBy("list_id", TIME_FIELD).agg(
            F.min("record_no").alias("record_no"),
            F.min_by("pay", "record_no").alias("pay"),
        )
        state_df = self._last_pay.lookup(batch_df).withColumn(
            "record_no", F.lit(_MIN_RECORD_NO)
        )
        block = blocks_for_hot_keys(
            batch_df, "list_id", F.shiftright("record_no", _RECORD_BLOCK_BITS)
        )
        latest_preceding = max_before(F.struct(TIME_FIELD, "pay"))
        with_previous_df = with_running_aggregates(
            versions_df.unionByName(state_df),
            ["list_id"],
            "record_no",
            block,
            old=latest_preceding,
        )
        previous, pay = F.col("old"), F.col("pay")
        is_accepted = previous.isNull() | (F.col(TIME_FIELD) > previous[TIME_FIELD])

        # Write the state last, so a replayed batch finds either the previous state or its output.
        with cached(with_previous_df.filter(is_accepted)) as accepted_df:
            changes_df = accepted_df.filter(pay != previous["pay"]).select(
                "record_no",
                "list_id",
                TIME_FIELD,
                previous["pay"].alias("old_pay"),
                pay.alias("new_pay"),
                F.when(pay > previous["pay"], "up")
                .otherwise("down")
                .alias("direction"),
            )
            self._changes.append(changes_df, batch_name)
            latest_df = last_per_key(
                accepted_df.drop("record_no", "old"), ["list_id"], [TIME_FIELD]
            )
            self._last_pay.upsert(latest_df, batch_name)

    @property
    def _changes(self) -> AppendTable:
        return AppendTable(self.spark, f"{self.folder}/changes", _PAY_CHANGE_SCHEMA)

    @property
    def _last_pay(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/last_pay", _LAST_PAY_SCHEMA, ["list_id"]
        )


def market_pay(postings: DataFrame) -> DataFrame:
    """Compute the exact median pay per region and category, ignoring postings without pay."""
    pay_df = postings.select(*_MARKET_KEYS, salary.pay().alias("pay")).dropna()
    return exact_quantiles(pay_df, _MARKET_KEYS, "pay", {"market_pay": 0.5}).drop(
        "total"
    )


def start_market_labeling(
    messages: DataFrame,
    stored_postings: DataFrame,
    write_batch: BatchWriter,
    progress: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Enrich each raw message that has pay with its market median and pay-to-median ratio.

    The medians are materialized once per query start. Spark therefore knows their size and
    broadcasts them only if it is below the broadcast join threshold.
    """
    market_df = materialize(market_pay(stored_postings))

    def label_batch(batch_df: DataFrame, batch_name: str) -> None:
        pay_df = (
            decode(repartition_small_input(batch_df))
            .withColumn("pay", salary.pay())
            .dropna(subset="pay")
        )
        pay_ratio = (F.col("pay") / F.col("market_pay")).alias("pay_ratio")
        labeled_df = pay_df.join(market_df, _MARKET_KEYS, "left")
        write_batch(
            labeled_df.select(
                "msg_offset", "list_id", *_MARKET_KEYS, "pay", "market_pay", pay_ratio
            ),
            batch_name,
        )

    return start_stream(
        messages.select("msg_offset", "msg_value"), label_batch, progress, interval
    )
