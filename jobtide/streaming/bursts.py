"""Detect bulk posting: bursts of closely spaced postings from the same employer.

A session window would either need a watermark, which drops late postings, or re-emit all sessions
in every batch. Instead, the stream aggregates each employer's postings into fixed time *slots*. The
slot length equals the maximum gap, so all postings in a slot belong to the same burst and a late
posting updates only its own slot. Slots are sessionized into bursts on read. By default, even the
largest employer has at most 48 slots per day.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions import times
from jobtide.schemas import TIME_FIELD
from jobtide.sources.batch_tables import KeyedTable
from jobtide.streaming.runner import start_stream

_SLOT_SCHEMA = (
    "company_name STRING, slot BIGINT, first_ms BIGINT, last_ms BIGINT, postings BIGINT"
)


@dataclass(frozen=True)
class BurstDetector:
    """A burst detector with state in ``folder``. A gap over ``max_gap`` starts a new burst."""

    spark: SparkSession
    folder: str
    max_gap: timedelta = timedelta(minutes=30)

    def start(
        self,
        postings: DataFrame,
        *,
        interval: str | None = None,
        expected_bytes: int = 0,
    ) -> StreamingQuery:
        """Start upserting slot aggregates. ``expected_bytes`` is the input's size on storage."""
        listed_ms = F.col(TIME_FIELD)
        slot = F.floor(listed_ms / times.duration_ms(self.max_gap))
        slots = (
            postings.filter(
                F.col("company_name").isNotNull() & times.within_years(listed_ms)
            )
            .groupBy("company_name", slot.alias("slot"))
            .agg(
                F.min(listed_ms).alias("first_ms"),
                F.max(listed_ms).alias("last_ms"),
                F.count("*").alias("postings"),
            )
        )
        checkpoint_dir = f"{self.folder}/progress"
        state_options = {"large_state": True, "expected_bytes": expected_bytes}
        return start_stream(
            slots, self._slots.upsert, checkpoint_dir, interval, **state_options
        )

    def bursts(self, min_postings: int = 3) -> DataFrame:
        """Return completed and ongoing bursts with their first and last listing times."""
        window = Window.partitionBy("company_name").orderBy("slot")
        gap_ms = F.col("first_ms") - F.lag("last_ms").over(window)
        return (
            self._slots.read()
            .withColumn("after_pause", gap_ms > times.duration_ms(self.max_gap))
            .withColumn("burst", F.count_if("after_pause").over(window))
            .groupBy("company_name", "burst")
            .agg(
                F.timestamp_millis(F.min("first_ms")).alias("burst_start"),
                F.timestamp_millis(F.max("last_ms")).alias("burst_end"),
                F.sum("postings").alias("postings"),
            )
            .filter(F.col("postings") >= min_postings)
            .drop("burst")
        )

    @property
    def _slots(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/slots", _SLOT_SCHEMA, ["company_name", "slot"]
        )
