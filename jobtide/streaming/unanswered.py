"""Monitor the raw topic for messages whose listing does not reach the stored log in time.

A stream-stream outer join would pair every message of a listing with every record of it, and its
watermark would drop late records and delay output for the newest messages. Instead, arrivals are
aggregated to the first and last timestamp per listing and *slot*, a time bucket of length ``wait``.
A message is answered if the last arrival in its own slot is at or after its send time, or if the
first arrival in the next slot is within ``wait``. This requires one lookup per message.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobtide.functions.json_text import decode_utf8
from jobtide.operators.frames import cached, null_safe_join
from jobtide.sources.batch_tables import KeyedTable
from jobtide.streaming.runner import start_stream

_SLOT_KEYS = ["list_id", "slot_us"]
_ARRIVALS_SCHEMA = "list_id STRING, slot_us BIGINT, first_us BIGINT, last_us BIGINT"
_REPORTED_SCHEMA = "msg_offset BIGINT, list_id STRING, slot_us BIGINT, time_us BIGINT, answered BOOLEAN"


@dataclass(frozen=True)
class ArrivalMonitor:
    """Track messages whose listing does not arrive within ``wait``, storing state in ``folder``."""

    spark: SparkSession
    folder: str
    wait: timedelta = timedelta(minutes=10)

    def start(
        self, messages: DataFrame, postings: DataFrame, *, interval: str | None = None
    ) -> StreamingQuery:
        """Start monitoring both streams. Only messages with an all-digit key are tracked."""
        sent_df = messages.select(
            F.lit(True).alias("is_message"),
            "msg_offset",
            decode_utf8(F.col("msg_key")).alias("list_id"),
            F.unix_micros("sent_at").alias("time_us"),
        )
        received_df = postings.select(
            F.lit(False).alias("is_message"),
            "list_id",
            F.unix_micros("received_at").alias("time_us"),
        )
        events_df = (
            sent_df.unionByName(received_df, allowMissingColumns=True)
            .filter(F.col("list_id").rlike(r"\A\d+\z"))
            .withColumn("slot_us", F.col("time_us") - F.pmod("time_us", self._wait_us))
        )

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            with cached(batch_df):
                self._update(batch_df, batch_name)

        return start_stream(
            events_df, process_batch, f"{self.folder}/progress", interval
        )

    def unanswered(self) -> DataFrame:
        """Return messages with no matching record yet. Late records can still resolve them."""
        sent_at = F.timestamp_micros("time_us").alias("sent_at")
        pending_df = self._reported.read().filter(~F.col("answered"))
        return pending_df.select("msg_offset", "list_id", sent_at)

    def _update(self, events_df: DataFrame, batch_name: str) -> None:
        sent_df = events_df.filter("is_message").drop("is_message")
        received_df = events_df.filter(~F.col("is_message"))
        time_bounds = dict.fromkeys(["first_us", "last_us"], F.col("time_us"))
        new_arrivals_df = received_df.withColumns(time_bounds).select(
            *_SLOT_KEYS, *time_bounds
        )
        self._arrivals.merge(new_arrivals_df, batch_name, _aggregate_arrival_bounds)

        new_messages_df = self._checked(
            sent_df, self._arrivals.lookup(sent_df.select("list_id"))
        )
        pending_df = self._reported.lookup(received_df.select("list_id")).filter(
            ~F.col("answered")
        )
        rechecked_df = self._checked(pending_df, new_arrivals_df)
        changes_df = new_messages_df.filter(~F.col("answered")).unionByName(
            rechecked_df.filter("answered")
        )
        self._reported.upsert(changes_df, batch_name)

    def _checked(self, sent_df: DataFrame, arrivals: DataFrame) -> DataFrame:
        sent_us = F.col("time_us")
        next_slot_df = arrivals.withColumn("slot_us", F.col("slot_us") - self._wait_us)
        arrival_bounds_df = (
            arrivals.drop("first_us")
            .unionByName(next_slot_df.drop("last_us"), allowMissingColumns=True)
            .groupBy(*_SLOT_KEYS)
            .agg(
                F.max("last_us").alias("last_here"),
                F.min("first_us").alias("first_next"),
            )
        )
        is_answered = (F.col("last_here") >= sent_us) | (
            F.col("first_next") <= sent_us + self._wait_us
        )
        return null_safe_join(sent_df, arrival_bounds_df, _SLOT_KEYS, "left").select(
            "msg_offset",
            *_SLOT_KEYS,
            sent_us,
            is_answered.eqNullSafe(True).alias("answered"),
        )

    @property
    def _wait_us(self) -> int:
        return self.wait // timedelta(microseconds=1)

    @property
    def _arrivals(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/arrivals", _ARRIVALS_SCHEMA, _SLOT_KEYS
        )

    @property
    def _reported(self) -> KeyedTable:
        keys = ["list_id", "msg_offset", "time_us"]
        return KeyedTable(self.spark, f"{self.folder}/reported", _REPORTED_SCHEMA, keys)


def _aggregate_arrival_bounds(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy(*_SLOT_KEYS).agg(
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us")
    )
