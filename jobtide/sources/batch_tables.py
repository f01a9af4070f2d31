"""Parquet tables written incrementally in named batches.

Writes are atomic and idempotent: a batch whose ID is already committed is ignored, so an
interrupted job can be safely rerun. Each table supports one writer at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtide.operators.frames import cached, null_safe_join
from jobtide.operators.ranking import last_per_key
from jobtide.sources import storage
from jobtide.sources.commits import CommitLog, select_parts_to_compact

_NUM_BUCKETS = 1_024


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. ``schema`` is a DDL column list."""

    spark: SparkSession
    folder: str
    schema: str

    def append(self, df: DataFrame, batch_id: str) -> None:
        """Append a batch of rows."""
        storage.write_once(df, self.folder, f"batch-{batch_id}")

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return storage.read_batches(self.spark, self.folder, self.schema)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key. ``schema`` is a DDL column list.

    Each batch writes only its upserted rows as a new part, and reads return the latest row per key.
    Small parts are compacted as they accumulate, and a commit log tracks the active ones. Rows are
    sorted by a hash bucket of the first key column so lookups can skip other buckets. The cost of a
    batch therefore scales with its own size, not with the table's size or history.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        parts = self._state()["parts"]
        base, deltas = (
            self._newest(self._rows(group), group) for group in (parts[:1], parts[1:])
        )
        # The base part is the largest; the anti join avoids shuffling it while deltas are small.
        changed_keys = self._rows(parts[1:]).select(*self.keys)
        return null_safe_join(base, changed_keys, self.keys, "left_anti").union(deltas)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return current rows matching the key columns in ``keys_df``; the first key is required."""
        parts = self._state()["parts"]
        if not parts:
            return self.read()
        df = self._rows(parts)
        join_keys = [key for key in self.keys if key in keys_df.columns]
        buckets = keys_df.agg(F.collect_set(self._bucket())).first()[0]
        if len(buckets) < _NUM_BUCKETS:
            df = df.filter(f"_bucket IN ({', '.join(map(str, buckets)) or 'NULL'})")
        matches = null_safe_join(
            df, keys_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )
        return self._newest(matches, parts)

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the batch has been committed."""
        return self._log.has_batch(batch_id)

    def last_batch(self) -> str | None:
        """Return the ID of the last committed batch, if any."""
        return self._log.last_batch()

    def upsert(self, df: DataFrame, batch_id: str) -> None:
        """Insert or replace rows. ``df`` must not contain duplicate keys."""
        if self.has_batch(batch_id):
            # A stateful stream commits its state only once the batch's rows have been computed.
            df.write.format("noop").mode("append").save()
            return
        state = self._state()
        version = state["version"] + 1
        parts = [*state["parts"], self._write(df, version)]
        if parts_to_compact := select_parts_to_compact(parts, self._size):
            compacted_df = self._newest(self._rows(parts_to_compact), parts_to_compact)
            partitioned_df = compacted_df.repartitionByRange(self._bucket(), *self.keys)
            parts[-len(parts_to_compact) :] = [self._write(partitioned_df, version)]
        self._log.commit(batch_id, lambda _: {"version": version, "parts": parts})

    def merge(
        self, df: DataFrame, batch_id: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge rows into the table. ``combine`` reduces its input to one row per key."""
        if self.last_batch() is None:
            self.upsert(combine(df), batch_id)
        elif not self.has_batch(batch_id):
            with cached(combine(df), eager=False) as updates_df:
                self.upsert(
                    combine(updates_df.unionByName(self.lookup(updates_df))), batch_id
                )

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.folder}/_commits")

    def _state(self) -> dict:
        return self._log.state() or {"version": 0, "parts": []}

    def _bucket(self) -> Column:
        return F.pmod(F.hash(self.keys[0]), _NUM_BUCKETS)

    def _size(self, part: str) -> int:
        return storage.size_in_bytes(self.spark, f"{self.folder}/{part}")

    def _write(self, df: DataFrame, version: int) -> str:
        part = f"v{version:012}-{storage.unique_name()}"
        versioned_df = df.withColumns(
            {"_bucket": self._bucket(), "_version": F.lit(version)}
        )
        versioned_df.sortWithinPartitions("_bucket").write.parquet(
            f"{self.folder}/{part}"
        )
        return part

    def _rows(self, parts: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(f"{self.schema}, _bucket INT, _version INT")
        df = reader.parquet(*[f"{self.folder}/{part}" for part in parts])
        return df if parts else df.limit(0)

    def _newest(self, df: DataFrame, parts: Sequence[str]) -> DataFrame:
        df = df.drop("_bucket")
        if len(parts) > 1:
            df = last_per_key(df, self.keys, ["_version"])
        return df.drop("_version")
