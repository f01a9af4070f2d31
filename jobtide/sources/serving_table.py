"""The serving table: cleansed postings stored as Parquet and registered in the Spark catalog.

The table is partitioned by ``listing_date``, so time filters and expiry touch few files, and then
by ``load_id``. A commit log in the table directory tracks the live loads for each date. Appends and
rewrites take effect on commit, so ``read`` always sees every row exactly once, and any process can
open the table from its directory alone. A directory without a commit log is read-only.

Replaced and expired partitions are deleted if this process wrote them. Those written by earlier
processes are also removed from the table, but their files remain and are listed by ``leftovers``.
"""

import hashlib
import re
from collections.abc import Collection, Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtide.functions import times
from jobtide.schemas import (
    CLEANSED_FIELDS,
    INDEXED_DIMENSIONS,
    SERVING_SCHEMA,
    TIME_FIELD,
    with_string_fields,
)
from jobtide.session import small_file_settings, settings
from jobtide.sources import storage
from jobtide.sources.commits import MAX_PARTS, CommitLog, select_parts_to_compact

TABLE_NAME = "job_postings"

_PARTITION_COLUMNS = "listing_date DATE, load_id STRING"
_LOAD_PART_SEPARATOR = "~"
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITIONS_PER_STATEMENT = 500

# The table gets a new generation ID each time it is created. A dropped table has none.
_DROPPED_STATE = {"generation": None, "dimensions": [], "live": {}, "replaced": []}


class Partition(NamedTuple):
    """A partition for one listing date and load. ``day`` is the raw value from its path."""

    day: str
    load_id: str

    @property
    def listing_date(self) -> date | None:
        """The parsed listing date, or None for a null-date partition."""
        return (
            None if self.day == _NULL_DATE_PARTITION else date.fromisoformat(self.day)
        )


class ServingTable:
    """A serving table handle. Appends may run at any time; if two rewrites conflict, one fails."""

    def __init__(self, spark: SparkSession, name: str = TABLE_NAME) -> None:
        self.spark = spark
        # Qualify the name so the temporary view for ad-hoc SQL cannot shadow the table.
        self.name = name if "." in name else f"{spark.catalog.currentDatabase()}.{name}"
        if not self.exists() and storage.exists(spark, self.location):
            self._attach()

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "ServingTable":
        """Open the serving table in a database at ``folder``, which must contain no other data."""
        location = storage.qualify_path(spark, folder)
        if set(storage.child_names(spark, location)) - {TABLE_NAME}:
            raise ValueError(f"{folder} holds other data than a serving table")
        database = "jobtide_" + hashlib.sha256(location.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {{path}}", path=location
        )
        return cls(spark, f"{database}.{TABLE_NAME}")

    @cached_property
    def location(self) -> str:
        """The table's root directory."""
        if self.exists():
            details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
            return {row.col_name: row.data_type for row in details}["Location"]
        database, _, table = self.name.rpartition(".")
        details = dict(self.spark.sql(f"DESCRIBE DATABASE {database}").collect())
        return f"{details['Location']}/{table}"

    @property
    def progress_folder(self) -> str:
        """The loading stream's checkpoint directory. A migration starts a new one."""
        return f"{self.location}/_progress/{self._own_state()['generation']}"

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            generation = storage.process_scoped_name()
            self._log.commit(
                generation, lambda _: _DROPPED_STATE | {"generation": generation}
            )
            self._attach()

    def drop(self) -> None:
        """Drop the table, including its data and loader checkpoint, if it exists."""
        if self.exists():
            self.settle()
            partitions = self.partitions()
            checkpoint_dir = self.progress_folder
            self._log.commit(storage.unique_name(), lambda _: _DROPPED_STATE)
            self.close()
            for folder in (*map(self._path, partitions), checkpoint_dir):
                storage.remove_if_owned(self.spark, folder)

    def recreate(self) -> None:
        """Replace the table with an empty one."""
        self.drop()
        self.create()

    def close(self) -> None:
        """Unregister the table from the catalog, keeping its data so it can be reopened."""
        self._own_state()
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")

    def added_dimensions(self) -> list[str]:
        """Return the names of the string columns added to the eleven base columns."""
        return (self._log.state() or _DROPPED_STATE)["dimensions"]

    def add_dimensions(self, names: Sequence[str]) -> None:
        """Add string columns, which are null for existing rows. Skip any already added."""
        reserved = (*CLEANSED_FIELDS, "listing_date", "load_id")
        if not all(
            re.fullmatch("[a-z][a-z0-9_]*", n) and n not in reserved for n in names
        ):
            raise ValueError(
                f"{names} must be new names of lower-case letters, digits and _"
            )
        existing = self._own_state()["dimensions"]
        if new_names := [name for name in dict.fromkeys(names) if name not in existing]:
            self._commit(storage.unique_name(), dimensions=existing + new_names)
            columns_ddl = with_string_fields(StructType(), new_names).toDDL()
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns_ddl})")

    def read(
        self, since_ms: int | None = None, until_ms: int | None = None
    ) -> DataFrame:
        """Read the declared columns, optionally within the time range ``[since_ms, until_ms)``."""
        return self.read_dated(since_ms, until_ms).drop("listing_date")

    def read_dated(
        self, since_ms: int | None = None, until_ms: int | None = None
    ) -> DataFrame:
        """Like ``read``, but include ``listing_date`` so filters on it can prune partitions.

        The result refers to a snapshot of the current files and fails if a rewrite deletes them.
        """
        df = self.read_partitions(self.partitions())
        date_col = F.col("listing_date")

        def epoch_ms_to_date(epoch_ms: int) -> Column:
            return times.epoch_day_to_date(F.lit(epoch_ms // times.DAY_MS))

        # Spark cannot prune partitions from the timestamp filter alone.
        if since_ms is not None:
            df = df.filter(date_col.isNull() | (date_col >= epoch_ms_to_date(since_ms)))
            df = df.filter(F.col(TIME_FIELD) >= since_ms)
        if until_ms is not None:
            df = df.filter(
                date_col.isNull() | (date_col <= epoch_ms_to_date(until_ms - 1))
            )
            df = df.filter(F.col(TIME_FIELD) < until_ms)
        return df.drop("load_id")

    def append(
        self,
        postings: DataFrame,
        batch: str | None = None,
        apart_by: Column | None = None,
    ) -> None:
        """Append cleansed postings atomically. Reusing a ``batch`` name is a no-op.

        ``apart_by`` is an integer column, such as the arrival week. Each of its values is written
        to separate partitions, as if it were a separate load.
        """
        batch = f"{self._own_state()['generation']}-{batch or storage.unique_name()}"
        if not self._log.has_batch(batch):
            df = postings.withColumn(
                "listing_date", times.listing_date(F.col(TIME_FIELD))
            )
            # Rebalance to write one file for each small date and split skewed dates.
            self._write(df.hint("rebalance", "listing_date"), batch, apart_by)

    def partitions(self) -> list[Partition]:
        """Return the live partitions. The loader compacts them to a few per date."""
        state = self._log.state()
        return (
            _get_live_partitions(state) if state else self._in_catalog("", F.lit(True))
        )

    def small_partitions(self, max_per_date: int = MAX_PARTS) -> list[Partition]:
        """Return the partitions to compact so that no date has more than ``max_per_date``."""

        def select_for_date(day: str, load_ids: list[str]) -> list[Partition]:
            def get_size(load_id: str) -> int:
                return storage.size_in_bytes(
                    self.spark, self._path(Partition(day, load_id))
                )

            return [
                Partition(day, load_id)
                for load_id in select_parts_to_compact(load_ids, get_size, max_per_date)
            ]

        return [
            part
            for entry in self._own_state()["live"].items()
            for part in select_for_date(*entry)
        ]

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions, including the partition columns."""
        reader = self.spark.read.schema(
            f"{self._schema().toDDL()}, {_PARTITION_COLUMNS}"
        )
        with small_file_settings(self.spark):
            return reader.option("basePath", self.location).parquet(
                *map(self._path, partitions)
            )

    def settle(self) -> None:
        """Clean up partitions replaced by an interrupted rewrite. Readers already ignore them."""
        self._remove(
            [Partition(*partition) for partition in self._own_state()["replaced"]]
        )

    def replace_partitions(
        self,
        partitions: Sequence[Partition],
        df: DataFrame | None,
        rows_per_file: int = 0,
    ) -> None:
        """Replace partitions with ``df``, which must have ``listing_date``. Call ``settle`` first."""
        if df is None:
            self._commit(storage.unique_name(), replaced=partitions)
        else:
            with settings(
                self.spark, {"spark.sql.files.maxRecordsPerFile": rows_per_file}
            ):
                self._write(df, storage.unique_name(), replaced=partitions)
        self._remove(partitions)

    def leftovers(self) -> DataFrame:
        """Return each orphaned data ``folder`` and its size. Call only while no write is running."""
        live_paths = [
            (self._path(partition),)
            for partition in _get_live_partitions(self._own_state())
        ]
        with small_file_settings(self.spark):
            files = self.spark.read.load(
                self.location, "binaryFile", recursiveFileLookup=True
            )
        folder = F.regexp_replace("path", "/[^/]*$", "").alias("folder")
        sizes = files.groupBy(folder).agg(F.sum("length").alias("bytes"))
        return sizes.join(
            self.spark.createDataFrame(live_paths, "folder STRING"),
            "folder",
            "left_anti",
        )

    @property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.location}/_commits")

    def _own_state(self) -> dict:
        if (state := self._log.state()) is None:
            raise ValueError(f"{self.name} is not a serving table")
        return state

    def _attach(self) -> None:
        state = self._log.state()
        if state and not state["generation"]:
            return
        ddl = f"""
            CREATE TABLE {self.name} ({self._schema().toDDL()}, {_PARTITION_COLUMNS})
            USING parquet
            OPTIONS (partitionOverwriteMode 'dynamic')
            PARTITIONED BY (listing_date, load_id)
            LOCATION {{path}}
        """
        self.spark.sql(ddl, path=self.location)
        if state:
            self._alter("ADD IF NOT EXISTS", " ", _get_live_partitions(state))
        else:
            self.spark.catalog.recoverPartitions(self.name)

    def _write(
        self,
        df: DataFrame,
        batch: str,
        apart_by: Column | None = None,
        **changes: object,
    ) -> None:
        load_id = storage.process_scoped_name()
        suffix_cols = [] if apart_by is None else [apart_by.cast("long")]
        partition_spec = "" if suffix_cols else f"PARTITION (load_id = '{load_id}')"
        self._insert(
            df.withColumn(
                "load_id",
                F.concat_ws(_LOAD_PART_SEPARATOR, F.lit(load_id), *suffix_cols),
            )
        )
        new_partitions = self._in_catalog(
            partition_spec, F.col("partition").contains(load_id)
        )
        try:
            self._commit(batch, new_partitions, **changes)
        except Exception:
            if not self._log.has_batch(batch):
                self._remove(new_partitions)
            raise

    def _insert(self, df: DataFrame) -> None:
        columns = self._schema().names
        missing_cols = {
            name: F.lit(None)
            for name in columns[len(SERVING_SCHEMA) :]
            if name not in df.columns
        }
        aligned_df = df.withColumns(missing_cols).select(
            *columns, "listing_date", "load_id"
        )
        sorted_df = aligned_df.sortWithinPartitions(
            "listing_date", "load_id", *INDEXED_DIMENSIONS
        )
        # The partitions are new, but only overwrite mode gives each writer a staging directory.
        with small_file_settings(aligned_df.sparkSession):
            sorted_df.write.insertInto(self.name, overwrite=True)
        self.spark.catalog.refreshTable(self.name)

    def _commit(
        self, batch: str, added: Sequence[Partition] = (), **changes: object
    ) -> None:
        def update_state(state: dict) -> dict:
            current = _get_live_partitions(state)
            replaced = set(changes.get("replaced", ()))
            live = {}
            if not replaced <= set(current):
                raise RuntimeError(f"another job has rewritten {self.name} meanwhile")
            for partition in (*current, *added):
                if partition not in replaced:
                    live.setdefault(partition.day, []).append(partition.load_id)
            return state | changes | {"live": live}

        self._log.commit(batch, update_state)

    def _remove(self, partitions: Sequence[Partition]) -> None:
        self._alter("DROP IF EXISTS", ", ", partitions)
        for partition in partitions:
            storage.remove_if_owned(self.spark, self._path(partition))

    def _alter(
        self, action: str, separator: str, partitions: Sequence[Partition]
    ) -> None:
        partition_specs = [
            f"PARTITION (listing_date = {'NULL' if day == _NULL_DATE_PARTITION else repr(day)}, "
            f"load_id = '{load_id}')"
            for day, load_id in partitions
        ]
        for start in range(0, len(partition_specs), _PARTITIONS_PER_STATEMENT):
            specs_sql = separator.join(
                partition_specs[start : start + _PARTITIONS_PER_STATEMENT]
            )
            self.spark.sql(f"ALTER TABLE {self.name} {action} {specs_sql}")

    def _in_catalog(self, partition_spec: str, condition: Column) -> list[Partition]:
        paths = (
            self.spark.sql(f"SHOW PARTITIONS {self.name} {partition_spec}")
            .filter(condition)
            .collect()
        )
        return [Partition(*re.findall("=([^/]*)", path)) for (path,) in paths]

    def _path(self, partition: Partition) -> str:
        return (
            f"{self.location}/listing_date={partition.day}/load_id={partition.load_id}"
        )

    def _schema(self) -> StructType:
        return with_string_fields(SERVING_SCHEMA, self.added_dimensions())


def _get_live_partitions(state: dict) -> list[Partition]:
    return [
        Partition(day, load_id)
        for day, load_ids in state["live"].items()
        for load_id in load_ids
    ]
