"""Helpers for starting streaming queries and awaiting their termination.

Every streaming job takes a ``progress`` directory on shared storage for its checkpoint, and a
trigger ``interval``. With an interval such as ``"5 seconds"`` it runs until stopped; without one it
processes all available data and then terminates.
"""

import math
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobtide.session import expected_cores, settings, get_unset_defaults
from jobtide.sources import storage

BatchWriter = Callable[[DataFrame, str], None]

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Rows take roughly 20 times as much space in an aggregation as they do in Parquet.
_INPUT_BYTES_PER_TASK = 8 * 2**20
_POLL_SECONDS = 1


def start_stream(
    stream_df: DataFrame,
    write_batch: BatchWriter | None,
    progress: str,
    interval: str | None = None,
    *,
    large_state: bool = False,
    expected_bytes: int = 0,
) -> StreamingQuery:
    """Start an update-mode query that writes to ``write_batch``, or to the console if it is None.

    ``write_batch`` receives each micro-batch and a batch name. The name is stable across replays
    and unique across streams, so a writer that skips known names achieves exactly-once writes.
    ``large_state`` keeps the state in RocksDB instead of on the executor heap.
    ``expected_bytes`` is the stored size of the input that drives state growth; larger inputs get
    more partitions rather than larger ones.
    """
    spark = stream_df.sparkSession
    writer = _build_stream_writer(stream_df, write_batch, progress).option(
        "checkpointLocation", f"{progress}/checkpoint"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    defaults = {
        # The first run fixes the number of state partitions, and Spark never coalesces them.
        "spark.sql.shuffle.partitions": expected_cores(spark),
        # In update mode, a micro-batch without input produces no output.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **(_ROCKSDB_STATE_CONF if large_state else {}),
    }
    with settings(
        spark, get_unset_defaults(spark, defaults)
    ), _sized_shuffle_partitions(spark, expected_bytes, interval):
        return writer.outputMode("update").trigger(**trigger).start()


def small_input_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use small file partitions for an aggregation that retains most input rows.

    A file stream reads the setting for each batch, so keep the context open while the query runs.
    """
    defaults = {"spark.sql.files.maxPartitionBytes": _INPUT_BYTES_PER_TASK}
    return settings(spark, get_unset_defaults(spark, defaults))


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in active_queries:
            query.stop()


def get_batch_files(spark: SparkSession, progress: str, batch_name: str) -> DataFrame:
    """Return the ``uri`` of each source file in a micro-batch, including files with no rows."""
    batch_id = int(batch_name.rpartition("-")[2])
    log_path = f"{progress}/checkpoint/sources/0/{batch_id}"
    log_path = log_path if storage.exists(spark, log_path) else f"{log_path}.compact"
    log_df = spark.read.json(log_path, "path STRING, batchId BIGINT")
    return log_df.filter(log_df.batchId == batch_id).select(log_df.path.alias("uri"))


def _sized_shuffle_partitions(
    spark: SparkSession, expected_bytes: int, interval: str | None
) -> AbstractContextManager[None]:
    """Temporarily scale the shuffle partition count to the input size to bound state per task."""
    num_tasks = math.ceil(expected_bytes / _INPUT_BYTES_PER_TASK)
    partitions_conf_key = "spark.sql.shuffle.partitions"
    if num_tasks <= expected_cores(spark):
        return settings(spark, {})
    # Each loaded state store holds its own buffers, which only a long-running query reuses.
    defaults = {"spark.sql.streaming.stateStore.unloadOnCommit": not interval}
    overrides = {
        partitions_conf_key: max(num_tasks, int(spark.conf.get(partitions_conf_key)))
    }
    return settings(spark, get_unset_defaults(spark, defaults) | overrides)


def _build_stream_writer(
    stream_df: DataFrame, write_batch: BatchWriter | None, progress: str
) -> DataStreamWriter:
    if write_batch is None:
        return stream_df.writeStream.format("console").option("truncate", False)
    stream_name = storage.remember(
        stream_df.sparkSession, f"{progress}/stream-name", storage.unique_name()
    )
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(batch_df, f"{stream_name}-{batch_id}")
    )
