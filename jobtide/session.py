"""Spark session setup and configuration tuned for these jobs.

Results do not depend on these settings, so the jobs also work with any other session.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_BATCH_BYTES_PER_CORE = 512 * 2**20
_DYNAMIC_ALLOCATION_CORES = 200

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if this adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(
    app_name: str = "jobtide",
    master: str | None = None,
    conf: Mapping[str, object] | None = None,
) -> SparkSession:
    """Get or create a session. SQL settings from ``conf`` or ``spark-submit`` override defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(conf or {})}).getOrCreate()
    for key, value in get_unset_defaults(spark, _SQL_DEFAULTS).items():
        spark.conf.set(key, value)
    return spark


def expected_cores(spark: SparkSession) -> int:
    """Estimate the core count, allowing for executors that dynamic allocation may add later."""
    dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return max(
        spark.sparkContext.defaultParallelism,
        _DYNAMIC_ALLOCATION_CORES if dynamic else 1,
    )


def wide_task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its shuffle size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")), expected_cores(spark)
    )


def get_unset_defaults(
    spark: SparkSession, defaults: Mapping[str, object]
) -> dict[str, object]:
    """Return the defaults whose keys are not already set in the session."""
    return {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently so that short jobs can use otherwise idle cores.

    The jobs share the session, so at most one of them may change its ``settings``.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for work that scales with file count rather than data size.

    By default, Spark coalesces all the small writes into one task and launches a separate listing
    task for each directory.
    """
    listing_parallelism = 2 * expected_cores(spark)
    defaults = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    return settings(spark, get_unset_defaults(spark, defaults))


def file_stream_options(
    spark: SparkSession, options: Mapping[str, object], at_most_bytes: float = math.inf
) -> dict[str, object]:
    """Return file stream options, capping micro-batch size unless a per-trigger limit is set."""
    if any(key.lower().endswith("pertrigger") for key in options):
        return dict(options)
    batch_bytes = min(_BATCH_BYTES_PER_CORE * expected_cores(spark), at_most_bytes)
    return {"maxBytesPerTrigger": batch_bytes, **options}
